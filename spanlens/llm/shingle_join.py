"""Exact Jaccard join of documents on word shingles, with signature trees.

Documents with equal sets are one class. For the rest, two sets can only reach the
threshold if they share one of their first shingles in a common order, so only sets that do
are compared; the order puts long shingles first, which are rarely shared by chance. A look
at somewhat more shingles, of which similar sets share several, rules out most documents
that have just a passage in common. The rest are put in order anew, by how many of them hold a
shingle: passages that many documents quote then come last, and only documents that share rare
shingles form groups. A group meets in one task. There a tree holds, for every node, the union of
the bitmaps of its sets and the range of their sizes; two trees are walked together, and a
pair of nodes is left when the largest possible overlap is too small or when all its sets
are linked already. What remains is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.llm.components import connected_components
from spanlens.llm.matching import Block, Found, Places, bucket_count, read_blocks, settled, shared_spans, with_digest
from spanlens.llm.rolling import mixed, range_hashes, window_hashes
from spanlens.llm.substring_dedup import word_bounds
from spanlens.storage import stage

#: Sets of one group that a task compares; larger groups meet in pairs of parts.
GROUP_SETS = 4000
#: Children of a tree node, and words of 64 bits in a bitmap.
FAN, BITMAP_WORDS = 8, 16
_NONE = np.empty(0, dtype=np.int64)
_NO_ID = -(1 << 63)


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts on end, and where each text's start (and end).

    A shingle is a number: six bits that put long ones first, then a hash of its words. The
    texts must end in white space.
    """
    data = block.data
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends = word_bounds(data)
    words = range_hashes(data, starts, ends)
    offsets = np.searchsorted(starts, block.offsets)
    counts = np.diff(offsets)
    width = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(max(0, len(words) - size + 1))
    doc = np.searchsorted(offsets, at, side="right") - 1
    fits = at + size <= offsets[doc + 1]
    at, doc = at[fits], doc[fits]
    keys, lengths = window_hashes(words, size)[at], width[at + size] - width[at]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for n in range(1, size):  # a text with fewer words is one shingle
        own = short[counts[short] == n]
        if len(own):
            keys = np.concatenate([keys, mixed(window_hashes(words, n)[offsets[own]] + np.uint64(n))])
            lengths = np.concatenate([lengths, width[offsets[own] + n] - width[offsets[own]]])
            doc = np.concatenate([doc, own])
    keys = ((63 - np.minimum(lengths, 63)).astype(np.uint64) << np.uint64(57)) | (keys >> np.uint64(7))
    keys = keys.view(np.int64)
    order = np.lexsort((keys, doc))
    keys, doc = keys[order], doc[order]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    return keys[first], np.searchsorted(doc[first], np.arange(len(counts) + 1))


def set_numbers(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for every set; equal sets have the same."""
    sums = np.zeros(len(keys) + 1, dtype=np.uint64)
    np.cumsum(mixed(keys.view(np.uint64)), out=sums[1:])
    return mixed(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _first_common(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of a set, in order, must hold one that a similar set has too."""
    return sizes + (-sizes * percent // 100) + 1


def _least_common(sizes: np.ndarray | Column) -> np.ndarray | Column:
    """How many more common shingles are looked for: one for every ten."""
    return (sizes + 9) // 10 if isinstance(sizes, np.ndarray) else F.ceil(sizes / 10)


class SignatureTree:
    """Levels of nodes over sets in order of size: bitmaps, bits set, sizes and components."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, roots: np.ndarray):
        bits = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, bits, sizes, sizes, roots)]
        while len(self.levels[-1][0]) > 1:
            bitmaps, bits, low, high, roots = self.levels[-1]
            at = np.arange(0, len(bitmaps), FAN)
            same = np.minimum.reduceat(roots, at) == np.maximum.reduceat(roots, at)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bitmaps, at, axis=0),
                    np.minimum.reduceat(bits, at),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.where(same, roots[at], -1),
                )
            )

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that may be similar and are not linked yet."""
        stack = [(len(self.levels) - 1, np.array([0]), np.array([0]))]
        while stack:
            level, a, b = stack.pop()
            if len(a) > 1 << 15:
                half = len(a) // 2
                stack += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
                continue
            bitmaps, bits, low, high, roots = self.levels[level]
            common = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1, dtype=np.int64)
            overlap = np.minimum(
                high[a] - np.maximum(0, bits[a] - common), high[b] - np.maximum(0, bits[b] - common)
            )
            # |A and B| * (100 + p) >= p * (|A| + |B|) is the same as the Jaccard threshold.
            keep = overlap * (100 + percent) >= percent * (low[a] + low[b])
            keep &= np.minimum(high[a], high[b]) * 100 >= np.maximum(low[a], low[b]) * percent
            keep &= (roots[a] != roots[b]) | (roots[a] < 0)
            a, b = a[keep], b[keep]
            if level == 0:
                yield a[a != b], b[a != b]
            elif len(a):
                child = np.arange(FAN * FAN)
                x = (a[:, None] * FAN + child // FAN).ravel()
                y = (b[:, None] * FAN + child % FAN).ravel()
                inside = (x <= y) & (y < len(self.levels[level - 1][0]))
                stack.append((level - 1, x[inside], y[inside]))


def link_sets(sets: list[np.ndarray], ids: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Every id and the smallest id it is linked with, directly or through others; sets are sorted."""
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((ids, sizes))
    sets, sizes, own = [sets[i] for i in order], sizes[order], ids[order]
    flat, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    roots = np.arange(len(sets))

    def root(i: int) -> int:
        while roots[i] != i:
            roots[i] = roots[roots[i]]
            i = roots[i]
        return i

    def join(a: int, others: np.ndarray) -> None:
        for b in others:
            x, y = root(a), root(b)
            roots[max(x, y)] = min(x, y)

    # Near copies mostly resemble one of their own, so comparing one set with all the rest
    # joins most of a group at once. The tree then has few pairs left to look at.
    waiting, idle = np.ones(len(sets), dtype=bool), 0
    while waiting.any() and idle < 3:
        pivot = int(np.flatnonzero(waiting)[waiting.sum() // 2])
        held = np.searchsorted(sets[pivot], flat)
        held = sets[pivot][np.minimum(held, sizes[pivot] - 1)] == flat
        shared = np.add.reduceat(held.astype(np.int64), starts)
        near = np.flatnonzero(shared * (100 + percent) >= percent * (sizes + sizes[pivot]))
        join(pivot, near)
        idle = idle + 1 if len(near) < 3 else 0
        waiting[near] = False
    labels = np.array([root(i) for i in range(len(sets))])
    order = np.lexsort((sizes, labels))  # linked sets side by side, others by size
    bit = (flat.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(54)
    bitmaps = np.zeros((len(sets), BITMAP_WORDS), dtype=np.uint64)
    place = np.repeat(np.arange(len(sets)), sizes) * BITMAP_WORDS + (bit >> np.uint64(6)).astype(np.int64)
    np.bitwise_or.at(bitmaps.ravel(), place, np.uint64(1) << (bit & np.uint64(63)))
    for a, b in SignatureTree(bitmaps[order], sizes[order], labels[order]).pairs(percent):
        for x, y in zip(order[a].tolist(), order[b].tolist()):
            if root(x) != root(y):
                shared = np.intersect1d(sets[x], sets[y], assume_unique=True).size
                if shared * (100 + percent) >= percent * (sizes[x] + sizes[y]):
                    join(x, np.array([y]))
    labels = np.array([root(i) for i in range(len(sets))])
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, labels, own)
    return own, least[labels]


def similar_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of `percent` or more.

    Columns: `key` (as a long), `digest` (of the text), `n_shingles`, `component_id` (smallest
    id that links lead to, the row's own included), `component_digest` (of the text with that
    id, the smallest if it has several). Words are runs of characters other than
    ASCII white space, in lower case (A-Z). A text with fewer words than a shingle is one
    shingle; a null text or one without words has none and no links. Rows with a null id are
    returned without a component. Rows may repeat an id.
    """
    rows = with_digest(docs, text, key).withColumn("text", F.concat("text", F.lit(b" ")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            keys, offsets = shingle_sets(block, shingle_words)
            columns = (block.ids, block.digests, np.diff(offsets), set_numbers(keys, offsets))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=described)

    described = ["doc_id", "digest", "n_shingles", "set_id"]
    numbered = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
    sketches = stage(numbered.mapInArrow(describe, ", ".join(f"{c} long" for c in described)), "shingle-sketches")
    known = rows.where(F.col("doc_id").isNotNull())
    head = F.min(F.struct("doc_id", "digest")).alias("head")
    classes = sketches.where((F.col("n_shingles") > 0) & (F.col("doc_id") != _NO_ID)).groupBy("set_id")
    classes = classes.agg(head, F.max("n_shingles").alias("n"))

    def prefixes(block: Block) -> Found:
        keys, offsets = shingle_sets(block, shingle_words)
        sizes = np.diff(offsets)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        reach = _first_common(sizes, percent) - 1 + _least_common(sizes)
        at = np.flatnonzero(np.arange(len(keys)) - offsets[doc] < reach[doc])
        # Told apart by row, not by id: different texts with one id can be similar too.
        shared, ask = settled(keys[at], doc[at], earlier=False)
        places = Places(keys[at[ask]], at[ask], _NONE, _NONE, _NONE)
        return Found(offsets, places, at[shared], np.ones(len(shared), dtype=np.int64))

    def elsewhere(places: Places, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, _ = settled(places.keys, source, earlier=False)
        return row, np.zeros(len(row), dtype=np.int64), np.ones(len(row), dtype=np.int64)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            keys, offsets = shingle_sets(block, shingle_words)
            sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys))
            columns = [pa.array(set_numbers(keys, offsets)), pa.array(np.diff(offsets)), sets]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "shingles"])

    spans = stage(shared_spans(known, prefixes, elsewhere, bucket_count(known)), "shared-shingles")
    # One row per class goes on, if enough of its first shingles stand elsewhere too: a similar
    # set has at least this share of its size, so it looks for as many common ones.
    least = _least_common(F.ceil(F.col("n") * percent / 100))
    common = F.aggregate("size", F.lit(0), lambda total, n: total + n)
    marked = spans.join(classes.select("head.*", "n"), ["doc_id", "digest"]).where(common >= least)
    marked = known.join(marked.select("doc_id", "digest"), ["doc_id", "digest"]).select("doc_id", "digest", "text")
    sets = marked.dropDuplicates(["doc_id", "digest"]).mapInArrow(spell, "id long, n long, shingles array<long>")
    components = connected_components(_linked_in_groups(stage(sets, "shingle-sets"), percent))
    group = F.coalesce("component_id", "set_id").alias("group")
    grouped = classes.join(components.withColumnRenamed("id", "set_id"), "set_id", "left")
    grouped = grouped.select("set_id", "head", group)
    least = grouped.groupBy("group").agg(F.min("head").alias("first"))
    found = sketches.join(grouped.select("set_id", "group").join(least, "group"), "set_id", "left")
    known_id = F.when(F.col("doc_id") != _NO_ID, F.col("doc_id"))
    # Without shingles a document is alone.
    own = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.struct("doc_id", "digest"))
    first = F.when(F.col("doc_id") != _NO_ID, own)
    component = (first["doc_id"].alias("component_id"), first["digest"].alias("component_digest"))
    return found.select(known_id.alias(key), "digest", "n_shingles", *component)


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set (id, shingle); similar sets have at least one of them in common.

    A similar set holds at least `percent` of a set's shingles. So of those that any other set
    holds, in one order for all sets, all but so many and one more must include the first common one.
    """
    held = sets.select("id", F.explode("shingles").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = held.join(holders, "shingle").groupBy("id").agg(F.collect_list(F.struct("holders", "shingle")).alias("shared"))
    reach = F.size("shared") + 1 - F.ceil(F.col("n") * percent / 100)
    shared = shared.join(sets.select("id", "n"), "id").where(reach > 0)
    return shared.select("id", F.explode(F.slice(F.array_sort("shared"), 1, reach.cast("int"))["shingle"]).alias("shingle"))


def _linked_in_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar sets.

    Sets that have a rare shingle in common, directly or through others, form a group, so each
    set is sent to one place. In groups over `GROUP_SETS`, sets meet those in the same band
    of sizes and in the one below; bands are dealt to parts if need be, and all parts meet.
    """
    meets = stage(rare_shingles(sets, percent), "rare-shingles")
    hubs = meets.groupBy("shingle").agg(F.min("id").alias("b"))
    groups = connected_components(meets.join(hubs, "shingle").select(F.col("id").alias("a"), "b"))
    groups = groups.union(groups.select(F.col("component_id"), "component_id").distinct())
    counts = groups.groupBy("component_id").agg((F.count("*") > GROUP_SETS).alias("large"))
    # Similar sets are in the same band or in neighbouring ones.
    width = -math.log(percent / 100) * 1.0001 if percent < 100 else 1.0
    band = F.floor(F.log("n") / width)
    bands = F.when(F.col("large"), F.array(band, band + 1)).otherwise(F.array(F.lit(0).cast("long")))
    meets = groups.join(counts, "component_id").join(sets.select("id", "n"), "id")
    meets = stage(meets.select("id", "component_id", F.explode(bands).alias("band")), "shingle-groups")
    group = ["component_id", "band"]
    parts = meets.groupBy(*group).agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int")
    meets = meets.join(parts, group).withColumn("part", part)
    meets = meets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meets = meets.select("id", *group, F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))

    def link(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        found = [_NONE, _NONE]
        if len(ids) > 1:
            shingles = rows["shingles"].combine_chunks()
            flat, offsets = shingles.flatten().to_numpy(), shingles.offsets.to_numpy() - shingles.offsets[0].as_py()
            found = link_sets([flat[a:b] for a, b in zip(offsets, offsets[1:])], ids, percent)
        return pa.table([pa.array(x) for x in found], names=["a", "b"])

    members = meets.join(sets.select("id", "shingles"), "id")
    return members.groupBy(*group, "x", "y").applyInArrow(link, "a long, b long").where("a != b")
