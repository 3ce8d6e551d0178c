"""Exact removal of repeated byte strings with suffix arrays over the shared parts of texts.

A string of 50 bytes is named by the smallest hash among its 26-byte windows. Neighbouring
strings mostly have the same name, so a text falls into short cells, and equal strings get
equal names wherever they stand. Cells whose name occurs in one document only are left out.
The others meet by name in a shuffle, where each bucket builds a suffix array of its cells
with common-prefix lengths. A scan with a stack walks the tree of common-prefix intervals;
an interval whose suffixes follow different bytes is a maximal repeat, and every occurrence
of it is known, not just neighbouring ones.

A frequent phrase can name a cell in every text, each with other surroundings. The strings of
such cells don't meet by name but each by its own hash, which spreads them over all buckets,
and a string is repeated where its smallest owner is another document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlens.llm.matching import (
    Block,
    Found,
    Places,
    bucket_count,
    owners_by_key,
    ragged,
    read_blocks,
    settled,
    shared_spans,
    with_digest,
    with_known_spans,
    with_spans,
)
from spanlens.llm.rolling import STEP, BYTE_CODES, byte_window_hashes, range_hashes, window_hashes, window_minima
from spanlens.llm.substring_dedup import flat_marks
from spanlens.storage import stage

#: Bytes of a string that counts as repeated, and of the windows that name it.
MATCH_BYTES, NAME_BYTES = 50, 26
#: Bytes beyond a match by which suffixes are sorted; longer repeats come as overlapping ones.
TAIL_BYTES = 32
#: Text per bucket of cells; sorting suffixes takes some hundred bytes of memory per byte.
SORTED_BYTES = 512 << 10
#: Cells from which a name is frequent, as estimated from one piece of text in so many.
FREQUENT_CELLS, PIECES_ONE_IN, PIECE_BYTES = 4096, 16, 1024
_NONE = np.empty(0, dtype=np.int64)


def cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of match starts with one name: first start, name, number of starts, document."""
    count = len(data) - MATCH_BYTES + 1
    opens = np.zeros(max(0, count), dtype=bool)
    opens[offsets[:-1][offsets[:-1] < count]] = True
    starts, names = [_NONE], [_NONE]
    for at in range(0, count, STEP):
        before = max(0, at - 1)
        codes = BYTE_CODES[data[before : at + STEP + MATCH_BYTES - 1]]
        name = window_minima(window_hashes(codes, NAME_BYTES), MATCH_BYTES - NAME_BYTES + 1)
        changed = opens[before : before + len(name)]
        changed[1:] |= name[1:] != name[:-1]
        first = np.flatnonzero(changed[at - before :]) + at - before
        starts.append(first + before)
        names.append(name[first].view(np.int64))
    start, name = np.concatenate(starts), np.concatenate(names)
    doc = np.searchsorted(offsets, start, side="right") - 1
    limit = offsets[doc + 1] - MATCH_BYTES + 1
    size = np.minimum(np.append(start[1:], count)[: len(start)], limit) - start
    fits = size > 0
    return start[fits], name[fits], size[fits], doc[fits]


def prefix_intervals(
    common: list[int], owners: list[int], before: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats in a suffix array: first and last rank, length and smallest owner.

    common[i] is the length that suffixes i and i + 1 share (0 after the last), before[i] the
    byte that precedes suffix i, or -1 where it is unknown, which counts as different. Repeats
    as deep as the sort goes may be longer, so these are kept whatever precedes them.
    """
    deepest = MATCH_BYTES + TAIL_BYTES
    found = []
    depths, lefts, lows, least, most = [0], [0], [1 << 62], [1 << 62], [-2]
    for rank, (depth, owner, byte) in enumerate(zip(common, owners, before)):
        left, low, small, large = rank, owner, byte, byte
        while depths[-1] > depth:
            low, small, large = min(low, lows.pop()), min(small, least.pop()), max(large, most.pop())
            left, length = lefts.pop(), depths.pop()
            if small != large or small < 0 or length >= deepest:
                found.append((left, rank, length, low))
        if depths[-1] < depth:
            depths.append(depth)
            lefts.append(left)
            lows.append(low)
            least.append(small)
            most.append(large)
        elif depth:
            lows[-1], least[-1], most[-1] = min(low, lows[-1]), min(small, least[-1]), max(large, most[-1])
    return tuple(np.array(found, dtype=np.int64).reshape(-1, 4).T)


def _tails(bodies: np.ndarray, starts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The bytes after a match as big-endian words, zero beyond the `left` bytes there are."""
    padded = np.concatenate([bodies, np.zeros(MATCH_BYTES + TAIL_BYTES + 8, dtype=np.uint8)])
    tail = np.lib.stride_tricks.sliding_window_view(padded, TAIL_BYTES)[starts + MATCH_BYTES]
    tail[np.arange(TAIL_BYTES) >= left[:, None]] = 0
    return tail.view(">u8").astype(np.uint64)


def _shared_length(words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Bytes that each tail shares with the next one."""
    differs = (words[1:] ^ words[:-1]).astype(">u8").view(np.uint8).reshape(len(words) - 1, TAIL_BYTES) != 0
    length = np.where(differs.any(axis=1), differs.argmax(axis=1), TAIL_BYTES)
    return np.minimum(length, np.minimum(left[1:], left[:-1]))


def maximal_repeats(places: Places) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences, after the smallest owner, of maximal repeats: place, shift and length."""
    starts_in = places.sizes - MATCH_BYTES + 1
    place = np.repeat(np.arange(len(places.sizes)), starts_in)
    first = np.cumsum(places.sizes) - places.sizes
    at = ragged(first, starts_in)
    match = byte_window_hashes(places.bodies, MATCH_BYTES)[at]
    order, _, low, high = owners_by_key(match, places.owners[place])
    order = order[low < high]
    if not len(order):
        return _NONE, _NONE, _NONE
    place, at, match = place[order], at[order], match[order]
    left = np.minimum((first + places.sizes)[place] - at - MATCH_BYTES, TAIL_BYTES)
    words = _tails(places.bodies, at, left)
    order = np.lexsort((*words.T[::-1], match))
    place, at, match, left, words = place[order], at[order], match[order], left[order], words[order]
    common = np.zeros(len(at), dtype=np.int64)
    common[:-1] = np.where(match[1:] == match[:-1], MATCH_BYTES + _shared_length(words, left), 0)
    before = np.where(at > first[place], places.bodies[at - 1].astype(np.int64), -1)
    owners = places.owners[place]
    rank, last, length, low = prefix_intervals(common.tolist(), owners.tolist(), before.tolist())
    sizes = last - rank + 1
    member, length, low = ragged(rank, sizes), np.repeat(length, sizes), np.repeat(low, sizes)
    later = owners[member] > low
    member, length = member[later], length[later]
    return place[member], (at - first[place])[member], length


def frequent_names(docs: DataFrame) -> np.ndarray:
    """Names of about `FREQUENT_CELLS` cells or more, in order; at most one per so many cells of text.

    The estimate only decides how strings meet, not which ones are found.
    """
    every = f"sequence(0L, octet_length(text) div {PIECE_BYTES})"
    chosen = f"filter({every}, i -> xxhash64(doc_id, digest, i) % {PIECES_ONE_IN} = 0)"
    piece = f"transform({chosen}, i -> substring(text, cast(i * {PIECE_BYTES} + 1 AS int), {PIECE_BYTES}))"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            names, counts = np.unique(cells(block.data, block.offsets)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(counts)], names=["name", "n"])

    pieces = docs.select("doc_id", "digest", F.explode(F.expr(piece)).alias("text"))
    counted = pieces.mapInArrow(count, "name long, n long")
    counted = counted.groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT_CELLS // PIECES_ONE_IN)
    return np.sort(counted.select("name").toArrow().column("name").to_numpy())


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in an ordered array."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Byte spans of `with_digest` rows that also stand in a document with a smaller id."""
    frequent = frequent_names(docs)

    def names(block: Block) -> Found:
        start, name, _, doc = cells(block.data, block.offsets)
        shared, ask = settled(name, block.ids[doc], earlier=False)
        places = Places(name[ask], start[ask], _NONE, _NONE, _NONE)
        return Found(block.offsets, places, start[shared], np.ones(len(shared), dtype=np.int64))

    def elsewhere(places: Places, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, _ = settled(places.keys, source, earlier=False)
        return row, np.zeros(len(row), dtype=np.int64), np.ones(len(row), dtype=np.int64)

    def shared_cells(block: Block) -> Found:
        start, name, size, doc = cells(block.data, block.offsets)
        spans = [np.array(x).reshape(-1, 2) for x in block.marks]
        owner = np.repeat(np.arange(len(spans)), [len(x) for x in spans])
        spans = np.concatenate(spans)
        chosen = np.isin(start, ragged(spans[:, 0] + block.offsets[owner], spans[:, 1]))
        start, name, size, doc = start[chosen], name[chosen], size[chosen] + MATCH_BYTES - 1, doc[chosen]
        single = _among(name, frequent)
        string, string_doc = ragged(start[single], size[single] - MATCH_BYTES + 1), doc[single]
        string_doc = np.repeat(string_doc, size[single] - MATCH_BYTES + 1)
        start, name, size, doc = start[~single], name[~single], size[~single], doc[~single]
        content = range_hashes(block.data, start, start + size)
        shared, ask = settled(content, block.ids[doc], earlier=True)
        bodies = block.data[ragged(start[ask], size[ask])]
        text = range_hashes(block.data, string, string + MATCH_BYTES).view(np.int64)
        again, ask_string = settled(text, block.ids[string_doc], earlier=True)
        # Strings that meet by their own hash have no body and size 0.
        keys = np.concatenate([name[ask], text[ask_string]])
        refs = np.concatenate([start[ask], string[ask_string]])
        owners = block.ids[np.concatenate([doc[ask], string_doc[ask_string]])]
        sizes = np.concatenate([size[ask], np.zeros(len(ask_string), dtype=np.int64)])
        order = np.argsort(refs, kind="stable")
        places = Places(keys[order], refs[order], owners[order], sizes[order], bodies)
        refs = np.concatenate([start[shared], string[again]])
        return Found(block.offsets, places, refs, np.append(size[shared], np.full(len(again), MATCH_BYTES)))

    def repeats(places: Places, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell, string = np.flatnonzero(places.sizes), np.flatnonzero(places.sizes == 0)
        place, shift, length = maximal_repeats(Places(*(x[cell] for x in places[:4]), places.bodies))
        again, _ = settled(places.keys[string], places.owners[string], earlier=True)
        place = np.concatenate([cell[place], string[again]])
        shift = np.append(shift, np.zeros(len(again), dtype=np.int64))
        return place, shift, np.append(length, np.full(len(again), MATCH_BYTES))

    marks = F.arrays_zip("at", "size").alias("marks")
    named = stage(shared_spans(docs, names, elsewhere, bucket_count(docs)), "shared-names").select("doc_id", "digest", marks)
    marked = with_spans(docs, named).select("doc_id", "digest", "text", flat_marks("marks"))
    return shared_spans(marked, shared_cells, repeats, bucket_count(docs, SORTED_BYTES))


def remove_repeated_bytes(docs: DataFrame, *carried: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Texts without the 50-byte strings that an earlier document also holds.

    Columns: `key` (as a long), `n_bytes`, `n_removed`, `n_spans` (removed runs), `kept`
    (remaining bytes; a cut can fall inside a character) and the `carried` ones. Every row is returned. A null text
    is empty. Rows with the same id are not earlier than each other, and rows with a null id
    keep all their bytes and take none from others.
    """
    rows = with_digest(docs, text, key, *carried)
    marked = with_known_spans(rows, repeated_strings)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, runs, kept = [], [], [], []
            for data, at, size in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                at, size = at or [], size or []
                ends = [a + n for a, n in zip(at, size)]
                kept.append(b"".join([data[a:b] for a, b in zip([0, *ends], [*at, len(data)])]))
                totals.append(len(data))
                removed.append(sum(size))
                runs.append(len(at))
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (totals, removed, runs))]
            columns += [pa.array(kept, pa.binary()), *batch.columns[4:]]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = StructType.fromDDL(f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")
    schema = StructType([*schema.fields, *(docs.schema[c] for c in carried)])
    return marked.select("doc_id", "text", "at", "size", *carried).mapInArrow(cut, schema)
