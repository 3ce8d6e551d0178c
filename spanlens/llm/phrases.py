"""Phrases whose words stand together more often than chance would have it.

Frequent phrases are mined by partition. Each shard of documents is mined completely, at a
support lowered to its share of the text: a phrase that is frequent overall reaches that
support in at least one shard. The phrases found so are united, and a last pass counts each
of them exactly.

With many shards the lowered support rules out little. So words and pairs of words that are
too rare overall are ruled out first, by hash, and with them all phrases that hold them.
Both sets travel as bitmaps of fixed size, which can let through too many phrases but never
lose one, so counts stay right at any volume.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlens.llm.rolling import mixed, range_hashes

#: Text of a shard, of which a task holds word hashes only, and text that is read at a time.
SHARD_BYTES, READ_BYTES = 10 << 20, 1 << 20
#: Rows that a task returns at a time.
ROWS = 1 << 16
#: Bits of the bitmap of locally frequent phrases, and of each of its parts (Spark's bitmap functions).
BITS, PART_BITS = 1 << 25, 1 << 15
#: Text volumes are kept for so many classes of languages.
CLASSES = 1 << 10

_SPACE, _WORD, _BREAK = 0, 1, 2
_KIND = np.full(256, _WORD, dtype=np.uint8)
_KIND[[9, 32]] = _SPACE
_KIND[[*b".,;:!?", 10, 11, 12, 13]] = _BREAK
_KINDS = _KIND.tobytes()
_LOWER = bytes(range(256)).lower()


class Words(NamedTuple):
    """Words of some documents: hashes of word and language, and whether the next word may follow in a phrase."""

    hashes: np.ndarray
    joined: np.ndarray
    #: Class of each word's language, and text volume by class.
    classes: np.ndarray
    volume: np.ndarray


class Reading(NamedTuple):
    """Some documents, lower-cased: words, where these stand, their documents, and the languages of those."""

    words: Words
    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    groups: pa.Array


def _read(batch: pa.RecordBatch) -> Reading:
    text = batch.column("line").cast(pa.large_binary())
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset :][: len(text) + 1]
    lowered = text.buffers()[2][int(offsets[0]) : int(offsets[-1])].to_pybytes().translate(_LOWER)
    data, kind = (np.frombuffer(x, dtype=np.uint8) for x in (lowered, lowered.translate(_KINDS)))
    offsets = offsets - offsets[0]
    turns = np.diff((kind == _WORD).astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    tags = batch.column("tag").to_numpy()
    hashes = mixed(range_hashes(data, starts, ends) ^ tags.view(np.uint64)[doc])
    classes = (tags & (CLASSES - 1)).astype(np.int16)
    volume = np.bincount(classes, weights=np.diff(offsets), minlength=CLASSES)
    piece = np.searchsorted(np.flatnonzero(kind == _BREAK), starts)
    words = Words(hashes, np.diff(piece, append=-1) == 0, classes[doc], volume)
    return Reading(words, lowered, starts, ends, doc, batch.column("grouped"))


def _readings(batches: Iterator[pa.RecordBatch]) -> Iterator[Reading]:
    for batch in batches:
        step = max(1, batch.num_rows * READ_BYTES // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, step):
            yield _read(batch.slice(at, step))


def _shards(batches: Iterator[pa.RecordBatch], volume: int) -> Iterator[Words]:
    """Words of so much text at a time; no phrase reaches over the end of a document."""
    held, size = [], 0
    for reading in _readings(batches):
        held.append(reading.words)
        size += len(reading.text)
        if size >= volume:
            yield _joined(held)
            held, size = [], 0
    if held:
        yield _joined(held)


def _joined(parts: list[Words]) -> Words:
    *words, volumes = zip(*parts)
    return Words(*(np.concatenate(x) for x in words), sum(volumes))


def _longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    longer = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
    longer += words[len(words) - len(longer) :]
    return longer


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places of every phrase in a bitmap."""
    mask = np.uint64(bits - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)


def _phrases(
    words: Words, longest: int, chosen: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chosen phrases by number of words: that number, their hashes and first words.

    `chosen` gets the number of words, hashes and first words. A phrase is looked at only if both phrases of one
    word less were chosen.
    """
    hashes, alive = words.hashes, np.ones(len(words.hashes), dtype=bool)
    for size in range(1, longest + 1):
        if size > 1:
            hashes = _longer(hashes, words.hashes)
            alive = alive[:-1] & alive[1:]
        if size == 2:
            alive &= words.joined[:-1]
        at = np.flatnonzero(alive)
        if not len(at):
            return
        keys = hashes[at]
        fits = chosen(size, keys, at)
        alive[at] = fits
        yield size, keys[fits], at[fits]


def _sixteenths(keys: np.ndarray, fits: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the phrases that fit, a sixteenth of all phrases at a time to save memory."""
    last = keys.view(np.uint8)[::8] & 15
    for part in range(16):
        yield np.flatnonzero((last == part) & fits)


def _known(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which phrases a bitmap holds."""
    fits = np.ones(len(keys), dtype=bool)
    for places in _places(keys, 8 * len(bitmap)):
        fits &= (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0
    return fits


def _frequent(words: Words, needed: np.ndarray, longest: int, common: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of all phrases that reach the support needed for their language in this shard."""

    def often(size: int, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        fits = _known(keys, common) if size <= 2 else np.ones(len(keys), dtype=bool)
        for own in _sixteenths(keys, fits):
            _, inverse, counts = np.unique(keys[own], return_inverse=True, return_counts=True)
            fits[own] = counts[inverse] >= needed[words.classes[at[own]]]
        return fits

    for _, keys, _ in _phrases(words, longest, often):
        yield keys


def _phrase(data: bytes, start: int, end: int) -> bytes:
    text = data[start:end]
    return b" ".join(text.split()) if b"  " in text or b"\t" in text else text


def frequent_phrases(
    docs: DataFrame,
    least: int,
    longest: int = 5,
    text: str = "text",
    group: str = "lang",
    shard_bytes: int = SHARD_BYTES,
    bits: int = BITS,
) -> DataFrame:
    """Exact counts of all phrases of up to `longest` words that occur `least` times within a group.

    Columns: the group, phrase (words joined by a space), count. The phrase '' stands for any
    word; its count is the number of words in the group, however small. Letters A-Z count as
    a-z; a phrase does not reach over `.,;:!?` or a line end. A null text is empty, a null
    group is `und`.
    """
    rows = docs.select(
        F.concat(F.coalesce(text, F.lit("")), F.lit("\n")).alias("line"),
        F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("grouped"),
    ).withColumn("tag", F.xxhash64("grouped"))
    volumes = rows.groupBy(F.col("tag").bitwiseAND(CLASSES - 1).alias("class")).agg(F.sum(F.octet_length("line")))
    total = np.ones(CLASSES)
    for place, volume in volumes.collect():
        total[place] = volume

    context = docs.sparkSession.sparkContext

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _shards(batches, shard_bytes):
            for _, keys, _ in _phrases(words, min(2, longest), lambda size, keys, at: np.ones(len(keys), dtype=bool)):
                for own in _sixteenths(keys, np.ones(len(keys), dtype=bool)):
                    found, counts = np.unique(keys[own], return_counts=True)
                    columns = [pa.array(found.view(np.int64)), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "count"])

    common = rows.mapInArrow(tally, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
    places = F.array(F.col("key").bitwiseAND(bits - 1), F.shiftrightunsigned("key", 32).bitwiseAND(bits - 1))
    common = common.where(F.col("count") >= least).select(F.explode(places).alias("place"))
    common = common.groupBy(F.shiftright("place", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND(PART_BITS - 1)).alias("bits")
    )
    common = context.broadcast(_bitmap(common, bits))

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(bits // 8, dtype=np.uint8)
        for words in _shards(batches, shard_bytes):
            # Rounding must not raise the support of a shard.
            for keys in _frequent(words, least * words.volume / total - 1e-6, longest, common.value):
                for places in _places(np.unique(keys), bits):
                    np.bitwise_or.at(found, places >> 3, np.uint8(1) << (places & 7).astype(np.uint8))
        parts = found.reshape(-1, PART_BITS // 8)
        used = np.flatnonzero(parts.any(axis=1))
        packed = pa.array([parts[x].tobytes() for x in used], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(used), packed], names=["part", "bits"])

    united = rows.mapInArrow(mine, "part long, bits binary").groupBy("part").agg(F.bitmap_or_agg("bits").alias("bits"))
    united = context.broadcast(_bitmap(united, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for reading in _readings(batches):
            sizes = np.bincount(reading.doc, minlength=len(reading.groups))
            yield _counts(reading.groups, [b""] * len(sizes), sizes)
            for size, keys, at in _phrases(reading.words, longest, lambda size, keys, at: _known(keys, united.value)):
                _, first, counts = np.unique(keys, return_index=True, return_counts=True)
                for low in range(0, len(first), ROWS):
                    part = at[first[low : low + ROWS]]
                    spans = zip(reading.starts[part].tolist(), reading.ends[part + size - 1].tolist())
                    phrases = [_phrase(reading.text, *span) for span in spans]
                    yield _counts(reading.groups.take(pa.array(reading.doc[part])), phrases, counts[low : low + ROWS])

    counted = rows.mapInArrow(count, "grouped string, phrase string, count long")
    counted = counted.groupBy("grouped", "phrase").agg(F.sum("count").alias("count"))
    counted = counted.where((F.col("count") >= least) | (F.col("phrase") == ""))
    return counted.withColumnRenamed("grouped", group)


def _bitmap(parts: DataFrame, bits: int) -> np.ndarray:
    """A bitmap from its parts (part, bits)."""
    bitmap = np.zeros((bits // PART_BITS, PART_BITS // 8), dtype=np.uint8)
    for part, packed in parts.collect():
        bitmap[part] = np.frombuffer(packed, dtype=np.uint8)
    return bitmap.ravel()


def _counts(groups: pa.Array, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
    texts = pa.array(phrases, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([groups, texts, pa.array(counts)], names=["grouped", "phrase", "count"])


def _whole_quotient(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 a n / (l r)) without rounding: the products may take 38 digits."""
    top = (a * 1000).cast("decimal(20,0)") * n.cast("decimal(18,0)")
    bottom = left.cast("decimal(19,0)") * right.cast("decimal(19,0)")
    return F.call_function("div", top, bottom)


def collocations(phrases: DataFrame, best: int, group: str = "lang") -> DataFrame:
    """The `best` phrases of each group by how much their weakest cut is bound together.

    Takes the result of `frequent_phrases`. Cutting a phrase (a occurrences) in two gives parts
    with l and r occurrences and the score floor(1000 a n / (l r)) for n words in the group;
    the lowest score counts, ties to the shortest first part. A phrase is left out when a
    longer one that holds it is as frequent. Columns: the group, rank, phrase, a, l, r, n,
    score. Ties go to the more frequent phrase, then to the first in byte order.
    """
    rows = phrases.select(F.col(group).alias("grouped"), "phrase", F.col("count").alias("a"))
    sizes = rows.where("phrase = ''").select("grouped", F.col("a").alias("n"))
    counts = rows.where("phrase != ''")
    long = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    def joined(start: int | Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    # Any phrase between two equally frequent ones is as frequent, so one word more is enough.
    one_less = F.explode(F.array(joined(1, F.size("words") - 1), joined(2, F.size("words") - 1)))
    inside = long.select("grouped", one_less.alias("phrase"), "a").distinct()
    cut = long.join(inside, ["grouped", "phrase", "a"], "left_anti")
    cut = cut.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cut = cut.select("grouped", "phrase", "a", "k", joined(1, F.col("k")).alias("first"),
                     joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    left = counts.select("grouped", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = counts.select("grouped", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    cut = cut.join(left, ["grouped", "first"]).join(right, ["grouped", "rest"]).join(sizes, "grouped")
    score = _whole_quotient(F.col("a"), F.col("n"), F.col("l"), F.col("r"))
    weakest = cut.groupBy("grouped", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("grouped").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(
        F.col("grouped").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
