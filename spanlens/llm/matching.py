"""Find content that documents share, by hashed keys that meet in a shuffle.

Documents are read in blocks. A block names places in its documents by 64-bit keys. Keys
that recur inside the block are settled there, and only one owner's places go on, so a
passage that a third of all documents share reaches the shuffle once per block. Keys are
dealt to buckets by value; a bucket sees all places of its keys and answers the blocks,
and each block turns the answers into spans of its documents.

Arrays travel as packed binary columns: one row per block and bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: Text that a block holds, but for one longer document; bounds the memory of a task.
BLOCK_BYTES = 8 << 20

#: Text per bucket of keys; a bucket is what a task holds at a time.
BUCKET_BYTES = 2 << 20

_MESSAGE = "bucket int, block long, keys binary, refs binary, owners binary, sizes binary, bodies binary"
_ANSWER = "block long, ids binary, digests binary, offsets binary, refs binary, sizes binary"
_SPANS = "doc_id long, digest long, at array<int>, size array<int>"


class Places(NamedTuple):
    """Places in a block: their keys, positions, owners (document ids) and, if any, texts on end."""

    keys: np.ndarray
    refs: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray
    bodies: np.ndarray


class Block(NamedTuple):
    """Documents in order of id: ids, text digests, bytes on end and where each text starts (and ends)."""

    ids: np.ndarray
    digests: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    marks: list | None


class Found(NamedTuple):
    """What a block knows: unit offsets of its documents, places to ask about, spans settled already."""

    offsets: np.ndarray
    ask: Places
    refs: np.ndarray
    sizes: np.ndarray


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as byte planes, after one byte with the number of planes they need."""
    top = int(values.max()) if len(values) and values.min() >= 0 else -1 if len(values) else 0
    planes = 8 if top < 0 else max(1, -(-top.bit_length() // 8))
    columns = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :planes]
    return bytes([planes]) + np.ascontiguousarray(columns.T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(data[0], -1)
    columns = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    columns[:, : data[0]] = planes.T
    return columns.view("<i8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Rising numbers as differences."""
    return pack(np.diff(values, prepend=0))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data))


def owners_by_key(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order by key and owner; then, in that order, which rows open a key and its first and last owner."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    opens = np.ones(len(keys), dtype=bool)
    opens[1:] = keys[1:] != keys[:-1]
    group = np.cumsum(opens) - 1
    closes = np.append(opens[1:], True)[: len(keys)]
    return order, opens, owners[opens][group], owners[closes][group]


def settled(keys: np.ndarray, owners: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose key has another owner (or, if `earlier`, a smaller one), and rows that must go on."""
    order, opens, first, last = owners_by_key(keys, owners)
    shared = owners[order] > first if earlier else last > first
    return order[shared], np.sort(order[~shared | opens])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite spans that overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.append(opens[1:], True)[: len(ends)]]


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Rows of doc_id, digest, text as binary and perhaps marks, in blocks of bounded size."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False))
        cuts = np.searchsorted(ends, np.arange(BLOCK_BYTES, int(ends[-1]) if len(ends) else 0, BLOCK_BYTES)) + 1
        for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
            if last > first:
                yield _block(batch.slice(first, last - first).sort_by("doc_id"))


def _block(rows: pa.RecordBatch) -> Block:
    text = rows.column(2)
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int32)[text.offset :][: len(text) + 1].astype(np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    marks = rows.column(3).to_pylist() if rows.num_columns > 3 else None
    return Block(rows.column(0).to_numpy(), rows.column(1).to_numpy(), data, offsets - offsets[0], marks)


def shared_spans(
    docs: DataFrame,
    read: Callable[[Block], Found],
    answer: Callable[[Places, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    buckets: int,
) -> DataFrame:
    """Spans of documents, as (doc_id, digest, at, size), that `answer` finds for the places of `read`.

    `docs` has doc_id, digest (of the text), text as binary and perhaps an array of marks.
    `answer` gets all places of a bucket with the block each comes from, and returns rows of
    places, start shifts and sizes. Spans that touch are united; documents without any are
    left out. `buckets` comes from `bucket_count`.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The number of the task and of its batch: a task that runs again gives the same names.
        block = TaskContext.get().partitionId() << 24
        for texts in read_blocks(batches):
            found = read(texts)
            places = found.ask
            to = (places.keys.astype(np.uint64) >> np.uint64(17)) % np.uint64(buckets)
            order = np.argsort(to.astype(np.int32), kind="stable")
            ends = np.cumsum(np.bincount(to.astype(np.int64), minlength=buckets))
            body_ends = np.cumsum(places.sizes)
            rows = []
            for bucket in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
                own = order[ends[bucket - 1] if bucket else 0 : ends[bucket]]
                body = b""
                if len(places.bodies):
                    sizes = places.sizes[own]
                    first = body_ends[own] - sizes
                    body = places.bodies[ragged(first, sizes)].tobytes()
                owners = pack(places.owners[own] if len(places.owners) else places.owners)
                sizes = pack(places.sizes[own] if len(places.sizes) else places.sizes)
                rows.append(
                    (bucket, block, pack(places.keys[own]), pack_sorted(places.refs[own]), owners, sizes, body)
                )
            documents = (pack(texts.ids), pack(texts.digests), pack_sorted(found.offsets))
            # Task and batch number together; the task's alone is a multiple of a power of two.
            home = buckets + ((block >> 24) + block % (1 << 24)) % buckets
            rows.append((home, block, *documents, pack(found.refs), pack(found.sizes)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), *[pa.binary()] * 5])]
            yield pa.RecordBatch.from_arrays(columns, names=message)
            block += 1

    def settle(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        bucket, block, *packed = (rows.column(i).to_pylist() for i in range(7))
        if bucket[0] >= buckets:
            return pa.table([pa.array(c, t) for c, t in zip([block, *packed], answer_types)], names=answer_names)
        keys, refs, owners, sizes = (
            [f(x) for x in column] for f, column in zip((unpack, unpack_sorted, unpack, unpack), packed[:4])
        )
        source = np.repeat(np.arange(len(block)), [len(k) for k in keys])
        keys, refs, owners, sizes = map(np.concatenate, (keys, refs, owners, sizes))
        bodies = np.frombuffer(b"".join(packed[4]), dtype=np.uint8)
        row, shift, size = answer(Places(keys, refs, owners, sizes, bodies), source)
        found = []
        order = np.argsort(source[row], kind="stable")
        row, shift, size = row[order], shift[order], size[order]
        cuts = np.searchsorted(source[row], np.arange(len(block) + 1))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                # Spans are not united here: those of neighbouring documents can touch.
                found.append((block[i], None, None, None, pack(refs[row[a:b]] + shift[a:b]), pack(size[a:b])))
        columns = list(zip(*found)) or [[]] * 6
        return pa.table([pa.array(c, t) for c, t in zip(columns, answer_types)], names=answer_names)

    def deliver(rows: pa.Table) -> pa.Table:
        _, ids, digests, offsets, refs, sizes = (rows.column(i).to_pylist() for i in range(6))
        at = next(i for i, x in enumerate(ids) if x is not None)
        ids, digests, offsets = unpack(ids[at]), unpack(digests[at]), unpack_sorted(offsets[at])
        starts = np.concatenate([unpack(x) for x in refs])
        ends = starts + np.concatenate([unpack(x) for x in sizes])
        # A span belongs to the document of its last unit and is cut at that document's start.
        doc = np.searchsorted(offsets, ends - 1, side="right") - 1
        starts = np.maximum(starts, offsets[doc]) + doc  # one apart, so that no span reaches over
        starts, ends = merge_spans(starts, ends + doc)
        doc = np.searchsorted(offsets[:-1] + np.arange(len(ids)), starts, side="right") - 1
        present, counts = np.unique(doc, return_counts=True)
        cuts = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        lists = [pa.array(x.astype(np.int32)) for x in (starts - offsets[doc] - doc, ends - starts)]
        columns = [pa.array(ids[present]), pa.array(digests[present])]
        columns += [pa.ListArray.from_arrays(cuts, x) for x in lists]
        return pa.table(columns, names=["doc_id", "digest", "at", "size"])

    message = [c.split()[0] for c in _MESSAGE.split(", ")]
    answer_names = [c.split()[0] for c in _ANSWER.split(", ")]
    answer_types = [pa.int64(), *[pa.binary()] * 5]
    asked = docs.mapInArrow(ask, _MESSAGE)
    answers = asked.groupBy("bucket").applyInArrow(settle, _ANSWER)
    return answers.groupBy("block").applyInArrow(deliver, _SPANS)


def with_spans(docs: DataFrame, spans: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with their spans. Copies of a row have equal spans, so one of these serves them all."""
    return docs.join(spans.dropDuplicates(["doc_id", "digest"]), ["doc_id", "digest"], how)


def with_known_spans(rows: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every row with the spans that `find` gives for the rows with an id; null for the others.

    `find` joins texts by the same keys, so Spark shuffles them once for both joins.
    """
    known = rows.where(F.col("doc_id").isNotNull())
    found = with_spans(known, find(known.select("doc_id", "digest", "text")), "left")
    return found.unionByName(rows.where(F.col("doc_id").isNull()), allowMissingColumns=True)


def bucket_count(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """How many buckets keys are dealt to: one per `bucket_bytes` of text, and at least one per shuffle partition."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(-(-size // bucket_bytes), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, on end."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def with_digest(docs: DataFrame, text: str, key: str, *carried: str) -> DataFrame:
    """doc_id, digest and text as binary; the two together tell rows with a repeated id apart."""
    binary = F.coalesce(F.col(text), F.lit("")).cast("binary")
    doc_id = F.col(key).cast("long").alias("doc_id")
    if key == "doc_id" and docs.schema[key].dataType == LongType():
        doc_id = F.col(key)  # An alias would hide from Spark that two joins shuffle the same texts.
    named = [doc_id, F.xxhash64(binary).alias("digest"), binary.alias("text")]
    return docs.select(*named, *carried)
