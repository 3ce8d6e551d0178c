"""Exact copies of texts, settled by radix tries of whole texts.

Texts count as equal when their bytes are equal after A-Z becomes a-z. Each task first puts
its documents into a compressed trie, whose end nodes hold the id to keep and the number of
copies, so a text that a third of all rows repeat leaves a task once. What is left is dealt
out by length and content hash, and a second trie per task merges it. A trie that outgrows
its memory hands its largest subtree on to a further pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.storage import stage

#: Text that a trie holds before it hands subtrees on.
TRIE_BYTES = 64 << 20
#: Groups with at least this share of all rows are looked up in a table sent to every task.
FREQUENT_SHARE = 1 / 1000
_BATCH = 4096
_TEXTS = "text binary, owner long, copies long, settled boolean"


class _Node:
    """The bytes of an edge, the texts that end below it, and who owns the text that ends here."""

    __slots__ = ("label", "below", "owner", "copies", "open")

    def __init__(self, label: bytes, owner: int | None = None, copies: int = 0):
        self.label, self.below, self.owner, self.copies, self.open = label, {}, owner, copies, True


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of the label the text has from `at` on."""
    if text.startswith(label, at):
        return len(label)
    low, high = 0, len(label)
    while high - low > 1:
        middle = (low + high) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle
    return low


class OwnerTrie:
    """Texts with the largest (or smallest) id seen for each and the number of copies."""

    def __init__(self, largest: bool):
        self.root, self.size, self.largest = _Node(b""), 0, largest

    def add(self, text: bytes, owner: int | None, copies: int) -> bool:
        """Add copies of a text; false if it belongs to a subtree that was closed."""
        node, at = self.root, 0
        while node.open and at < len(text):
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = _Node(text[at:], owner, copies)
                self.size += len(text) - at
                return True
            same = _shared(child.label, text, at)
            if same < len(child.label):
                upper = _Node(child.label[:same])
                child.label = child.label[same:]
                upper.below[child.label[0]] = child
                node.below[text[at]] = child = upper
            node, at = child, at + same
        if node.open:
            known = [x for x in (node.owner, owner) if x is not None]
            node.owner = (max if self.largest else min)(known, default=None)
            node.copies += copies
        return node.open

    def texts(self, node: _Node, prefix: bytes = b"") -> Iterator[tuple[bytes, int | None, int]]:
        """All texts that end at or below a node whose own label is part of `prefix`."""
        left = [(node, prefix)]
        while left:
            node, prefix = left.pop()
            if node.copies:
                yield prefix, node.owner, node.copies
            left += [(x, prefix + x.label) for x in node.below.values()]

    def cut(self, close: bool) -> Iterator[tuple[bytes, int | None, int]]:
        """Hand on the largest subtree below the first fork; if it is closed, it takes no more texts.

        At least one text stays.
        """
        node, prefix = self.root, b""
        while len(live := self._with_texts(node)) == 1 and not node.copies:
            (node,) = live.values()
            prefix += node.label
        if not live:
            return
        sizes = {byte: self._bytes(x) for byte, x in live.items()}
        byte = max(sizes, key=sizes.get)
        child = live[byte]
        yield from self.texts(child, prefix + child.label)
        self.size -= sizes[byte]
        del node.below[byte]
        if close:
            node.below[byte] = closed = _Node(child.label)
            closed.open = False

    def _with_texts(self, node: _Node) -> dict[int, _Node]:
        """Branches below a node that hold texts."""
        return {byte: x for byte, x in node.below.items() if next(self.texts(x), None)}

    def _bytes(self, node: _Node) -> int:
        left, size = [node], 0
        while left:
            node = left.pop()
            if node.open:
                size += len(node.label)
                left += node.below.values()
        return size


def _merged(batches: Iterator[pa.RecordBatch], largest: bool, close: bool, limit: int) -> Iterator[pa.RecordBatch]:
    """One row per distinct text (text, owner, copies), as far as a trie of `limit` bytes can hold them."""
    trie, out = OwnerTrie(largest), []

    def rows(found: list, settled: bool) -> pa.RecordBatch:
        texts, owners, copies = zip(*found)
        columns = [pa.array(texts, pa.binary()), pa.array(owners, pa.int64()), pa.array(copies, pa.int64())]
        columns.append(pa.array([settled] * len(found)))
        return pa.RecordBatch.from_arrays(columns, names=["text", "owner", "copies", "settled"])

    for batch in batches:
        for text, owner, copies in zip(*(column.to_pylist() for column in batch.columns)):
            if not trie.add(text, owner, copies):
                out.append((text, owner, copies))
            while trie.size > limit and (passed := list(trie.cut(close))):
                out += passed
            if len(out) >= _BATCH:
                yield rows(out, False)
                out = []
    if out:
        yield rows(out, False)
    out = []
    for found in trie.texts(trie.root):
        out.append(found)
        if len(out) == _BATCH:
            yield rows(out, True)
            out = []
    if out:
        yield rows(out, True)


def _plain(text: pa.Array) -> pa.Array:
    """Texts as bytes with A-Z as a-z; null is empty."""
    return pc.ascii_lower(pc.fill_null(text, "")).cast(pa.binary())


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(x).hexdigest() for x in _plain(batch.column(1)).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string())], names=["doc_id", "digest"])


def text_owners(docs: DataFrame, largest: bool = True, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Texts that several rows of `docs` (doc_id, text) hold: digest, keep_id, group_size."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones = (
            pa.RecordBatch.from_arrays(
                [_plain(b.column(1)), b.column(0), pa.array([1] * b.num_rows, pa.int64())], names=["text", "owner", "copies"]
            )
            for b in batches
        )
        return _merged(ones, largest, False, trie_bytes)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _merged(batches, largest, True, trie_bytes):
            settled = batch.column(3)[0].as_py()
            if settled:
                batch = batch.filter(pc.greater(batch.column(2), 1))
            texts = batch.column(0)
            digests = [hashlib.sha256(x).hexdigest() if settled else None for x in texts.to_pylist()]
            kept = pa.nulls(batch.num_rows, pa.binary()) if settled else texts
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.string()), kept, *batch.columns[1:]],
                names=["digest", "text", "owner", "copies", "settled"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(first, _TEXTS)
    found = None
    while True:
        dealt = texts.select("text", "owner", "copies").repartition(F.octet_length("text"), F.xxhash64("text"))
        passed = stage(dealt.mapInArrow(later, f"digest string, {_TEXTS}"), "text-owners")
        groups = passed.where("settled").select(
            "digest", F.col("owner").alias("keep_id"), F.col("copies").alias("group_size")
        )
        found = groups if found is None else found.unionByName(groups)
        texts = passed.where("NOT settled")
        if texts.isEmpty():
            return found


def find_copies(docs: DataFrame, largest: bool = True, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Which documents hold equal texts, and which one of them stays.

    Columns: doc_id, keep_id (largest id of the rows with that text, or smallest), group_size,
    kept (whether the row has that id), digest (SHA-256 of the text with A-Z as a-z, in hex).
    One row per row of `docs`; other columns play no part. A null text is an empty one. Rows
    without an id are counted but stay only if no row with their text has one; rows that
    repeat id and text share their fate. Texts of any length are compared whole.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    owners = text_owners(texts, largest, trie_bytes)
    rows = stage(texts.mapInArrow(_digests, "doc_id long, digest string"), "text-digests")
    # At most 1 / FREQUENT_SHARE groups reach that size, so their table is small on any corpus.
    frequent = F.col("group_size") >= max(2.0, FREQUENT_SHARE * rows.count())
    looked_up = rows.join(F.broadcast(owners.where(frequent)), "digest", "left")
    known = looked_up.where("group_size IS NOT NULL")
    others = looked_up.where("group_size IS NULL").select("digest", "doc_id")
    found = known.unionByName(others.join(owners.where(~frequent), "digest", "left"), allowMissingColumns=True)
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )
