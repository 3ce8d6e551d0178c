"""Exact removal of repeated word passages, found at difference-cover anchors.

Only words at cover positions (modulo a period) start an anchor. For any two positions of a
match there is a shift under one period that takes both to cover positions, so a match of 50
words always shares an aligned anchor of 20 words. Shared anchors extend to the 50-word
windows that hold them; of these, the ones that start in an earlier document are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.llm.matching import (
    Block,
    Found,
    Places,
    bucket_count,
    ragged,
    settled,
    shared_spans,
    with_digest,
    with_known_spans,
    with_spans,
)
from spanlens.llm.rolling import range_hashes, window_hashes
from spanlens.storage import stage

#: Every difference modulo 31 is a difference of two of these.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Words of a passage that counts as repeated.
MATCH_WORDS = 50
_NONE = np.empty(0, dtype=np.int64)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of bytes that are not ASCII white space."""
    solid = np.zeros(len(data) + 2, dtype=np.int8)
    solid[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    turns = np.diff(solid)
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block, and where each document's words start (and end)."""
    # Documents are read with a space after each, so that no word reaches into the next.
    starts, ends = word_bounds(block.data)
    return range_hashes(block.data, starts, ends), np.searchsorted(starts, block.offsets)


def _inside(starts: np.ndarray, size: int, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that stay within one document, and that document."""
    doc = np.searchsorted(offsets, starts, side="right") - 1
    fits = starts + size <= offsets[doc + 1]
    return starts[fits], doc[fits]


def repeated_passages(docs: DataFrame, match_words: int = MATCH_WORDS) -> DataFrame:
    """Word spans of `with_digest` rows that also start in a document with a smaller id."""
    anchor = match_words - PERIOD + 1
    if anchor < 2:
        raise ValueError(f"matches need at least {PERIOD + 1} words")

    def anchors(block: Block) -> Found:
        words, offsets = _words(block)
        at = np.arange(max(0, len(words) - anchor + 1))
        at, doc = _inside(at, anchor, offsets)
        chosen = np.isin((at - offsets[doc]) % PERIOD, COVER)
        at, doc = at[chosen], doc[chosen]
        keys = window_hashes(words, anchor)[at].view(np.int64)
        shared, ask = settled(keys, block.ids[doc], earlier=False)
        places = Places(keys[ask], at[ask], _NONE, _NONE, _NONE)
        return Found(offsets, places, at[shared] - PERIOD + 1, np.full(len(shared), PERIOD))

    def elsewhere(places: Places, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, _ = settled(places.keys, source, earlier=False)
        return row, np.full(len(row), 1 - PERIOD), np.full(len(row), PERIOD)

    def windows(block: Block) -> Found:
        words, offsets = _words(block)
        spans = [np.array(x).reshape(-1, 2) for x in block.marks]
        doc = np.repeat(np.arange(len(spans)), [len(x) for x in spans])
        spans = np.concatenate(spans)
        at, doc = _inside(ragged(spans[:, 0] + offsets[doc], spans[:, 1]), match_words, offsets)
        keys = window_hashes(words, match_words)[at].view(np.int64)
        shared, ask = settled(keys, block.ids[doc], earlier=True)
        places = Places(keys[ask], at[ask], block.ids[doc][ask], _NONE, _NONE)
        return Found(offsets, places, at[shared], np.full(len(shared), match_words))

    def earlier(places: Places, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, _ = settled(places.keys, places.owners, earlier=True)
        return row, np.zeros(len(row), dtype=np.int64), np.full(len(row), match_words)

    buckets = bucket_count(docs)
    spaced = docs.withColumn("text", F.concat("text", F.lit(b" ")))
    extended = stage(shared_spans(spaced, anchors, elsewhere, buckets), "shared-anchors")
    marks = F.arrays_zip("at", "size").alias("marks")
    marked = with_spans(docs, extended.select("doc_id", "digest", marks))
    marked = marked.select("doc_id", "digest", F.concat("text", F.lit(b" ")).alias("text"), flat_marks("marks"))
    return shared_spans(marked, windows, earlier, buckets)


def flat_marks(marks: str | Column) -> Column:
    """Spans as one flat array of positions and sizes by turns."""
    return F.flatten(F.transform(marks, lambda m: F.array(m["at"], m["size"]))).alias("marks")


def remove_repeated_words(
    docs: DataFrame, text: str = "text", key: str = "doc_id", match_words: int = MATCH_WORDS
) -> DataFrame:
    """Texts without the word passages that an earlier document also holds.

    Columns: `key` (as a long), `n_words`, `n_removed`, `kept` (remaining words joined by
    one space). Every row is returned. A null text has no words. Rows with the same id, or a
    null one, are not earlier than each other: they lose nothing to one another, and rows
    with a null id keep all words and take none from others.
    """
    rows = with_digest(docs, text, key)
    marked = with_known_spans(rows, lambda known: repeated_passages(known, match_words))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for data, at, size in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                words = data.split()
                totals.append(len(words))
                for start, n in zip(reversed(at or ()), reversed(size or ())):
                    del words[start : start + n]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
            columns.append(pa.array(kept, pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[key, "n_words", "n_removed", "kept"])

    return marked.select("doc_id", "text", "at", "size").mapInArrow(cut, f"`{key}` long, n_words long, n_removed long, kept string")
