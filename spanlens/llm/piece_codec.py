"""SentencePiece encoding and decoding of whole texts with a distinct-word table.

Every task keeps a table of the marked words it has met. The library segments and decodes
a distinct word once; texts are put together from the table by position, which gives the
same ids and the same text as running the library over the whole text. Models whose
pieces cross words, or whose normalizer changes more than spaces, run over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.carried import result_schema
from spanlens.llm.marked_words import MARK, WordCodes, crosses_words, encode_words, sums_by_text

#: Distinct words a task remembers before it starts a new table; bounds its memory.
TABLE_WORDS = 300_000
#: Texts handled at a time.
SLICE_ROWS = 256

_PROBE = "  a  ﬁ ½\té "


class PieceCodec:
    """Encodes and decodes batches of texts with one SentencePiece model."""

    def __init__(self, model: bytes, table_words: int = TABLE_WORDS):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        plain = self.model.normalize(_PROBE) == (" " + _PROBE).replace(" ", MARK)
        self.by_word = plain and not any(map(crosses_words, pieces))
        self.table_words = table_words
        self._clear()

    def _clear(self) -> None:
        self.codes = WordCodes()
        self.decoded: list[str] = []
        self.ids = np.empty(0, dtype=np.int32)
        self.starts = np.empty(0, dtype=np.int64)
        self.sizes = np.empty(0, dtype=np.int64)

    def _extend_table(self) -> None:
        """Segment and decode the words that were numbered since the last call."""
        new = list(islice(self.codes, len(self.decoded), None))
        if not new:
            return
        # The library puts one marker before every text, so a word is passed without its first.
        lone_marker = [self.model.piece_to_id(MARK)]
        encoded = [ids or lone_marker for ids in self.model.encode([w[1:] for w in new])]
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        first = len(self.ids)
        self.ids = np.concatenate([self.ids, np.array([i for ids in encoded for i in ids], dtype=np.int32)])
        self.starts = np.concatenate([self.starts, first + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.decoded += [" " + text for text in self.model.decode(encoded)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """All ids on end, the number of ids of each text, and the decoded texts."""
        if not self.by_word:
            encoded = self.model.encode(texts)
            sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
            return np.array([i for ids in encoded for i in ids], dtype=np.int32), sizes, self.model.decode(encoded)
        if len(self.codes) > self.table_words:
            self._clear()
        words, counts = encode_words(self.codes, texts)
        self._extend_table()
        sizes = self.sizes[words]
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(self.starts[words] - before, sizes)]
        decoded, at = [], 0
        for n in counts.tolist():
            decoded.append("".join([self.decoded[w] for w in words[at : at + n].tolist()])[1:])
            at += n
        return ids, sums_by_text(sizes, counts), decoded


def encode_pieces(docs: DataFrame, model_path: str | Path, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids and decoded text of every row: columns `key`, `token_ids`, `decoded`.

    A null text counts as empty and has no ids. Rows are returned one for one, so null or
    repeated keys stay as they are; an empty table gives an empty result. Other columns of
    the input are not read.
    """
    model = Path(model_path).read_bytes()  # half a megabyte, sent with the tasks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                ids, sizes, decoded = codec.encode(rows.column(1).to_pylist())
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.RecordBatch.from_arrays([rows.column(0), lists, pa.array(decoded, pa.string())], names=names)

    names = [key, "token_ids", "decoded"]
    source = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return source.mapInArrow(run, result_schema(docs, key, "token_ids array<int>, decoded string"))
