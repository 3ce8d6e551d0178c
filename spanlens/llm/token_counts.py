"""Count the tokens a unigram tokenizer would make, without making them.

An Aho-Corasick automaton lists every vocabulary piece that occurs in a marked word. A
Viterbi pass over the word then carries only two numbers per position: the best score and
the number of pieces on that path. Ties and unknown characters follow the tokenizer: a
later start replaces an earlier one only with a strictly better score, an unknown character
costs ten more than the worst piece, and neighbouring unknown characters are one token.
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
TABLE_WORDS = 500_000
#: Texts handled at a time.
SLICE_ROWS = 256
#: What an unknown character costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0


def load_vocabulary(model_path: str | Path) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    return {
        model.id_to_piece(i): model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))
    }


class PieceCounter:
    """Counts pieces of marked words on the best-scoring path."""

    def __init__(self, vocabulary: dict[str, float]):
        import ahocorasick

        if any(map(crosses_words, vocabulary)):
            raise ValueError("the vocabulary has pieces that cross from one word into the next")
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.codes = WordCodes()
        self.pieces = np.empty(0, dtype=np.int64)

    def count_word(self, word: str) -> int:
        """Number of tokens on the best path through one marked word."""
        matches: list[list] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            matches[end].append(match)
        scores, counts, unknown = [0.0], [0], [False]
        for end, found in enumerate(matches):
            best, start = None, end
            single = False
            for length, score in sorted(found, reverse=True):  # earliest start first
                single = single or length == 1
                total = scores[end + 1 - length] + score
                if best is None or total > best:
                    best, start = total, end + 1 - length
            lost = False
            if not single and (best is None or scores[end] + self.unknown > best):
                best, start, lost = scores[end] + self.unknown, end, True
            scores.append(best)
            counts.append(counts[start] + (not (lost and unknown[start])))
            unknown.append(lost)
        return counts[-1]

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of every text."""
        if len(self.codes) > TABLE_WORDS:
            self.codes, self.pieces = WordCodes(), self.pieces[:0]
        words, counts = encode_words(self.codes, texts)
        new = [self.count_word(w.replace(" ", MARK)) for w in islice(self.codes, len(self.pieces), None)]
        self.pieces = np.concatenate([self.pieces, np.array(new, dtype=np.int64)])
        return sums_by_text(self.pieces[words], counts)


def count_tokens(docs: DataFrame, vocabulary: dict[str, float], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Number of unigram tokens of every row: columns `key`, `n_tokens`.

    A null or empty text has no tokens. Rows are returned one for one, so null or repeated
    keys stay as they are; other columns of the input are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                counts = pa.array(counter.count(rows.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([rows.column(0), counts], names=[key, "n_tokens"])

    source = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return source.mapInArrow(run, result_schema(docs, key, "n_tokens long"))
