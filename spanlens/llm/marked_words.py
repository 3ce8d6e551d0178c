"""Texts as marked words: each run of spaces together with the word that follows it.

Subword vocabularies mark a space with U+2581. When no piece holds a marker after another
character, no piece crosses from one marked word into the next, so a text can be
segmented word by word and each distinct word needs the work only once.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np

MARK = "▁"
_MARKED_WORD = re.compile(f"[ {MARK}]+[^ {MARK}]*")


def crosses_words(piece: str) -> bool:
    """Whether a vocabulary piece reaches from one marked word into the next."""
    return MARK in piece.lstrip(MARK)


def split_marked(text: str) -> list[str]:
    """The marked words of a text, which gets one leading marker; an empty text has none."""
    return _MARKED_WORD.findall(" " + text) if text else []


class WordCodes(dict):
    """Numbers distinct words in order of first use."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


def encode_words(codes: WordCodes, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all marked words of `texts` on end, and how many each text has."""
    words = [split_marked(t) for t in texts]
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = np.fromiter(
        map(codes.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=int(counts.sum())
    )
    return flat, counts


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, where text i owns the next counts[i] values."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
