"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text as UTF-8 bytes in both directions, labels every byte with language
probabilities, and a document gets the mean over all its bytes. Texts are cut into windows
so that thousands of them advance together; every byte of every text is labelled. The gates
use the rational squash x / (1 + |x|), which is several times cheaper than tanh.

Training is backpropagation through time in numpy on a bounded sample of labelled rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.carried import result_schema
from spanlens.llm.labelled_sample import sample_per_label

#: Labelled documents per language that the fit may use; their texts are read whole.
FIT_ROWS_PER_LANGUAGE = 400
#: Bytes of a window, in training and in prediction.
WINDOW = 128
#: Windows that advance together.
BATCH = 1024
UNDETERMINED = "und"


def _squash(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """x / (1 + |x|) and its slope."""
    d = 1.0 / (1.0 + np.abs(x))
    return x * d, d * d


class ByteNetwork:
    """Two gated recurrent layers, one per reading direction, under a softmax per byte."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights = {}
        for side in "fb":
            self.weights["in_" + side] = rng.normal(0, 0.5, (3 * hidden, 256)).astype(np.float32)
            self.weights["rec_" + side] = rng.normal(0, 0.3, (3 * hidden, hidden)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.3, (len(languages), 2 * hidden)).astype(np.float32)
        self.weights["bias"] = np.zeros((len(languages), 1), dtype=np.float32)

    def _read(self, side: str, steps: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Hidden states after each byte; steps is (time, window)."""
        k, time, width = self.hidden, *steps.shape
        into, rec = self.weights["in_" + side], self.weights["rec_" + side]
        by_byte = np.ascontiguousarray(into.T)
        states = np.empty((time, k, width), dtype=np.float32)
        h = np.zeros((k, width), dtype=np.float32)
        for t in range(time) if side == "f" else range(time - 1, -1, -1):
            x = by_byte[steps[t]].T
            u = rec @ h
            gates, gates_slope = _squash(x[: 2 * k] + u[: 2 * k])
            gates = 0.5 * gates + 0.5
            keep, reset = gates[:k], gates[k:]
            new, new_slope = _squash(x[2 * k :] + reset * u[2 * k :])
            if tape is not None:
                tape.append((t, h, u[2 * k :], gates, 0.5 * gates_slope, new, new_slope))
            h = new + keep * (h - new)
            states[t] = h
        return states

    def label(self, steps: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte: (time, language, window)."""
        k, out = self.hidden, self.weights["out"]
        logits = out[:, :k] @ self._read("f", steps) + out[:, k:] @ self._read("b", steps) + self.weights["bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def gradients(self, steps: np.ndarray, targets: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Backpropagation through time of the mean cross-entropy over all bytes."""
        k, w = self.hidden, self.weights
        tapes: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._read(s, steps, tapes[s]) for s in "fb"], axis=1)
        logits = w["out"] @ states + w["bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        at = np.arange(steps.shape[1])
        loss = float(-np.log(error[:, targets, at] + 1e-9).mean())
        error[:, targets, at] -= 1.0
        error /= steps.size
        grads = {name: np.zeros_like(v) for name, v in w.items()}
        grads["out"] = np.einsum("tlb,thb->lh", error, states, optimize=True)
        grads["bias"] = error.sum(axis=(0, 2))[:, None]
        above = w["out"].T @ error
        for i, side in enumerate("fb"):
            rec, back = w["rec_" + side], np.zeros((k, steps.shape[1]), dtype=np.float32)
            for t, before, u_new, gates, gates_slope, new, new_slope in reversed(tapes[side]):
                keep, reset = gates[:k], gates[k:]
                back = back + above[t, i * k : (i + 1) * k]
                d_new = back * (1 - keep) * new_slope
                d_gates = np.concatenate([back * (before - new), d_new * u_new]) * gates_slope
                d_in = np.concatenate([d_gates, d_new])
                d_rec = np.concatenate([d_gates, d_new * reset])
                grads["rec_" + side] += d_rec @ before.T
                one_hot = np.zeros((steps.shape[1], 256), dtype=np.float32)
                one_hot[at, steps[t]] = 1.0
                grads["in_" + side] += d_in @ one_hot
                back = back * keep + rec.T @ d_rec
        return grads, loss

    def fit(self, windows: np.ndarray, targets: np.ndarray, least_updates: int = 160, batch: int = 256) -> ByteNetwork:
        """Adam on batches of equally long windows; windows is (window, time).

        Every window is learned once in random order, and all of them again while there have been
        fewer than `least_updates` batches.
        """
        rng = np.random.default_rng(11)
        batches = -(-len(windows) // batch)
        rounds = -(-least_updates // batches)
        order = [part for _ in range(rounds) for part in np.array_split(rng.permutation(len(windows)), batches)]
        mean = {n: np.zeros_like(v) for n, v in self.weights.items()}
        square = {n: np.zeros_like(v) for n, v in self.weights.items()}
        for step, pick in enumerate(order, 1):
            grads, _ = self.gradients(windows[pick].T, targets[pick])
            rate = 0.02 * (1 - step / (len(order) + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for name, g in grads.items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                self.weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
        return self

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all bytes of each text that is not empty."""
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        data = np.frombuffer(b"".join(texts) + b" " * WINDOW, dtype=np.uint8)
        counts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        first = (np.cumsum(sizes) - sizes)[owner] + nth * WINDOW
        inside = np.minimum(sizes[owner] - nth * WINDOW, WINDOW)
        sums = np.zeros((len(texts), len(self.languages)))
        clock = np.arange(WINDOW)[:, None]
        for at in range(0, len(owner), BATCH):
            part = slice(at, at + BATCH)
            valid = clock < inside[part]
            steps = np.where(valid, data[first[part] + clock], 32)
            chances = np.einsum("tlb,tb->bl", self.label(steps), valid.astype(np.float32))
            np.add.at(sums, owner[part], chances)
        return sums / sizes[:, None]


def _fold_case(texts: list[str]) -> list[bytes]:
    return [t.encode().lower() for t in texts]


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    rows_per_language: int = FIT_ROWS_PER_LANGUAGE,
) -> ByteNetwork:
    """Train a network on at most about `rows_per_language` texts of each language.

    The chosen texts are cut into windows, and all windows are learned. Rows without text or
    language are not used; without any others, the network knows no language.
    """
    usable = labelled.select(key, text, label).where(F.length(text) > 0)
    rows = sample_per_label(usable, label, key, rows_per_language).select(text, label).collect()
    languages = sorted({r[1] for r in rows})
    if not languages:
        return ByteNetwork([])
    texts = sorted((_fold_case([t])[0], x) for t, x in rows)
    counts = [-(-len(t) // WINDOW) for t, _ in texts]
    data = b"".join(t.ljust(n * WINDOW) for (t, _), n in zip(texts, counts))
    windows = np.frombuffer(data, dtype=np.uint8).reshape(-1, WINDOW)
    targets = np.repeat([languages.index(x) for _, x in texts], counts)
    return ByteNetwork(languages).fit(windows, targets)


def identify_languages(docs: DataFrame, network: ByteNetwork, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Language of every row: columns `key`, `lang_pred`, `score` (its mean probability).

    A text that is null or has no letter is `und` with score 0, and so is every text if the
    network knows no language. Rows are returned one for
    one; null or repeated keys stay as they are.
    """
    model = pickle.dumps(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = pickle.loads(model)
        names = np.array([*net.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                rows = batch.slice(at, BATCH)
                texts = rows.column(1).to_pylist()
                known = [i for i, t in enumerate(texts) if t is not None]
                best = np.full(len(texts), len(names) - 1)
                score = np.zeros(len(texts))
                if known and net.languages:
                    chances = net.score(_fold_case([texts[i] for i in known]))
                    best[known], score[known] = chances.argmax(axis=1), np.minimum(chances.max(axis=1), 1.0)
                columns = [rows.column(0), pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "lang_pred", "score"])

    readable = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return docs.select(F.col(key), readable.alias("text")).mapInArrow(
        run, result_schema(docs, key, "lang_pred string, score double")
    )
