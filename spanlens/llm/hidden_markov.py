"""A hidden Markov language model of whole texts, trained on all of a corpus.

Tokens are the lower-cased (A-Z) words of a text and one end. The hidden states emit word
classes, and a class emits its words by their smoothed counts, so every text has an exact,
positive likelihood. Texts are stored in blocks with a dictionary of their words; counts
for the dictionaries come from one aggregate over the vocabulary of the corpus. Baum-Welch
runs over all blocks, and its expected counts are summed by Spark between the iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.marked_words import sums_by_text
from spanlens.llm.matching import bucket_count, pack, unpack
from spanlens.storage import stage

#: Hidden states, and classes that the words are dealt to by their last letters.
STATES, CLASSES = 6, 256
#: Baum-Welch ends when a pass over the corpus gains less than this log likelihood (natural) per token.
LEAST_GAIN = 0.002
#: What is added to every word count.
SMOOTHING = 0.1
#: Tokens that a stretch of a text adds to Baum-Welch, tokens read before and after them for
#: their context, and stretches that advance together.
STRETCH, CONTEXT, TOGETHER = 128, 24, 4096
#: Texts of a block.
BLOCK_ROWS = 2048

_BLOCK = (
    "block long, ids binary, known_ids binary, training binary, lengths binary, codes binary, words binary, "
    "classes binary, counts binary"
)


def _class_of(word: bytes) -> int:
    """Class of a word by its last three bytes; the end of a text has class 0."""
    return 1 + int.from_bytes(word[-3:], "little") * 2654435761 % (1 << 32) * (CLASSES - 1) // (1 << 32)


def _word_key(word: bytes) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Texts as numbers: `docs` has doc_id, training (boolean) and text; one row per block.

    `codes` are the words of all texts on end, each with its end as code 0; `words`,
    `classes` and `counts` (in training texts) describe the block's dictionary.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                dictionary: dict[bytes, int] = {b"": 0}
                texts = [t.lower().split() for t in rows.column(2).to_pylist()]
                codes = [[dictionary.setdefault(w, len(dictionary)) for w in t] for t in texts]
                lengths = np.array([len(t) + 1 for t in codes])
                flat = np.fromiter(chain.from_iterable(chain(t, (0,)) for t in codes), np.int64, int(lengths.sum()))
                training = rows.column(1).to_numpy(zero_copy_only=False).astype(bool)
                counts = np.bincount(flat, np.repeat(training, lengths), len(dictionary)).astype(np.int64)
                classes = np.array([0, *map(_class_of, list(dictionary)[1:])])
                keys = np.array([0, *map(_word_key, list(dictionary)[1:])], dtype=np.int64)
                known = rows.column(0).is_valid().to_numpy(zero_copy_only=False)
                ids = rows.column(0).fill_null(0).to_numpy()
                arrays = (ids, known, training, lengths, flat, keys, classes, counts)
                columns = [pa.array([block]), *(pa.array([pack(x)], pa.binary()) for x in arrays)]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _BLOCK.split(", ")])
                block += 1

    return docs.select("doc_id", "training", F.col("text").cast("binary")).mapInArrow(encode, _BLOCK)


def with_corpus_counts(blocks: DataFrame, buckets: int) -> tuple[DataFrame, np.ndarray]:
    """Replace each block's `counts` by `sums` over the whole corpus; also count the words of each class."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *packed in zip(*(batch.column(i).to_pylist() for i in range(4))):
                words, counts, classes = map(unpack, packed)
                to = (words.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                cuts = np.searchsorted(to[order], np.arange(buckets + 1))
                parts = [(b, order[cuts[b] : cuts[b + 1]]) for b in range(buckets) if cuts[b + 1] > cuts[b]]
                columns = [pa.array([b for b, _ in parts], pa.int32()), pa.array([block] * len(parts))]
                columns += [pa.array([pack(x[p]) for _, p in parts], pa.binary()) for x in (words, counts, classes)]
                columns.append(pa.array([pack(p) for _, p in parts], pa.binary()))
                names = ["bucket", "block", "words", "counts", "classes", "places"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    def add_up(rows: pa.Table) -> pa.Table:
        words, counts, classes = (
            [unpack(x) for x in rows.column(c).to_pylist()] for c in ("words", "counts", "classes")
        )
        _, first, group = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        sums = np.bincount(group, np.concatenate(counts)).astype(np.int64)
        distinct = np.bincount(np.concatenate(classes)[first[sums > 0]], minlength=CLASSES)
        cuts = np.cumsum([len(w) for w in words])[:-1]
        columns = [rows.column("block"), rows.column("places")]
        columns.append(pa.array([pack(x) for x in np.split(sums[group], cuts)], pa.binary()))
        # What holds for the whole bucket stands in one of its rows.
        columns.append(pa.array([pack(distinct), *[None] * (rows.num_rows - 1)], pa.binary()))
        return pa.table(columns, names=["block", "places", "sums", "distinct"])

    dealt = blocks.select("block", "words", "counts", "classes").mapInArrow(
        deal, "bucket int, block long, words binary, counts binary, classes binary, places binary"
    )
    counted = dealt.groupBy("bucket").applyInArrow(
        add_up, "block long, places binary, sums binary, distinct binary"
    )
    counted = stage(counted, "word-counts")
    answers = counted.groupBy("block").agg(F.collect_list(F.struct("places", "sums")).alias("sums"))
    distinct = _summed(counted.where("distinct IS NOT NULL").select("distinct"), lambda words: words.astype(float))
    joined = blocks.drop("counts", "words").join(answers, "block")
    return joined, distinct if len(distinct) else np.zeros(CLASSES)


def _counts(sums: list[dict]) -> np.ndarray:
    """Corpus counts of a block's dictionary from the answers of the buckets."""
    places = np.concatenate([unpack(x["places"]) for x in sums])
    counts = np.empty(len(places), dtype=np.int64)
    counts[places] = np.concatenate([unpack(x["sums"]) for x in sums])
    return counts


class WordStates:
    """The hidden Markov chain over word classes."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.emits = start, moves, emits

    @staticmethod
    def initial(classes: np.ndarray, states: int = STATES) -> WordStates:
        """States near the class frequencies, told apart by fixed random weights."""
        rng = np.random.default_rng(5)
        emits = (classes + 1) * rng.uniform(0.2, 1.8, (states, len(classes)))
        moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return WordStates(np.full(states, 1 / states), moves, emits / emits.sum(axis=1, keepdims=True))

    @staticmethod
    def from_counts(start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> WordStates:
        """Maximum likelihood with a little added to every count."""

        def shares(x: np.ndarray) -> np.ndarray:
            return (x + 0.01) / (x + 0.01).sum(axis=-1, keepdims=True)

        return WordStates(shares(start), shares(moves), shares(emits))

    def forward(self, classes: np.ndarray, lengths: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Natural log likelihood of each sequence by the scaled forward recursion.

        Sequences stand on end in `classes`, longest first; all advance together. Arrays hold a
        row for each state, so that numpy works along the many sequences.
        """
        starts = np.cumsum(lengths) - lengths
        running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        logs = np.zeros(len(lengths))
        state = np.repeat(self.start[:, None], len(lengths), axis=1)
        for t, n in enumerate(running.tolist()):
            seen = self.emits.take(classes[starts[:n] + t], axis=1)
            state = (self.moves.T @ state[:, :n] if t else state) * seen
            scale = state.sum(axis=0)
            state /= scale
            logs[:n] += np.log(scale)
            if tape is not None:
                tape.append((state, seen, scale))
        return logs

    def expected_counts(
        self, classes: np.ndarray, lengths: np.ndarray, lead: np.ndarray, upto: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected starts, moves and emissions, by the forward and backward recursions.

        Of every sequence, the tokens from `lead` to before `upto` count, with the moves that
        lead to them; the others are context. A sequence without a lead begins a text. Also
        returns the log likelihood of the tokens that count.
        """
        tape: list = []
        self.forward(classes, lengths, tape)
        starts, k = np.cumsum(lengths) - lengths, len(self.start)
        moves, emits = np.zeros((k, k)), np.zeros(self.emits.shape)
        after, gained = np.ones((k, 0)), 0.0
        for t in range(len(tape) - 1, -1, -1):
            state, _, scale = tape[t]
            n = len(scale)
            back = np.ones((k, n))
            if t + 1 < len(tape):
                _, seen, next_scale = tape[t + 1]
                m = len(next_scale)
                weighed = seen * after / next_scale
                back[:, :m] = self.moves @ weighed
                moves += (state[:, :m] * ((lead[:m] <= t + 1) & (t + 1 < upto[:m]))) @ weighed.T
            counts = (lead[:n] <= t) & (t < upto[:n])
            chance = state * back * counts
            gained += float(np.log(scale) @ counts)
            at = classes[starts[:n] + t]
            for j in range(k):
                emits[j] += np.bincount(at, chance[j], emits.shape[1])
            after = back
        # Only sequences without a lead count their first token, and these begin a text.
        return chance.sum(axis=1), moves * self.moves, emits, gained


def _longest_first(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of sequences by falling length, and the token order that goes with it."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    before = np.cumsum(sizes) - sizes
    return order, np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def _stretches(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into stretches: first token with context, length with context, and which tokens count."""
    counts = -(-lengths // STRETCH)
    nth = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    begin, size = np.repeat(np.cumsum(lengths) - lengths, counts), np.repeat(lengths, counts)
    first = np.maximum(nth * STRETCH - CONTEXT, 0)
    lead = nth * STRETCH - first
    upto = np.minimum((nth + 1) * STRETCH, size) - first
    return begin + first, np.minimum((nth + 1) * STRETCH + CONTEXT, size) - first, lead, upto


def _summed(blocks: DataFrame, counts) -> np.ndarray:
    """Add up one array of numbers per block across the cluster; the sum is small and fixed in size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for i in range(batch.num_rows):
                part = counts(*(unpack(column[i].as_py()) for column in batch.columns))
                total = part if total is None else total + part
        if total is not None:
            places = np.arange(len(total), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total)], names=["place", "n"])

    rows = blocks.mapInArrow(run, "place int, n double").groupBy("place").agg(F.sum("n")).collect()
    return np.array([n for _, n in sorted(rows)])


def fit_states(blocks: DataFrame, least_gain: float = LEAST_GAIN) -> tuple[WordStates, np.ndarray]:
    """Baum-Welch over the training texts of all blocks; also returns the tokens of each class.

    Texts are learned in stretches, so that thousands advance together. Every token and every
    move between two tokens counts once, and starts are counted where texts begin. Passes go on
    until one gains less than `least_gain` per token.
    """

    def classes_of(training: np.ndarray, lengths: np.ndarray, codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        return classes[codes[np.repeat(training, lengths).astype(bool)]]

    def tokens(*block: np.ndarray) -> np.ndarray:
        return np.bincount(classes_of(*block), minlength=CLASSES).astype(float)

    blocks = blocks.select("training", "lengths", "codes", "classes")
    mass = _summed(blocks, tokens)
    if not len(mass):
        mass = np.zeros(CLASSES)
    model = WordStates.initial(mass)
    before, gain = -np.inf, np.inf
    while mass.sum() and gain >= least_gain:

        def expected(*block: np.ndarray, model: WordStates = model) -> np.ndarray:
            total = np.zeros(STATES * (1 + STATES + CLASSES) + 1)
            stretches, seen = _stretches(block[1][block[0].astype(bool)]), classes_of(*block)
            for at in range(0, len(stretches[0]), TOGETHER):
                first, sizes, lead, upto = (x[at : at + TOGETHER] for x in stretches)
                order = np.argsort(-sizes, kind="stable")
                first, sizes = first[order], sizes[order]
                tokens = np.arange(int(sizes.sum())) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                counts = model.expected_counts(seen[tokens], sizes, lead[order], upto[order])
                total += np.concatenate([np.ravel(c) for c in counts])
            return total

        start, moves, emits, (likelihood,) = np.split(
            _summed(blocks, expected), np.cumsum([STATES, STATES * STATES, STATES * CLASSES])
        )
        gain, before = likelihood / mass.sum() - before, likelihood / mass.sum()
        model = WordStates.from_counts(start, moves.reshape(STATES, STATES), emits.reshape(STATES, CLASSES))
    return model, mass


def score_texts(docs: DataFrame, training: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every row under a model of the rows where the boolean column `training` holds.

    Columns: `key` (as a long), `n_tokens`, `n_known` (tokens with a training count),
    `train_tokens`, `base_score` (log10 under smoothed word counts) and `score` (log10 under
    the hidden Markov model). A null text is empty and has one token, its end. Rows are
    returned one for one; null or repeated keys stay as they are.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("doc_id"),
        F.coalesce(F.col(training), F.lit(False)).alias("training"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    blocks = stage(encode_blocks(rows), "word-blocks")
    model, mass = fit_states(blocks)
    counted, distinct = with_corpus_counts(blocks, bucket_count(rows))
    total = int(mass.sum())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, known, lengths, codes, classes = (
                    unpack(row[c]) for c in ("ids", "known_ids", "lengths", "codes", "classes")
                )
                counts = _counts(row["sums"])
                share = np.log10((counts + SMOOTHING) / (total + SMOOTHING * (distinct.sum() + 1)))
                # Within a class, words share its tokens, with one more word for all unknown ones.
                within = np.log10((counts + SMOOTHING) / (mass + SMOOTHING * (distinct + 1))[classes])
                order, tokens = _longest_first(lengths)
                hidden = np.empty(len(lengths))
                hidden[order] = model.forward(classes[codes[tokens]], lengths[order]) / np.log(10)
                seen = sums_by_text((counts > 0).astype(np.int64)[codes], lengths)
                columns = [pa.array(ids, mask=known == 0), pa.array(lengths), pa.array(seen)]
                columns += [pa.array(np.full(len(ids), total)), pa.array(sums_by_text(share[codes], lengths))]
                columns.append(pa.array(hidden + sums_by_text(within[codes], lengths)))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kinds = f"`{key}` long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return counted.mapInArrow(score, kinds)
