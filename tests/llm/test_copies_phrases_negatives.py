"""Exact copies, collocations and hard negatives against brute force on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from spanlens.llm import hard_negatives as mining
from spanlens.llm import queries
from spanlens.llm.exact_copies import OwnerTrie, find_copies
from spanlens.llm.hard_negatives import hard_negatives
from spanlens.llm.phrases import collocations, frequent_phrases


def lowered(text):
    return re.sub("[A-Z]", lambda x: x[0].lower(), text or "")


def made_up_texts():
    """Copies in other case, texts that begin alike, blanks, odd characters, one very long text."""
    rng = random.Random(5)
    stems = ["", "a", "ab", "abc", "É", "é", "x" * 400, "x" * 401, "\x00", "日本", " ", "long " * 40000]
    texts = [None, *stems]
    for _ in range(300):
        text = rng.choice(stems[:10]) + rng.choice(stems[:10]) * rng.randint(0, 2)
        texts.append(text.upper() if rng.random() < 0.3 and text.isascii() else text)
    return texts


@pytest.mark.parametrize("trie_bytes", [300, 1 << 20])
@pytest.mark.parametrize("largest", [True, False])
def test_copies_equal_brute_force(spark, trie_bytes, largest):
    rows = [(i, t, "clash") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[lowered(text)].append(i)
    found = {r["doc_id"]: r for r in find_copies(docs, largest, trie_bytes).collect()}
    assert len(found) == len(rows)
    for text, ids in groups.items():
        keep = max(ids) if largest else min(ids)
        for i in ids:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(ids), i == keep)
            assert row["digest"] == hashlib.sha256(text.encode()).hexdigest()


def test_copies_with_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(7, "A"), (7, "a"), (None, "a"), (None, "b"), (3, "c")], "doc_id long, text string")
    found = sorted(find_copies(docs).select("doc_id", "keep_id", "group_size", "kept").collect(), key=str)
    assert [tuple(r) for r in found] == [
        (3, 3, 1, True), (7, 7, 3, True), (7, 7, 3, True), (None, 7, 3, False), (None, None, 1, True)
    ]
    assert find_copies(docs.where("doc_id = 0")).count() == 0


def test_a_closed_subtree_takes_no_more_texts():
    trie = OwnerTrie(largest=True)
    for text in (b"aaaa1", b"aaaa2", b"b"):
        assert trie.add(text, 1, 1)
    assert {x[0] for x in trie.cut(close=True)} == {b"aaaa1", b"aaaa2"}
    assert not trie.add(b"aaaa1", 2, 1) and not trie.add(b"aaaa9", 2, 1)
    assert trie.add(b"aab", 3, 1) and trie.add(b"b", 3, 1)
    assert sorted(trie.texts(trie.root)) == [(b"aab", 3, 1), (b"b", 3, 2)]


def counted_phrases(docs):
    counts = defaultdict(Counter)
    for _, text, lang in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", lowered(text)):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und"][""] += len(words)
            for size in range(1, 6):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][" ".join(words[at : at + size])] += 1
    return counts


def best_phrases(counts, least, best):
    out = []
    for lang, found in counts.items():
        n, ranked = found[""], []
        often = {p: a for p, a in found.items() if a >= least and " " in p}
        for phrase, a in often.items():
            if any(f" {phrase} " in f" {q} " and q != phrase and b >= a for q, b in often.items()):
                continue
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = found[" ".join(words[:k])], found[" ".join(words[k:])]
                cuts.append((1000 * a * n // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, phrase.encode(), phrase, left, right))
        for rank, (score, a, _, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, phrase, -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("shard_bytes, bits", [(24 << 20, 1 << 26), (2000, 1 << 26), (2000, 1 << 15)])
def test_phrases_equal_brute_force(spark, shard_bytes, bits):
    rng = random.Random(8)
    words = ["new", "York", "é", "of", "the", "日", "x-y", "a\x1cb"]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]
    rows = [(0, None, "en"), (1, "", None), (2, " \t.", "xx"), (3, "of the " * 3000, "en")]
    for i in range(4, 300):
        text = "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60)))
        rows.append((i, text + rng.choice(["New York City", "in the new york"]), rng.choice(["en", "fr", None])))
    docs = spark.createDataFrame(rows, "grouped long, text string, lang string").repartition(4)
    found = frequent_phrases(docs, least=12, shard_bytes=shard_bytes, bits=bits)
    counts = counted_phrases(rows)
    expected = {(g, p): a for g, c in counts.items() for p, a in c.items() if a >= 12 or not p}
    assert {(r["lang"], r["phrase"]): r["count"] for r in found.collect()} == expected
    best = collocations(found, best=25)
    assert best.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, best.collect())) == best_phrases(counts, 12, 25)


def test_phrases_of_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations(frequent_phrases(docs, least=1), best=5).count() == 0


def test_scores_of_phrases_are_exact(spark):
    big = 10**13
    rows = [("en", "", big), ("en", "a b", big // 3), ("en", "a", big // 2 + 1), ("en", "b", big // 2 - 7)]
    found = collocations(spark.createDataFrame(rows, "lang string, phrase string, count long"), best=5).first()
    assert found["score"] == 1000 * (big // 3) * big // ((big // 2 + 1) * (big // 2 - 7))


def brute_negatives(rows, anchors, positives, negatives):
    """Scores of all pairs with whole numbers of any size."""
    rows = {(i, tuple(int(np.floor(256 * float(x))) for x in v), y) for i, v, y in rows}
    out = set()
    for a, va, ya in [x for x in rows if x[0] in anchors]:
        scored = sorted((-sum(p * q for p, q in zip(va, v)), i, y) for i, v, y in rows if i != a and len(v) == len(va))
        for ps, p, _ in [x for x in scored if x[2] == ya][:positives]:
            near = [(s, i) for s, i, y in scored if y != ya and 80 * -ps <= 100 * -s <= 100 * -ps][:negatives]
            out |= {(a, p, rank, i, -ps, -s) for rank, (s, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("block", [2, 1000])
def test_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    good = [(i, (centres[i % 6] + rng.normal(size=12) * 0.4).tolist(), int(rng.integers(0, 3))) for i in range(400)]
    # Ties, a zero vector, opposite vectors, long vectors, other numbers of components.
    good += [(400 + i, good[i][1], i % 3) for i in range(0, 60)]
    good += [(500, [0.0] * 12, 1), (501, [-x for x in good[0][1]], 1), (502, [x * 1e6 for x in good[0][1]], 0)]
    good += [(510 + i, [1.0 + i, 2.0], i % 2) for i in range(6)] + [(520, [], 0), (521, [], 1)]
    odd = [(0, None, 1), (601, [float("nan")] * 12, 0), (602, [None] + [0.5] * 11, 0), (603, good[0][1], None)]
    odd += [(None, good[0][1], 0), (604, [float("inf")] * 12, 0), good[7], good[7]]
    schema = "vec_id long, embedding array<double>, label int, id string"
    table = spark.createDataFrame([(*r, "clash") for r in good + odd], schema).repartition(3)
    anchors = {*range(0, 400, 10), 500, 501, 502, 510, 520}
    found = hard_negatives(table, table.where(table.vec_id.isin(anchors)))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and len(got) > 100
    assert set(got) == brute_negatives(good, anchors, 5, 5)


def test_negatives_of_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table, table).count() == 0


def table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def test_copies_of_whole_tables(spark, sf_small):
    texts = table(spark, sf_small, "documents", "doc_id", "text")
    groups = defaultdict(list)
    for i, text in texts:
        groups[lowered(text)].append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    found = queries.document_copies(spark, sf_small)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in found.collect()} == expected


def test_phrases_of_whole_tables(spark, sf_small):
    counts = counted_phrases(table(spark, sf_small, "documents", "doc_id", "text", "lang"))
    found = [tuple(r) for r in queries.document_phrases(spark, sf_small).collect()]
    assert found and sorted(found) == best_phrases(counts, 100, 2000)


def test_negatives_of_whole_tables_use_moved_labels(spark, sf_small):
    rows = table(spark, sf_small, "embeddings", "vec_id", "embedding", "label")
    rows = [(i, v, (y + 1) % 10 if i % 7 == 0 else y) for i, v, y in rows if v is not None and y is not None]
    expected = brute_negatives(rows, {i for i, _, _ in rows if i % 100 == 0}, 5, 5)
    found = queries.label_confusions(spark, sf_small)
    assert found.columns[:3] == ["anchor_id", "positive_id", "rank"]
    assert expected and {tuple(r) for r in found.collect()} == expected
