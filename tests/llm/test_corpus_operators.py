"""Corpus operators against brute force on small made-up rows, odd ones among them."""

import math
import os
import random
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from spanlens.llm import hidden_markov, nearest_vectors, shingle_join, suffix_dedup
from spanlens.llm.components import connected_components
from spanlens.llm.decontamination import benchmark_windows, find_passages, without_passages
from spanlens.llm.hidden_markov import score_texts
from spanlens.llm.labelled_sample import fold_of
from spanlens.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from spanlens.llm.nearest_vectors import nearest
from spanlens.llm.piece_codec import encode_pieces
from spanlens.llm.quality import fit_quality, score_quality
from spanlens.llm.shingle_join import rare_shingles, similar_documents
from spanlens.llm.substring_dedup import remove_repeated_words
from spanlens.llm.suffix_dedup import remove_repeated_bytes
from spanlens.llm.token_counts import count_tokens, load_vocabulary

SCHEMA = "doc_id long, text string, words string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, blanks, odd characters, one very long."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß日", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passage, base = prose(70), prose(120)
    out = [None, "", " ", "\t\n", "a", "a", "▁ x  y ", "<0x0A> \x00 ﬁ½", "A b\vc", "z" * 300, "z" * 280]
    out += [" ".join(prose(rng.randint(1, 150))) for _ in range(30)]
    out += [" ".join(prose(20) + passage[: rng.randint(45, 70)] + prose(9)) for _ in range(12)]
    for _ in range(12):
        near = list(base)
        near[rng.randrange(120)] = "edited"
        out.append(" ".join(near))
    return [*out, out[-1], out[-1], " ".join(prose(9000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], (None, texts[20], None)], SCHEMA).repartition(3)


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert None in rows
    return rows


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_codec_equals_the_library(docs, texts, model_path):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    found = by_id(encode_pieces(docs, model_path))
    for i, text in enumerate(texts):
        ids = model.encode(text or "")
        assert (found[i]["token_ids"], found[i]["decoded"]) == (ids, model.decode(ids)), i


def test_token_counts_equal_the_tokenizer(docs, texts, model_path):
    vocabulary = load_vocabulary(model_path)
    tokenizer = Tokenizer(models.Unigram([("<unk>", min(vocabulary.values())), *vocabulary.items()], 0, False))
    found = by_id(count_tokens(docs, vocabulary))
    for i, text in enumerate(texts):
        marked = "▁" + text.replace(" ", "▁") if text else ""
        assert found[i]["n_tokens"] == len(tokenizer.encode(marked).ids), i


def removed_units(texts, split, size):
    """Units covered by a window that an earlier text also has."""
    first, marks = {}, []
    units = [split(t or "") for t in texts]
    for i, own in enumerate(units):
        mark = [False] * len(own)
        for a in range(len(own) - size + 1):
            if first.setdefault(tuple(own[a : a + size]), i) < i:
                mark[a : a + size] = [True] * size
        marks.append(mark)
    return units, marks


def test_repeated_words_equal_brute_force(docs, texts):
    found = by_id(remove_repeated_words(docs))
    units, marks = removed_units(texts, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), 50)
    assert sum(map(sum, marks)) > 1000
    for i, (own, mark) in enumerate(zip(units, marks)):
        kept = " ".join(w for w, gone in zip(own, mark) if not gone)
        assert tuple(found[i])[1:] == (len(own), sum(mark), kept), i
    assert found[None]["n_removed"] == 0


def test_repeated_bytes_equal_brute_force(docs, texts):
    found = by_id(remove_repeated_bytes(docs))
    units, marks = removed_units(texts, str.encode, 50)
    for i, (own, mark) in enumerate(zip(units, marks)):
        runs = sum(b and not a for a, b in zip([False, *mark], mark))
        kept = bytes(b for b, gone in zip(own, mark) if not gone)
        assert tuple(found[i])[1:] == (len(own), sum(mark), runs, kept), i


def test_cells_of_a_frequent_phrase_do_not_meet_in_one_task(spark, monkeypatch):
    """Made-up rows: a phrase in every document, mostly with other text around it."""
    rng = random.Random(4)
    phrase = " see page 7203 of the harbour report "
    around = ["".join(rng.choices("abcdefghij", k=80)) for _ in range(6000)]
    texts = [a[:40] + phrase + a[40:] for a in around]
    texts[3000:3100] = [f"{i} {texts[i - 3000][20:-20]}" for i in range(3000, 3100)]
    sort_suffixes = suffix_dedup.maximal_repeats

    def bounded(places):
        assert len(places.bodies) < 100_000
        return sort_suffixes(places)

    monkeypatch.setattr(suffix_dedup, "maximal_repeats", bounded)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in remove_repeated_bytes(rows).collect()}
    units, marks = removed_units(texts, str.encode, 50)
    assert sum(map(any, marks)) >= 100
    for i, (own, mark) in enumerate(zip(units, marks)):
        assert found[i] == (sum(mark), bytes(b for b, gone in zip(own, mark) if not gone)), i


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_repeated_rows_are_returned_one_for_one(spark, remove):
    """Made-up rows: one passage in three documents, two of them loaded several times."""
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, passage), *[(2, passage)] * 3, *[(3, f"new {passage}")] * 2, (None, passage), (None, None)]
    found = remove(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"] > 0) for r in found) == [
        *[(0, False)] * 2, (1, False), *[(2, True)] * 3, *[(3, True)] * 2
    ]


@pytest.mark.parametrize("group_sets", [4000, 3])
def test_similar_documents_equal_brute_force(docs, texts, group_sets, monkeypatch):
    monkeypatch.setattr(shingle_join, "GROUP_SETS", group_sets)
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(similar_documents(docs))
    assert len(set(group)) < len(group) - 10
    for i, own in enumerate(sets):
        assert (found[i]["n_shingles"], found[i]["component_id"]) == (len(own), group[i]), i


def test_a_quoted_passage_brings_no_documents_together(spark):
    """Sets of 10 shingles of their own and 20 of a passage that all hold; only the last two are similar."""
    passage = list(range(-20, 0))
    rows = [(i, 30, [*passage, *range(100 * i, 100 * i + 10)]) for i in range(1, 40)]
    rows.append((40, 30, [*passage, *range(3900, 3908), 1, 2]))
    found = rare_shingles(spark.createDataFrame(rows, "id long, n long, shingles array<long>"), 80).collect()
    assert {r["id"] for r in found} == {39, 40}
    assert {r["shingle"] for r in found} <= set(range(3900, 3908))


def test_only_equal_or_similar_texts_go(spark):
    """Made-up rows: different texts under one id, one of them similar to an earlier document."""
    first, near, other, last = (" ".join(f"{x}{i}" for i in range(90)) for x in ("a", "a", "b", "c"))
    near += " end"
    rows = [(1, first), (2, near), (2, other), (2, other), (3, last), (3, f"{last} end"), (None, first), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert len(kept) == 5 and kept.count((None, first)) == 2
    assert {(1, first), (2, other)} < set(kept) and len({(3, last), (3, f"{last} end")} & set(kept)) == 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(70, 60), (5, 5)], "a long, b long")
    found = {r["id"]: r["component_id"] for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in (0, 17, 40, 60, 70)} == {0: 0, 17: 0, 40: 0, 60: 60, 70: 60}


@pytest.mark.parametrize("set_windows", [100_000, 0])
def test_benchmark_passages(spark, set_windows):
    item = "One two, three four five six seven eight nine ten eleven twelve THIRTEEN fourteen"
    items = spark.createDataFrame([(1, item), (2, "short item!"), (3, None), (4, "?")], "item_id long, text string")
    filler = " ".join(f"w{i}" for i in range(400))
    rows = [
        (1, item.lower(), "x"),
        (2, f"{filler} Short -- ITEM {filler}", "x"),
        (3, item.replace("seven", "7"), "x"),
        (4, None, "x"),
        (None, filler, None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = find_passages(docs, benchmark_windows(items), set_windows=set_windows)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["contaminated"]) for r in found.collect()}
    expected = {1: (14, 14, True), 2: (802, 2, False), 3: (14, 0, False), 4: (0, 0, False), None: (400, 0, False)}
    assert got == expected
    kept = {r["doc_id"]: r["text"] for r in without_passages(found).collect()}
    assert kept == {2: f"{filler} {filler}", 3: rows[2][1], 4: None, None: filler}


@pytest.mark.parametrize("set_windows", [100_000, 0])
def test_pipeline_cuts_passages_of_any_benchmark(spark, tmp_path, monkeypatch, set_windows):
    """Made-up rows, with columns named like those that the search for passages adds."""
    monkeypatch.setattr(corpus_pipeline, "find_passages", partial(find_passages, set_windows=set_windows))
    items = spark.createDataFrame([(1, "short item")], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    filler = " ".join(f"w{i}" for i in range(100))
    rows = [(1, f"{filler} short item", 5, "a", "b"), (2, "short item", 6, "a", "b"), (3, None, 7, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, found string, hits string")
    kept = corpus_pipeline.cut_benchmark_passages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, f"{filler} ", 5, "a", "b"), rows[2]]


def test_language_and_quality_on_held_out_rows(spark):
    rng = random.Random(5)
    parts = {"xx": ["tha", "ing", "er", "on"], "yy": ["que", "ción", "ll", "os"]}
    rows = []
    for i in range(400):
        lang = rng.choice(sorted(parts))
        words = ["".join(rng.choices(parts[lang], k=3)) for _ in range(40)]
        poor = i % 3 == 0
        rows.append((i, " ".join(words[:1] * 40 if poor else words), lang, int(not poor)))
    rows += [(1000, None, None, None), (1001, "12 !", "xx", None), (None, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    held_out = fold_of("doc_id", 4) == 2
    network = fit_languages(docs.where(~held_out))
    languages = by_id(identify_languages(docs, network))
    model = fit_quality(docs.where(~held_out))
    scores = by_id(score_quality(docs, model))
    test = [r for r in rows if r[3] is not None and zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert np.mean([languages[r[0]]["lang_pred"] == r[2] for r in test]) > 0.95
    assert np.mean([(scores[r[0]]["score"] > 0.5) == r[3] for r in test]) > 0.95
    assert {languages[i]["lang_pred"] for i in (1000, 1001, None)} == {UNDETERMINED}


def test_likelihoods_equal_plain_recursions(docs, texts, monkeypatch):
    """Word counts and a token-by-token forward recursion under the fitted states."""
    fitted = []
    fit = hidden_markov.fit_states
    monkeypatch.setattr(hidden_markov, "fit_states", lambda blocks: fitted.append(fit(blocks)) or fitted[0])
    training = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    scored = by_id(score_texts(docs.withColumn("training", training), "training"))
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    learned = [i for i in range(len(texts)) if i % 3] + [20]
    counts = Counter(w for i in learned for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    states, mass = fitted[0]
    classes = {w: hidden_markov._class_of(w) if w else 0 for t in tokens for w in t}
    members = Counter(classes[w] for w in counts)
    assert mass.sum() == total
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        score, chance = 0.0, states.start
        for n, w in enumerate(own):
            c = classes[w]
            chance = (chance @ states.moves if n else chance) * states.emits[:, c]
            score += math.log10(chance.sum() * (counts[w] + 0.1) / (mass[c] + 0.1 * (members[c] + 1)))
            chance = chance / chance.sum()
        row = scored[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(score), i


def test_stretches_count_what_whole_texts_count(monkeypatch):
    """Every token and move once, starts only where texts begin, and nearly the same expectations."""
    rng = np.random.default_rng(1)
    lengths = np.array([1, 5, 300, 128, 129, 700])
    classes = rng.integers(0, hidden_markov.CLASSES, lengths.sum())
    model = hidden_markov.WordStates.initial(np.bincount(classes, minlength=hidden_markov.CLASSES))

    def counted():
        first, sizes, lead, upto = hidden_markov._stretches(lengths)
        order = np.argsort(-sizes, kind="stable")
        tokens = np.concatenate([np.arange(first[i], first[i] + sizes[i]) for i in order])
        return model.expected_counts(classes[tokens], sizes[order], lead[order], upto[order])

    cut = counted()
    monkeypatch.setattr(hidden_markov, "STRETCH", 1000)
    whole = counted()
    assert [np.sum(x) for x in cut[:3]] == pytest.approx([6, lengths.sum() - 6, lengths.sum()])
    assert all(np.allclose(a, b, atol=0.5) for a, b in zip(cut[:3], whole[:3]))
    assert cut[3] == pytest.approx(whole[3], rel=1e-4)


def test_states_predict_held_out_texts_better_than_word_counts(spark):
    """Made-up texts that switch between two sets of words."""
    rng = random.Random(6)
    sets = [["".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(60)] for _ in range(2)]
    texts = [" ".join(rng.choice(sets[(i + n // 40) % 2]) for n in range(120)) for i in range(400)]
    rows = [(i, t, i % 10 != 0) for i, t in enumerate(texts)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean"), "training")
    held_out = scored.where("doc_id % 10 = 0").collect()
    assert all(r["score"] > r["base_score"] + 10 for r in held_out)


def test_nearest_vectors_are_found_without_visiting_most_rows(spark, monkeypatch):
    """At least nine in ten true neighbours, with queries of a cell dealt to several tasks."""
    monkeypatch.setattr(nearest_vectors, "CELL_QUERIES", 30)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(60, 16))[rng.integers(0, 60, 6000)] + 0.4 * rng.normal(size=(6000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 60 = 0"), k=10).collect()
    assert len(found) == 1000
    scores = vectors[::60] @ vectors.T
    scores[np.arange(100), np.arange(0, 6000, 60)] = -np.inf
    true = {(i * 60, int(j)) for i, row in enumerate(np.argsort(-scores, axis=1)[:, :10]) for j in row}
    assert len(true & {(r["query_id"], r["vec_id"]) for r in found}) >= 900


def test_nearest_vectors_equal_brute_force_on_small_tables(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8))
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect()
    for query in range(0, 300, 10):
        scores = vectors @ vectors[query]
        near = sorted((i for i in range(300) if i != query), key=lambda i: (-round(scores[i], 9), i))[:5]
        assert [r["vec_id"] for r in found if r["query_id"] == query] == near


def test_nothing_to_learn_from(docs, texts):
    """No rows give no rows; rows without labels are undetermined or score one half."""
    none = F.lit(None)
    rows = docs.select("doc_id", "text", none.cast("string").alias("lang"), none.cast("int").alias("quality"))
    for some, count in ((rows, len(texts) + 2), (rows.where("false"), 0)):
        languages = identify_languages(some, fit_languages(some)).collect()
        assert [tuple(r)[1:] for r in languages] == [(UNDETERMINED, 0.0)] * count
        assert [r["score"] for r in score_quality(some, fit_quality(some)).collect()] == [0.5] * count


def test_pipeline_of_an_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    none.write.parquet(str(tmp_path / "documents.parquet"))
    none.withColumnRenamed("doc_id", "item_id").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_empty_table(docs, model_path):
    none = docs.where("false")
    assert remove_repeated_words(none).isEmpty()
    assert remove_repeated_bytes(none).isEmpty()
    assert similar_documents(none).isEmpty()
    assert encode_pieces(none, model_path).isEmpty()
    assert score_texts(none.withColumn("training", F.lit(True)), "training").isEmpty()
    vectors = none.select("doc_id", F.array(F.lit(1.0)).alias("v"))
    assert nearest(vectors, vectors, 3, "v", "doc_id").isEmpty()
