"""The operators applied to whole tables, with digests in place of long outputs.

Every function takes the session and the folder that holds the tables and returns one
DataFrame. Tokenizer files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.llm.decontamination import benchmark_windows, find_passages, items_found
from spanlens.llm.exact_copies import find_copies
from spanlens.llm.hard_negatives import hard_negatives
from spanlens.llm.hidden_markov import score_texts
from spanlens.llm.labelled_sample import fold_of
from spanlens.llm.language_id import fit_languages, identify_languages
from spanlens.llm.nearest_vectors import nearest
from spanlens.llm.phrases import collocations, frequent_phrases
from spanlens.llm.piece_codec import encode_pieces
from spanlens.llm.quality import fit_quality, score_quality
from spanlens.llm.shingle_join import similar_documents
from spanlens.llm.substring_dedup import remove_repeated_words
from spanlens.llm.suffix_dedup import remove_repeated_bytes
from spanlens.llm.token_counts import count_tokens, load_vocabulary
from spanlens.storage import stage

#: One fold in four, this one, is held out of classifier fits.
LABEL_FOLDS, HELD_OUT_LABELS = 4, 2
#: One text in ten is held out of the language model.
TEXT_FOLDS, HELD_OUT_TEXTS = 10, 0
#: Quality from which a document counts as good.
GOOD_QUALITY = 0.7


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def piece_model() -> str:
    """The SentencePiece model used throughout."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _digest(text: str | Column) -> Column:
    return F.sha2(text, 256)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    windows = stage(benchmark_windows(read(spark, sf_dir, "benchmark")), "benchmark-windows")
    found = find_passages(read(spark, sf_dir, "documents").select("doc_id", "text"), windows)
    found = stage(found.drop("text", "words").withColumn("row", F.monotonically_increasing_id()), "passages")
    items = items_found(found, windows, "row")
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return found.join(items, "row", "left").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(ids).cast("long").alias("n_items"),
        _digest(F.array_join(ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of every document under the SentencePiece model, and the text they decode to."""
    encoded = encode_pieces(read(spark, sf_dir, "documents"), piece_model())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _digest("decoded").alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the folds that are not held out."""
    docs = read(spark, sf_dir, "documents")
    held_out = fold_of("doc_id", LABEL_FOLDS) == HELD_OUT_LABELS
    network = fit_languages(docs.where(~held_out))
    found = identify_languages(docs, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the folds that are not held out."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", LABEL_FOLDS) == HELD_OUT_LABELS
    labels = read(spark, sf_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = fit_quality(docs.where(~held_out).join(labels, "doc_id"))
    good = (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", good)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the unigram reading of the vocabulary file."""
    return count_tokens(read(spark, sf_dir, "documents"), load_vocabulary(piece_model()))


def documents_without_repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without 50-word passages of earlier documents."""
    kept = remove_repeated_words(read(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _digest("kept").alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    kept = remove_repeated_bytes(read(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", _digest("kept").alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likelihood of every document under a language model of nine texts in ten."""
    held_out = fold_of("doc_id", TEXT_FOLDS) == HELD_OUT_TEXTS
    docs = read(spark, sf_dir, "documents").withColumn("training", ~held_out)
    scores = score_texts(docs, "training")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    groups = similar_documents(read(spark, sf_dir, "documents"), shingle_words=3, percent=90)
    return groups.drop("digest", "component_digest")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    vectors = read(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def label_confusions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every embedding whose id is divisible by 100.

    One label in seven is moved on by one, so that look-alikes carry other labels.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, sf_dir, "embeddings").withColumn("label", moved)
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with equal texts but for the case of A-Z; the one with the largest id stays."""
    return find_copies(read(spark, sf_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 most tightly bound phrases of each language among those that occur 100 times."""
    phrases = frequent_phrases(read(spark, sf_dir, "documents"), least=100)
    return collocations(stage(phrases, "frequent-phrases"), best=2000)
