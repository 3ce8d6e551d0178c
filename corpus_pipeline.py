"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written and read
again as the next stage's documents. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.llm.carried import packed, restored
from spanlens.llm.decontamination import benchmark_windows, find_passages, without_passages
from spanlens.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from spanlens.llm.matching import with_digest
from spanlens.llm.piece_codec import encode_pieces
from spanlens.llm.queries import piece_model, read
from spanlens.llm.shingle_join import similar_documents
from spanlens.llm.suffix_dedup import remove_repeated_bytes
from spanlens.storage import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language; fill in the language where none is given."""
    network = fit_languages(docs)
    found = identify_languages(docs.select(packed(docs), "text"), network, key="row")
    language = F.coalesce("row.lang", "lang_pred")
    return restored(found.where(F.col("lang_pred") != UNDETERMINED), docs, lang=language)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group with four fifths of their five-word shingles in common.

    Different texts with one id are different documents; equal ones are copies.
    """
    groups = stage(similar_documents(docs), "similar-documents").where("doc_id IS NOT NULL")
    text = ["doc_id", "digest"]
    later = groups.where("doc_id != component_id OR digest != component_digest").select(text).distinct()
    rows = with_digest(docs.select("doc_id", "text", packed(docs)), "text", "doc_id", "row").drop("text")
    kept = rows.join(later, text, "left_anti")
    repeated = groups.groupBy(text).count().where("count > 1").select(text)
    if not repeated.isEmpty():
        once = kept.join(repeated, text, "left_semi").dropDuplicates(text)
        kept = kept.join(repeated, text, "left_anti").unionByName(once)
    return restored(kept, docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out strings of 50 bytes and more that an earlier document holds, and texts that end up blank."""
    found = remove_repeated_bytes(docs.select("doc_id", "text", packed(docs)), "row")
    # A cut can leave part of a character behind, which is dropped.
    rest = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    text = F.when(F.col("n_removed") > 0, rest).otherwise(F.col("row.text"))
    blank = (F.col("n_removed") > 0) & (F.trim(rest) == "")
    return restored(found.where(~blank), docs, text=text)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and take single benchmark passages out of the others."""
    windows = stage(benchmark_windows(read(spark, sf_dir, "benchmark")), "benchmark-windows")
    found = find_passages(docs.select("text", packed(docs)), windows)
    return restored(without_passages(found), docs, text=F.col("text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_strings", cut_repeated_strings),
    ("decontamination", cut_benchmark_passages),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
