"""The training corpus pipeline: from raw documents to packed sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before kept.
``run`` writes every stage's result to the cluster's shared folder as Parquet and reads
it back for the next, so a lost executor costs a re-read and not the stages before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import decontaminate, language_id, near_duplicates, packing, secret_scan
from parcelscope.llm.common import stored
from parcelscope.llm.jobs import table, tokenizer_file


def set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns renamed, the text apart, so that no operator takes one for
    its own, and what gives them their names back."""
    names = {c: c if c == "text" else f"own_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(own).alias(c) for c, own in names.items()]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; ``lang`` becomes the one found.

    With fewer than two labelled languages there is nothing to tell apart, and all
    documents stay as they are."""
    dictionaries = language_id.learn_dictionaries(docs)
    if len(dictionaries) < 2:
        return docs
    plain, own = set_aside(docs)
    found = language_id.identify_languages(plain, dictionaries)
    return found.where(~F.col("rejected")).select(*(F.col("lang_pred").alias(c) if c == "lang" else o for c, o in zip(docs.columns, own)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Rows with equal ids are one document.  Rows without an id cannot be told apart and stay.
    """
    groups = near_duplicates.group_near_duplicates(spark, docs, shingle=4, distance=4)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(docs.where(F.col("doc_id").isNull()))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    plain, own = set_aside(docs)
    found = decontaminate.find_benchmark_overlap(spark, plain, table(spark, tables_dir, "benchmark"))
    return found.where(F.col("n_hit") == 0).select(*own)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every credential in the texts by its kind; ``n_chars`` follows the text."""
    plain, own = set_aside(docs)
    cleaned = secret_scan.redact_secrets(plain).select(*own)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the texts into sequences of 2048 tokens; one row per piece, with its token ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_leaks", without_benchmark_leaks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
