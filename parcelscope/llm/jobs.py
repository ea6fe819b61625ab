"""The corpus operators applied to a folder of tables, each with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import decontaminate, language_id, license_scan, near_duplicates, packing, ranked_search, repeated_passages, secret_scan, token_counts, url_rules

URL_RULES = """
SELECT * FROM VALUES
  ('allow', 'org', '/'),
  ('block', 'example.org', '/es/'),
  ('block', 'example.org', '/en/1'),
  ('allow', 'com', '/fr/'),
  ('block', 'com', '/de/')
AS rules(verdict, host, path)
"""
HELD_OUT_FOLDS = 5


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, one row per piece."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with their places."""
    return secret_scan.find_secrets(table(spark, tables_dir, "documents"), keep=["doc_id"])


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the crawl's allow and block rules."""
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), spark.sql(URL_RULES), keep=["page_id"])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates.group_near_duplicates(spark, table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of every document, to size a training run."""
    documents = table(spark, tables_dir, "documents")
    pieces = token_counts.estimate_pieces(spark, documents, token_counts.read_pieces(tokenizer_file("piece_bpe_32k.model")))
    return token_counts.count_tokens(documents, pieces, keep=["doc_id"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    documents = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    dictionaries = language_id.learn_dictionaries(documents, where=~held_out)
    found = language_id.identify_languages(documents, dictionaries, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    documents, benchmark = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    found = decontaminate.find_benchmark_overlap(spark, documents, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document declares."""
    return license_scan.find_licenses(spark, table(spark, tables_dir, "documents"), keep=["doc_id"])


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like every twentieth document, among all documents."""
    return ranked_search.search_similar(spark, table(spark, tables_dir, "documents"), F.col("id") % 20 == 0)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur again are removed."""
    left = repeated_passages.remove_repeated(spark, table(spark, tables_dir, "documents"), length=400, keep=["doc_id"])
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.floor(F.size("removed") / 2).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
