"""Runnable corpus jobs: each reads the tables under one folder and returns a DataFrame.

Tables are Parquet datasets ``<tables_dir>/<name>.parquet``: ``documents``, ``benchmark``,
``labels``, ``embeddings`` and ``pages``. Every job covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltledger.llm import secret_scan
from voltledger.llm.byte_pairs import decode_ids, encode_texts, token_digests
from voltledger.llm.collocations import find_collocations
from voltledger.llm.decontamination import find_benchmark_passages
from voltledger.llm.language_model import fit_language_model, score_likelihood
from voltledger.llm.near_copies import find_near_copies
from voltledger.llm.nearest_vectors import find_nearest
from voltledger.llm.repeated_lines import remove_repeated_lines
from voltledger.llm.toxicity import HELD_OUT_FOLD, fit_toxicity, fold, score_toxicity
from voltledger.llm.vector_copies import find_near_vectors
from voltledger.llm.web_archives import archive_digests, read_archives, write_archives
from voltledger.llm.whitening import whitened_components
from voltledger.session import new_run_dir
from voltledger.sources.readers import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = find_benchmark_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return token_digests(decode_ids(encode_texts(read(spark, tables_dir, "documents"))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, from a ledger begun with this run."""
    store = secret_scan.ledger(spark, new_run_dir(spark, "secrets"))
    return secret_scan.secret_digests(secret_scan.scan_secrets(read(spark, tables_dir, "documents"), store))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of embeddings that nearly coincide."""
    return find_near_vectors(read(spark, tables_dir, "embeddings"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a model of the whole corpus predicts each of its documents."""
    documents = read(spark, tables_dir, "documents")
    return score_likelihood(documents, fit_language_model(documents), fitted=True)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    folder = new_run_dir(spark, "archives")
    write_archives(read(spark, tables_dir, "pages"), folder)
    return archive_digests(read_archives(spark, folder))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones."""
    return remove_repeated_lines(read(spark, tables_dir, "documents")).select("doc_id", "text", "removed_words")


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that are copies or near-copies of each other."""
    return find_near_copies(read(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    documents = read(spark, tables_dir, "documents")
    scored = score_toxicity(documents, fit_toxicity(documents, read(spark, tables_dir, "labels")))
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of every embedding, whitened."""
    found = whitened_components(read(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every fiftieth embedding among all others."""
    embeddings = read(spark, tables_dir, "embeddings")
    return find_nearest(embeddings, embeddings.filter("vec_id % 50 = 0"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stick together most."""
    return find_collocations(read(spark, tables_dir, "documents"))
