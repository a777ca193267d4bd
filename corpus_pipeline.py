"""Cleans a corpus of documents for language-model training and turns it into token ids.

Stages run one after the other, each over all documents that the one before kept. Every
stage but the last returns the columns of ``documents``; the last returns token ids. Each
takes documents with null, empty or very long texts, repeated rows and ids, rows without an
id and further columns of any name; an empty table stays empty. A null text is kept as one
that is not toxic and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltledger.llm.byte_pairs import encode_texts
from voltledger.llm.decontamination import cut_benchmark_passages
from voltledger.llm.jobs import read
from voltledger.llm.near_copies import find_near_copies
from voltledger.llm.repeated_lines import remove_repeated_lines
from voltledger.llm.toxicity import fit_toxicity, score_toxicity
from voltledger.session import new_run_dir, new_store_dir, temporary_runs
from voltledger.sources.sinks import materialise


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, whatever characters their names hold."""
    return [F.col(f"`{c}`") for c in docs.columns]


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows for operators that return ``doc_id`` and ``text``: all other columns travel inside ``doc_id``."""
    return docs.select(F.struct(*_columns(docs.drop("text"))).alias("doc_id"), "text")


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from keyed rows, lengths counted anew."""
    rows = rows.select("doc_id.*", "text")
    return _counted(rows).select(*_columns(docs))


def _counted(rows: DataFrame) -> DataFrame:
    if "n_chars" not in rows.columns:
        return rows
    return rows.withColumn("n_chars", F.length("text").cast(rows.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic."""
    model = fit_toxicity(docs, read(spark, sf_dir, "labels"))
    return _restored(score_toxicity(_keyed(docs), model).filter("score < 0.5"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; those that held nothing else go."""
    cleaned = remove_repeated_lines(docs)
    return _counted(cleaned.filter("removed_words = 0 or text rlike '\\S'")).select(*_columns(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-copies, exact copies included.

    Rows are numbered and judged by their texts alone, so ids may repeat, be missing or be
    of any type. Texts without words are copies of each other.
    """
    row = "row" + "_" * max(map(len, docs.columns))  # a name that no column has
    numbered = materialise(docs.withColumn(row, F.monotonically_increasing_id()), new_run_dir(spark, "numbered"))
    found = find_near_copies(numbered.select(F.col(row).alias("doc_id"), "text"))
    copies = found.filter("doc_id != class_id").select(F.col("doc_id").alias(row))
    return numbered.join(copies, row, "left_anti").select(*_columns(docs))


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return _restored(cut_benchmark_passages(_keyed(docs), read(spark, sf_dir, "benchmark")), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return encode_texts(docs).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmarks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is stored before the next reads it.

    Only the last result is kept.
    """
    docs, kept = read(spark, sf_dir, "documents"), new_store_dir(spark, "corpus")
    with temporary_runs(spark):
        for number, (_, stage) in enumerate(STAGES, 1):
            path = kept if number == len(STAGES) else new_run_dir(spark, f"corpus-{number}")
            docs = materialise(stage(spark, docs, sf_dir), path)
    return docs
