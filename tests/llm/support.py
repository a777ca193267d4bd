"""Small document tables with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh night ocean pines quay ridge".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(words))


def table(spark, rows: list[tuple], columns: str = "doc_id long, text string, lang string, n_hit string, id string"):
    """Rows of (id, text) with further columns, among them names that the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in rows], columns)


def documents(data_root: str, folder: str = "sf0.01") -> list[tuple]:
    import duckdb

    return duckdb.sql(f"SELECT doc_id, text FROM '{data_root}/{folder}/documents.parquet' ORDER BY 1").fetchall()
