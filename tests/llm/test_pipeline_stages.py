"""Every stage on odd documents: repeated and missing ids, null and long texts, columns of unusual names."""

import random

import pytest

import corpus_pipeline as pipeline
from tests.llm.support import sentence

COLUMNS = "doc_id long, text string, `crawl-date` string, `a.b` int, n_chars long, class_id string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels and benchmark items made up for the test: toxic texts are full of one made-up word."""
    rng, folder = random.Random(2), str(tmp_path_factory.mktemp("tables"))
    labels = [(i, i % 4 == 0) for i in range(1000, 1200)]
    spark.createDataFrame([(i, 1, int(t)) for i, t in labels], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, [(i, sentence(rng, 40) + (" vilegrub" * 9 if t else "")) for i, t in labels]


ITEM = " ".join(f"quiz{i}" for i in range(20))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "2026", 1, 5, "c") for i, t in rows], COLUMNS)


def texts(df):
    return sorted((str(r[0]), str(r[1])) for r in df.select("doc_id", "text").collect())


def test_stages_keep_columns_and_odd_rows(spark, tables):
    folder, labelled = tables
    odd = [(1, None), (2, ""), (None, "Some text without an id."), (3, "x" * 50_000), (3, "other words under one id")]
    docs = frame(spark, labelled + odd)
    for name, stage in pipeline.STAGES[:4]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        assert out.count() > 0 and stage(spark, docs.limit(0), folder).count() == 0, name
    kept = texts(pipeline.drop_toxic(spark, docs, folder))
    assert {(str(i), str(t)) for i, t in odd} <= set(kept) and not [t for _, t in kept if "vilegrub" in t]


def test_near_copies_are_judged_by_text(spark, tables):
    rng = random.Random(4)
    one, other, third = (sentence(rng, 60) for _ in range(3))
    rows = [(1, one), (1, one), (2, one + " end"), (2, other), (None, third), (None, third), (7, None), (8, "")]
    kept = [t for _, t in texts(pipeline.drop_near_copies(spark, frame(spark, rows), tables[0]))]
    assert len(kept) == 4 and other in kept and third in kept and len({one, one + " end"} & set(kept)) == 1


def test_benchmark_passages_are_cut(spark, tables):
    rows = [(1, f"before {ITEM} after"), (2, "nothing here"), (2, None)]
    assert texts(pipeline.cut_benchmarks(spark, frame(spark, rows), tables[0])) == [
        ("1", "before   after"), ("2", "None"), ("2", "nothing here")]


def test_repeated_lines_keep_unique_texts_under_a_shared_id(spark, tables):
    copy, other = ("\n".join(f"{name} {i} stands here" for i in range(30)) for name in ("copy", "other"))
    rows = [(1, copy), (2, copy), (2, other), (3, ""), (4, None)]
    assert texts(pipeline.drop_repeated_lines(spark, frame(spark, rows), tables[0])) == [
        ("1", copy), ("2", other), ("3", ""), ("4", "None")]
