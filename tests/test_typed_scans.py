"""Typed scans fail loudly on a missing column or a value that cannot take its type."""

import pytest

from tests.builders import write_tables
from voltledger import jobs
from voltledger.sources.readers import SchemaMismatch, read_table


def test_counts_every_row(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder)
    assert {r.table_name: r.rows for r in jobs.load_billing_tables(spark, folder).collect()} == {
        "holders": 0, "tariffs": 0, "contracts": 0, "meter_readings": 0, "invoices": 0, "sync_log": 0}


def test_missing_column_fails(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder)
    spark.createDataFrame([(1, "x")], "id long, code string").write.mode("overwrite").parquet(f"{folder}/tariffs.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "tariffs")


def test_value_of_the_wrong_type_fails(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder)
    # A made-up holder row whose id is text that is not a number.
    spark.createDataFrame([("abc", "F1", "N", None, "ES", None)],
                          "id string, fiscal_id string, full_name string, email string, country string, "
                          "created_at timestamp_ntz").write.mode("overwrite").parquet(f"{folder}/holders.parquet")
    with pytest.raises(Exception):
        jobs.load_billing_tables(spark, folder).collect()
