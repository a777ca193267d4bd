import gzip
import hashlib

import duckdb
import pytest

from voltledger.llm import jobs
from voltledger.llm.web_archives import DamagedArchive, _assembled, archive_digests, chunked, read_archives, records_in, unchunked, write_archives
from voltledger.session import new_run_dir


def expected(pages):
    first = {}
    for page, html in sorted(pages):
        if len(html.encode()) >= 100:
            first.setdefault(html, page)
    return {(p, len(h.encode()), hashlib.sha256(h.encode()).hexdigest(), *(("revisit", first[h]) if first.get(h, p) != p else ("response", None)))
            for p, h in pages}


def test_whole_table_round_trips(spark, data_root):
    pages = duckdb.sql(f"SELECT page_id, coalesce(html, '') FROM '{data_root}/sf0.01/pages.parquet'").fetchall()
    assert {tuple(r) for r in jobs.archived_pages(spark, f"{data_root}/sf0.01").collect()} == expected(pages)


def test_odd_pages(spark):
    long = "é<p>WARC/1.1\r\n\r\n0\r\n\r\n" * 20_000
    pages = [(1, None, "x" * 100), (2, "http://a/\r\nX: y", "x" * 100), (3, "http://a", None), (4, "u", ""), (5, "u", "é" * 49),
             (6, "u", "é" * 49), (7, "u", long), (8, "u", long), (9, "u", long + "!")]
    folder = new_run_dir(spark, "t")
    write_archives(spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, digest string"), folder)
    records = read_archives(spark, folder)
    assert {tuple(r) for r in archive_digests(records).collect()} == expected([(p, h or "") for p, _, h in pages])
    payloads = {r["page_id"]: r["payload"] for r in records.collect()}
    assert bytes(payloads["9"]).decode() == long + "!" and payloads["8"] is None


def test_repeated_and_unnamed_long_pages(spark):
    long, other = "<p>long</p>" * 10_000, "<p>other</p>" * 10_000
    rows = [(1, "u", long), (1, "u", long), (1, "u", other), (None, "u", long), (None, "v", other + "!"), (None, "v", None)]
    folder = new_run_dir(spark, "t")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    records = read_archives(spark, folder)
    got = sorted(((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in archive_digests(records).collect()), key=str)
    assert got == sorted([(1, len(long), "response", None), (1, len(long), "revisit", 1), (1, len(other), "response", None),
                          (None, len(long), "revisit", 1), (None, len(other) + 1, "response", None), (None, 0, "response", None)], key=str)
    found = {r["record_id"]: r for r in records.collect()}
    assert len(found) == len(rows)
    assert all(bytes(found[r["refers_to"]]["payload"]).decode() == long for r in found.values() if r["type"] == "revisit")


def test_no_pages(spark):
    folder = new_run_dir(spark, "t")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0


def test_damage_is_reported():
    assert unchunked(chunked(b"a" * 10_000)) == b"a" * 10_000
    with pytest.raises(DamagedArchive):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")
    with pytest.raises(DamagedArchive):
        list(records_in(gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n")))
    import pyarrow as pa

    part = {"origin": "urn:page:1", "number": 2, "total": 9, "uri": None, "digest": None, "block": b"abc"}
    with pytest.raises(DamagedArchive):
        _assembled(pa.Table.from_pylist([part]), pa.schema([]))
