"""Landing pages, replaying landed files and crawl coverage, on rows made up for the test."""

from __future__ import annotations

import json

from conftest import EPOCH0, quote_line
from quotelake.plans import ingest


def _page(crawl_no, page, codes):
    items = [{"symbol": code, "name": code, "current": 1.5} for code in codes]
    return crawl_no, page, EPOCH0 + crawl_no, json.dumps({"data": {"count": len(items), "list": items}})


def _pages(spark, root):
    error = (3, 1, EPOCH0 + 3, json.dumps({"error_code": "1", "error_description": "made up"}))
    rows = [_page(1, 0, ["SH1", "SH2"]), _page(1, 1, ["SZ3"]), _page(3, 0, ["SH2", "SH4"]), error, error,
            (4, 0, EPOCH0 + 4, "no JSON"), (4, 1, EPOCH0 + 4, '{"data": {}} {}')]
    spark.createDataFrame(rows, "crawl_no int, page int, epoch_s long, body string").write.parquet(f"{root}/quote_pages.parquet")


def test_crawl_coverage(spark, tmp_path):
    _pages(spark, tmp_path)
    got = ingest.crawl_coverage(spark, str(tmp_path), str(tmp_path / "missing")).orderBy("crawl_no").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 3, None, None, 0, 0), (3, 2, 1, 3, 2, 2), (4, 0, 3, 2, 2, 2)]
    missing = spark.read.parquet(str(tmp_path / "missing")).collect()
    assert {(r.crawl_no, r.code) for r in missing} == {(3, "SH1"), (3, "SZ3"), (4, "SH2"), (4, "SH4")}


def test_landing_twice_keeps_one_audit_row_per_crawl(spark, tmp_path):
    _pages(spark, tmp_path)
    for _ in range(2):
        landed = ingest.land_crawl_pages(spark, str(tmp_path), str(tmp_path / "landed"))
    assert landed.count() == 5
    audit = spark.read.parquet(str(tmp_path / "landed-audit"))
    expected = ingest.ingest_audit(spark, str(tmp_path))
    assert sorted(audit.select(expected.columns).collect()) == sorted(expected.collect())


def test_replaying_twice_gives_every_record_its_own_offset(spark, tmp_path):
    lines = [(f"a/2024-03-11/stock_2024-03-11_{n}th.txt", quote_line("x", "SH1", n, EPOCH0)) for n in (10, 2)]
    spark.createDataFrame(lines, "path string, line string").write.parquet(str(tmp_path / "snapshot_lines.parquet"))
    for _ in range(2):
        assert ingest.replay_landed_snapshots(spark, str(tmp_path), str(tmp_path / "topic")).count() == 2
    topic = spark.read.parquet(str(tmp_path / "topic")).orderBy("offset").collect()
    assert [r.offset for r in topic] == [0, 1, 2, 3]
    assert [b",2," in r.value for r in topic] == [True, False, True, False]
