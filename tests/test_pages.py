"""Quote pages: flattening, de-duplication per crawl, audit and landing."""

from __future__ import annotations

import json
import os

from quotelake.operators.ingest import crawl_audit, dedup_crawl_quotes
from quotelake.plans import ingest
from quotelake.plans.ingest import land_snapshot_files
from quotelake.sources.pages import flatten_pages
from quotelake.sources.snapshots import parse_snapshot_lines, read_snapshot_files

T0 = 1710120600


def _item(symbol, price, **extra):
    item = {"symbol": symbol, "name": "甲" + symbol[-1], "current": price, "chg": 0.1,
            "percent": 1.0, "current_year_percent": 2.0, "volume": 1000, "amount": 1e4,
            "turnover_rate": 0.5, "pe_ttm": None, "dividend_yield": 1.5,
            "market_capital": 2e7, "amplitude": 1.0}
    item.update(extra)
    return item


def _pages(spark):
    # Invented page bodies: good pages (one escaped), an error body, a page
    # past the end, text that is not JSON, odd elements, a repeated item,
    # and one page row landed twice.
    good = json.dumps({"data": {"count": 3, "list": [_item("SH600001", 10.0), _item("SH600002", None),
                                                     _item("SH600001", 10.0)]}}, ensure_ascii=False)
    escaped = json.dumps({"data": {"count": 3, "list": [_item("SH600001", 10.0), 7, None,
                                                        _item("SH600003", 5.5, volume="x",
                                                              amount="12.5", chg=True)]}})
    rows = [
        (1, 0, T0, good),
        (1, 1, T0 + 1, escaped),
        (1, 2, T0 + 2, json.dumps({"data": {"count": 3}, "error_code": 0})),
        (2, 0, T0 + 300, json.dumps({"error_code": "400016", "error_description": "busy"})),
        (2, 1, T0 + 301, "<html>not json"),
        (3, 0, T0 + 600, json.dumps({"data": {"list": []}})),
        (3, 1, T0 + 601, good),
        (3, 1, T0 + 601, good),
    ]
    return spark.createDataFrame(rows, "crawl_no int, page int, epoch_s long, body string")


def test_flatten(spark):
    flat = flatten_pages(_pages(spark)).collect()
    assert len(flat) == 3 + 2 + 3 + 3
    escaped = [r for r in flat if r.crawl_no == 1 and r.page == 1]
    assert sorted(r.position for r in escaped) == [0, 3]
    odd = [r for r in escaped if r.position == 3][0]
    assert odd.code == "SH600003" and odd.volume is None and odd.price == 5.5 and odd.pe_ttm is None
    assert odd.amount is None and odd.chg is None and odd.turnover_rate == 0.5
    assert all(str(r.day) == "2024-03-11" for r in flat)
    assert [r for r in flat if r.code == "SH600002"][0].price is None


def test_dedup_and_audit(spark):
    pages = _pages(spark)
    flat = flatten_pages(pages)
    kept = dedup_crawl_quotes(flat).collect()
    crawl1 = sorted((r.code, r.page, r.position) for r in kept if r.crawl_no == 1)
    # SH600001 appears three times in crawl 1 (twice on page 0, once on page 1).
    assert crawl1 == [("SH600001", 0, 0), ("SH600002", 0, 1), ("SH600003", 1, 3)]
    audit = {r.crawl_no: (r.page_rows, r.list_pages, r.quotes, r.kept)
             for r in crawl_audit(pages, flat).collect()}
    assert audit == {1: (3, 2, 5, 3), 2: (2, 0, 0, 0), 3: (3, 3, 6, 2)}


def test_landing_round_trip_and_replace(spark, tmp_path):
    pages = _pages(spark)
    kept = dedup_crawl_quotes(flatten_pages(pages))
    root = str(tmp_path / "landed")
    landed = land_snapshot_files(spark, kept, root, str(tmp_path / "staging1"))
    assert sorted(os.path.basename(p) for p in landed) == \
        ["stock_2024-03-11_1th.txt", "stock_2024-03-11_3th.txt"]
    back = parse_snapshot_lines(read_snapshot_files(spark, root, sharded=False))
    cols = ["day", "crawl_no", "name", "code", "price", "volume", "amount", "pe_ttm", "epoch_s"]
    assert sorted(back.select(cols).collect()) == sorted(kept.select(cols).collect())
    # Landing crawl 3 again replaces only that file.
    again = kept.where("crawl_no = 3 AND code = 'SH600001'")
    land_snapshot_files(spark, again, root, str(tmp_path / "staging2"))
    day_dir = os.path.join(root, "2024-03-11")
    visible = sorted(f for f in os.listdir(day_dir) if not f.startswith("."))
    assert visible == ["stock_2024-03-11_1th.txt", "stock_2024-03-11_3th.txt"]
    with open(os.path.join(day_dir, "stock_2024-03-11_3th.txt"), encoding="utf-8") as f:
        assert len(f.read().strip().splitlines()) == 1
    with open(os.path.join(day_dir, "stock_2024-03-11_1th.txt"), encoding="utf-8") as f:
        assert len(f.read().strip().splitlines()) == 3


def test_daily_report_from_landed_folders(spark, tmp_path):
    from quotelake.plans.daily import daily_market_report
    from quotelake.operators import daily as D

    kept = dedup_crawl_quotes(flatten_pages(_pages(spark)))
    root = str(tmp_path / "landed")
    land_snapshot_files(spark, kept, root, str(tmp_path / "staging"))
    report = daily_market_report(spark, "unused", days=["2024-03-11"], show=False,
                                 output=str(tmp_path / "report"), files_root=root, sharded=False)
    net = D.code_net_change(D.daily_ticks(kept.select(
        "day", "crawl_no", "name", "code", "price", "epoch_s")))
    expected = D.breadth_report(D.breadth_counts(net))
    assert sorted(report.collect()) == sorted(expected.collect())
    returns = spark.read.parquet(str(tmp_path / "report" / "returns"))
    assert returns.count() == kept.where("price IS NOT NULL").select("name").distinct().count()


def test_text_after_the_json_voids_a_page(spark, tmp_path):
    """All jobs on pages agree: such a page is an error page without quotes."""
    good = '{"data": {"list": [{"symbol": "SH600001", "name": "甲", "current": 10}], "list2": 1}}'
    pages = [(1, 0, 1710120600, good + " \n"), (2, 0, 1710120700, good + " oops"), (2, 1, 1710120700, good + "," + good), (3, 0, 1710120800, good + "]")]
    spark.createDataFrame(pages, "crawl_no int, page int, epoch_s long, body string").write.parquet(f"{tmp_path}/quote_pages.parquet")
    root = str(tmp_path)
    for job in (ingest.flatten_quote_pages, ingest.dedup_snapshot, ingest.land_crawl_pages):
        assert [r.crawl_no for r in job(spark, root).collect()] == [1]
    assert {r.crawl_no: r.stocks for r in ingest.crawl_coverage(spark, root).collect()} == {1: 1, 2: 0, 3: 0}
    assert len(ingest.ingest_audit(spark, root).collect()) == 3
