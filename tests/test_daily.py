"""Snapshot parsing and the daily reports, on small invented snapshot lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import quote_line
from quotelake.operators import daily as D
from quotelake.sources.snapshots import (
    order_snapshot_files,
    parse_snapshot_lines,
    quarantine_snapshot_lines,
)

DAY = "2024-03-11"
T0 = 1710120600


def _path(crawl, day=DAY, shard="s00"):
    return f"crawl/{shard}/{day}/stock_{day}_{crawl}th.txt"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line string")


def _worked_example(spark):
    # Invented quotes: three stocks over three crawls.
    rows = [
        (_path(1), quote_line("甲公司", "SH600001", 10.0, T0)),
        (_path(2), quote_line("甲公司", "SH600001", 10.5, T0 + 60)),
        (_path(3), quote_line("甲公司", "SH600001", 10.2, T0 + 120)),
        (_path(1), quote_line("丙公司", "SH600003", 5.0, T0)),
        (_path(1), quote_line("乙公司", "SZ000002", 8.0, T0)),
        (_path(2), quote_line("乙公司", "SZ000002", 7.0, T0 + 60)),
    ]
    return parse_snapshot_lines(_lines(spark, rows), keep_price_token=True)


def test_worked_daily_example(spark):
    stats = {r.name: r for r in D.name_day_stats(D.daily_ticks(_worked_example(spark))).collect()}
    a = stats["甲公司"]
    assert (a.code, a.ticks, a.avg, a.high, a.low, a.first_price, a.last_price) == \
        ("SH600001", 3, 10.233, 10.5, 10.0, 10.0, 10.2)
    assert a.rate == 2.0
    assert stats["丙公司"].rate == 0.0 and stats["乙公司"].rate == -12.5
    labels = dict(D.name_day_stats(D.daily_ticks(_worked_example(spark)))
                  .select("name", D.return_label(F.col("rate")).alias("l")).collect())
    assert labels == {"甲公司": "2.0%", "丙公司": "0.0%", "乙公司": "-12.5%"}


def test_worked_breadth(spark):
    net = D.code_net_change(D.daily_ticks(_worked_example(spark)))
    counts = {r.market: (r.rise, r.const, r.fall) for r in D.breadth_counts(net).collect()}
    assert counts == {"SH": (1, 1, 0), "SZ": (0, 0, 1)}
    report = D.breadth_report(D.breadth_counts(net)).collect()
    assert {r.time for r in report} == {DAY}
    moves = D.breadth_movements(D.breadth_counts(net)).where("market = 'SH'").collect()
    assert sorted((r.movement, r.stocks) for r in moves) == [("const", 1), ("fall", 0), ("rise", 1)]


def test_odd_lines(spark):
    # Made-up malformed lines: header, truncated, n/a amount, empty P/E,
    # zero time, garbage time, full-width name.
    rows = [
        (_path(1), "股票名称,股票代码,当前价,涨跌额,涨跌幅%,年初至今,成交量,成交额(元),换手率,市盈率,股息率%,市值(元),时间"),
        (_path(1), "华信华达,SZ000001,4.66,-0.12,-2.51"),
        (_path(1), quote_line("华信Ａ", "SZ000003", 5.0, T0).replace(",10000.0,", ",n/a,")),
        (_path(1), quote_line("华信Ｂ", "SH000002", 6.0, T0, pe="")),
        (_path(1), quote_line("华信Ｃ", "SH000004", 7.0, 0)),
        (_path(1), quote_line("华信Ｄ", "SH000005", 8.0, "17101x")),
        (_path(1), quote_line("华信Ｂ", "SH000002", 6.0, T0, pe="")),
    ]
    lines = _lines(spark, rows)
    quotes = parse_snapshot_lines(lines).collect()
    assert len(quotes) == 6  # the truncated line gives no row
    header = [q for q in quotes if q.name == "股票名称"][0]
    assert header.price is None and header.epoch_s is None
    na = [q for q in quotes if q.code == "SZ000003"][0]
    assert na.amount is None and na.price == 5.0
    reasons = sorted((r.line.split(",")[1], r.reason)
                     for r in quarantine_snapshot_lines(lines).collect())
    assert reasons == [("SH000002", "empty_field"), ("SH000002", "empty_field"),
                       ("SH000004", "zero_time"), ("SH000005", "time"),
                       ("SZ000001", "field_count"), ("股票代码", "price")]
    daily = D.daily_ticks(parse_snapshot_lines(lines)).collect()
    # Empty fields and zero time still count; repeated lines count twice.
    assert sorted(q.code for q in daily) == ["SH000002", "SH000002", "SH000004", "SZ000003"]


def test_exact_mean_and_high_seed(spark):
    # 10.001 and 10.000: mean 10.0005 is a decimal tie, rounds to even 10.0;
    # 10.00, 10.01, 10.02, 10.02: mean 10.0125 rounds to 10.012.
    rows = [(_path(i + 1), quote_line("甲", "SH600001", p, T0 + i)) for i, p in enumerate(["10.001", "10.000"])]
    rows += [(_path(i + 1), quote_line("乙", "SH600002", p, T0 + i))
             for i, p in enumerate(["10.00", "10.01", "10.02", "10.02"])]
    rows += [(_path(1), quote_line("丁", "SH600009", -5.0, T0))]
    stats = {r.name: r for r in D.name_day_stats(D.daily_ticks(
        parse_snapshot_lines(_lines(spark, rows), keep_price_token=True))).collect()}
    assert stats["甲"].avg == 10.0
    assert stats["乙"].avg == 10.012
    assert stats["丁"].high == -1.0 and stats["丁"].low == -5.0


def test_day_order_ties_by_price(spark):
    rows = [(_path(1), quote_line("甲", "SH600001", 10.3, T0)),
            (_path(1), quote_line("甲", "SH600001", 10.1, T0)),
            (_path(2), quote_line("甲", "SH600001", 10.2, T0 + 10))]
    net = D.code_net_change(D.daily_ticks(parse_snapshot_lines(_lines(spark, rows)))).first()
    assert abs(net.net_change - (10.2 - 10.1)) < 1e-12


def test_session_hours(spark):
    def at(h, m, s=0):
        return 1710086400 + h * 3600 + m * 60 + s  # local midnight of 2024-03-11
    times = [at(9, 25), at(11, 29, 59), at(11, 30), at(13, 0), at(13, 0, 1), at(15, 30, 59),
             at(15, 31), 0]
    rows = [(_path(1), quote_line("甲", "SH600001", 10.0, t)) for t in times]
    kept = D.session_ticks(D.price_ticks(parse_snapshot_lines(_lines(spark, rows)))).collect()
    assert sorted(r.epoch_s for r in kept) == sorted([at(9, 25), at(11, 29, 59), at(13, 0, 1),
                                                      at(15, 30, 59), 0])


def test_snapshot_file_order(spark):
    rows = [(_path(n), "x") for n in [10, 2, 1, 2]] + [("crawl/s00/2024-03-11/readme.txt", "x")]
    ranks = {r.crawl_no: r.file_rank for r in order_snapshot_files(_lines(spark, rows)).collect()}
    assert ranks == {1: 1, 2: 2, 10: 3}


def test_day_filter(spark):
    rows = [(_path(1), quote_line("甲", "SH600001", 10.0, T0)),
            (_path(1, day="2024-03-12"), quote_line("甲", "SH600001", 11.0, T0 + 86400))]
    kept = parse_snapshot_lines(_lines(spark, rows), days=["2024-03-12"]).collect()
    assert [str(r.day) for r in kept] == ["2024-03-12"]


def test_replay_order_whole_files(spark):
    from quotelake.plans.ingest import replay_records

    rows = []
    for day in ["2024-03-11", "2024-03-12"]:
        for crawl in [10, 2, 1]:
            for i in range(3):
                rows.append((_path(crawl, day=day), f"line-{day}-{crawl}-{i}"))
    rows.append(("crawl/s00/2024-03-11/notes.txt", "ignored"))
    out = replay_records(_lines(spark, rows)).collect()
    assert len(out) == 18
    spans = {}
    for r in out:
        lo, hi = spans.get((r.folder, r.crawl_no), (r.seq, r.seq))
        spans[(r.folder, r.crawl_no)] = (min(lo, r.seq), max(hi, r.seq))
    ordered = sorted(spans.items(), key=lambda kv: kv[1][0])
    assert [k for k, _ in ordered] == sorted(spans, key=lambda k: (k[0], k[1]))
    assert all(hi - lo == 2 for lo, hi in spans.values())
    assert sorted(r.seq for r in out) == list(range(18))


def test_read_day_folders_with_pruning(spark, tmp_path):
    from quotelake.sources.snapshots import read_snapshot_files

    for shard in ["s00", "s01"]:
        for day in ["2024-03-11", "2024-03-12"]:
            folder = tmp_path / "crawl" / shard / day
            folder.mkdir(parents=True)
            (folder / f"stock_{day}_1th.txt").write_text(
                quote_line("甲", "SH600001", 10.0, T0) + "\n", encoding="utf-8")
    root = str(tmp_path / "crawl")
    every = parse_snapshot_lines(read_snapshot_files(spark, root)).collect()
    assert len(every) == 4
    one = parse_snapshot_lines(read_snapshot_files(spark, root, days=["2024-03-12"])).collect()
    assert len(one) == 2 and {str(r.day) for r in one} == {"2024-03-12"}
    assert {r.crawl_no for r in one} == {1}
