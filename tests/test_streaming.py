"""Stream jobs over several micro-batches equal the batch rules."""

from __future__ import annotations

import glob
import math
import os
from collections import defaultdict

import models as M
from conftest import feed_frame, tick_records
from test_folds import _random_ticks
from quotelake.catalog import stream_table
from quotelake.operators import turnover as TO
from quotelake.sources import feeds
from quotelake.streaming import jobs, runtime


def _land(spark, root, records, parts):
    """Land records as ``parts`` Parquet files in arrival order, oldest first."""
    records = sorted(records, key=lambda r: (r[5], r[3], r[4]))
    size = math.ceil(len(records) / parts)
    folder = os.path.join(root, "tick_feed.parquet")
    for i in range(parts):
        chunk = records[i * size:(i + 1) * size]
        feed_frame(spark, chunk).coalesce(1).write.mode("append").parquet(folder)
        for f in glob.glob(os.path.join(folder, "part-*.parquet")):
            if not hasattr(_land, "seen"):
                _land.seen = set()
            if f not in _land.seen:
                _land.seen.add(f)
                os.utime(f, (1_700_000_000 + len(_land.seen), 1_700_000_000 + len(_land.seen)))


def _valid_rows(spark, records):
    valid = feeds.valid_ticks(feeds.decode_records(feeds.distinct_records(feed_frame(spark, records))))
    return [r.asDict() for r in valid.collect()]


def test_stream_folds_equal_arrival_order_models(spark, tmp_path):
    records = tick_records(_random_ticks(3, 300))
    records.append(records[5])  # a record captured twice
    root = str(tmp_path / "topic")
    _land(spark, root, records, 3)
    stream = stream_table(spark, root, "tick_feed", max_files_per_trigger=1)
    rows = _valid_rows(spark, records)

    found = jobs.run_price_streaks(stream, str(tmp_path / "streaks"))
    got = {(r.partition, r.offset): (r.direction, r["count"], r.run_start_price, r.code) for r in found.collect()}
    assert got == M.streaks(rows, M.arrival_order)

    found = jobs.run_turnover_increments(stream, str(tmp_path / "turnover"))
    inputs = [r.asDict() for r in TO.turnover_inputs(spark.createDataFrame(rows)).collect()]
    got = {(r.partition, r.offset): (r.k, r.volume_delta, r.shares, r.score) for r in found.collect()}
    assert got == M.turnover(inputs, M.arrival_order)


def test_stream_stats_and_window_alerts(spark, tmp_path):
    records = tick_records(_random_ticks(4, 300))
    root = str(tmp_path / "topic")
    _land(spark, root, records, 4)
    _land(spark, root, [records[0], records[1]], 1)  # copies arriving in a later batch
    stream = stream_table(spark, root, "tick_feed", max_files_per_trigger=1)
    rows = _valid_rows(spark, records)

    stats = {(r.day, r.name): (r.ticks, r.high, r.low, r.last_price)
             for r in jobs.run_daily_stats(stream, str(tmp_path / "stats")).collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[(r["day"], r["name"])].append(r)
    assert stats == {k: (len(v), max(x["price"] for x in v), min(x["price"] for x in v),
                         max(v, key=M.tick_order)["price"]) for k, v in groups.items()}

    breadth = {(r.day, r.market): (r.rise, r.const, r.fall)
               for r in jobs.run_market_breadth(stream, str(tmp_path / "breadth")).collect()}
    codes = defaultdict(list)
    for r in rows:
        codes[(r["day"], r["code"])].append(r)
    expected = defaultdict(lambda: [0, 0, 0])
    for (day, code), v in codes.items():
        v.sort(key=M.tick_order)
        change = v[-1]["price"] - v[0]["price"]
        expected[(day, code[:2])][0 if change > 0 else 1 if change == 0 else 2] += 1
    assert breadth == {k: tuple(v) for k, v in expected.items()}

    job = jobs.run_window_alerts(stream, str(tmp_path / "alerts"), input_ended=True)
    wm = M.watermarks(rows)
    windows = defaultdict(list)
    late = set()
    for r in rows:
        w = wm[math.floor(r["timestamp"].timestamp())]
        last = (r["epoch_s"] // 5) * 5
        if w is not None and last + 30 <= w:
            late.add((r["partition"], r["offset"]))
        for s in range(last - 25, last + 1, 5):
            if w is None or s + 30 > w:
                windows[(r["name"], s)].append(r)
    ext = {}
    for key, ticks in windows.items():
        ticks.sort(key=M.tick_order)
        hi = min(ticks, key=lambda r: (-r["price"],) + M.tick_order(r))
        lo = min(ticks, key=lambda r: (r["price"],) + M.tick_order(r))
        ext[key] = (len(ticks), hi, lo, ticks[0]["code"])
    got = {(r.name, r.window_start): (r.state, r.rate, r.code) for r in job.alerts().collect()}
    assert got == M.fast_change(ext, "market_cap")
    assert {(r.partition, r.offset) for r in job.late_ticks().collect()} == late


def test_window_alerts_do_not_depend_on_the_batch_cut(spark, tmp_path):
    """Cuts fall inside an arrival second, and one run stops half-way."""
    ticks = _random_ticks(11, 150)
    for t in ticks:
        t[4]["arrival"] = (t[3] + 1) // 20 * 20  # many ticks share an arrival second
    records = sorted(tick_records(ticks), key=lambda r: (r[5], r[3], r[4]))
    results = []
    for parts in (1, 5):
        root = str(tmp_path / f"topic-{parts}")
        _land(spark, root, records, parts)
        stream = stream_table(spark, root, "tick_feed", max_files_per_trigger=1)
        job = jobs.run_window_alerts(stream, str(tmp_path / f"job-{parts}"), input_ended=True)
        results.append((sorted(job.alerts().collect()), sorted(job.late_ticks().collect())))
        assert len(runtime.batch_versions(spark, str(tmp_path / f"job-{parts}/windows/open"))) <= 3
    root, folder, half = str(tmp_path / "resumed"), str(tmp_path / "job"), len(records) // 2 + 1
    _land(spark, root, records[:half], 1)
    early = jobs.run_window_alerts(stream_table(spark, root, "tick_feed"), folder).alerts().collect()
    _land(spark, root, records[half:], 1)
    job = jobs.run_window_alerts(stream_table(spark, root, "tick_feed"), folder, input_ended=True)
    results.append((sorted(job.alerts().collect()), sorted(job.late_ticks().collect())))
    assert results[0][0] and results[0] == results[1] == results[2]
    assert set(early) < set(results[0][0])


def test_leaderboard_resumes_after_stop(spark, tmp_path):
    records = sorted(tick_records(_random_ticks(5, 300)), key=lambda r: (r[5], r[3], r[4]))
    whole = str(tmp_path / "whole")
    _land(spark, whole, records, 2)
    jobs.run_turnover_leaderboard(stream_table(spark, whole, "tick_feed"), str(tmp_path / "one"), show=False)
    once = jobs.latest_leaderboard(spark, str(tmp_path / "one")).collect()

    split = str(tmp_path / "split")
    half = len(records) // 2
    _land(spark, split, records[:half], 1)
    folder = str(tmp_path / "two")
    jobs.run_turnover_leaderboard(stream_table(spark, split, "tick_feed"), folder, show=False)
    _land(spark, split, records[half:], 1)
    jobs.run_turnover_leaderboard(stream_table(spark, split, "tick_feed"), folder, show=False)
    assert jobs.latest_leaderboard(spark, folder).collect() == once
    emitted = jobs.emitted_signals(spark, folder)
    assert emitted.count() == emitted.select("partition", "offset").distinct().count()


def test_archive_once_per_record(spark, tmp_path):
    records = tick_records(_random_ticks(6, 120))
    records.append(records[0])
    root = str(tmp_path / "topic")
    _land(spark, root, records, 3)
    folder = str(tmp_path / "archive")
    jobs.run_archive(stream_table(spark, root, "tick_feed", max_files_per_trigger=1), folder)
    jobs.run_archive(stream_table(spark, root, "tick_feed", max_files_per_trigger=1), folder)
    archived = jobs.archived_ticks(spark, folder)
    rows = _valid_rows(spark, records)
    assert archived.count() == len(rows)
    assert archived.select("partition", "offset").distinct().count() == len(rows)


def test_event_time_windows_match_batch_when_in_order(spark, tmp_path):
    from quotelake.operators import windows as W

    ticks = [t for t in _random_ticks(8, 200)]
    for t in ticks:
        t[4]["arrival"] = t[3] + 1  # every tick arrives on time
    records = tick_records(ticks)
    root = str(tmp_path / "topic")
    _land(spark, root, records, 3)
    last = max(t[3] for t in ticks)
    closing = tick_records([("收", "SH999999", 1.0, last + 3600, {"arrival": last + 3601})])
    closing = [(r[0], r[1], r[2], r[3], 10_000, r[5], r[6]) for r in closing]
    _land(spark, root, closing, 1)
    out = jobs.run_event_time_alerts(stream_table(spark, root, "tick_feed", max_files_per_trigger=1),
                                     str(tmp_path / "native"))
    got = {(r.name, r.window_start): (r.state, r.rate) for r in spark.read.parquet(out).collect()}
    valid = feeds.valid_ticks(feeds.decode_records(feeds.distinct_records(feed_frame(spark, records))))
    batch = W.fast_change_alerts(W.sliding_extremes(valid), "market_cap")
    assert got == {(r.name, r.window_start): (r.state, r.rate) for r in batch.collect()}


def test_relay_stream_equals_batch_across_restart(spark, tmp_path):
    from quotelake.schema import FEED_SCHEMA

    records = [(None, bytearray(f"line {i}\n".encode()), "crawl_lines", i % 3, i, r[5], 0)
               for i, r in enumerate(tick_records(_random_ticks(9, 40)))]
    records.append((None, None, "crawl_lines", 0, 999, records[0][5], 0))
    root = str(tmp_path / "collector")
    folder = str(tmp_path / "relay")

    def land(rows):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(
            os.path.join(root, "collector_feed.parquet"))

    land(records[:20])
    jobs.run_relay(stream_table(spark, root, "collector_feed"), f"{folder}/topic", folder)
    land(records[20:])
    jobs.run_relay(stream_table(spark, root, "collector_feed"), f"{folder}/topic", folder)
    relayed = spark.read.parquet(f"{folder}/topic")
    expected = feeds.relay_envelopes(spark.createDataFrame(records, FEED_SCHEMA))
    assert relayed.count() == len(records)
    assert relayed.exceptAll(expected).count() == 0 and expected.exceptAll(relayed).count() == 0
