"""Stream jobs give the same rows for any cut of a topic into micro-batches, also with stops and failures (made-up ticks)."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import models as M
import pytest
from conftest import feed_frame, quote_line, tick_records
from quotelake.catalog import stream_table
from quotelake.plans import live
from quotelake.sources import feeds
from quotelake.sources.snapshots import path_crawl_no, path_day
from quotelake.streaming import arrival, folds, jobs, runtime
from test_folds import _random_ticks

CLOCK = iter(range(1_700_000_000, 1_800_000_000))


def two_partitions(seed, n=160):
    """Records of a topic with two partitions, in offset order within each."""
    records = sorted(tick_records(_random_ticks(seed, n)), key=lambda r: r[5])
    ends = [0, 0]
    for i, r in enumerate(records):
        p = i % 3 % 2
        records[i] = (*r[:3], p, ends[p], *r[5:])
        ends[p] += 1
    return records


def cut(records, seed, parts):
    """The partitions are read at their own pace: each is cut anywhere, and some micro-batches hold only one of them."""
    rng = random.Random(seed)
    batches = [[] for _ in range(parts)]
    for p in (0, 1):
        own = [r for r in records if r[3] == p]
        places = sorted(rng.randrange(len(own) + 1) for _ in range(parts - 1))
        for batch, a, b in zip(batches, [0, *places], [*places, len(own)]):
            batch += own[a:b]
    return [b for b in batches if b]


def land(spark, root, batches):
    folder = os.path.join(root, "tick_feed.parquet")
    for batch in batches:
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        feed_frame(spark, batch).coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - before:
            now = next(CLOCK)
            os.utime(f"{folder}/{name}", (now, now))


def stream(spark, root):
    return stream_table(spark, str(root), "tick_feed", max_files_per_trigger=1)


def test_folds_follow_arrival_order_for_any_cut(spark, tmp_path):
    records = two_partitions(21)
    valid = feeds.valid_ticks(feeds.decode_records(feed_frame(spark, records)))
    expected = M.streaks([r.asDict() for r in valid.collect()], M.arrival_order)
    for seed in (1, 2):
        batches = cut(records, seed, 4)
        batches[-1].append(batches[0][0])  # a copy that comes late
        land(spark, str(tmp_path / f"topic{seed}"), batches)
        found = jobs.run_price_streaks(stream(spark, tmp_path / f"topic{seed}"), str(tmp_path / f"job{seed}"), partitions=2).collect()
        assert {(r.partition, r.offset): (r.direction, r["count"], r.run_start_price, r.code) for r in found} == expected
        assert len(found) == len(expected)
        last = runtime.batch_versions(spark, str(tmp_path / f"job{seed}/arrival/progress"))[-1]
        progress = spark.read.parquet(str(tmp_path / f"job{seed}/arrival/progress/batch={last}")).collect()
        assert sorted((r.partition, len(r.seen)) for r in progress) == [(0, 1), (1, 1)]  # no gap, one run each


def test_offset_runs_join_over_gaps_that_close(spark):
    offsets = [0, 1, 2, 5, 6, 9, 65_535, 65_536, 65_537]
    rows = [(None, None, "t", 0, o, dt.datetime(2024, 3, 11), 0) for o in offsets]
    seen = arrival.joined_runs(arrival.offset_runs(feed_frame(spark, rows))).first().seen
    assert [tuple(run) for run in seen] == [(0, 2), (5, 6), (9, 9), (65_535, 65_537)]


def test_a_quiet_partition_is_waited_for_only_so_long(spark, tmp_path):
    order = arrival.ArrivalOrder(spark, str(tmp_path), partitions=2, patience=60)
    rows = [("t", p, dt.datetime(2024, 3, 11, 1, minute), []) for p, minute in ((0, 30), (1, 10))]
    progress = spark.createDataFrame(rows, arrival.PROGRESS_SCHEMA)
    time = {m: int(dt.datetime(2024, 3, 11, 1, m, tzinfo=dt.timezone.utc).timestamp() * 1e6) for m in (10, 30)}
    assert order.passed(progress) == time[30] and order.passed(progress.where("partition = 0")) is None
    order.patience = None
    assert order.passed(progress) == time[10]


def test_service_takes_each_signal_once_over_stops_and_failures(spark, tmp_path, monkeypatch):
    ticks = _random_ticks(31, 200)
    prices = [10 + 0.02 * k for k in range(12)]
    ticks += [("升", "SH600009", round(p, 2), 1710120600 + 20 * k, {"volume": 1000 * k + 1000}) for k, p in enumerate(prices)]
    records = sorted(tick_records(ticks), key=lambda r: r[5])
    ends = defaultdict(int)
    for i, r in enumerate(records):
        records[i] = (*r[:3], i % 2, ends[i % 2], *r[5:])
        ends[i % 2] += 1
    land(spark, str(tmp_path / "whole"), [records])
    whole = jobs.run_signal_service(stream(spark, tmp_path / "whole"), str(tmp_path / "one"), show=False, input_ended=True, partitions=2).collect()
    assert {r.kind for r in whole} == {"turnover", "streak", "fast_change"}

    batches, folder, root = cut(records, 5, 4), str(tmp_path / "two"), tmp_path / "parts"
    branches = [jobs.FastChangeAlerts, jobs.StreakAlerts, jobs.TurnoverBoard]
    for batch, branch in zip(batches, [*branches, None]):
        land(spark, str(root), [batch])
        if branch:  # the branch works on a micro-batch, and the service stops before that is done
            with monkeypatch.context() as patched:
                run = branch.__call__

                def stopped(self, ticks, batch_id, ended):
                    run(self, ticks, batch_id, ended)
                    raise RuntimeError("stopped for this test")

                patched.setattr(branch, "__call__", stopped)
                with pytest.raises(Exception, match="stopped for this test"):
                    jobs.run_signal_service(stream(spark, root), folder, show=False, partitions=2)
        found = jobs.run_signal_service(stream(spark, root), folder, f"{folder}/alerts", show=False, input_ended=branch is None, partitions=2)
    assert sorted(map(str, found.collect())) == sorted(map(str, whole))


def test_snapshot_files_are_taken_by_day_and_crawl(spark, tmp_path):
    files = [(day, n) for day in ("2024-03-11", "2024-03-12") for n in (1, 2, 10, 11)]
    random.Random(1).shuffle(files)
    expected = []

    def put(day, n):
        path = tmp_path / "land" / "s1" / day / f"stock_{day}_{n}th.txt"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(quote_line("甲", "SH600001", n, 1710120600) + "\n", encoding="utf-8")
        expected.append((day, n))

    for day, n in files[:6]:
        put(day, n)
    folder = str(tmp_path / "job")
    jobs.run_snapshot_files(spark, str(tmp_path / "land"), folder, files_per_step=2)
    taken = spark.read.parquet(f"{folder}/files").orderBy("batch", "file_no").select(path_day("path").cast("string"), path_crawl_no("path"))
    assert [tuple(r) for r in taken.collect()] == sorted(expected)
    for day, n in files[6:]:
        put(day, n)
    jobs.run_snapshot_files(spark, str(tmp_path / "land"), folder, files_per_step=2)
    rows = jobs.streamed_quotes(spark, folder).collect()
    assert sorted((str(r.day), r.crawl_no) for r in rows) == sorted(expected) and all(r.price == r.crawl_no for r in rows)


def test_each_replayed_day_starts_afresh(spark, tmp_path):
    lines, expected = [], {}
    for d, day in enumerate(("2024-03-11", "2024-03-12")):
        ticks = []
        for n in (1, 2, 10, 11):  # crawl 2 comes before crawl 10
            at = 1710120600 + 86_400 * d + 60 * n
            line = quote_line("甲", "SH600001", 10.0, at, volume=1000.0 * n * (d + 1), turnover_rate=0.5)
            lines += [(f"crawl/s1/{day}/stock_{day}_{n}th.txt", line), (f"crawl/s1/{day}/stock_{day}_{n}th.txt", "cut,short")]
            ticks.append({"name": "甲", "code": "SH600001", "price": 10.0, "volume": 1000.0 * n * (d + 1), "amount": 10000.0, "turnover_rate": 0.5,
                          "epoch_s": at, "partition": 0, "offset": n, "timestamp": dt.datetime.fromtimestamp(at)})
        scores = [row[3] for row in M.turnover(ticks).values() if row[3] not in (None, -1.0, 0.0)]
        expected[day] = sorted(scores, reverse=True)[:5]
    spark.createDataFrame(lines, "path string, line string").write.parquet(str(tmp_path / "snapshot_lines.parquet"))
    found = defaultdict(list)
    for r in live.replay_recorded_day(spark, str(tmp_path), show=False).orderBy("day", "rank").collect():
        found[str(r.day)].append(r.score)
    assert found == expected
    only = live.replay_recorded_day(spark, str(tmp_path), days=["2024-03-12"], show=False)
    assert [r.score for r in only.orderBy("rank").collect()] == expected["2024-03-12"]


def test_a_fold_takes_a_busy_stock_in_parts(spark, tmp_path):
    """However many ticks a stock has in a micro-batch, the fold never gets more than an Arrow batch of them."""
    ticks = feeds.valid_ticks(feeds.decode_records(feed_frame(spark, tick_records(_random_ticks(41, 300)))))
    expected = M.streaks([r.asDict() for r in ticks.collect()], M.arrival_order)

    def measured(key, parts, state):
        for rows in parts:
            state.update(((state.get or (0,))[0] + len(rows),))
            yield rows[["name", "offset"]].assign(taken=len(rows))

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        counted = folds.KeyedFold(spark, str(tmp_path / "sizes"), measured, "name string, offset long, taken long", "total long")
        rows = counted(ticks, 0).collect()
        streaks = folds.streak_fold(spark, str(tmp_path / "streaks"), all_rows=True)
        for batch_id, half in enumerate(("timestamp < '2024-03-11 12:00:00'", "timestamp >= '2024-03-11 12:00:00'")):
            streaks(ticks.where(half), batch_id)
        found = streaks.rows().collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == 300 and max(r.taken for r in rows) <= 7
    assert {(r.partition, r.offset): (r.direction, r["count"], r.run_start_price, r.code) for r in found} == expected
