"""Volume forecasts, volume surges over micro-batches, and stock peers across blocks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quotelake.catalog import read_table
from quotelake.operators import market, peers, volume
from quotelake.plans import live
from quotelake.sources.snapshots import parse_snapshot_lines


def _quotes(spark, data_dir, folder="sf0.01"):
    return parse_snapshot_lines(read_table(spark, os.path.join(data_dir, folder), "snapshot_lines"))


def test_forecast_beats_the_day_before_and_looks_at_nothing_later(spark, data_dir):
    volumes = volume.day_volumes(_quotes(spark, data_dir)).cache()
    every = volume.volume_forecasts(volumes).cache()
    error = volume.forecast_errors(every).first()
    assert error.forecast_error <= error.naive_error / 2
    assert every.where("forecast is null or forecast < volume").isEmpty()
    assert every.count() == volumes.where("day > '2024-03-11'").select("day", "crawl_no", "code").distinct().count()
    known = volume.volume_forecasts(volumes.where("day < '2024-03-14' or day = '2024-03-14' and crawl_no <= 20"))
    both = known.alias("a").join(every.alias("b"), ["day", "crawl_no", "code"])
    assert both.count() == known.count() > 0
    assert both.where(F.abs(F.col("a.forecast") - F.col("b.forecast")) > 1e-9 * F.col("b.forecast")).isEmpty()


def test_forecast_of_a_stock_without_history_or_trade(spark):
    rows = [("2024-03-11", 1, "SH1", 36000, 0.0), ("2024-03-11", 2, "SH1", 39600, 50.0), ("2024-03-11", 3, "SH1", 43200, 100.0),
            ("2024-03-12", 1, "SH1", 36000, 0.0), ("2024-03-12", 1, "SH2", 36000, 0.0), ("2024-03-12", 2, "SH2", 39600, 10.0)]
    table = spark.createDataFrame(rows, "day string, crawl_no int, code string, second long, volume double").withColumn("day", F.to_date("day"))
    found = {(r.crawl_no, r.code): r.forecast for r in volume.volume_forecasts(table).collect()}
    assert found == {(1, "SH1"): 100.0, (1, "SH2"): 0.0, (2, "SH2"): 20.0}
    assert volume.volume_forecasts(table.limit(0)).isEmpty()


def test_surges_do_not_depend_on_micro_batches(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    read_table(spark, source, "snapshot_lines").write.parquet(f"{tmp_path}/snapshot_lines.parquet")
    read_table(spark, source, "tick_feed").repartition(3, "offset").write.parquet(f"{tmp_path}/tick_feed.parquet")
    stream = live.stream_table
    try:
        live.stream_table = lambda *args: stream(*args, max_files_per_trigger=1)
        cut = live.live_volume_surge(spark, str(tmp_path))
    finally:
        live.stream_table = stream
    whole = live.live_volume_surge(spark, source)
    assert whole.count() == cut.count() > 0 and whole.exceptAll(cut).isEmpty()


def test_peers_are_the_same_for_any_number_of_blocks(spark, data_dir):
    changes = market.crawl_changes(_quotes(spark, data_dir)).cache()
    whole, blocks = (peers.stock_peers(changes, block_codes=size) for size in (1000, 4))
    assert whole.count() > 0 and whole.exceptAll(blocks).isEmpty() and blocks.exceptAll(whole).isEmpty()


def test_stocks_that_never_move_have_no_peers(spark):
    rows = [(f"SH{k}", crawl, float(crawl * (k - 1) % 7)) for k in range(1, 4) for crawl in range(25)] + [("SH9", 3, 1.0), ("SH9", 4, None)]
    changes = spark.createDataFrame(rows, "code string, crawl_no int, change double").withColumn("day", F.lit("2024-03-11").cast("date"))
    assert {(r.code, r.peer) for r in peers.stock_peers(changes).collect()} == {("SH2", "SH3"), ("SH3", "SH2")}
    assert peers.stock_peers(changes.limit(0)).isEmpty()
