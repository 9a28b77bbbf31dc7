"""Stream jobs over the landed topics, run to the end of the available input.

Each function reads a topic table as a stream (the same code runs on a
Kafka source), runs the job in a fresh folder under the shared work folder
(checkpoint, side state and outputs) and returns the job's final result as
a batch DataFrame read from what the job wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.catalog import read_table, stream_table
from quotelake.operators.volume import day_volumes, volume_steps
from quotelake.operators.windows import alert_records
from quotelake.plans.ingest import replay_records
from quotelake.session import cut_lineage, run_dir
from quotelake.sources.snapshots import parse_snapshot_lines
from quotelake.streaming import jobs


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "tick_feed")


def _partitions(spark: SparkSession, root: str) -> int:
    """How many partitions the landed topic has, so that a stream waits for all of them."""
    return read_table(spark, root, "tick_feed").select("topic", "partition").distinct().count()


def archive_valid_ticks(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Valid ticks archived by day, each record exactly once; rejects quarantined."""
    folder = folder or run_dir(spark, "archive")
    jobs.run_archive(_ticks(spark, root), folder)
    return jobs.archived_ticks(spark, folder)


def relay_collector_feed(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Collector records relayed into the tick topic as JSON envelopes."""
    folder = folder or run_dir(spark, "relay")
    jobs.run_relay(stream_table(spark, root, "collector_feed"), f"{folder}/topic", folder)
    return spark.read.parquet(f"{folder}/topic").select("src_partition", "src_offset",
                                                        "key", "value")


def stream_daily_stats(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per day and stock: ticks, high, low, mean and latest price, kept live."""
    return jobs.run_daily_stats(_ticks(spark, root), folder or run_dir(spark, "daily-stats"))


def stream_market_breadth(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per day and market: codes up, unchanged and down, kept live."""
    return jobs.run_market_breadth(_ticks(spark, root), folder or run_dir(spark, "breadth"))


def live_volume_surge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stocks that trade more than usual for the time of day, measured by their earlier landed days."""
    history = volume_steps(day_volumes(parse_snapshot_lines(read_table(spark, root, "snapshot_lines"))))
    return jobs.run_volume_surges(_ticks(spark, root), cut_lineage(history, "volume-steps"), folder or run_dir(spark, "surges"))


def stream_price_streaks(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Runs per stock folded in arrival order over the tick stream."""
    return jobs.run_price_streaks(_ticks(spark, root), folder or run_dir(spark, "streaks"), partitions=_partitions(spark, root))


def live_streak_alerts(spark: SparkSession, root: str, folder: str | None = None,
                       show: bool = True) -> DataFrame:
    """Ticks extending a long, large run, printed per micro-batch when ``show``."""
    return jobs.run_streak_alerts(_ticks(spark, root), folder or run_dir(spark, "streak-alerts"), show=show,
                                  partitions=_partitions(spark, root))


def stream_turnover_increments(spark: SparkSession, root: str,
                               folder: str | None = None) -> DataFrame:
    """Turnover increments per stock, ticks numbered in arrival order."""
    return jobs.run_turnover_increments(_ticks(spark, root), folder or run_dir(spark, "turnover"),
                                        partitions=_partitions(spark, root)).drop("timestamp")


def turnover_leaderboard_job(spark: SparkSession, source_root: str, folder: str,
                             n: int = 5, show: bool = False) -> DataFrame:
    """Run (or resume) the leaderboard job over ``source_root``'s tick topic
    and return the leaderboard as it stands."""
    return jobs.run_turnover_leaderboard(_ticks(spark, source_root), folder, n, show, partitions=_partitions(spark, source_root))


def live_turnover_leaderboard(spark: SparkSession, root: str, folder: str | None = None,
                              n: int = 5, show: bool = True) -> DataFrame:
    """The running turnover job's leaderboard after the last record."""
    return turnover_leaderboard_job(spark, root, folder or run_dir(spark, "leaderboard"), n, show)


def stream_fast_change_alerts(spark: SparkSession, root: str,
                              folder: str | None = None) -> DataFrame:
    """Fast-change alerts on the stream with a 2-second watermark."""
    job = jobs.run_window_alerts(_ticks(spark, root), folder or run_dir(spark, "fast-change"),
                                 input_ended=True, partitions=_partitions(spark, root))
    return job.alerts()


def live_fast_change_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The alert branch: alerts as JSON records to the alert topic, late ticks aside."""
    folder = folder or run_dir(spark, "alert-topic")
    job = jobs.run_window_alerts(_ticks(spark, root), folder, alert_sink=f"{folder}/alert_topic",
                                 input_ended=True, partitions=_partitions(spark, root))
    return alert_records(job.alerts()).select(
        "stock_name", "window_start", "type", "stock_code", "state", "rate", "json")


def live_signal_service(spark: SparkSession, root: str, folder: str | None = None, show: bool = True) -> DataFrame:
    """Every signal of all three branches, each once, from one service on the tick topic."""
    folder = folder or run_dir(spark, "signal-service")
    return jobs.run_signal_service(_ticks(spark, root), folder, alert_sink=f"{folder}/alert_topic", show=show,
                                   input_ended=True, partitions=_partitions(spark, root))


def replay_recorded_day(spark: SparkSession, root: str, days: Sequence[str] | None = None, folder: str | None = None,
                        n: int = 5, show: bool = True) -> DataFrame:
    """The leaderboard that the turnover job would have shown at the end of each recorded day.

    The days' snapshot files are published to a topic, each day to a partition of
    its own, whole files by crawl number. The job reads that topic; it keeps
    stocks and leaderboards per partition, so that every day starts afresh.
    """
    folder = folder or run_dir(spark, "replayed-days")
    records = replay_records(read_table(spark, root, "snapshot_lines"))
    if days is not None:
        records = records.where(F.col("day").cast("string").isin(list(map(str, days))))
    day_no = F.datediff("day", F.lit("1970-01-01").cast("date"))
    topic = f"{folder}/topic/tick_feed.parquet"
    (records.where("day is not null").select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit("replayed_days").alias("topic"),
        day_no.alias("partition"), F.col("seq").alias("offset"), F.timestamp_micros("seq").alias("timestamp"), F.lit(0).alias("timestampType"))
     .write.mode("append").parquet(topic))
    board = jobs.run_turnover_leaderboard(_ticks(spark, f"{folder}/topic"), folder, n, show, per_partition=True)
    return board.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("partition")).alias("day"), "rank", "name", "code", "price",
                        "volume_delta", "shares", "score", "epoch_s")


def stream_snapshot_folders(spark: SparkSession, landing_root: str,
                            folder: str | None = None) -> DataFrame:
    """Typed quote rows from landed snapshot folders read as a file stream."""
    folder = folder or run_dir(spark, "snapshots")
    jobs.run_snapshot_files(spark, landing_root, folder)
    return jobs.streamed_quotes(spark, folder)


def late_tick_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """The late ticks a window-alert job in ``folder`` set aside."""
    from quotelake.streaming.windows import LATE_SCHEMA
    from quotelake.streaming import runtime

    return runtime.read_all_versions(spark, f"{folder}/windows/late", LATE_SCHEMA).select(
        "partition", "offset", "name", "epoch_s", "timestamp", F.col("watermark"))
