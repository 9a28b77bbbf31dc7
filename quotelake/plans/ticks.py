"""Batch jobs over the tick topic: decoding, validation and intraday signals.

The tick topic is read from its landed table (the Kafka record shape). A
record captured twice is one record; every signal works on valid ticks, in
tick order ``(epoch_s, partition, offset)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.catalog import read_table
from quotelake.functions.clock import EXCHANGE_TZ, exchange_day
from quotelake.operators import backtest, market
from quotelake.operators import ticks as T
from quotelake.operators import turnover as TO
from quotelake.operators import windows as W
from quotelake.operators.history import merged_history, sourced_quotes
from quotelake.session import cut_lineage, run_dir
from quotelake.sources import feeds
from quotelake.sources.snapshots import parse_snapshot_lines

# The very active stock the stream job's debugging filter watches by default.
DEFAULT_WATCHED = ("澜衡金控",)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return feeds.distinct_records(read_table(spark, root, "tick_feed"))


def decode_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Tick-topic records of either envelope form decoded into typed ticks."""
    return feeds.decode_records(_records(spark, root))


def valid_ticks(spark: SparkSession, root: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Decoded ticks with every field present and a non-zero time, plus day."""
    return feeds.valid_ticks(decode_ticks(spark, root), tz)


def quarantine_bad_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Tick-topic records that are not valid ticks, with the first rule broken.

    The quarantine is written as a Parquet table to ``output`` (a folder that
    must not exist yet; a fresh one under the work folder by default) and the
    rows written are returned.
    """
    output = output or run_dir(spark, "quarantine-records")
    feeds.quarantine_records(_records(spark, root)).write.parquet(output)
    return spark.read.parquet(output)


def dedup_feed_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """First-arrived record of each message, with its number of deliveries."""
    return feeds.collapse_redeliveries(_records(spark, root))


def intraday_bars(spark: SparkSession, root: str, seconds: int = 60, output: str | None = None) -> DataFrame:
    """Price bars per stock from valid ticks, each message counted once however often it was delivered.

    The bars are written as a table partitioned by day to ``output``, a folder
    that must not exist yet (by default one in the work folder), and read back.
    """
    first = dedup_feed_redeliveries(spark, root).select("partition", "offset")
    bars = market.price_bars(valid_ticks(spark, root).join(first, ["partition", "offset"], "left_semi"), seconds)
    output = output or run_dir(spark, "bars")
    bars.write.partitionBy("day").parquet(output)
    return spark.read.schema(bars.schema).parquet(output).select(bars.columns)


def quote_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Landed files and the tick topic merged into one history that holds each quote once.

    The history is written to ``output``, partitioned by day. A later run
    replaces the days that it has quotes of. The rows of quotes on which values
    differ are written to ``<output>-differences`` in the same way; ``landed``
    tells the source.
    """
    output = (output or run_dir(spark, "history")).rstrip("/")
    rows = cut_lineage(sourced_quotes(parse_snapshot_lines(read_table(spark, root, "snapshot_lines")), decode_ticks(spark, root)), "quotes")
    merged = merged_history(rows)

    def write(table: DataFrame, path: str) -> DataFrame:
        table.repartition("day", F.pmod(F.xxhash64("code"), F.lit(16))).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    history = write(merged, output)
    differing = history.where("differs").select(F.col("code").alias("of_code"), F.col("epoch_s").alias("of_time"), "day")
    write(rows.distinct().join(differing, F.col("code").eqNullSafe(F.col("of_code")) & (F.col("epoch_s") == F.col("of_time")))
          .drop("of_code", "of_time"), f"{output}-differences")
    return history.select(merged.columns)


def select_stocks(spark: SparkSession, root: str,
                  names: Sequence[str] = DEFAULT_WATCHED) -> DataFrame:
    """Valid ticks of the given stock names (exact match)."""
    valid = valid_ticks(spark, root)
    names = list(names)
    kept = valid.where(F.col("name").isin(names)) if names else valid.where(F.lit(False))
    return kept.select("partition", "offset", "name", "code", "price", "epoch_s")


def _price_ticks(spark: SparkSession, root: str) -> DataFrame:
    return valid_ticks(spark, root).select("partition", "offset", "name", "code",
                                           "epoch_s", "price")


def order_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Each valid tick's 1-based position in its stock's tick order."""
    numbered = T.number_ticks(_price_ticks(spark, root))
    return numbered.select("partition", "offset", "name", "epoch_s", "tick_no")


def price_move_count(spark: SparkSession, root: str) -> DataFrame:
    """Running count of price changes per stock (the unused counting fold)."""
    counted = T.price_move_count(_price_ticks(spark, root))
    return counted.select("partition", "offset", "name", "epoch_s", "moves")


def price_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Direction, length and start price of each stock's current run, per tick."""
    streaks = T.price_streaks(_price_ticks(spark, root))
    return streaks.select("partition", "offset", "name", "code", "epoch_s", "price",
                          "direction", "count", "run_start_price")


def streak_alerts(spark: SparkSession, root: str, warn_count: int = 4,
                  warn_threshold: float = 0.3) -> DataFrame:
    """Ticks extending a run of more than 4 moves and more than 0.3 percent."""
    return T.streak_alerts(price_streaks(spark, root), warn_count, warn_threshold)


def turnover_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Valid ticks projected to the turnover fields, zero turnover rates dropped."""
    return TO.turnover_inputs(valid_ticks(spark, root))


def share_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Tradable shares per stock from its first turnover tick."""
    return TO.share_estimate(turnover_inputs(spark, root))


def turnover_increments(spark: SparkSession, root: str) -> DataFrame:
    """Turnover growth per stock exactly as the original keyed fold computes it."""
    return TO.turnover_increments(turnover_inputs(spark, root))


def turnover_increments_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Turnover growth per stock and day from plain previous-tick differences."""
    return TO.turnover_increments_corrected(turnover_inputs(spark, root))


def turnover_signals(spark: SparkSession, root: str) -> DataFrame:
    """Turnover increments with a real score (not null, -1 or 0)."""
    return TO.turnover_signals(turnover_increments(spark, root))


def turnover_top_n(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n best turnover signals across all stocks."""
    return TO.top_signals(turnover_signals(spark, root), n)


def turnover_top_n_distinct(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n best stocks by their best turnover signal."""
    return TO.top_distinct_stocks(turnover_signals(spark, root), n)


def turnover_top_n_daily(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per day, the n best corrected turnover signals."""
    corrected = turnover_increments_corrected(spark, root)
    signals = corrected.where(F.col("score").isNotNull() & (F.col("score") != 0))
    return TO.top_signals_per_day(signals, n)


def running_top_n(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The turnover leaderboard as it stood after every second."""
    return TO.running_top_n(turnover_signals(spark, root), n)


def _window_ticks(spark: SparkSession, root: str) -> DataFrame:
    return valid_ticks(spark, root).select("partition", "offset", "timestamp", "name", "code",
                                           "epoch_s", "price", "market_cap")


def sliding_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest- and lowest-priced ticks per stock, 30 s windows every 5 s."""
    return W.sliding_extremes(_window_ticks(spark, root))


def fast_change_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Window alerts with the direction read from market cap, as written."""
    return W.fast_change_alerts(sliding_extremes(spark, root), "market_cap")


def fast_change_alerts_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Window alerts with the intended direction: rise if the high came later."""
    return W.fast_change_alerts(sliding_extremes(spark, root), "epoch_s")


def alert_records(spark: SparkSession, root: str) -> DataFrame:
    """Fast-change alerts as alert-topic records with their JSON text."""
    return W.alert_records(fast_change_alerts(spark, root))


def fast_change_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day, stock and direction: alert count, largest rate, first window."""
    return W.alert_summary(fast_change_alerts_by_time(spark, root))


def late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Valid ticks that arrived after all six of their windows had closed."""
    return W.late_ticks(_window_ticks(spark, root))


def daily_signal_digest(spark: SparkSession, root: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per day and stock: fast-change alerts, streak alerts and turnover signals.

    The topic is decoded once; the three signal jobs start from the stored
    valid ticks.
    """
    valid = cut_lineage(valid_ticks(spark, root).select(
        "partition", "offset", "timestamp", "name", "code", "epoch_s", "price", "market_cap",
        "volume", "amount", "turnover_rate", "day"))
    window_ticks = valid.select("partition", "offset", "timestamp", "name", "code", "epoch_s",
                                "price", "market_cap")
    price_ticks = valid.select("partition", "offset", "name", "code", "epoch_s", "price")
    alerts = W.fast_change_alerts(W.sliding_extremes(window_ticks), "market_cap").select(
        exchange_day(F.col("window_start"), tz).alias("day"), "name", F.lit("fast").alias("kind"))
    streaks = T.streak_alerts(T.price_streaks(price_ticks)).select(
        exchange_day(F.col("epoch_s"), tz).alias("day"), "name", F.lit("streak").alias("kind"))
    signals = TO.turnover_signals(TO.turnover_increments(TO.turnover_inputs(valid))).select(
        exchange_day(F.col("epoch_s"), tz).alias("day"), "name", F.lit("turnover").alias("kind"))
    kind = F.col("kind")
    return (alerts.unionByName(streaks).unionByName(signals)
            .groupBy("day", "name")
            .agg(F.count_if(kind == "fast").alias("fast_change_alerts"),
                 F.count_if(kind == "streak").alias("streak_alerts"),
                 F.count_if(kind == "turnover").alias("turnover_signals")))


def alert_backtest(spark: SparkSession, root: str, horizon: int = backtest.HORIZON_SECONDS) -> DataFrame:
    """Per day, kind of alert and direction: how often the price went on that way within ``horizon`` seconds."""
    valid = cut_lineage(_window_ticks(spark, root), "window-ticks")
    changes = W.fast_change_alerts(W.sliding_extremes(valid), "epoch_s").select(
        F.lit("fast_change").alias("kind"), "name", "state", F.col("window_end").alias("raised"))
    direction = F.when(F.col("direction") == 1, "rise").otherwise("fall")
    streaks = T.streak_alerts(T.price_streaks(valid.select("partition", "offset", "name", "code", "epoch_s", "price"))).select(
        F.lit("streak").alias("kind"), "name", direction.alias("state"), F.col("epoch_s").alias("raised"))
    return backtest.judged_alerts(changes.union(streaks), valid, horizon)


def late_tick_share(spark: SparkSession, root: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per trading day: valid ticks, ticks too late for all their windows under
    the 2-second watermark, and the late share, for tuning the allowed disorder."""
    window_ticks = cut_lineage(_window_ticks(spark, root), "window-ticks")
    late = W.late_ticks(window_ticks).select("partition", "offset", F.lit(1).alias("late"))
    marked = window_ticks.join(late, ["partition", "offset"], "left")
    return (marked.groupBy(exchange_day(F.col("epoch_s"), tz).alias("day"))
            .agg(F.count(F.lit(1)).alias("valid_ticks"),
                 F.count("late").alias("late_ticks"))
            .withColumn("late_share", F.col("late_ticks") / F.col("valid_ticks")))
