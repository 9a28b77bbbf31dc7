"""Daily batch jobs over landed snapshot lines.

Each function takes a session and the folder of input tables and returns a
DataFrame; nothing is collected to the driver. The daily job proper is
``daily_market_report``: read a day's snapshots, print the market breadth
report and produce the per-stock return report.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.catalog import read_table
from quotelake.functions.clock import EXCHANGE_TZ
from quotelake.operators import daily, market, peers, volume
from quotelake.session import cut_lineage, run_dir
from quotelake.sources.snapshots import (
    order_snapshot_files,
    parse_snapshot_lines,
    quarantine_snapshot_lines,
    read_snapshot_files,
)


def _quotes(spark: SparkSession, root: str, days: Iterable[str] | None = None,
            keep_price_token: bool = False) -> DataFrame:
    return parse_snapshot_lines(read_table(spark, root, "snapshot_lines"), days,
                                keep_price_token=keep_price_token)


def read_snapshots(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    """Every landed snapshot line as a typed quote row, with day and crawl number."""
    return _quotes(spark, root, days)


def price_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Daily ticks as (day, crawl_no, name, code, market, price, epoch_s)."""
    return daily.price_ticks(_quotes(spark, root))


def session_ticks(spark: SparkSession, root: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Daily ticks inside the crawler's active hours (no lunch pause, nothing after 15:31)."""
    return daily.session_ticks(daily.price_ticks(_quotes(spark, root)), tz)


def _name_stats(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    ticks = daily.daily_ticks(_quotes(spark, root, days, keep_price_token=True))
    return daily.name_day_stats(ticks)


def daily_avg(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean price per (day, name) to 3 decimals, with the first tick's code."""
    return _name_stats(spark, root).select("day", "name", "code", "avg")


def daily_high(spark: SparkSession, root: str) -> DataFrame:
    """Highest price per (day, name), never below -1."""
    return _name_stats(spark, root).select("day", "name", "high")


def daily_low(spark: SparkSession, root: str) -> DataFrame:
    """Lowest price per (day, name)."""
    return _name_stats(spark, root).select("day", "name", "low")


def daily_return(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    """First-to-last percentage return per (day, name), as a number and a label."""
    stats = _name_stats(spark, root, days)
    return stats.select("day", "name", "rate", daily.return_label(F.col("rate")).alias("label"))


def daily_stock_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per (day, name): ticks, avg, high, low, first and last price, return."""
    return _name_stats(spark, root).select(
        "day", "name", "code", "ticks", "avg", "high", "low", "first_price", "last_price", "rate")


def code_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily stock summary per code, so that a renamed stock keeps one row per day."""
    ticks = daily.daily_ticks(_quotes(spark, root, keep_price_token=True))
    return daily.code_day_stats(ticks).select(
        "day", "code", "name", "ticks", "avg", "high", "low", "first_price", "last_price", "rate")


def market_index(spark: SparkSession, root: str) -> DataFrame:
    """Each market's index, weighted by market cap, from crawl to crawl over all landed days."""
    return market.market_index(market.crawl_changes(_quotes(spark, root)))


def stock_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's return, volatility, beta and deepest fall over all landed days."""
    return market.stock_risk(cut_lineage(market.crawl_changes(_quotes(spark, root)), "changes"))


def turnover_strategy(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """What holding the ``n`` stocks with the strongest turnover growth would have earned, crawl after crawl."""
    return market.turnover_strategy(cut_lineage(market.crawl_changes(_quotes(spark, root)), "changes"), n)


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's daily prices, the close also adjusted for dividends and splits."""
    return market.adjusted_prices(_quotes(spark, root))


def stock_peers(spark: SparkSession, root: str, n: int = 10, min_common: int = 20) -> DataFrame:
    """The ``n`` stocks whose price moved most like a stock's own, for each stock."""
    return peers.stock_peers(market.crawl_changes(_quotes(spark, root)), n, min_common)


def day_volume_forecast(spark: SparkSession, root: str, output: str | None = None, show: bool = True) -> DataFrame:
    """At every crawl, how much of each stock will have been traded by the end of the day.

    The forecasts are written to ``output``, a folder that must not exist yet (by
    default one in the work folder). Their median error and that of the naive
    forecast, which repeats the day before, lie in ``<output>-errors`` and are
    printed with ``show``.
    """
    output = (output or run_dir(spark, "volume-forecast")).rstrip("/")
    volume.volume_forecasts(cut_lineage(volume.day_volumes(_quotes(spark, root)), "volumes")).write.parquet(output)
    forecasts = spark.read.parquet(output)
    volume.forecast_errors(forecasts).write.parquet(f"{output}-errors")
    if show:
        spark.read.parquet(f"{output}-errors").show()
    return forecasts.drop("naive")


def session_daily_summary(spark: SparkSession, root: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """The daily stock summary over session ticks only (no lunch pause and
    nothing from 15:31 on), so after-close crawls do not move the return."""
    ticks = daily.session_ticks(daily.daily_ticks(_quotes(spark, root, keep_price_token=True)), tz)
    return daily.name_day_stats(ticks).select(
        "day", "name", "code", "ticks", "avg", "high", "low", "first_price", "last_price", "rate")


def code_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Per day and code, every name the code was quoted under, with its tick
    count and first and last time: listing-day ``N`` names, ``ST``/``*ST``
    prefixes and renames show up as several names for one code."""
    ticks = daily.daily_ticks(_quotes(spark, root))
    return (ticks.groupBy("day", "code", "name")
            .agg(F.count(F.lit(1)).alias("ticks"), F.min("epoch_s").alias("first_epoch_s"),
                 F.max("epoch_s").alias("last_epoch_s")))


def daily_net_change(spark: SparkSession, root: str) -> DataFrame:
    """Last minus first price per (day, code), with the code's market."""
    return daily.code_net_change(daily.daily_ticks(_quotes(spark, root)))


def _breadth_counts(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    return daily.breadth_counts(daily.code_net_change(daily.daily_ticks(_quotes(spark, root, days))))


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per (day, market): codes that rose, stayed unchanged and fell, one row each."""
    return daily.breadth_movements(_breadth_counts(spark, root))


def breadth_report(spark: SparkSession, root: str) -> DataFrame:
    """The printed breadth report: (day, market, rise, const, fall, time)."""
    return daily.breadth_report(_breadth_counts(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Snapshot lines that break a parsing rule, with the first rule broken.

    The quarantine is written as a Parquet table to ``output`` (a folder that
    must not exist yet; a fresh one under the work folder by default) and the
    rows written are returned.
    """
    output = output or run_dir(spark, "quarantine-lines")
    quarantine_snapshot_lines(read_table(spark, root, "snapshot_lines")).write.parquet(output)
    return spark.read.parquet(output)


def order_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot files numbered within their folder by crawl number (2 before 10)."""
    return order_snapshot_files(read_table(spark, root, "snapshot_lines"))


def daily_market_report(spark: SparkSession, root: str, days: Iterable[str] | None = None,
                        output: str | None = None, show: bool = True,
                        files_root: str | None = None, sharded: bool = True) -> DataFrame:
    """The daily batch job.

    Reads the snapshot lines of ``days`` (default: every day present) - from
    the landed day folders under ``files_root`` when given (only those days'
    folders are listed), else from the ``snapshot_lines`` table - writes the
    breadth report and the return report to ``output`` (a new folder; a fresh
    one under the session's work folder by default), prints the breadth report and
    returns it. The return report lies beside it under ``returns``.
    """
    output = output or run_dir(spark, "daily-report")
    days = list(days) if days is not None else None
    if files_root:
        lines = read_snapshot_files(spark, files_root, days, sharded)
        quotes = parse_snapshot_lines(lines, days, keep_price_token=True)
    else:
        quotes = _quotes(spark, root, days, keep_price_token=True)
    ticks = daily.daily_ticks(quotes)
    breadth = daily.breadth_report(daily.breadth_counts(daily.code_net_change(ticks)))
    stats = daily.name_day_stats(ticks)
    returns = stats.select("day", "name", "rate", daily.return_label(F.col("rate")).alias("label"))
    breadth.write.partitionBy("day").parquet(f"{output}/breadth")
    returns.write.partitionBy("day").parquet(f"{output}/returns")
    report = spark.read.parquet(f"{output}/breadth").select(
        "day", "market", "rise", "const", "fall", "time")
    if show:
        report.orderBy("day", "market").show(truncate=False)
    return report
