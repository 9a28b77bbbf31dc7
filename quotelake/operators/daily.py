"""Daily reports over landed snapshot quotes.

The input is the typed rows of the snapshot reader. Daily ticks are the rows
with a price and a time; no other filter applies (empty P/E, zero time and
repeated lines all count). Within a day ticks are ordered by
``(epoch_s, crawl_no)``, ties by price ascending; "first" and "last" follow
that order.

Every statistic is a single hash/sort aggregation keyed by day plus the
stock key, so partial aggregation collapses a hot stock on the map side
before the shuffle; first and last ticks are ``min``/``max`` over an
ordering struct rather than a sort of the whole day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import EXCHANGE_TZ, clock_seconds, seconds_of_day
from quotelake.functions.numbers import percent_change, round_half_even, shortest_label

# Exact mean: prices are summed as decimals with this precision and scale.
PRICE_DECIMAL = "decimal(38,18)"


def market_of(code: Column) -> Column:
    """The market is the code's two-character prefix, as written (SH, SZ)."""
    return F.substring(code, 1, 2)


def daily_ticks(quotes: DataFrame) -> DataFrame:
    """Snapshot quotes that the daily reports count: price and time present."""
    return quotes.where(F.col("price").isNotNull() & F.col("epoch_s").isNotNull())


def price_ticks(quotes: DataFrame) -> DataFrame:
    """Daily ticks projected to day, crawl, name, code, market, price, time."""
    return daily_ticks(quotes).select(
        "day", "crawl_no", "name", "code", market_of(F.col("code")).alias("market"),
        "price", "epoch_s")


def session_ticks(ticks: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Keep ticks inside the crawler's active hours on the exchange clock.

    Drops 11:30:00 to 13:00:00 (both included) and everything from 15:31:00
    on. There is no opening bound, so pre-open ticks and time 0 stay.
    """
    tod = seconds_of_day(F.col("epoch_s"), tz)
    lunch = tod.between(clock_seconds(11, 30), clock_seconds(13, 0))
    closed = tod >= clock_seconds(15, 31)
    return ticks.where(~F.coalesce(lunch | closed, F.lit(False)))


def _tick_order(*extra: str) -> Column:
    return F.struct(F.col("epoch_s"), F.col("crawl_no"), F.col("price"), *[F.col(c) for c in extra])


def name_day_stats(ticks: DataFrame) -> DataFrame:
    """Per ``(day, name)``: tick count, first code, exact mean, high, low,
    first and last price and the percentage return."""
    return _day_stats(ticks, "name", F.col("first_tick.code").alias("code"))


def code_day_stats(ticks: DataFrame) -> DataFrame:
    """The same per ``(day, code)``, with the name of the code's last tick."""
    return _day_stats(ticks, "code", F.col("last_tick.name").alias("name"))


def _day_stats(ticks: DataFrame, key: str, other: Column) -> DataFrame:
    """Statistics per day and ``key``; ``other`` is taken from the first or last tick.

    ``ticks`` must carry ``price_token``, the price as written, so that the
    mean is taken over the exact decimal values of the tokens.
    """
    stats = (ticks.groupBy("day", key)
             .agg(F.count(F.lit(1)).alias("ticks"),
                  F.min(_tick_order("code")).alias("first_tick"),
                  F.max(_tick_order("name")).alias("last_tick"),
                  F.try_sum(F.col("price_token").try_cast(PRICE_DECIMAL)).alias("price_sum"),
                  F.count(F.col("price_token").try_cast(PRICE_DECIMAL)).alias("summed"),
                  F.avg("price").alias("rough_mean"),
                  F.max("price").alias("max_price"),
                  F.min("price").alias("low")))
    stats = stats.withColumn("__raw_rate", percent_change(F.col("last_tick.price"),
                                                          F.col("first_tick.price")))
    first = F.col("first_tick.price")
    last = F.col("last_tick.price")
    # A price too large for the exact sum makes the mean one of doubles.
    mean = F.when(F.col("summed") == F.col("ticks"), F.col("price_sum") / F.col("ticks").cast("decimal(20,0)"))
    rate = round_half_even(F.col("__raw_rate"), 3)
    return stats.select(
        "day", key, other, "ticks",
        F.coalesce(F.bround(mean, 3).cast("double"), round_half_even("rough_mean", 3)).alias("avg"),
        F.greatest(F.col("max_price"), F.lit(-1.0)).alias("high"),
        "low",
        first.alias("first_price"),
        last.alias("last_price"),
        rate.alias("rate"))


def return_label(rate: Column) -> Column:
    """``2.0%``, ``-12.5%``, ``0.333%``; null for a null rate."""
    return F.concat(shortest_label(rate), F.lit("%"))


def code_net_change(ticks: DataFrame) -> DataFrame:
    """Per ``(day, code)``: last minus first price of the day, unrounded."""
    stats = (ticks.groupBy("day", "code")
             .agg(F.min(_tick_order()).alias("first_tick"),
                  F.max(_tick_order()).alias("last_tick")))
    return stats.select(
        "day", "code", market_of(F.col("code")).alias("market"),
        (F.col("last_tick.price") - F.col("first_tick.price")).alias("net_change"))


def breadth_counts(net_change: DataFrame) -> DataFrame:
    """Per ``(day, market)``: codes that rose, stayed unchanged and fell."""
    nc = F.col("net_change")
    return (net_change.groupBy("day", "market")
            .agg(F.count_if(nc > 0).alias("rise"),
                 F.count_if(nc == 0).alias("const"),
                 F.count_if(nc < 0).alias("fall")))


def breadth_movements(counts: DataFrame) -> DataFrame:
    """The breadth counts as three rows per market: rise, const, fall."""
    return counts.select(
        "day", "market",
        F.expr("stack(3, 'rise', rise, 'const', const, 'fall', fall) as (movement, stocks)"))


def breadth_report(counts: DataFrame) -> DataFrame:
    """The printed breadth report: counts side by side and the day stamp."""
    return counts.select("day", "market", "rise", "const", "fall",
                         F.date_format("day", "yyyy-MM-dd").alias("time"))
