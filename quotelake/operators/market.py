"""Market indexes, stock risk, adjusted prices, a turnover strategy and price bars.

Indexes and risk follow stocks from crawl to crawl over all days. A stock has
one quote per crawl, so its windows hold as many rows as there are crawls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import EXCHANGE_TZ, exchange_day
from quotelake.operators.daily import market_of
from quotelake.session import cut_lineage

INDEX_BASE = 1000
_CRAWL_ORDER = ["day", "crawl_no"]


def crawl_changes(quotes: DataFrame) -> DataFrame:
    """One quote per crawl and code with its ``change`` in percent since the code's previous quote.

    Quotes need a positive price and market cap and a time. Of several in one
    crawl the latest counts, ties by price, market cap, name and turnover rate.
    ``change`` and ``previous_cap`` are null for a code's first quote.
    """
    latest = F.max(F.struct("epoch_s", "price", "market_cap", "name", "turnover_rate"))
    order = Window.partitionBy("code").orderBy(*_CRAWL_ORDER)
    previous = F.lag("price").over(order)
    return (quotes.where("price > 0 and market_cap > 0 and epoch_s is not null")
            .groupBy(*_CRAWL_ORDER, "code").agg(latest.alias("quote")).select(*_CRAWL_ORDER, "code", "quote.*")
            .withColumns({"market": market_of(F.col("code")), "previous_cap": F.lag("market_cap").over(order),
                          "change": (F.col("price") - previous) / previous * 100,
                          "peak": F.max("price").over(order)}))


def market_index(changes: DataFrame) -> DataFrame:
    """Per crawl and market: stocks, their mean change weighted by previous market cap, and the index it leads to."""
    mean = F.sum(F.col("change") * F.col("previous_cap")) / F.sum("previous_cap")
    so_far = Window.partitionBy("market").orderBy(*_CRAWL_ORDER)
    return (changes.groupBy(*_CRAWL_ORDER, "market")
            .agg(F.count(F.lit(1)).alias("stocks"), F.coalesce(mean, F.lit(0.0)).alias("change_pct"))
            .withColumn("index_value", INDEX_BASE * F.product(1 + F.col("change_pct") / 100).over(so_far)))


def stock_risk(changes: DataFrame) -> DataFrame:
    """Per code: return, volatility, sensitivity to its market (beta) and deepest fall from a peak, over all days."""
    index = market_index(changes).select(*_CRAWL_ORDER, "market", "change_pct")
    market_change = F.when(F.col("change").isNotNull(), F.col("change_pct"))
    at = F.struct(*_CRAWL_ORDER)
    first, last = F.min_by("price", at), F.max_by("price", at)
    varied = F.min("market_change") < F.max("market_change")
    return (changes.join(index, [*_CRAWL_ORDER, "market"], "left").withColumn("market_change", market_change)
            .groupBy("code").agg(
                F.max_by("name", at).alias("name"), F.count(F.lit(1)).alias("quotes"),
                ((last - first) / first * 100).alias("return_pct"), F.stddev_samp("change").alias("volatility"),
                F.when(varied, F.covar_samp("change", "market_change") / F.var_samp("market_change")).alias("beta"),
                F.max((F.col("peak") - F.col("price")) / F.col("peak") * 100).alias("max_drawdown_pct")))


def turnover_strategy(changes: DataFrame, n: int = 5) -> DataFrame:
    """Per crawl: the return since the crawl before of the ``n`` stocks whose turnover rate had then grown most, beside the market's.

    Growth counts within a day and must be above 0, ties go to the smaller code.
    A stock without a quote now has a change of 0. Both values start at 1000.
    """
    crawl = Window.orderBy(*_CRAWL_ORDER)
    crawls = changes.select(*_CRAWL_ORDER).distinct().withColumn("crawl", F.row_number().over(crawl))
    order = Window.partitionBy("code").orderBy("crawl")
    growth = F.round(F.col("turnover_rate") - F.lag("turnover_rate").over(Window.partitionBy("code", "day").orderBy("crawl")), 6)
    quoted_next = F.lead("crawl").over(order) == F.col("crawl") + 1
    outcomes = cut_lineage(changes.join(crawls, _CRAWL_ORDER).select(
        "crawl", "code", growth.alias("growth"),
        F.when(quoted_next, F.lead("change").over(order)).otherwise(0.0).alias("outcome")), "outcomes")
    strongest = Window.partitionBy("crawl").orderBy(F.desc("growth"), "code")
    held = (outcomes.where("growth > 0").withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= n)
            .groupBy("crawl").agg(F.count(F.lit(1)).alias("held"), F.avg("outcome").alias("return_pct")))
    market = outcomes.groupBy("crawl").agg(F.avg("outcome").alias("market_pct"))
    returns = market.join(held, "crawl", "left").withColumn("crawl", F.col("crawl") + 1)

    def value(percent: str):
        return INDEX_BASE * F.product(1 + F.col(percent) / 100).over(crawl)

    return (crawls.join(returns, "crawl", "left").fillna(0, ["held", "return_pct", "market_pct"])
            .select(*_CRAWL_ORDER, "held", "return_pct", value("return_pct").alias("value"),
                    "market_pct", value("market_pct").alias("market_value")))


def adjusted_prices(quotes: DataFrame) -> DataFrame:
    """Daily prices per code, with the closing price adjusted for dividends and splits.

    The exchange states each change against the previous close as it stands
    after a dividend or split. What that restated close lacks against the close of the
    day before is carried back over all earlier days.
    """
    order = F.struct("epoch_s", "crawl_no", "price", "chg")
    later = Window.partitionBy("code").orderBy(F.desc("day"))
    restated = F.coalesce(F.lag("prev_close").over(later) / F.col("close"), F.lit(1.0))
    return (quotes.where("price > 0 and price - chg > 0 and epoch_s <> 0").groupBy("day", "code")
            .agg(F.min(order).alias("first"), F.max("price").alias("high"), F.min("price").alias("low"), F.max(order).alias("last"))
            .select("day", "code", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
                    (F.col("last.price") - F.col("last.chg")).alias("prev_close"))
            .withColumn("restated", restated).withColumn("factor", F.product("restated").over(later)).drop("restated")
            .withColumn("adj_close", F.col("close") * F.col("factor")))


def price_bars(ticks: DataFrame, seconds: int = 60, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Open, high, low and close per code and bar of ``seconds``, with the volume and amount traded in it.

    The feed's volume and amount count up over the day, so a bar's share is the
    rise of their maximum.
    """
    start = F.col("epoch_s") - F.pmod(F.col("epoch_s"), F.lit(seconds))
    order = F.struct("epoch_s", "partition", "offset")
    bars = (ticks.groupBy("code", start.alias("bar_start"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"), F.count(F.lit(1)).alias("ticks"),
                 F.max("volume").alias("volume"), F.max("amount").alias("amount"))
            .withColumn("day", exchange_day("bar_start", tz)))
    so_far = Window.partitionBy("code", "day").orderBy("bar_start")
    frames = so_far.rowsBetween(Window.unboundedPreceding, 0), so_far.rowsBetween(Window.unboundedPreceding, -1)
    now, before = ({c: F.coalesce(F.max(c).over(frame), F.lit(0.0)) for c in ("volume", "amount")} for frame in frames)
    return bars.select("code", "bar_start", "day", "open", "high", "low", "close", "ticks",
                       *[(now[c] - before[c]).alias(c) for c in now])
