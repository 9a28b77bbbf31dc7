"""Traded volume over the day: what is usual by now, and what the day will end with.

Volumes are cumulative per day. History is landed quotes whose time falls on
their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import EXCHANGE_TZ, exchange_day, seconds_of_day
from quotelake.operators.scan import SUM, exclusive_scan

DAYS = 5


def day_volumes(quotes: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """``day``, ``crawl_no``, ``code``, ``second`` of the day and ``volume`` of the quotes that make up the history."""
    return (quotes.where(F.col("volume").isNotNull() & (exchange_day("epoch_s", tz) == F.col("day")))
            .select("day", "crawl_no", "code", seconds_of_day("epoch_s", tz).alias("second"), "volume"))


def volume_steps(volumes: DataFrame) -> DataFrame:
    """By how much (``step``) and when the largest volume so far of a code and day changes.

    What was traded by some time is the sum of the steps up to it, also over several days.
    """
    moments = volumes.groupBy("code", F.col("day").alias("past"), "second").agg(F.max("volume").alias("volume"))
    before = F.max("volume").over(Window.partitionBy("code", "past").orderBy("second").rowsBetween(Window.unboundedPreceding, -1))
    return moments.withColumn("step", F.greatest("volume", before) - F.coalesce(before, F.lit(0.0))).select("code", "past", "second", "step")


def against_usual(ticks: DataFrame, steps: DataFrame, days: int = DAYS, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Ticks with the ``usual`` volume of their code by their time of day, and its ``ratio`` to theirs.

    Usual is the mean over the code's latest ``days`` history days before the
    tick's. Ticks without such a day, or with a usual volume of 0, are left out.
    """
    latest = Window.partitionBy("code", "day").orderBy(F.desc("past"))
    earlier = (ticks.select("code", "day").distinct().join(steps.select("code", "past").distinct(), "code").where("past < day")
               .withColumn("nth", F.row_number().over(latest)).where(F.col("nth") <= days))
    counts = earlier.groupBy("code", "day").agg(F.count(F.lit(1)).alias("days"))
    traded = steps.join(earlier, ["code", "past"]).select("code", "day", "second", "step", F.lit(False).alias("live"))
    live = ticks.where("volume is not null").select("code", "day", seconds_of_day("epoch_s", tz).alias("second"), F.lit(0.0).alias("step"),
                                                    F.lit(True).alias("live"), "partition", "offset", "epoch_s", "volume")
    summed = exclusive_scan(traded.unionByName(live, allowMissingColumns=True), ["code", "day"],
                            ["second", "live", "partition", "offset"], {"traded": (SUM, F.col("step"))})
    return (summed.where("live").join(counts, ["code", "day"]).withColumn("usual", F.col("traded") / F.col("days")).where("usual > 0")
            .select("day", "code", "epoch_s", "volume", "usual", (F.col("volume") / F.col("usual")).alias("ratio")))


def volume_forecasts(volumes: DataFrame, days: int = DAYS, weight: float = 0.02) -> DataFrame:
    """At each crawl, a forecast of each code's volume at the end of the day, and ``naive``, that of its latest earlier day.

    The share of a day's volume that is traded by a minute is the mean over all
    codes and the latest ``days`` days before, interpolated between the minutes
    that were crawled. The volume so far is scaled up by it. The code's own mean of
    these days counts like ``weight`` of a day's trading, which steadies
    forecasts early in the day. The first day has none.
    """
    largest = F.max(F.struct("volume", "second"))
    at_crawl = (volumes.groupBy("day", "crawl_no", "code").agg(largest.alias("most"))
                .select("day", "crawl_no", "code", "most.volume", F.floor(F.col("most.second") / 60).alias("minute")))
    finals = at_crawl.groupBy("day", "code").agg(F.max("volume").alias("final_volume"))
    known = Window.partitionBy("code").orderBy("day")
    finals = finals.withColumns({"usual": F.avg("final_volume").over(known.rowsBetween(-days, -1)), "naive": F.lag("final_volume").over(known)})
    rows = at_crawl.join(finals, ["day", "code"])

    # From here to the shares, tables hold a row per minute and day, however many stocks there are.
    points = rows.where("final_volume > 0").groupBy("day", "minute").agg(F.avg(F.col("volume") / F.col("final_volume")).alias("share"))
    minutes = rows.select("day", "minute").distinct()
    dates = minutes.select("day").distinct()
    latest = Window.partitionBy("day").orderBy(F.desc("past"))
    earlier = (dates.join(dates.select(F.col("day").alias("past")), F.col("past") < F.col("day"))
               .withColumn("nth", F.row_number().over(latest)).where(F.col("nth") <= days).drop("nth"))
    profile = (points.withColumnRenamed("day", "past").join(earlier, "past").groupBy("day", F.col("minute").alias("at"))
               .agg(F.avg("share").alias("share")))
    point = F.struct("at", "share")
    near = minutes.join(profile, "day").groupBy("day", "minute").agg(
        F.max(F.when(F.col("at") <= F.col("minute"), point)).alias("low"), F.min(F.when(F.col("at") >= F.col("minute"), point)).alias("high"))
    way = F.coalesce(F.try_divide(F.col("minute") - F.col("low.at"), F.col("high.at") - F.col("low.at")), F.lit(0.0))
    share = F.coalesce(F.col("low.share") + way * (F.col("high.share") - F.col("low.share")), "low.share", F.lit(0.0))
    shares = near.select("day", "minute", share.alias("share"))

    prior = F.when(F.col("usual").isNotNull(), weight).otherwise(0.0)
    scaled = F.try_divide(F.col("volume") + prior * F.coalesce("usual", F.lit(0.0)), F.col("share") + prior)
    first = dates.agg(F.min("day").alias("first_day"))
    return (rows.join(F.broadcast(first), F.col("day") > F.col("first_day")).join(shares, ["day", "minute"], "left")
            .select("day", "crawl_no", "code", "volume", "final_volume", F.greatest("volume", scaled).alias("forecast"), "naive"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Median relative errors of the forecast and of the naive one, over codes with an earlier day."""
    errors = [F.percentile_approx(F.abs(F.col(c) - F.col("final_volume")) / F.col("final_volume"), 0.5, 10_000).alias(f"{c}_error")
              for c in ("forecast", "naive")]
    return forecasts.where("naive is not null and final_volume > 0").agg(*errors)
