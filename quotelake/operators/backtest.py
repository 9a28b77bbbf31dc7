"""What prices did after an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import EXCHANGE_TZ, exchange_day
from quotelake.functions.numbers import percent_change
from quotelake.operators.scan import LAST, exclusive_scan
from quotelake.session import cut_lineage

HORIZON_SECONDS = 300


def prices_around(ticks: DataFrame, instants: DataFrame, horizon: int = HORIZON_SECONDS) -> DataFrame:
    """For each instant (``name``, ``raised``) the price then and the last one within ``horizon`` seconds after it.

    ``entry`` is the price of the stock's last tick up to and including the
    instant, ``exit`` that of its last tick after it and at most ``horizon``
    seconds later; each is null without such a tick. An as-of join: instants are
    put among the ticks, behind those of their second, and a chunked scan carries
    the latest tick to them, so that a busy stock is spread over many tasks.
    """
    after = F.explode(F.array(F.lit(0), F.lit(horizon))).alias("after")
    asked = instants.select("name", "raised", after).select(
        "name", (F.col("raised") + F.col("after")).alias("epoch_s"), F.lit(1).alias("asks"), F.col("after").alias("partition"),
        F.col("raised").alias("offset"), F.lit(None).cast("double").alias("price"))
    seen = ticks.select("name", "epoch_s", F.lit(0).alias("asks"), "partition", "offset", "price")
    latest = F.when(F.col("asks") == 0, F.struct("epoch_s", "price"))
    scanned = exclusive_scan(cut_lineage(seen.union(asked), "instants"), ["name"], ["epoch_s", "asks", "partition", "offset"],
                             {"latest": (LAST, latest)})
    entry = F.when(F.col("partition") == 0, F.col("latest.price"))
    exit = F.when((F.col("partition") == horizon) & (F.col("latest.epoch_s") > F.col("offset")), F.col("latest.price"))
    return (scanned.where("asks = 1").groupBy("name", F.col("offset").alias("raised"))
            .agg(F.max(entry).alias("entry"), F.max(exit).alias("exit")))


def judged_alerts(alerts: DataFrame, ticks: DataFrame, horizon: int = HORIZON_SECONDS, tz: str = EXCHANGE_TZ) -> DataFrame:
    """How often prices went on in the direction of alerts (``kind``, ``name``, ``state``, ``raised``), per day, kind and state.

    An alert is judged if its stock has a price after it, within the horizon, and
    one before it other than 0. It is a hit if the price rose after ``rise`` or
    fell after ``fall``.
    """
    alerts = cut_lineage(alerts.groupBy("kind", "name", "state", "raised").agg(F.count(F.lit(1)).alias("n")), "alerts")
    prices = prices_around(ticks, alerts.select("name", "raised").distinct(), horizon)
    change = F.when(F.col("entry") != 0, percent_change(F.col("exit"), F.col("entry")))
    hit = F.when(F.col("state") == "rise", F.col("change") > 0).otherwise(F.col("change") < 0)
    judged = F.when(F.col("change").isNotNull(), F.col("n")).otherwise(0)
    return (alerts.join(prices, ["name", "raised"], "left").withColumn("change", change)
            .groupBy(exchange_day(F.col("raised"), tz).alias("day"), "kind", "state")
            .agg(F.sum("n").alias("alerts"), F.sum(judged).alias("judged"), F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("hits"),
                 (F.sum(F.col("change") * F.col("n")) / F.nullif(F.sum(judged), F.lit(0))).alias("mean_change")))
