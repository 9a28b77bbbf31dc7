"""Sliding-window price extremes, fast-change alerts and late ticks.

Windows are per stock on event time ``epoch_s``: ``[w, w + 30)`` for every
``w`` that is a multiple of 5, so a tick lies in six windows. A tick is
expanded into its windows and each window keeps only constant-size state:
the tick count, the highest-priced tick, the lowest-priced tick and the
first tick, each as the minimum of an ordering struct. Partial aggregation
therefore folds a busy stock's windows on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import EXCHANGE_TZ, exchange_day
from quotelake.functions.numbers import round_scaled_half_even
from quotelake.operators.scan import MAX, exclusive_scan
from quotelake.session import cut_lineage

WINDOW_SECONDS = 30
SLIDE_SECONDS = 5
ALLOWED_DISORDER = 2
FAST_CHANGE_THRESHOLD = 0.25

def window_starts(epoch_s: Column, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> Column:
    """The starts of every window ``[w, w + size)`` holding ``epoch_s``."""
    last = F.floor(epoch_s / slide) * slide
    return F.sequence(last - (size - slide), last, F.lit(slide).cast("bigint"))


def expand_windows(ticks: DataFrame, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """One row per (tick, window holding it), with ``window_start``."""
    return ticks.withColumn("window_start", F.explode(window_starts(F.col("epoch_s"), size, slide)))


def window_extremes(expanded: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """Per (name, window): tick count, highest and lowest tick, first code.

    On equal prices the earlier tick in tick order wins.
    """
    order = [F.col("epoch_s"), F.col("partition"), F.col("offset")]
    hi = F.min(F.struct((-F.col("price")).alias("k"), *order,
                        F.col("price"), F.col("market_cap")))
    lo = F.min(F.struct(F.col("price").alias("k"), *order, F.col("market_cap")))
    first = F.min(F.struct(*order, F.col("code")))
    agg = (expanded.groupBy("name", "window_start")
           .agg(F.count(F.lit(1)).alias("ticks"), hi.alias("hi"), lo.alias("lo"),
                first.alias("first")))
    return agg.select(
        "name", "window_start", (F.col("window_start") + size).alias("window_end"),
        F.col("first.code").alias("code"), "ticks",
        F.col("hi.price").alias("hi_price"), F.col("hi.market_cap").alias("hi_market_cap"),
        F.col("hi.epoch_s").alias("hi_epoch_s"),
        F.col("lo.k").alias("lo_price"), F.col("lo.market_cap").alias("lo_market_cap"),
        F.col("lo.epoch_s").alias("lo_epoch_s"))


def sliding_extremes(ticks: DataFrame, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Highest- and lowest-priced ticks per stock and sliding window."""
    return window_extremes(expand_windows(ticks, size, slide), size)


def fast_change_alerts(extremes: DataFrame, direction_by: str = "market_cap",
                       threshold: float = FAST_CHANGE_THRESHOLD) -> DataFrame:
    """Alert when a window's price range exceeds ``threshold`` percent.

    The direction compares a field of the high tick with the same field of
    the low tick: ``market_cap`` as originally written (market cap follows
    price, so drops also read as rises) or ``epoch_s`` for the intended
    rise-if-the-high-came-later reading. A rise is measured against the low,
    a fall against the high; equal fields give no alert. The rate is rounded
    as ``x * 100`` to the nearest integer, halves to even, then divided by
    100, and must exceed the threshold strictly.
    """
    hi_key, lo_key = F.col(f"hi_{direction_by}"), F.col(f"lo_{direction_by}")
    spread = F.col("hi_price") - F.col("lo_price")
    state = F.when(hi_key > lo_key, F.lit("rise")).when(hi_key < lo_key, F.lit("fall"))
    raw = (F.when(hi_key > lo_key, F.try_divide(spread, F.col("lo_price")))
           .when(hi_key < lo_key, F.try_divide(spread, F.col("hi_price")))) * F.lit(100.0)
    rated = extremes.select("name", "code", "window_start", "window_end",
                            state.alias("state"), round_scaled_half_even(raw, 2).alias("rate"))
    return rated.where(F.col("state").isNotNull() & (F.col("rate") > threshold))


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alerts shaped as the alert-topic record, with its JSON text."""
    shaped = alerts.select(
        F.col("name").alias("stock_name"), "window_start",
        F.lit("change_warn").alias("type"), F.col("code").alias("stock_code"), "state", "rate")
    body = F.struct("type", "stock_name", "stock_code", "state", "rate")
    return shaped.withColumn("json", F.to_json(body, {"ignoreNullFields": "false"}))


def alert_summary(alerts: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per day, stock and direction: alerting windows, largest rate, first window."""
    return (alerts.withColumn("day", exchange_day(F.col("window_start"), tz))
            .groupBy("day", "name", "state")
            .agg(F.count(F.lit(1)).alias("alerts"), F.max("rate").alias("max_rate"),
                 F.min("window_start").alias("first_window_start")))


def arrival_second(timestamp: str = "timestamp") -> Column:
    """The whole UTC second a record arrived in."""
    return F.floor(F.unix_micros(F.col(timestamp)) / 1_000_000)


def arrival_watermarks(ticks: DataFrame, disorder: int = ALLOWED_DISORDER) -> DataFrame:
    """Per arrival second ``b``: the watermark ``wm(b)``, the largest event
    time of all earlier arrival seconds minus the allowed disorder (null for
    the first second). Computed as a chunked running max over one row per
    arrival second."""
    per_second = cut_lineage(ticks.withColumn("arrival", arrival_second())
                             .groupBy("arrival").agg(F.max("epoch_s").alias("max_epoch_s")),
                             "arrival-seconds")
    scanned = exclusive_scan(per_second, [], ["arrival"],
                             {"__prior": (MAX, F.col("max_epoch_s"))})
    return scanned.select("arrival", (F.col("__prior") - disorder).alias("watermark"))


def with_watermarks(ticks: DataFrame, disorder: int = ALLOWED_DISORDER) -> DataFrame:
    """Ticks with their arrival second and the watermark in force for it."""
    marks = arrival_watermarks(ticks, disorder)
    return ticks.withColumn("arrival", arrival_second()).join(marks, "arrival", "left")


def window_closed(window_start: Column, watermark: Column, size: int = WINDOW_SECONDS) -> Column:
    return F.coalesce(window_start + size <= watermark, F.lit(False))


def late_ticks(ticks: DataFrame, disorder: int = ALLOWED_DISORDER,
               size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Ticks whose every window had closed when they arrived."""
    marked = with_watermarks(ticks, disorder)
    last_start = F.floor(F.col("epoch_s") / slide) * slide
    return (marked.where(window_closed(last_start, F.col("watermark"), size))
            .select("partition", "offset", "name", "epoch_s", "timestamp",
                    F.col("watermark").cast("bigint").alias("watermark")))


def with_event_time(ticks: DataFrame, disorder: int = ALLOWED_DISORDER,
                    time_col: str = "epoch_s") -> DataFrame:
    """Event time ``ts`` from the payload seconds (or another column, such as
    the record ``timestamp``) with a watermark tolerating ``disorder`` seconds."""
    source = F.col(time_col)
    ts = source if time_col == "timestamp" else F.timestamp_seconds(source)
    return ticks.withColumn("ts", ts).withWatermark("ts", f"{disorder} seconds")


def event_time_extremes(ticks: DataFrame, size: int = WINDOW_SECONDS,
                        slide: int = SLIDE_SECONDS) -> DataFrame:
    """Sliding extremes with Spark's own event-time windows.

    On a stream with ``with_event_time`` this is a stateful windowed
    aggregation: the watermark advances once per micro-batch, a window is
    emitted in append mode once the watermark passes its end, and rows older
    than the watermark are dropped from closed windows only.
    """
    order = [F.col("epoch_s"), F.col("partition"), F.col("offset")]
    windowed = (ticks.groupBy("name", F.window("ts", f"{size} seconds", f"{slide} seconds"))
                .agg(F.count(F.lit(1)).alias("ticks"),
                     F.min(F.struct((-F.col("price")).alias("k"), *order, F.col("price"),
                                    F.col("market_cap"))).alias("hi"),
                     F.min(F.struct(F.col("price").alias("k"), *order,
                                    F.col("market_cap"))).alias("lo"),
                     F.min(F.struct(*order, F.col("code"))).alias("first")))
    return windowed.select(
        "name", F.unix_seconds(F.col("window.start")).alias("window_start"),
        F.unix_seconds(F.col("window.end")).alias("window_end"),
        F.col("first.code").alias("code"), "ticks",
        F.col("hi.price").alias("hi_price"), F.col("hi.market_cap").alias("hi_market_cap"),
        F.col("hi.epoch_s").alias("hi_epoch_s"),
        F.col("lo.k").alias("lo_price"), F.col("lo.market_cap").alias("lo_market_cap"),
        F.col("lo.epoch_s").alias("lo_epoch_s"))
