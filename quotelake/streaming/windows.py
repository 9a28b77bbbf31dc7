"""Sliding-window fast-change alerts on a stream, with a 2-second watermark.

The watermark follows arrival: for the ticks of arrival second ``b`` it is
the largest event time seen in all earlier arrival seconds minus the allowed
disorder. A tick counts in window ``[w, w + 30)`` only while ``w + 30`` is
past that watermark; a tick too late for all six of its windows is set aside
as a late tick. The result does not depend on how records in arrival order are
cut into micro-batches, also within an arrival second: the newest second's own
event times are stored apart, and count only once a later second has arrived.

Each micro-batch (in ``foreachBatch``):

1. computes the watermark of each of its arrival seconds from the stored
   mark and a running max over its own seconds;
2. folds the counted (tick, window) pairs into constant-size partial
   aggregates and merges them with the stored open windows;
3. emits the windows the new watermark has closed, once, as alerts, and
   stores the still-open windows and the new mark.

All stored state is one folder per batch id (see ``runtime``), so a
retried batch rewrites the same folders. When the input has ended for good, the
last call (``ended``) emits the windows that are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import windows as W
from quotelake.operators.scan import MAX, exclusive_scan
from quotelake.streaming import runtime

_ORDER = ["epoch_s", "partition", "offset"]
OPEN_SCHEMA = ("name string, window_start long, ticks long, "
               "hi struct<k: double, epoch_s: long, partition: int, offset: long, "
               "price: double, market_cap: double>, "
               "lo struct<k: double, epoch_s: long, partition: int, offset: long, "
               "market_cap: double>, "
               "first struct<epoch_s: long, partition: int, offset: long, code: string>")
# The newest arrival second, its largest event time, and that of all seconds before it.
MARK_SCHEMA = "arrival long, max_epoch_s long, prior long"
ALERT_SCHEMA = ("name string, code string, window_start long, window_end long, state string, "
                "rate double")
LATE_SCHEMA = ("partition int, offset long, name string, epoch_s long, timestamp timestamp, "
               "watermark long")


def _partials(pairs: DataFrame) -> DataFrame:
    order = [F.col(c) for c in _ORDER]
    return (pairs.groupBy("name", "window_start")
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.min(F.struct((-F.col("price")).alias("k"), *order, F.col("price"),
                                F.col("market_cap"))).alias("hi"),
                 F.min(F.struct(F.col("price").alias("k"), *order,
                                F.col("market_cap"))).alias("lo"),
                 F.min(F.struct(*order, F.col("code"))).alias("first")))


def _merge(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("name", "window_start")
            .agg(F.sum("ticks").alias("ticks"), F.min("hi").alias("hi"),
                 F.min("lo").alias("lo"), F.min("first").alias("first")))


def _extremes(windows: DataFrame, size: int) -> DataFrame:
    return windows.select(
        "name", "window_start", (F.col("window_start") + size).alias("window_end"),
        F.col("first.code").alias("code"), "ticks",
        F.col("hi.price").alias("hi_price"), F.col("hi.market_cap").alias("hi_market_cap"),
        F.col("hi.epoch_s").alias("hi_epoch_s"),
        F.col("lo.k").alias("lo_price"), F.col("lo.market_cap").alias("lo_market_cap"),
        F.col("lo.epoch_s").alias("lo_epoch_s"))


class WindowAlertJob:
    """Stateful ``foreachBatch`` handler for fast-change alerts."""

    def __init__(self, spark: SparkSession, folder: str, direction_by: str = "market_cap",
                 size: int = W.WINDOW_SECONDS, slide: int = W.SLIDE_SECONDS,
                 disorder: int = W.ALLOWED_DISORDER,
                 threshold: float = W.FAST_CHANGE_THRESHOLD):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.direction_by, self.size, self.slide = direction_by, size, slide
        self.disorder, self.threshold = disorder, threshold
        self.versions = runtime.StateVersions(spark)

    def _path(self, part: str) -> str:
        return f"{self.folder}/{part}"

    def _alerts(self, windows: DataFrame) -> DataFrame:
        return W.fast_change_alerts(_extremes(windows, self.size), self.direction_by,
                                    self.threshold)

    def __call__(self, ticks: DataFrame, batch_id: int, ended: bool = False) -> None:
        spark = self.spark
        prev = runtime.latest_before(spark, self._path("open"), batch_id)
        opened = runtime.read_version(spark, self._path("open"), prev, OPEN_SCHEMA)
        marks = runtime.read_version(spark, self._path("mark"), prev, MARK_SCHEMA)
        stored = marks.first()

        ticks = ticks.withColumn("arrival", W.arrival_second())
        per_second = (ticks.select("arrival", F.col("epoch_s").alias("max_epoch_s"))
                      .union(marks.select("arrival", "max_epoch_s"))
                      .groupBy("arrival").agg(F.max("max_epoch_s").alias("max_epoch_s")))
        seconds = exclusive_scan(per_second, [], ["arrival"],
                                 {"prior": (MAX, F.col("max_epoch_s"))})
        closed_before = F.lit(stored.prior if stored else None).cast("long")
        seconds = seconds.select("arrival", "max_epoch_s",
                                 F.greatest("prior", closed_before).alias("prior")).persist()
        newest = seconds.orderBy(F.desc("arrival")).first()
        watermarks = seconds.select("arrival", (F.col("prior") - self.disorder).alias("watermark"))
        marked = ticks.join(watermarks, "arrival", "left").persist()

        last_start = F.floor(F.col("epoch_s") / self.slide) * self.slide
        late = (marked.where(W.window_closed(last_start, F.col("watermark"), self.size))
                .select("partition", "offset", "name", "epoch_s", "timestamp",
                        F.col("watermark").cast("bigint").alias("watermark")))
        pairs = (W.expand_windows(marked, self.size, self.slide)
                 .where(~W.window_closed(F.col("window_start"), F.col("watermark"), self.size)))
        merged = _merge(opened.unionByName(_partials(pairs))).cache()

        if ended:
            closed_now = F.lit(True)
        elif newest is None or newest.prior is None:
            closed_now = F.lit(False)
        else:
            closed_now = F.col("window_start") + self.size <= F.lit(newest.prior - self.disorder)

        runtime.write_version(self._alerts(merged.where(closed_now)), self._path("alerts"), batch_id)
        runtime.write_version(late, self._path("late"), batch_id)
        self.versions.write(merged.where(~closed_now), self._path("open"), batch_id)
        self.versions.write(spark.createDataFrame([newest] if newest else [], MARK_SCHEMA),
                            self._path("mark"), batch_id)
        seconds.unpersist()
        merged.unpersist()
        marked.unpersist()

    def alerts(self) -> DataFrame:
        return runtime.read_all_versions(self.spark, self._path("alerts"), ALERT_SCHEMA)

    def new_alerts(self, batch_id: int) -> DataFrame:
        return runtime.read_version(self.spark, self._path("alerts"), batch_id, ALERT_SCHEMA)

    def late_ticks(self) -> DataFrame:
        return runtime.read_all_versions(self.spark, self._path("late"), LATE_SCHEMA)
