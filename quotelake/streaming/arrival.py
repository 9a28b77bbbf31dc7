"""Topic records once each, and ticks in arrival order, however a stream is cut into micro-batches.

A topic's offsets rise within a partition, but its partitions are read at their
own pace: a micro-batch may bring one partition's records of 10:05 and the next
one another's of 10:01. Ticks therefore wait until every partition has passed
their timestamp. What has been read is kept as runs of offsets, one run for each
partition unless offsets are missing, so that this state does not grow with the
topic and still knows a copy of any age.

State is one folder per batch id (see ``runtime``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.sources import feeds
from quotelake.streaming import runtime

PARTITION = ["topic", "partition"]
PROGRESS_SCHEMA = "topic string, partition int, newest timestamp, seen array<struct<first: long, last: long>>"
TICK_SCHEMA = ("partition int, offset long, timestamp timestamp, name string, code string, price double, chg double, pct_chg double, "
               "ytd_pct double, volume double, amount double, turnover_rate double, pe_ttm double, dividend_yield double, "
               "market_cap double, epoch_s long, day date")
CHUNK_OFFSETS = 65_536

Step = Callable[[DataFrame, int, bool], None]


def offset_runs(records: DataFrame) -> DataFrame:
    """Runs of consecutive offsets (``first``, ``last``) among distinct records, cut at multiples of CHUNK_OFFSETS."""
    chunk = F.floor(F.col("offset") / CHUNK_OFFSETS)
    place = F.row_number().over(Window.partitionBy(*PARTITION, "chunk").orderBy("offset"))
    numbered = records.select(*PARTITION, "offset", chunk.alias("chunk")).withColumn("run", F.col("offset") - place)
    return numbered.groupBy(*PARTITION, "chunk", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).select(
        *PARTITION, "first", "last")


def joined_runs(runs: DataFrame) -> DataFrame:
    """Runs that touch or overlap as one, in an array ``seen`` per partition."""
    earlier = Window.partitionBy(*PARTITION).orderBy("first", "last")
    reached = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("starts", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    return (starts.withColumn("run", F.sum("starts").over(earlier)).groupBy(*PARTITION, "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy(*PARTITION).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("seen")))


class SeenRecords:
    """How far each partition has been read, and which of its offsets."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, f"{folder}/progress"
        self.versions = runtime.StateVersions(spark)

    def before(self, batch_id: int) -> DataFrame:
        return runtime.read_version(self.spark, self.folder, runtime.latest_before(self.spark, self.folder, batch_id), PROGRESS_SCHEMA)

    def fresh(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The records of a batch that are new, one row each; they count as read in later batches."""
        progress = self.before(batch_id)
        read = F.exists("seen", lambda run: F.col("offset").between(run["first"], run["last"]))
        fresh = feeds.distinct_records(records)
        if not progress.isEmpty():
            fresh = fresh.join(progress.select(*PARTITION, "seen"), PARTITION, "left").where(~F.coalesce(read, F.lit(False))).drop("seen")
        old = progress.select(*PARTITION, F.explode("seen").alias("run")).select(*PARTITION, "run.first", "run.last")
        newest = (records.select(*PARTITION, F.col("timestamp").alias("newest")).union(progress.select(*PARTITION, "newest"))
                  .groupBy(*PARTITION).agg(F.max("newest").alias("newest")))
        now = newest.join(joined_runs(offset_runs(records.select(feeds.RECORD_ID).distinct()).union(old)), PARTITION)
        self.versions.write(now.select("topic", "partition", "newest", "seen"), self.folder, batch_id)
        return fresh


class ArrivalOrder:
    """Valid ticks of a topic (``columns`` of them), held back until no earlier record can come.

    ``partitions`` is the topic's number of partitions; until all of them have
    sent a record, everything waits (by default only those seen count). One that
    is more than ``patience`` seconds behind the newest record, such as a quiet
    one, is not waited for; by default each is.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: list[str] | None = None, partitions: int | None = None,
                 patience: int | None = None):
        self.spark, self.held = spark, f"{folder}/held"
        types = dict(part.split(" ", 1) for part in TICK_SCHEMA.split(", "))
        self.columns = list(dict.fromkeys([*feeds.ARRIVAL_ORDER, *(columns or types)]))
        self.schema = ", ".join(f"{c} {types[c]}" for c in self.columns)
        self.partitions, self.patience = partitions, patience
        self.seen, self.versions = SeenRecords(spark, folder), runtime.StateVersions(spark)

    def passed(self, progress: DataFrame) -> int | None:
        """The time that all partitions have reached, in microseconds."""
        times = [r[0] for r in progress.select(F.unix_micros("newest")).collect()]
        if not times or len(times) < (self.partitions or 0):
            return None
        return min(t for t in times if self.patience is None or t >= max(times) - self.patience * 1_000_000)

    def waiting(self, batch_id: int) -> DataFrame:
        return runtime.read_version(self.spark, self.held, runtime.latest_before(self.spark, self.held, batch_id), self.schema)

    def released(self, records: DataFrame, batch_id: int, at_once: bool) -> DataFrame:
        """Ticks whose turn has come: by what is known with this batch, or ``at_once`` false, with the one before."""
        progress = self.seen.before(batch_id)
        fresh = self.seen.fresh(records, batch_id)
        time = self.passed(self.seen.before(batch_id + 1) if at_once else progress)
        ticks = self.waiting(batch_id).union(feeds.valid_ticks(feeds.decode_records(fresh)).select(self.columns)).persist()
        early = F.lit(False) if time is None else F.unix_micros("timestamp") < time
        self.versions.write(ticks.where(~early), self.held, batch_id)
        self.kept = ticks
        return ticks.where(early)

    def last_batch(self) -> int:
        return (runtime.batch_versions(self.spark, self.held) or [-1])[-1]


def run_in_arrival_order(records: DataFrame, folder: str, step: Step, columns: list[str] | None = None, partitions: int | None = None, patience: int | None = None,
                         trigger: dict | None = None) -> None:
    """Hand the valid ticks of a topic (``columns`` of them) to ``step(ticks, batch_id, ended)`` in arrival order, each record once.

    A run over the available input ends with a step (``ended``) for the ticks
    that still wait. It has the number of the next micro-batch: if the job is
    resumed, that batch takes the ticks back and replaces the step's results. A
    lasting run (``trigger``) leaves them waiting when it is stopped.
    """
    order = ArrivalOrder(records.sparkSession, f"{folder}/arrival", columns, partitions, patience)

    def batch_step(batch: DataFrame, batch_id: int) -> None:
        ticks = order.released(batch, batch_id, at_once=trigger is not None)
        if not ticks.isEmpty():
            step(ticks, batch_id, False)
        order.kept.unpersist()

    runtime.run_stream(records.writeStream.foreachBatch(batch_step).option("checkpointLocation", f"{folder}/checkpoint"), trigger=trigger)
    if trigger is None:
        following = order.last_batch() + 1
        step(order.waiting(following), following, True)
