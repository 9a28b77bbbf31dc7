"""The stream jobs.

Every job takes a streaming DataFrame of topic records (Kafka shape; from
``readStream.format("kafka")`` in production or a landed topic folder) and a
folder of its own under the shared work folder, where it keeps its
checkpoint, its side state and its outputs. ``run_*`` functions process all
available input and stop, or run until stopped with a ``trigger`` such as
``{"processingTime": "5 seconds"}``; calling them again with the same folder
resumes from the checkpoint.

Records captured twice (same topic, partition and offset) count once, also if
the copy arrives in a later micro-batch or after a restart, however late. Jobs
whose result depends on order take ticks in arrival order (see ``arrival``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.catalog import ANY_AGE
from quotelake.functions.clock import exchange_day
from quotelake.operators import daily as D
from quotelake.operators import turnover as TO
from quotelake.operators.ticks import streak_alerts
from quotelake.operators.volume import against_usual
from quotelake.operators.windows import alert_records
from quotelake.session import cut_lineage
from quotelake.sources import feeds
from quotelake.sources.snapshots import parse_snapshot_lines, path_crawl_no, path_day
from quotelake.streaming import folds, runtime
from quotelake.streaming.arrival import SeenRecords, run_in_arrival_order
from quotelake.streaming.windows import WindowAlertJob

ARCHIVE_SCHEMA = ("partition int, offset long, timestamp timestamp, name string, code string, "
                  "price double, chg double, pct_chg double, ytd_pct double, volume double, "
                  "amount double, turnover_rate double, pe_ttm double, dividend_yield double, "
                  "market_cap double, epoch_s long, day date")


# -- archive, quarantine, relay, snapshot files ------------------------------

def run_archive(records: DataFrame, folder: str, trigger: dict | None = None) -> None:
    """Valid ticks into a day-partitioned table, rejected records into a
    quarantine; each micro-batch writes (or on retry rewrites) its own part
    of a day, so every record lands exactly once across restarts."""

    seen = SeenRecords(records.sparkSession, folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        records_once = seen.fresh(batch, batch_id).persist()
        valid = feeds.valid_ticks(feeds.decode_records(records_once))
        (valid.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{folder}/archive"))
        runtime.write_version(feeds.quarantine_records(records_once), f"{folder}/quarantine", batch_id)
        records_once.unpersist()

    runtime.run_stream(records.writeStream.foreachBatch(write)
                       .option("checkpointLocation", f"{folder}/checkpoint"), trigger=trigger)


def archived_ticks(spark: SparkSession, folder: str) -> DataFrame:
    if not runtime.exists(spark, f"{folder}/archive"):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(f"{ARCHIVE_SCHEMA}, batch long").parquet(f"{folder}/archive").drop("batch")


def run_relay(records: DataFrame, sink: str | dict, folder: str, trigger: dict | None = None) -> None:
    """Relay collector records into the tick topic as JSON envelopes."""
    envelopes = feeds.relay_envelopes(records)
    if isinstance(sink, dict):
        envelopes = envelopes.select("key", "value")
    writer, path = runtime.topic_writer(envelopes, sink, f"{folder}/checkpoint")
    runtime.run_stream(writer, path, trigger)


SNAPSHOT_SCHEMA = ("day date, crawl_no int, name string, code string, price double, chg double, pct_chg double, ytd_pct double, "
                   "volume double, amount double, turnover_rate double, pe_ttm double, dividend_yield double, market_cap double, "
                   "epoch_s long")


def run_snapshot_files(spark: SparkSession, landing_root: str, folder: str, files_per_step: int = 64,
                       trigger: dict | None = None) -> None:
    """Read landed snapshot folders as a file stream into typed quote rows.

    The stream says which files are new, each once, also across restarts. They
    are read whole, by day and then crawl number, in steps of ``files_per_step``;
    modification times play no part. Each micro-batch lists its files in that
    order. Lines are parsed as the batch reader parses them.
    """
    files = (spark.readStream.format("binaryFile").option("maxFileAge", ANY_AGE)
             .schema("path string, modificationTime timestamp, length long, content binary")
             .load(f"{landing_root.rstrip('/')}/*/*/").select("path"))

    def take(batch: DataFrame, batch_id: int) -> None:
        order = Window.orderBy(path_day(F.col("path")), path_crawl_no(F.col("path")), "path")
        runtime.write_version(batch.select("path", F.row_number().over(order).alias("file_no")), f"{folder}/files", batch_id)
        paths = [r.path for r in spark.read.parquet(f"{folder}/files/batch={batch_id}").orderBy("file_no").collect()]
        for at in range(0, len(paths), files_per_step):
            lines = spark.read.text(paths[at:at + files_per_step]).select(
                F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
            parse_snapshot_lines(lines).write.mode("overwrite").parquet(f"{folder}/quotes/batch={batch_id}/step={at // files_per_step}")

    runtime.run_stream(files.writeStream.foreachBatch(take).option("checkpointLocation", f"{folder}/checkpoint"), trigger=trigger)


def streamed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    if not runtime.exists(spark, f"{folder}/quotes"):
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(f"{SNAPSHOT_SCHEMA}, batch long, step long").parquet(f"{folder}/quotes").drop("batch", "step")


# -- merged per-day statistics and breadth -----------------------------------

STATS_STATE = ("day date, name string, ticks long, high double, low double, "
               "price_sum decimal(38,18), rough_sum double, "
               "last struct<epoch_s: long, partition: int, offset: long, price: double>")
BREADTH_STATE = ("day date, code string, "
                 "first struct<epoch_s: long, partition: int, offset: long, price: double>, "
                 "last struct<epoch_s: long, partition: int, offset: long, price: double>")
_TICK = ["epoch_s", "partition", "offset", "price"]


def _whole_sum(value: Column) -> Column:
    """The sum, or null if it would leave a value out."""
    return F.when(F.count(value) == F.count(F.lit(1)), F.try_sum(value))


def _stats_partials(ticks: DataFrame) -> DataFrame:
    return (ticks.groupBy("day", "name")
            .agg(F.count(F.lit(1)).alias("ticks"), F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 _whole_sum(F.col("price").try_cast("decimal(38,18)")).alias("price_sum"),
                 F.sum("price").alias("rough_sum"),
                 F.max(F.struct(*[F.col(c) for c in _TICK])).alias("last")))


def _stats_merge(state: DataFrame) -> DataFrame:
    return (state.groupBy("day", "name")
            .agg(F.sum("ticks").alias("ticks"), F.max("high").alias("high"),
                 F.min("low").alias("low"), _whole_sum(F.col("price_sum")).alias("price_sum"),
                 F.sum("rough_sum").alias("rough_sum"),
                 F.max("last").alias("last")))


def daily_stats_view(state: DataFrame) -> DataFrame:
    """The mean is exact, or that of doubles if a price is too large for the exact sum."""
    exact = (F.col("price_sum") / F.col("ticks").cast("decimal(20,0)")).cast("double")
    mean = F.coalesce(exact, F.col("rough_sum") / F.col("ticks"))
    return state.select("day", "name", "ticks", "high", "low", mean.alias("avg"),
                        F.col("last.price").alias("last_price"))


def _breadth_partials(ticks: DataFrame) -> DataFrame:
    return (ticks.groupBy("day", "code")
            .agg(F.min(F.struct(*[F.col(c) for c in _TICK])).alias("first"), F.max(F.struct(*[F.col(c) for c in _TICK])).alias("last")))


def _breadth_merge(state: DataFrame) -> DataFrame:
    return (state.groupBy("day", "code")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")))


def breadth_view(state: DataFrame) -> DataFrame:
    net = state.select("day", D.market_of(F.col("code")).alias("market"),
                       (F.col("last.price") - F.col("first.price")).alias("net_change"))
    return D.breadth_counts(net)


class MergedState:
    """A per-day table of partial aggregates, merged batch by batch.

    Each micro-batch folds its ticks into partials; for every day the batch
    touches (usually one), the day's previous version is merged with them
    and written as the next version of that day only (one folder per day and
    batch id). Days the batch does not touch are not rewritten, and the
    state holds one row per (day, key), not per tick.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, partials, merge):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.partials, self.merge = partials, merge
        self.versions, self.seen = runtime.StateVersions(spark), SeenRecords(spark, f"{folder}-records")

    def _day_folder(self, day) -> str:
        return f"{self.folder}/day={'none' if day is None else day}"

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        once = self.seen.fresh(records, batch_id)
        fresh = self.partials(feeds.valid_ticks(feeds.decode_records(once))).persist()
        touched = [r[0] for r in fresh.select("day").distinct().collect()]
        for day in touched:
            root = self._day_folder(day)
            same_day = F.col("day").isNull() if day is None else F.col("day") == F.lit(day)
            prev = runtime.latest_before(self.spark, root, batch_id)
            state = runtime.read_version(self.spark, root, prev, self.schema)
            merged = self.merge(state.unionByName(fresh.where(same_day)))
            self.versions.write(merged, root, batch_id)
        fresh.unpersist()

    def current(self) -> DataFrame:
        fs, jroot = runtime._fs(self.spark, self.folder)
        paths = []
        if fs.exists(jroot):
            for status in fs.listStatus(jroot):
                root = f"{self.folder}/{status.getPath().getName()}"
                versions = runtime.batch_versions(self.spark, root)
                if versions:
                    paths.append(f"{root}/batch={versions[-1]}")
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def run_merged(records: DataFrame, state: MergedState, folder: str, trigger: dict | None = None) -> DataFrame:
    runtime.run_stream(records.writeStream.foreachBatch(state)
                       .option("checkpointLocation", f"{folder}/checkpoint"), trigger=trigger)
    return state.current()


def run_daily_stats(records: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Per day and stock: ticks, high, low, mean and latest price, kept current."""
    state = MergedState(records.sparkSession, f"{folder}/state", STATS_STATE,
                        _stats_partials, _stats_merge)
    return daily_stats_view(run_merged(records, state, folder, trigger))


def run_market_breadth(records: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Per day and market: codes up, unchanged and down since their first tick."""
    state = MergedState(records.sparkSession, f"{folder}/state", BREADTH_STATE,
                        _breadth_partials, _breadth_merge)
    return breadth_view(run_merged(records, state, folder, trigger))


SURGE_STATE = "day date, code string, best struct<ratio: double, before: long, volume: double, usual: double>"


def run_volume_surges(records: DataFrame, steps: DataFrame, folder: str, days: int = 5, trigger: dict | None = None) -> DataFrame:
    """Per day and stock: the tick whose volume was highest against what is usual by its time of day, kept current.

    ``steps`` is the history, from ``operators.volume.volume_steps``.
    """

    def highest(ticks: DataFrame) -> DataFrame:
        ticks = cut_lineage(ticks.select("day", "code", "epoch_s", "partition", "offset", "volume"), "surge-ticks")
        best = F.max(F.struct("ratio", (-F.col("epoch_s")).alias("before"), "volume", "usual"))
        return against_usual(ticks, steps, days).groupBy("day", "code").agg(best.alias("best"))

    state = MergedState(records.sparkSession, f"{folder}/state", SURGE_STATE, highest,
                        lambda both: both.groupBy("day", "code").agg(F.max("best").alias("best")))
    return run_merged(records, state, folder, trigger).select(
        "day", "code", (-F.col("best.before")).alias("epoch_s"), "best.volume", "best.usual", "best.ratio")


# -- signals in arrival order -------------------------------------------------
#
# A branch is a step of ``run_in_arrival_order``: it takes the ticks of a
# micro-batch, keeps its state in a folder of its own, and stores its signals by
# batch id. Jobs run one branch; the signal service runs all of them.

STREAK_ALERT_SCHEMA = f"{folds.STREAK_SCHEMA}, rate double"
BOARD_SCHEMA = ("name string, code string, price double, volume_delta double, shares double, "
                "score double, epoch_s long, partition int, offset long, timestamp timestamp")
SIGNAL_SCHEMA = folds.TURNOVER_SCHEMA


PRICE_COLUMNS = ["name", "code", "epoch_s", "price"]
TURNOVER_COLUMNS = [*PRICE_COLUMNS, "volume", "amount", "turnover_rate", "day"]
WINDOW_COLUMNS = [*PRICE_COLUMNS, "market_cap"]


class StreakAlerts:
    """Ticks that extend a long, large run, printed as they occur with ``show``."""

    def __init__(self, spark: SparkSession, folder: str, warn_count: int = 4, warn_threshold: float = 0.3, show: bool = False):
        self.spark, self.alerts, self.show = spark, f"{folder}/streaks", show
        self.rule = {"warn_count": warn_count, "warn_threshold": warn_threshold}
        self.fold = folds.streak_fold(spark, f"{folder}/runs")

    def __call__(self, ticks: DataFrame, batch_id: int, ended: bool) -> None:
        runtime.write_version(streak_alerts(self.fold(ticks, batch_id), **self.rule), self.alerts, batch_id)
        if self.show:
            self.new(batch_id).show(truncate=False)

    def new(self, batch_id: int) -> DataFrame:
        return runtime.read_version(self.spark, self.alerts, batch_id, STREAK_ALERT_SCHEMA)


class TurnoverBoard:
    """Turnover signals, and the best ``n`` of them so far, printed after every micro-batch with ``show``.

    Signals are increments with a score other than null, -1 and 0. Of equal
    scores the earlier arrival leads. With ``per_partition`` each partition of
    the topic has stocks and a board of its own.
    """

    def __init__(self, spark: SparkSession, folder: str, n: int = 5, show: bool = True, per_partition: bool = False):
        self.spark, self.folder, self.n, self.show = spark, folder, n, show
        self.boards = ["partition"] if per_partition else []
        self.fold = folds.turnover_fold(spark, f"{folder}/increments", keys=(*self.boards, "name"))
        self.versions = runtime.StateVersions(spark)

    def __call__(self, ticks: DataFrame, batch_id: int, ended: bool) -> None:
        spark, board = self.spark, f"{self.folder}/board"
        runtime.write_version(TO.turnover_signals(self.fold(TO.turnover_inputs(ticks), batch_id)), f"{self.folder}/signals", batch_id)
        before = runtime.read_version(spark, board, runtime.latest_before(spark, board, batch_id), BOARD_SCHEMA)
        best = ranked_signals(before.unionByName(self.new(batch_id).select(before.columns)), self.boards)
        self.versions.write(best.where(F.col("rank") <= self.n).drop("rank"), board, batch_id)
        if self.show:
            self.current().show(truncate=False)

    def new(self, batch_id: int) -> DataFrame:
        return runtime.read_version(self.spark, f"{self.folder}/signals", batch_id, SIGNAL_SCHEMA)

    def current(self) -> DataFrame:
        return latest_leaderboard(self.spark, self.folder, self.boards)


def ranked_signals(rows: DataFrame, boards: list[str]) -> DataFrame:
    order = Window.partitionBy(*boards).orderBy(F.col("score").desc(), "timestamp", "partition", "offset")
    return rows.withColumn("rank", F.row_number().over(order).cast("int"))


def latest_leaderboard(spark: SparkSession, folder: str, boards: list[str] | None = None) -> DataFrame:
    last = (runtime.batch_versions(spark, f"{folder}/board") or [None])[-1]
    return ranked_signals(runtime.read_version(spark, f"{folder}/board", last, BOARD_SCHEMA), boards or []).select(
        "rank", "name", "code", "price", "volume_delta", "shares", "score", "epoch_s", "partition", "offset")


def emitted_signals(spark: SparkSession, folder: str) -> DataFrame:
    return runtime.read_all_versions(spark, f"{folder}/signals", SIGNAL_SCHEMA)


class FastChangeAlerts:
    """Fast-change alerts with a 2-second watermark; late ticks are set aside.

    With ``alert_sink``, a folder or Kafka settings, every alert's JSON record is
    also published as its window closes. Windows that are open when the job stops
    go on when it resumes; only with ``input_ended``, for a topic that gets no
    more records, they count as closed.
    """

    def __init__(self, spark: SparkSession, folder: str, direction_by: str = "market_cap", alert_sink: str | dict | None = None,
                 input_ended: bool = False):
        self.sink, self.input_ended = alert_sink, input_ended
        self.job = WindowAlertJob(spark, f"{folder}/windows", direction_by)

    def __call__(self, ticks: DataFrame, batch_id: int, ended: bool) -> None:
        self.job(ticks, batch_id, ended and self.input_ended)
        if self.sink is None:
            return
        records = alert_records(self.new(batch_id)).select(F.lit(None).cast("binary").alias("key"), F.col("json").alias("value"))
        if isinstance(self.sink, str):
            runtime.write_version(records, self.sink, batch_id)
        elif not ended or self.input_ended:  # a broker cannot take back what a resumed job replaces
            (records.write.format("kafka").option("kafka.bootstrap.servers", self.sink["bootstrap_servers"])
             .option("topic", self.sink["topic"]).save())

    def new(self, batch_id: int) -> DataFrame:
        return self.job.new_alerts(batch_id)


def run_price_streaks(records: DataFrame, folder: str, **order) -> DataFrame:
    """Runs per stock in arrival order; ``order`` takes the options of ``run_in_arrival_order``."""
    fold = folds.streak_fold(records.sparkSession, f"{folder}/streaks", all_rows=True)
    run_in_arrival_order(records, folder, lambda ticks, batch_id, ended: fold(ticks, batch_id), PRICE_COLUMNS, **order)
    return fold.rows()


def run_streak_alerts(records: DataFrame, folder: str, warn_count: int = 4, warn_threshold: float = 0.3, show: bool = False,
                      **order) -> DataFrame:
    """The ticks at which a run is long and large enough."""
    spark = records.sparkSession
    alerts = StreakAlerts(spark, folder, warn_count, warn_threshold, show)
    run_in_arrival_order(records, folder, alerts, PRICE_COLUMNS, **order)
    return runtime.read_all_versions(spark, alerts.alerts, STREAK_ALERT_SCHEMA)


def run_turnover_increments(records: DataFrame, folder: str, **order) -> DataFrame:
    """Turnover increments per stock, ticks numbered in arrival order."""
    fold = folds.turnover_fold(records.sparkSession, f"{folder}/increments", all_rows=True)
    run_in_arrival_order(records, folder, lambda ticks, batch_id, ended: fold(TO.turnover_inputs(ticks), batch_id), TURNOVER_COLUMNS, **order)
    return fold.rows()


def run_turnover_leaderboard(records: DataFrame, folder: str, n: int = 5, show: bool = True, per_partition: bool = False,
                             **order) -> DataFrame:
    """The running turnover job: increments, signals, and the best ``n`` signals so far."""
    board = TurnoverBoard(records.sparkSession, folder, n, show, per_partition)
    run_in_arrival_order(records, folder, board, TURNOVER_COLUMNS, **order)
    return board.current()


def run_window_alerts(records: DataFrame, folder: str, direction_by: str = "market_cap", alert_sink: str | dict | None = None,
                      input_ended: bool = False, **order) -> WindowAlertJob:
    """Fast-change alerts over sliding windows, see ``FastChangeAlerts``."""
    alerts = FastChangeAlerts(records.sparkSession, folder, direction_by, alert_sink, input_ended)
    run_in_arrival_order(records, folder, alerts, WINDOW_COLUMNS, **order)
    return alerts.job


SERVICE_SCHEMA = ("kind string, day date, name string, code string, signal_s long, state string, value double, "
                  "partition int, offset long")


def run_signal_service(records: DataFrame, folder: str, alert_sink: str | dict | None = None, n: int = 5, show: bool = True,
                       input_ended: bool = False, **order) -> DataFrame:
    """All signal branches as one service on the tick topic, with one table of their signals.

    Every micro-batch goes through the branches together: fast-change alerts
    (published to ``alert_sink``, late ticks set aside), streak alerts (printed)
    and turnover signals (the best ``n`` so far printed). Each keeps its own
    state; all resume from one checkpoint, and a micro-batch that failed half-way
    replaces what it had written. ``order`` takes the options of
    ``run_in_arrival_order``; with a ``trigger`` the service runs until stopped.
    """
    spark = records.sparkSession
    changes = FastChangeAlerts(spark, folder, alert_sink=alert_sink, input_ended=input_ended)
    streaks, turnover = StreakAlerts(spark, folder, show=show), TurnoverBoard(spark, folder, n, show)

    def step(ticks: DataFrame, batch_id: int, ended: bool) -> None:
        ticks = ticks.persist()
        for branch in (changes, streaks, turnover):
            branch(ticks, batch_id, ended)
        ticks.unpersist()
        state = F.when(F.col("direction") == 1, "rise").otherwise("fall")
        found = [signal_rows(changes.new(batch_id), "fast_change", "window_start", F.col("state"), "rate", placed=False),
                 signal_rows(streaks.new(batch_id), "streak", "epoch_s", state, "rate"),
                 signal_rows(turnover.new(batch_id), "turnover", "epoch_s", F.lit(None).cast("string"), "score")]
        runtime.write_version(found[0].union(found[1]).union(found[2]), f"{folder}/all_signals", batch_id)

    run_in_arrival_order(records, folder, step, [*TURNOVER_COLUMNS, "market_cap"], **order)
    return runtime.read_all_versions(spark, f"{folder}/all_signals", SERVICE_SCHEMA)


def signal_rows(signals: DataFrame, kind: str, time: str, state: Column, value: str, placed: bool = True) -> DataFrame:
    """Signals of one branch as rows of the signal table; ``placed`` ones belong to one record."""
    place = [F.col(c) if placed else F.lit(None).cast(t).alias(c) for c, t in (("partition", "int"), ("offset", "long"))]
    return signals.select(F.lit(kind).alias("kind"), exchange_day(F.col(time)).alias("day"), "name", "code",
                          F.col(time).alias("signal_s"), state.alias("state"), F.col(value).alias("value"), *place)


# -- windows by Spark's own watermark -------------------------------------------

def run_event_time_alerts(records: DataFrame, folder: str, direction_by: str = "market_cap", trigger: dict | None = None) -> str:
    """Fast-change alerts with Spark's built-in watermark (advanced per
    micro-batch) and windowed aggregation in append mode; each window is
    written once, after the watermark passes its end.

    Copies of a record need no removal here: alerts depend only on each
    window's highest and lowest tick, which copies do not change.
    """
    from quotelake.operators import windows as W

    ticks = W.with_event_time(feeds.valid_ticks(feeds.decode_records(records)).select(
        "partition", "offset", "name", "code", "epoch_s", "price", "market_cap"))
    alerts = W.fast_change_alerts(W.event_time_extremes(ticks), direction_by)
    out = f"{folder}/alerts"
    runtime.run_stream(alerts.writeStream.format("parquet").outputMode("append")
                       .option("checkpointLocation", f"{folder}/checkpoint"), out, trigger)
    return out
