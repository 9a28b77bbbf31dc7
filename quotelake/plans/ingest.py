"""Ingest and transport jobs: pages to snapshot files, lines to envelopes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.catalog import read_table
from quotelake.functions.clock import EXCHANGE_TZ
from quotelake.operators.ingest import CRAWL, coverage, crawl_audit, dedup_crawl_quotes
from quotelake.schema import FEED_SCHEMA, QUOTE_FIELDS
from quotelake.session import cut_lineage, run_dir
from quotelake.sources import feeds
from quotelake.sources.pages import flatten_pages
from quotelake.sources.snapshots import order_snapshot_files, parse_snapshot_lines

RENAMES_AT_ONCE = 32


def flatten_quote_pages(spark: SparkSession, root: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """One typed quote row per listed item of every landed page."""
    return flatten_pages(read_table(spark, root, "quote_pages"), tz)


def dedup_snapshot(spark: SparkSession, root: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Flattened quotes with repeats inside a crawl removed (earliest copy kept)."""
    return dedup_crawl_quotes(flatten_quote_pages(spark, root, tz))


def ingest_audit(spark: SparkSession, root: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per crawl: page rows, pages with a list, quotes before and after de-duplication."""
    pages = read_table(spark, root, "quote_pages")
    return crawl_audit(pages, flatten_pages(pages, tz), tz)


def crawl_coverage(spark: SparkSession, root: str, output: str | None = None,
                   tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per crawl: its stocks, those of the crawl before it on that day, and how many of these it lacks.

    A crawl that stopped early at an error page stands out by many missing
    stocks. They are written as a table (``day``, ``crawl_no``, ``code``) to
    ``output``, a folder that must not exist yet (by default one in the work folder).
    """
    pages = read_table(spark, root, "quote_pages")
    codes = flatten_pages(pages, tz).where(F.col("code").isNotNull()).select(*CRAWL, "code").distinct()
    crawls, missing = coverage(pages, cut_lineage(codes, "crawl-codes"), tz)
    output = output or run_dir(spark, "missing-stocks")
    missing.write.parquet(output)
    counts = spark.read.parquet(output).groupBy(*CRAWL).agg(F.count(F.lit(1)).alias("missing"))
    return crawls.join(counts, CRAWL, "left").select(
        *CRAWL, "stocks", "prev_crawl_no", "prev_stocks", F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        "error_pages")


def snapshot_line(quotes: DataFrame) -> DataFrame:
    """The 13-field headerless CSV line of each quote; nulls become empty fields."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in QUOTE_FIELDS]
    return quotes.select("day", "crawl_no", F.concat_ws(",", *fields).alias("line"))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def land_snapshot_files(spark: SparkSession, quotes: DataFrame, root: str,
                        staging: str) -> list[str]:
    """Write one headerless UTF-8 CSV per (day, crawl) under ``root``.

    Files are ``<root>/<day>/stock_<day>_<crawl_no>th.txt``. Each crawl is
    written by one task into ``staging`` (a folder this call owns) and then
    moved into place, many at a time, replacing only that crawl's file. Returns the landed
    paths.
    """
    lines = snapshot_line(quotes)
    (lines.repartition("day", "crawl_no")
     .write.mode("overwrite").option("maxRecordsPerFile", 0)
     .partitionBy("day", "crawl_no").text(staging))
    fs, _, jvm = _hadoop_fs(spark, staging)
    hadoop_fs = jvm.org.apache.hadoop.fs
    context = hadoop_fs.FileContext.getFileContext(
        hadoop_fs.Path(root).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    replace = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    replace[0] = hadoop_fs.Options.Rename.OVERWRITE

    def land(part) -> str:
        crawl_dir = part.getParent()
        day, crawl_no = (p.getName().split("=", 1)[1] for p in (crawl_dir.getParent(), crawl_dir))
        target = hadoop_fs.Path(f"{root.rstrip('/')}/{day}/stock_{day}_{crawl_no}th.txt")
        fs.mkdirs(target.getParent())
        # An atomic rename that replaces this crawl's earlier file, if any.
        context.rename(part, target, replace)
        return target.toString()

    parts = [status.getPath() for status in fs.globStatus(hadoop_fs.Path(f"{staging}/day=*/crawl_no=*/part-*")) or []]
    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        return list(pool.map(land, parts))


def land_crawl_pages(spark: SparkSession, root: str, output: str | None = None,
                     tz: str = EXCHANGE_TZ) -> DataFrame:
    """Land crawled pages as snapshot files and record audit counts.

    Flattens the pages, drops repeated quotes per crawl, writes one CSV per
    day and crawl under ``output`` (replacing only the crawls landed now),
    writes the per-crawl audit to the table ``<output>-audit`` (replacing the
    rows of these crawls) and returns the landed rows as read back from the files.
    """
    output = (output or run_dir(spark, "landing")).rstrip("/")
    pages = read_table(spark, root, "quote_pages")
    flat = flatten_pages(pages, tz)
    kept = dedup_crawl_quotes(flat)
    landed = land_snapshot_files(spark, kept, output, f"{run_dir(spark, 'landing-staging')}")
    (crawl_audit(pages, flat, tz).repartition(*CRAWL).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*CRAWL).parquet(f"{output}-audit"))
    if not landed:
        return parse_snapshot_lines(spark.createDataFrame([], "path string, line string"))
    lines = spark.read.text(landed).select(F.col("_metadata.file_path").alias("path"),
                                           F.col("value").alias("line"))
    return parse_snapshot_lines(lines)


def encode_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot line with the one-member envelope the replay publishes."""
    lines = read_table(spark, root, "snapshot_lines")
    return lines.select("path", "line", feeds.replay_envelope(F.col("line")).alias("value"))


def relay_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Every collector record wrapped with its topic, partition and offset."""
    return feeds.relay_envelopes(read_table(spark, root, "collector_feed"))


def replay_records(lines: DataFrame) -> DataFrame:
    """Snapshot lines in publishing order, with their file's place in it.

    Files go out whole, folders in text order and files by crawl number
    within a folder. ``seq`` numbers the lines in that order: per-file line
    counts (one row per file) are turned into starting positions, and each
    file numbers its own lines, so no task sees more than one file.
    """
    files = order_snapshot_files(lines)
    keyed = lines.join(files, "path")
    sizes = keyed.groupBy("path", "folder", "file_rank").agg(F.count(F.lit(1)).alias("n"))
    publish = Window.orderBy("folder", "file_rank").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", F.coalesce(F.sum("n").over(publish), F.lit(0)).alias("start"))
    within = Window.partitionBy("path").orderBy("line")
    return (keyed.join(starts, "path")
            .withColumn("seq", F.col("start") + F.row_number().over(within) - 1)
            .select("folder", "day", "crawl_no", "file_rank", "line",
                    feeds.replay_envelope(F.col("line")).alias("value"), "seq"))


def next_offset(spark: SparkSession, topic_path: str) -> int:
    """The offset after the highest of a landed topic table, 0 for a new one."""
    fs, path, _ = _hadoop_fs(spark, topic_path)
    if not fs.exists(path):
        return 0
    last = spark.read.schema(FEED_SCHEMA).parquet(topic_path).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def replay_landed_snapshots(spark: SparkSession, root: str, topic_path: str | None = None,
                            topic: str = "quote_ticks") -> DataFrame:
    """Publish landed snapshot lines as keyless one-member envelopes.

    The records are appended in the Kafka record shape to ``topic_path``
    (a landed topic table), with offsets in publishing order after those
    already there: whole files, folders in order, files by crawl number. Returns
    one row per published line with its file's folder, day, crawl number and rank.
    """
    topic_path = topic_path or run_dir(spark, "replay-topic")
    records = cut_lineage(replay_records(read_table(spark, root, "snapshot_lines")), "replay")
    start = next_offset(spark, topic_path)
    (records.select(F.lit(None).cast("binary").alias("key"),
                    F.encode("value", "UTF-8").alias("value"),
                    F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                    (F.col("seq") + start).alias("offset"), F.current_timestamp().alias("timestamp"),
                    F.lit(0).alias("timestampType"))
     .write.mode("append").parquet(topic_path))
    return records.select("folder", "day", "crawl_no", "file_rank", "line", "value")
