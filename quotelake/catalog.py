"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table.

The raw inputs of the system are kept as Parquet tables:

* ``quote_pages``    - landed HTTP response pages of the quote crawler.
* ``snapshot_lines`` - lines of landed snapshot files with their paths.
* ``collector_feed`` - records of the collector topic (Kafka record shape).
* ``tick_feed``      - records of the tick topic (Kafka record shape).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.schema import FEED_SCHEMA, PAGES_SCHEMA, SNAPSHOT_LINES_SCHEMA

SCHEMAS = {
    "quote_pages": PAGES_SCHEMA,
    "snapshot_lines": SNAPSHOT_LINES_SCHEMA,
    "collector_feed": FEED_SCHEMA,
    "tick_feed": FEED_SCHEMA,
}


# File streams skip files this much older than the newest; none are.
ANY_AGE = "36500d"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream.

    The table may be a single Parquet file or a folder of part files; new
    part files that land under the same name are picked up as they arrive.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    # A single-file table: watch the file itself (and any sibling parts).
    return reader.option("basePath", root.rstrip("/")).parquet(path + "*")
