"""Running stream queries and keeping their side state durable.

Stream jobs checkpoint their source offsets and operator state under the
shared work folder. State that a job keeps itself in ``foreachBatch`` (a
leaderboard, open windows, a watermark) is written as one folder per
micro-batch id: re-running a batch after a failure overwrites the same
folder, so the result is the same as running it once, and the latest folder
is what the next batch builds on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_stream(writer: DataStreamWriter, path: str | None = None,
               trigger: dict | None = None) -> StreamingQuery:
    """Start a stream and wait for its end.

    Without a ``trigger`` it processes everything available, then stops. With
    one such as ``{"processingTime": "5 seconds"}`` it runs until stopped.
    """
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    return query


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def batch_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a completed folder ``<root>/batch=<id>``, ascending."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    done = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def latest_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    earlier = [v for v in batch_versions(spark, root) if v < batch_id]
    return earlier[-1] if earlier else None


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite) the folder of one micro-batch."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


class StateVersions:
    """Writes the versions of a job's states and keeps their number constant.

    A retried micro-batch needs only the version before its own. Older ones are
    deleted if this object wrote them; those of an earlier run stay.
    """

    KEPT = 3

    def __init__(self, spark: SparkSession):
        self.spark, self.written = spark, {}

    def write(self, df: DataFrame, root: str, batch_id: int) -> None:
        write_version(df, root, batch_id)
        mine = self.written.setdefault(root, [])
        if batch_id not in mine:
            mine.append(batch_id)
        while len(mine) > self.KEPT:
            fs, old = _fs(self.spark, f"{root}/batch={mine.pop(0)}")
            fs.delete(old, True)


def read_version(spark: SparkSession, root: str, batch_id: int | None, schema: str) -> DataFrame:
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch={batch_id}")


def read_all_versions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of every completed batch folder (an append-only output)."""
    versions = batch_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/batch={v}" for v in versions])


def topic_writer(stream: DataFrame, sink: str | dict, checkpoint: str) -> tuple[DataStreamWriter, str | None]:
    """A writer publishing ``key``/``value`` rows to a topic.

    ``sink`` is either Kafka settings ``{"bootstrap_servers": ..., "topic": ...}``
    (idempotent producer, at-least-once) or a folder, which receives the
    records as an exactly-once Parquet file sink (a landed topic).
    """
    if isinstance(sink, dict):
        writer = (stream.writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", sink["bootstrap_servers"])
                  .option("topic", sink["topic"])
                  .option("kafka.enable.idempotence", "true")
                  .option("checkpointLocation", checkpoint))
        return writer, None
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer, sink
