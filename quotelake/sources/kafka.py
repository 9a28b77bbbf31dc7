"""Reading topics from Kafka brokers.

The stream jobs take any streaming DataFrame in the Kafka record shape; on a
cluster with the Kafka connector this is where it comes from. The analytics
job starts at the latest offsets and the relay at the earliest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic``; ``max_offsets_per_trigger`` bounds each
    micro-batch (and so the rows a stateful fold sees per stock at once)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()
