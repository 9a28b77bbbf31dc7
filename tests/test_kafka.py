"""The settings that the jobs hand to the Kafka connector; no broker is needed."""

from quotelake.sources.kafka import read_topic_stream
from quotelake.streaming.runtime import topic_writer


class Settings:
    """Stands for Spark's stream readers and writers and keeps what they are told."""

    def __init__(self):
        self.kind, self.options, self.readStream, self.writeStream = None, {}, self, self

    def format(self, kind):
        self.kind = kind
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self


def test_a_topic_is_read_from_the_wanted_offsets():
    told = read_topic_stream(Settings(), "a:9092,b:9092", "quote_ticks", "earliest", 1000)
    assert told.kind == "kafka" and told.options == {
        "kafka.bootstrap.servers": "a:9092,b:9092", "subscribe": "quote_ticks", "startingOffsets": "earliest",
        "failOnDataLoss": "true", "maxOffsetsPerTrigger": 1000}
    assert read_topic_stream(Settings(), "a:9092", "quote_ticks").options["startingOffsets"] == "latest"


def test_a_topic_is_written_by_an_idempotent_producer():
    told, folder = topic_writer(Settings(), {"bootstrap_servers": "a:9092", "topic": "alerts"}, "/checkpoints/alerts")
    assert folder is None and told.kind == "kafka" and told.options == {
        "kafka.bootstrap.servers": "a:9092", "topic": "alerts", "kafka.enable.idempotence": "true",
        "checkpointLocation": "/checkpoints/alerts"}
