"""Shared fixtures: one local Spark session and builders for small inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from quotelake.schema import FEED_SCHEMA
from quotelake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="quotelake-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (required setting)."""
    return os.environ["TEST_DATA_DIR"]


EPOCH0 = 1710120600  # 2024-03-11 09:30:00 at UTC+8


def quote_line(name, code, price, epoch_s, volume=1000.0, amount=10000.0, turnover_rate=0.5,
               market_cap=None, pe="12.5", dividend="1.5"):
    """A 13-field quote line (invented values)."""
    cap = market_cap if market_cap is not None else price * 1_000_000
    return ",".join(str(x) for x in [name, code, price, 0.1, 1.0, 2.0, volume, amount,
                                     turnover_rate, pe, dividend, cap, epoch_s])


def record(value, partition=0, offset=0, ts=None, key=None, topic="quote_ticks"):
    """A Kafka-shaped record tuple; ``value`` is text, bytes or None."""
    if isinstance(value, str):
        value = value.encode("utf-8")
    ts = ts or dt.datetime(2024, 3, 11, 1, 30, tzinfo=dt.timezone.utc)
    return (key, bytearray(value) if value is not None else None, topic, partition, offset, ts, 0)


def replay(line):
    return json.dumps({"value": line + "\n"})


def relay(line, partition=0, offset=0):
    return json.dumps({"topic": "crawl_lines", "partition": partition, "offset": offset,
                       "value": line + "\n"})


def feed_frame(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def tick_records(ticks):
    """Records for ticks ``(name, code, price, epoch_s[, options])``. Options:
    ``arrival`` (epoch seconds, default one second after the tick),
    ``partition``, and quote fields for ``quote_line``. Offsets follow the
    list order."""
    out = []
    for i, t in enumerate(ticks):
        name, code, price, epoch = t[:4]
        extra = dict(t[4]) if len(t) > 4 else {}
        arrival = extra.pop("arrival", epoch + 1)
        partition = extra.pop("partition", 0)
        arrive = dt.datetime.fromtimestamp(arrival, dt.timezone.utc)
        out.append(record(replay(quote_line(name, code, price, epoch, **extra)),
                          partition=partition, offset=i, ts=arrive))
    return out
