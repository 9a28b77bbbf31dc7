"""Declared schemas and column lists.

A quote line has 13 comma-separated fields, no header and no quoting. The
English column names below are the library's names for them, in line order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of a quote line, in the order they are written.
QUOTE_FIELDS = [
    "name", "code", "price", "chg", "pct_chg", "ytd_pct", "volume", "amount",
    "turnover_rate", "pe_ttm", "dividend_yield", "market_cap", "epoch_s",
]
# The ten numeric fields (tokens 3 to 12).
NUMERIC_FIELDS = QUOTE_FIELDS[2:12]
# The twelve quote fields compared when de-duplicating a crawl (all but time).
QUOTE_VALUE_FIELDS = QUOTE_FIELDS[:12]

SNAPSHOT_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line", T.StringType()),
])

PAGES_SCHEMA = T.StructType([
    T.StructField("crawl_no", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("body", T.StringType()),
])

# The record shape of Spark's Kafka source.
FEED_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
