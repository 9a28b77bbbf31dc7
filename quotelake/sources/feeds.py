"""Topic records in the Kafka record shape and the ticks they carry.

Records have ``key, value, topic, partition, offset, timestamp,
timestampType``; ``(topic, partition, offset)`` identifies a record, and a
record captured twice is one record. The tick topic carries JSON envelopes
in two forms, both with a text member ``value`` holding one quote line:

* relay form  ``{"topic": ..., "partition": P, "offset": O, "value": "<line>\\n"}``
* replay form ``{"value": "<line>\\n"}``

Decoding is column expressions only: bytes are read as UTF-8 (invalid
sequences become U+FFFD), the envelope is parsed as a VARIANT so the type of
its ``value`` member can be checked, and the line is split and typed like a
snapshot line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import EXCHANGE_TZ, exchange_day
from quotelake.functions.numbers import is_integer, is_number, parse_integer
from quotelake.schema import QUOTE_FIELDS
from quotelake.sources.snapshots import N_FIELDS, line_tokens, typed_quote_columns

RECORD_ID = ["topic", "partition", "offset"]
# Tick order and arrival order of decoded ticks.
TICK_ORDER = ["epoch_s", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: rows equal in topic, partition and offset are copies.

    Keyed on the record id, this is also where a landed topic gets spread
    over all tasks: decoding runs after this shuffle, in parallel, even when
    the landed table is a single unsplittable file. (A whole-row
    ``distinct`` would let the optimizer push the decode filter below the
    shuffle, into the scan task.) Records are spread before copies are looked
    for, so that they are sorted once and not on both sides of the shuffle.
    """
    return records.repartition(*RECORD_ID).dropDuplicates(RECORD_ID)


_END_MARK = "end of record"


def record_text(value: Column | str = "value") -> Column:
    """The record's bytes read as UTF-8, each invalid sequence replaced by U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def _parsed_envelopes(records: DataFrame) -> DataFrame:
    """Adds ``text`` (decoded value) and ``envelope``, an array of the text's first JSON value and the end mark."""
    # The parser stops after the first value; the mark shows that nothing else stood in the text.
    return records.withColumn("text", record_text()).withColumn(
        "envelope", F.expr(f"try_parse_json(concat('[', text, ',\"{_END_MARK}\"]'))"))


def _stands_alone() -> Column:
    return F.expr("try_variant_get(envelope, '$[1]', 'string')").eqNullSafe(F.lit(_END_MARK))


def _member_tokens() -> Column:
    return line_tokens(F.replace(F.expr("try_variant_get(envelope, '$[0].value', 'string')"), F.lit("\n"), F.lit("")))


def _envelope_columns(records: DataFrame) -> DataFrame:
    """Adds ``text`` (decoded value), ``member_is_text`` and ``tokens``.

    The last two come out of a generator of one row. Filters on them, also those
    of later steps, work on its output, and so each envelope is parsed only once.
    """
    parsed = _parsed_envelopes(records)
    member = F.when(_stands_alone(), F.expr("try_variant_get(envelope, '$[0].value', 'variant')"))
    is_text = F.coalesce(F.schema_of_variant(member) == "STRING", F.lit(False))
    tokens = F.when(F.col("is_text"), _member_tokens())
    return parsed.withColumn("is_text", is_text).select(
        *records.columns, "text", F.inline(F.array(F.struct(F.col("is_text").alias("member_is_text"), tokens.alias("tokens")))))


def _holds_quote(tokens: Column) -> Column:
    return ((F.coalesce(F.size(tokens), F.lit(-1)) == N_FIELDS)
            & is_number(tokens[2]) & is_integer(tokens[12]))


def decode_records(records: DataFrame) -> DataFrame:
    """Typed quote ticks from tick-topic records (either envelope form).

    A record gives a row only if its envelope's ``value`` member is text
    holding exactly 13 tokens, with a numeric price and an integer time.
    ``complete`` says whether no token is empty. Drop copies of records
    first (``distinct_records``).

    The member's type needs no test of its own here: written as text, a number
    has no comma, and a list or an object ends in a bracket, not in a time.
    """
    env = _parsed_envelopes(records).select(
        *records.columns, F.inline(F.array(F.struct(F.when(_stands_alone(), _member_tokens()).alias("tokens")))))
    tokens = F.col("tokens")
    return (env.where(_holds_quote(tokens))
            .select("partition", "offset", "timestamp", *typed_quote_columns(tokens),
                    (~F.array_contains(tokens, "")).alias("complete")))


def valid_ticks(decoded: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Decoded ticks with all 13 fields present and a non-zero time, plus ``day``."""
    return (decoded.where(F.col("complete") & (F.col("epoch_s") != 0))
            .select("partition", "offset", "timestamp", *QUOTE_FIELDS,
                    exchange_day(F.col("epoch_s"), tz).alias("day")))


def record_reject_reason() -> Column:
    """The first rule a tick-topic record breaks, or null for a valid tick."""
    tokens = F.col("tokens")
    return (F.when(F.col("value").isNull(), F.lit("null_value"))
            .when(~F.col("member_is_text"), F.lit("not_json"))
            .when(F.size(tokens) != N_FIELDS, F.lit("field_count"))
            .when(~is_number(tokens[2]), F.lit("price"))
            .when(parse_integer(tokens[12]).isNull(), F.lit("time"))
            .when(F.array_contains(tokens, ""), F.lit("empty_field"))
            .when(parse_integer(tokens[12]) == 0, F.lit("zero_time")))


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records that are not valid ticks, with the first rule each breaks.
    Drop copies of records first (``distinct_records``)."""
    env = _envelope_columns(records)
    return (env.select("partition", "offset", record_reject_reason().alias("reason"),
                       F.col("text").alias("value"))
            .where(F.col("reason").isNotNull()))


def collapse_redeliveries(records: DataFrame) -> DataFrame:
    """Keep the first-arrived record of each message delivered more than once.

    Records with byte-equal, non-null values are copies of one message; the
    first in arrival order is kept and ``copies`` counts the message's
    records. Each null-valued record stands alone. Partial aggregation folds
    copies on the map side before the shuffle on the value.
    """
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL_ORDER]))
    messages = (records.where(F.col("value").isNotNull())
                .groupBy("value")
                .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
                .select("first.partition", "first.offset", "first.timestamp", "copies"))
    alone = (records.where(F.col("value").isNull())
             .select("partition", "offset", "timestamp", F.lit(1).cast("bigint").alias("copies")))
    return messages.unionByName(alone)


def relay_envelopes(records: DataFrame) -> DataFrame:
    """Wrap each collector record as ``{topic, partition, offset, value}`` JSON.

    The value member is the record's text (invalid UTF-8 replaced), or JSON
    null for a null value; no member is omitted. The relay key is ``key``.
    """
    envelope = F.struct(F.col("topic"), F.col("partition"), F.col("offset"),
                        record_text().alias("value"))
    return records.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.lit(bytearray(b"key")).alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"))


def replay_envelope(line: Column) -> Column:
    """The one-member envelope ``{"value": "<line>\\n"}`` of the replay producer."""
    return F.to_json(F.struct(F.concat(line, F.lit("\n")).alias("value")))
