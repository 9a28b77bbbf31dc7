"""One history of quotes from landed files and the tick topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import EXCHANGE_TZ, exchange_day
from quotelake.schema import NUMERIC_FIELDS

QUOTE = ["code", "epoch_s"]


def sourced_quotes(files: DataFrame, topic: DataFrame) -> DataFrame:
    """Rows of both sources that have a price and a time; ``landed`` tells those of files."""
    columns = [*QUOTE, "name", *NUMERIC_FIELDS]
    return (files.select(*columns, F.lit(True).alias("landed")).unionByName(topic.select(*columns, F.lit(False).alias("landed")))
            .where("price is not null and epoch_s <> 0"))


def merged_history(rows: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """One row per code and time, with its rows in each source and whether their values differ.

    Values come from one row, that of a file if there is any; among several the
    greatest counts, compared field by field.
    """
    values = F.struct("landed", "name", *NUMERIC_FIELDS)
    differ = [F.coalesce(F.min(c) < F.max(c), F.lit(False)) for c in NUMERIC_FIELDS]
    return (rows.groupBy(*QUOTE).agg(F.max(values).alias("quote"), F.count_if("landed").alias("file_rows"),
                                     F.count_if(~F.col("landed")).alias("topic_rows"), F.array_contains(F.array(*differ), True).alias("differs"))
            .select(*QUOTE, exchange_day(F.col("epoch_s"), tz).alias("day"), "quote.*", "file_rows", "topic_rows", "differs").drop("landed"))
