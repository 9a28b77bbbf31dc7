"""Ingest: de-duplicating crawled quotes and counting what was landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import EXCHANGE_TZ, exchange_day
from quotelake.schema import QUOTE_VALUE_FIELDS
from quotelake.sources.pages import has_data, page_list

CRAWL = ["day", "crawl_no"]


def _quote_groups(quotes: DataFrame) -> DataFrame:
    """Quotes of one crawl equal in all twelve quote fields form one group.

    Grouping compares nulls as equal and numbers by value; each group keeps
    its smallest ``(epoch_s, page, position)`` and its size.
    """
    first = F.min(F.struct("epoch_s", "page", "position"))
    return (quotes.groupBy(*CRAWL, *QUOTE_VALUE_FIELDS)
            .agg(first.alias("first"), F.count(F.lit(1)).alias("copies")))


def dedup_crawl_quotes(quotes: DataFrame) -> DataFrame:
    """Drop quotes repeating another quote of the same crawl, keeping the earliest."""
    return _quote_groups(quotes).select(
        *CRAWL,
        F.col("first.page").alias("page"),
        F.col("first.position").alias("position"),
        *QUOTE_VALUE_FIELDS,
        F.col("first.epoch_s").alias("epoch_s"))


def crawl_audit(pages: DataFrame, quotes: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per crawl: page rows, pages with a quote list, quotes, and quotes kept.

    ``quotes`` are the flattened pages; ``kept`` counts the groups that
    de-duplication leaves, so both counts come from one aggregation.
    """
    page_counts = (pages
                   .select(exchange_day(F.col("epoch_s"), tz).alias("day"), "crawl_no",
                           page_list().isNotNull().alias("has_list"))
                   .groupBy(*CRAWL)
                   .agg(F.count(F.lit(1)).alias("page_rows"),
                        F.count_if("has_list").alias("list_pages")))
    quote_counts = (_quote_groups(quotes)
                    .groupBy(*CRAWL)
                    .agg(F.sum("copies").alias("quotes"), F.count(F.lit(1)).alias("kept")))
    return (page_counts.join(quote_counts, CRAWL, "left")
            .select(*CRAWL, "page_rows", "list_pages",
                    F.coalesce("quotes", F.lit(0)).cast("bigint").alias("quotes"),
                    F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept")))


def coverage(pages: DataFrame, codes: DataFrame, tz: str = EXCHANGE_TZ) -> tuple[DataFrame, DataFrame]:
    """Crawls beside the previous one of their day, and the ``codes`` that only the previous one has.

    ``codes`` holds each crawl's distinct stock codes. A crawl without quotes
    counts too; the first crawl of a day misses nothing.
    """
    before = Window.partitionBy("day").orderBy("crawl_no")
    crawls = (pages.select(exchange_day(F.col("epoch_s"), tz).alias("day"), "crawl_no", has_data().alias("good"))
              .groupBy(*CRAWL).agg(F.count_if(~F.col("good")).alias("error_pages"))
              .join(codes.groupBy(*CRAWL).agg(F.count(F.lit(1)).alias("stocks")), CRAWL, "left")
              .withColumn("stocks", F.coalesce("stocks", F.lit(0)).cast("long"))
              .withColumn("prev_crawl_no", F.lag("crawl_no").over(before))
              .withColumn("prev_stocks", F.lag("stocks").over(before)))
    following = crawls.select("day", F.col("prev_crawl_no").alias("crawl_no"), F.col("crawl_no").alias("next"))
    expected = codes.join(following, CRAWL).select("day", F.col("next").alias("crawl_no"), "code")
    return crawls, expected.join(codes, [*CRAWL, "code"], "left_anti")
