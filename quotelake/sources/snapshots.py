"""Landed snapshot files: one headerless CSV file per crawl of one day.

Files live at ``<root>/<shard>/<yyyy-mm-dd>/stock_<yyyy-mm-dd>_<n>th.txt`` with
``n`` the crawl number. A line holds the 13 quote fields, comma separated,
without quoting. Lines are parsed with column expressions only: split on
every comma, then type each token by pattern, so malformed tokens become
nulls instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.numbers import is_integer, is_number, parse_integer, parse_number
from quotelake.schema import NUMERIC_FIELDS

# The trading-day folder just above the file, and the crawl number in the name.
DAY_FOLDER_PATTERN = r"([^/]+)/[^/]*$"
CRAWL_FILE_PATTERN = r"(?:^|/)stock_[^/]*_([0-9]+)th\.txt$"
FILE_NAME_PATTERN = r"(^|/)stock_[^/]*_[0-9]+th\.txt$"
N_FIELDS = 13


def read_snapshot_files(spark: SparkSession, root: str,
                        days: Iterable[str] | None = None, sharded: bool = True) -> DataFrame:
    """Read landed snapshot files as ``(path, line)`` rows.

    Files lie in ``<root>/<shard>/<day>/`` (``sharded``) or ``<root>/<day>/``.
    With ``days`` only those day folders are listed and read, so other days
    cost nothing. Files are plain UTF-8 text.
    """
    root = root.rstrip("/")
    shard = "*/" if sharded else ""
    if days:
        paths = [f"{root}/{shard}{d}/" for d in days]
    else:
        paths = [f"{root}/{shard}*/"]
    return (spark.read.option("recursiveFileLookup", "false").text(paths)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")))


def path_day(path: Column) -> Column:
    """The trading day named by the folder just above the file."""
    folder = F.regexp_extract(path, DAY_FOLDER_PATTERN, 1)
    return F.try_to_timestamp(folder, F.lit("yyyy-MM-dd")).cast("date")


def path_crawl_no(path: Column) -> Column:
    """The crawl number ``n`` of a ``stock_<day>_<n>th.txt`` file name."""
    return F.regexp_extract(path, CRAWL_FILE_PATTERN, 1).try_cast("int")


def line_tokens(line: Column) -> Column:
    """Split on every comma; no quote handling, no trimming, trailing empties kept."""
    return F.split(line, ",", -1)


def typed_quote_columns(tokens: Column) -> list[Column]:
    """The 13 typed quote columns from a 13-token array."""
    cols = [tokens[0].alias("name"), tokens[1].alias("code")]
    cols += [parse_number(tokens[i + 2]).alias(c) for i, c in enumerate(NUMERIC_FIELDS)]
    cols.append(parse_integer(tokens[12]).alias("epoch_s"))
    return cols


def _day_prefilter(lines: DataFrame, days: Iterable[str] | None) -> tuple[DataFrame, list[str] | None]:
    if days is None:
        return lines, None
    days = [str(d) for d in days]
    if not days:
        return lines.where(F.lit(False)), days
    # A substring test on the raw path reaches the Parquet reader as a
    # pushed filter; the exact day test follows after parsing.
    cond = None
    for d in days:
        c = F.col("path").contains(f"/{d}/") | F.col("path").startswith(f"{d}/")
        cond = c if cond is None else cond | c
    return lines.where(cond), days


def parse_snapshot_lines(lines: DataFrame, days: Iterable[str] | None = None,
                         keep_price_token: bool = False) -> DataFrame:
    """Typed quote rows from ``(path, line)`` rows.

    A line with other than 13 tokens gives no row; every other line gives one
    row (repeats included). Numeric tokens that are empty or not numbers give
    nulls; ``epoch_s`` is null unless its token is an optional sign and
    digits. ``day`` and ``crawl_no`` come from the path. With
    ``keep_price_token`` the price is also kept as written, for exact sums.
    """
    lines, days = _day_prefilter(lines, days)
    tokens = line_tokens(F.col("line"))
    parsed = (lines
              .select(path_day(F.col("path")).alias("day"),
                      path_crawl_no(F.col("path")).alias("crawl_no"),
                      tokens.alias("tokens"))
              .where(F.size("tokens") == N_FIELDS)
              .select("day", "crawl_no", *typed_quote_columns(F.col("tokens")),
                      *([F.col("tokens")[2].alias("price_token")] if keep_price_token else [])))
    if days is not None:
        parsed = parsed.where(F.col("day").isin([F.lit(d).cast("date") for d in days]))
    return parsed


def line_reject_reason(line: Column) -> Column:
    """The first rule a snapshot line breaks, or null when it breaks none.

    In order: ``field_count`` (not 13 tokens), ``price`` (token 3 not
    numeric), ``time`` (token 13 not an optional sign and digits),
    ``empty_field`` (some token empty), ``zero_time`` (token 13 is 0).
    """
    tokens = line_tokens(line)
    return (F.when(F.coalesce(F.size(tokens), F.lit(-1)) != N_FIELDS, F.lit("field_count"))
            .when(~is_number(tokens[2]), F.lit("price"))
            .when(~is_integer(tokens[12]), F.lit("time"))
            .when(F.array_contains(tokens, ""), F.lit("empty_field"))
            .when(parse_integer(tokens[12]) == 0, F.lit("zero_time")))


def quarantine_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Lines that the daily or stream rules reject, with the first broken rule.

    Lines rejected for ``empty_field`` or ``zero_time`` still feed the daily
    reports (which have no such filter); the others feed nothing.
    """
    return (lines.select("path", "line", line_reject_reason(F.col("line")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def order_snapshot_files(lines: DataFrame) -> DataFrame:
    """Number snapshot files within their folder by crawl number, as integers.

    Only paths named ``stock_<day>_<n>th.txt`` take part. Ranking is a window
    per folder over the distinct paths (one row per file, not per line).
    """
    from pyspark.sql import Window

    files = (lines.select("path").distinct()
             .where(F.col("path").rlike(FILE_NAME_PATTERN))
             .select("path",
                     F.regexp_replace(F.col("path"), r"/?[^/]*$", "").alias("folder"),
                     path_day(F.col("path")).alias("day"),
                     path_crawl_no(F.col("path")).alias("crawl_no")))
    rank = Window.partitionBy("folder").orderBy("crawl_no", "path")
    return files.withColumn("file_rank", F.row_number().over(rank).cast("int"))


