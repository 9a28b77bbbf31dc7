"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, shuffled and laid end to end, are cut into blocks of
equally many words. The places of the schedule are dealt to the sources by the
van der Corput sequence, whose points fall into the sources' ranges of
cumulative weight as evenly as these ask, at any length. A source's n-th place
takes its n-th block, so the places decide both the order and the amounts. How
many earlier places a source has follows from the binary digits of its range,
so that places are ranked one by one, without a sort or a running count. Everything is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import cut_lineage

BLOCK_WORDS = 256
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
MIN_PLACES = 1 << 18  # blocks are shortened, down to one word, until a schedule has this many
# The sequence as integers of this many bits; ranges of weight are cut at its points.
_BITS = 30
_CELL_BITS = 10


def source_targets(sizes: DataFrame) -> DataFrame:
    """For each source of ``sizes`` (``source``, ``size``): its place, size and target.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the
    size of all; no target exceeds three times its source's size, and what is
    cut off goes to the others by weight. ``upper`` is the running sum of targets.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("weight", F.col("place") % 3 + 1).withColumn("most", MAX_REPEATS * F.col("source_size")))
    # If all sources that reach their limit earlier are full, this is what the rest get for a weight of 1.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
            .withColumn("upper", F.sum("target").over(Window.orderBy("place")))
            .select("source", "place", "source_size", "target", "upper"))


def running(rows: DataFrame, group: str, part: str, order: list[str], value: Column) -> DataFrame:
    """Add ``row`` (within group and part) and ``at``, the sum of ``value`` before each row of a group."""
    within = Window.partitionBy(group, part).orderBy(*order)
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, part).agg(F.sum(value).alias("sum")).select(
        group, part, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("base"))
    ahead = F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.withColumn("row", F.row_number().over(within)).withColumn("at", ahead).join(parts, [group, part])
            .withColumn("at", F.col("at") + F.col("base")).drop("base"))


def mirrored(number: Column) -> Column:
    """The lowest bits of a number in reverse: element ``number`` of the van der Corput sequence."""
    return F.conv(F.reverse(F.lpad(F.bin(number.bitwiseAND((1 << _BITS) - 1)), _BITS, "0")), 2, 10).cast("long")


def points_below(limit: str, n: Column) -> Column:
    """How many of the first ``n`` points lie below the column ``limit``, whose mirror is ``<limit>_bits``.

    Numbers below a limit fall into one range for each of its 1 bits, and the
    points in such a range come at regular distances.
    """
    bits, count = F.col(f"{limit}_bits"), F.shiftright(limit, _BITS) * n
    for k in range(_BITS):
        first = bits.bitwiseAND((1 << k) - 1)
        count += F.shiftright(bits, k).bitwiseAND(1) * F.shiftright(n + (2 << k) - 1 - first, k + 1)
    return count


def weight_ranges(sources: DataFrame) -> DataFrame:
    """Sources with their range of points, from ``low`` to before ``high``."""
    every = F.greatest(F.max("upper").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(1e-9))
    high = F.round(F.col("upper") / every * (1 << _BITS)).cast("long")
    return (sources.select("source", "place", "source_size", "target", high.alias("high"))
            .withColumn("low", F.lag("high", 1, 0).over(Window.orderBy("place")))
            .withColumns({f"{side}_bits": mirrored(F.col(side)) for side in ("low", "high")}))


def source_places(ranges: DataFrame, places: int) -> DataFrame:
    """``position`` of a schedule and the ``block`` of the source (by ``place``) that goes there."""
    cells = F.sequence(F.shiftright("low", _BITS - _CELL_BITS), F.shiftright(F.col("high") - 1, _BITS - _CELL_BITS))
    owners = ranges.where("low < high").select("place", "low", "high", "low_bits", "high_bits", F.explode(cells).alias("cell"))
    points = ranges.sparkSession.range(places).select(F.col("id").alias("position"), mirrored(F.col("id")).alias("point"))
    dealt = (points.withColumn("cell", F.shiftright("point", _BITS - _CELL_BITS)).join(owners, "cell")
             .where("low <= point and point < high"))
    rank = points_below("high", F.col("position")) - points_below("low", F.col("position"))
    return dealt.select("place", "position", rank.alias("block"))


def mixed_schedule(df: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix of all documents, in the words of each document that a place of the schedule takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``row_id`` (one for each input row), ``position``, ``pass`` (0
    to 2), ``start`` and ``words`` (a range of the document's words). A document
    that the mix does not take has one row without a position and 0 words, as
    have null and empty texts. A source's words are those of its places, which
    differ from its target by a few blocks, and end after MAX_REPEATS passes.
    Blocks are shorter than ``block_words`` in a corpus of less than MIN_PLACES
    of them. Repeated rows count as documents of their own.
    """
    sizes = cut_lineage(df.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                        "sizes")
    targets = cut_lineage(source_targets(sizes), "targets")
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    block_words = max(1, min(block_words, total // MIN_PLACES))
    places = -(-total // block_words)
    dealt = points_below("high", F.lit(places)) - points_below("low", F.lit(places))
    ranges = cut_lineage(weight_ranges(targets), "weight-ranges")
    sources = cut_lineage(ranges.withColumn("taken", F.least(dealt * block_words, MAX_REPEATS * F.col("source_size"))), "sources")
    shuffled = F.xxhash64("doc_id", "size")
    documents = (sizes.withColumnRenamed("source", "name").join(sources, F.col("name").eqNullSafe(F.col("source"))).drop("name")
                 .withColumn("shuffled", shuffled).withColumn("part", F.shiftright("shuffled", 48)))
    placed = running(documents, "place", "part", ["shuffled", "doc_id", "size"], F.col("size"))
    passes = F.when((F.col("size") > 0) & (F.col("at") < F.col("taken")),
                    F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1 - F.col("at")) / F.greatest("source_size", F.lit(1)))))
    row_id = F.concat_ws("-", "place", "part", "row")
    repeated = placed.select("doc_id", "source", "size", "source_size", "target", "place", row_id.alias("row_id"), "at", "taken",
                             F.explode_outer(passes).alias("pass"))
    begin = F.col("at") + F.col("pass") * F.col("source_size")
    repeated = repeated.withColumn("begin", begin).withColumn("end", F.least(begin + F.col("size"), "taken"))
    blocks = repeated.withColumn("block", F.explode_outer(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))))
    first = F.greatest("begin", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words)
    found = blocks.join(source_places(sources, places), ["place", "block"], "left")
    return found.select(
        "doc_id", "source", "size", "source_size", "target", "row_id",
        "position", F.col("pass").cast("int").alias("pass"),
        (first - F.col("begin")).alias("start"), F.coalesce(last - first, F.lit(0)).alias("words"))
