"""Skew-safe running aggregates per key ("prefix scans") on DataFrames.

A running count, a previous value or a running "last seen" value per stock
is naturally a window ``partitionBy(stock).orderBy(time)``. That window puts
every tick of a stock into one task, and one stock can hold a large share of
all ticks. This module computes the same values in bounded pieces:

1. Rows are cut into chunks by a coarse function of the first order column
   (by default one minute of ``epoch_s``). Each (key, chunk) is scanned by
   an ordinary window - a chunk is small however hot the key is.
2. Each chunk is summarised to one row (its total, first and last value).
3. The chunk summaries are scanned the same way, one level up (by default
   chunks of one day of minutes, then the whole key over days), giving each
   chunk what all earlier chunks of its key carry in.
4. The carried values are joined back by (key, chunk) and combined with the
   in-chunk values.

Only three kinds of exclusive aggregates are needed, and all are
associative, so the levels compose exactly:

* ``sum``   - sum of a column over all earlier rows of the key (0 if none);
* ``last``  - the last non-null value over earlier rows (the previous value
  when the column is never null);
* ``first`` - the first non-null value over earlier rows;
* ``max``   - the largest value over earlier rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUM, LAST, FIRST, MAX = "sum", "last", "first", "max"

Level = Callable[[Column], Column]

# Chunk the first order column (epoch seconds) by minute, then minutes by day.
MINUTE_THEN_DAY: tuple[Level, ...] = (
    lambda epoch_s: F.floor(epoch_s / 60),
    lambda minute: F.floor(minute / 1440),
)


def _window_agg(kind: str, value: Column, window) -> Column:
    if kind == SUM:
        return F.coalesce(F.sum(value).over(window), F.lit(0))
    if kind == LAST:
        return F.last(value, ignorenulls=True).over(window)
    if kind == FIRST:
        return F.first(value, ignorenulls=True).over(window)
    if kind == MAX:
        return F.max(value).over(window)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _chunk_total(kind: str, value: Column, window) -> Column:
    """The aggregate over a whole chunk (a window frame spanning the chunk)."""
    if kind == SUM:
        return F.coalesce(F.sum(value).over(window), F.lit(0))
    if kind == MAX:
        return F.max(value).over(window)
    if kind == LAST:
        return F.last(value, ignorenulls=True).over(window)
    return F.first(value, ignorenulls=True).over(window)


def _combine(kind: str, carried: Column, local: Column) -> Column:
    if kind == SUM:
        return carried + local
    if kind == LAST:
        return F.coalesce(local, carried)
    if kind == MAX:
        return F.greatest(carried, local)
    return F.coalesce(carried, local)


def exclusive_scan(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                   aggs: dict[str, tuple[str, Column]],
                   levels: Sequence[Level] = MINUTE_THEN_DAY) -> DataFrame:
    """Add one column per entry of ``aggs``: ``name -> (kind, value)``.

    Each new column holds the ``kind`` aggregate of ``value`` over all rows
    of the same ``keys`` that come strictly before the row in ``order``.
    ``order`` must be a total order within a key, and every level must be a
    non-decreasing function of the first order column. Key columns may hold
    nulls; null equals null.
    """
    key = "__scan_key"
    key_value = F.struct(*[F.col(c) for c in keys]) if keys else F.lit(0)
    keyed = rows.withColumn(key, key_value)
    return _scan(keyed, key, list(order), aggs, list(levels), 0).drop(key)


def _scan(rows: DataFrame, key: str, order: list[str], aggs: dict[str, tuple[str, Column]],
          levels: list[Level], depth: int) -> DataFrame:
    if not levels:
        window = (Window.partitionBy(key).orderBy(*order)
                  .rowsBetween(Window.unboundedPreceding, -1))
        return rows.withColumns({name: _window_agg(kind, value, window)
                                 for name, (kind, value) in aggs.items()})

    tag = f"__scan{depth}"
    chunk = f"{tag}_chunk"
    values = {name: f"{tag}_v_{name}" for name in aggs}
    rows = rows.withColumns({chunk: levels[0](F.col(order[0])),
                             **{values[n]: value for n, (_, value) in aggs.items()}})

    # In-chunk running values and whole-chunk totals, in one window pass
    # per (key, chunk). The last row of each chunk carries the totals and
    # becomes the chunk's summary row, scanned one level up; no aggregation
    # and no extra shuffle is needed for it.
    ordered = Window.partitionBy(key, chunk).orderBy(*order)
    in_chunk = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = rows.withColumns({
        **{f"{tag}_l_{n}": _window_agg(kind, F.col(values[n]), in_chunk)
           for n, (kind, _) in aggs.items()},
        **{f"{tag}_s_{n}": _chunk_total(kind, F.col(values[n]), whole)
           for n, (kind, _) in aggs.items()},
        f"{tag}_last": F.lead(F.lit(1)).over(ordered).isNull(),
    })
    summaries = local.where(F.col(f"{tag}_last")).select(
        key, chunk, *[f"{tag}_s_{n}" for n in aggs])
    carried = _scan(summaries, key, [chunk],
                    {f"{tag}_c_{n}": (kind, F.col(f"{tag}_s_{n}")) for n, (kind, _) in aggs.items()},
                    levels[1:], depth + 1)
    carried = carried.select(key, chunk, *[f"{tag}_c_{n}" for n in aggs])

    # The big side is already hash-partitioned by (key, chunk) for its
    # window, so only the per-chunk side moves for this join.
    joined = local.join(carried, [key, chunk], "inner")
    out = joined.withColumns({
        n: _combine(kind, F.col(f"{tag}_c_{n}"), F.col(f"{tag}_l_{n}"))
        for n, (kind, _) in aggs.items()})
    return out.drop(*[c for c in out.columns if c.startswith(tag)])
