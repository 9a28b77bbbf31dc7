"""Turnover growth per stock and the leaderboards built on it.

Tradable shares are estimated once per stock from its first turnover tick as
``int(volume / turnover_rate) * 100``. Each later tick's score is the volume
traded since the stock's previous tick as a percentage of those shares.

``turnover_increments`` reproduces the original keyed fold exactly, slips
included: tick 1 passes through with its cumulative turnover rate as score,
tick 2 is a -1 placeholder, tick 3 differences against tick 1, and the state
never resets, so a new day's smaller cumulative volume scores negative.
``turnover_increments_corrected`` keys by stock and day and uses plain
previous-tick differences.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numbers import round_half_even
from quotelake.operators.scan import FIRST, LAST, SUM, exclusive_scan
from quotelake.session import cut_lineage, ship_package
from quotelake.sources.feeds import TICK_ORDER

BOARD_COLUMNS = ["name", "code", "price", "volume_delta", "shares", "score",
                 "epoch_s", "partition", "offset"]


def turnover_inputs(valid: DataFrame) -> DataFrame:
    """Valid ticks with a volume and a non-zero turnover rate; a non-numeric
    amount counts as 0."""
    return (valid.where(F.col("volume").isNotNull() & F.col("turnover_rate").isNotNull()
                        & (F.col("turnover_rate") != 0))
            .select("partition", "offset", "timestamp", "name", "code", "price", "volume",
                    F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
                    "turnover_rate", "epoch_s", "day"))


def share_count(volume: str = "volume", turnover_rate: str = "turnover_rate"):
    """``int(volume / turnover_rate) * 100``: truncated toward zero; null on overflow."""
    whole = (F.col(volume) / F.col(turnover_rate)).try_cast("bigint")
    return F.try_multiply(whole, F.lit(100))


def share_estimate(inputs: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Per stock: shares estimated from its first turnover tick, with that tick."""
    first = F.min(F.struct(*[F.col(c) for c in order], "code", "volume", "turnover_rate"))
    return (inputs.groupBy("name").agg(first.alias("t"))
            .select("name", "t.code", "t.epoch_s", "t.partition", "t.offset",
                    share_count("t.volume", "t.turnover_rate").alias("shares")))


def _raw_score(volume_delta, shares):
    """volume_delta / shares * 100, null when shares is 0 (rounded later)."""
    return F.try_divide(volume_delta, shares) * F.lit(100.0)


def turnover_increments(inputs: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """The original keyed fold per stock, one row per turnover input."""
    scanned = exclusive_scan(cut_lineage(inputs, "turnover-inputs"), ["name"], order, {
        "__before": (SUM, F.lit(1)),
        "__prev_volume": (LAST, F.col("volume")),
        "__first": (FIRST, F.struct(F.col("volume").alias("volume"),
                                    share_count().alias("shares"))),
    })
    k = F.col("__before") + 1
    shares = F.coalesce(F.col("__first.shares"), share_count()).cast("double")
    delta = (F.when(k == 1, F.col("volume"))
             .when(k == 2, F.lit(-1.0))
             .when(k == 3, F.col("volume") - F.col("__first.volume"))
             .otherwise(F.col("volume") - F.col("__prev_volume")))
    staged = scanned.select(
        "partition", "offset", "name", "code", "price", "amount", "turnover_rate", "epoch_s",
        k.cast("bigint").alias("k"), delta.alias("volume_delta"), shares.alias("__shares"))
    staged = staged.withColumn("__raw", _raw_score(F.col("volume_delta"), F.col("__shares")))
    k = F.col("k")
    return staged.select(
        "partition", "offset", "name", "code", "price", "k", "volume_delta",
        F.when(k == 1, F.col("amount")).otherwise(F.col("__shares")).alias("shares"),
        F.when(k == 1, F.col("turnover_rate"))
         .when(k == 2, F.lit(-1.0))
         .otherwise(round_half_even(F.col("__raw"), 2)).alias("score"),
        "epoch_s")


def turnover_increments_corrected(inputs: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Per stock and day: previous-tick differences, no baseline row."""
    scanned = exclusive_scan(cut_lineage(inputs, "turnover-inputs"), ["name", "day"], order, {
        "__before": (SUM, F.lit(1)),
        "__prev_volume": (LAST, F.col("volume")),
        "__first": (FIRST, F.struct(share_count().alias("shares"))),
    })
    k = F.col("__before") + 1
    shares = F.col("__first.shares").cast("double")
    delta = F.col("volume") - F.col("__prev_volume")
    staged = (scanned.where(k >= 2)
              .select("partition", "offset", "name", "code", "day", "price",
                      k.cast("bigint").alias("k"), delta.alias("volume_delta"),
                      shares.alias("shares"), "epoch_s"))
    staged = staged.withColumn("__raw", _raw_score(F.col("volume_delta"), F.col("shares")))
    return staged.select("partition", "offset", "name", "code", "day", "price", "k",
                         "volume_delta", "shares",
                         round_half_even(F.col("__raw"), 2).alias("score"), "epoch_s")


def turnover_signals(increments: DataFrame) -> DataFrame:
    """Increments whose score is present and neither the -1 placeholder nor 0."""
    return increments.where(F.col("score").isNotNull() & ~F.col("score").isin(-1.0, 0.0))


def _board_order():
    return [F.col("score").desc(), *[F.col(c).asc() for c in TICK_ORDER]]


def top_signals(signals: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best signals: score descending, earlier ticks first on ties.

    Planned as a take-ordered: each task keeps its own best ``n`` and only
    those meet, so nothing but ``n`` rows per task crosses the network.
    """
    best = signals.orderBy(*_board_order()).limit(n)
    rank = Window.orderBy(*_board_order())
    return best.select(F.row_number().over(rank).cast("int").alias("rank"), *BOARD_COLUMNS)


def top_distinct_stocks(signals: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best stocks, each through its best signal."""
    best_key = F.struct((-F.col("score")).alias("neg_score"),
                        *[F.col(c).alias(f"order_{c}") for c in TICK_ORDER],
                        *[F.col(c) for c in BOARD_COLUMNS])
    per_stock = (signals.groupBy("name").agg(F.min(best_key).alias("b"))
                 .select(*[F.col(f"b.{c}").alias(c) for c in BOARD_COLUMNS]))
    return top_signals(per_stock, n)


def top_signals_per_day(signals: DataFrame, n: int = 5) -> DataFrame:
    """For each day, the ``n`` best signals (a per-day group limit)."""
    rank = Window.partitionBy("day").orderBy(*_board_order())
    return (signals.withColumn("rank", F.row_number().over(rank).cast("int"))
            .where(F.col("rank") <= n)
            .select("day", "rank", *BOARD_COLUMNS))


RUNNING_COLUMNS = ["name", "code", "price", "score", "epoch_s", "partition", "offset"]
_BOARD_SCHEMA = ("as_of_epoch_s long, rank int, name string, code string, price double, "
                 "score double, epoch_s long, partition int, offset long")


def _block_boards(n: int):
    """Boards within one block of seconds: after each second, the best ``n``
    of the block's candidates up to that second. Each step merges at most
    ``n`` board rows with at most ``n`` new candidates."""
    out_cols = ["as_of_epoch_s", "rank", *RUNNING_COLUMNS]

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["epoch_s", "score", "partition", "offset"],
                              ascending=[True, False, True, True], kind="stable")
        rows = list(pdf[RUNNING_COLUMNS].itertuples(index=False, name=None))
        # Columns: name, code, price, score, epoch_s, partition, offset.
        board: list[tuple] = []
        out: list[tuple] = []
        i = 0
        while i < len(rows):
            second = rows[i][4]
            j = i
            while j < len(rows) and rows[j][4] == second:
                j += 1
            board = sorted(board + rows[i:j], key=lambda r: (-r[3], r[4], r[5], r[6]))[:n]
            out.extend((second, rank, *r) for rank, r in enumerate(board, 1))
            i = j
        return pd.DataFrame(out, columns=out_cols)

    return fold


_INHERITED_SCHEMA = ("block long, name string, code string, price double, score double, "
                     "epoch_s long, partition int, offset long")


def _inherited_boards(n: int):
    """For each block, the best ``n`` rows of all earlier blocks' finals."""
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.sort_values("block", kind="stable")
        board: list[tuple] = []
        out: list[tuple] = []
        blocks = sorted(rows["block"].unique())
        by_block = {b: list(g[RUNNING_COLUMNS].itertuples(index=False, name=None))
                    for b, g in rows.groupby("block")}
        for b in blocks:
            out.extend((int(b), *r) for r in board)
            board = sorted(board + by_block[b], key=lambda r: (-r[3], r[4], r[5], r[6]))[:n]
        return pd.DataFrame(out, columns=["block", *RUNNING_COLUMNS])

    return fold


def running_top_n(signals: DataFrame, n: int = 5, block_seconds: int = 86400) -> DataFrame:
    """The leaderboard after every second: best ``n`` of all signals so far.

    A signal can only be on a board if it is among the best ``n`` of its own
    second, so each second is first cut to ``n`` candidates (a per-second
    group limit). Seconds are grouped into blocks (a day by default); each
    block folds its own candidates second by second (bounded by ``n`` times
    the seconds in a block), and the board a block inherits - the best ``n``
    of all earlier blocks - is merged in afterwards.
    """
    ship_package(signals.sparkSession)
    per_second = Window.partitionBy("epoch_s").orderBy(*_board_order())
    cands = cut_lineage(signals.select(*RUNNING_COLUMNS)
                        .withColumn("__r", F.row_number().over(per_second))
                        .where(F.col("__r") <= n).drop("__r")
                        .withColumn("block", F.floor(F.col("epoch_s") / block_seconds)))

    local = (cands.groupBy("block")
             .applyInPandas(_block_boards(n), _BOARD_SCHEMA)
             .withColumn("block", F.floor(F.col("as_of_epoch_s") / block_seconds)))

    per_block = Window.partitionBy("block").orderBy(*_board_order())
    finals = (cands.withColumn("__r", F.row_number().over(per_block))
              .where(F.col("__r") <= n).drop("__r"))
    # The board each block inherits - the best n of all earlier blocks - is
    # a linear fold over the blocks' own finals (n rows per block), so the
    # table folded is n rows per day of data, whatever the data volume.
    inherited = (finals.withColumn("__all", F.lit(0)).groupBy("__all")
                 .applyInPandas(_inherited_boards(n), _INHERITED_SCHEMA))
    seconds = local.select("block", "as_of_epoch_s").distinct()
    carried = seconds.join(inherited, "block").select("as_of_epoch_s", *RUNNING_COLUMNS)

    merged = local.select("as_of_epoch_s", *RUNNING_COLUMNS).unionByName(carried)
    board = Window.partitionBy("as_of_epoch_s").orderBy(*_board_order())
    return (merged.withColumn("rank", F.row_number().over(board).cast("int"))
            .where(F.col("rank") <= n)
            .select("as_of_epoch_s", "rank", *RUNNING_COLUMNS))
