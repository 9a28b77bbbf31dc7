"""Stocks whose prices move alike.

Every stock is compared with every other, which no join key can spare. Stocks
are therefore dealt to blocks of bounded size, and each task correlates two
blocks at once by matrix products and passes on only the best peers of each stock.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import cut_lineage, ship_package

BLOCK_CODES = 256


def correlations(series: pd.DataFrame, min_common: int) -> pd.DataFrame:
    """Pearson correlation of all pairs of codes from different blocks, or of all pairs if there is one block.

    ``series`` has ``code``, ``block`` and the arrays ``crawls`` and ``changes``.
    Each pair is given once, if it has ``min_common`` crawls in common and both
    codes vary over these.
    """
    crawls = np.unique(np.concatenate(series.crawls.to_list()))
    change, known = np.zeros((2, len(series), len(crawls)))
    for row, (at, values) in enumerate(zip(series.crawls, series.changes)):
        at = np.searchsorted(crawls, at)
        known[row, at] = 1
        if np.min(values) < np.max(values):  # a stock that never varies stays at 0
            change[row, at] = values - np.mean(values)
    block = series.block.to_numpy()
    left, right = (np.flatnonzero(block == b) for b in (block.min(), block.max()))
    x, y, in_x, in_y = change[left], change[right], known[left], known[right]
    common, sum_x, sum_y = in_x @ in_y.T, x @ in_y.T, in_x @ y.T
    square_x, square_y = common * (x**2 @ in_y.T), common * (in_x @ (y**2).T)
    spread_x, spread_y = square_x - sum_x**2, square_y - sum_y**2
    compared = common >= min_common
    if block.min() == block.max():
        compared &= np.tri(len(left), k=-1, dtype=bool)
    # Where next to nothing is left of the squares, the values decide whether they vary.
    unsure = compared & ((spread_x <= 1e-9 * square_x) | (spread_y <= 1e-9 * square_y))
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (common * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    unsure &= x.any(axis=1)[:, None] & y.any(axis=1)
    compared &= x.any(axis=1)[:, None] & y.any(axis=1)
    for i, j in np.argwhere(unsure):
        both = (in_x[i] * in_y[j]) > 0
        varied = np.ptp(x[i, both]) > 0 and np.ptp(y[j, both]) > 0
        found[i, j] = np.corrcoef(x[i, both], y[j, both])[0, 1] if varied else np.nan
    i, j = np.nonzero(compared & np.isfinite(found))
    codes = series.code.to_numpy()
    return pd.DataFrame({"code": codes[left[i]], "peer": codes[right[j]],
                         "correlation": np.round(np.clip(found[i, j], -1, 1), 6) + 0.0, "common": common[i, j].astype(np.int64)})


def stock_peers(changes: DataFrame, n: int = 10, min_common: int = 20, block_codes: int = BLOCK_CODES) -> DataFrame:
    """For each code the ``n`` others with the highest correlation of their changes from crawl to crawl.

    Ties go to the smaller code. Only crawls in which both codes have a change
    count, and a pair needs ``min_common`` of them.
    """
    crawl = F.unix_date("day").cast("long") * 1_000_000 + F.col("crawl_no")
    series = cut_lineage(changes.where(F.col("change").isNotNull() & F.col("code").isNotNull() & crawl.isNotNull()).groupBy("code").agg(
        F.sort_array(F.collect_list(F.struct(crawl.alias("crawl"), "change"))).alias("moves")), "price-moves")
    blocks = series.count() // block_codes + 1
    own, other = F.col("block"), F.col("other")
    pairs = (series.select("code", F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block"),
                           F.col("moves.crawl").alias("crawls"), F.col("moves.change").alias("changes"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def best(group: pd.DataFrame) -> pd.DataFrame:
        once = correlations(group, min_common)
        both = pd.concat([once, once.rename(columns={"code": "peer", "peer": "code"})])
        return both.sort_values(["correlation", "peer"], ascending=[False, True]).groupby("code").head(n)[once.columns]

    ship_package(changes.sparkSession)
    found = pairs.groupBy(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")).applyInPandas(
        best, "code string, peer string, correlation double, common long")
    closest = Window.partitionBy("code").orderBy(F.desc("correlation"), "peer")
    return (found.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= n)
            .select("code", "rank", "peer", "correlation", "common"))
