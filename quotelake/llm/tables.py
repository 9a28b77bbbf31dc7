"""Helpers shared by the corpus operations: Arrow stages and bounded key filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import run_dir, ship_package

FILTER_BITS = 1 << 27


def arrow_stage(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor, for columns of any name."""
    ship_package(df.sparkSession)
    names = df.columns
    if not any(set(name) & set("`.") for name in names):
        return df.mapInArrow(function, schema)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(batch.rename_columns(names) for batch in batches)

    return df.toDF(*(f"column{k}" for k in range(len(names)))).mapInArrow(named, schema)


def row_schema(df: DataFrame, columns: list[str], added: dict[str, str]) -> str:
    """The schema of rows that hold ``columns`` of ``df`` and then the ``added`` ones; names may hold any character."""
    types = {c: df.schema[c].dataType.simpleString() for c in columns} | added
    return ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in types.items())


def key_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit set of all 64-bit keys in ``column``, at most ``bits`` / 8 bytes long.

    It may also hold other keys, never lacks one, and has the same largest size
    however many keys there are, so that it can be sent to every task. What it
    lets through needs an exact join afterwards. A full filter lets all through.
    """
    place = F.col(column).bitwiseAND(bits - 1)
    words = (keys.where(F.col(column).isNotNull())
             .groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("set"))).toArrow()
    found = np.zeros(bits // 64, np.uint64)
    if words.num_rows:
        found[words["word"].to_numpy()] = words["set"].to_numpy().view(np.uint64)
    return found


def may_hold(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` the filter lets through."""
    place = keys.astype(np.uint64, copy=False) & np.uint64(len(found) * 64 - 1)
    return (found[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def distributed(df: DataFrame, value: np.ndarray):
    """A broadcast variable for a value of bounded size."""
    return df.sparkSession.sparkContext.broadcast(value)


def text_digest(text: str) -> Column:
    """Lowercase SHA-256 of a string column in UTF-8."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``cut_lineage`` for bulky rows: the table in the shared work folder is packed with zstd."""
    path = run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
