"""Per-stock folds over a tick stream, in arrival order.

Spark sorts a micro-batch by stock and arrival order ``(timestamp, partition,
offset)``, each stock's state first. Tasks read it in Arrow batches and fold each
stock's part of one with NumPy in a vectorised pass that starts from the state
the part before left. So a task never holds more than an Arrow batch, however
many ticks a stock has. The new state is stored with the rows, in the folder of
the micro-batch (see ``runtime``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.numbers import round_half_even_array
from quotelake.session import ship_package
from quotelake.streaming import runtime

ARRIVAL = ["timestamp", "partition", "offset"]

STREAK_SCHEMA = ("partition int, offset long, name string, code string, epoch_s long, "
                 "price double, direction int, count long, run_start_price double")
STREAK_STATE = "direction int, count long, start double, prev double, code string"

TURNOVER_SCHEMA = ("partition int, offset long, name string, code string, price double, "
                   "k long, volume_delta double, shares double, score double, epoch_s long, "
                   "timestamp timestamp")
TURNOVER_STATE = "k long, shares double, first_volume double, prev_volume double"


class State:
    """A stock's state: what the last part left (``get``), none before its first tick, and what this one leaves."""

    def __init__(self, stored: tuple | None):
        self.get = stored

    @property
    def exists(self) -> bool:
        return self.get is not None

    def update(self, value: tuple) -> None:
        self.get = value


def _ordered(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    rows = pd.concat(list(pdfs), ignore_index=True)
    return rows.sort_values(ARRIVAL, kind="stable").reset_index(drop=True)


def _last_at_or_before(mask: np.ndarray) -> np.ndarray:
    """Index of the last True at or before each position, -1 if none."""
    idx = np.where(mask, np.arange(len(mask)), -1)
    return np.maximum.accumulate(idx) if len(idx) else idx


def fold_streaks(key, pdfs: Iterator[pd.DataFrame], state: State) -> Iterator[pd.DataFrame]:
    """Rising/falling runs: direction, moves since the run began, start price."""
    rows = _ordered(pdfs)
    p = rows["price"].to_numpy(dtype="float64")
    n = len(p)
    if state.exists:
        dir0, count0, start0, prev0, code = state.get
        d = np.sign(p - np.concatenate([[prev0], p[:-1]])).astype("int64")
    else:
        dir0, count0, start0, code = 1, 0, p[0], rows["code"].iloc[0]
        d = np.sign(p - np.concatenate([[p[0]], p[:-1]])).astype("int64")
    moved = d != 0
    last_move = _last_at_or_before(moved)
    before = np.concatenate([[-1], last_move[:-1]])
    dir_before = np.where(before >= 0, d[np.maximum(before, 0)], dir0)
    flip = moved & (d != dir_before)
    direction = np.where(moved, d, dir_before)
    moves = np.cumsum(moved)
    last_flip = _last_at_or_before(flip)
    base = moves[np.maximum(last_flip, 0)]
    count = np.where(last_flip >= 0, moves - base, count0 + moves)
    start = np.where(last_flip >= 0, p[np.maximum(last_flip, 0)], start0)
    state.update((int(direction[-1]), int(count[-1]), float(start[-1]), float(p[-1]), code))
    yield pd.DataFrame({
        "partition": rows["partition"], "offset": rows["offset"], "name": key[0],
        "code": code, "epoch_s": rows["epoch_s"], "price": p,
        "direction": direction.astype("int32"), "count": count.astype("int64"),
        "run_start_price": start,
    })[["partition", "offset", "name", "code", "epoch_s", "price", "direction", "count",
        "run_start_price"]].iloc[:n]


def fold_turnover(key, pdfs: Iterator[pd.DataFrame], state: State) -> Iterator[pd.DataFrame]:
    """The original turnover fold: tick 1 passes through, tick 2 is -1, tick 3
    differences against tick 1, later ticks against the previous tick."""
    rows = _ordered(pdfs)
    v = rows["volume"].to_numpy(dtype="float64")
    if state.exists:
        k0, shares, first_volume, prev0 = state.get
    else:
        k0 = 0
        with np.errstate(divide="ignore", invalid="ignore"):
            shares = float(np.trunc(v[0] / rows["turnover_rate"].iloc[0]) * 100)
        first_volume, prev0 = v[0], np.nan
    k = k0 + np.arange(1, len(v) + 1)
    prev = np.concatenate([[prev0], v[:-1]])
    delta = np.where(k == 1, v, np.where(k == 2, -1.0,
                                         np.where(k == 3, v - first_volume, v - prev)))
    with np.errstate(divide="ignore", invalid="ignore"):
        raw = delta / shares * 100.0 if shares != 0 else np.full(len(v), np.nan)
    score = np.where(k == 1, rows["turnover_rate"].to_numpy(dtype="float64"),
                     np.where(k == 2, -1.0, round_half_even_array(raw, 2)))
    share_col = np.where(k == 1, rows["amount"].to_numpy(dtype="float64"), shares)
    state.update((int(k[-1]), float(shares), float(first_volume), float(v[-1])))
    out = pd.DataFrame({
        "partition": rows["partition"], "offset": rows["offset"], "name": key[0],
        "code": rows["code"], "price": rows["price"], "k": k.astype("int64"),
        "volume_delta": delta, "shares": share_col, "score": score,
        "epoch_s": rows["epoch_s"], "timestamp": rows["timestamp"],
    })
    out["score"] = out["score"].where(~np.isnan(out["score"]), None)
    yield out


class KeyedFold:
    """A fold whose state goes on from micro-batch to micro-batch, per stock (``keys``).

    With ``all_rows`` the rows of every batch stay, else only those of the last few.
    """

    def __init__(self, spark: SparkSession, folder: str, fold, schema: str, state: str, keys: tuple[str, ...] = ("name",),
                 all_rows: bool = False):
        self.spark, self.folder, self.fold, self.keys, self.all_rows = spark, folder, fold, list(keys), all_rows
        self.columns = [part.split()[0] for part in schema.split(", ")]
        carried = [f"next_{part}" for part in state.split(", ")]
        self.carried = [part.split()[0] for part in carried]
        self.schema = ", ".join([schema, *carried])
        self.versions = runtime.StateVersions(spark)
        ship_package(spark)

    def __call__(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        """Fold the ticks of one micro-batch and return its rows."""
        fold, keys, columns, carried = self.fold, self.keys, self.columns, self.carried

        def states_of(found: list[tuple[tuple, State]]) -> pd.DataFrame:
            rows = [dict(zip([*keys, *carried], [*key, *state.get])) for key, state in found]
            return pd.DataFrame(rows, columns=[*columns, *carried], dtype=object).replace({np.nan: None})

        def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            at, state = None, State(None)
            for batch in batches:
                done, folded = [], []
                for key, rows in batch.groupby(keys, sort=False, dropna=False):
                    if key != at:
                        done += [(at, state)] if at else []
                        at, state = key, State(None)
                    if rows["is_state"].iloc[0]:
                        state, rows = State(tuple(rows[carried].iloc[0])), rows.iloc[1:]
                    if len(rows):
                        folded += fold(key[-1:], iter([rows]), state)
                if folded:
                    yield pd.concat(folded, ignore_index=True)[columns].assign(**dict.fromkeys(carried))
                if done:
                    yield states_of(done)
            if at:
                yield states_of([(at, state)])

        previous = runtime.latest_before(self.spark, self.folder, batch_id)
        states = runtime.read_version(self.spark, self.folder, previous, self.schema).where("offset is null").select(*keys, *carried)
        # Whole numbers are never null here, as pandas would turn them into floats.
        whole = [name for name, kind in (part.split(" ", 1) for part in self.schema.split(", ")) if kind in ("int", "long")]
        rows = (ticks.withColumn("is_state", F.lit(False)).unionByName(states.withColumn("is_state", F.lit(True)), allowMissingColumns=True)
                .fillna(0, [c for c in whole if c in ticks.columns or c in carried]))
        folded = (rows.repartition(*keys).sortWithinPartitions(*keys, F.desc("is_state"), *ARRIVAL)
                  .mapInPandas(step, self.schema))
        if self.all_rows:
            runtime.write_version(folded, self.folder, batch_id)
        else:
            self.versions.write(folded, self.folder, batch_id)
        return self._rows(runtime.read_version(self.spark, self.folder, batch_id, self.schema))

    def _rows(self, folded: DataFrame) -> DataFrame:
        return folded.where(F.col("offset").isNotNull()).select(self.columns)

    def rows(self) -> DataFrame:
        """The rows of all micro-batches (``all_rows``)."""
        return self._rows(runtime.read_all_versions(self.spark, self.folder, self.schema))


def streak_fold(spark: SparkSession, folder: str, **options) -> KeyedFold:
    """Runs per stock over valid ticks."""
    return KeyedFold(spark, folder, fold_streaks, STREAK_SCHEMA, STREAK_STATE, **options)


def turnover_fold(spark: SparkSession, folder: str, **options) -> KeyedFold:
    """Turnover increments per stock over turnover inputs."""
    return KeyedFold(spark, folder, fold_turnover, TURNOVER_SCHEMA, TURNOVER_STATE, **options)
