"""Hard negatives for contrastive training, found with bounds from stored angles.

Every vector stores its angles to a few reference directions. For two vectors
these give an interval for the angle between them, and with their norms an
interval for their inner product. Vectors lie in small windows of one label,
sorted by angle. Only windows whose interval reaches the scores in question get
exact integer scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.tables import arrow_stage, distributed
from quotelake.session import cut_lineage, ship_package

SCALE = 256
POSITIVES = NEGATIVES = 5
REFERENCES = 16
REFERENCE_SAMPLE = 4096
BLOCK_ROWS, BLOCK_ANCHORS, WINDOW_ROWS = 32_768, 2048, 128
_ROUNDING = 1e-6


def padded(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """List rows as a matrix; shorter ones end in zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def same_width(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; beyond 64 bits they stay at the limits."""
    a, b = same_width(a, b)
    most = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    if most < 2**62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.T.astype(object), -2**63 + 1, 2**63 - 1).astype(np.int64)


def unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions and norms; a zero vector has no direction."""
    values = vectors.astype(float)
    norms = np.linalg.norm(values, axis=1)
    return values / np.maximum(norms, 1)[:, None], norms


def reference_directions(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Directions of the sample that lie far apart: each next one is farthest from all before."""
    directions, norms = unit(sample)
    directions = directions[norms > 0] / np.linalg.norm(directions[norms > 0], axis=1, keepdims=True)
    chosen = directions[:1]
    while 0 < len(chosen) < min(count, len(directions)):
        chosen = np.vstack([chosen, directions[(directions @ chosen.T).max(axis=1).argmin()]])
    return chosen


def with_angles(vectors: DataFrame, references: int = REFERENCES, sample: int = REFERENCE_SAMPLE) -> DataFrame:
    """Add the ``angles`` to reference directions, which come from at most ``sample`` vectors."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()["vector"]
    chosen = distributed(vectors, reference_directions(padded(rows), references))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, far = same_width(unit(padded(batch.column("vector")))[0], chosen.value)
            own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-300)
            angles = np.arccos(np.clip(own @ far.T, -1, 1))
            offsets = pa.array(np.arange(batch.num_rows + 1) * len(far), pa.int32())
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(offsets, angles.ravel())], [*batch.schema.names, "angles"])

    return arrow_stage(vectors, measure, "vec_id long, label long, vector array<long>, angles array<double>")


@dataclass
class Vectors:
    """Rows of a block as arrays."""

    ids: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    norm: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Vectors:
        angles = rows["angles"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        vector = padded(rows["vector"])
        return cls(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vector, unit(vector)[1], angles)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows in order of label and angle to the nearest reference, and where windows of one label begin."""
        nearest = self.angles.argmin(axis=1) if self.angles.size else np.zeros(len(self.ids), np.int64)
        angle = self.angles[np.arange(len(nearest)), nearest] if self.angles.size else nearest
        order = np.lexsort((angle, nearest, self.label))
        label, place = self.label[order], np.arange(len(order))
        new = np.append(True, label[1:] != label[:-1])
        return order, np.flatnonzero((place - np.maximum.accumulate(np.where(new, place, 0))) % size == 0)


def score_bounds(anchors: Vectors, rows: Vectors, order: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each anchor can have with a row of each window."""
    near, far = np.zeros((len(anchors.ids), len(starts))), np.full((len(anchors.ids), len(starts)), np.pi)
    for own, angle in zip(anchors.angles.T, rows.angles[order].T):
        least, most = np.minimum.reduceat(angle, starts), np.maximum.reduceat(angle, starts)
        near = np.maximum(near, np.maximum(own[:, None] - most, least - own[:, None]))
        far = np.minimum(far, np.minimum(own[:, None] + most, 2 * np.pi - own[:, None] - least))
    low, high = np.cos(np.minimum(far + _ROUNDING, np.pi)), np.cos(np.maximum(near - _ROUNDING, 0))
    short, long = (np.outer(anchors.norm, side.reduceat(rows.norm[order], starts)) for side in (np.minimum, np.maximum))
    slack = 1 + _ROUNDING * long
    return np.where(low > 0, low * short, low * long) - slack, np.where(high > 0, high * long, high * short) + slack


def first_rows(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each group's ``k`` highest scores, ties by smaller id; groups in ascending order."""
    order = np.lexsort((ids, -score, group))
    return order[np.arange(len(order)) - np.searchsorted(group[order], group[order]) < k]


class Best:
    """The ``k`` best rows of each slot found so far, and the ``floor`` that a better one must reach."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor, self.k = floor, k
        self.slot = self.score = self.ids = np.zeros(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = (np.concatenate(pair) for pair in ((self.slot, slot), (self.score, score), (self.ids, ids)))
        best = first_rows(slot, score, ids, self.k)
        self.slot, self.score, self.ids = slot[best], score[best], ids[best]
        full = np.flatnonzero(self.slot[self.k - 1:] == self.slot[:max(0, len(self.slot) - self.k + 1)]) + self.k - 1
        self.floor[self.slot[full]] = np.maximum(self.floor[self.slot[full]], self.score[full])


def best_positives(anchors: Vectors, rows: Vectors, k: int, window: int) -> Best:
    """Each anchor's ``k`` best other rows of its label."""
    order, starts = rows.windows(window)
    _, most = score_bounds(anchors, rows, order, starts)
    best = Best(np.full(len(anchors.ids), -2**63), k)
    own = rows.label[order[starts]] == anchors.label[:, None]
    for w in np.argsort(-np.where(own, most, -np.inf).max(axis=0), kind="stable"):
        inside = order[starts[w]:starts[w + 1] if w + 1 < len(starts) else None]
        who = np.flatnonzero(own[:, w] & (most[:, w] >= best.floor))
        score = products(anchors.vector[who], rows.vector[inside])
        a, r = np.nonzero((score >= best.floor[who][:, None]) & (anchors.ids[who][:, None] != rows.ids[inside]))
        best.add(who[a], score[a, r], rows.ids[inside][r])
    return best


def best_negatives(anchors: Vectors, positives: np.ndarray, rows: Vectors, k: int, window: int) -> Best:
    """For each anchor and positive score, the ``k`` best rows of other labels that score 80 to 100 % of it.

    A slot is an anchor's number times the number of ``positives`` and the
    positive's number. Missing positives are -1.
    """
    order, starts = rows.windows(window)
    least, most = score_bounds(anchors, rows, order, starts)
    width = positives.shape[1]
    best = Best(np.where(positives < 0, 2**63 - 1, positives - positives // 5).ravel(), k)
    for w in np.argsort(-most.max(axis=0), kind="stable"):
        inside = order[starts[w]:starts[w + 1] if w + 1 < len(starts) else None]
        reached = (most[:, w, None] >= best.floor.reshape(-1, width)) & (least[:, w, None] <= positives)
        who = np.flatnonzero(reached.any(axis=1) & (anchors.label != rows.label[inside[0]]))
        score = products(anchors.vector[who], rows.vector[inside])
        found = []
        for p in range(width):
            a, r = np.nonzero((score >= best.floor[who * width + p][:, None]) & (score <= positives[who, p][:, None]))
            found.append((who[a] * width + p, score[a, r], rows.ids[inside][r]))
        best.add(*map(np.concatenate, zip(*found)))
    return best


def in_blocks(anchors: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
              block_rows: int, block_anchors: int) -> DataFrame:
    """``compare`` every block of anchors with every block of rows. Blocks are dealt by id, so labels of any size spread."""
    ship_package(rows.sparkSession)
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    down = max(1, -(-n // block_rows), min(4 * cores, n // 256))
    across = max(1, -(-anchors.count() // block_anchors))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, copies: int):
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))).groupBy("down", "across"))

    def both(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        empty = not (anchors.num_rows and rows.num_rows)
        return pa.table({c.split()[0]: pa.array([], pa.int64()) for c in schema.split(", ")}) if empty else compare(anchors, rows)

    return dealt(anchors, "across", across, "down", down).cogroup(dealt(rows, "down", down, "across", across)).applyInArrow(both, schema)


def best_of(found: DataFrame, keys: list[str], score: str, ids: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), ids)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and whole-number ``vector`` of rows that hold all three without null, NaN or infinity."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                     F.col(vector).cast("array<double>").alias("vector")).dropna().where(finite)
    whole = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    return whole.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def hard_negatives(df: DataFrame, is_anchor: Column, vector: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   scale: int = SCALE, block_rows: int = BLOCK_ROWS, block_anchors: int = BLOCK_ANCHORS,
                   window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Rows of other labels that are nearly as close to an anchor as its positives.

    Components count as ``floor(scale * x)`` and a row's score is its inner
    product with the anchor, ties by smaller ``vec_id``. An anchor's positives are
    its best other rows of the same ``label``. For each anchor and positive, the
    best rows of other labels with 80 to 100 % of the positive's score are
    returned: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Negative scores have no such range.

    Rows take no part if id, label or vector is null or a component is null, NaN
    or infinite. Shorter vectors count as ending in zeros. Of rows that share an
    id, the one with the greatest label and vector counts.
    """
    rows = cut_lineage(with_angles(cut_lineage(usable_vectors(df, vector, scale), "labelled-vectors")), "angles")
    anchors = rows.where(is_anchor)

    def positive(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        best = best_positives(own := Vectors.of(anchors), Vectors.of(rows), positives, window_rows)
        return pa.table({"vec_id": own.ids[best.slot], "positive_id": best.ids, "positive_score": best.score})

    found = in_blocks(anchors, rows, positive, "vec_id long, positive_id long, positive_score long", block_rows, block_anchors)
    chosen = (best_of(found, ["vec_id"], "positive_score", "positive_id", positives).groupBy("vec_id")
              .agg(F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives")))
    chosen = cut_lineage(anchors.join(chosen, "vec_id").select(
        *anchors.columns, F.col("positives.positive_id").alias("positive_ids"), F.col("positives.positive_score").alias("positive_scores")), "positives")

    def negative(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, ids = Vectors.of(anchors), padded(anchors["positive_ids"])
        lengths = anchors["positive_ids"].combine_chunks().value_lengths().to_numpy()
        scores = np.where(np.arange(ids.shape[1]) < lengths[:, None], padded(anchors["positive_scores"]), -1)
        best = best_negatives(own, scores, Vectors.of(rows), negatives, window_rows)
        return pa.table({"anchor_id": own.ids[best.slot // ids.shape[1]], "positive_id": ids.ravel()[best.slot], "negative_id": best.ids,
                         "positive_score": scores.ravel()[best.slot], "negative_score": best.score})

    found = in_blocks(chosen, rows, negative, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
                      block_rows, block_anchors)
    return best_of(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
