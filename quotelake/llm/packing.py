"""Best-fit packing of tokenised documents into training sequences.

The lengths of all pieces form a histogram. Patterns of up to three coarse
lengths that fill a sequence are fitted to it by non-negative least squares.
Tasks repeat the patterns in proportion to their share of the corpus, closing
each sequence with the longest pieces that still fit, and pack what is left
over by best fit.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tables import arrow_stage, distributed, row_schema, stored
from quotelake.llm.words import slices

CAPACITY = 2048
SEPARATOR_ID = 0
BINS = 128
# How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENS_PER_TASK = 1 << 26


@cache
def tokenizer(rank_file: str):
    """The byte-level BPE of a rank file; a Python worker keeps it for its later tasks.

    Special tokens are those of the ``.json`` vocabulary beside the rank file.
    """
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as vocabulary:
        special = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@cache
def vocabulary(rank_file: str):
    """The same vocabulary in a slower tokeniser that takes texts of any kind."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.splitext(rank_file)[0] + ".json")


def token_ids(text: str, rank_file: str) -> np.ndarray:
    """The ids of a text. The fast tokeniser refuses some texts, such as a million spaces."""
    try:
        return tokenizer(rank_file).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(vocabulary(rank_file).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(df: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents by a byte-level BPE rank file and cut those longer than ``capacity``.

    A document is its text's ids and a closing 0; null counts as empty. All
    pieces of a cut document but the first have ``capacity`` ids. Returns
    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit numbers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(token_ids(text or "", rank_file), SEPARATOR_ID).astype("<u4")
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                                  ["doc_id", "piece", "start", "length", "ids"])

    return arrow_stage(df.select(F.col("doc_id").cast("long"), "text"), cut,
                       "doc_id long, piece int, start long, length long, ids binary")


def full_patterns(bins: int = BINS) -> np.ndarray:
    """All multisets of one to three lengths, in bins, that sum to a full sequence; 0 stands for none."""
    return np.array([(a, b, bins - a - b) for a in range(1, bins + 1) for b in range(0, bins - a + 1)
                     if a >= b >= bins - a - b])


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the smallest ``|a x - b|``, by active sets."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        slope = a.T @ (b - a @ x)
        slope[free] = 0
        if slope.max(initial=0) <= 1e-9 * max(1, np.abs(b).max()):
            break
        free[slope.argmax()] = True
        while free.any():
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if best[free].min() > 0:
                x = best
                break
            low = free & (best <= 0)
            x += np.min(x[low] / (x[low] - best[low])) * (best - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def fit_patterns(histogram: np.ndarray, bins: int = BINS) -> list[tuple[tuple[int, ...], float]]:
    """Patterns and how often each is needed, for ``histogram[length]`` pieces of each length."""
    capacity = len(histogram) - 1
    lengths = np.bincount(-(-np.arange(capacity + 1) * bins // capacity), weights=histogram, minlength=bins + 1)[1:]
    patterns = full_patterns(bins)
    matrix = np.zeros((bins + 1, len(patterns)))
    for part in patterns.T:
        np.add.at(matrix, (part, np.arange(len(patterns))), 1)
    repeats = nonnegative_least_squares(matrix[1:], lengths)
    return [(tuple(int(v) for v in patterns[p] if v), repeats[p]) for p in np.flatnonzero(repeats)]


def pack_lengths(lengths: np.ndarray, capacity: int, patterns: list[tuple[tuple[int, ...], float]], share: float,
                 bins: int = BINS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and offset of each piece."""
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    for row in np.argsort(-lengths, kind="stable")[::-1]:
        stacks[lengths[row]].append(int(row))
    there = sum(1 << n for n, rows in enumerate(stacks) if rows)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0

    def longest(most: int) -> int:
        return (there & ((2 << most) - 1)).bit_length() - 1

    def place(length: int, used: int) -> int:
        nonlocal there
        row = stacks[length].pop()
        if not stacks[length]:
            there ^= 1 << length
        sequence[row], offset[row] = opened, used
        return used + length

    def close(used: int) -> None:
        nonlocal opened
        while there and (length := longest(capacity - used)) > 0:
            used = place(length, used)
        opened += 1

    for pattern, repeats in patterns:
        for _ in range(round(repeats * share)):
            used = 0
            for part in pattern[:-1] or pattern:
                length = longest(part * capacity // bins)
                if length <= (part - 1) * capacity // bins:
                    break
                used = place(length, used)
            if not used:
                break
            close(used)
    while there:
        close(0)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, tokens_per_task: int = TOKENS_PER_TASK,
                key: Sequence[str] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps. Each task packs about
    ``tokens_per_task`` tokens, dealt by ``key``, and holds their rows in memory:
    leave out bulky columns. An empty table gives an empty result.
    """
    counts = pieces.groupBy("length").count().toPandas()
    histogram = np.zeros(capacity + 1)
    histogram[counts["length"].to_numpy(np.int64)] = counts["count"]
    total = float(histogram @ np.arange(capacity + 1))
    plan = distributed(pieces, fit_patterns(histogram) if total else [])
    rest = pieces.drop("sequence_id", "offset")
    keys = [c for c in ("length", *key) if c in rest.columns]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, None) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        lengths = table["length"].to_numpy()
        sequence, offset = pack_lengths(lengths, capacity, plan.value, lengths.sum() / total)
        sequence += TaskContext.get().partitionId() << 32
        yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches(10_000)

    schema = row_schema(rest, rest.columns, {"sequence_id": "long", "offset": "long"})
    dealt = rest.repartition(max(1, round(total / tokens_per_task)), *keys[1:] or keys).sortWithinPartitions(*keys)
    return arrow_stage(dealt, pack, schema)


def packed_documents(df: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of all documents with their ids' CRC-32 and their place in a sequence."""
    pieces = stored(token_pieces(df, rank_file, capacity), "token-pieces")
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_tokens(df: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of all documents, ids included, with their place in a sequence.

    Only lengths are packed. The ids meet their places in a join by row, since
    a document may stand in several rows.
    """
    pieces = stored(token_pieces(df, rank_file, capacity).withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    places = pack_pieces(pieces.select("row", "length"), capacity, key=["row"]).drop("length")
    return pieces.join(places.hint("shuffle_hash"), "row").drop("row")
