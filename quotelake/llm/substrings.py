"""Removal of long word sequences that repeat across documents.

Every word position starts a suffix of its document. Suffixes that share their
first ``width`` words meet in one node of a suffix tree, at depth ``width``; the
node's smallest document keeps the passage and the others lose it. The tree is
split by prefixes of two lengths. Short prefixes at sparse anchor positions,
which equal windows have in common, show which parts of the corpus can repeat
at all. Only suffixes there are extended to ``width`` words. A node is known by
the hash of its path, so that a suffix takes 24 bytes instead of its words, and
the nodes below one prefix can be spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tables import arrow_stage, distributed, key_filter, may_hold
from quotelake.llm.words import Words, covered, per_text, slices, spans_hash, split_words
from quotelake.session import cut_lineage

WIDTH = 50
ANCHOR_WORDS = 8


def anchored_windows(words: Words, width: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, and for each the place and hash of its anchor.

    The anchor is the first of the window's ``size``-word prefixes with the
    smallest hash; equal windows have equal anchors wherever they stand.
    """
    starts, windows = words.grams(size), words.grams(width)
    best = np.full(len(words.hash), 2**64 - 1, np.uint64)
    best[starts] = spans_hash(words.hash, starts, starts + size)
    at, span, reach = np.arange(len(best)), 1, width - size + 1
    while span < reach and len(windows):  # doubles the stretch in which the smallest is known
        step = min(span, reach - span)
        later = best[step:] < best[:-step]
        best, at = np.where(later, best[step:], best[:-step]), np.where(later, at[step:], at[:-step])
        span += step
    return windows, at[windows], best[windows]


def shared(keys: DataFrame) -> DataFrame:
    """Keys of at least two documents, each with its smallest document as ``owner``."""
    return (keys.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
            .where(F.col("owner") < F.col("last")).select("key", "owner"))


def repeated_windows(df: DataFrame, width: int = WIDTH, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """First words of all windows whose sequence also starts in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``text_id`` (a hash of the text, which tells rows with
    equal ids apart) and the array ``starts`` (words from 0).
    """
    texts = (df.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
             .select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text"))

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            _, place, key = anchored_windows(words, width, anchor_words)
            place, first = np.unique(place, return_index=True)
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(words.text[place])),
                                   "key": key[first].view(np.int64)})

    prefixes = shared(arrow_stage(texts, anchor_rows, "doc_id long, key long"))
    repeats = distributed(df, key_filter(prefixes, "key"))

    def suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            starts, _, key = anchored_windows(words, width, anchor_words)
            starts = starts[may_hold(repeats.value, key)]
            text = words.text[starts]
            rows = pa.array(text)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(rows), "text_id": batch.column("text_id").take(rows),
                "start": (starts - words.first[text]).astype(np.int32),
                "key": spans_hash(words.hash, starts, starts + width).view(np.int64)})

    suffixes = arrow_stage(texts, suffix_rows, "doc_id long, text_id long, start int, key long")
    nodes = cut_lineage(shared(suffixes), "repeat-nodes")
    return (suffixes.join(nodes, "key").where(F.col("owner") < F.col("doc_id"))
            .groupBy("doc_id", "text_id").agg(F.collect_set("start").alias("starts")))


def kept_text(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data, chosen = words.data.copy(), np.flatnonzero(keep)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.start[chosen]] += 1
    edge[words.end[chosen]] -= 1
    mask = np.cumsum(edge, dtype=np.int8)[:-1] > 0
    text = words.text[chosen]
    spaces = words.end[chosen[:-1]][text[1:] == text[:-1]]
    data[spaces], mask[spaces] = 32, True
    offsets = np.concatenate([[0], np.cumsum(per_text(words.offsets, mask))]).astype(np.int64)
    array = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[mask].tobytes()))
    return array.cast(pa.string())


def remove_repeats(df: DataFrame, width: int = WIDTH) -> DataFrame:
    """Documents with ``n_words``, ``n_removed`` and ``kept_text`` instead of their text.

    A word goes if a ``width``-word window over it also starts in a document
    with a smaller ``doc_id``; windows are judged on the input. The kept words
    are joined by one space. Null and empty texts give an empty text. Rows
    without a ``doc_id`` stay whole and take no passage from others, and rows
    that share an id take none from each other. Input columns named like the
    added ones are replaced.
    """
    starts = repeated_windows(df, width)
    rest = df.drop("text_id", "starts", "n_words", "n_removed", "kept_text")
    joined = rest.withColumn("text_id", F.xxhash64("text")).join(starts, ["doc_id", "text_id"], "left").select(
        *(rest[c] for c in rest.columns), "starts")
    others = [c for c in rest.columns if c != "text"]
    schema = ", ".join([*(f"`{c.replace('`', '``')}` {rest.schema[c].dataType.simpleString()}" for c in others),
                        "n_words long, n_removed long, kept_text string"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            lists = batch.column("starts")
            text = parents(lists)
            removed = covered(words.first[text] + lists.flatten().to_numpy(), width, len(words.hash))
            yield pa.record_batch([*(batch.column(c) for c in others), pa.array(np.diff(words.first)),
                                   pa.array(per_text(words.first, removed)), kept_text(words, ~removed)],
                                  [*others, "n_words", "n_removed", "kept_text"])

    return arrow_stage(joined, cut, schema)


def parents(lists: pa.ListArray) -> np.ndarray:
    """The row of each element of a list column."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths)
