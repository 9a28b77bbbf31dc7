"""Finding benchmark questions and answers in training documents.

All windows of consecutive benchmark words form one Aho-Corasick automaton. It
reads the words of each document once and reports every window it meets;
positions of words lead back to characters of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tables import arrow_stage, distributed, row_schema, stored
from quotelake.llm.words import Words, byte_table, character_places, covered_words, per_text, slices, split_words

WINDOW_WORDS = 10
# Benchmark text in one automaton. A window of ten words takes up to ten nodes of some 60 bytes.
PART_BYTES = 1 << 21
# Words are letters a-z (A-Z count as these), digits and all characters beyond ASCII.
SEPARATOR = byte_table([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

ADDED = {"n_words": "long", "n_hit": "long", "hit_words": "array<long>", "hit_spans": "array<struct<start: long, end: long>>",
         "items": "array<string>"}


class BenchmarkWindows:
    """The windows of benchmark items as an automaton over numbered words.

    An item with fewer than ``size`` words is one window. The automaton is built
    where it is first used, so that only words travel to the tasks.
    """

    def __init__(self, items: pa.Table, size: int):
        words = split_words(items["text"].combine_chunks(), lower=True, separator=SEPARATOR)
        ids = items["item_id"].to_pylist()
        self.known, numbers = np.unique(words.hash, return_inverse=True)
        starts, lengths = words.grams(size), np.diff(words.first)
        short = np.flatnonzero((lengths > 0) & (lengths < size))
        windows: dict[tuple[int, ...], set[str]] = {}
        for a, b, item in zip([*starts, *words.first[short]], [*(starts + size), *words.first[short + 1]], [*words.text[starts], *short]):
            windows.setdefault(tuple((numbers[a:b] + 1).tolist()), set()).update(ids[item:item + 1] if ids[item] is not None else [])
        self.windows, self.items = list(windows), list(windows.values())
        self.shortest = min(map(len, windows), default=0)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for number, window in enumerate(self.windows):
            automaton.add_word(window, number)
        automaton.make_automaton()
        return automaton

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and items of every window in a slice of texts.

        Only stretches of words that the benchmark has can hold one.
        """
        if not self.windows:
            return
        at = np.minimum(np.searchsorted(self.known, words.hash), len(self.known) - 1)
        inside = np.zeros(len(words.hash) + 2, bool)
        inside[1:-1] = self.known[at] == words.hash
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        begins[words.first] |= inside[1:][words.first]
        ends[words.first] |= inside[:-1][words.first]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
        long = end - begin >= self.shortest
        for a, b in zip(begin[long].tolist(), end[long].tolist()):
            for last, number in self.automaton.iter(tuple((at[a:b] + 1).tolist())):
                yield a + last + 1 - len(self.windows[number]), a + last + 1, self.items[number]


def find_windows(df: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """Add the windows' occurrences to what the columns of ``ADDED`` hold already."""
    sent = distributed(df, windows)
    kept = [c for c in df.columns if c not in ADDED]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=True, separator=SEPARATOR)
            found = list(sent.value.occurrences(words))
            before = batch.column("hit_words")
            own = np.repeat(words.first[:-1], before.value_lengths().to_numpy()) + before.flatten().to_numpy()
            starts = np.concatenate([own[::2], np.array([a for a, _, _ in found], np.int64)])
            ends = np.concatenate([own[1::2], np.array([b for _, b, _ in found], np.int64)])
            hit = covered_words(starts, ends, len(words.hash))
            items = batch.column("items").to_pylist()
            for text, (_, _, ids) in zip(np.searchsorted(words.first, [a for a, _, _ in found], "right") - 1, found):
                items[text] = ids.union(items[text])
            edges = np.zeros(len(hit) + 2, bool)
            edges[1:-1] = hit
            first, last = edges[1:] & ~edges[:-1], edges[:-1] & ~edges[1:]
            first[words.first] |= edges[1:][words.first]
            last[words.first] |= edges[:-1][words.first]
            first, last = np.flatnonzero(first), np.flatnonzero(last)
            text = np.searchsorted(words.first, first, "right") - 1
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            places = character_places(words.data) if len(first) else np.zeros(0, np.int64)
            begin = np.searchsorted(places, words.offsets[text])
            spans = [np.searchsorted(places, side) - begin for side in (words.start[first], words.end[last - 1])]
            ranges = np.stack([first, last], axis=1) - words.first[text][:, None]
            yield pa.record_batch([
                *(batch.column(c) for c in kept), pa.array(np.diff(words.first)), pa.array(per_text(words.first, hit)),
                pa.ListArray.from_arrays(offsets * 2, ranges.ravel()),
                pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(s, pa.int64()) for s in spans], ["start", "end"])),
                pa.array([sorted(x) for x in items], pa.list_(pa.string()))], [*kept, *ADDED])

    return arrow_stage(df, scan, row_schema(df, kept, ADDED))


def benchmark_overlaps(df: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add to documents what they share with a benchmark (``item_id``, ``text``).

    Adds ``n_words``, ``n_hit`` (words inside any window of ``window_words``
    consecutive benchmark words), ``hit_spans`` (stretches of such words, in code
    points of the text, end exclusive) and ``items`` (sorted ids, as text, of the
    items they come from). A shorter item must occur whole. Null and empty texts
    have no words, on both sides. An item without an id counts in ``n_hit`` only;
    items that share an id are listed once. A benchmark of more than
    ``part_bytes`` is split by item, and documents are read once for each part.
    Input columns of the added names are replaced.
    """
    texts = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("string"), "text").distinct()
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // part_bytes))
    found = df.drop(*ADDED).withColumn("hit_words", F.array().cast("array<long>")).withColumn("items", F.array().cast("array<string>"))
    for part in range(parts):
        own = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        found = find_windows(found if part == 0 else stored(found, "benchmark-part"), BenchmarkWindows(own, window_words))
    return found.drop("hit_words")
