"""Collocations: word sequences that occur together more often than their parts suggest.

Tasks count phrases in a shallow trie. Its branches are the first bytes of a
phrase's key, which stand for the first and second word; its leaves are
containers of phrase hashes. A leaf that grows too large bursts into one leaf for
each next byte. When the trie is full, its largest subtrees leave as sorted
runs, which Spark merges by key. A phrase is counted only if the words, and then
the word pairs, that it consists of are frequent themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.tables import arrow_stage, distributed, key_filter, may_hold
from quotelake.llm.words import Words, byte_table, mix, slices, spans_hash, split_words, text_hashes
from quotelake.session import cut_lineage

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
# Phrases do not reach across these; space and tab only separate words.
_BREAK = byte_table([*b".,;:!?", *range(0x0A, 0x0E)])
_SEPARATOR = _BREAK | byte_table([9, 32])
LEAF_KEYS, TRIE_KEYS = 1 << 16, 1 << 22
TASK_STEP = 40_503  # tells the same key of different tasks apart


class PhraseTrie:
    """Counts by key in leaves that each hold a range of keys; ``spilled`` and ``rest`` give sorted runs."""

    def __init__(self, leaf_keys: int = LEAF_KEYS, trie_keys: int = TRIE_KEYS):
        self.leaf_keys, self.trie_keys = leaf_keys, trie_keys
        self.lower = np.arange(256, dtype=np.uint64) << np.uint64(56)  # the smallest key of each leaf
        self.depth = [1] * 256
        self.leaves: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(256)]
        self.sizes = np.zeros(256, np.int64)

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        edges = np.append(np.searchsorted(keys, self.lower), len(keys))
        for leaf in np.flatnonzero(np.diff(edges)):
            self.leaves[leaf].append((keys[edges[leaf]:edges[leaf + 1]], counts[edges[leaf]:edges[leaf + 1]]))
        self.sizes += np.diff(edges)
        for leaf in np.flatnonzero(self.sizes > self.leaf_keys)[::-1]:
            if self.sizes[leaf] > 2 * len(self.leaves[leaf][0][0]):
                self.merge(leaf)
            if self.sizes[leaf] > self.leaf_keys // 2 and self.depth[leaf] == 1:
                self.merge(leaf)
                self.burst(leaf)

    def merge(self, leaf: int) -> tuple[np.ndarray, np.ndarray]:
        """Sort a leaf and add up its equal keys."""
        parts = self.leaves[leaf] or [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        keys, counts = map(np.concatenate, zip(*parts))
        if len(parts) > 1:
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys, counts = keys[first], np.add.reduceat(counts, first)
        self.leaves[leaf], self.sizes[leaf] = [(keys, counts)], len(keys)
        return keys, counts

    def burst(self, leaf: int) -> None:
        """Replace a leaf by one for each second word byte."""
        keys, counts = self.leaves[leaf][0]
        lower = self.lower[leaf] + (np.arange(256, dtype=np.uint64) << np.uint64(48))
        edges = np.append(np.searchsorted(keys, lower), len(keys))
        self.lower = np.concatenate([self.lower[:leaf], lower, self.lower[leaf + 1:]])
        self.sizes = np.concatenate([self.sizes[:leaf], np.diff(edges), self.sizes[leaf + 1:]])
        self.leaves[leaf:leaf + 1] = [[(keys[a:b], counts[a:b])] if b > a else [] for a, b in zip(edges, edges[1:])]
        self.depth[leaf:leaf + 1] = [2] * 256

    def spilled(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """If the trie is full, its largest subtrees, until it is half empty."""
        if self.sizes.sum() > self.trie_keys:
            for leaf in np.argsort(-self.sizes, kind="stable"):
                if self.sizes.sum() <= self.trie_keys // 2:
                    break
                yield self.merge(leaf)
                self.leaves[leaf], self.sizes[leaf] = [], 0
            for leaf in np.flatnonzero(self.sizes):  # what stays no longer refers to the arrays it came with
                self.merge(leaf)

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All that the trie holds, leaf by leaf in batches."""
        runs = [self.merge(leaf) for leaf in np.flatnonzero(self.sizes)]
        for at in range(0, len(runs), 64):
            yield tuple(map(np.concatenate, zip(*runs[at:at + 64])))


class Phrases:
    """The words of a slice of texts, and keys of the phrases in them."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words = split_words(batch.column("text"), lower=True, separator=_SEPARATOR)
        self.language = mix(text_hashes(batch.column("lang")) + np.uint64(1))
        piece, text = np.cumsum(_BREAK[words.data])[words.start], words.text
        self.joined = np.zeros(len(piece), bool)  # whether the next word goes on in the same piece
        self.joined[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])

    def keys(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Keys of the phrases of ``length`` words from ``starts``: a byte each of the first two words, then a hash of all and the language."""
        words = self.words
        total = mix(spans_hash(words.hash, starts, starts + length) ^ self.language[words.text[starts]])
        second = words.hash[starts + 1] if length > 1 else total
        return (words.hash[starts] >> np.uint64(56) << np.uint64(56)) | (second >> np.uint64(56) << np.uint64(48)) | (total >> np.uint64(16))

    def chains(self, linked: np.ndarray, length: int) -> np.ndarray:
        """First words of all phrases of ``length`` words in which each word is ``linked`` with the next."""
        reach = linked.copy()
        for step in range(1, length - 1):
            reach[:-step] &= linked[step:]
            reach[-step:] = False
        return np.flatnonzero(reach)


def phrase_counts(texts: DataFrame, emitted: Callable[[Phrases], Iterator[np.ndarray]], min_count: int) -> DataFrame:
    """``key`` and count ``n`` of the phrases that ``emitted`` names in each slice, if they are frequent, and one ``task`` that met each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()

        def run(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"key": keys.view(np.int64), "n": counts, "task": np.full(len(keys), TaskContext.get().partitionId())})

        for batch in slices(batches):
            for keys in emitted(Phrases(batch)):
                trie.add(keys)
                yield from (run(*part) for part in trie.spilled())
        yield from (run(*part) for part in trie.rest())

    runs = arrow_stage(texts, count, "key long, n long, task long")
    return cut_lineage(runs.groupBy("key").agg(F.sum("n").alias("n"), F.min("task").alias("task")).where(F.col("n") >= min_count), "phrase-counts")


def frequent_phrases(df: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``max_words`` words with their count ``f``, by ``lang``, and the number of words ``n`` of each ``lang``."""
    texts = df.where(F.col("text").isNotNull()).select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))

    def single(phrases: Phrases) -> Iterator[np.ndarray]:
        yield phrases.keys(np.arange(len(phrases.words.hash)), 1)

    single_counts = phrase_counts(texts, single, min_count)
    singles = distributed(df, key_filter(single_counts, "key"))

    def linked_words(phrases: Phrases) -> np.ndarray:
        known = may_hold(singles.value, phrases.keys(np.arange(len(phrases.words.hash)), 1))
        return phrases.joined & known & np.append(known[1:], False)[:len(known)]

    def pairs(phrases: Phrases) -> Iterator[np.ndarray]:
        yield phrases.keys(np.flatnonzero(linked_words(phrases)), 2)

    pair_counts = phrase_counts(texts, pairs, min_count)
    couples = distributed(df, key_filter(pair_counts, "key"))

    def linked_pairs(phrases: Phrases) -> np.ndarray:
        linked = linked_words(phrases)
        starts = np.flatnonzero(linked)
        linked[starts] = may_hold(couples.value, phrases.keys(starts, 2))
        return linked

    def longer(phrases: Phrases) -> Iterator[np.ndarray]:
        linked = linked_pairs(phrases)
        yield np.concatenate([np.zeros(0, np.uint64), *(phrases.keys(phrases.chains(linked, n), n) for n in range(3, max_words + 1))])

    long_counts = phrase_counts(texts, longer, min_count)
    counts = single_counts.union(pair_counts).union(long_counts)

    def spelled(keys: DataFrame, everywhere: bool) -> DataFrame:
        """``lang`` and ``phrase`` of ``keys``, as found by the task of each or ``everywhere``."""
        place = F.col("key") if everywhere else F.col("key").bitwiseXOR(F.col("task") * TASK_STEP)
        wanted = distributed(df, key_filter(keys.select(place.alias("key")), "key"))

        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            told, mask = np.zeros(0, np.uint64), np.uint64(0 if everywhere else TaskContext.get().partitionId() * TASK_STEP)
            for batch in slices(batches):
                phrases = Phrases(batch)
                words, linked = phrases.words, linked_pairs(phrases)
                keys, spans = [], []
                for n in range(1, max_words + 1):
                    starts = np.arange(len(words.hash)) if n == 1 else phrases.chains(linked, n)
                    own = phrases.keys(starts, n)
                    new = may_hold(wanted.value, own ^ mask)
                    keys.append(own[new])
                    spans.append(np.stack([starts[new], starts[new] + n - 1]))
                keys, at = np.unique(np.concatenate(keys), return_index=True)
                new = ~np.isin(keys, told, assume_unique=True)
                keys, (first, last) = keys[new], np.concatenate(spans, axis=1)[:, at[new]]
                told = np.concatenate([told if len(told) < TRIE_KEYS else told[:0], keys])
                data = words.data.tobytes()
                texts = [b" ".join(data[a:b].split()) for a, b in zip(words.start[first].tolist(), words.end[last].tolist())]
                yield pa.record_batch({"key": keys.view(np.int64), "lang": batch.column("lang").take(pa.array(words.text[first])),
                                       "phrase": pa.array(texts, pa.binary()).cast(pa.string())})

        found = arrow_stage(texts, spell, "key long, lang string, phrase string").dropDuplicates(["key"])
        return cut_lineage(keys.join(found, "key").select("key", "lang", "phrase", F.col("n").alias("f")), "phrases")

    names = spelled(counts, everywhere=False)
    missing = cut_lineage(counts.join(names, "key", "left_anti"), "phrases-to-spell")
    if not missing.isEmpty():  # texts were dealt to other tasks than before
        names = names.union(spelled(missing, everywhere=True))
    totals = cut_lineage(texts.groupBy("lang").agg(F.sum(word_count()).alias("n")), "language-words")
    return names.drop("key"), totals


def word_count() -> Column:
    return F.regexp_count("text", F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+")).cast("long")


def collocations(df: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each ``lang`` whose words belong together.

    Texts are compared with A-Z in lower case and split at ``. , ; : ! ?`` and
    line breaks; words are what space and tab separate. Candidates have 2 to
    ``max_words`` words and occur ``a >= min_count`` times, overlaps included. Cut
    after its first words, a candidate has parts that occur ``l`` and ``r`` times
    among the language's ``n`` words, and scores ``1000 * a * n / (l * r)``,
    rounded down; the weakest cut counts, the first of equals. A candidate that a
    longer one always surrounds is left out. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, by score, ``a`` and phrase.

    Null texts have no words; a null ``lang`` is ``und``.
    """
    phrases, totals = frequent_phrases(df, min_count, max_words)
    words = F.split("phrase", " ")
    candidates = phrases.withColumnRenamed("f", "a").withColumn("words", words).where(F.size("words") > 1)
    part = [F.array_join(F.slice("words", *ends), " ") for ends in ((1, F.size("words") - 1), (2, F.size("words") - 1))]
    inner = candidates.where(F.size("words") > 2).select("lang", F.explode(F.array(*part)).alias("phrase"), "a").distinct()
    cuts = (candidates.join(inner, ["lang", "phrase", "a"], "left_anti")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .withColumn("head", F.array_join(F.slice("words", F.lit(1), F.col("k")), " "))
            .withColumn("tail", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")))
    for side, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    scored = cuts.join(totals, "lang").withColumn("above", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"]).withColumn(
        "below", exact["l"] * exact["r"]).withColumn("score", F.expr("above div below"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
