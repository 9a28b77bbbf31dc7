"""Quality rules: fixed text measures and divergence from language references.

A document's shares of character classes and of a language's most common words
are compared with that language's shares over the whole corpus by Jensen-Shannon
distance. Prose lies close to one of the references; symbol runs, shouted text
and word lists do not. A null text has no words and fails; documents need no
language of their own, and repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.tables import arrow_stage, distributed
from quotelake.llm.words import Words, covered, per_text, slices, spans_hash, split_words

SYMBOLS = b"#*$%&|<>"
COMMON_WORDS = 60
MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEAT_PERCENT = 30
MIN_WORDS_FOR_COMMON = 80
# Largest distances of long texts, and what short texts may add: this much divided by the root of their words.
MAX_CLASS_DISTANCE, CLASS_ALLOWANCE = 0.24, 1.0
MAX_WORD_DISTANCE, WORD_ALLOWANCE = 0.25, 1.6

# Classes of bytes: lower, upper, digit, sentence mark, other ASCII mark, part of a non-ASCII character.
_CLASSES = 6
_CLASS = np.full(256, 4, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 5
_CLASS[[ord(c) for c in ".,;:'-?\""]] = 3
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def class_counts(words: Words) -> np.ndarray:
    """Bytes of each class within words, one row for each text."""
    inside = np.flatnonzero(covered_bytes(words))
    text = np.searchsorted(words.offsets, inside, "right") - 1
    n = len(words.first) - 1
    return np.bincount(text * _CLASSES + _CLASS[words.data[inside]], minlength=n * _CLASSES).reshape(n, _CLASSES)


def covered_bytes(words: Words) -> np.ndarray:
    """Which bytes lie in words."""
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.start] += 1
    edge[words.end] -= 1
    return np.cumsum(edge, dtype=np.int8)[:-1] > 0


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(words: Words, width: int = REPEAT_WORDS) -> np.ndarray:
    """Words of each text in ``width``-word windows that occur twice or more in that text."""
    starts = words.grams(width)
    if not len(starts):
        return np.zeros(len(words.first) - 1, np.int64)
    order = np.lexsort((grams := spans_hash(words.hash, starts, starts + width), text := words.text[starts]))
    same = (grams[order][1:] == grams[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return per_text(words.first, covered(starts[twice], width, len(words.hash)))


def measures(words: Words) -> list[np.ndarray]:
    """The columns of MEASURES for each text."""
    whole, offsets = words.data.tobytes(), words.offsets
    characters = covered_bytes(words) & (words.data & 0xC0 != 0x80)
    return [np.diff(words.first), per_text(offsets, characters), per_text(offsets, _SYMBOL[words.data]),
            np.array([repeated_lines(whole[a:b]) for a, b in zip(offsets, offsets[1:])], np.int64),
            repeated_words(words)]


def language_counts(df: DataFrame) -> DataFrame:
    """Counts of character classes (key below 6, ``is_word`` false) and of words by hash, for each non-null language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=4 << 20, max_texts=1 << 14):
            words = split_words(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            code = langs.indices.to_numpy(zero_copy_only=False)
            classes, of_word = class_counts(words), code[words.text]
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                found, n = np.unique(words.hash[of_word == k], return_counts=True)
                keys = np.concatenate([np.arange(_CLASSES), found.view(np.int64)])
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(keys), pa.string()), "is_word": np.arange(len(keys)) >= _CLASSES,
                    "key": keys, "n": np.concatenate([classes[code == k].sum(axis=0), n]).astype(np.int64)})

    known = df.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = arrow_stage(known, count, "lang string, is_word boolean, key long, n long")
    return counts.groupBy("lang", "is_word", "key").agg(F.sum("n").alias("n"))


def language_references(df: DataFrame, common_words: int = COMMON_WORDS) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language its class shares, common words (sorted hashes) and their shares, the last being all other words.

    The result has ``common_words`` + 7 numbers for each language of the corpus.
    """
    ranked = Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "key")
    counts = language_counts(df)
    totals = counts.groupBy("lang", "is_word").agg(F.sum("n").alias("total"))
    top = (counts.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= common_words)
           .join(totals, ["lang", "is_word"]).toPandas())
    references = []
    for _, rows in top.groupby("lang"):
        classes, words = rows[~rows.is_word], rows[rows.is_word].sort_values("key", key=lambda k: k.to_numpy().view(np.uint64))
        if not len(words):
            continue
        shares = np.zeros(_CLASSES)
        shares[classes.key] = classes.n / classes.total
        common = (words.n / words.total).to_numpy()
        references.append((shares, words.key.to_numpy().view(np.uint64), np.append(common, max(0, 1 - common.sum()))))
    return references


def jensen_shannon(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of each row of ``shares`` to ``reference``."""
    middle = (shares + reference) / 2

    def relative(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return np.sqrt(np.clip((relative(shares) + relative(np.broadcast_to(reference, shares.shape))) / 2, 0, 1))


def distances(words: Words, references: list) -> tuple[np.ndarray, np.ndarray]:
    """Distances of class shares and common-word shares to the nearest language, for each text."""
    n = len(words.first) - 1
    n_words, text = np.maximum(np.diff(words.first), 1), words.text
    classes = class_counts(words)
    classes = classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)
    by_class, by_word = np.ones(n), np.ones(n)
    for shares, common, word_shares in references:
        at = np.minimum(np.searchsorted(common, words.hash), len(common) - 1)
        at = np.where(common[at] == words.hash, at, len(common))
        width = len(common) + 1
        counts = np.bincount(text * width + at, minlength=n * width).reshape(n, width)
        by_class = np.minimum(by_class, jensen_shannon(classes, shares))
        by_word = np.minimum(by_word, jensen_shannon(counts / n_words[:, None], word_shares))
    return by_class, by_word


def quality_verdicts(df: DataFrame, max_class_distance: float = MAX_CLASS_DISTANCE,
                     max_word_distance: float = MAX_WORD_DISTANCE, min_words: int = MIN_WORDS) -> DataFrame:
    """Add text measures, distances to the nearest language, ``base_failed`` and ``kept`` to documents.

    A document fails with fewer than ``min_words`` words or with more than 30 %
    of its words in repeated 8-word windows. Others are kept if both distances
    are within their limits, which are wider for short texts, whose shares vary
    more; the common-word distance counts from MIN_WORDS_FOR_COMMON words on. In a
    corpus without any language reference only the fixed rules decide. Columns
    of these names in the input are replaced.
    """
    references = distributed(df, language_references(df))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance",
             "base_failed", "kept"]
    rest = df.drop(*added)
    schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rest.schema), MEASURES,
                        "class_distance double, word_distance double, base_failed boolean, kept boolean"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            values = measures(words)
            n_words, repeats = values[0], values[4]
            failed = (n_words < min_words) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
            by_class, by_word = distances(words, references.value)
            spread = 1 / np.sqrt(np.maximum(n_words, 1))
            far = (by_class > max_class_distance + CLASS_ALLOWANCE * spread) | (
                (by_word > max_word_distance + WORD_ALLOWANCE * spread) & (n_words >= MIN_WORDS_FOR_COMMON))
            columns = [*values, by_class, by_word, failed, ~failed & ~(far & bool(references.value))]
            yield pa.record_batch([*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *added])

    return arrow_stage(rest, judge, schema)
