"""Language identification by error-correcting output codes.

Every language gets a codeword. For each bit a binary classifier over hashed
byte trigrams separates the languages with a 1 there from those with a 0. A text
is given the language whose codeword fits all bits' margins with the least loss,
so that single wrong bits are outvoted; a near tie is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tables import arrow_stage, distributed, row_schema
from quotelake.llm.words import _LOWER, slices, text_bytes

BUCKETS = 8192
UNKNOWN = "und"
SHARPNESS = 4.0
AMBIGUOUS = 0.6
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each text has the byte trigrams of each bucket, A-Z in lower case."""
    data, offsets = text_bytes(texts)
    codes = _LOWER[data].astype(np.uint32)
    grams = np.zeros(len(codes), np.int64)
    if len(codes) > 2:
        mixed = (codes[:-2] * np.uint32(65_599) + codes[1:-1]) * np.uint32(65_599) + codes[2:]
        grams[:-2] = (mixed * np.uint32(2_654_435_761)) >> np.uint32(19)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    whole = np.arange(len(codes)) + 3 <= np.repeat(offsets[1:], np.diff(offsets))
    return np.bincount(text[whole] * BUCKETS + grams[whole], minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of -1 and 1 that differ in so many bits that single wrong ones are outvoted.

    Few languages get every way to split them in two, more get rows of a
    Hadamard matrix of at least twice their number. Any two codewords differ in
    half of the bits or more; from four languages on these are four at least.
    """
    if n <= 7:
        splits = np.arange(1, 2 ** max(n - 1, 0))
        return 1.0 - 2 * (splits >> np.arange(n)[:, None] & 1)
    matrix = np.ones((1, 1))
    while len(matrix) < 2 * n:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return np.unique(matrix[1:n + 1], axis=1)


def train(df: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, codewords and the bits' trigram weights, from all rows with a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            counts, langs = trigram_counts(batch.column("text")), np.array(batch.column("lang").to_pylist())
            for lang in np.unique(langs):
                totals[str(lang)] = totals.get(str(lang), 0) + counts[langs == lang].sum(axis=0)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()), "bucket": used, "n": total[used].astype(np.int64)})

    known = df.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = arrow_stage(known, count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts.lang.unique())
    table = np.full((len(langs), BUCKETS), 0.5)
    table[np.searchsorted(langs, counts.lang), counts.bucket] += counts.n
    shares, codes = table / table.sum(axis=1, keepdims=True), codewords(len(langs))
    if len(langs) < 2:
        return langs, codes, np.zeros((BUCKETS, codes.shape[1]))
    weights = np.stack([np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in codes.T], axis=1)
    return langs, codes, weights


def decode(margins: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codeword with the smallest loss for each row of margins, and its share of belief."""
    weight = np.abs(margins) / np.maximum(np.abs(margins).sum(axis=1, keepdims=True), 1e-12)
    loss = (weight[:, None] * np.logaddexp(0, -SHARPNESS * margins[:, None] * codes[None])).sum(axis=2)
    belief = np.exp(SHARPNESS * (loss.min(axis=1, keepdims=True) - loss))
    return loss.argmin(axis=1), 1 / belief.sum(axis=1)


def identify_languages(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to documents, judged by their text alone.

    Null texts and texts without a letter are ``und`` with score 0, as are all
    if no training row has a language. Ties go to the first language by name.
    Input columns of these names are replaced.
    """
    model = distributed(df, train(training))
    rest = df.drop("lang_pred", "score", "ambiguous")
    others = [c for c in rest.columns if c != "text"]
    schema = row_schema(rest, others, {"lang_pred": "string", "score": "double", "ambiguous": "boolean"})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, codes, weights = model.value
        for batch in slices(batches):
            texts = batch.column("text")
            data, offsets = text_bytes(texts)
            letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])
            named = letters[offsets[1:]] > letters[offsets[:-1]]
            for row in np.flatnonzero(~named):
                named[row] = any(map(str.isalpha, texts[int(row)].as_py() or ""))
            named &= bool(langs)
            counts = trigram_counts(texts)
            margins = counts @ weights / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            best, score = decode(margins, codes) if langs else (np.zeros(len(texts), int), np.zeros(len(texts)))
            found = [langs[k] if known else UNKNOWN for k, known in zip(best, named)]
            score = np.where(named, score, 0.0)
            yield pa.record_batch([*(batch.column(c) for c in others), pa.array(found, pa.string()), pa.array(score),
                                   pa.array(named & (score < AMBIGUOUS))], [*others, "lang_pred", "score", "ambiguous"])

    return arrow_stage(rest, predict, schema)
