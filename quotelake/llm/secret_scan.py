"""Secrets in texts: patterns, and a character network for what they miss.

Patterns find assigned passwords and tokens, access keys and long hex strings.
These labelled findings and every other word of the corpus train a small
convolutional network, which reads a candidate's characters and the shape of its
surrounding context: letters there all look alike, so that the network cannot
lean on the keywords that the patterns already know. Findings are also spelled
anew as random keys and moved to other contexts, and words are given numbers.
The strings are dealt into parts of bounded size. The parts of a round each train
the network further, and the mean of what they make of it starts the next round.
On the strings held out, a quarter of all, the scores are calibrated, and
the threshold is set so that the wanted share of secrets passes. The network
then judges every candidate in every text: runs of key characters that mix
letters and digits, from 8 characters, and all runs from 20.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.spans import Span, apart, masked, span_list
from quotelake.llm.tables import arrow_stage, distributed, row_schema
from quotelake.llm.words import byte_table, character_places, slices, spans_hash, text_bytes
from quotelake.session import cut_lineage

KINDS = ["assign", "access", "hex", "learned"]
MIN_MIXED, MIN_CANDIDATE = 8, 20
TRAINING_FINDINGS = 1500  # windows of each label that a part trains on at least; few strings are spelled anew more often
PART_WORDS, PART_SECRETS, ROUNDS = 32768, 32, 3
MIN_RECALL = 0.95
BEFORE, WIDTH = 16, 64  # characters of context, and of a window in all

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRING = np.zeros(256, bool)
_STRING[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"]] = True
_DIGIT, _LETTER = byte_table(range(48, 58)), byte_table([*range(65, 91), *range(97, 123)])
_KEY_CHARACTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", np.uint8)

# Characters as the network sees them: each ASCII character, others as 1, none as 0.
SYMBOLS = 128


def known_secrets(text: str) -> list[Span]:
    """All findings of the patterns; those that are too short are dropped."""
    found, lower = [], text.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [Span(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span(*m.span(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [Span(*m.span(), "hex") for m in _HEX.finditer(text)]


@dataclass
class KeyStrings:
    """Runs of key characters from 8 characters, as byte positions in the texts' UTF-8 data."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    mixed: np.ndarray  # holds letters and digits

    @classmethod
    def of(cls, texts: pa.Array) -> KeyStrings:
        data, offsets = text_bytes(texts)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _STRING[data]
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        begins[offsets] |= inside[1:][offsets]
        ends[offsets] |= inside[:-1][offsets]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        some = end - start >= MIN_MIXED
        start, end = start[some], end[some]
        digits, letters = (np.concatenate([[0], np.cumsum(kind[data])]) for kind in (_DIGIT, _LETTER))
        return cls(data, offsets, start, end, (digits[end] > digits[start]) & (letters[end] > letters[start]))

    @property
    def candidate(self) -> np.ndarray:
        """Whether the network judges each string."""
        return self.mixed | (self.end - self.start >= MIN_CANDIDATE)


def candidates(texts: pa.Array) -> dict[int, list[Span]]:
    """The candidates of each text that has any."""
    strings = KeyStrings.of(texts)
    start, end = strings.start[strings.candidate], strings.end[strings.candidate]
    rows, places = np.searchsorted(strings.offsets, start, "right") - 1, character_places(strings.data)
    first = np.searchsorted(places, strings.offsets[rows])
    found: dict[int, list[Span]] = {}
    for row, a, b in zip(rows.tolist(), *((np.searchsorted(places, side) - first).tolist() for side in (start, end))):
        found.setdefault(row, []).append(Span(a, b, "learned"))
    return found


def shape(text: str) -> str:
    """Context as the network sees it: each letter as ``a`` and each digit as ``0``."""
    return "".join("a" if c.isalpha() else "0" if c.isdigit() else c for c in text)


def windows(before: str, found: str, after: str) -> list[np.ndarray]:
    """Codes of a string in its context; a long one takes several windows."""
    step, codes = WIDTH - BEFORE, []
    text = shape(before[-BEFORE:]).rjust(BEFORE, "\0") + found + shape(after[:step])
    for at in range(0, len(found), step):
        row = np.zeros(WIDTH, np.uint8)
        part = text[at:at + WIDTH]
        row[:len(part)] = np.minimum([ord(c) if ord(c) < SYMBOLS else 1 for c in part], SYMBOLS - 1)
        codes.append(row)
    return codes


@cache
def shapes() -> np.ndarray:
    """The code of each character in a context."""
    return np.array([min(ord(c), SYMBOLS - 1) if ord(c) < SYMBOLS else 1 for c in shape("".join(map(chr, range(0x110000))))], np.uint8)


def first_windows(texts: list[str], rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The first of the ``windows`` of each string ``start:end``, in code points of all texts joined; ``rows`` are their texts."""
    gap = "\0" * WIDTH
    characters = np.frombuffer((gap + gap.join(texts) + gap).encode("utf-32-le"), np.uint32)
    at = start + WIDTH * (rows + 1) - BEFORE
    around, own = (np.lib.stride_tricks.sliding_window_view(c, WIDTH)[at] for c in (shapes()[characters], characters.astype(np.uint8)))
    place = np.arange(WIDTH, dtype=np.uint8)
    inside = (place >= BEFORE) & (place < np.minimum(end - start + BEFORE, WIDTH).astype(np.uint8)[:, None])
    return np.where(inside, own, around)  # key characters are ASCII


def surroundings(text: str, span: Span) -> tuple[str, str, str]:
    """The text before a span, of the span, and after it, as far as windows show them."""
    return text[max(0, span.start - BEFORE):span.start], text[span.start:span.end], text[span.end:span.end + WIDTH - BEFORE]


@dataclass
class Network:
    """One convolution over characters, the strongest response of each filter, and a logistic output."""

    filters: np.ndarray  # place in the filter, symbol, filter
    shift: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 1.0
    precision: float = 0.0  # share of secrets among the held-out windows that pass the threshold

    @classmethod
    def fresh(cls, width: int = 5, filters: int = 24) -> Network:
        rng = np.random.default_rng(5)
        return cls(rng.normal(0, 0.3, (width, SYMBOLS, filters)), np.zeros(filters), rng.normal(0, 0.3, filters))

    def respond(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter and its place."""
        width = len(self.filters)
        n = codes.shape[1] - width + 1
        filters = self.filters.astype(np.float32)
        total = filters[0].take(codes[:, :n], axis=0)
        for k in range(1, width):
            total += filters[k].take(codes[:, k:k + n], axis=0)
        total += self.shift.astype(np.float32)
        at = total.argmax(axis=1)
        return np.maximum(np.take_along_axis(total, at[:, None], axis=1)[:, 0], 0), at

    def margin(self, codes: np.ndarray) -> np.ndarray:
        """The network's output in steps of 1/256, so that windows can be counted by it."""
        parts = [self.respond(codes[a:a + 64])[0] @ self.output + self.bias for a in range(0, len(codes), 64)]
        return np.rint(np.clip(np.concatenate([np.zeros(0), *parts]), -64, 64) * 256) / 256

    def weights(self) -> np.ndarray:
        return np.concatenate([self.filters.ravel(), self.shift, self.output, [self.bias]])

    def with_weights(self, weights: np.ndarray) -> Network:
        filters, shift, output, bias = np.split(weights.copy(), np.cumsum([self.filters.size, len(self.shift), len(self.output)]))
        return replace(self, filters=filters.reshape(self.filters.shape), shift=shift, output=output, bias=float(bias[0]))

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(codes) + self.offset, -50, 50)))

    def fit(self, codes: np.ndarray, labels: np.ndarray, passes: int, rate: float = 0.05) -> None:
        rng = np.random.default_rng(6)
        for _ in range(passes):
            for rows in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 64)):
                top, at = self.respond(codes[rows])
                error = 1 / (1 + np.exp(-np.clip(top @ self.output + self.bias, -50, 50))) - labels[rows]
                back = error[:, None] * self.output * (top > 0) * (rate / np.sqrt(len(rows)))
                self.output -= rate * top.T @ error / len(rows)
                self.bias -= rate * error.mean()
                self.shift -= back.sum(axis=0)
                for k in range(len(self.filters)):
                    cells = np.take_along_axis(codes[rows], at + k, axis=1).astype(int) * len(self.shift) + np.arange(len(self.shift))
                    self.filters[k] -= np.bincount(cells.ravel(), back.ravel(), self.filters[k].size).reshape(self.filters[k].shape)

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, min_recall: float, times: np.ndarray | None = None) -> None:
        """Scale margins to probabilities on held-out rows, and set the highest threshold with the wanted recall.

        ``times`` tells how many held-out windows each row stands for.
        """
        margin, times = self.margin(codes), np.ones(len(codes)) if times is None else times
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50))) - labels
            self.slope = max(0.01, self.slope - 0.05 * np.average(error * margin, weights=times))
            self.offset -= 0.05 * np.average(error, weights=times)
        probability, secrets = self.probability(codes), np.flatnonzero(labels > 0)
        secrets = secrets[np.argsort(probability[secrets])]
        reached = np.cumsum(times[secrets])
        self.threshold = probability[secrets[np.searchsorted(reached, int((1 - min_recall) * reached[-1]), "right")]]
        passing = probability >= self.threshold
        self.precision = np.average(labels[passing], weights=times[passing])


def labelled_strings(df: DataFrame) -> DataFrame:
    """``spelling`` (a hash), ``label`` and window (``codes``) of each distinct string: whether it lies in a finding of the patterns.

    A string that occurs often has the window of one occurrence, which a hash picks.
    Strings that mix letters and digits outside findings have no label, since they
    may be secrets that the patterns miss, nor have words in findings, since the
    network judges no such words.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, strings = batch.column("text").to_pylist(), KeyStrings.of(batch.column("text"))
            places = character_places(strings.data)
            start, end, offsets = (np.searchsorted(places, p) for p in (strings.start, strings.end, strings.offsets))
            change = np.zeros(len(places) + 1, np.int64)
            for row, text in enumerate(values):
                for span in known_secrets(text):
                    change[offsets[row] + span.start] += 1
                    change[offsets[row] + span.end] -= 1
            covered = np.concatenate([[0], np.cumsum(np.cumsum(change) > 0)])
            secret = covered[end] > covered[start]
            bytes_, rows = strings.data + np.uint64(1), np.searchsorted(offsets, start, "right") - 1
            spelling = spans_hash(bytes_, strings.start, strings.end)
            place = spans_hash(bytes_, np.maximum(strings.start - BEFORE, strings.offsets[rows]), np.minimum(strings.end + BEFORE, strings.offsets[rows + 1]))
            chosen = np.flatnonzero(np.where(secret, strings.candidate, ~strings.mixed))
            chosen = chosen[np.lexsort((place[chosen], secret[chosen], spelling[chosen]))]
            same = (np.diff(spelling[chosen]) == 0) & (np.diff(secret[chosen].astype(int)) == 0)
            chosen = chosen[np.concatenate([[True], ~same])[:len(chosen)]]
            codes = first_windows(values, rows[chosen], start[chosen], end[chosen])
            yield pa.record_batch([pa.array(spelling[chosen].view(np.int64)), pa.array(secret[chosen]), pa.array(place[chosen].view(np.int64)), packed(codes)],
                                  ["spelling", "label", "place", "codes"])

    found = arrow_stage(df.where(F.col("text").isNotNull()).select("text"), label, "spelling long, label boolean, place long, codes binary")
    return found.groupBy("spelling", "label").agg(F.min_by("codes", "place").alias("codes"))


def packed(codes: np.ndarray) -> pa.Array:
    """Windows as a binary column."""
    ends = pa.py_buffer(np.arange(len(codes) + 1, dtype=np.int32) * WIDTH)
    return pa.Array.from_buffers(pa.binary(), len(codes), [None, ends, pa.py_buffer(np.ascontiguousarray(codes))])


def unpacked(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, WIDTH)


def lengths(codes: np.ndarray) -> np.ndarray:
    """How many characters of its string each window shows."""
    ended = ~_STRING[codes[:, BEFORE:]]
    return np.where(ended.any(axis=1), ended.argmax(axis=1), WIDTH - BEFORE)


def with_numbers(codes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The words with a number of up to four digits in place of their first or last letters, at times set off by a mark."""
    codes, size, digits = codes.copy(), lengths(codes), rng.integers(1, 5, len(codes))
    at, rows = np.where(rng.random(len(codes)) < 0.3, 0, size - digits), np.arange(len(codes))
    mark = np.where(at == 0, digits, at - 1)
    marked = rng.random(len(codes)) < 0.5
    codes[rows[marked], BEFORE + mark[marked]] = rng.choice(np.frombuffer(b"-_/", np.uint8), marked.sum())
    for k in range(4):
        some = digits > k
        codes[rows[some], BEFORE + at[some] + k] = rng.integers(48, 58, some.sum())
    return codes


def with_keys(codes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The windows with a random key in place of their strings."""
    changed = np.zeros_like(codes)
    for row, old, size, new in zip(changed, codes, lengths(codes), rng.integers(MIN_MIXED, 41, len(codes))):
        key = rng.choice(_KEY_CHARACTERS[26 * rng.integers(2):], new)
        whole = np.concatenate([old[:BEFORE], key, old[BEFORE + size:]])[:WIDTH]
        row[:len(whole)] = whole
    return changed


def examples(table: pa.Table, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows and labels to learn from: all strings of a part, and secrets spelled anew until they are a quarter.

    There are at least ``least`` windows of each label.
    """
    table = table.sort_by([("spelling", "ascending"), ("label", "ascending")])
    codes, secret = unpacked(table["codes"]), table["label"].to_numpy()
    rng = np.random.default_rng([7, len(codes)])
    secrets, words = codes[secret], codes[~secret]
    numbered = with_numbers(np.tile(words, (-(-least // max(len(words), 1)), 1)), rng)
    others = np.concatenate([numbered, words[lengths(words) >= MIN_CANDIDATE]])
    more = max(least, len(others) // 3, 3 * len(secrets)) - len(secrets) if len(secrets) else 0
    contexts = np.concatenate([secrets[rng.integers(len(secrets), size=more // 2)], codes[rng.integers(len(codes), size=more - more // 2)]]) if more else secrets[:0]
    secrets = np.concatenate([secrets, with_keys(contexts, rng)])
    return np.concatenate([secrets, others]), np.repeat([1.0, 0.0], [len(secrets), len(others)])


def trained_further(network: Network, strings: DataFrame, least: int) -> Network:
    """The mean of the networks that the parts of ``strings`` make of this one."""
    start, unit = distributed(strings, network), 2.0**32  # sums of whole numbers do not depend on their order

    def fit(table: pa.Table) -> pa.Table:
        own, (codes, labels) = start.value.with_weights(start.value.weights()), examples(table, least)
        own.fit(codes, labels, passes=max(1, 81_000 // len(codes)))
        weights = np.rint(own.weights() * unit).astype(np.int64)
        return pa.table({"place": np.arange(len(weights)), "weight": weights})

    sums = (strings.groupBy("part").applyInArrow(fit, "place long, weight long")
            .groupBy("place").agg(F.sum("weight").alias("total"), F.count("weight").alias("parts"))).toArrow().sort_by("place")
    return network.with_weights(sums["total"].to_numpy() / sums["parts"].to_numpy() / unit) if sums.num_rows else network


def counted_windows(network: Network, strings: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One window for each margin and label, its label, and how many windows share them."""
    model = distributed(strings, network)

    def measure(table: pa.Table) -> pa.Table:
        codes, labels = examples(table, least)
        return pa.table({"margin": model.value.margin(codes), "label": labels, "codes": packed(codes)})

    counts = (strings.groupBy("part").applyInArrow(measure, "margin double, label double, codes binary").groupBy("margin", "label")
              .agg(F.first("codes").alias("codes"), F.count("codes").alias("times"))).toArrow().sort_by([("label", "ascending"), ("margin", "ascending")])
    return unpacked(counts["codes"]), counts["label"].to_numpy(), counts["times"].to_numpy()


def train(df: DataFrame, training_findings: int = TRAINING_FINDINGS, min_recall: float = MIN_RECALL) -> Network | None:
    """Fit on the labelled strings of all texts; none if a label has fewer than 20."""
    labelled = cut_lineage(labelled_strings(df), "labelled-strings")
    numbers = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("codes").alias("n")).collect()}
    if min(numbers.get(label, 0) for label in (True, False)) < 20:
        return None
    parts = -(-max(numbers.values()) // PART_WORDS)
    copies = F.when(F.col("label"), -(-PART_SECRETS * parts // numbers[True])).otherwise(1)  # so that every part has secrets
    dealt = labelled.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).select(
        "spelling", "label", "codes", F.pmod(F.xxhash64("spelling", "copy"), F.lit(parts)).alias("part"))
    held, network = F.pmod("spelling", F.lit(4)) == 0, Network.fresh()
    for k in range(min(ROUNDS, parts)):
        network = trained_further(network, dealt.where(~held & (F.col("part") % min(ROUNDS, parts) == k)), training_findings)
    codes, labels, times = counted_windows(network, dealt.where(held), training_findings)
    if not labels.any():  # few secrets, and none held out
        return None
    network.calibrate(codes, labels, min_recall, times)
    logging.getLogger(__name__).info("threshold %.3f, held-out precision %.3f", network.threshold, network.precision)
    return network


def without_secrets(df: DataFrame, training_findings: int = TRAINING_FINDINGS, min_recall: float = MIN_RECALL) -> DataFrame:
    """Replace ``text`` by its masked form and add ``n_assign``, ``n_access``, ``n_hex``, ``base_spans`` and ``spans``.

    Spans are ``kind:start:end`` in code points of the input text; ``spans``
    also has what only the network found (``learned``). Null texts stay null
    and have no spans. A corpus with too few findings to train on gets the
    patterns' findings alone. Input columns of the added names are replaced.
    """
    model = distributed(df, train(df, training_findings, min_recall))
    added = ["n_assign", "n_access", "n_hex", "base_spans", "spans"]
    rest = df.drop(*added)
    schema = row_schema(rest, rest.columns, dict.fromkeys(added[:3], "long") | dict.fromkeys(added[3:], "string"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = batch.column("text").to_pylist()
            found = {row: spans for row, text in enumerate(values) if text and (spans := known_secrets(text))}
            learned: dict[int, list[Span]] = {}
            if model.value:
                codes, owners = [], []
                for row, strings in candidates(batch.column("text")).items():
                    for span in apart(strings, found.get(row, [])):
                        parts = windows(*surroundings(values[row], span))
                        codes += parts
                        owners += [(row, span)] * len(parts)
                if codes:
                    passed = model.value.probability(np.stack(codes)) >= model.value.threshold
                    for row, span in dict.fromkeys(o for o, p in zip(owners, passed) if p):
                        learned.setdefault(row, []).append(span)
            counts = np.zeros((3, len(values)), np.int64)
            base, every = [""] * len(values), [""] * len(values)
            for row in found.keys() | learned.keys():
                spans = found.get(row, [])
                for span in spans:
                    counts[KINDS.index(span.kind), row] += 1
                base[row], every[row] = span_list(spans, KINDS), span_list(spans + learned.get(row, []), KINDS)
                values[row] = masked(values[row], spans + learned.get(row, []))
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(values, pa.string()))
            yield pa.record_batch([*batch.columns, *map(pa.array, counts), pa.array(base), pa.array(every)], [*batch.schema.names, *added])

    return arrow_stage(rest, scan, schema)
