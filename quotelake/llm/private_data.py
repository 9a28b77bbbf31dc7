"""Personal data in texts, and words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Those are
the protected entities. Corpus co-occurrence then estimates how strongly a
nearby word reveals one of them: the share of the word's occurrences that stand
beside the entity, and the information this gives over the share of all words
that do. A word's evidence is also pooled over all entities that it stands beside,
if these are few enough to be one person's. Words above both thresholds are masked
wherever they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.spans import Span, apart, masked, span_list
from quotelake.llm.tables import arrow_stage, distributed, key_filter, may_hold, row_schema
from quotelake.llm.words import character_places, covered_words, mix, slices, split_words, text_bytes, text_hashes
from quotelake.session import cut_lineage

KINDS = ["email", "ip", "card", "phone", "term"]
CONTEXT_WORDS = 8
MIN_CONTEXTS = 3
MIN_SHARE = 0.5
MIN_BITS = 4.0
FIRST_PART = 16  # one in so many texts is counted first
PERSON_VALUES = 8  # addresses and numbers that one person may have
# Stand for all words, and for all entities, in tables of counts.
ANY_WORD = ANY_ENTITY = 0

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @ so that long texts without one take no time."""
    free = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            free = domain.end()
            yield Span(start, free, "email")


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def personal_data(text: str) -> list[Span]:
    """All base findings of a text; candidates that fail their check are dropped."""
    found = list(emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(Span(*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span(*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(Span(*m.span(), "phone"))
    return found


def findings(texts: pa.Array) -> dict[int, tuple[str, list[Span]]]:
    """Text and base findings of the rows that have any. All kinds but e-mail need four digits."""
    data, offsets = text_bytes(texts)
    digits, ats = (np.concatenate([[0], np.cumsum(mask)]) for mask in (_DIGIT[data], data == 64))
    some = (digits[offsets[1:]] - digits[offsets[:-1]] >= 4) | (ats[offsets[1:]] > ats[offsets[:-1]])
    rows = ((int(row), texts[int(row)].as_py()) for row in np.flatnonzero(some))
    return {row: (text, spans) for row, text in rows if (spans := personal_data(text))}


def words_beside(texts: DataFrame) -> DataFrame:
    """For each word (``term``) and entity that it stands beside: the number of ``contexts``, and occurrences ``beside`` it.

    An entity's context is the CONTEXT_WORDS words on either side. Entities that
    stand close together share one, and equal contexts, as in copies of a
    document, are one. Rows of ANY_ENTITY also have how often the word was
    ``seen`` in all, by a count of the texts around its contexts alone.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = findings(batch.column("text"))
            if not found:
                continue
            words, rows = split_words(batch.column("text"), lower=True), []
            places = character_places(words.data)
            spans = [(row, text[span.start:span.end], *span[:2]) for row, (text, found_there) in sorted(found.items())
                     for span in sorted(found_there)]
            row, start, end = (np.array([s[k] for s in spans]) for k in (0, 2, 3))
            first = np.searchsorted(places, words.offsets[row])
            begins = np.searchsorted(words.end, places[first + start], "right")
            ends = np.searchsorted(words.start, places[first + end])
            own = covered_words(begins, ends, len(words.hash))
            least = np.maximum(words.first[row], begins - CONTEXT_WORDS)
            most = np.minimum(words.first[row + 1], ends + CONTEXT_WORDS)
            reach = np.maximum.accumulate(most)
            opens = np.append(True, least[1:] >= reach[:-1])
            group, first_of, last_of = np.cumsum(opens) - 1, np.flatnonzero(opens), np.append(np.flatnonzero(opens)[1:], len(opens)) - 1
            total = np.concatenate([[np.uint64(0)], np.cumsum(np.where(own, np.uint64(0), words.hash), dtype=np.uint64)])
            context = mix(total[reach[last_of]] - total[least[first_of]])
            entities = np.append(text_hashes(pa.array([span[1] for span in spans])), np.full(len(context), ANY_ENTITY, np.uint64))
            for entity, at, a, b in zip(entities, np.append(group, np.arange(len(context))), np.append(least, least[first_of]),
                                        np.append(most, reach[last_of])):
                terms, n = np.unique(words.hash[a:b][~own[a:b]], return_counts=True)
                terms, n = np.append(terms, np.uint64(ANY_WORD)), np.append(n, n.sum()).astype(np.uint64)
                rows.append(np.stack(np.broadcast_arrays(terms, entity, context[at], n)))
            found_rows = np.concatenate(rows, axis=1)
            # A word's count in these texts goes to the first of its rows, so that sums have it once.
            shared = np.flatnonzero(found_rows[1] == ANY_ENTITY)
            terms, firsts = np.unique(found_rows[0, shared], return_index=True)
            every, seen = np.sort(words.hash), np.zeros(found_rows.shape[1], np.uint64)
            seen[shared[firsts]] = np.searchsorted(every, terms, "right") - np.searchsorted(every, terms)
            yield pa.record_batch(list(np.vstack([found_rows, seen]).view(np.int64)), ["term", "entity", "context", "n", "seen"])

    beside = arrow_stage(texts, contexts, "term long, entity long, context long, n long, seen long")
    return (beside.groupBy("term", "entity", "context").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
            .groupBy("term", "entity").agg(F.count("*").alias("contexts"), F.sum("n").alias("beside"), F.sum("seen").alias("seen")))


def possible_terms(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``words_beside`` that may reveal one entity, and words that may reveal a person by few entities together.

    A word seen too often for MIN_SHARE already around its contexts cannot reveal
    anything, so that common words need no count over all texts.
    """
    one, some = F.col("entity") != ANY_ENTITY, F.col("contexts") >= MIN_CONTEXTS
    words, rare = pairs.where(F.col("term") != ANY_WORD), F.col("beside") / F.col("seen") >= MIN_SHARE
    # Words that stand beside few entities, with their counts over all of them.
    together = [F.max(F.when(~one, F.col(c))).alias(c) for c in ("contexts", "beside", "seen")]
    pooled = (words.groupBy("term").agg(F.count_if(one).alias("entities"), *together)
              .where(some & rare & F.col("entities").between(2, PERSON_VALUES)))
    single = words.where(one & some).drop("seen").join(words.where(~one).select("term", "seen"), "term").where(rare)
    return single.drop("seen"), pooled.drop("seen")


def word_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of the ``terms`` occurs in the texts (``n``), and all words together (ANY_WORD); other words may be among them."""
    wanted = distributed(texts, key_filter(terms, "term"))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=True)
            term, n = np.unique(words.hash[may_hold(wanted.value, words.hash)], return_counts=True)
            yield pa.record_batch({"term": np.append(term, np.uint64(ANY_WORD)).view(np.int64), "n": np.append(n, len(words.hash)).astype(np.int64)})

    return cut_lineage(arrow_stage(texts, occurrences, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")), "term-counts")


def revealing_terms(df: DataFrame) -> DataFrame:
    """Hashes (``term``) of lower-case words that reveal a protected entity, and their ``share`` beside it.

    A word needs MIN_CONTEXTS different contexts, see ``words_beside``.
    """
    texts = df.where(F.col("text").isNotNull()).select("text")
    pairs = cut_lineage(words_beside(texts), "contexts")
    one = F.col("entity") != ANY_ENTITY
    single, pooled = (cut_lineage(rows, label) for rows, label in zip(possible_terms(pairs), ("single-contexts", "pooled-contexts")))

    # Words too frequent for MIN_SHARE in a part of the texts already need no count over all of them.
    part = word_counts(texts.where(F.pmod(F.xxhash64("text"), F.lit(FIRST_PART)) == 0), single.select("term").union(pooled.select("term")))
    single, pooled = (cut_lineage(rows.join(part, "term", "left").where(F.col("n").isNull() | (F.col("beside") / F.col("n") >= MIN_SHARE))
                                  .drop("n"), "rare-contexts") for rows in (single, pooled))
    counts = word_counts(texts, single.select("term").union(pooled.select("term")))
    every = counts.where(F.col("term") == ANY_WORD).agg(F.sum("n")).first()[0] or 1
    usual = pairs.where(one & (F.col("term") == ANY_WORD)).select("entity", (F.col("beside") / every).alias("usual"))
    share, informs = F.least(F.col("beside") / F.col("n"), F.lit(1.0)), F.log2(F.col("share") / F.col("usual")) >= MIN_BITS

    def shares(rows: DataFrame) -> DataFrame:
        return rows.join(counts, "term").withColumn("share", share).where(F.col("share") >= MIN_SHARE)

    alone = shares(single).join(usual, "entity").where(informs)
    together = (shares(pooled).select("term", "share").join(pairs.where(one).select("term", "entity"), "term").join(usual, "entity")
                .groupBy("term", "share").agg(F.sum("usual").alias("usual")).where(informs))
    revealing = alone.select("term", "share").union(together.select("term", "share"))
    return cut_lineage(revealing.groupBy("term").agg(F.max("share").alias("share")), "revealing-terms")


def sanitised(df: DataFrame) -> DataFrame:
    """Replace ``text`` by its masked form and add ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_spans`` and ``spans``.

    Spans are ``kind:start:end`` in code points of the input text; ``spans``
    also has those of revealing words (``term``). Revealing words are looked up
    in a set of fixed size that never misses one and seldom takes another. Null
    texts stay null and have no spans. Input columns of the added names are
    replaced.
    """
    terms = revealing_terms(df)
    low = key_filter(terms, "term")
    high = key_filter(terms.select(F.shiftright("term", 32).alias("term")), "term")
    filters = distributed(df, (low, high) if low.any() else None)
    added = [*(f"n_{kind}" for kind in KINDS[:4]), "base_spans", "spans"]
    rest = df.drop(*added)
    schema = row_schema(rest, rest.columns, dict.fromkeys(added[:4], "long") | dict.fromkeys(added[4:], "string"))

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, n = batch.column("text"), batch.num_rows
            found = findings(texts)
            extra: dict[int, list[Span]] = {}
            if filters.value:
                words = split_words(texts, lower=True)
                hits = may_hold(filters.value[0], words.hash)
                hits[hits] = may_hold(filters.value[1], (words.hash[hits].view(np.int64) >> 32).view(np.uint64))
                places = character_places(words.data)
                rows = np.searchsorted(words.first, np.flatnonzero(hits), "right") - 1
                first = np.searchsorted(places, words.offsets[rows])
                start, end = (np.searchsorted(places, side[hits]) - first for side in (words.start, words.end))
                for row, a, b in zip(rows.tolist(), start.tolist(), end.tolist()):
                    extra.setdefault(row, []).append(Span(a, b, "term"))
            counts = np.zeros((4, n), np.int64)
            base, every, new = [""] * n, [""] * n, {}
            for row in found.keys() | extra.keys():
                text, spans = found.get(row) or (texts[row].as_py(), [])
                for span in spans:
                    counts[KINDS.index(span.kind), row] += 1
                more = apart(extra.get(row, []), spans)
                base[row], every[row] = span_list(spans, KINDS), span_list(spans + more, KINDS)
                new[row] = masked(text, spans + more)
            if new:
                values = texts.to_pylist()
                for row, text in new.items():
                    values[row] = text
                batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(values, pa.string()))
            yield pa.record_batch([*batch.columns, *map(pa.array, counts), pa.array(base), pa.array(every)], [*batch.schema.names, *added])

    return arrow_stage(rest, mask, schema)
