"""Corpus operations on small made-up rows, with null, empty, repeated and very long texts."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotelake.llm import language, mixing, neighbours, packing, private_data, quality, secret_scan, substrings, warc
from quotelake.llm.words import split_words

RNG = random.Random(4)
WORDS = [f"word{k}" for k in range(400)]
PROSE = [" ".join(RNG.choices(WORDS, k=n)) for n in (5, 60, 200, 900, 12_000)]
PASSAGE = " ".join(RNG.choices(WORDS, k=70))
TEXTS = [(k, t) for k, t in enumerate([None, "", " \n\t", *PROSE, PROSE[2], PROSE[1] + " " + PASSAGE, PASSAGE + "\n" + PROSE[0], "ü ß 漢字"])]


def documents(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, "x", f"s{i % 3}" if i % 4 else None, 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, spans int")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_equal_brute_force(spark):
    owner = {}
    for i, t in TEXTS:
        for k in range(len(words(t)) - 49):
            owner.setdefault(tuple(words(t)[k:k + 50]), i)
    found = {r.doc_id: r for r in substrings.remove_repeats(documents(spark)).collect()}
    for i, t in TEXTS:
        w = words(t)
        gone = {p for k in range(len(w) - 49) if owner[tuple(w[k:k + 50])] < i for p in range(k, k + 50)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_archives_round_trip_with_record_starts_inside_payloads(spark):
    inner = "a\r\n\r\nWARC/1.0\r\nContent-Length: 2\r\n\r\nhi\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "u", inner), (2, None, None), (3, "u v", ""), (4, "u", inner), (5, "u", "\r\n\r\nWARC/1."), (6, "u", "ü" * 9000)]
    found = {r.page_id: r for r in warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), digest)
        assert found[i].refers_to == {3: 2, 4: 1}.get(i)


def test_no_page_is_lost_where_line_breaks_meet_a_read_buffer(spark):
    pages = spark.range(60_000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.when(
        F.col("id") % 2 == 0, F.concat(F.lit("page "), "id", F.repeat(F.lit("\r\n"), (F.col("id") % 5 + 1).cast("int")))).alias("html"))
    expected = pages.select("page_id", F.coalesce(F.length("html"), F.lit(0)).cast("long").alias("payload_bytes"),
                            F.when((F.col("page_id") % 2 == 0) | (F.col("page_id") == 1), "response").otherwise("revisit").alias("record_type"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (before, "300000b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found = warc.archived_pages(pages).select(expected.columns)
        assert found.count() == 60_000 and found.exceptAll(expected).isEmpty()
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_broken_archive_is_an_error(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\nabc\r\n\r\n"
    (tmp_path / "cut.warc").write_bytes((record.format(3) + record.format(2) + record.format(3)).encode())
    with pytest.raises(Exception, match="leads to no record"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_packing_keeps_every_token_once(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.packed_documents(documents(spark), ranks).collect()
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048 and {r.doc_id for r in rows} == {i for i, _ in TEXTS}
    assert len(filled) <= -(-sum(filled.values()) // 2048) + 1


def test_special_tokens_in_texts_are_one_token(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    piece = packing.token_pieces(documents(spark, [(1, "x<|endoftext|>y")]), ranks).first()
    assert np.frombuffer(piece.ids, "<u4").tolist()[1::2] == [50256, 0] and piece.length == 4


def test_ids_equal_the_vocabularys_tokenizer(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [*TEXTS, (50, " " * 1_000_000), (51, "it's  12 + x\n\n\u2028é\t\t ok")]
    found = {}
    for r in packing.token_pieces(documents(spark, texts), ranks).orderBy("doc_id", "piece").collect():
        found[r.doc_id] = found.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    for i, text in texts:
        assert found[i] == packing.vocabulary(ranks).encode(text or "", add_special_tokens=False).ids + [0]


def test_mix_takes_what_the_schedule_deals(spark):
    """Targets by filling up sources in turn, places by the sequence one by one."""
    rows = mixing.mixed_schedule(documents(spark)).collect()
    size = {i: len(words(t)) for i, t in TEXTS}
    assert {r.doc_id: r["size"] for r in rows} == size
    sources = sorted({r.source for r in rows}, key=lambda s: (s is None, s))
    total, own = sum(size.values()), {s: sum(size[i] for i in {r.doc_id for r in rows if r.source == s}) for s in sources}
    target, free = {}, {s: k % 3 + 1 for k, s in enumerate(sources)}
    while free:
        left, weight = total - sum(target.values()), sum(free.values())
        full = {s: 3 * own[s] for s, w in free.items() if left * w / weight > 3 * own[s]}
        target |= full or {s: left * w / weight for s, w in free.items()}
        free = {s: w for s, w in free.items() if s not in target}
    assert all(r.target == pytest.approx(target[r.source]) for r in rows)
    dealt, free = [], {s: 3 * n for s, n in own.items()}
    for place in range(total):  # a corpus this small has blocks of one word
        point, at = int(f"{place:030b}"[::-1], 2) / 2**30 * total, 0
        source = next(s for s in sources if point < (at := at + target[s]) or s == sources[-1])
        free[source] -= 1
        if free[source] >= 0:
            dealt.append((place, source))
    assert sorted((r.position, r.source) for r in rows if r.words) == dealt
    for s in sources:
        assert abs(sum(r.words for r in rows if r.source == s) - target[s]) <= 6
    for i, n in size.items():
        assert sum(r.words for r in rows if r.doc_id == i) <= 3 * n


def test_long_blocks_and_empty_tables_mix(spark):
    table = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), (F.col("id") % 400).cast("int")).alias("text"),
                                     F.when(F.col("id") % 3 > 0, F.lit("web")).alias("source"))
    rows = mixing.mixed_schedule(table)
    for r in rows.groupBy("source", "target").agg(F.sum("words").alias("taken"), F.count_distinct("position").alias("places"),
                                                  F.count_if(F.expr("words > 0 and position is null")).alias("lost")).collect():
        assert abs(r.taken - r.target) <= 30 and r.lost == 0 and r.places >= r.taken // 2
    assert mixing.mixed_schedule(table.limit(0)).isEmpty()


def test_neighbours_skip_unusable_vectors_and_break_ties_by_id(spark):
    rows = [(0, [1.0, 0.0]), (3, [1.0, 0.0]), (2, [1.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0]), (7, [None, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 2, 1.0), (2, 3, 1.0)]


def test_queries_find_all_candidates_if_these_are_few(spark):
    rows = [(k, [RNG.gauss(0, 1) for _ in range(24)]) for k in range(15)]
    table = spark.createDataFrame(rows + rows[3:5] * 30, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).collect()
    score = {k: sum(a * b for a, b in zip(rows[0][1], v)) for k, v in rows[1:]}
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == sorted(score, key=lambda k: -score[k])


def test_hash_tables_find_most_neighbours_with_fewer_comparisons_than_a_scan(spark):
    rng = np.random.default_rng(12)
    vectors = rng.normal(0, 1, (3000, 64))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    score = vectors[::20] @ vectors.T
    score[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    best = np.argsort(-score, axis=1)[:, :20]
    assert len(found) == 3000 and sum(r.vec_id in best[r.query_id // 20] for r in found) >= 0.9 * 3000
    unit, met = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for t in range(neighbours.TABLES):
        filed = np.bincount(neighbours.nearest_axes(unit, t, 1, neighbours.AXES)[:, 0], minlength=128)
        met += filed[neighbours.nearest_axes(unit[::20], t, neighbours.PROBES, neighbours.AXES)].sum()
    assert met < 0.7 * 150 * 3000


def test_codewords_outvote_a_wrong_bit():
    for n in range(4, 20):
        codes = language.codewords(n)
        apart = [(codes[a] != codes[b]).sum() for a in range(n) for b in range(a)]
        assert codes.shape[0] == n and min(apart) >= 4


def test_words_that_stand_beside_one_person_are_masked(spark):
    # Made-up names and addresses. One address stands in every text, so nothing gives it away.
    rows = [(k, " ".join(RNG.choices(WORDS, k=30)) + (" Zorblatt ann@example.com " if k % 10 == 0 else " ") + " ".join(RNG.choices(WORDS, k=30))
             + " write to us at info@example.com") for k in range(200)]
    found = {r.doc_id: r for r in private_data.sanitised(documents(spark, rows)).collect()}
    assert all(("[TERM] [EMAIL]" in r.text) == (k % 10 == 0) for k, r in found.items())
    assert all(r.text.endswith("write to us at [EMAIL]") for r in found.values())


def test_evidence_adds_up_over_one_persons_values(spark):
    # Made-up names and addresses. Each address of Zorblatt occurs once; "mailto" stands beside everybody's.
    def text(middle):
        return " ".join(RNG.choices(WORDS, k=60)) + f" {middle} " + " ".join(RNG.choices(WORDS, k=60))

    rows = [(k, text(f"Zorblatt mailto z{k}@example.com")) for k in range(4)] + [(k, text(f"mailto p{k}@example.com")) for k in range(4, 40)]
    rows += [(40, text("Quimby q1@example.com q2@example.com q3@example.com"))]
    found = {r.doc_id: r.text for r in private_data.sanitised(documents(spark, rows + [(k, text("")) for k in range(41, 200)])).collect()}
    assert all("[TERM] mailto [EMAIL]" in found[k] for k in range(4)) and all("mailto [EMAIL]" in found[k] for k in range(4, 40))
    assert "Quimby [EMAIL] [EMAIL] [EMAIL]" in found[40] and sum("[TERM]" in t for t in found.values()) == 4


def test_common_words_are_no_possible_terms(spark):
    # Made-up addresses. Both words stand beside each, but one is common elsewhere in the texts.
    rows = [(k, f"{'common other ' * 20} {' '.join(f'w{k}x{j}' for j in range(9))} common quibble ann@example.org") for k in range(5)]
    single, _ = private_data.possible_terms(private_data.words_beside(documents(spark, rows).select("text")))
    common, rare = split_words(pa.array(["common quibble"])).hash.view(np.int64).tolist()
    assert {r.term for r in single.collect()} & {common, rare} == {rare}


def test_personal_data_and_secrets_are_masked(spark):
    # Made-up personal data and credentials.
    text = "é mail a.b@x.example.com, 10.0.0.1, 999.1.1.1, +1 (555) 010-0000 or 4111111111111111 token = abcdefgh1 AKIAABCDEFGHIJKL12"
    table = documents(spark, [(1, text), (2, None), (3, "")])
    found = {r.doc_id: r for r in private_data.sanitised(table).collect()}
    assert [found[1][c] for c in ("n_email", "n_ip", "n_card", "n_phone")] == [1, 1, 1, 1]
    assert found[1].base_spans.startswith("email:7:24,ip:26:34,") and "[EMAIL]" in found[1].text
    assert found[2].text is None and found[2].spans == "" == found[3].spans
    found = {r.doc_id: r for r in secret_scan.without_secrets(table).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 0) and found[2].text is None


def test_network_finds_keys_that_no_pattern_knows(spark):
    # Made-up keys. Known tokens train the network; keys without a known keyword are planted beside words with numbers.
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def prose(n):
        return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 12))) for _ in range(n))

    def key(n):
        return "".join([*rng.choices(letters, k=n - 2), "7", "q"])

    rows = [(k, f'{prose(60)} token = "{rng.randbytes(20).hex()}" {prose(30)}') for k in range(200)]
    rows += [(k, f"{prose(40)} pwd: {key(rng.randrange(12, 33))} {prose(40)}") for k in range(200, 300)]
    rows += [(k, f"{prose(40)} {prose(1)}chapter{k} {prose(40)}") for k in range(300, 400)]
    found = {r.doc_id: r for r in secret_scan.without_secrets(documents(spark, rows)).collect()}
    assert all(found[k].n_assign == found[k].n_hex == 1 for k in range(200))
    assert sum("pwd: [LEARNED] " in found[k].text for k in range(200, 300)) >= 90
    assert sum("learned" in found[k].spans for k in range(300, 400)) <= 10


def test_network_learns_from_every_string(spark):
    # Made-up tokens and words, more than a part trains on at least.
    rows = [(k, f'token = "{random.Random(k).randbytes(10).hex()}" word{"".join(chr(97 + int(c)) for c in f"{k:04}")}') for k in range(2000)]
    strings = secret_scan.labelled_strings(documents(spark, rows + rows)).withColumn("part", F.lit(0))
    assert {r.label: r["count"] for r in strings.groupBy("label").count().collect()} == {True: 2000, False: 2000}
    _, labels, times = secret_scan.counted_windows(secret_scan.Network.fresh(), strings, 1)
    assert times[labels > 0].sum() >= 2000 and times[labels == 0].sum() == 2000


def test_threshold_keeps_the_wanted_recall():
    rng = np.random.default_rng(1)
    codes, labels = rng.integers(33, 127, (400, secret_scan.WIDTH)).astype(np.uint8), np.arange(400) % 2.0
    network = secret_scan.Network.fresh()
    network.calibrate(codes, labels, 0.95)
    assert (network.probability(codes[labels > 0]) >= network.threshold).mean() >= 0.95 and 0.4 < network.precision < 0.7


def test_languages_and_quality(spark):
    rows = [(k, " ".join(RNG.choices(["the", "and", "house", "with"] if k % 2 else ["der", "und", "haus", "mit"], k=40)), "en" if k % 2 else "de")
            for k in range(40)] + [(90, None, "en"), (91, "12 3", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(table, table.where("doc_id < 20")).collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 90 else r.lang) and 0 <= r.score <= 1 for r in found)
    same = " ".join(map(str, range(30)))
    judged = {r.doc_id: r for r in quality.quality_verdicts(documents(spark, [(1, f"{same}\n{same}\n"), (2, None), (3, "a # b")])).collect()}
    assert (judged[1].n_dup_lines, judged[1].n_repeat_words, judged[1].base_failed) == (1, 60, True)
    assert (judged[2].n_words, judged[2].kept, judged[3].n_symbols, judged[3].word_chars) == (0, False, 1, 3)
