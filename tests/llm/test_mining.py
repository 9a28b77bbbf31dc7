"""Hard negatives, collocations and benchmark passages against plain Python, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from quotelake.llm import benchmark_overlap, hard_negatives, phrases

SPACE = "embedding array<double>"


def negatives(rows):
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = set()
    for a in (i for i in whole if i % 10 == 0):
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        for p, i in [(-s, b) for s, b in ranked if whole[b][0] == whole[a][0]][:5]:
            fits = [(-s, b) for s, b in ranked if whole[b][0] != whole[a][0] and 80 * p <= -100 * s <= 100 * p]
            out |= {(a, i, rank, b, p, s) for rank, (s, b) in enumerate(fits[:5], 1)}
    return out


def test_hard_negatives_equal_all_pairs_at_any_block_size(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (6, 12))
    rows = [(k, int(rng.integers(0, 3)), (centres[k % 6] + rng.normal(0, 0.3, 12)).tolist()) for k in range(240)]
    rows += [(k, k % 2, rows[0][2]) for k in range(240, 270)]  # equal vectors tie
    rows += [(300, None, rows[1][2]), (301, 1, None), (302, 1, [float("nan")] * 12), (303, 1, [None] * 12), (310, 1, [0.0] * 12), (None, 1, rows[1][2]),
             (320, 1, [1.0, 2.0]), (330, 0, [])]
    table = spark.createDataFrame(rows, f"vec_id long, label int, {SPACE}").withColumn("angles", F.lit(1))
    for size in ({}, {"block_rows": 64, "block_anchors": 8, "window_rows": 7}):
        found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, **size).collect()
        assert {tuple(r) for r in found} == negatives(rows) and len(found) == len(negatives(rows))
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_windows_out_of_reach_are_not_scored():
    rng = np.random.default_rng(1)
    vector = np.concatenate([centre + rng.integers(-5, 6, (50, 8)) for centre in (np.eye(8, dtype=int) * 400)])
    unit = hard_negatives.unit(vector)[0]
    angles = np.arccos(np.clip(unit @ hard_negatives.reference_directions(vector, 8).T, -1, 1))
    rows = hard_negatives.Vectors(np.arange(400), np.zeros(400), vector, hard_negatives.unit(vector)[1], angles)
    order, starts = rows.windows(50)
    least, most = hard_negatives.score_bounds(rows, rows, order, starts)
    exact = (vector @ vector[order].T).reshape(400, 8, 50)
    assert (least <= exact.min(axis=2)).all() and (exact.max(axis=2) <= most).all()
    assert (most < 80_000).sum() > 0.8 * 400 * 8  # scores near a centre are about 160,000


def strongest(rows, least, top):
    out = set()
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(" ".join(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            w = phrase.split(" ")
            if a < least or len(w) == 1 or any(f[p] == a and f" {phrase} " in f" {p} " and p != phrase for p in f if f[p] >= least):
                continue
            score, _, left, right = min((1000 * a * words[lang] // (f[" ".join(w[:k])] * f[" ".join(w[k:])]), k, f[" ".join(w[:k])], f[" ".join(w[k:])])
                                        for k in range(1, len(w)))
            found.append((-score, -a, phrase.encode(), left, right))
        out |= {(lang, rank, p.decode(), -a, left, right, words[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


def test_collocations_equal_a_full_count(spark):
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "grüne", "Haus", "ÉA", "x\x1cy", "a", "b", "c"]
    rows = [(k, "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " \t", ", ", "\n", "."]) for _ in range(120)) + "new york city hall", lang)
            for k, lang in enumerate(["en", "de", None, "en", "und"] * 6)]
    rows += [(100, None, "en"), (101, "", "fr"), (102, " ., ", None), (103, "of the " * 3000, "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("key", F.lit(1))
    for top in (2000, 7):
        found = phrases.collocations(table, min_count=6, top=top).collect()
        assert {tuple(r) for r in found} == strongest(rows, 6, top)
    moved = table.repartition(F.when(F.rand() < 0.5, 1).otherwise(2))  # dealt out anew each time that it is read
    assert {tuple(r) for r in phrases.collocations(moved, min_count=6).collect()} == strongest(rows, 6, 2000)
    assert phrases.collocations(table.limit(0)).collect() == []


def test_a_full_trie_bursts_and_spills_without_losing_counts():
    rng = np.random.default_rng(2)
    trie, expected, found = phrases.PhraseTrie(leaf_keys=50, trie_keys=2000), Counter(), Counter()
    for _ in range(60):
        keys = np.where(rng.random(400) < 0.5, rng.integers(0, 3000, 400) << 45, rng.integers(0, 2**63, 400)).astype(np.uint64)
        expected.update(keys.tolist())
        trie.add(keys)
        for run, counts in trie.spilled():
            assert (run[1:] > run[:-1]).all()
            found.update(dict(zip(run.tolist(), counts.tolist())))
        assert trie.sizes.sum() <= 2400
    for run, counts in trie.rest():
        found.update(dict(zip(run.tolist(), counts.tolist())))
    assert found == expected and 2 in trie.depth


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, left, right = 3 * 10**12 + 7, 10**14 + 3, 4 * 10**12 + 1, 5 * 10**12 + 9
    row = spark.range(1).select(*(F.lit(v).cast("decimal(19,0)").alias(c) for c, v in zip("anlr", (a, n, left, right))))
    found = row.select(F.expr("cast(1000 as decimal(4,0)) * a * n div (l * r)")).first()[0]
    assert found == 1000 * a * n // (left * right)


def overlaps(text, items, size):
    split = lambda t: [(m[0].lower(), *m.span()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    words, hit, ids = split(text), set(), set()
    for item, question in items:
        q = [w for w, *_ in split(question)]
        for k in range(max(1, len(q) - size + 1)) if q else ():
            window = q[k:k + size]
            for at in range(len(words) - len(window) + 1):
                if [w for w, *_ in words[at:at + len(window)]] == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= {str(item)} - {"None"}
    covered = {c for k in hit for c in range(*words[k][1:])}
    return len(words), len(hit), sorted(ids), covered


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["Alpha", "beta", "é1", "漢字", "d4", "x", "y", "z"]
    phrase = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(n))
    items = [(k, phrase(rng.choice([3, 4, 5, 9]))) for k in range(12)] + [(3, phrase(5)), (None, phrase(4)), (50, None), (51, ""), (52, "?!")]
    items += [(53, items[0][1]), (0, items[0][1])]
    rows = [(k, phrase(60) + items[k % 12][1].upper().replace("É", "é") + phrase(40)) for k in range(30)]
    rows += [(90, None), (91, ""), (92, "-- "), (93, items[2][1]), (93, items[2][1]), (None, "x " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("items", F.lit("old")).withColumn("a`b", F.lit(1))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1 << 20, 100):
        found = benchmark_overlap.benchmark_overlaps(docs, benchmark, window_words=4, part_bytes=part_bytes).collect()
        assert len(found) == len(rows)
        for r in found:
            if r.doc_id is None:
                continue
            n, hit, ids, covered = overlaps(r.text, items, 4)
            assert (r.n_words, r.n_hit, r["items"], r["a`b"]) == (n, hit, ids, 1)
            inside = {c for s in r.hit_spans for c in range(s.start, s.end)}
            assert covered <= inside and len(r.hit_spans) <= max(1, hit)
    assert benchmark_overlap.benchmark_overlaps(docs.limit(0), benchmark).collect() == []
    assert {r.n_hit for r in benchmark_overlap.benchmark_overlaps(docs, benchmark.limit(0)).collect()} == {0}
