"""Per-stock folds and leaderboards against worked examples and sequential models."""

from __future__ import annotations

import random

import models as M
from conftest import feed_frame, tick_records
from quotelake.operators import turnover as TO
from quotelake.sources import feeds

T0 = 1710120600


def _valid(spark, ticks):
    return feeds.valid_ticks(feeds.decode_records(feeds.distinct_records(
        feed_frame(spark, tick_records(ticks)))))


def test_worked_turnover_example(spark):
    ticks = [("甲", "SH600001", 10.0, T0, {"volume": 10000, "turnover_rate": 0.5}),
             ("甲", "SH600001", 10.0, T0 + 1, {"volume": 12000, "turnover_rate": 0.6}),
             ("甲", "SH600001", 10.0, T0 + 2, {"volume": 15000, "turnover_rate": 0.75}),
             ("甲", "SH600001", 10.0, T0 + 3, {"volume": 15000, "turnover_rate": 0.75}),
             ("甲", "SH600001", 10.0, T0 + 4, {"volume": 16000, "turnover_rate": 0.8}),
             ("甲", "SH600001", 10.0, T0 + 86400, {"volume": 1000, "turnover_rate": 0.05})]
    inputs = TO.turnover_inputs(_valid(spark, ticks))
    rows = sorted(TO.turnover_increments(inputs).collect(), key=lambda r: r.k)
    assert [r.score for r in rows] == [0.5, -1.0, 0.25, 0.0, 0.05, -0.75]
    assert rows[1].shares == 2_000_000
    signals = sorted(r.k for r in TO.turnover_signals(TO.turnover_increments(inputs)).collect())
    assert signals == [1, 3, 5, 6]
    corrected = sorted(TO.turnover_increments_corrected(inputs).collect(), key=lambda r: r.k)
    assert [r.score for r in corrected] == [0.1, 0.15, 0.0, 0.05]
    shares = TO.share_estimate(inputs).first()
    assert shares.shares == 2_000_000 and shares.epoch_s == T0


def test_worked_leaderboard(spark):
    # Scores a 0.3, b 0.5, c 0.3, d 0.4, e 0.5 arriving one second apart.
    sig = spark.createDataFrame(
        [(n, "SH1", 1.0, 1.0, 1.0, s, T0 + i, 0, i) for i, (n, s) in
         enumerate([("a", 0.3), ("b", 0.5), ("c", 0.3), ("d", 0.4), ("e", 0.5)])],
        "name string, code string, price double, volume_delta double, shares double, "
        "score double, epoch_s long, partition int, offset long")
    boards = {}
    for r in TO.running_top_n(sig, 2).collect():
        boards.setdefault(r.as_of_epoch_s - T0, []).append((r["rank"], r.name))
    assert {k: [n for _, n in sorted(v)] for k, v in boards.items()} == \
        {0: ["a"], 1: ["b", "a"], 2: ["b", "a"], 3: ["b", "d"], 4: ["b", "e"]}
    assert [r.name for r in TO.top_signals(sig, 2).orderBy("rank").collect()] == ["b", "e"]


def _random_ticks(seed, n=600):
    """A hot stock plus a few others, several ticks per second, crossing
    minute and day boundaries, with flat prices, ties and zeros."""
    rnd = random.Random(seed)
    ticks, price = [], {}
    for i in range(n):
        name = "热" if rnd.random() < 0.5 else rnd.choice(["甲", "乙", "丙"])
        t = T0 + rnd.choice([0, 1, 59, 60, 61, 86399, 86400]) + rnd.randint(0, 400)
        p = price.get(name, 10.0) + rnd.choice([-0.01, 0.0, 0.0, 0.01, 0.02])
        price[name] = round(max(p, 0.0), 2)
        vol = rnd.choice([0, 1000, 2500, 100000])
        rate = rnd.choice([0.0, 0.05, 0.5])
        ticks.append((name, "SH" + name.encode().hex()[:4], price[name], t,
                      {"volume": vol, "turnover_rate": rate, "partition": rnd.randint(0, 2),
                       "arrival": t + rnd.choice([0, 1, 3, 40])}))
    return ticks
