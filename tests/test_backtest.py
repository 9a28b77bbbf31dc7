"""Alerts judged by later prices, against a plain Python model on made-up ticks."""

from __future__ import annotations

import random
from collections import defaultdict

from quotelake.operators import backtest

T0 = 1710120600


def test_alerts_are_judged_by_the_last_price_within_the_horizon(spark):
    rng = random.Random(4)
    ticks = [("热" if rng.random() < 0.7 else rng.choice("甲乙"), T0 + rng.choice([0, 50, 86_000, 90_000]) + rng.randrange(900), rng.randrange(2), k,
              rng.choice([0.0, 10.0, 10.01, 10.02])) for k in range(500)]
    alerts = [(rng.choice(["streak", "fast_change"]), name, rng.choice(["rise", "fall"]), at + rng.choice([-1, 0, 0, 30, 290, 600]))
              for name, at, *_ in rng.choices(ticks, k=200)]
    alerts += [alerts[0], ("streak", "无", "rise", T0)]  # raised twice, and a stock without prices
    expected = defaultdict(lambda: [0, 0, 0, 0.0])
    for kind, name, state, at in alerts:
        row = expected[(at + 28_800) // 86_400, kind, state]
        own = sorted((t, p, o, price) for n, t, p, o, price in ticks if n == name)
        entry = [r[3] for r in own if r[0] <= at][-1:]
        exit = [r[3] for r in own if at < r[0] <= at + 120][-1:]
        row[0] += 1
        if entry and exit and entry[0]:
            change = (exit[0] - entry[0]) / entry[0] * 100
            row[1] += 1
            row[2] += change > 0 if state == "rise" else change < 0
            row[3] += change
    found = backtest.judged_alerts(spark.createDataFrame(alerts, "kind string, name string, state string, raised long"),
                                   spark.createDataFrame(ticks, "name string, epoch_s long, partition int, offset long, price double"), 120).collect()
    assert len(found) == len(expected)
    for r in found:
        n, judged, hits, total = expected[r.day.toordinal() - 719_163, r.kind, r.state]
        assert (r.alerts, r.judged, r.hits) == (n, judged, hits)
        assert r.mean_change is None if not judged else abs(r.mean_change - total / judged) < 1e-9
