"""Sequential models of the jobs, written directly from the rules.

Each model folds one stock's ticks in order, one tick at a time, the way the
rules describe it. Tests run the Spark operators and these models on the
same rows and compare.
"""

from __future__ import annotations

import math
from collections import defaultdict


def py_round(x, digits):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else round(x, digits) + 0.0


def by_key(rows, key, order):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    for k in groups:
        groups[k].sort(key=order)
    return groups


def tick_order(r):
    return (r["epoch_s"], r["partition"], r["offset"])


def arrival_order(r):
    return (r["timestamp"], r["partition"], r["offset"])


def number_ticks(rows, order=tick_order):
    out = {}
    for _, ticks in by_key(rows, lambda r: r["name"], order).items():
        for i, r in enumerate(ticks, 1):
            out[(r["partition"], r["offset"])] = i
    return out


def move_counts(rows):
    out = {}
    for _, ticks in by_key(rows, lambda r: r["name"], tick_order).items():
        moves = 1
        for i, r in enumerate(ticks):
            if i >= 1:
                pred = 0.0 if i == 1 else ticks[i - 1]["price"]
                if r["price"] != pred:
                    moves += 1
            out[(r["partition"], r["offset"])] = moves
    return out


def streaks(rows, order=tick_order):
    """(direction, count, run_start_price, code) per tick."""
    out = {}
    for _, ticks in by_key(rows, lambda r: r["name"], order).items():
        code = ticks[0]["code"]
        direction, count, start, prev = 1, 0, ticks[0]["price"], ticks[0]["price"]
        for i, r in enumerate(ticks):
            p = r["price"]
            if i > 0:
                if p > prev:
                    if direction == 1:
                        count += 1
                    else:
                        direction, count, start = 1, 0, p
                elif p < prev:
                    if direction == -1:
                        count += 1
                    else:
                        direction, count, start = -1, 0, p
            prev = p
            out[(r["partition"], r["offset"])] = (direction, count, start, code)
    return out


def shares_of(volume, rate):
    return int(volume / rate) * 100


def turnover(rows, order=tick_order):
    """(k, volume_delta, shares, score) per turnover input, as the keyed fold."""
    out = {}
    for _, ticks in by_key(rows, lambda r: r["name"], order).items():
        first = ticks[0]
        s = shares_of(first["volume"], first["turnover_rate"])
        for k, r in enumerate(ticks, 1):
            if k == 1:
                out[(r["partition"], r["offset"])] = (1, r["volume"], r["amount"], r["turnover_rate"])
                continue
            if k == 2:
                out[(r["partition"], r["offset"])] = (2, -1.0, float(s), -1.0)
                continue
            base = first["volume"] if k == 3 else ticks[k - 2]["volume"]
            delta = r["volume"] - base
            score = None if s == 0 else py_round(delta / s * 100, 2)
            out[(r["partition"], r["offset"])] = (k, delta, float(s), score)
    return out


def turnover_corrected(rows):
    out = {}
    for _, ticks in by_key(rows, lambda r: (r["name"], r["day"]), tick_order).items():
        s = shares_of(ticks[0]["volume"], ticks[0]["turnover_rate"])
        for k, r in enumerate(ticks, 1):
            if k == 1:
                continue
            delta = r["volume"] - ticks[k - 2]["volume"]
            score = None if s == 0 else py_round(delta / s * 100, 2)
            out[(r["partition"], r["offset"])] = (k, delta, float(s), score)
    return out


def board_key(r):
    return (-r["score"], r["epoch_s"], r["partition"], r["offset"])


def running_boards(signals, n):
    """{as_of_epoch_s: [(partition, offset), ...]} after every second."""
    out = {}
    seen = []
    for second in sorted({r["epoch_s"] for r in signals}):
        seen.extend(r for r in signals if r["epoch_s"] == second)
        best = sorted(seen, key=board_key)[:n]
        out[second] = [(r["partition"], r["offset"]) for r in best]
    return out


def window_extremes(rows, size=30, slide=5):
    """{(name, window_start): (ticks, hi_row, lo_row, code)}."""
    wins = defaultdict(list)
    for r in rows:
        last = (r["epoch_s"] // slide) * slide
        for w in range(last - size + slide, last + 1, slide):
            wins[(r["name"], w)].append(r)
    out = {}
    for key, ticks in wins.items():
        ticks.sort(key=tick_order)
        hi = min(ticks, key=lambda r: (-r["price"],) + tick_order(r))
        lo = min(ticks, key=lambda r: (r["price"],) + tick_order(r))
        out[key] = (len(ticks), hi, lo, ticks[0]["code"])
    return out


def fast_change(extremes, field, threshold=0.25):
    out = {}
    for key, (_, hi, lo, code) in extremes.items():
        if hi[field] > lo[field]:
            state, base = "rise", lo["price"]
        elif hi[field] < lo[field]:
            state, base = "fall", hi["price"]
        else:
            continue
        if base == 0:
            continue
        raw = (hi["price"] - lo["price"]) / base * 100
        rate = float(round(raw * 100)) / 100 + 0.0
        if rate > threshold:
            out[key] = (state, rate, code)
    return out


def watermarks(rows, disorder=2):
    """{arrival_second: wm} with wm None for the first second."""
    per = defaultdict(lambda: -math.inf)
    for r in rows:
        b = math.floor(r["timestamp"].timestamp())
        per[b] = max(per[b], r["epoch_s"])
    out, running = {}, None
    for b in sorted(per):
        out[b] = None if running is None else running - disorder
        running = per[b] if running is None else max(running, per[b])
    return out
