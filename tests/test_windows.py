"""Sliding windows, fast-change alerts and late ticks."""

from __future__ import annotations

import math

import models as M
from conftest import feed_frame, tick_records
from test_folds import _random_ticks
from quotelake.operators import windows as W
from quotelake.sources import feeds

T0 = 1710120600


def _valid(spark, ticks):
    return feeds.valid_ticks(feeds.decode_records(feeds.distinct_records(
        feed_frame(spark, tick_records(ticks)))))


def _alerts(spark, prices, direction_by):
    ticks = [("甲", "SH600001", p, T0 + i) for i, p in enumerate(prices)]
    alerts = W.fast_change_alerts(W.sliding_extremes(_valid(spark, ticks)), direction_by)
    return {(r.state, r.rate) for r in alerts.where(f"window_start = {T0}").collect()}


def test_worked_fast_change_examples(spark):
    assert _alerts(spark, [10.00, 10.10, 10.05], "market_cap") == {("rise", 1.0)}
    assert _alerts(spark, [10.00, 10.10, 10.05], "epoch_s") == {("rise", 1.0)}
    assert _alerts(spark, [10.10, 10.00], "market_cap") == {("rise", 1.0)}
    assert _alerts(spark, [10.10, 10.00], "epoch_s") == {("fall", 0.99)}
    assert _alerts(spark, [100.00, 100.25], "market_cap") == set()
    assert _alerts(spark, [10.00, 10.00], "epoch_s") == set()


def test_windows_and_late_ticks_against_models(spark):
    valid = _valid(spark, _random_ticks(7))
    rows = [r.asDict() for r in valid.collect()]
    ext = M.window_extremes(rows)
    got = {(r.name, r.window_start): (r.ticks, r.hi_price, r.hi_epoch_s, r.lo_price, r.lo_epoch_s, r.code)
           for r in W.sliding_extremes(valid).collect()}
    assert got == {k: (v[0], v[1]["price"], v[1]["epoch_s"], v[2]["price"], v[2]["epoch_s"], v[3])
                   for k, v in ext.items()}
    for field in ("market_cap", "epoch_s"):
        got = {(r.name, r.window_start): (r.state, r.rate, r.code)
               for r in W.fast_change_alerts(W.sliding_extremes(valid), field).collect()}
        assert got == M.fast_change(ext, field)
    wm = M.watermarks(rows)
    expected = {}
    for r in rows:
        w = wm[math.floor(r["timestamp"].timestamp())]
        if w is not None and (r["epoch_s"] // 5) * 5 + 30 <= w:
            expected[(r["partition"], r["offset"])] = w
    got = {(r.partition, r.offset): r.watermark for r in W.late_ticks(valid).collect()}
    assert got == expected and expected


def test_alert_records_json(spark):
    import json

    valid = _valid(spark, [("甲", "SH600001", p, T0 + i) for i, p in enumerate([10.0, 10.1, 10.05])])
    records = W.alert_records(W.fast_change_alerts(W.sliding_extremes(valid))).collect()
    assert records
    for r in records:
        body = json.loads(r.json)
        assert body == {"type": "change_warn", "stock_name": r.stock_name,
                        "stock_code": r.stock_code, "state": r.state, "rate": r.rate}
