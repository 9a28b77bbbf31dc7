"""The batch jobs against their reference SQL, on the smallest given tables
and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb
import pandas as pd
import pytest

from quotelake.plans import daily, daily_sql, live, ticks, ticks_sql

CASES = {
    "read_snapshots": (daily.read_snapshots, daily_sql.READ_SNAPSHOTS),
    "session_ticks": (daily.session_ticks, daily_sql.SESSION_TICKS),
    "daily_stock_summary": (daily.daily_stock_summary, daily_sql.DAILY_STOCK_SUMMARY),
    "daily_return": (daily.daily_return, daily_sql.DAILY_RETURN),
    "market_breadth": (daily.market_breadth, daily_sql.MARKET_BREADTH_MOVEMENTS),
    "breadth_report": (daily.breadth_report, daily_sql.BREADTH_REPORT),
    "quarantine_bad_lines": (daily.quarantine_bad_lines, daily_sql.QUARANTINED_LINES),
    "order_snapshots": (daily.order_snapshots, daily_sql.SNAPSHOT_FILE_ORDER),
    "decode_ticks": (ticks.decode_ticks, ticks_sql.DECODED_TICKS),
    "order_ticks": (ticks.order_ticks, ticks_sql.TICK_NUMBERS),
    "price_move_count": (ticks.price_move_count, ticks_sql.PRICE_MOVE_COUNTS),
    "streak_alerts": (ticks.streak_alerts, ticks_sql.STREAK_ALERTS),
    "turnover_increments": (ticks.turnover_increments, ticks_sql.TURNOVER_INCREMENTS),
    "turnover_increments_corrected": (ticks.turnover_increments_corrected,
                                      ticks_sql.TURNOVER_INCREMENTS_CORRECTED),
    "turnover_top_n_distinct": (ticks.turnover_top_n_distinct, ticks_sql.TOP_TURNOVER_STOCKS),
    "turnover_top_n_daily": (ticks.turnover_top_n_daily, ticks_sql.TOP_CORRECTED_SIGNALS_PER_DAY),
    "running_top_n": (ticks.running_top_n, ticks_sql.RUNNING_TURNOVER_BOARDS),
    "fast_change_alerts_by_time": (ticks.fast_change_alerts_by_time,
                                   ticks_sql.FAST_CHANGE_ALERTS_BY_TIME),
    "late_ticks": (ticks.late_ticks, ticks_sql.LATE_TICKS),
    "session_daily_summary": (daily.session_daily_summary, daily_sql.SESSION_DAILY_SUMMARY),
    "code_name_history": (daily.code_name_history, daily_sql.CODE_NAME_HISTORY),
    "code_daily_summary": (daily.code_daily_summary, daily_sql.CODE_DAILY_SUMMARY),
    "intraday_bars": (ticks.intraday_bars, ticks_sql.MINUTE_BARS),
    "alert_backtest": (ticks.alert_backtest, ticks_sql.ALERT_BACKTEST),
    "quote_history": (ticks.quote_history, ticks_sql.QUOTE_HISTORY),
    "stock_peers": (daily.stock_peers, daily_sql.STOCK_PEERS),
    "live_volume_surge": (live.live_volume_surge, ticks_sql.VOLUME_SURGES),
    "late_tick_share": (ticks.late_tick_share, ticks_sql.LATE_TICK_SHARE),
}


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or hasattr(v, "dtype"):
        try:
            f = float(v)
        except (TypeError, ValueError):
            return v
        return None if math.isnan(f) else round(f, 9) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return str(v.date()) if v == v.normalize() and v.hour == 0 else v.isoformat()
    if isinstance(v, dt.datetime):
        return _norm(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return str(v)
    return v


def _rows(frame, cols):
    return Counter(tuple(_norm(x) for x in r) for r in frame[cols].itertuples(index=False))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    got = job(spark, root).toPandas()
    con = duckdb.connect()
    for table in ["snapshot_lines", "tick_feed"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    expected = con.execute(sql).df()
    cols = list(got.columns)
    assert len(got) > 0
    assert _rows(got, cols) == _rows(expected, cols)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql, key", [
    (daily.market_index, daily_sql.MARKET_INDEX, ["day", "crawl_no", "market"]),
    (daily.stock_risk_report, daily_sql.STOCK_RISK, ["code"]),
    (daily.turnover_strategy, daily_sql.TURNOVER_STRATEGY, ["day", "crawl_no"]),
    (daily.adjusted_prices, daily_sql.ADJUSTED_PRICES, ["day", "code"])])
def test_running_products_and_moments_match_reference_sql(spark, data_dir, folder, job, sql, key):
    """Row by row, with room only for the order in which doubles are added or multiplied."""
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW snapshot_lines AS SELECT * FROM read_parquet('{root}/snapshot_lines.parquet')")
    got = job(spark, root).toPandas()
    got, expected = (f[got.columns].astype({"day": "datetime64[us]"} if "day" in key else {})
                     .sort_values(key, ignore_index=True) for f in (got, con.execute(sql).df()))
    assert len(got) > 0
    pd.testing.assert_frame_equal(got, expected, check_dtype=False, rtol=1e-9, atol=1e-9)


def _python_flatten(pages):
    """Page flattening with Python's json module, straight from the rules."""
    members = [("name", "name"), ("symbol", "code"), ("current", "price"), ("chg", "chg"),
               ("percent", "pct_chg"), ("current_year_percent", "ytd_pct"), ("volume", "volume"),
               ("amount", "amount"), ("turnover_rate", "turnover_rate"), ("pe_ttm", "pe_ttm"),
               ("dividend_yield", "dividend_yield"), ("market_capital", "market_cap")]
    out = Counter()
    for row in pages.itertuples(index=False):
        try:
            body = json.loads(row.body)
        except ValueError:
            continue
        data = body.get("data") if isinstance(body, dict) else None
        items = data.get("list") if isinstance(data, dict) else None
        if not isinstance(items, list):
            continue
        day = str(dt.datetime.fromtimestamp(row.epoch_s + 8 * 3600, dt.timezone.utc).date())
        for pos, item in enumerate(items):
            if not isinstance(item, dict):
                continue
            values = []
            for member, column in members:
                v = item.get(member)
                if column in ("name", "code"):
                    values.append(v if v is None or isinstance(v, str) else json.dumps(v))
                else:
                    numeric = isinstance(v, (int, float)) and not isinstance(v, bool)
                    values.append(_norm(float(v)) if numeric else None)
            out[(day, row.crawl_no, row.page, pos, *values, row.epoch_s)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_flattening_matches_python_json(spark, data_dir, folder):
    from quotelake.plans import ingest

    root = os.path.join(data_dir, folder)
    got = ingest.flatten_quote_pages(spark, root).toPandas()
    cols = list(got.columns)
    assert _rows(got, cols) == _python_flatten(pd.read_parquet(f"{root}/quote_pages.parquet"))
