"""Token parsing, exact rounding and labels."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.functions.numbers import (
    parse_integer,
    parse_number,
    round_half_even,
    round_half_even_array,
    round_scaled_half_even,
    shortest_label,
)

TRICKY = [0.075, 0.125, 2.675, 0.0005, -0.0005, 0.005, -2.5, 1.005, 0.0, -0.0, 1e15,
          123456.785, 0.045, 1.115, -1.115, 8.325, 99.995]


def test_round_half_even_matches_python_on_ties(spark):
    df = spark.createDataFrame([(v,) for v in TRICKY], "x double")
    rows = df.select("x", round_half_even("x", 2).alias("r2"),
                     round_half_even("x", 3).alias("r3")).collect()
    for r in rows:
        assert r.r2 == round(r.x, 2)
        assert r.r3 == round(r.x, 3)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
    st.integers(-10**7, 10**7).map(lambda i: i / 2000),
    st.tuples(st.integers(1, 10**6), st.integers(1, 10**8)).map(lambda t: t[0] / t[1] * 100),
), min_size=1, max_size=40))
def test_round_half_even_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [round(v, 2) + 0.0 for v in values]
    assert list(round_half_even_array(values, 2)) == [round(v, 2) + 0.0 for v in values]


def test_scaled_rounding_is_numpy_rule(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (1.0,)], "x double")
    got = [r[0] for r in df.select(round_scaled_half_even("x", 2)).collect()]
    assert got == [round(0.125 * 100) / 100, round(0.135 * 100) / 100, 1.0]


def test_token_patterns(spark):
    tokens = ["12", "-3.5", "+.5", "1e5", "2.5E-3", "12.", "", "n/a", "--", "inf", "1,2", " 1"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    rows = df.select("t", parse_number(F.col("t")).alias("n"),
                     parse_integer(F.col("t")).alias("i")).collect()
    nums = {r.t: r.n for r in rows}
    ints = {r.t: r.i for r in rows}
    assert nums["12"] == 12.0 and nums["-3.5"] == -3.5 and nums["+.5"] == 0.5
    assert nums["1e5"] == 1e5 and math.isclose(nums["2.5E-3"], 0.0025) and nums["12."] == 12.0
    for bad in ["", "n/a", "--", "inf", "1,2", " 1"]:
        assert nums[bad] is None
    assert ints["12"] == 12 and ints["12."] is None and ints["-3.5"] is None


def test_shortest_label(spark):
    df = spark.createDataFrame([(2.0,), (-12.5,), (0.333,), (-0.0,), (0.001,)], "x double")
    assert [r[0] for r in df.select(shortest_label(F.col("x"))).collect()] == \
        ["2.0", "-12.5", "0.333", "0.0", "0.001"]


def test_exchange_clock_ignores_session_time_zone(spark):
    from quotelake.functions.clock import exchange_day, seconds_of_day

    # 2024-03-11 23:59:59 and 2024-03-12 00:00:00 on the UTC+8 exchange clock.
    df = spark.createDataFrame([(1710172799,), (1710172800,), (0,)], "e long")
    expected = [("2024-03-11", 86399), ("2024-03-12", 0), ("1970-01-01", 28800)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(exchange_day("e").alias("d"), seconds_of_day("e").alias("s")).collect()
            assert [(str(r.d), r.s) for r in rows] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
