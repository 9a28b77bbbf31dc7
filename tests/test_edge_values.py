"""Values at the edge of what feeds hold: far times, huge prices, text after JSON, late records."""

import datetime
import json

from pyspark.sql import functions as F

from quotelake.functions.clock import exchange_day, seconds_of_day
from quotelake.operators.daily import name_day_stats
from quotelake.schema import FEED_SCHEMA
from quotelake.sources import feeds
from quotelake.streaming import jobs

NOON = 1710129600  # 2024-03-11 12:00 on the exchange clock


def line(time, price="10.0"):
    return f"N,SH600000,{price},0,0,0,1,1,1,1,1,1,{time}\n"


def records(spark, values, stamps=None):
    stamps = stamps or [datetime.datetime(2024, 3, 11, 4)] * len(values)
    rows = [(None, v.encode(), "quote_ticks", 0, k, s, 0) for k, (v, s) in enumerate(zip(values, stamps))]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_clock_has_no_range_limit(spark):
    times = [NOON, -1, -28801, NOON * 1000]
    rows = spark.createDataFrame([(t,) for t in times], "t long").select(
        exchange_day("t").isNotNull(), seconds_of_day("t"), F.when(F.col("t") < 1e11, exchange_day("t"))).collect()
    assert [r[1] for r in rows] == [(t + 28800) % 86400 for t in times]
    assert all(r[0] for r in rows)
    assert [r[2] for r in rows[:3]] == [datetime.date(2024, 3, 11), datetime.date(1970, 1, 1), datetime.date(1969, 12, 31)]


def test_valid_and_rejected_records_are_disjoint_and_complete(spark):
    good = json.dumps({"value": line(NOON)})
    values = [good, good + " xyz", good + "," + good, good + "]", json.dumps({"value": line("9" * 20)}),
              json.dumps({"value": line(f"{NOON}\r")}), "[1]", "7", "", '{"value": 5}', '{"other": "x"}']
    table = records(spark, values)
    valid = {r.offset for r in feeds.valid_ticks(feeds.decode_records(table)).collect()}
    rejected = [r.offset for r in feeds.quarantine_records(table).collect()]
    assert valid == {0}
    assert sorted(rejected) == list(range(1, len(values)))


def test_mean_counts_a_price_beyond_the_exact_sum(spark):
    rows = [("d", 1, "N", "SH600000", p, t, NOON) for p, t in ((10.0, "10.0"), (1e21, "1e21"))]
    ticks = spark.createDataFrame(rows, "day string, crawl_no int, name string, code string, price double, price_token string, epoch_s long")
    assert name_day_stats(ticks).first().avg == 5e20


def test_stream_keeps_late_records_and_drops_late_copies(spark, tmp_path):
    hour = datetime.timedelta(hours=1)
    now = datetime.datetime(2024, 3, 11, 12)
    table = records(spark, [json.dumps({"value": line(NOON + k)}) for k in range(6)], [now, now, now, now - 2 * hour, now - 2 * hour, now - 3 * hour])
    source = str(tmp_path / "topic")
    for part in ("offset in (0, 1, 5)", "offset = 2", "offset in (3, 4, 5)"):  # 5 comes again, three hours behind
        table.where(part).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(table.schema).parquet(source)
        jobs.run_archive(stream, str(tmp_path / "job"))
    kept = [r.offset for r in jobs.archived_ticks(spark, str(tmp_path / "job")).collect()]
    assert sorted(kept) == list(range(6))
