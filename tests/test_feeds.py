"""Topic records: decoding both envelope forms, quarantine, relay, redeliveries."""

from __future__ import annotations

import datetime as dt
import json

from conftest import feed_frame, quote_line, record, relay, replay
from quotelake.operators.turnover import turnover_inputs
from quotelake.sources import feeds

T0 = 1710120600
GOOD = quote_line("澜衡金控", "SH999901", 12.68, T0)


def _records(spark):
    # Invented records covering each rule; the GBK bytes stand for a
    # collector line written in another encoding.
    escaped = json.dumps({"value": GOOD + "\n"}, ensure_ascii=True)
    rows = [
        record(relay(GOOD), offset=0, key=b"key"),
        record(escaped, offset=1),
        record(replay(GOOD).encode("utf-8"), offset=2),
        record(None, offset=3),
        record("not json", offset=4),
        record(json.dumps({"value": 5}), offset=5),
        record(replay("aaa,bbb,12,1710120000"), offset=6),
        record(replay(quote_line("甲", "SH1", "n/a", T0)), offset=7),
        record(replay(quote_line("甲", "SH1", 1.0, "17x")), offset=8),
        record(replay(quote_line("甲", "SH1", 1.0, T0, pe="")), offset=9),
        record(replay(quote_line("甲", "SH1", 1.0, 0)), offset=10),
        record(replay(quote_line("甲", "SH1", 1.0, T0).replace(",10000.0,", ",--,")), offset=11),
        record(relay(GOOD), offset=0, key=b"key"),  # the first record captured twice
        record("[1, 2]", offset=12),
        record("华信".encode("gbk") + b",SH2", offset=13),
    ]
    return feed_frame(spark, rows)


def test_decode_and_validate(spark):
    recs = feeds.distinct_records(_records(spark))
    decoded = {r.offset: r for r in feeds.decode_records(recs).collect()}
    assert sorted(decoded) == [0, 1, 2, 9, 10, 11]
    assert decoded[0].name == "澜衡金控" and decoded[1].name == "澜衡金控"
    assert decoded[0].price == 12.68 and decoded[0].epoch_s == T0 and decoded[0].complete
    assert not decoded[9].complete and decoded[11].amount is None and decoded[11].complete
    valid = {r.offset: r for r in feeds.valid_ticks(feeds.decode_records(recs)).collect()}
    assert sorted(valid) == [0, 1, 2, 11]
    assert str(valid[0].day) == "2024-03-11"


def test_only_text_members_hold_quotes(spark):
    # Made-up envelopes whose member is no text but has the 13 fields of a quote.
    fields = GOOD.split(",")
    members = [fields, [*fields[:2], *map(float, fields[2:12]), T0], dict(enumerate(fields)), {"value": GOOD}, [GOOD], T0, True, None]
    rows = [record(json.dumps({"value": m}), offset=i) for i, m in enumerate(members)] + [record(replay(GOOD) + " 1", offset=98),
                                                                                          record(replay(GOOD), offset=99)]
    assert [r.offset for r in feeds.decode_records(feed_frame(spark, rows)).collect()] == [99]


def test_copies_are_sorted_once(spark):
    records = feeds.distinct_records(_records(spark))
    plan = records._jdf.queryExecution().sparkPlan().toString()
    executed = records._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and executed.count("Exchange hashpartitioning") == 1
    assert executed.index("Exchange hashpartitioning") > executed.rindex("Aggregate")


def test_quarantine_reasons(spark):
    recs = feeds.distinct_records(_records(spark))
    reasons = {r.offset: r.reason for r in feeds.quarantine_records(recs).collect()}
    assert reasons == {3: "null_value", 4: "not_json", 5: "not_json", 6: "field_count",
                       7: "price", 8: "time", 9: "empty_field", 10: "zero_time",
                       12: "not_json", 13: "not_json"}
    values = {r.offset: r.value for r in feeds.quarantine_records(recs).collect()}
    assert values[3] is None and values[13] == ("华信".encode("gbk") + b",SH2").decode("utf-8", "replace")


def test_relay_envelope_round_trip(spark):
    rows = [record(GOOD + "\n", partition=1, offset=7, topic="crawl_lines"),
            record("华信".encode("gbk") + b",x\n", partition=2, offset=8, topic="crawl_lines"),
            record(None, partition=3, offset=9, topic="crawl_lines")]
    out = {r.src_offset: r for r in feeds.relay_envelopes(feed_frame(spark, rows)).collect()}
    first = json.loads(out[7].value)
    assert first == {"topic": "crawl_lines", "partition": 1, "offset": 7, "value": GOOD + "\n"}
    assert bytes(out[7].key) == b"key"
    assert json.loads(out[8].value)["value"] == ("华信".encode("gbk") + b",x\n").decode("utf-8", "replace")
    assert json.loads(out[9].value) == {"topic": "crawl_lines", "partition": 3, "offset": 9, "value": None}
    # The relayed envelope decodes back to the same tick.
    relayed = feed_frame(spark, [record(out[7].value, offset=0)])
    assert feeds.decode_records(relayed).first().price == 12.68


def test_replay_envelope(spark):
    df = spark.createDataFrame([(GOOD,), ("a,,b",)], "line string")
    values = [json.loads(r[0])["value"] for r in df.select(feeds.replay_envelope(df.line)).collect()]
    assert values == [GOOD + "\n", "a,,b\n"]


def test_redeliveries(spark):
    ts = dt.datetime(2024, 3, 11, 1, 30, tzinfo=dt.timezone.utc)
    later = ts + dt.timedelta(seconds=5)
    rows = [record(replay(GOOD), partition=1, offset=5, ts=later),
            record(replay(GOOD), partition=0, offset=9, ts=ts),
            record(replay(GOOD), partition=0, offset=9, ts=ts),  # captured twice
            record(None, partition=0, offset=10, ts=ts),
            record(None, partition=0, offset=11, ts=ts),
            record("other", partition=2, offset=1, ts=ts)]
    out = {(r.partition, r.offset): r.copies
           for r in feeds.collapse_redeliveries(feeds.distinct_records(feed_frame(spark, rows))).collect()}
    assert out == {(0, 9): 2, (0, 10): 1, (0, 11): 1, (2, 1): 1}


def test_filters_on_ticks_do_not_parse_records_again(spark, capsys):
    inputs = turnover_inputs(feeds.valid_ticks(feeds.decode_records(_records(spark))))
    inputs.explain()
    assert capsys.readouterr().out.count("parseJson") == 1
