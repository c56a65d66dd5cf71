"""Decoding and rejects against a plain-Python decoder on the whole tables."""

import pytest
from pyspark.sql import Row

from coinflow.operators import decode
from coinflow.plans import inputs
from tests import brute
from tests.helpers import assert_rows_match

COLUMNS = {
    "transaction": ("arrival_ts", "transaction_total_amount", "transaction_hash",
                    "transaction_timestamp"),
    "rate": ("arrival_ts", "rate", "timestamp"),
    "block": ("arrival_ts", "foundBy", "block_timestamp", "block_reward", "block_hash"),
}


@pytest.mark.parametrize("feed", ["transaction", "rate", "block"])
def test_decode_and_rejects_match_plain_python(spark, base, feed):
    recs = inputs.records(spark, base, feed)
    got = {(r.partition_id, r.seq): r.asDict() for r in decode.decode(recs, feed).collect()}
    want_rows, want_rejects = brute.decoded(base, feed)
    want = {(r["partition_id"], r["seq"]): r for r in want_rows}
    assert_rows_match(got, want, COLUMNS[feed])
    got_rej = {(r.partition_id, r.seq): r.asDict() for r in decode.rejects(recs, feed).collect()}
    want_rej = {(r["partition_id"], r["seq"]): r for r in want_rejects}
    assert_rows_match(got_rej, want_rej, ("feed", "value", "reason"))
    distinct = recs.dropDuplicates(["partition_id", "seq"]).count()
    assert len(got) + len(got_rej) == distinct


# Made-up messages covering each decoding rule.
CASES = [
    ('{"rate":1.5,"timestamp":"t"}', None, 1.5, "t"),
    ('{"rate":1.5,"timestamp":"t","x":[1]}', None, 1.5, "t"),
    ('{"rate":1e3,"timestamp":"t"}', None, 1000.0, "t"),
    ('{"rate":1.5,"timestamp":null}', None, 1.5, None),
    ('{"rate":1.5,"rate":2.5,"timestamp":"t"}', None, 2.5, "t"),
    ('{"rate":2,"timestamp":"t"}', None, 2.0, "t"),
    ('{"rate":1.5,"timestamp":17}', None, 1.5, "17"),
    ('{"rate":1.5,"timestamp":"t"} x', None, 1.5, "t"),
    ('{"rate":null,"timestamp":"t"}', "bad_number", None, None),
    ('{"rate":"1.5","timestamp":"t"}', "bad_number", None, None),
    ('{"rate":1.5,"timestamp":"t","rate":"x"}', "bad_number", None, None),
    ('{"rate":1.5,"rate":"1.5","timestamp":"t"}', "bad_number", None, None),
    ('{"rate":1.5,"timestamp":1772700973.5}', None, 1.5, "1772700973.5"),
    ('{"rate":true,"timestamp":"t"}', "bad_number", None, None),
    ('{"timestamp":"t"}', "missing_key", None, None),
    ("{}", "missing_key", None, None),
    ('{"Rate":1.5,"timestamp":"t"}', "missing_key", None, None),
    ('{"rate":1.5', "malformed", None, None),
    ("{'rate':1.5,'timestamp':'t'}", "malformed", None, None),
    ('{"rate":NaN,"timestamp":"t"}', "malformed", None, None),
    ("", "malformed", None, None),
    ('[{"rate":1.5,"timestamp":"t"}]', "malformed", None, None),
    ("42", "malformed", None, None),
    ("null", "malformed", None, None),
    (None, "malformed", None, None),
]


def test_rate_decoding_rules(spark):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [Row(partition_id=0, seq=i, arrival_ts=ts, value=v) for i, (v, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "partition_id int, seq long, arrival_ts timestamp, value string")
    classified = decode.classified_records(df, "rate")
    ok = {r.seq: r for r in decode.accepted(classified, "rate").collect()}
    bad = {r.seq: r.reason for r in decode.rejected(classified, "rate").collect()}
    for i, (_v, reason, rate, text) in enumerate(CASES):
        if reason is None:
            assert i in ok and ok[i].rate == rate and ok[i].timestamp == text, i
        else:
            assert bad.get(i) == reason, (i, bad.get(i))


def test_copies_count_once(spark):
    # Made-up records: one good and one bad message, each archived twice.
    import datetime as dt
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    v = '{"rate":1.5,"timestamp":"t"}'
    df = spark.createDataFrame([(0, 1, ts, v), (0, 1, ts, v), (0, 2, ts, "x"), (0, 2, ts, "x")],
                               "partition_id int, seq long, arrival_ts timestamp, value string")
    assert decode.decode_rates(df).count() == 1
    assert decode.rejects(df, "rate").count() == 1
