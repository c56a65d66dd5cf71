"""Smaller queries: sources, union, tumbling windows, per-hash groups,
required keys, payload timestamps and the top-transactions list."""

import datetime as dt
import re
from collections import defaultdict

from pyspark.sql import functions as F

from coinflow.functions.payload_time import parse_payload_ts
from coinflow.plans import jobs
from tests import brute
from tests.helpers import assert_rows_match, close, naive_utc

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?Z?$")


def parse_text(text):
    """The written rule, directly."""
    if text is None:
        return None
    t = text.strip()
    m = ISO.match(t)
    if m:
        y, mo, d, h, mi, s, frac = m.groups()
        try:
            base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                               tzinfo=dt.timezone.utc)
        except ValueError:
            return None
        micros = int((frac[1:] + "000000")[:6]) if frac else 0
        return base + dt.timedelta(microseconds=micros)
    if t.isdigit() and t.isascii():
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=int(t))
    return None


def test_payload_timestamp_parse(spark, base):
    want = {}
    fields = {"transaction": "transaction_timestamp", "rate": "timestamp", "block": "block_timestamp"}
    for feed, col in fields.items():
        rows, _ = brute.decoded(base, feed)
        for r in rows:
            ts = parse_text(r[col])
            want[(feed, r["partition_id"], r["seq"])] = {
                "payload_text": r[col], "payload_ts": ts,
                "lag_seconds": None if ts is None else (r["arrival_ts"] - ts).total_seconds()}
    got = {(r.feed, r.partition_id, r.seq): r.asDict()
           for r in jobs.payload_timestamp_parse(spark, base).collect()}
    assert_rows_match(got, want, ("payload_text", "payload_ts", "lag_seconds"))


def test_payload_text_forms(spark):
    # Made-up timestamp texts, one per accepted or refused form.
    texts = ["2026-03-01T10:00:00", " 2026-03-01 10:00:00.5Z\t", "2026-03-01T10:00:00.123456Z",
             "1772700973", "2026-03-01", "2026-03-01T10:00", "", None, "2026-02-30T00:00:00",
             "2026-03-01T10:00:00.1234567", "17.5", "-5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_payload_ts(F.col("t")).alias("ts")).collect()]
    assert got == [naive_utc(parse_text(t)) for t in texts]


def test_required_keys_are_accepted_plus_bad_numbers(spark, base):
    got = jobs.filter_required_keys(spark, base)
    acc = (jobs.decode_transactions(spark, base).count() + jobs.decode_rates(spark, base).count()
           + jobs.decode_blocks(spark, base).count())
    bad = jobs.feed_rejects(spark, base).where(F.col("reason") == "bad_number").count()
    assert got.count() == acc + bad
    assert got.select("feed", "partition_id", "seq").distinct().count() == got.count()


def test_sources_union_and_windows(spark, base):
    for feed, fn in (("transaction", jobs.source_transactions), ("rate", jobs.source_rates),
                     ("block", jobs.source_blocks)):
        recs = brute.records(base, feed)
        got = {(r.partition_id, r.seq): r.value for r in fn(spark, base).collect()}
        assert got == {(r["partition_id"], r["seq"]): r["value"] for r in recs}
    tx, _ = brute.decoded(base, "transaction")
    rates, _ = brute.decoded(base, "rate")
    union = jobs.union_transactions_rates(spark, base)
    assert union.count() == len(tx) + len(rates)
    win = {(r.feed, r.partition_id, r.seq): (r.window_start, r.window_end)
           for r in jobs.tumbling_window(spark, base).collect()}
    for feed, rows in (("transaction", tx), ("rate", rates)):
        for r in rows:
            s = naive_utc(brute.floor_window(r["arrival_ts"]))
            assert win[(feed, r["partition_id"], r["seq"])] == (s, s + dt.timedelta(minutes=5))

    groups = defaultdict(list)
    for r in tx:
        groups[(naive_utc(brute.floor_window(r["arrival_ts"])), r["transaction_hash"])].append(r)
    want = {}
    for key, rows in groups.items():
        last = max(rows, key=brute.ord_key)
        want[key] = {"transaction_total_amount": last["transaction_total_amount"],
                     "nb_seen": len(rows), "last_arrival_ts": max(r["arrival_ts"] for r in rows)}
    got = {(r.window_start, r.transaction_hash): r.asDict()
           for r in jobs.window_dedup_last(spark, base).collect()}
    assert_rows_match(got, want, ("transaction_total_amount", "nb_seen", "last_arrival_ts"))


def test_top_transactions_euro(spark, base):
    tx, _ = brute.decoded(base, "transaction")
    rates, _ = brute.decoded(base, "rate")
    rate = brute.asof_rate(tx, rates)
    last = {}
    for r in sorted(tx, key=brute.ord_key):
        if r["transaction_hash"] is not None:
            last[r["transaction_hash"]] = r
    ranked = sorted(last.values(), key=lambda r: (
        -r["transaction_total_amount"] * rate[(r["partition_id"], r["seq"])],
        r["transaction_hash"].encode("utf-8")))[:100]
    got = jobs.top_transactions_euro(spark, base).orderBy("rank").collect()
    assert [g.rank for g in got] == list(range(1, len(ranked) + 1))
    for g, w in zip(got, ranked):
        assert g.transaction_hash == w["transaction_hash"]
        assert close(g.amount_euro, w["transaction_total_amount"] * rate[(w["partition_id"], w["seq"])])


def test_rate_glitches(spark, base):
    import math
    rates, _ = brute.decoded(base, "rate")
    by_hour = defaultdict(list)
    for r in rates:
        by_hour[int(r["arrival_ts"].timestamp() // 3600)].append(r["rate"])
    want = {}
    for r in rates:
        h = int(r["arrival_ts"].timestamp() // 3600)
        around = sorted(v for k in (h - 1, h, h + 1) for v in by_hour.get(k, []))
        if len(around) < 3:
            continue
        median = around[math.ceil(0.5 * len(around)) - 1]
        ratio = r["rate"] / median
        if ratio >= 10 or ratio <= 0.1:
            want[(r["partition_id"], r["seq"])] = {"median_rate": median, "ratio": ratio}
    got = {(r.partition_id, r.seq): r.asDict() for r in jobs.rate_glitches(spark, base).collect()}
    assert_rows_match(got, want, ("median_rate", "ratio"))


def test_pool_name_variants(spark, base):
    blocks, _ = brute.decoded(base, "block")
    spell = defaultdict(lambda: defaultdict(int))
    for b in brute.block_dedup(blocks):
        if b["foundBy"] is not None:
            spell[brute.normal(b["foundBy"])][b["foundBy"]] += 1
    want = {k: (len(v), sum(v.values()), sorted(v)) for k, v in spell.items() if len(v) >= 2}
    got = {r.miner: (r.spellings, r.blocks, r.names)
           for r in jobs.pool_name_variants(spark, base).collect()}
    assert got == want
