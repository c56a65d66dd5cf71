"""Traffic between blocks, receipts of addresses, glitches and late windows, against plain Python."""

import bisect
import datetime as dt
import json
import math
import statistics
from collections import defaultdict

import pytest

from coinflow.operators import corrections, receipts
from coinflow.plans import corrections as jobs_after
from coinflow.plans import jobs, tables
from coinflow.schemas import INDEX_ACTION_SCHEMA
from tests import brute
from tests.helpers import assert_rows_match, naive_utc


@pytest.fixture(scope="module")
def decoded(base):
    return {feed: brute.decoded(base, feed)[0] for feed in brute.TABLES}


def test_traffic_between_blocks(spark, base, decoded):
    blocks = sorted(brute.block_dedup(decoded["block"]), key=brute.ord_key)
    times = [b["arrival_ts"] for b in blocks]
    since = defaultdict(list)
    for t in sorted(decoded["transaction"], key=brute.ord_key):
        at = bisect.bisect_left(times, t["arrival_ts"])
        since[at].append(t)
    rate = brute.asof_rate(blocks, decoded["rate"])
    want = {}
    for k in [*range(len(blocks)), *([len(blocks)] if len(blocks) in since else [])]:
        b = blocks[k] if k < len(blocks) else {"partition_id": None, "seq": None, "arrival_ts": None, "foundBy": None}
        total = math.fsum({t["transaction_hash"]: t["transaction_total_amount"] for t in since[k]}.values())
        key = b["partition_id"], b["seq"]
        want[key] = dict(b, nb_transaction=len(since[k]), total_amount=total, total_amount_euro=total * rate[key] if key in rate else None)
    rows = jobs.traffic_between_blocks(spark, base).collect()
    assert len(rows) == len(want) and sum(r.nb_transaction for r in rows) == len(decoded["transaction"])
    assert_rows_match({(r.partition_id, r.seq): r.asDict() for r in rows}, want,
                      ("arrival_ts", "foundBy", "nb_transaction", "total_amount", "total_amount_euro"))


def plain_receipts(recs, rates):
    last = {}
    for r in sorted(recs, key=brute.ord_key):
        reason, obj = brute.classify("transaction", r["value"])
        if not reason and obj["transaction_hash"] is not None:
            last[brute.as_text(obj["transaction_hash"])] = dict(r, out=obj.get("out"))
    rate = brute.asof_rate(last.values(), rates)
    want = defaultdict(lambda: [0, 0, 0, 0.0])
    for r in last.values():
        own = [e for e in r["out"] if isinstance(e, dict) and isinstance(e.get("addr"), str) and type(e.get("value")) in (int, float)
               and e["value"] == int(e["value"])] if isinstance(r["out"], list) else []
        for a in {e["addr"] for e in own}:
            want[a][0] += 1
        for e in own:
            want[e["addr"]][1] += 1
            want[e["addr"]][2] += int(e["value"])
            want[e["addr"]][3] += e["value"] / 1e8 * rate[r["partition_id"], r["seq"]]
    return {a: {"transactions": n, "payments": p, "received": v / 1e8, "received_euro": e} for a, (n, p, v, e) in want.items()}


COLUMNS = ("transactions", "payments", "received", "received_euro")


def test_address_receipts(spark, base, decoded):
    got = {r.address: r.asDict() for r in jobs.address_receipts(spark, base).collect()}
    assert_rows_match(got, plain_receipts(brute.records(base, "transaction"), decoded["rate"]), COLUMNS)


def test_wrong_payments_are_skipped_one_by_one(spark):
    # Made-up payment lists with entries of every wrong kind.
    outs = ['[{"addr":"a","value":5},{"addr":7,"value":8},{"addr":"a","value":"8"},3,null,[1],"x",{"addr":"a"},{"value":4},{"addr":null,"value":1}]',
            '[{"addr":"z","value":1.5,"addr":"b","value":7},{"addr":"b","value":1.5},{"addr":" b","value":-2},{"addr":"","value":2100000000000000}]',
            '{"addr":"a","value":5}', "null", '"n/a"', "[]", "7"]
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    recs = [{"partition_id": 0, "seq": i, "arrival_ts": at, "value": '{"transaction_total_amount":1,"transaction_hash":"h%d","transaction_timestamp":"t","out":%s}' % (i, o)}
            for i, o in enumerate(outs)]
    recs.append(dict(recs[0], seq=99, value='{"transaction_total_amount":1,"transaction_hash":"h9","transaction_timestamp":"t"}'))
    df = spark.createDataFrame([tuple(r.values()) for r in recs], "partition_id int, seq long, arrival_ts timestamp, value string")
    rates = spark.createDataFrame([(0, 0, at, 10.0)], "partition_id int, seq long, arrival_ts timestamp, rate double")
    got = {r.address: r.asDict() for r in receipts.address_receipts(df, rates).collect()}
    assert_rows_match(got, plain_receipts(recs, [{"partition_id": 0, "seq": 0, "arrival_ts": at, "rate": 10.0}]), COLUMNS)
    assert set(got) == {"a", "b", " b", ""}


def test_glitch_revaluation(spark, base, decoded):
    by_hour = defaultdict(list)
    for r in decoded["rate"]:
        for k in (-1, 0, 1):
            by_hour[brute.hour_of(r["arrival_ts"]) + dt.timedelta(hours=k)].append(r["rate"])
    medians = {h: statistics.median(x) for h, x in by_hour.items()}
    clean = [r for r in decoded["rate"] for m in [medians[brute.hour_of(r["arrival_ts"])]]
             if not (m > 0 and (r["rate"] >= 10 * m or r["rate"] <= m / 10))]
    want = {}
    both = [brute.transaction_stats(decoded["transaction"], rates) for rates in (decoded["rate"], clean)]
    for start, row in both[0].items():
        euro = both[1].get(start, {"transaction_total_amount_euro": 0.0})["transaction_total_amount_euro"]
        if euro != row["transaction_total_amount_euro"]:
            want["window", naive_utc(start), None, None] = {"amount": row["transaction_total_amount"],
                                                 "published_euro": row["transaction_total_amount_euro"], "clean_euro": euro}
    rate, right = (brute.asof_rate(decoded["block"], rates) for rates in (decoded["rate"], clean))
    for b in decoded["block"]:
        key = b["partition_id"], b["seq"]
        if rate[key] * b["block_reward"] != right[key] * b["block_reward"]:
            want["block", naive_utc(b["arrival_ts"]), *key] = {"amount": b["block_reward"], "published_euro": rate[key] * b["block_reward"],
                                                    "clean_euro": right[key] * b["block_reward"]}
    rows = jobs_after.glitch_revaluation(spark, base).collect()
    assert_rows_match({(r.kind, naive_utc(r.arrival_ts), r.partition_id, r.seq): r.asDict() for r in rows}, want, ("amount", "published_euro", "clean_euro"))


def test_a_glitch_changes_a_window_and_a_block(spark):
    # Made-up rates: the third is a glitch, and closes its window.
    at = lambda m: dt.datetime(2026, 3, 1, 10, m)
    ids = "partition_id int, seq long, arrival_ts timestamp"
    rates = spark.createDataFrame([(0, i, at(m), r) for i, (m, r) in enumerate([(1, 100.0), (6, 110.0), (8, 9000.0), (12, 105.0)])], f"{ids}, rate double")
    flagged = corrections.flag_glitches(rates)
    assert [r.seq for r in flagged.where("glitch").collect()] == [2]
    tx = spark.createDataFrame([(0, 0, at(7), 2.0, "h", "t"), (0, 1, at(13), 1.0, "h", "t")],
                               f"{ids}, transaction_total_amount double, transaction_hash string, transaction_timestamp string")
    blocks = spark.createDataFrame([(0, 5, at(9), 3.0), (0, 6, at(13), 3.0)], f"{ids}, block_reward double")
    got = {(r.kind, r.seq): (r.amount, r.published_euro, r.clean_euro) for r in corrections.glitch_revaluation(tx, blocks, flagged).collect()}
    assert got == {("window", None): (2.0, 18000.0, 220.0), ("block", 5): (3.0, 27000.0, 330.0)}


def test_late_window_repair(spark, base, decoded, tmp_path):
    counts = defaultdict(lambda: {"late_transactions": 0, "late_rates": 0})
    for feed in ("transaction", "rate"):
        late = {k for k, seconds in brute.late_arrivals(brute.records(base, feed)).items() if seconds > 600}
        for r in decoded[feed]:
            if (r["partition_id"], r["seq"]) in late:
                counts[brute.floor_window(r["arrival_ts"])][f"late_{feed}s"] += 1
    stats = brute.transaction_stats(decoded["transaction"], decoded["rate"])
    want = {naive_utc(w): {**stats[w], **n} for w, n in counts.items()}
    paths = {"actions_path": str(tmp_path / "actions"), "repairs_path": str(tmp_path / "repairs")}
    for _ in range(2):
        rows = jobs_after.late_window_repair(spark, base, **paths).collect()
        assert len(rows) == len(want)
        assert_rows_match({naive_utc(r.window_start): r.asDict() for r in rows}, want, next(iter(want.values()), ()))
        actions = tables.read_current(spark, paths["actions_path"], INDEX_ACTION_SCHEMA).collect()
        published = {r.id: json.loads(r.document) for r in jobs.index_actions(spark, base).collect()}
        assert len(actions) == len(want) and all(json.loads(r.document) == published[r.id] for r in actions)
