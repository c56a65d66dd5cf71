"""As-of valuation, block reports and order-based questions against
plain-Python versions, on the whole small tables."""

import datetime as dt

from coinflow.plans import jobs
from tests import brute
from tests.helpers import assert_rows_match, close, naive_utc


def _keyed(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict()
            for r in df.collect()}


def test_block_stats(spark, base):
    blocks, _ = brute.decoded(base, "block")
    rates, _ = brute.decoded(base, "rate")
    rate = brute.asof_rate(blocks, rates)
    want = {(b["partition_id"], b["seq"]): {
        "foundBy": b["foundBy"], "block_reward": b["block_reward"],
        "block_reward_euro": b["block_reward"] * rate[(b["partition_id"], b["seq"])],
        "block_timestamp": b["block_timestamp"]} for b in blocks}
    got = _keyed(jobs.block_stats(spark, base), "partition_id", "seq")
    assert_rows_match(got, want, ("foundBy", "block_reward", "block_reward_euro",
                                  "block_timestamp"))


def test_transaction_euro_asof(spark, base):
    tx, _ = brute.decoded(base, "transaction")
    rates, _ = brute.decoded(base, "rate")
    rate = brute.asof_rate(tx, rates)
    want = {(t["partition_id"], t["seq"]): {
        "rate": rate[(t["partition_id"], t["seq"])],
        "amount_euro": t["transaction_total_amount"] * rate[(t["partition_id"], t["seq"])]}
        for t in tx}
    got = _keyed(jobs.transaction_euro_asof(spark, base), "partition_id", "seq")
    assert_rows_match(got, want, ("rate", "amount_euro"))


def test_asof_ties_count_the_rate_at_the_same_instant(spark):
    """Made-up blocks and rates: a tie, a gap across windows and a repeat."""
    from coinflow.operators import blocks as ops
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    b = spark.createDataFrame(
        [(0, 12, t0 + dt.timedelta(seconds=30), "p1", "x", 12.5, "h"),
         (0, 13, t0 + dt.timedelta(minutes=1), "p2", "x", 12.5, "h2"),
         (0, 14, t0 + dt.timedelta(minutes=7), "p1", "x", 12.5, "h3"),
         (0, 15, t0 + dt.timedelta(hours=3), "p3", "x", 6.25, "h4"),
         (0, 16, t0 + dt.timedelta(hours=3, seconds=1), "p3", "x", 6.25, "h4")],
        "partition_id int, seq long, arrival_ts timestamp, foundBy string, "
        "block_timestamp string, block_reward double, block_hash string")
    r = spark.createDataFrame(
        [(0, 2, t0 + dt.timedelta(minutes=1), 100.0, "R1"),
         (0, 6, t0 + dt.timedelta(minutes=4, seconds=59), 200.0, "R2"),
         (0, 8, t0 + dt.timedelta(minutes=11), 300.0, "R3"),
         (0, 9, t0 + dt.timedelta(minutes=20, seconds=30), 10.0, "R4")],
        "partition_id int, seq long, arrival_ts timestamp, rate double, timestamp string")
    got = {row.seq: row.block_reward_euro
           for row in ops.block_stats(b, r, bucket_seconds=300).collect()}
    assert got == {12: 0.0, 13: 1250.0, 14: 2500.0, 15: 62.5, 16: 62.5}


def test_block_dedup_and_pool_reports(spark, base):
    blocks, _ = brute.decoded(base, "block")
    rates, _ = brute.decoded(base, "rate")
    distinct = brute.block_dedup(blocks)
    got = _keyed(jobs.block_dedup(spark, base), "partition_id", "seq")
    want = {(b["partition_id"], b["seq"]): b for b in distinct}
    assert_rows_match(got, want, ("announcements", "block_hash", "foundBy"))

    rate = brute.asof_rate(distinct, rates)
    per_miner = {}
    for b in distinct:
        m = brute.normal(b["foundBy"])
        e = per_miner.setdefault(m, {"blocks": 0, "reward": 0.0, "reward_euro": 0.0,
                                     "first_arrival_ts": b["arrival_ts"],
                                     "last_arrival_ts": b["arrival_ts"]})
        e["blocks"] += 1
        e["reward"] += b["block_reward"]
        e["reward_euro"] += b["block_reward"] * rate[(b["partition_id"], b["seq"])]
        e["first_arrival_ts"] = min(e["first_arrival_ts"], b["arrival_ts"])
        e["last_arrival_ts"] = max(e["last_arrival_ts"], b["arrival_ts"])
    got = _keyed(jobs.miner_rewards(spark, base), "miner")
    assert_rows_match(got, per_miner, ("blocks", "reward", "reward_euro", "first_arrival_ts",
                                       "last_arrival_ts"))

    running, cum = {}, {}
    for b in sorted(distinct, key=brute.ord_key):
        m = brute.normal(b["foundBy"])
        r, e = running.get(m, (0.0, 0.0))
        r += b["block_reward"]
        e += b["block_reward"] * rate[(b["partition_id"], b["seq"])]
        running[m] = (r, e)
        cum[(b["partition_id"], b["seq"])] = {"miner": m, "cum_reward": r, "cum_reward_euro": e}
    got = _keyed(jobs.miner_cumulative_rewards(spark, base), "partition_id", "seq")
    assert_rows_match(got, cum, ("miner", "cum_reward", "cum_reward_euro"))

    per_day = {}
    for b in distinct:
        d = brute.day_of(b["arrival_ts"])
        e = per_day.setdefault(d, {"blocks": 0, "reward": 0.0, "reward_euro": 0.0,
                                   "unvalued_blocks": 0})
        x = rate[(b["partition_id"], b["seq"])]
        e["blocks"] += 1
        e["reward"] += b["block_reward"]
        e["reward_euro"] += b["block_reward"] * x
        earlier = [r for r in rates if r["arrival_ts"] <= b["arrival_ts"]]
        e["unvalued_blocks"] += int(not earlier)
    got = _keyed(jobs.block_rewards_daily(spark, base), "day")
    assert_rows_match(got, per_day, ("blocks", "reward", "reward_euro", "unvalued_blocks"))

    share = {}
    for b in distinct:
        key = (brute.day_of(b["arrival_ts"]), brute.normal(b["foundBy"]))
        share[key] = share.get(key, 0) + 1
    got = _keyed(jobs.miner_daily_share(spark, base), "day", "miner")
    assert set(got) == set(share)
    for (day, miner), n in share.items():
        day_total = sum(v for (d, _m), v in share.items() if d == day)
        higher = sorted({v for (d, _m), v in share.items() if d == day and v > n})
        row = got[(day, miner)]
        assert row["blocks"] == n and close(row["share"], n / day_total)
        assert row["rank"] == len(higher) + 1


def test_block_intervals(spark, base):
    blocks, _ = brute.decoded(base, "block")
    distinct = brute.block_dedup(blocks)
    prev = brute.previous_arrival(distinct)
    got = _keyed(jobs.block_intervals(spark, base), "partition_id", "seq")
    assert set(got) == set(prev)
    for key, p in prev.items():
        b = next(x for x in distinct if (x["partition_id"], x["seq"]) == key)
        want = None if p is None else (b["arrival_ts"] - p).total_seconds()
        assert close(got[key]["gap_seconds"], want), key


def test_late_arrivals_and_offset_gaps(spark, base):
    late = {}
    gaps = set()
    for feed in ("transaction", "rate", "block"):
        recs = brute.records(base, feed)
        for (part, seq), secs in brute.late_arrivals(recs).items():
            late[(feed, part, seq)] = {"lateness_seconds": secs}
        gaps |= {(feed, *g) for g in brute.offset_gaps(recs)}
    got = _keyed(jobs.late_arrivals(spark, base), "feed", "partition_id", "seq")
    assert_rows_match(got, late, ("lateness_seconds",))
    got_gaps = {(r.feed, r.partition_id, r.gap_first, r.gap_last, r.missing)
                for r in jobs.offset_gaps(spark, base).collect()}
    assert got_gaps == gaps


def test_rate_outages_and_sessions(spark, base):
    rates, _ = brute.decoded(base, "rate")
    want = {naive_utc(k): v for k, v in brute.rate_outages(rates).items()}
    got = {r.outage_start: (r.outage_end, r.silent_seconds)
           for r in jobs.rate_outages(spark, base).collect()}
    assert set(got) == set(want)
    for k, (end, secs) in want.items():
        assert got[k][0] == naive_utc(end) and close(got[k][1], secs)

    tx, _ = brute.decoded(base, "transaction")
    want = {naive_utc(k): (naive_utc(v[0]), v[1], v[2]) for k, v in brute.sessions(tx).items()}
    got = {r.session_start: (r.session_end, r.records, r.distinct_hashes)
           for r in jobs.transaction_activity_sessions(spark, base).collect()}
    assert got == want


def test_daily_opening_rate(spark, base):
    rates, _ = brute.decoded(base, "rate")
    s = sorted(rates, key=brute.ord_key)
    first, last = brute.day_of(s[0]["arrival_ts"]), max(brute.day_of(r["arrival_ts"]) for r in s)
    got = _keyed(jobs.daily_opening_rate(spark, base), "day")
    day = first
    while day <= last:
        midnight = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        before = [r for r in s if r["arrival_ts"] < midnight]
        want_rate = before[-1]["rate"] if before else None
        n = sum(1 for r in s if brute.day_of(r["arrival_ts"]) == day)
        assert close(got[day]["opening_rate"], want_rate), day
        assert got[day]["rates_in_day"] == n
        day += dt.timedelta(days=1)
    assert len(got) == (last - first).days + 1


def test_asof_does_not_depend_on_bucket_length(spark, base):
    from coinflow.operators.asof import asof_last_value
    from coinflow.plans import inputs
    tx = inputs.transactions(spark, base).select("partition_id", "seq", "arrival_ts")
    rates = inputs.rates(spark, base)
    results = [asof_last_value(tx, rates, "rate", "rate", bucket_seconds=b)
               for b in (60, 300, 3600, 86400, 30 * 86400)]
    for other in results[1:]:
        assert results[0].exceptAll(other).count() == 0
        assert other.exceptAll(results[0]).count() == 0
