"""Reports, documents and merges against plain-Python versions."""

import json
import math
import random
from collections import Counter, defaultdict

from coinflow.plans import jobs, upserts
from coinflow.operators import windows
from coinflow.plans import inputs
from tests import brute
from tests.helpers import assert_rows_match, close, naive_utc


def _stats(base):
    tx, _ = brute.decoded(base, "transaction")
    rates, _ = brute.decoded(base, "rate")
    return tx, rates, brute.transaction_stats(tx, rates)


def test_rollup_top_and_anomalies(spark, base):
    tx, rates, stats = _stats(base)
    roll = defaultdict(lambda: {"windows": 0, "nb_transaction": 0, "transaction_total_amount": 0.0,
                                "transaction_total_amount_euro": 0.0, "max_amount": -math.inf,
                                "max_amount_euro": -math.inf})
    for w, s in stats.items():
        for key in (("hour", naive_utc(brute.floor_window(w, 3600))),
                    ("day", naive_utc(brute.floor_window(w, 86400))), ("all", None)):
            e = roll[key]
            e["windows"] += 1
            for c in ("nb_transaction", "transaction_total_amount", "transaction_total_amount_euro"):
                e[c] += s[c]
            for c in ("max_amount", "max_amount_euro"):
                e[c] = max(e[c], s[c])
    got = {(r.level, r.period_start): r.asDict()
           for r in jobs.transaction_stats_rollup(spark, base).collect()}
    assert_rows_match(got, dict(roll), ("windows", "nb_transaction", "transaction_total_amount",
                                        "transaction_total_amount_euro", "max_amount",
                                        "max_amount_euro"))

    ranked = sorted(stats.items(), key=lambda kv: (-kv[1]["transaction_total_amount_euro"], kv[0]))
    got = jobs.top_windows_by_volume(spark, base).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, min(20, len(ranked)) + 1))
    for r, (w, s) in zip(got, ranked):
        assert close(r.transaction_total_amount_euro, s["transaction_total_amount_euro"])

    starts = sorted(stats)
    want = {}
    for w in starts:
        base_rows = [stats[v]["nb_transaction"] for v in starts
                     if w - brute.timedelta(hours=24) <= v < w]
        if len(base_rows) >= 12:
            mean = sum(base_rows) / len(base_rows)
            sd = math.sqrt(sum((x - mean) ** 2 for x in base_rows) / len(base_rows))
            if stats[w]["nb_transaction"] > mean + 4 * sd:
                want[naive_utc(w)] = {"baseline_mean": mean, "baseline_stddev": sd}
    got = {r.window_start: r.asDict() for r in jobs.volume_anomalies(spark, base).collect()}
    assert_rows_match(got, want, ("baseline_mean", "baseline_stddev"))


def test_windows_without_rate_and_closing_rate(spark, base):
    tx, rates, stats = _stats(base)
    with_rate = {brute.floor_window(r["arrival_ts"]) for r in rates}
    want = {naive_utc(w) for w, s in stats.items() if s["nb_transaction"] > 0 and w not in with_rate}
    got = {r.window_start for r in jobs.windows_without_rate(spark, base).collect()}
    assert got == want


def test_transaction_reports(spark, base):
    tx, rates, _ = _stats(base)
    hashed = [t for t in tx if t["transaction_hash"] is not None]
    by_hash = defaultdict(list)
    for t in hashed:
        by_hash[t["transaction_hash"]].append(t)

    latest = {}
    for h, rows in by_hash.items():
        last = max(rows, key=brute.ord_key)
        latest[h] = {"transaction_total_amount": last["transaction_total_amount"],
                     "transaction_timestamp": last["transaction_timestamp"],
                     "nb_seen": len(rows),
                     "first_arrival_ts": min(r["arrival_ts"] for r in rows),
                     "last_arrival_ts": max(r["arrival_ts"] for r in rows)}
    got = {r.transaction_hash: r.asDict()
           for r in jobs.transaction_latest_by_hash(spark, base).collect()}
    assert_rows_match(got, latest, ("transaction_total_amount", "transaction_timestamp",
                                    "nb_seen", "first_arrival_ts", "last_arrival_ts"))

    rebroad = {}
    for h, rows in by_hash.items():
        wins = {brute.floor_window(r["arrival_ts"]) for r in rows}
        if len(wins) >= 2:
            rebroad[h] = {"windows": len(wins), "records": len(rows),
                          "distinct_amounts": len({r["transaction_total_amount"] for r in rows})}
    got = {r.transaction_hash: r.asDict() for r in jobs.rebroadcast_hashes(spark, base).collect()}
    assert_rows_match(got, rebroad, ("windows", "records", "distinct_amounts"))

    daily = defaultdict(lambda: {"records": 0, "hashes": set(), "null_hashes": 0})
    for t in tx:
        e = daily[brute.day_of(t["arrival_ts"])]
        e["records"] += 1
        if t["transaction_hash"] is None:
            e["null_hashes"] += 1
        else:
            e["hashes"].add(t["transaction_hash"])
    got = {r.day: r for r in jobs.distinct_hashes_daily(spark, base).collect()}
    assert set(got) == set(daily)
    for d, e in daily.items():
        assert (got[d].records, got[d].distinct_hashes, got[d].null_hashes) == \
            (e["records"], len(e["hashes"]), e["null_hashes"])

    hourly = defaultdict(set)
    for t in hashed:
        hourly[naive_utc(brute.hour_of(t["arrival_ts"]))].add(t["transaction_hash"])
    got = {r.hour: r.approx_hashes for r in jobs.approx_distinct_hashes_hourly(spark, base).collect()}
    assert set(got) == set(hourly)
    for h, s in hourly.items():
        exact = len(s)
        if exact <= 100:
            assert abs(got[h] - exact) <= 1
        else:
            assert abs(got[h] - exact) <= 0.1 * exact

    amounts = defaultdict(list)
    for t in tx:
        amounts[brute.day_of(t["arrival_ts"])].append(t["transaction_total_amount"])
    got = {r.day: r for r in jobs.approx_amount_quantiles_daily(spark, base).collect()}
    for d, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert got[d].n == n
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1

    cube = Counter()
    amount = defaultdict(float)
    for t in tx:
        wd, hr = t["arrival_ts"].isoweekday(), t["arrival_ts"].hour
        for key in ((wd, hr), (wd, None), (None, hr), (None, None)):
            cube[key] += 1
            amount[key] += t["transaction_total_amount"]
    got = {(r.weekday, r.hour_of_day): r for r in jobs.weekday_hour_cube(spark, base).collect()}
    assert set(got) == set(cube)
    for k, n in cube.items():
        assert got[k].records == n and close(got[k].amount, amount[k])

    spell = defaultdict(Counter)
    for t in hashed:
        spell[brute.normal(t["transaction_hash"])][t["transaction_hash"]] += 1
    want = {k: (len(v), sum(v.values())) for k, v in spell.items() if len(v) >= 2}
    got = {r.normal_hash: (r.spellings, r.records)
           for r in jobs.hash_variant_conflicts(spark, base).collect()}
    assert got == want


def test_rate_reports(spark, base):
    rates, _ = brute.decoded(base, "rate")
    per_w = defaultdict(list)
    for r in rates:
        per_w[naive_utc(brute.floor_window(r["arrival_ts"]))].append(r)
    got = {r.window_start: r for r in jobs.rate_ohlc_5min(spark, base).collect()}
    assert set(got) == set(per_w)
    for w, rows in per_w.items():
        s = sorted(rows, key=brute.ord_key)
        g = got[w]
        assert (g.open, g.close, g.high, g.low, g.n_rates) == (
            s[0]["rate"], s[-1]["rate"], max(r["rate"] for r in s), min(r["rate"] for r in s), len(s))
    per_h = defaultdict(list)
    for r in rates:
        per_h[naive_utc(brute.hour_of(r["arrival_ts"]))].append(r["rate"])
    got = {r.hour: r for r in jobs.rate_hourly_volatility(spark, base).collect()}
    assert set(got) == set(per_h)
    for h, v in per_h.items():
        mean = sum(v) / len(v)
        sd = math.sqrt(sum((x - mean) ** 2 for x in v) / (len(v) - 1)) if len(v) > 1 else None
        assert got[h].n_rates == len(v) and close(got[h].mean_rate, mean, rel=1e-9)
        assert close(got[h].stddev_rate, sd, rel=1e-6, abs_tol=1e-6)


def test_feed_quality_reports(spark, base):
    late = defaultdict(int)
    rows_per = Counter()
    recs_per = Counter()
    acc, rej = Counter(), Counter()
    rejects_per = Counter()
    for feed in ("transaction", "rate", "block"):
        raw = brute.pd.read_parquet(f"{base}/{brute.TABLES[feed]}.parquet")
        for ts in brute.pd.to_datetime(raw["arrival_ts"], utc=True):
            rows_per[(feed, naive_utc(brute.hour_of(ts.to_pydatetime())))] += 1
        recs = brute.records(base, feed)
        lates = brute.late_arrivals(recs)
        for r in recs:
            h = naive_utc(brute.hour_of(r["arrival_ts"]))
            recs_per[(feed, h)] += 1
            reason, _ = brute.classify(feed, r["value"])
            if reason:
                rej[(feed, h)] += 1
                rejects_per[(feed, h, reason)] += 1
            else:
                acc[(feed, h)] += 1
            if (r["partition_id"], r["seq"]) in lates:
                late[(feed, h)] += 1
    got = {(r.feed, r.hour): r for r in jobs.feed_health_hourly(spark, base).collect()}
    assert set(got) == set(rows_per)
    for k in rows_per:
        g = got[k]
        assert (g.rows, g.records, g.copies, g.accepted, g.rejected, g.late) == (
            rows_per[k], recs_per[k], rows_per[k] - recs_per[k], acc[k], rej[k], late[k]), k
    got = {(r.feed, r.hour, r.reason): r for r in jobs.reject_counts_hourly(spark, base).collect()}
    assert set(got) == set(rejects_per)
    for (feed, h, reason), n in rejects_per.items():
        g = got[(feed, h, reason)]
        assert g.rejects == n and g.records == recs_per[(feed, h)]
        assert close(g.share, n / recs_per[(feed, h)])


def test_documents_and_actions(spark, base):
    tx, rates, stats = _stats(base)
    acts = jobs.index_actions(spark, base).collect()
    ids = [a.id for a in acts]
    assert len(ids) == len(set(ids))
    by_index = Counter(a["index"] for a in acts)
    blocks, _ = brute.decoded(base, "block")
    assert by_index == Counter({"transactions": len(stats), "blocks": len(blocks),
                                "rates": len(rates)})
    keys = {"transactions": {"max_amount", "max_amount_euro", "transaction_total_amount",
                             "transaction_total_amount_euro", "nb_transaction",
                             "transaction_timestamp"},
            "blocks": {"foundBy", "block_reward", "block_reward_euro", "block_timestamp"},
            "rates": {"rate", "timestamp"}}
    for a in acts:
        assert set(json.loads(a.document)) == keys[a["index"]]
        assert a.params == {}
    again = {a.id for a in jobs.index_actions(spark, base).collect()}
    assert again == set(ids)
    docs = {r.window_start: json.loads(r.document)
            for r in jobs.transaction_documents(spark, base).collect()}
    for w, s in stats.items():
        d = docs[naive_utc(w)]
        assert d["nb_transaction"] == s["nb_transaction"]
        assert d["transaction_timestamp"] == s["transaction_timestamp"]
        assert close(d["transaction_total_amount_euro"], s["transaction_total_amount_euro"])
    assert jobs.union_documents(spark, base).count() == len(acts)


def test_window_stats_merges_by_day_in_any_order(spark, base, tmp_path):
    tx, rates = inputs.transactions(spark, base), inputs.rates(spark, base)
    lo, hi = upserts.feed_span(tx, rates, 86400)
    days = []
    d = lo
    while d < hi:
        days.append(d)
        d += brute.timedelta(days=1)
    random.Random(7).shuffle(days)
    root = str(tmp_path / "stats")
    upserts.merge_window_stats_by_day(spark, tx, rates, root, days)
    out = upserts.merge_window_stats_by_day(spark, tx, rates, root, days[:2])
    want = windows.transaction_stats(tx, rates)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_latest_by_hash_merges_any_split(spark, base, tmp_path):
    tx = inputs.transactions(spark, base)
    root = str(tmp_path / "latest")
    parts = tx.randomSplit([0.3, 0.3, 0.4], seed=3)
    for p in (parts[2], parts[0], parts[1], parts[0]):
        out = upserts.merge_latest_by_hash(spark, p, root)
    want = jobs.reports.latest_by_hash(tx)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
