"""Batch jobs write the records they reject to a table of their own, and a rerun changes nothing."""

from coinflow.plans import jobs, tables
from tests import brute


def _rows(df):
    return sorted((r.feed, r.partition_id, r.seq, r.value or "", r.reason) for r in df.collect())


def test_rejects_are_stored(spark, base, tmp_path):
    want = sorted((r["feed"], r["partition_id"], r["seq"], r["value"] or "", r["reason"]) for feed in brute.TABLES for r in brute.decoded(base, feed)[1])
    everything, both = str(tmp_path / "all"), str(tmp_path / "both")
    for _ in range(2):
        assert _rows(jobs.feed_rejects(spark, base, everything)) == want
        jobs.transaction_stats(spark, base, rejects_path=both, stats_path=str(tmp_path / "stats"))
    assert _rows(tables.read_current(spark, everything)) == want
    assert _rows(tables.read_current(spark, both)) == [r for r in want if r[0] != "block"]
