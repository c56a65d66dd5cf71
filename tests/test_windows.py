"""Window statistics against the plain-Python version on the whole tables."""

import datetime as dt

from coinflow.operators import windows
from coinflow.plans import inputs
from tests import brute
from tests.helpers import assert_rows_match, naive_utc

STATS = ("max_amount", "max_amount_euro", "transaction_total_amount",
         "transaction_total_amount_euro", "nb_transaction", "transaction_timestamp")


def _expected(base, **kw):
    tx, _ = brute.decoded(base, "transaction")
    rates, _ = brute.decoded(base, "rate")
    return {naive_utc(k): v for k, v in brute.transaction_stats(tx, rates, **kw).items()}


def test_transaction_stats_match_plain_python(spark, base):
    got = windows.transaction_stats(inputs.transactions(spark, base), inputs.rates(spark, base))
    actual = {r.window_start: r.asDict() for r in got.collect()}
    assert_rows_match(actual, _expected(base), STATS)


def test_sliding_window_stats_match_plain_python(spark, base):
    got = windows.sliding_window_stats(inputs.transactions(spark, base), inputs.rates(spark, base))
    actual = {r.window_start: r.asDict() for r in got.collect()}
    assert_rows_match(actual, _expected(base, length=900, slide=300), STATS)


def _golden_frames(spark):
    """The worked example: made-up transactions and rates on 2024-01-01."""
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def at(h, m, s=0):
        return day + dt.timedelta(hours=h, minutes=m, seconds=s)

    tx = [(1, at(0, 0, 10), 1.0, "a", "T1"), (3, at(0, 2), 4.0, "b", "T3"),
          (4, at(0, 3), 2.0, "b", "T4"), (5, at(0, 4), 0.5, "c", "T0"),
          (7, at(0, 5), 3.0, "b", "T7"), (10, at(0, 21), -1.0, None, "T10"),
          (11, at(0, 22), -2.0, None, None)]
    rates = [(2, at(0, 1), 100.0), (6, at(0, 4, 59), 200.0), (8, at(0, 11), 300.0),
             (9, at(0, 20, 30), 10.0)]
    txdf = spark.createDataFrame(
        [(0, s, t, a, h, p) for s, t, a, h, p in tx],
        "partition_id int, seq long, arrival_ts timestamp, transaction_total_amount double, "
        "transaction_hash string, transaction_timestamp string")
    rdf = spark.createDataFrame(
        [(0, s, t, r, "R") for s, t, r in rates],
        "partition_id int, seq long, arrival_ts timestamp, rate double, timestamp string")
    return txdf, rdf


def test_golden_windows(spark):
    txdf, rdf = _golden_frames(spark)
    got = {r.window_start.strftime("%H:%M"): r for r in windows.transaction_stats(txdf, rdf).collect()}
    assert sorted(got) == ["00:00", "00:05", "00:10", "00:20"]
    w = got["00:00"]
    assert (w.max_amount, w.max_amount_euro, w.transaction_total_amount,
            w.transaction_total_amount_euro, w.nb_transaction, w.transaction_timestamp) == \
        (2.0, 400.0, 3.5, 700.0, 4, "T0")
    w = got["00:05"]
    assert (w.max_amount, w.max_amount_euro, w.nb_transaction, w.transaction_timestamp) == \
        (3.0, 0.0, 1, "T7")
    w = got["00:10"]
    assert (w.max_amount, w.transaction_total_amount, w.nb_transaction,
            w.transaction_timestamp) == (0.0, 0.0, 0, "")
    w = got["00:20"]
    assert (w.max_amount, w.transaction_total_amount, w.transaction_total_amount_euro,
            w.nb_transaction, w.transaction_timestamp) == (0.0, -2.0, -20.0, 2, None)


def test_result_does_not_depend_on_partitioning(spark, base):
    tx = inputs.transactions(spark, base)
    rates = inputs.rates(spark, base)
    a = windows.transaction_stats(tx, rates)
    b = windows.transaction_stats(tx.repartition(7), rates.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_single_shuffle_jobs_match_plain_python(spark, base):
    from coinflow.plans import jobs
    actual = {r.window_start: r.asDict() for r in jobs.transaction_stats(spark, base).collect()}
    assert_rows_match(actual, _expected(base), STATS)
    actual = {r.window_start: r.asDict() for r in jobs.sliding_window_stats(spark, base).collect()}
    assert_rows_match(actual, _expected(base, length=900, slide=300), STATS)
