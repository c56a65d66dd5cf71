"""Queries that SQL can state exactly, against DuckDB over the same tables."""

import duckdb
import pytest

from coinflow.operators.sequences import LATE_ARRIVALS_SQL, OFFSET_GAPS_SQL
from coinflow.plans import jobs
from coinflow.sources.feeds import SOURCE_SQL
from tests.helpers import assert_rows_match


def _duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("tx_feed", "rate_feed", "block_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,table", [("source_transactions", "tx_feed"),
                                        ("source_rates", "rate_feed"),
                                        ("source_blocks", "block_feed")])
def test_sources(spark, base, name, table):
    want = {(p, s): {"value": v} for p, s, _t, v in
            _duck(base).execute(SOURCE_SQL.format(table=table)).fetchall()}
    got = {(r.partition_id, r.seq): r.asDict() for r in getattr(jobs, name)(spark, base).collect()}
    assert_rows_match(got, want, ("value",))


def test_late_arrivals_and_gaps(spark, base):
    con = _duck(base)
    want = {(f, p, s): {"lateness_seconds": x}
            for f, p, s, _t, x in con.execute(LATE_ARRIVALS_SQL).fetchall()}
    got = {(r.feed, r.partition_id, r.seq): r.asDict()
           for r in jobs.late_arrivals(spark, base).collect()}
    assert_rows_match(got, want, ("lateness_seconds",))
    want = set(con.execute(OFFSET_GAPS_SQL).fetchall())
    got = {tuple(r) for r in jobs.offset_gaps(spark, base).collect()}
    assert got == want
