"""Results do not depend on the session time zone: days, hours and
weekdays are UTC."""

from coinflow.plans import jobs

TIME_JOBS = ("transaction_stats_rollup", "weekday_hour_cube", "distinct_hashes_daily",
             "miner_daily_share", "daily_opening_rate", "rate_hourly_volatility",
             "block_rewards_daily", "payload_lag_quantiles", "transaction_stats")


def _rows(spark, base, name):
    return sorted(map(repr, getattr(jobs, name)(spark, base).collect()))


def test_other_session_zone_gives_the_same_rows(spark, data_root):
    base = f"{data_root}/sf0.001"
    utc = {name: _rows(spark, base, name) for name in TIME_JOBS}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for name in TIME_JOBS:
            assert _rows(spark, base, name) == utc[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
