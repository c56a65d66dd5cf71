"""Plan checks: batch jobs stay in the JVM and scans read only what they need."""

import inspect

from coinflow.plans import jobs

# Jobs that write stored tables when called; their plans are checked through
# the queries they are built from.
WRITERS = {"index_feeds", "transaction_latest_by_hash", "window_stats_upsert"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _batch_jobs():
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITERS:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                yield name, fn


def test_no_python_in_batch_plans(spark, data_root):
    base = f"{data_root}/sf0.001"
    checked = 0
    for name, fn in _batch_jobs():
        plan = fn(spark, base)._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in PYTHON_NODES), name
        checked += 1
    assert checked > 50


def test_scans_read_only_envelope_columns(spark, data_root):
    plan = jobs.window_euro_conversion(spark, f"{data_root}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<partition_id:int,seq:bigint,arrival_ts:timestamp,value:string>" \
        in plan
    health = jobs.feed_health_hourly(spark, f"{data_root}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "msg_key" not in health


def test_window_filter_reaches_the_scan(spark, data_root):
    from pyspark.sql import functions as F
    from coinflow.plans import inputs
    tx = inputs.transactions(spark, f"{data_root}/sf0.001")
    plan = tx.where(F.col("arrival_ts") >= F.lit("2026-03-05").cast("timestamp")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(arrival_ts), GreaterThanOrEqual(arrival_ts" in plan


def test_the_number_of_a_message_is_read_once(spark, data_root):
    from coinflow.operators import decode
    from coinflow.plans import inputs
    parsed = decode.parse_records(inputs.records(spark, f"{data_root}/sf0.001", "transaction"), "transaction")
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    # Twice for the number, where it is compared and returned, and once for the timestamp.
    assert plan.count("from_json") == 2 and plan.count("variant_get") == 3


def test_address_receipts_parses_each_message_and_payment_once(spark, data_root):
    plan = jobs.address_receipts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    # Two for a transaction, one for its list, one for an entry, and two for each of two reads of the rates.
    assert plan.count("from_json") == 8
