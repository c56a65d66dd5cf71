"""Transactions between two blocks, to watch demand build up.

A transaction belongs to the next block to arrive.  Hours hold few blocks, so
each hour gets one row with its blocks in order and the first block after
it, and transactions are joined with their hour's row instead of being sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinflow.functions.time_buckets import bucket_id, record_order
from coinflow.operators.asof import asof_last_value
from coinflow.operators.windows import SUM_TYPE

HOUR_SECONDS = 3600


def next_block(rows: DataFrame, blocks: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """``rows`` plus ``next_block``: the order key of the first block that arrived at or after each, else null.

    ``times`` holds the arrival times of all rows, where those are cheaper to read than ``rows``.
    """
    hour = bucket_id(F.col("arrival_ts"), HOUR_SECONDS)
    own = blocks.groupBy(hour.alias("_hour")).agg(F.array_sort(F.collect_list(record_order())).alias("_blocks"))
    hours = (times if times is not None else rows).select(hour.alias("_hour")).distinct()
    later = Window.orderBy("_hour").rowsBetween(1, Window.unboundedFollowing)  # a row for each hour
    timeline = hours.join(own, "_hour", "full").withColumn("_later", F.first(F.get("_blocks", F.lit(0)), ignorenulls=True).over(later))
    found = rows.withColumn("_hour", hour).join(timeline, "_hour", "left")
    not_before = F.filter("_blocks", lambda b: b["arrival_ts"] >= F.col("arrival_ts"))
    return found.select(*rows.columns, F.coalesce(F.get(not_before, F.lit(0)), F.col("_later")).alias("next_block"))


def traffic_between_blocks(tx: DataFrame, distinct_blocks: DataFrame, rates: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Per block: count, total and euro value of the transactions since the block before it.

    Records that share a hash (all nulls are one hash) count once in the total, with the last amount.
    Transactions after the last block form a row whose block columns are null.
    """
    per_hash = (next_block(tx, distinct_blocks, times).withColumn("ord", record_order())
                .groupBy(F.col("next_block.partition_id").alias("_part"), F.col("next_block.seq").alias("_seq"), "transaction_hash")
                .agg(F.max_by("transaction_total_amount", "ord").alias("amount"), F.count(F.lit(1)).alias("n")))
    sums = per_hash.groupBy("_part", "_seq").agg(F.sum("n").alias("n"), F.sum(F.col("amount").cast(SUM_TYPE)).alias("total"))
    valued = asof_last_value(distinct_blocks.select("partition_id", "seq", "arrival_ts", "foundBy"), rates, "rate", "rate")
    total = F.coalesce(F.col("total").cast("double"), F.lit(0.0))
    return (valued.join(sums, (F.col("partition_id") == F.col("_part")) & (F.col("seq") == F.col("_seq")), "full")
            .select("partition_id", "seq", "arrival_ts", "foundBy", F.coalesce("n", F.lit(0)).alias("nb_transaction"),
                    total.alias("total_amount"), (total * F.col("rate")).alias("total_amount_euro")))
