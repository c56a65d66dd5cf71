"""Blocks: euro valuation, repeated announcements and mining-pool reports.

Pool names are normalised (white space trimmed, lower-cased) for the pool
reports.  One pool may find a third of all blocks, so per-pool running sums
are split by day: a day's running sum is computed within (pool, day), and the
pool's total of all earlier days, from a small per-(pool, day) table, is
added to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinflow.functions.text import normal_name
from coinflow.functions.time_buckets import utc_day
from coinflow.operators.asof import DEFAULT_BUCKET_SECONDS, asof_last_value

BLOCK_COLUMNS = ("partition_id", "seq", "arrival_ts", "foundBy", "block_timestamp",
                 "block_reward", "block_hash")


def asof_latest_rate(blocks: DataFrame, rates: DataFrame,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each decoded block with ``rate``: the last rate arrived at or before it, else 0."""
    return asof_last_value(blocks.select(*BLOCK_COLUMNS), rates, "rate", "rate",
                           bucket_seconds)


def block_stats(blocks: DataFrame, rates: DataFrame,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every accepted block record valued in euros; the hash is dropped."""
    valued = asof_latest_rate(blocks, rates, bucket_seconds)
    return valued.select("partition_id", "seq", "foundBy", "block_reward",
                         (F.col("rate") * F.col("block_reward")).alias("block_reward_euro"),
                         "block_timestamp")


def block_dedup(blocks: DataFrame) -> DataFrame:
    """Repeated announcements of a hash collapsed to the first; null hashes kept.

    One aggregation by hash, with a partial step, picks the first record by
    order; records without a hash pass through untouched.
    """
    ordk = F.struct("arrival_ts", "partition_id", "seq")
    hashed = blocks.where(F.col("block_hash").isNotNull())
    first = (hashed.groupBy("block_hash")
             .agg(F.min_by(F.struct(*[c for c in BLOCK_COLUMNS if c != "block_hash"]), ordk)
                  .alias("r"),
                  F.count(F.lit(1)).alias("announcements"))
             .select("r.*", "block_hash", "announcements"))
    loose = (blocks.where(F.col("block_hash").isNull())
             .withColumn("announcements", F.lit(1).cast("long")))
    return first.select(*BLOCK_COLUMNS, "announcements").unionByName(
        loose.select(*BLOCK_COLUMNS, "announcements"))


def valued_distinct_blocks(blocks: DataFrame, rates: DataFrame,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Distinct blocks with ``miner``, ``rate`` (0 before any rate),
    ``has_rate`` and ``block_reward_euro``."""
    distinct = block_dedup(blocks)
    valued = asof_last_value(distinct, rates, "rate", "_rate", bucket_seconds, default=None)
    rate = F.coalesce(F.col("_rate"), F.lit(0.0))
    return valued.select(
        *distinct.columns, normal_name(F.col("foundBy")).alias("miner"),
        rate.alias("rate"), F.col("_rate").isNotNull().alias("has_rate"),
        (rate * F.col("block_reward")).alias("block_reward_euro"))


def miner_rewards(valued: DataFrame) -> DataFrame:
    """Per pool: distinct blocks, reward in BTC and euros, first and last arrival."""
    return valued.groupBy("miner").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum("block_reward").alias("reward"),
        F.sum("block_reward_euro").alias("reward_euro"),
        F.min("arrival_ts").alias("first_arrival_ts"),
        F.max("arrival_ts").alias("last_arrival_ts"))


def miner_daily_share(distinct_blocks: DataFrame) -> DataFrame:
    """Per UTC day and pool: blocks, share of the day's blocks, dense rank."""
    per = (distinct_blocks
           .select(utc_day(F.col("arrival_ts")).alias("day"),
                   normal_name(F.col("foundBy")).alias("miner"))
           .groupBy("day", "miner").agg(F.count(F.lit(1)).alias("blocks")))
    day = Window.partitionBy("day")
    return per.select(
        "day", "miner", "blocks",
        (F.col("blocks") / F.sum("blocks").over(day)).alias("share"),
        F.dense_rank().over(day.orderBy(F.desc("blocks"))).cast("int").alias("rank"))


def miner_cumulative_rewards(valued: DataFrame) -> DataFrame:
    """Running reward totals per pool, block by block in arrival order.

    Split by day so that a dominant pool does not land in one task: the
    running sum within (pool, day) plus the pool's sum over earlier days.
    """
    v = valued.withColumn("_day", utc_day(F.col("arrival_ts")))
    w = (Window.partitionBy("miner", "_day").orderBy("arrival_ts", "partition_id", "seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = v.select("partition_id", "seq", "miner", "_day",
                      F.sum("block_reward").over(w).alias("_cum"),
                      F.sum("block_reward_euro").over(w).alias("_cum_euro"))
    days = v.groupBy("miner", "_day").agg(F.sum("block_reward").alias("_d"),
                                          F.sum("block_reward_euro").alias("_d_euro"))
    before = (Window.partitionBy("miner").orderBy("_day")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select("miner", "_day",
                          F.coalesce(F.sum("_d").over(before), F.lit(0.0)).alias("_prior"),
                          F.coalesce(F.sum("_d_euro").over(before), F.lit(0.0)).alias("_prior_euro"))
    joined = within.join(carried, [within.miner.eqNullSafe(carried.miner),
                                   within._day == carried._day], "left")
    return joined.select(
        "partition_id", "seq", within.miner.alias("miner"),
        (F.col("_prior") + F.col("_cum")).alias("cum_reward"),
        (F.col("_prior_euro") + F.col("_cum_euro")).alias("cum_reward_euro"))


def block_rewards_daily(valued: DataFrame) -> DataFrame:
    """Per UTC day: distinct blocks, reward in BTC and euros, blocks valued at 0."""
    return (valued.groupBy(utc_day(F.col("arrival_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("blocks"),
                 F.sum("block_reward").alias("reward"),
                 F.sum("block_reward_euro").alias("reward_euro"),
                 F.count(F.when(~F.col("has_rate"), 1)).alias("unvalued_blocks")))
