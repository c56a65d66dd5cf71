"""Live block valuation: each micro-batch against a stored timeline of rates.

Rates are appended to a table by hour of arrival.  The blocks of a micro-batch
are valued with the batch as-of join against the rates of their own hours and
of the last hour before each that has any, so a block takes the last rate read
so far that arrived no later than it.  How much a micro-batch reads depends on the hours
of its blocks, not on how long the job has run.

All tables are append-only.  A repeated micro-batch adds only copies, which
are merged when read.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflow.functions.time_buckets import bucket_id
from coinflow.operators import asof, decode
from coinflow.plans.tables import folder_values
from coinflow.schemas import BLOCK, RATE

HOUR_SECONDS = 3600
_RATES = "partition_id int, seq long, arrival_ts timestamp, rate double"
_IDS = ("partition_id", "seq")


def parsed_union(block_records: DataFrame, rate_records: DataFrame) -> DataFrame:
    """Both raw feeds parsed, as one tagged table with each record's reject ``code``."""
    blocks = decode.parse_records(block_records, BLOCK).select(
        F.lit(BLOCK).alias("feed"), *decode.ENVELOPE_KEYS, "foundBy", "block_reward", "block_timestamp",
        F.lit(None).cast("double").alias("rate"), "code")
    rates = decode.parse_records(rate_records, RATE).select(F.lit(RATE).alias("feed"), *decode.ENVELOPE_KEYS, "rate", "code")
    return blocks.unionByName(rates, allowMissingColumns=True)


def _known_rates(spark: SparkSession, path: str, hours: list[int]) -> DataFrame:
    """The stored rates of these hours, and of the last hour before each that has any."""
    stored = folder_values(spark, path, "hour")
    before = [bisect_left(stored, hour) - 1 for hour in hours]
    wanted = {stored[at] for at in before if at >= 0} | set(hours) & set(stored)
    if not wanted:
        return spark.createDataFrame([], _RATES)
    return spark.read.schema(_RATES).parquet(*[f"{path}/hour={hour}" for hour in sorted(wanted)])


def batch_writer(out: str, shape: Callable[[DataFrame], DataFrame],
                 deliver: Callable[[DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """The function that takes each micro-batch of ``parsed_union`` rows.

    ``shape`` turns valued blocks into the rows to store, and keeps
    ``partition_id``, ``seq`` and ``hour``.  ``deliver`` also gets them, with the batch's number.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = batch.withColumn("hour", bucket_id(F.col("arrival_ts"), HOUR_SECONDS)).persist()
        good = accepted.where((F.col("code") == decode.ACCEPTED) & F.col("arrival_ts").isNotNull())
        # Few rows but perhaps many hours, each a file: all cores share the hours.
        (good.where(F.col("feed") == RATE).select(*decode.ENVELOPE_KEYS, "rate", "hour")
         .repartition(spark.sparkContext.defaultParallelism, "hour")
         .write.partitionBy("hour").mode("append").parquet(f"{out}/rates"))
        blocks = good.where(F.col("feed") == BLOCK).dropDuplicates(_IDS)
        hours = sorted(row.hour for row in blocks.select("hour").distinct().collect())  # as many as hours
        # A copy of a block that an earlier micro-batch had is not valued again.
        earlier = [f"{out}/blocks/hour={hour}" for hour in sorted(set(hours) & set(folder_values(spark, f"{out}/blocks", "hour")))]
        if earlier:
            old = spark.read.schema("partition_id int, seq long, batch long").parquet(*earlier).where(F.col("batch") < batch_id)
            blocks = blocks.join(old, list(_IDS), "left_anti")
        if hours:
            valued = asof.asof_last_value(
                blocks.select(*decode.ENVELOPE_KEYS, "hour", "foundBy", "block_reward", "block_timestamp"),
                _known_rates(spark, f"{out}/rates", hours), "rate", "rate", HOUR_SECONDS)
            rows = shape(valued.withColumn("block_reward_euro", F.col("rate") * F.col("block_reward"))).persist()
            if deliver:
                deliver(rows, batch_id)
            rows.withColumn("batch", F.lit(batch_id).cast("long")).write.partitionBy("hour").mode("append").parquet(f"{out}/blocks")
            rows.unpersist()
        accepted.unpersist()

    return process


def read_blocks(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The stored rows, one for each block record; ``schema`` is theirs without ``hour``."""
    if not folder_values(spark, f"{out}/blocks", "hour"):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(f"{out}/blocks").drop("hour")
    # Copies of a record are equal, so any of them will do.
    return stored.groupBy(*_IDS).agg(F.first(F.struct(*stored.columns)).alias("row")).select("row.*")
