"""As-of valuation: give each row the last rate that arrived at or before it.

There is no join key, and a rate never expires, so the obvious plan (one
window ordered over the whole feed) would put every row in one task.  The
plan here splits time into buckets instead:

1. Targets and rates are unioned and hash-partitioned by time bucket.  Within
   a bucket, rows are sorted by arrival time (a rate before a target at the
   same instant, then partition and offset), and a running
   ``last(rate, ignorenulls)`` gives each target the last rate of its bucket.
2. A target that precedes every rate of its bucket takes the rate carried
   into the bucket: the last rate of the latest earlier bucket holding one.
   That comes from a per-bucket summary (one row per bucket), ordered once;
   it is aggregated from the same bucket-partitioned rows, so the shuffle of
   the union is reused rather than repeated.

The summary has one row per non-empty bucket, so its size is set by the time
span over the bucket length, not by the data volume; the join with it is
left to adaptive execution, which broadcasts it when its measured size is
small.  Shrink ``bucket_seconds`` when a bucket of data no longer fits one
task comfortably.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinflow.functions.time_buckets import bucket_id

DEFAULT_BUCKET_SECONDS = 3600
#: For transactions, of which a busy feed has very many an hour.
TRANSACTION_BUCKET_SECONDS = 10

_KIND = "_kind"      # 0 for a rate, 1 for a target: rates first at equal times
_BUCKET = "_bucket"
_VALUE = "_asof_value"


def asof_last_value(targets: DataFrame, events: DataFrame, value_col: str,
                    out_col: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    default: float | None = 0.0, times: DataFrame | None = None) -> DataFrame:
    """``targets`` plus ``out_col``: the ``value_col`` of the last event by
    ``(arrival_ts, partition_id, seq)`` with ``arrival_ts`` at or before the
    target's, else ``default``.

    Both inputs need ``arrival_ts, partition_id, seq``; events whose value is
    null are skipped.  ``times`` is any table whose ``arrival_ts`` include
    those of the targets, such as the raw records they come from.  Buckets
    are listed from it, so that costly targets are computed only once.
    """
    tcols = targets.columns
    t = targets.select(
        *[F.col(c) for c in tcols],
        F.lit(1).alias(_KIND),
        F.lit(None).cast("double").alias(_VALUE))
    e = events.select(
        *[F.lit(None).cast(targets.schema[c].dataType).alias(c)
          for c in tcols if c not in ("arrival_ts", "partition_id", "seq")],
        "arrival_ts", "partition_id", "seq",
        F.lit(0).alias(_KIND),
        F.col(value_col).cast("double").alias(_VALUE))
    both = t.unionByName(e).withColumn(_BUCKET, bucket_id(F.col("arrival_ts"), bucket_seconds))
    both = both.repartition(_BUCKET)

    in_bucket = (Window.partitionBy(_BUCKET)
                 .orderBy("arrival_ts", _KIND, "partition_id", "seq")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = both.withColumn("_in_bucket", F.last(_VALUE, ignorenulls=True).over(in_bucket))

    # One row per bucket with its last event value; then the value carried
    # into each bucket from the buckets before it.
    summary = (both.where(F.col(_KIND) == 0)
               .groupBy(_BUCKET)
               .agg(F.max_by(_VALUE, F.struct("arrival_ts", "partition_id", "seq"))
                    .alias("_bucket_last")))
    buckets = both.where(F.col(_KIND) == 1) if times is None else times.select(
        bucket_id(F.col("arrival_ts"), bucket_seconds).alias(_BUCKET))
    buckets = buckets.select(_BUCKET).distinct()
    timeline = buckets.join(summary, _BUCKET, "full")
    carried = timeline.select(
        _BUCKET,
        F.last("_bucket_last", ignorenulls=True).over(
            Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))

    fallback = F.lit(default).cast("double") if default is not None else F.lit(None).cast("double")
    out = (filled.where(F.col(_KIND) == 1)
           .join(carried, _BUCKET, "left")
           .withColumn(out_col, F.coalesce(F.col("_in_bucket"), F.col("_carried"), fallback)))
    return out.select(*tcols, out_col)
