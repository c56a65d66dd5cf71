"""Incremental merges into stored tables: latest state per hash, and window
statistics recomputed for a time range."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflow.config import WINDOW_SECONDS
from coinflow.functions.time_buckets import floor_ts
from coinflow.operators import windows
from coinflow.plans import tables

LATEST = "latest"
MERGED = "merged_records"


def _per_hash(tx: DataFrame) -> DataFrame:
    last = F.struct("arrival_ts", "partition_id", "seq")
    return (tx.groupBy("transaction_hash")
            .agg(F.max_by(F.struct(last.alias("ord"), "transaction_total_amount",
                                   "transaction_timestamp"), last).alias("_last"),
                 F.count(F.lit(1)).alias("nb_seen"),
                 F.min("arrival_ts").alias("first_arrival_ts"),
                 F.max("arrival_ts").alias("last_arrival_ts")))


def _offset_bitmaps(records: DataFrame) -> DataFrame:
    """The offsets of records as bitmaps: ``partition_id``, ``chunk`` and ``offsets``, a bit for each of 32,768 offsets."""
    return records.groupBy("partition_id", F.bitmap_bucket_number("seq").alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("offsets"))


def _not_in(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The records whose offset is in none of the bitmaps."""
    found = records.withColumn("chunk", F.bitmap_bucket_number("seq")).join(bitmaps, ["partition_id", "chunk"], "left")
    is_set = F.expr("shiftright(cast(conv(hex(substring(offsets, cast(bitmap_bit_position(seq) div 8 as int) + 1, 1)), 16, 10) as int),"
                    " cast(bitmap_bit_position(seq) % 8 as int)) & 1 = 1")
    return found.where(~F.coalesce(is_set, F.lit(False))).select(records.columns)


def merge_latest_by_hash(spark: SparkSession, tx: DataFrame, root: str) -> DataFrame:
    """Merge decoded transactions into the table keyed by hash at ``root``.

    The table keeps, next to the per-hash rows and in the same committed version,
    which records were merged so far, as one bit for each offset.  Records
    already merged are skipped, so any split of the feed into batches, in
    any order, and any rerun, gives the table of a single pass.
    """
    hashed = tx.where(F.col("transaction_hash").isNotNull())
    seen = tables.read_current(spark, root, part=MERGED)
    if seen is not None and "seq" in seen.columns:  # a table that lists every record
        seen = _offset_bitmaps(seen)
    fresh = hashed if seen is None else _not_in(hashed, seen)
    # Both parts of the new version read the new records: keep the narrow
    # decoded rows instead of decoding the feed twice.
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    update = _per_hash(fresh)
    current = tables.read_current(spark, root, part=LATEST)
    if current is None:
        merged = update
        offsets = _offset_bitmaps(fresh)
    else:
        a, b = current.alias("a"), update.alias("b")
        joined = a.join(b, "transaction_hash", "full")
        newer = F.when(F.col("b._last").isNull(), F.col("a._last")).when(
            F.col("a._last").isNull(), F.col("b._last")).when(
            F.col("b._last.ord") > F.col("a._last.ord"), F.col("b._last")).otherwise(
            F.col("a._last"))
        merged = joined.select(
            "transaction_hash", newer.alias("_last"),
            (F.coalesce(F.col("a.nb_seen"), F.lit(0))
             + F.coalesce(F.col("b.nb_seen"), F.lit(0))).alias("nb_seen"),
            F.least("a.first_arrival_ts", "b.first_arrival_ts").alias("first_arrival_ts"),
            F.greatest("a.last_arrival_ts", "b.last_arrival_ts").alias("last_arrival_ts"))
        offsets = seen.unionByName(_offset_bitmaps(fresh)).groupBy("partition_id", "chunk").agg(
            F.bitmap_or_agg("offsets").alias("offsets"))
    path = tables.write_version(spark, root, {LATEST: merged, MERGED: offsets})
    fresh.unpersist()
    return latest_view(spark.read.parquet(f"{path}/{LATEST}"))


def latest_view(stored: DataFrame) -> DataFrame:
    """The stored per-hash rows in their public columns."""
    return stored.select("transaction_hash", "_last.transaction_total_amount",
                         "_last.transaction_timestamp", "nb_seen", "first_arrival_ts",
                         "last_arrival_ts")


def merge_window_stats(spark: SparkSession, tx: DataFrame, rates: DataFrame,
                       start, end, root: str) -> DataFrame:
    """Recompute the statistics of windows in ``[start, end)`` and merge them.

    ``start`` and ``end`` lie on window boundaries.  Stored windows in the
    range are replaced by the recomputed ones (or removed when the range no
    longer holds data for them); windows outside it stay.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")

    def in_range(df):
        return df.where((F.col("arrival_ts") >= lo) & (F.col("arrival_ts") < hi))

    stats = windows.transaction_stats(in_range(tx), in_range(rates))
    in_window = (F.col("window_start") >= lo) & (F.col("window_start") < hi)
    return tables.merge_by_key(spark, root, stats, ["window_start"], drop_where=in_window)


def feed_span(tx: DataFrame, rates: DataFrame, seconds: int = WINDOW_SECONDS):
    """``(start, end)``: boundaries of ``seconds`` covering every arrival.

    One small aggregation; only its single row comes to the driver.
    """
    row = tx.select("arrival_ts").unionByName(rates.select("arrival_ts")).agg(
        F.min(floor_ts(F.col("arrival_ts"), seconds)).alias("lo"),
        F.max(floor_ts(F.col("arrival_ts"), seconds)).alias("hi")).first()
    if row is None or row["lo"] is None:
        epoch = dt.datetime(1970, 1, 1)
        return epoch, epoch
    return row["lo"], row["hi"] + dt.timedelta(seconds=seconds)


def merge_window_stats_by_day(spark: SparkSession, tx: DataFrame, rates: DataFrame,
                              root: str, days=None) -> DataFrame:
    """Merge UTC days one at a time (every day of the span, or ``days`` in
    the order given); returns the table after the last merge."""
    if days is None:
        lo, hi = feed_span(tx, rates, 86400)
        days = []
        d = lo
        while d < hi:
            days.append(d)
            d += dt.timedelta(days=1)
    out = None
    for day in days:
        out = merge_window_stats(spark, tx, rates, day, day + dt.timedelta(days=1), root)
    return out
