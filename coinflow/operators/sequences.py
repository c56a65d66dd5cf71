"""Questions about order: gaps, silences, sessions and out-of-order records.

Each of these looks at neighbours in an order that spans a whole feed or a
whole broker partition.  A window ordered over all rows would run in a
single task, so the work is split:

* by time bucket, when a bucket can be summarised by a few numbers (its
  first and last arrival, its row count) and the question can be answered
  from consecutive bucket summaries: silences and sessions;
* by time bucket or offset chunk with a carry-in, when every row needs its
  predecessor: the running window works inside a bucket and the first row
  of a bucket takes its predecessor from a one-row-per-bucket summary.

The summaries have one row per bucket or chunk, a size set by the time span
or the offset range, never by how dense the data is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinflow.functions.time_buckets import bucket_id, seconds_between

# Offsets per chunk when scanning a broker partition in offset order.
SEQ_CHUNK = 1 << 20

# What late_arrivals returns, in DuckDB SQL over the three feed tables.
LATE_ARRIVALS_SQL = """
WITH recs AS (
  SELECT DISTINCT 'transaction' AS feed, partition_id, seq, arrival_ts FROM tx_feed
  UNION ALL SELECT DISTINCT 'rate', partition_id, seq, arrival_ts FROM rate_feed
  UNION ALL SELECT DISTINCT 'block', partition_id, seq, arrival_ts FROM block_feed
), prior AS (
  SELECT *, max(arrival_ts) OVER (PARTITION BY feed, partition_id ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM recs
)
SELECT feed, partition_id, seq, arrival_ts,
       (epoch_us(before) - epoch_us(arrival_ts)) / 1e6 AS lateness_seconds
FROM prior WHERE arrival_ts < before
"""

# What offset_gaps returns, in DuckDB SQL over the three feed tables.
OFFSET_GAPS_SQL = """
WITH recs AS (
  SELECT DISTINCT 'transaction' AS feed, partition_id, seq FROM tx_feed
  UNION ALL SELECT DISTINCT 'rate', partition_id, seq FROM rate_feed
  UNION ALL SELECT DISTINCT 'block', partition_id, seq FROM block_feed
), prev AS (
  SELECT *, lag(seq) OVER (PARTITION BY feed, partition_id ORDER BY seq) AS p FROM recs
)
SELECT feed, partition_id, p + 1 AS gap_first, seq - 1 AS gap_last, seq - p - 1 AS missing
FROM prev WHERE seq - p > 1
"""


def previous_arrival(rows: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """``rows`` plus ``prev_arrival_ts``: the arrival time of the row before
    it in ``(arrival_ts, partition_id, seq)`` order over all rows; null for
    the first row."""
    b = rows.withColumn("_b", bucket_id(F.col("arrival_ts"), bucket_seconds)).repartition("_b")
    w = Window.partitionBy("_b").orderBy("arrival_ts", "partition_id", "seq")
    inside = b.withColumn("_lag", F.lag("arrival_ts").over(w))
    last = b.groupBy("_b").agg(F.max("arrival_ts").alias("_last"))
    carried = last.select("_b", F.lag("_last").over(Window.orderBy("_b")).alias("_carried"))
    return (inside.join(carried, "_b", "left")
            .withColumn("prev_arrival_ts", F.coalesce("_lag", "_carried"))
            .drop("_b", "_lag", "_carried"))


def block_intervals(distinct_blocks: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Seconds since the previous distinct block, over all partitions."""
    prev = previous_arrival(distinct_blocks.select("partition_id", "seq", "arrival_ts"),
                            bucket_seconds)
    return prev.select("partition_id", "seq", "arrival_ts",
                       seconds_between(F.col("arrival_ts"), F.col("prev_arrival_ts"))
                       .alias("gap_seconds"))


def _bucket_spans(rows: DataFrame, seconds: int) -> DataFrame:
    return (rows.groupBy(bucket_id(F.col("arrival_ts"), seconds).alias("_b"))
            .agg(F.min("arrival_ts").alias("_first"), F.max("arrival_ts").alias("_last"),
                 F.count(F.lit(1)).alias("_n")))


def rate_outages(rates: DataFrame, silence_seconds: int = 900) -> DataFrame:
    """Pairs of consecutive rates more than ``silence_seconds`` apart.

    Two rates in one bucket of that length are less than it apart, so a
    silence can only lie between the last rate of a bucket and the first of
    the next non-empty bucket.
    """
    spans = _bucket_spans(rates, silence_seconds)
    nxt = spans.select("_last", F.lead("_first").over(Window.orderBy("_b")).alias("_next"))
    return (nxt.where(seconds_between(F.col("_next"), F.col("_last")) > silence_seconds)
            .select(F.col("_last").alias("outage_start"), F.col("_next").alias("outage_end"),
                    seconds_between(F.col("_next"), F.col("_last")).alias("silent_seconds")))


def bucket_hash_summary(tx: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Per ``gap_seconds`` bucket and hash (null hashes as one group): first
    and last arrival and record count.  A partial aggregation; the live job
    keeps the same table with a streaming aggregation."""
    return (tx.groupBy(bucket_id(F.col("arrival_ts"), gap_seconds).alias("_b"),
                       "transaction_hash")
            .agg(F.min("arrival_ts").alias("_first"), F.max("arrival_ts").alias("_last"),
                 F.count(F.lit(1)).alias("_n")))


def sessions_from_summary(summary: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Sessions from ``bucket_hash_summary`` rows.

    All records of one ``gap_seconds`` bucket are less than the gap apart, so
    they share a session; sessions are runs of buckets where each starts
    less than the gap after the previous one ends.  Only the one-row-per-
    bucket table is ordered; distinct hashes are counted per session with a
    two-step aggregation.
    """
    spans = summary.groupBy("_b").agg(F.min("_first").alias("_first"),
                                      F.max("_last").alias("_last"),
                                      F.sum("_n").alias("_n"))
    order = Window.orderBy("_b")
    starts = spans.withColumn(
        "_new", F.when(F.lag("_last").over(order).isNull()
                       | (seconds_between(F.col("_first"), F.lag("_last").over(order))
                          >= gap_seconds), 1).otherwise(0))
    ids = starts.withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = ids.groupBy("_session").agg(
        F.min("_first").alias("session_start"),
        F.timestamp_micros(F.unix_micros(F.max("_last")) + F.lit(gap_seconds * 1_000_000))
        .alias("session_end"),
        F.sum("_n").alias("records"))
    hashes = (summary.where(F.col("transaction_hash").isNotNull())
              .join(ids.select("_b", "_session"), "_b")
              .groupBy("_session", "transaction_hash").agg(F.lit(1).alias("_one"))
              .groupBy("_session").agg(F.count(F.lit(1)).alias("distinct_hashes")))
    return (sessions.join(hashes, "_session", "left")
            .select("session_start", "session_end", F.col("records").cast("long"),
                    F.coalesce("distinct_hashes", F.lit(0)).cast("long").alias("distinct_hashes")))


def activity_sessions(tx: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Sessions of transaction traffic separated by at least ``gap_seconds``."""
    return sessions_from_summary(bucket_hash_summary(tx, gap_seconds), gap_seconds)


def _distinct_offsets(records: DataFrame) -> DataFrame:
    return records.select("partition_id", "seq", "arrival_ts").distinct()


def late_arrivals(records: DataFrame, feed: str, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Records stamped earlier than some record at a lower offset of their partition.

    Offsets are cut into chunks: the running maximum inside a chunk plus the
    maximum of all earlier chunks of the partition, from a per-chunk table.
    """
    r = _distinct_offsets(records).withColumn("_c", F.floor(F.col("seq") / chunk))
    w = (Window.partitionBy("partition_id", "_c").orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, -1))
    inside = r.withColumn("_prior", F.max("arrival_ts").over(w))
    per_chunk = r.groupBy("partition_id", "_c").agg(F.max("arrival_ts").alias("_cmax"))
    before = (Window.partitionBy("partition_id").orderBy("_c")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_chunk.select("partition_id", "_c", F.max("_cmax").over(before).alias("_carried"))
    prior = F.greatest(F.col("_prior"), F.col("_carried"))
    return (inside.join(carried, ["partition_id", "_c"], "left")
            .withColumn("_max_before", prior)
            .where(F.col("arrival_ts") < F.col("_max_before"))
            .select(F.lit(feed).alias("feed"), "partition_id", "seq", "arrival_ts",
                    seconds_between(F.col("_max_before"), F.col("arrival_ts"))
                    .alias("lateness_seconds")))


def offset_gaps(records: DataFrame, feed: str, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Maximal runs of missing offsets inside each partition of a feed."""
    r = (records.select("partition_id", "seq").distinct()
         .withColumn("_c", F.floor(F.col("seq") / chunk)))
    w = Window.partitionBy("partition_id", "_c").orderBy("seq")
    inside = r.withColumn("_prev", F.lag("seq").over(w))
    per_chunk = r.groupBy("partition_id", "_c").agg(F.max("seq").alias("_cmax"))
    carried = per_chunk.select(
        "partition_id", "_c",
        F.lag("_cmax").over(Window.partitionBy("partition_id").orderBy("_c")).alias("_carried"))
    prev = F.coalesce(F.col("_prev"), F.col("_carried"))
    return (inside.join(carried, ["partition_id", "_c"], "left")
            .withColumn("_p", prev)
            .where(F.col("seq") - F.col("_p") > 1)
            .select(F.lit(feed).alias("feed"), "partition_id",
                    (F.col("_p") + 1).alias("gap_first"), (F.col("seq") - 1).alias("gap_last"),
                    (F.col("seq") - F.col("_p") - 1).alias("missing")))
