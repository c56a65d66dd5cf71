"""Five-minute transaction statistics and their parts.

Within a window of arrival time, transactions that share a hash (exact text;
all null hashes are one hash) keep only the amount of the last to arrive.
The count is taken before that step, total and maximum after it.  The
window's closing rate, the last rate to arrive in it, prices the whole
window; without a rate both euro values are 0.

The plan is two chained aggregations on the union of both feeds:

1. by ``(window, feed, hash)``: last amount, count, last payload timestamp,
   last order key, and for the rate rows (null hash) the closing rate;
2. by ``window``: totals, maximum, count, last timestamp and rate.

Both aggregations have partial (map-side) steps, so a hash that is repeated
all through the feed is reduced inside each map task before the shuffle;
no step needs a join.  The same plan runs on a stream, where the window
column carries the watermark from one aggregation to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflow.config import WINDOW
from coinflow.functions.time_buckets import record_order
from coinflow.operators import decode
from coinflow.schemas import RATE, TRANSACTION

# Exact decimal sum of amounts: order-independent, returned as a double.
SUM_TYPE = "decimal(38,18)"

STATS_SCHEMA = (
    "window_start timestamp, max_amount double, max_amount_euro double, transaction_total_amount double, "
    "transaction_total_amount_euro double, nb_transaction long, transaction_timestamp string")

UNION_COLUMNS = ("feed", "partition_id", "seq", "arrival_ts", "transaction_total_amount",
                 "transaction_hash", "transaction_timestamp", "rate", "timestamp")


def union_transactions_rates(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Decoded transactions and rates as one tagged table; other-feed columns null."""
    t = tx.select(F.lit(TRANSACTION).alias("feed"), "partition_id", "seq", "arrival_ts",
                  "transaction_total_amount", "transaction_hash", "transaction_timestamp",
                  F.lit(None).cast("double").alias("rate"),
                  F.lit(None).cast("string").alias("timestamp"))
    r = rates.select(F.lit(RATE).alias("feed"), "partition_id", "seq", "arrival_ts",
                     F.lit(None).cast("double").alias("transaction_total_amount"),
                     F.lit(None).cast("string").alias("transaction_hash"),
                     F.lit(None).cast("string").alias("transaction_timestamp"),
                     "rate", "timestamp")
    return t.unionByName(r)


def tumbling_window(tagged: DataFrame, length: str = WINDOW) -> DataFrame:
    """Each tagged row with its half-open, epoch-aligned window."""
    w = F.window("arrival_ts", length)
    return tagged.select("feed", "partition_id", "seq", "arrival_ts",
                         w.start.alias("window_start"), w.end.alias("window_end"))


def window_dedup_last(tx: DataFrame, length: str = WINDOW) -> DataFrame:
    """One row per window and exact hash: last amount, repeats and last arrival."""
    return (tx.withColumn("ord", record_order())
            .groupBy(F.window("arrival_ts", length).start.alias("window_start"),
                     "transaction_hash")
            .agg(F.max_by("transaction_total_amount", "ord").alias("transaction_total_amount"),
                 F.count(F.lit(1)).alias("nb_seen"),
                 F.max("arrival_ts").alias("last_arrival_ts")))


def _per_hash(tagged: DataFrame, window: Column) -> DataFrame:
    return (tagged.withColumn("ord", record_order())
            .groupBy(window.alias("window"), "feed", "transaction_hash")
            .agg(F.max_by("transaction_total_amount", "ord").alias("amount"),
                 F.count(F.lit(1)).alias("n"),
                 F.max("ord").alias("last_ord"),
                 F.max_by("transaction_timestamp", "ord").alias("last_text"),
                 F.max_by("rate", "ord").alias("rate")))


def _per_window(per_hash: DataFrame) -> DataFrame:
    is_tx = F.col("feed") == TRANSACTION
    is_rate = F.col("feed") == RATE
    return per_hash.groupBy("window").agg(
        F.sum(F.when(is_tx, F.col("amount").cast(SUM_TYPE))).alias("total"),
        F.max(F.when(is_tx, F.col("amount"))).alias("top"),
        F.sum(F.when(is_tx, F.col("n"))).alias("count"),
        F.max_by(F.when(is_tx, F.col("last_text")),
                 F.when(is_tx, F.col("last_ord"))).alias("last_text"),
        F.max_by(F.when(is_rate, F.col("rate")),
                 F.when(is_rate, F.col("last_ord"))).alias("closing_rate"),
    )


def _window_column(length: str, slide: str | None) -> Column:
    return F.window("arrival_ts", length, slide) if slide else F.window("arrival_ts", length)


def window_parts(tx: DataFrame, rates: DataFrame, length: str = WINDOW,
                 slide: str | None = None) -> DataFrame:
    """Per window: ``window`` struct, ``nb_transaction``, ``transaction_total_amount``,
    ``max_amount`` (floored at 0), ``transaction_timestamp`` and ``rate``
    (closing rate, else 0) and ``has_rate``, the parts every statistics
    column is made of.  ``tx`` and ``rates`` are decoded, distinct records."""
    window = _window_column(length, slide)
    return _finish(_per_window(_per_hash(union_transactions_rates(tx, rates), window)))


def parsed_union(tx_records: DataFrame, rate_records: DataFrame) -> DataFrame:
    """Both raw feeds parsed, as one tagged table with each record's reject
    ``code`` and, for rejected records, the raw ``value``.  Copies are not merged."""
    t = decode.parse_records(tx_records, TRANSACTION).select(
        F.lit(TRANSACTION).alias("feed"), "partition_id", "seq", "arrival_ts",
        "transaction_total_amount", "transaction_hash", "transaction_timestamp",
        F.lit(None).cast("double").alias("rate"), "code", "value")
    r = decode.parse_records(rate_records, RATE).select(
        F.lit(RATE).alias("feed"), "partition_id", "seq", "arrival_ts",
        F.lit(None).cast("double").alias("transaction_total_amount"),
        F.lit(None).cast("string").alias("transaction_hash"),
        F.lit(None).cast("string").alias("transaction_timestamp"), "rate", "code", "value")
    return t.unionByName(r)


def window_parts_from_records(tx_records: DataFrame, rate_records: DataFrame,
                              length: str = WINDOW, slide: str | None = None) -> DataFrame:
    """``window_parts`` straight from the raw feeds, with a single full shuffle."""
    return window_parts_from_parsed(parsed_union(tx_records, rate_records).drop("value"), length, slide)


def window_parts_from_parsed(parsed: DataFrame, length: str = WINDOW, slide: str | None = None) -> DataFrame:
    """``window_parts`` from ``parsed_union`` rows without their ``value``.

    Records are hash-partitioned once by
    ``(window, feed, hash)``.  Archive copies share those three values, so
    merging copies and keeping the last amount per hash both run inside
    that partitioning; only the per-hash rows travel to the final,
    per-window step.  A hash repeated all through the feed is spread over
    its windows, so its largest group is a share of one window's data.
    """
    rows = (parsed.withColumn("window", _window_column(length, slide))
            .repartition("window", "feed", "transaction_hash"))
    keys = [c for c in rows.columns if c != "code"]
    distinct = (rows.groupBy(*keys).agg(F.max("code").alias("code"))
                .where(F.col("code") == decode.ACCEPTED).drop("code"))
    per_hash = (distinct.withColumn("ord", record_order())
                .groupBy("window", "feed", "transaction_hash")
                .agg(F.max_by("transaction_total_amount", "ord").alias("amount"),
                     F.count(F.lit(1)).alias("n"),
                     F.max("ord").alias("last_ord"),
                     F.max_by("transaction_timestamp", "ord").alias("last_text"),
                     F.max_by("rate", "ord").alias("rate")))
    return _finish(_per_window(per_hash))


def _finish(parts: DataFrame) -> DataFrame:
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return parts.select(
        "window",
        count.alias("nb_transaction"),
        F.coalesce(F.col("total").cast("double"), F.lit(0.0)).alias("transaction_total_amount"),
        F.greatest(F.coalesce(F.col("top"), F.lit(0.0)), F.lit(0.0)).alias("max_amount"),
        F.when(count == 0, F.lit("")).otherwise(F.col("last_text")).alias("transaction_timestamp"),
        F.coalesce(F.col("closing_rate"), F.lit(0.0)).alias("rate"),
        F.col("closing_rate").isNotNull().alias("has_rate"),
    )


def stats_from_parts(parts: DataFrame) -> DataFrame:
    """The statistics row of each window, from ``window_parts``."""
    return parts.select(
        F.col("window.start").alias("window_start"),
        "max_amount",
        (F.col("max_amount") * F.col("rate")).alias("max_amount_euro"),
        "transaction_total_amount",
        (F.col("transaction_total_amount") * F.col("rate")).alias("transaction_total_amount_euro"),
        "nb_transaction",
        "transaction_timestamp",
    )


def transaction_stats(tx: DataFrame, rates: DataFrame, length: str = WINDOW) -> DataFrame:
    """One statistics row per window holding an accepted transaction or rate."""
    return stats_from_parts(window_parts(tx, rates, length))


def transaction_stats_from_records(tx_records: DataFrame, rate_records: DataFrame,
                                   length: str = WINDOW, slide: str | None = None) -> DataFrame:
    """``transaction_stats`` from the raw feeds, with one full shuffle."""
    return stats_from_parts(window_parts_from_records(tx_records, rate_records, length, slide))


def sliding_window_stats(tx: DataFrame, rates: DataFrame, length: str = "15 minutes",
                         slide: str = WINDOW) -> DataFrame:
    """The same statistics over windows of ``length`` starting every ``slide``."""
    return stats_from_parts(window_parts(tx, rates, length, slide))
