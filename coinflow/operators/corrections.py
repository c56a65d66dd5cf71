"""Published values that exchange-rate glitches or late records left wrong, and their right values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflow.config import WINDOW_SECONDS
from coinflow.functions.time_buckets import bucket_id, floor_ts, record_order
from coinflow.operators import asof, decode, sequences, windows
from coinflow.schemas import RATE, TRANSACTION

GLITCH_FACTOR = 10


def flag_glitches(rates: DataFrame, factor: float = GLITCH_FACTOR) -> DataFrame:
    """``rates`` plus ``glitch``: at least ``factor`` times the exact median of the three UTC hours around, or at most that part of it.

    Equal rates are counted together before the shuffle; a median of 0 or less makes no glitches.
    """
    hour = bucket_id(F.col("arrival_ts"), 3600)
    medians = (rates.select(F.explode(F.array(hour - 1, hour, hour + 1)).alias("_hour"), "rate")
               .groupBy("_hour").agg(F.median("rate").alias("_median")))
    median, rate = F.col("_median"), F.col("rate")
    glitch = (median > 0) & ((rate >= median * factor) | (rate <= median / factor))
    return rates.withColumn("_hour", hour).join(medians, "_hour").select(*rates.columns, F.coalesce(glitch, F.lit(False)).alias("glitch"))


def _in_windows(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """The rows of some windows only; ``starts`` has their ``window_start``."""
    return rows.withColumn("window_start", floor_ts(F.col("arrival_ts"), WINDOW_SECONDS)).join(
        starts, "window_start", "left_semi").drop("window_start")


def glitch_revaluation(tx: DataFrame, blocks: DataFrame, flagged_rates: DataFrame) -> DataFrame:
    """Window totals and block rewards whose euro value a glitch changed, with both values.

    Only the transactions of windows that close on a glitch are aggregated.
    """
    clean = F.when(~F.col("glitch"), F.col("rate"))
    closing = (flagged_rates.withColumn("ord", record_order()).groupBy(floor_ts(F.col("arrival_ts"), WINDOW_SECONDS).alias("window_start"))
               .agg(F.max_by("rate", "ord").alias("_all"), F.max_by(clean, F.when(~F.col("glitch"), F.col("ord"))).alias("_clean"))
               .select("window_start", "_all", F.coalesce("_clean", F.lit(0.0)).alias("_clean")).where("_all <> _clean"))
    totals = windows.window_dedup_last(_in_windows(tx, closing)).groupBy("window_start").agg(
        F.sum(F.col("transaction_total_amount").cast(windows.SUM_TYPE)).cast("double").alias("amount"))
    none = F.lit(None)
    by_window = totals.join(closing, "window_start").select(
        F.lit("window").alias("kind"), F.col("window_start").alias("arrival_ts"), none.cast("int").alias("partition_id"),
        none.cast("long").alias("seq"), "amount", "_all", "_clean")
    valued = asof.asof_last_value(blocks.select(*decode.ENVELOPE_KEYS, F.col("block_reward").alias("amount")), flagged_rates, "rate", "_all")
    valued = asof.asof_last_value(valued, flagged_rates.where("not glitch"), "rate", "_clean")
    by_block = valued.select(F.lit("block").alias("kind"), "arrival_ts", "partition_id", "seq", "amount", "_all", "_clean")
    return by_window.unionByName(by_block).select(
        "kind", "arrival_ts", "partition_id", "seq", "amount", (F.col("amount") * F.col("_all")).alias("published_euro"),
        (F.col("amount") * F.col("_clean")).alias("clean_euro")).where("published_euro <> clean_euro")


def late_windows(tx_records: DataFrame, rate_records: DataFrame, delay_seconds: float) -> DataFrame:
    """``window_start``, ``late_transactions`` and ``late_rates`` of the windows with an accepted record that came too late.

    A record is too late when a lower offset of its partition, good or bad, arrived more than ``delay_seconds`` after it.
    """
    late = []
    for feed, records in ((TRANSACTION, tx_records), (RATE, rate_records)):
        # Offsets and times alone tell what is late; few of those messages are then decoded.
        times = records.select("partition_id", "seq", "arrival_ts").distinct()
        behind = sequences.late_arrivals(times, feed).where(F.col("lateness_seconds") > delay_seconds).select("partition_id", "seq")
        late.append(decode.decode(records.join(behind, ["partition_id", "seq"], "left_semi"), feed).select(
            floor_ts(F.col("arrival_ts"), WINDOW_SECONDS).alias("window_start"), F.lit(feed).alias("feed")))
    return late[0].unionByName(late[1]).groupBy("window_start").agg(
        F.count_if(F.col("feed") == TRANSACTION).alias("late_transactions"), F.count_if(F.col("feed") == RATE).alias("late_rates"))


def repaired_windows(tx_records: DataFrame, rate_records: DataFrame, late: DataFrame) -> DataFrame:
    """The statistics of the ``late_windows``, over all their records."""
    stats = windows.transaction_stats_from_records(_in_windows(tx_records, late), _in_windows(rate_records, late))
    return late.join(stats, "window_start").select("window_start", "late_transactions", "late_rates", *stats.columns[1:])
