"""Reports over decoded feeds and window statistics: rollups, top lists,
rate candles, distinct counts, quantiles, cubes, anomalies and feed health.

All are aggregations with partial (map-side) steps.  Ordered questions over
the window statistics use windows partitioned by day; the statistics table
has one row per five minutes of the span, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinflow.config import WINDOW
from coinflow.functions.payload_time import parse_payload_ts
from coinflow.functions.text import normal_name
from coinflow.functions.time_buckets import (
    floor_ts,
    record_order,
    seconds_between,
    utc_day,
    utc_hour,
    utc_hour_of_day,
    utc_weekday,
)

# Relative standard deviation of the distinct-count sketch: 0.5% keeps
# small hours exact within one and large hours well inside 5%.
APPROX_DISTINCT_RSD = 0.005
# Rank accuracy of approximate percentiles: error at most n / 10000.
PERCENTILE_ACCURACY = 10000


def transaction_stats_rollup(stats: DataFrame) -> DataFrame:
    """Window statistics rolled up to UTC hours, days and the whole span."""
    hour = utc_hour(F.col("window_start"))
    day = floor_ts(F.col("window_start"), 86400)
    rolled = (stats.select(day.alias("_day"), hour.alias("_hour"), "*")
              .rollup("_day", "_hour")
              .agg(F.grouping_id().alias("_g"),
                   F.count(F.lit(1)).alias("windows"),
                   F.sum("nb_transaction").alias("nb_transaction"),
                   F.sum("transaction_total_amount").alias("transaction_total_amount"),
                   F.sum("transaction_total_amount_euro").alias("transaction_total_amount_euro"),
                   F.max("max_amount").alias("max_amount"),
                   F.max("max_amount_euro").alias("max_amount_euro")))
    level = (F.when(F.col("_g") == 0, "hour").when(F.col("_g") == 1, "day").otherwise("all"))
    period = F.when(F.col("_g") == 0, F.col("_hour")).when(F.col("_g") == 1, F.col("_day"))
    return rolled.select(level.alias("level"), period.alias("period_start"), "windows",
                         F.col("nb_transaction").cast("long"), "transaction_total_amount",
                         "transaction_total_amount_euro", "max_amount", "max_amount_euro")


def top_windows_by_volume(stats: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` windows of highest euro value, ranked 1..n."""
    top = stats.orderBy(F.desc("transaction_total_amount_euro"), "window_start").limit(n)
    w = Window.orderBy(F.desc("transaction_total_amount_euro"), "window_start")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "window_start",
                      "transaction_total_amount_euro", "transaction_total_amount",
                      "nb_transaction")


def latest_by_hash(tx: DataFrame) -> DataFrame:
    """Per non-null hash: its last record's amount and timestamp, record count
    and first and last arrival.  One aggregation with a partial step, so a
    hash repeated all through the feed is reduced inside each map task."""
    return (tx.where(F.col("transaction_hash").isNotNull())
            .groupBy("transaction_hash")
            .agg(F.max_by(F.struct("transaction_total_amount", "transaction_timestamp"),
                          record_order()).alias("_last"),
                 F.count(F.lit(1)).alias("nb_seen"),
                 F.min("arrival_ts").alias("first_arrival_ts"),
                 F.max("arrival_ts").alias("last_arrival_ts"))
            .select("transaction_hash", "_last.transaction_total_amount",
                    "_last.transaction_timestamp", "nb_seen", "first_arrival_ts",
                    "last_arrival_ts"))


def top_transactions_euro(tx_euro: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` hashes worth most in euros at their last record."""
    last = (tx_euro.where(F.col("transaction_hash").isNotNull())
            .groupBy("transaction_hash")
            .agg(F.max_by(F.struct("transaction_total_amount", "rate", "amount_euro"),
                          record_order()).alias("_r"))
            .select("transaction_hash", "_r.*"))
    top = last.orderBy(F.desc("amount_euro"), "transaction_hash").limit(n)
    w = Window.orderBy(F.desc("amount_euro"), "transaction_hash")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "transaction_hash",
                      "transaction_total_amount", "rate", "amount_euro")


def rate_ohlc(rates: DataFrame, length: str = WINDOW) -> DataFrame:
    """Open, high, low, close and count of rates per arrival window."""
    ordk = record_order()
    return (rates.groupBy(F.window("arrival_ts", length).start.alias("window_start"))
            .agg(F.min_by("rate", ordk).alias("open"), F.max("rate").alias("high"),
                 F.min("rate").alias("low"), F.max_by("rate", ordk).alias("close"),
                 F.count(F.lit(1)).alias("n_rates")))


def rate_hourly_volatility(rates: DataFrame) -> DataFrame:
    """Per UTC hour: count, mean, sample standard deviation, minimum, maximum."""
    return (rates.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_rates"), F.avg("rate").alias("mean_rate"),
                 F.stddev_samp("rate").alias("stddev_rate"),
                 F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate")))


def windows_without_rate(parts: DataFrame) -> DataFrame:
    """Windows with transactions but no rate, from ``window_parts``."""
    return (parts.where((F.col("nb_transaction") > 0) & ~F.col("has_rate"))
            .select(F.col("window.start").alias("window_start"), "nb_transaction",
                    "transaction_total_amount"))


def rebroadcast_hashes(tx: DataFrame, length: str = WINDOW) -> DataFrame:
    """Hashes seen in two or more windows, with record and amount counts."""
    hashed = tx.where(F.col("transaction_hash").isNotNull())
    per_window = (hashed.groupBy("transaction_hash",
                                 F.window("arrival_ts", length).start.alias("_w"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("arrival_ts").alias("_first"),
                       F.max("arrival_ts").alias("_last"))
                  .groupBy("transaction_hash")
                  .agg(F.count(F.lit(1)).alias("windows"), F.sum("_n").alias("records"),
                       F.min("_first").alias("first_arrival_ts"),
                       F.max("_last").alias("last_arrival_ts"))
                  .where(F.col("windows") >= 2))
    amounts = (hashed.groupBy("transaction_hash", "transaction_total_amount")
               .agg(F.lit(1).alias("_one"))
               .groupBy("transaction_hash").agg(F.count(F.lit(1)).alias("distinct_amounts")))
    return (per_window.join(amounts, "transaction_hash")
            .select("transaction_hash", "windows", F.col("records").cast("long"),
                    "distinct_amounts", "first_arrival_ts", "last_arrival_ts"))


def distinct_hashes_daily(tx: DataFrame) -> DataFrame:
    """Per UTC day: records, exact distinct non-null hashes, null hashes."""
    return (tx.groupBy(utc_day(F.col("arrival_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("transaction_hash").alias("distinct_hashes"),
                 F.count(F.when(F.col("transaction_hash").isNull(), 1)).alias("null_hashes")))


def approx_distinct_hashes_hourly(tx: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Per UTC hour: a HyperLogLog++ estimate of distinct non-null hashes."""
    return (tx.where(F.col("transaction_hash").isNotNull())
            .groupBy(utc_hour(F.col("arrival_ts")).alias("hour"))
            .agg(F.approx_count_distinct("transaction_hash", rsd).alias("approx_hashes")))


def approx_amount_quantiles_daily(tx: DataFrame) -> DataFrame:
    """Per UTC day: exact count and approximate 50/90/99th amount percentiles."""
    q = F.percentile_approx("transaction_total_amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (tx.groupBy(utc_day(F.col("arrival_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def payload_timestamps(decoded: DataFrame, feed: str, text_col: str) -> DataFrame:
    """Payload timestamp text of a decoded feed, parsed as UTC, with the lag."""
    ts = parse_payload_ts(F.col(text_col))
    return decoded.select(
        F.lit(feed).alias("feed"), "partition_id", "seq", "arrival_ts",
        F.col(text_col).alias("payload_text"), ts.alias("payload_ts"),
        seconds_between(F.col("arrival_ts"), ts).alias("lag_seconds"))


def payload_lag_quantiles(parsed: DataFrame) -> DataFrame:
    """Per feed and UTC day: count and approximate lag percentiles."""
    q = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (parsed.where(F.col("lag_seconds").isNotNull())
            .groupBy("feed", utc_day(F.col("arrival_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("feed", "day", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def weekday_hour_cube(tx: DataFrame) -> DataFrame:
    """Records and amounts by weekday (1 = Monday) and hour, with all subtotals."""
    return (tx.select(utc_weekday(F.col("arrival_ts")).alias("weekday"),
                      utc_hour_of_day(F.col("arrival_ts")).alias("hour_of_day"),
                      "transaction_total_amount")
            .cube("weekday", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("transaction_total_amount").alias("amount")))


def volume_anomalies(stats: DataFrame, sigmas: float = 4.0, min_baseline: int = 12,
                     lookback_seconds: int = 86400) -> DataFrame:
    """Windows whose count exceeds the previous day's mean by ``sigmas`` deviations.

    Each window's baseline lies in its own day or the day before, so every
    row is placed in its own day's partition and, as baseline only, in the
    next day's; a range frame inside each day partition then sees the whole
    look-back.
    """
    day = F.floor(F.unix_seconds("window_start") / lookback_seconds)
    rows = stats.select("window_start", "nb_transaction", day.alias("_d"))
    own = rows.withColumn("_target", F.lit(True))
    nxt = rows.withColumn("_d", F.col("_d") + 1).withColumn("_target", F.lit(False))
    both = own.unionByName(nxt).withColumn("_t", F.unix_seconds("window_start"))
    frame = (Window.partitionBy("_d").orderBy("_t")
             .rangeBetween(-lookback_seconds, -1))
    n = F.col("nb_transaction").cast("double")
    scored = both.select(
        "window_start", "nb_transaction", "_target",
        F.count(F.lit(1)).over(frame).alias("_n"),
        F.avg(n).over(frame).alias("baseline_mean"),
        F.stddev_pop(n).over(frame).alias("baseline_stddev"))
    return (scored.where(F.col("_target") & (F.col("_n") >= min_baseline)
                         & (F.col("nb_transaction")
                            > F.col("baseline_mean") + sigmas * F.col("baseline_stddev")))
            .select("window_start", "nb_transaction", "baseline_mean", "baseline_stddev"))


def hash_variant_conflicts(tx: DataFrame) -> DataFrame:
    """Normal hash forms written in two or more exact spellings."""
    hashed = tx.where(F.col("transaction_hash").isNotNull())
    return (hashed.groupBy(normal_name(F.col("transaction_hash")).alias("normal_hash"),
                           "transaction_hash")
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("normal_hash")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").alias("records"))
            .where(F.col("spellings") >= 2)
            .select("normal_hash", "spellings", F.col("records").cast("long")))


def reject_counts_hourly(classified: DataFrame, feed: str) -> DataFrame:
    """Per hour and reason: rejects, all distinct records of the hour, share."""
    from coinflow.operators.decode import reason_name
    hour = utc_hour(F.col("arrival_ts"))
    per = classified.groupBy(hour.alias("hour"), "code").agg(F.count(F.lit(1)).alias("_n"))
    totals = per.groupBy("hour").agg(F.sum("_n").alias("records"))
    return (per.where(F.col("code") > 0).join(totals, "hour")
            .select(F.lit(feed).alias("feed"), "hour", reason_name(F.col("code")).alias("reason"),
                    F.col("_n").alias("rejects"), F.col("records").cast("long"),
                    (F.col("_n") / F.col("records")).alias("share")))


def feed_health_hourly(classified: DataFrame, late: DataFrame, feed: str) -> DataFrame:
    """Per hour: table rows, distinct records, copies, accepted, rejected, late.

    Everything comes from one decoding pass: ``classified_records`` keeps
    the row count of each record, and ``late`` is computed from it too.
    """
    hour = utc_hour(F.col("arrival_ts"))
    recs = classified.groupBy(hour.alias("hour")).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("code") == 0, 1)).alias("accepted"),
        F.count(F.when(F.col("code") != 0, 1)).alias("rejected"))
    lates = late.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("late"))
    return (recs.join(lates, "hour", "left")
            .select(F.lit(feed).alias("feed"), "hour", F.col("rows").cast("long"), "records",
                    (F.col("rows") - F.col("records")).cast("long").alias("copies"),
                    "accepted", "rejected",
                    F.coalesce("late", F.lit(0)).alias("late")))


def daily_opening_rate(rates: DataFrame) -> DataFrame:
    """Per UTC day of the span: the rate carried in at midnight and the day's count."""
    day = utc_day(F.col("arrival_ts"))
    per_day = rates.groupBy(day.alias("day")).agg(
        F.max_by("rate", record_order()).alias("_last"),
        F.count(F.lit(1)).alias("rates_in_day"))
    span = rates.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    timeline = days.join(per_day, "day", "left")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return timeline.select(
        "day", F.last("_last", ignorenulls=True).over(before).alias("opening_rate"),
        F.coalesce("rates_in_day", F.lit(0)).cast("long").alias("rates_in_day"))


def rate_glitches(rates: DataFrame, factor: float = 10.0) -> DataFrame:
    """Rates at least ``factor`` times above or below the median rate of the
    surrounding three UTC hours (their own, the one before and the one after).

    Each rate is counted in the medians of three hour groups; the median is
    an approximate percentile with a partial step, so no group is collected.
    """
    hour = F.floor(F.unix_seconds("arrival_ts") / 3600).cast("long")
    around = (rates.select(F.explode(F.array(hour - 1, hour, hour + 1)).alias("_h"), "rate")
              .groupBy("_h")
              .agg(F.percentile_approx("rate", 0.5, PERCENTILE_ACCURACY).alias("median_rate"),
                   F.count(F.lit(1)).alias("_n")))
    ratio = F.col("rate") / F.col("median_rate")
    return (rates.withColumn("_h", hour).join(around, "_h")
            .where((F.col("_n") >= 3) & ((ratio >= factor) | (ratio <= 1.0 / factor)))
            .select("partition_id", "seq", "arrival_ts", "rate", "median_rate",
                    ratio.alias("ratio")))


def pool_name_variants(blocks: DataFrame) -> DataFrame:
    """Pool names written in two or more spellings that differ only by case or
    surrounding white space, with the blocks under each normal form."""
    named = blocks.where(F.col("foundBy").isNotNull())
    return (named.groupBy(normal_name(F.col("foundBy")).alias("miner"), "foundBy")
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("miner")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").alias("blocks"),
                 F.sort_array(F.collect_list("foundBy")).alias("names"))
            .where(F.col("spellings") >= 2)
            .select("miner", "spellings", F.col("blocks").cast("long"), "names"))
