"""Batch jobs over a folder holding the three archived feeds.

Every function takes a session and the folder (``tx_feed.parquet``,
``rate_feed.parquet``, ``block_feed.parquet`` inside it) and returns the
job's result as a DataFrame.  Jobs that store tables write them below the
session's checkpoint folder (``spark.checkpoint.dir``) unless given paths.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflow.config import WINDOW, fresh_folder
from coinflow.operators import (asof, blocks, decode, documents, receipts, reports, sequences, traffic,
                                windows)
from coinflow.plans import inputs, tables
from coinflow.schemas import BLOCK, FEEDS, RATE, TRANSACTION

# ---------------------------------------------------------------- sources


def _source(spark: SparkSession, base: str, feed: str) -> DataFrame:
    # Copies are equal in every column, so a distinct over the envelope keeps
    # one row per record with a hash aggregation.
    return inputs.records(spark, base, feed).select(
        "partition_id", "seq", "arrival_ts", "value").distinct()


def source_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The transaction feed's distinct records in the common envelope."""
    return _source(spark, base, TRANSACTION)


def source_rates(spark: SparkSession, base: str) -> DataFrame:
    """The rate feed's distinct records in the common envelope."""
    return _source(spark, base, RATE)


def source_blocks(spark: SparkSession, base: str) -> DataFrame:
    """The block feed's distinct records in the common envelope."""
    return _source(spark, base, BLOCK)


# ---------------------------------------------------------------- decoding


def decode_transactions(spark: SparkSession, base: str) -> DataFrame:
    return inputs.transactions(spark, base)


def decode_rates(spark: SparkSession, base: str) -> DataFrame:
    return inputs.rates(spark, base)


def decode_blocks(spark: SparkSession, base: str) -> DataFrame:
    return inputs.blocks(spark, base)


def feed_rejects(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Write every record of the three feeds that fails decoding to a table, with its reason; returns the table."""
    return _merge_rejects(spark, decode.feed_rejects(inputs.all_records(spark, base)), table_path)


def _merge_rejects(spark: SparkSession, rejects: DataFrame, path: str | None) -> DataFrame:
    return tables.merge_by_key(spark, path or fresh_folder(spark, "feed-rejects"), rejects,
                               ["feed", "partition_id", "seq"], partition_by=("feed",))


def filter_required_keys(spark: SparkSession, base: str) -> DataFrame:
    parts = [decode.with_required_keys(inputs.records(spark, base, f), f) for f in FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- windows


def _tx_rates(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return inputs.transactions(spark, base), inputs.rates(spark, base)


def _raw_tx_rates(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return inputs.records(spark, base, TRANSACTION), inputs.records(spark, base, RATE)


def _stats(spark: SparkSession, base: str) -> DataFrame:
    return windows.transaction_stats_from_records(*_raw_tx_rates(spark, base))


def transaction_stats(spark: SparkSession, base: str, length: str = WINDOW, rejects_path: str | None = None,
                      stats_path: str | None = None) -> DataFrame:
    """Per five-minute window: deduplicated count, total, maximum, euro values.

    Writes two tables, the statistics and the rejected records of both feeds
    with their reasons, and returns the statistics.  Both come from the same
    decoded rows, so no message is parsed twice.
    """
    parsed = windows.parsed_union(*_raw_tx_rates(spark, base)).persist(StorageLevel.MEMORY_AND_DISK)
    _merge_rejects(spark, decode.rejected_union(parsed), rejects_path)
    stats = windows.stats_from_parts(windows.window_parts_from_parsed(parsed.drop("value"), length))
    written = tables.merge_by_key(spark, stats_path or fresh_folder(spark, "transaction-stats"), stats, ["window_start"])
    parsed.unpersist()
    return written


def union_transactions_rates(spark: SparkSession, base: str) -> DataFrame:
    return windows.union_transactions_rates(*_tx_rates(spark, base))


def tumbling_window(spark: SparkSession, base: str, length: str = WINDOW) -> DataFrame:
    return windows.tumbling_window(windows.union_transactions_rates(*_tx_rates(spark, base)),
                                   length)


def window_dedup_last(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_dedup_last(inputs.transactions(spark, base))


def _parts(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_parts_from_records(*_raw_tx_rates(spark, base))


def window_count(spark: SparkSession, base: str) -> DataFrame:
    return _parts(spark, base).select(F.col("window.start").alias("window_start"),
                                      "nb_transaction")


def window_total(spark: SparkSession, base: str) -> DataFrame:
    return _parts(spark, base).select(F.col("window.start").alias("window_start"),
                                      "transaction_total_amount")


def window_max(spark: SparkSession, base: str) -> DataFrame:
    return _parts(spark, base).select(F.col("window.start").alias("window_start"), "max_amount")


def window_last_timestamp(spark: SparkSession, base: str) -> DataFrame:
    return _parts(spark, base).select(F.col("window.start").alias("window_start"),
                                      "transaction_timestamp")


def window_closing_rate(spark: SparkSession, base: str) -> DataFrame:
    return _parts(spark, base).select(F.col("window.start").alias("window_start"), "rate")


def window_euro_conversion(spark: SparkSession, base: str) -> DataFrame:
    return windows.stats_from_parts(_parts(spark, base)).select(
        "window_start", "max_amount_euro", "transaction_total_amount_euro")


def sliding_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Statistics over 15-minute windows starting every 5 minutes."""
    return windows.transaction_stats_from_records(*_raw_tx_rates(spark, base),
                                                  "15 minutes", WINDOW)


def transaction_stats_rollup(spark: SparkSession, base: str) -> DataFrame:
    return reports.transaction_stats_rollup(_stats(spark, base))


def top_windows_by_volume(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_windows_by_volume(_stats(spark, base))


def windows_without_rate(spark: SparkSession, base: str) -> DataFrame:
    return reports.windows_without_rate(_parts(spark, base))


def volume_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return reports.volume_anomalies(_stats(spark, base))


# ---------------------------------------------------------------- as-of


def asof_latest_rate(spark: SparkSession, base: str) -> DataFrame:
    return blocks.asof_latest_rate(inputs.blocks(spark, base), inputs.rates(spark, base))


def block_stats(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted block valued at the last rate arrived at or before it."""
    return blocks.block_stats(inputs.blocks(spark, base), inputs.rates(spark, base))


def transaction_euro_asof(spark: SparkSession, base: str) -> DataFrame:
    tx = inputs.transactions(spark, base).select(
        "partition_id", "seq", "arrival_ts", "transaction_hash", "transaction_total_amount")
    valued = asof.asof_last_value(tx, inputs.rates(spark, base), "rate", "rate",
                                  bucket_seconds=asof.TRANSACTION_BUCKET_SECONDS,
                                  times=inputs.records(spark, base, TRANSACTION))
    return valued.withColumn("amount_euro",
                             F.col("transaction_total_amount") * F.col("rate"))


def top_transactions_euro(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_transactions_euro(transaction_euro_asof(spark, base))


def daily_opening_rate(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_opening_rate(inputs.rates(spark, base))


# ---------------------------------------------------------------- blocks


def block_dedup(spark: SparkSession, base: str) -> DataFrame:
    return blocks.block_dedup(inputs.blocks(spark, base))


def _valued_blocks(spark: SparkSession, base: str) -> DataFrame:
    return blocks.valued_distinct_blocks(inputs.blocks(spark, base), inputs.rates(spark, base))


def miner_rewards(spark: SparkSession, base: str) -> DataFrame:
    return blocks.miner_rewards(_valued_blocks(spark, base))


def miner_daily_share(spark: SparkSession, base: str) -> DataFrame:
    return blocks.miner_daily_share(blocks.block_dedup(inputs.blocks(spark, base)))


def miner_cumulative_rewards(spark: SparkSession, base: str) -> DataFrame:
    return blocks.miner_cumulative_rewards(_valued_blocks(spark, base))


def block_rewards_daily(spark: SparkSession, base: str) -> DataFrame:
    return blocks.block_rewards_daily(_valued_blocks(spark, base))


def block_intervals(spark: SparkSession, base: str) -> DataFrame:
    return sequences.block_intervals(blocks.block_dedup(inputs.blocks(spark, base)))


def traffic_between_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct block: the transactions that arrived since the block before it."""
    return traffic.traffic_between_blocks(
        inputs.transactions(spark, base), blocks.block_dedup(inputs.blocks(spark, base)), inputs.rates(spark, base),
        times=inputs.records(spark, base, TRANSACTION))


# ---------------------------------------------------------------- documents


def transaction_documents(spark: SparkSession, base: str) -> DataFrame:
    return documents.transaction_documents(_stats(spark, base))


def block_documents(spark: SparkSession, base: str) -> DataFrame:
    return documents.block_documents(block_stats(spark, base))


def rate_documents(spark: SparkSession, base: str) -> DataFrame:
    return documents.rate_documents(inputs.rates(spark, base))


def union_documents(spark: SparkSession, base: str) -> DataFrame:
    return documents.union_documents(transaction_documents(spark, base),
                                     block_documents(spark, base), rate_documents(spark, base))


def index_actions(spark: SparkSession, base: str,
                  params: dict[str, object] | None = None) -> DataFrame:
    """Index actions for window stats, valued blocks and rates."""
    rates = inputs.rates(spark, base)
    stats = _stats(spark, base)
    valued = blocks.block_stats(inputs.blocks(spark, base), rates)
    return documents.index_actions(stats, valued, rates, params)


def index_feeds(spark: SparkSession, base: str | None, actions_path: str | None = None,
                rejects_path: str | None = None, length: str = WINDOW,
                params: dict[str, object] | None = None,
                feed_paths: dict[str, str] | None = None) -> DataFrame:
    """The whole batch job: write the index actions (stored by index, merged
    by id) and the rejects table; return the actions table read back.

    Feeds are read from ``base`` or from ``feed_paths`` (feed tag to table
    location); ``length`` is the window length and ``params`` the default
    request parameters of every action.
    """
    actions_path = actions_path or fresh_folder(spark, "index-actions")
    if feed_paths:
        from coinflow.sources.feeds import read_feed
        feeds = {f: read_feed(spark, feed_paths[f]) for f in FEEDS}
    else:
        feeds = inputs.all_records(spark, base)
    # The rejects and the actions are two writes over the same decoded
    # records; keep the narrow decoded rows rather than parse twice.
    classified = {f: decode.classified_records(df, f).persist(StorageLevel.MEMORY_AND_DISK)
                  for f, df in feeds.items()}
    tx = decode.accepted(classified[TRANSACTION], TRANSACTION)
    rates = decode.accepted(classified[RATE], RATE)
    blk = decode.accepted(classified[BLOCK], BLOCK)
    stats = windows.transaction_stats(tx, rates, length)
    valued = blocks.block_stats(blk, rates)
    actions = documents.index_actions(stats, valued, rates, params)
    rejected = decode.rejected(classified[TRANSACTION], TRANSACTION).unionByName(
        decode.rejected(classified[RATE], RATE)).unionByName(
        decode.rejected(classified[BLOCK], BLOCK))
    _merge_rejects(spark, rejected, rejects_path)
    written = tables.merge_buckets(spark, actions_path, actions, ["id"], ("index",))
    for df in classified.values():
        df.unpersist()
    return written


def search_index_sink(spark: SparkSession, base: str, endpoint: str | None = None,
                      spool_path: str | None = None,
                      params: dict[str, object] | None = None) -> DataFrame:
    """Send every index action to the search service.

    With ``endpoint``, bulk requests are posted from the executors to
    ``<endpoint>/_bulk`` and the actions sent are returned.  Without it, the
    same bulk requests are written as text files (``spool_path``, or a new
    folder under the checkpoint folder) for a loader to post, and the
    requests are returned as read back from those files.
    """
    from coinflow.sinks import search_index
    actions = index_actions(spark, base, params)
    if endpoint:
        search_index.send_actions(actions, lambda: search_index.http_transport(endpoint))
        return actions
    folder = spool_path or fresh_folder(spark, "search-index-bulk")
    search_index.spool_actions(actions, folder)
    return search_index.read_spool(spark, folder)


# ---------------------------------------------------------------- transactions


def transaction_latest_by_hash(spark: SparkSession, base: str,
                               table_path: str | None = None) -> DataFrame:
    """Merge the feed into a table keyed by hash; returns the table."""
    from coinflow.plans import upserts
    return upserts.merge_latest_by_hash(spark, inputs.transactions(spark, base),
                                        table_path or fresh_folder(spark, "latest-by-hash"))


def window_stats_upsert(spark: SparkSession, base: str, start: str | None = None,
                        end: str | None = None, table_path: str | None = None) -> DataFrame:
    """Recompute the statistics of ``[start, end)`` and merge them by window.

    Without a range, the range is the feeds' whole span, which backfills
    the table in one merge.
    """
    from coinflow.plans import upserts
    path = table_path or fresh_folder(spark, "window-stats")
    tx, rates = _tx_rates(spark, base)
    if start is None or end is None:
        start, end = upserts.feed_span(tx, rates)
    return upserts.merge_window_stats(spark, tx, rates, start, end, path)


def address_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Per receiving address: transactions, payments, and the sum in BTC and in euros."""
    return receipts.address_receipts(inputs.records(spark, base, TRANSACTION), inputs.rates(spark, base))


def rebroadcast_hashes(spark: SparkSession, base: str) -> DataFrame:
    return reports.rebroadcast_hashes(inputs.transactions(spark, base))


def distinct_hashes_daily(spark: SparkSession, base: str) -> DataFrame:
    return reports.distinct_hashes_daily(inputs.transactions(spark, base))


def approx_distinct_hashes_hourly(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_distinct_hashes_hourly(inputs.transactions(spark, base))


def approx_amount_quantiles_daily(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_amount_quantiles_daily(inputs.transactions(spark, base))


def weekday_hour_cube(spark: SparkSession, base: str) -> DataFrame:
    return reports.weekday_hour_cube(inputs.transactions(spark, base))


def hash_variant_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return reports.hash_variant_conflicts(inputs.transactions(spark, base))


def transaction_activity_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sequences.activity_sessions(inputs.transactions(spark, base))


# ---------------------------------------------------------------- rates


def rate_ohlc_5min(spark: SparkSession, base: str) -> DataFrame:
    return reports.rate_ohlc(inputs.rates(spark, base))


def rate_hourly_volatility(spark: SparkSession, base: str) -> DataFrame:
    return reports.rate_hourly_volatility(inputs.rates(spark, base))


def rate_glitches(spark: SparkSession, base: str) -> DataFrame:
    """Rates ten times above or below the median of the surrounding hours."""
    return reports.rate_glitches(inputs.rates(spark, base))


def pool_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Pool names that occur in several spellings (case, surrounding spaces)."""
    return reports.pool_name_variants(blocks.block_dedup(inputs.blocks(spark, base)))


def rate_outages(spark: SparkSession, base: str) -> DataFrame:
    return sequences.rate_outages(inputs.rates(spark, base))


# ---------------------------------------------------------------- feed quality


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return _union_all([sequences.late_arrivals(inputs.records(spark, base, f), f) for f in FEEDS])


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    return _union_all([sequences.offset_gaps(inputs.records(spark, base, f), f) for f in FEEDS])


def reject_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    return _union_all([
        reports.reject_counts_hourly(
            decode.classified_records(inputs.records(spark, base, f), f), f)
        for f in FEEDS])


def feed_health_hourly(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for f in FEEDS:
        classified = decode.classified_records(inputs.records(spark, base, f), f)
        parts.append(reports.feed_health_hourly(
            classified, sequences.late_arrivals(classified, f), f))
    return _union_all(parts)


_TEXT = {TRANSACTION: "transaction_timestamp", RATE: "timestamp", BLOCK: "block_timestamp"}


def payload_timestamp_parse(spark: SparkSession, base: str) -> DataFrame:
    return _union_all([
        reports.payload_timestamps(decode.decode(inputs.records(spark, base, f), f), f, _TEXT[f])
        for f in FEEDS])


def payload_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.payload_lag_quantiles(payload_timestamp_parse(spark, base))
