"""Structured Streaming versions of the jobs.

Each job reads feeds with ``readStream``, keeps its offsets and state in a
checkpoint folder, and writes through a sink that survives a replay of the
same micro-batch:

* the file sink (exactly-once through its own commit log) for row streams;
* ``foreachBatch`` writers that only append, and whose readers merge what a
  replay repeats, for outputs that need a batch plan per micro-batch.

A feed is a path or a ``KafkaTopic``.  Transforms are the batch operators; only
the stateful steps differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from coinflow.config import WINDOW
from coinflow.operators import decode, sequences, windows
from coinflow.plans.tables import path_exists
from coinflow.schemas import BLOCK_STATS_COLUMNS, TRANSACTION
from coinflow.sources.feeds import FeedSource, stream_feed
from coinflow.streaming import block_values, window_stats

DEFAULT_DELAY = "10 minutes"


def begin(writer, checkpoint: str, path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start a query.  ``trigger`` holds arguments of Spark's ``trigger``, such
    as ``{"processingTime": "1 minute"}`` for a query that runs until it is
    stopped; without it the query ends when it has read what is there."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.start(path) if path else writer.start()


def wait(queries: list[StreamingQuery]) -> None:
    """Wait until every query has ended; if one fails, stop the others and raise."""
    pending = queries
    try:
        while pending:
            pending = [query for query in pending if not query.awaitTermination(1)]
    finally:
        for query in pending:
            query.stop()


def parsed_stream(spark: SparkSession, source: FeedSource, feed: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed stream decoded row by row: envelope, typed fields and ``code``."""
    return decode.parse_records(stream_feed(spark, source, max_files_per_trigger), feed)


# ------------------------------------------------------------ window statistics


def begin_transaction_stats(spark: SparkSession, tx: FeedSource, rates: FeedSource, out: str, checkpoint: str,
                            delay: str = DEFAULT_DELAY, length: str = WINDOW, max_files_per_trigger: int | None = None,
                            project=None, trigger: dict | None = None, deliver=None) -> StreamingQuery:
    """Start the live window statistics; ``window_stats`` tells how they work."""
    parsed = windows.parsed_union(stream_feed(spark, tx, max_files_per_trigger),
                                  stream_feed(spark, rates, max_files_per_trigger))
    write = window_stats.batch_writer(spark, out, delay, length, project or _unchanged, deliver)
    return begin(parsed.writeStream.foreachBatch(write), checkpoint, trigger=trigger)


def transaction_stats_stream(spark: SparkSession, tx: FeedSource, rates: FeedSource, out: str,
                             checkpoint: str, delay: str = DEFAULT_DELAY,
                             length: str = WINDOW, max_files_per_trigger: int | None = None,
                             flush: bool = True, trigger: dict | None = None) -> DataFrame:
    """Run the live window statistics and return their table.

    With ``flush``, windows still open at the end are computed as well.
    """
    wait([begin_transaction_stats(spark, tx, rates, out, checkpoint, delay, length, max_files_per_trigger,
                                  trigger=trigger)])
    if flush:
        window_stats.flush(spark, out, length, _unchanged)
    return window_stats.read_windows(spark, out, windows.STATS_SCHEMA)


def _unchanged(rows: DataFrame) -> DataFrame:
    return rows


# ------------------------------------------------------------ block valuation

_BLOCK_OUT = ("partition_id int, seq long, foundBy string, block_reward double, "
              "block_reward_euro double, block_timestamp string")


def _block_rows(valued: DataFrame) -> DataFrame:
    return valued.select(*BLOCK_STATS_COLUMNS, "hour")


def begin_block_stats(spark: SparkSession, blocks: FeedSource, rates: FeedSource, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, project=None, trigger: dict | None = None,
                      deliver=None) -> StreamingQuery:
    """Start the live block valuation; ``block_values`` tells how it works."""
    parsed = block_values.parsed_union(stream_feed(spark, blocks, max_files_per_trigger),
                                       stream_feed(spark, rates, max_files_per_trigger))
    write = block_values.batch_writer(out, project or _block_rows, deliver)
    return begin(parsed.writeStream.foreachBatch(write), checkpoint, trigger=trigger)


def block_stats_stream(spark: SparkSession, blocks: FeedSource, rates: FeedSource, out: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Run the live block valuation and return its table."""
    wait([begin_block_stats(spark, blocks, rates, out, checkpoint, max_files_per_trigger, trigger=trigger)])
    return block_values.read_blocks(spark, out, _BLOCK_OUT)


# ------------------------------------------------------------ rejects and landing


def _batch_rejects(spark: SparkSession, feed: str, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = decode.rejected(decode.classified_records(batch, feed), feed)
        path = f"{table}/feed={feed}"
        if path_exists(spark, path):
            stored = spark.read.schema("partition_id int, seq long").parquet(path)
            rows = rows.join(stored, ["partition_id", "seq"], "left_anti")
        rows.drop("feed").write.mode("append").parquet(path)
    return write


REJECT_SCHEMA = "feed string, partition_id int, seq long, value string, reason string"


def begin_feed_rejects(spark: SparkSession, feeds: dict[str, FeedSource], table: str, checkpoint_root: str,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Append each feed's rejected records to ``table`` (one folder per feed).

    Each micro-batch is decoded with the batch plan and anti-joined with the
    rows already stored, so archive copies and replayed batches add nothing.
    No record is dropped for lateness.
    """
    return [begin(stream_feed(spark, source, max_files_per_trigger).writeStream.foreachBatch(
        _batch_rejects(spark, feed, table)), f"{checkpoint_root}/{feed}", trigger=trigger)
        for feed, source in feeds.items()]


def feed_rejects_stream(spark: SparkSession, feeds: dict[str, FeedSource], table: str,
                        checkpoint_root: str, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Run the live quarantine of every feed and return its table."""
    wait(begin_feed_rejects(spark, feeds, table, checkpoint_root, max_files_per_trigger, trigger))
    return read_rejects(spark, table)


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(table).select(
        "feed", "partition_id", "seq", "value", "reason")


LANDING_SCHEMA = ("partition_id int, seq long, arrival_ts timestamp, msg_key string, "
                  "value string, feed string")


def feed_landing_stream(spark: SparkSession, feeds: dict[str, FeedSource], table: str,
                        checkpoint_root: str, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Append every delivered record to a landing table per feed, exactly once.

    Records land as delivered, archive copies included; the read-back view
    keeps one row per record.
    """
    wait([begin(stream_feed(spark, source, max_files_per_trigger, with_key=True).writeStream.format("parquet"),
                f"{checkpoint_root}/{feed}", f"{table}/feed={feed}", trigger) for feed, source in feeds.items()])
    return read_landing(spark, table)


def read_landing(spark: SparkSession, table: str) -> DataFrame:
    """The landing tables, one row per distinct record."""
    landed = spark.read.schema(LANDING_SCHEMA).parquet(table)
    return landed.dropDuplicates(["feed", "partition_id", "seq"]).select(
        "feed", "partition_id", "seq", "arrival_ts", "msg_key", "value")


# ------------------------------------------------------------ first sighting


def first_seen_stream(parsed_tx: DataFrame) -> DataFrame:
    """Each accepted non-null hash once, at its first record read.

    The de-duplication key carries the reject code, so the filter on it can
    sit after the stateful step and the JSON parse stays one projection.
    """
    return (parsed_tx.dropDuplicates(["code", "transaction_hash"])
            .where((F.col("code") == decode.ACCEPTED) & F.col("transaction_hash").isNotNull())
            .select("transaction_hash", "transaction_total_amount", "transaction_timestamp",
                    "arrival_ts"))


def first_seen_transactions_stream(spark: SparkSession, tx: FeedSource, out: str,
                                   checkpoint: str, max_files_per_trigger: int | None = None,
                                   trigger: dict | None = None) -> DataFrame:
    """Run the live first sightings and return their table."""
    first = first_seen_stream(parsed_stream(spark, tx, TRANSACTION, max_files_per_trigger))
    wait([begin(first.writeStream.format("parquet").outputMode("append"), checkpoint, out, trigger)])
    return spark.read.schema(first.schema).parquet(out)


# ------------------------------------------------------------ activity sessions

_SIGHTINGS = "partition_id int, seq long, arrival_ts timestamp, transaction_hash string, code int"


def activity_sessions_stream(spark: SparkSession, tx: FeedSource, out: str, checkpoint: str,
                             gap_seconds: int = 600, max_files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """Live activity sessions.

    The stream appends each record's arrival and hash to a table, however
    late it is, and sessions are read off that table as the batch job does.
    The reject code is stored too, so no filter repeats the JSON parse.
    """
    seen = parsed_stream(spark, tx, TRANSACTION, max_files_per_trigger).select(
        "partition_id", "seq", "arrival_ts", "transaction_hash", "code")
    wait([begin(seen.writeStream.format("parquet"), checkpoint, out, trigger)])
    distinct = spark.read.schema(_SIGHTINGS).parquet(out).where(F.col("code") == decode.ACCEPTED).distinct()
    return sequences.sessions_from_summary(sequences.bucket_hash_summary(distinct, gap_seconds), gap_seconds)
