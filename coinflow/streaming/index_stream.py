"""The whole live job: three feed streams in, index actions and rejects out.

Streaming queries run side by side and share one output folder:

* window statistics, formatted as ``transactions`` actions;
* valued blocks, formatted as ``blocks`` actions;
* accepted rates (copies once), formatted as ``rates`` actions;
* the rejects of all three feeds.

Action ids are stable (index plus window start, or plus partition and
offset), so a restart from the checkpoints, or a flush of windows still open
at the end of input, never writes an id twice in the read-back table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from coinflow.config import WINDOW
from coinflow.operators import decode, documents, windows
from coinflow.schemas import BLOCK, RATE, TRANSACTION
from coinflow.sources.feeds import FeedSource
from coinflow.streaming import block_values, live, window_stats

ACTION_COLUMNS = ("index", "type", "id", "document", "params")
_ACTION = "index string, type string, id string, document string, params map<string,string>"


def transaction_actions(stats: DataFrame) -> DataFrame:
    return documents.transaction_documents(stats).select(
        "index", "type",
        documents.document_id(documents.TRANSACTIONS_INDEX,
                              F.unix_micros("window_start")).alias("id"),
        "document", documents.params_column().alias("params"), "window_start")


def block_actions(valued: DataFrame) -> DataFrame:
    """Actions of valued blocks, with the record and the hour by which they are stored."""
    return valued.select(
        F.lit(documents.BLOCKS_INDEX).alias("index"), F.lit(documents.BLOCK_TYPE).alias("type"),
        documents.document_id(documents.BLOCKS_INDEX, F.col("partition_id"), F.col("seq")).alias("id"),
        documents.to_document(documents.BLOCK_FIELDS).alias("document"), documents.params_column().alias("params"),
        "partition_id", "seq", "hour")


def rate_actions(rates: DataFrame) -> DataFrame:
    return documents.rate_documents(rates).select(
        "index", "type",
        documents.document_id(documents.RATES_INDEX, F.col("partition_id"),
                              F.col("seq")).alias("id"),
        "document", documents.params_column().alias("params"))


def begin(spark: SparkSession, feeds: dict[str, FeedSource], out: str, delay: str = live.DEFAULT_DELAY,
          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start all queries of the job side by side."""
    actions, ck = f"{out}/actions", f"{out}/checkpoints"
    rates = (live.parsed_stream(spark, feeds[RATE], RATE, max_files_per_trigger)
             .dropDuplicates(["partition_id", "seq"])
             .where(F.col("code") == decode.ACCEPTED))
    return [
        live.begin_transaction_stats(
            spark, feeds[TRANSACTION], feeds[RATE], f"{actions}/transactions", f"{ck}/transactions", delay,
            max_files_per_trigger=max_files_per_trigger, project=transaction_actions, trigger=trigger),
        live.begin_block_stats(
            spark, feeds[BLOCK], feeds[RATE], f"{actions}/blocks", f"{ck}/blocks",
            max_files_per_trigger=max_files_per_trigger, project=block_actions, trigger=trigger),
        live.begin(rate_actions(rates).writeStream.format("parquet"), f"{ck}/rates", f"{actions}/rates", trigger),
        *live.begin_feed_rejects(spark, feeds, f"{out}/rejects", f"{ck}/rejects", max_files_per_trigger, trigger),
    ]


def run(spark: SparkSession, feeds: dict[str, FeedSource], out: str, delay: str = live.DEFAULT_DELAY,
        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Run the job and return its actions.

    By default it ends when it has read what is there.  With a ``trigger``
    such as ``{"processingTime": "1 minute"}`` it runs until it is stopped.
    """
    live.wait(begin(spark, feeds, out, delay, max_files_per_trigger, trigger))
    window_stats.flush(spark, f"{out}/actions/transactions", WINDOW, transaction_actions)
    return read_actions(spark, f"{out}/actions")


def read_actions(spark: SparkSession, actions: str) -> DataFrame:
    """The actions of the three indices, one row per id."""
    schema = transaction_actions(spark.createDataFrame([], windows.STATS_SCHEMA)).schema.toDDL()
    tx = window_stats.read_windows(spark, f"{actions}/transactions", schema).select(*ACTION_COLUMNS)
    blocks = block_values.read_blocks(spark, f"{actions}/blocks", f"{_ACTION}, partition_id int, seq long").select(*ACTION_COLUMNS)
    rates = spark.read.parquet(f"{actions}/rates").select(*ACTION_COLUMNS)
    return tx.unionByName(blocks).unionByName(rates)


def no_actions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], _ACTION)
