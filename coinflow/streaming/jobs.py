"""Live jobs over a folder of feeds, each run until its input is drained.

Each function takes a session and the folder holding the three feeds,
streams them, and returns the job's output table read back.  Outputs and
checkpoints go to a fresh folder under the session's checkpoint folder;
rerunning a function with the same ``out`` folder resumes from its
checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinflow.config import fresh_folder
from coinflow.schemas import BLOCK, FEEDS, RATE, TRANSACTION
from coinflow.sources.feeds import feed_path
from coinflow.streaming import live


def _folder(spark: SparkSession, name: str, out: str | None) -> str:
    return out or fresh_folder(spark, name)


def transaction_stats_stream(spark: SparkSession, base: str, out: str | None = None,
                             delay: str = live.DEFAULT_DELAY) -> DataFrame:
    """Live five-minute statistics with a lateness delay, then a flush."""
    out = _folder(spark, "transaction-stats-stream", out)
    return live.transaction_stats_stream(
        spark, feed_path(base, TRANSACTION), feed_path(base, RATE), f"{out}/table",
        f"{out}/checkpoint", delay)


def block_stats_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Live block valuation holding the last rate in checkpointed state."""
    out = _folder(spark, "block-stats-stream", out)
    return live.block_stats_stream(spark, feed_path(base, BLOCK), feed_path(base, RATE),
                                   f"{out}/table", f"{out}/checkpoint")


def feed_rejects_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Live quarantine of the three feeds' bad messages."""
    out = _folder(spark, "feed-rejects-stream", out)
    return live.feed_rejects_stream(spark, {f: feed_path(base, f) for f in FEEDS},
                                    f"{out}/table", f"{out}/checkpoint")


def feed_landing_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land the three raw feeds exactly once."""
    out = _folder(spark, "feed-landing-stream", out)
    return live.feed_landing_stream(spark, {f: feed_path(base, f) for f in FEEDS},
                                    f"{out}/table", f"{out}/checkpoint")


def first_seen_transactions_stream(spark: SparkSession, base: str,
                                   out: str | None = None) -> DataFrame:
    """Each transaction hash once, when first read."""
    out = _folder(spark, "first-seen-stream", out)
    return live.first_seen_transactions_stream(spark, feed_path(base, TRANSACTION),
                                               f"{out}/table", f"{out}/checkpoint")


def index_feeds_stream(spark: SparkSession, base: str, out: str | None = None,
                       delay: str = live.DEFAULT_DELAY) -> DataFrame:
    """The whole live job: actions per index and a rejects table."""
    from coinflow.streaming import index_stream
    out = _folder(spark, "index-feeds-stream", out)
    return index_stream.run(spark, {f: feed_path(base, f) for f in FEEDS}, out, delay)


def transaction_activity_sessions_stream(spark: SparkSession, base: str,
                                         out: str | None = None) -> DataFrame:
    """Live activity sessions, equal in the end to the batch sessions."""
    out = _folder(spark, "activity-sessions-stream", out)
    return live.activity_sessions_stream(spark, feed_path(base, TRANSACTION), f"{out}/table",
                                         f"{out}/checkpoint")


def search_index_stream(spark: SparkSession, base: str, out: str | None = None, endpoint: str | None = None,
                        until_stopped: bool = False, delay: str = live.DEFAULT_DELAY) -> DataFrame:
    """Keep the search index current from the folder's feeds; the last request for each id."""
    from coinflow.streaming import search_service
    out = _folder(spark, "search-index-stream", out)
    return search_service.serve(spark, {f: feed_path(base, f) for f in FEEDS}, out, until_stopped, endpoint, delay=delay)
