"""The live service that keeps a search index current.

Rates and valued blocks are sent as they are read, a transaction window once
it closes, and again if late records of a slow partition change it.  Each
micro-batch is posted to the service's bulk endpoint, if there is one, and its
requests are kept as text files in the order of delivery: the record of what
was sent, or the input of a loader where no service can be reached.

A document's id depends only on its window or record.  A micro-batch repeated after
a stop therefore sends the same ids again, and none twice under another.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from coinflow.config import WINDOW
from coinflow.operators import decode
from coinflow.plans.tables import path_exists
from coinflow.schemas import BLOCK, RATE, TRANSACTION
from coinflow.sinks import search_index
from coinflow.sources.feeds import FeedSource, stream_feed
from coinflow.streaming import index_stream, live, window_stats

EVERY = {"processingTime": "1 minute"}
ACTIONS_PER_FILE = 50_000


def _transport(endpoint: str | None, make_transport: Callable | None) -> Callable | None:
    return partial(search_index.http_transport, endpoint) if endpoint else make_transport


def _delivery(folder: str, make_transport: Callable | None, params: dict | None) -> Callable[[DataFrame, int], None]:
    def deliver(actions: DataFrame, number: int) -> None:
        if make_transport:
            search_index.send_actions(actions, make_transport, params)
        (search_index.bulk_lines(actions, params).write.mode("append").option("maxRecordsPerFile", ACTIONS_PER_FILE)
         .text(f"{folder}/delivery={number}"))
    return deliver


def begin(spark: SparkSession, feeds: dict[str, FeedSource], out: str, endpoint: str | None = None,
          make_transport: Callable | None = None, params: dict | None = None, delay: str = live.DEFAULT_DELAY,
          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the service's queries; with the default ``trigger`` they run until they are stopped.

    ``endpoint`` is the address of the search service.  ``make_transport`` can take its place:
    a function that gives each task its own way of sending a request.  ``params`` are request parameters
    of every action.  Rejected records are set aside in ``out/rejects``.
    """
    make_transport = _transport(endpoint, make_transport)
    requests, state, ck = f"{out}/requests", f"{out}/state", f"{out}/checkpoints"
    trigger = trigger or EVERY
    to = {name: _delivery(f"{requests}/stream={name}", make_transport, params) for name in ("transactions", "blocks", "rates")}

    def send_rates(batch: DataFrame, batch_id: int) -> None:
        to["rates"](index_stream.rate_actions(decode.decode_rates(batch)), batch_id)

    rates = stream_feed(spark, feeds[RATE], max_files_per_trigger)
    return [
        live.begin_transaction_stats(
            spark, feeds[TRANSACTION], feeds[RATE], f"{state}/transactions", f"{ck}/transactions", delay,
            max_files_per_trigger=max_files_per_trigger, project=index_stream.transaction_actions, trigger=trigger,
            deliver=to["transactions"]),
        live.begin_block_stats(
            spark, feeds[BLOCK], feeds[RATE], f"{state}/blocks", f"{ck}/blocks", max_files_per_trigger=max_files_per_trigger,
            project=index_stream.block_actions, trigger=trigger, deliver=to["blocks"]),
        live.begin(rates.writeStream.foreachBatch(send_rates), f"{ck}/rates", trigger=trigger),
        *live.begin_feed_rejects(spark, feeds, f"{out}/rejects", f"{ck}/rejects", max_files_per_trigger, trigger),
    ]


def serve(spark: SparkSession, feeds: dict[str, FeedSource], out: str, until_stopped: bool = True,
          endpoint: str | None = None, make_transport: Callable | None = None, params: dict | None = None,
          delay: str = live.DEFAULT_DELAY, max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Run the service, and return the last request delivered for each id.

    With ``until_stopped`` it returns only when its queries are stopped.  Without it, the service
    ends once the input is used up, and windows still open are delivered as they are.
    """
    trigger = trigger if until_stopped else {"availableNow": True}
    live.wait(begin(spark, feeds, out, endpoint, make_transport, params, delay, max_files_per_trigger, trigger))
    if not until_stopped:
        window_stats.flush(spark, f"{out}/state/transactions", WINDOW, index_stream.transaction_actions,
                           _delivery(f"{out}/requests/stream=transactions", _transport(endpoint, make_transport), params))
    return last_requests(spark, f"{out}/requests")


def last_requests(spark: SparkSession, requests: str) -> DataFrame:
    """The last request kept for each id: ``index, type, id, document, params``."""
    columns = list(index_stream.ACTION_COLUMNS)
    if not path_exists(spark, requests):
        return index_stream.no_actions(spark)
    rows = search_index.read_spool(spark, requests, keep=["delivery"])
    return rows.groupBy("id").agg(F.max_by(F.struct(*columns), "delivery").alias("r")).select("r.*")
