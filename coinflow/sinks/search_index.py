"""Send index actions to a search service's bulk endpoint.

Actions are sent from the executors, one bulk request per slice of a
partition, so nothing passes through the driver.  The request goes through
a *transport*: a callable taking the request body (newline-delimited JSON)
and returning the parsed response.  ``http_transport`` posts to
``<endpoint>/_bulk``; tests pass a recording transport instead.

A document is stored under its index, type and id, so sending the same
actions again overwrites rather than duplicates; a micro-batch replayed
after a failure is therefore harmless.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame

from coinflow.operators.documents import action_params

Transport = Callable[[bytes], dict]

BULK_ROWS = 500


def http_transport(endpoint: str, timeout: float = 60.0,
                   headers: dict[str, str] | None = None) -> Transport:
    """A transport posting bulk bodies to ``<endpoint>/_bulk``."""
    url = endpoint.rstrip("/") + "/_bulk"
    extra = dict(headers or {})

    def send(body: bytes) -> dict:
        req = urllib.request.Request(url, data=body, method="POST", headers={
            "Content-Type": "application/x-ndjson", **extra})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))
    return send


def bulk_body(rows: Iterable[dict]) -> bytes:
    """Newline-delimited bulk request for a batch of action rows."""
    lines = []
    for row in rows:
        meta = {"_index": row["index"], "_type": row["type"], "_id": row["id"]}
        for key, value in (row.get("params") or {}).items():
            meta[key] = value
        lines.append(json.dumps({"index": meta}, separators=(",", ":")))
        lines.append(row["document"])
    return ("\n".join(lines) + "\n").encode("utf-8")


def _chunks(rows: Iterator, size: int) -> Iterator[list]:
    chunk = []
    for row in rows:
        chunk.append(row.asDict())
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def send_actions(actions: DataFrame, make_transport: Callable[[], Transport],
                 default_params: dict | None = None, bulk_rows: int = BULK_ROWS) -> None:
    """Send every action row, from the executors, in bulk requests.

    ``make_transport`` is called once per partition on the executor, so it
    can open its own connection.  A response reporting errors fails the
    task, and Spark retries it; the writes are idempotent by id.
    """
    rows = actions.select("index", "type", "id", "document",
                          action_params(actions, default_params).alias("params"))

    def send_partition(part: Iterator) -> None:
        transport = make_transport()
        for chunk in _chunks(part, bulk_rows):
            reply = transport(bulk_body(chunk))
            if reply.get("errors"):
                raise RuntimeError(f"search service rejected part of a bulk request: "
                                   f"{json.dumps(reply)[:500]}")

    rows.foreachPartition(send_partition)


def bulk_lines(actions: DataFrame, default_params: dict | None = None) -> DataFrame:
    """Each action as its two bulk-request lines (action metadata, then the
    document), in one ``value`` column, built with Spark expressions."""
    from pyspark.sql import functions as F
    params = action_params(actions, default_params)
    meta = F.to_json(F.struct(F.map_concat(
        F.create_map(F.lit("_index"), F.col("index"), F.lit("_type"), F.col("type"),
                     F.lit("_id"), F.col("id")),
        params).alias("index")))
    return actions.select(F.concat_ws("\n", meta, F.col("document")).alias("value"))


def spool_actions(actions: DataFrame, folder: str, default_params: dict | None = None,
                  max_actions_per_file: int = 50_000) -> str:
    """Write the bulk requests for every action as text files under ``folder``,
    for a loader to post to the service's bulk endpoint.  Each file holds
    whole requests (an action line and its document line) and at most
    ``max_actions_per_file`` actions."""
    (bulk_lines(actions, default_params).write.mode("errorifexists")
     .option("maxRecordsPerFile", max_actions_per_file).text(folder))
    return folder


def read_spool(spark, folder: str, keep: Iterable[str] = ()) -> DataFrame:
    """The spooled bulk requests as ``index, type, id, document, params`` rows,
    and the columns ``keep`` that the folder is partitioned by.

    Each file is read whole (files are capped in size when written) and cut
    once into its requests, each an action line and its document line.
    """
    from pyspark.sql import functions as F
    files = spark.read.text(folder, wholetext=True)
    requests = files.select(*keep, F.explode(F.regexp_extract_all("value", F.lit("[^\n]+\n[^\n]*"), F.lit(0))).alias("request"))
    rows = requests.select(
        *keep,
        F.from_json(F.substring_index("request", "\n", 1), "struct<index: map<string,string>>").getField("index").alias("m"),
        F.substring_index("request", "\n", -1).alias("document"))
    reserved = F.array(F.lit("_index"), F.lit("_type"), F.lit("_id"))
    return rows.select(
        *keep, F.col("m")["_index"].alias("index"), F.col("m")["_type"].alias("type"),
        F.col("m")["_id"].alias("id"), "document",
        F.map_filter("m", lambda k, v: ~F.array_contains(reserved, k)).alias("params"))


def stream_to_search_index(actions: DataFrame, make_transport: Callable[[], Transport],
                           checkpoint: str, default_params: dict | None = None):
    """Start a streaming query sending each micro-batch of actions."""
    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        send_actions(batch, make_transport, default_params)
    return (actions.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).start())
