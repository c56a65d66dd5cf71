"""Search-index documents and index actions.

A document is a JSON object written with ``to_json`` (null fields kept).  An
index action adds the index name, the document type, a stable id and the
request parameters.  The id is a SHA-256 of the index name and what
identifies the row (the window start, or the record's partition and
offset), so a rerun or a replay writes the same ids and overwrites rather
than duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRANSACTIONS_INDEX, TRANSACTION_TYPE = "transactions", "transaction"
BLOCKS_INDEX, BLOCK_TYPE = "blocks", "block"
RATES_INDEX, RATE_TYPE = "rates", "rate"

TRANSACTION_FIELDS = ("max_amount", "max_amount_euro", "transaction_total_amount",
                      "transaction_total_amount_euro", "nb_transaction", "transaction_timestamp")
BLOCK_FIELDS = ("foundBy", "block_reward", "block_reward_euro", "block_timestamp")
RATE_FIELDS = ("rate", "timestamp")

KEEP_NULLS = {"ignoreNullFields": "false"}


def to_document(fields) -> Column:
    return F.to_json(F.struct(*[F.col(f) for f in fields]), KEEP_NULLS)


def document_id(index: str, *parts: Column) -> Column:
    """Stable id: SHA-256 of the index name and the row's identity."""
    return F.sha2(F.concat_ws("|", F.lit(index), *[p.cast("string") for p in parts]), 256)


def params_column(params: dict[str, object] | None = None) -> Column:
    """Request parameters as a string map; keys and values become text, null
    values stay null."""
    if not params:
        return F.create_map().cast("map<string,string>")
    items = []
    for key, value in params.items():
        items.append(F.lit(str(key)))
        items.append(F.lit(None).cast("string") if value is None else F.lit(str(value)))
    return F.create_map(*items)


def transaction_documents(stats: DataFrame) -> DataFrame:
    return stats.select("window_start", to_document(TRANSACTION_FIELDS).alias("document"),
                        F.lit(TRANSACTIONS_INDEX).alias("index"),
                        F.lit(TRANSACTION_TYPE).alias("type"))


def block_documents(block_stats: DataFrame) -> DataFrame:
    return block_stats.select("partition_id", "seq",
                              to_document(BLOCK_FIELDS).alias("document"),
                              F.lit(BLOCKS_INDEX).alias("index"), F.lit(BLOCK_TYPE).alias("type"))


def rate_documents(rates: DataFrame) -> DataFrame:
    return rates.select("partition_id", "seq", to_document(RATE_FIELDS).alias("document"),
                        F.lit(RATES_INDEX).alias("index"), F.lit(RATE_TYPE).alias("type"))


def union_documents(tx_docs: DataFrame, block_docs: DataFrame, rate_docs: DataFrame) -> DataFrame:
    cols = ("document", "index", "type")
    return tx_docs.select(*cols).unionByName(block_docs.select(*cols)).unionByName(
        rate_docs.select(*cols))


def index_actions(stats: DataFrame, block_stats: DataFrame, rates: DataFrame,
                  params: dict[str, object] | None = None) -> DataFrame:
    """``index, type, id, document, params`` for every stats row, valued block and rate."""
    p = params_column(params)
    tx = transaction_documents(stats).select(
        "index", "type",
        document_id(TRANSACTIONS_INDEX, F.unix_micros("window_start")).alias("id"),
        "document", p.alias("params"))
    blocks = block_documents(block_stats).select(
        "index", "type", document_id(BLOCKS_INDEX, F.col("partition_id"), F.col("seq")).alias("id"),
        "document", p.alias("params"))
    rate = rate_documents(rates).select(
        "index", "type", document_id(RATES_INDEX, F.col("partition_id"), F.col("seq")).alias("id"),
        "document", p.alias("params"))
    return tx.unionByName(blocks).unionByName(rate)


def action_params(actions: DataFrame, default: dict[str, object] | None = None) -> Column:
    """The ``params`` of an action row as a string map, or ``default`` when the
    column is absent, null or not a map."""
    fallback = params_column(default)
    if "params" not in actions.columns:
        return fallback
    dtype = actions.schema["params"].dataType.simpleString()
    if not dtype.startswith("map<"):
        return fallback
    return F.coalesce(F.col("params").cast("map<string,string>"), fallback)
