"""What each address receives, from the payment lists inside transaction messages.

A message's ``out`` lists payments, ``{"addr": text, "value": satoshis}``.
Each transaction hash counts once, with the list of its last record.
Entries without a text address or a whole value are skipped one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflow.functions.json_fields import STRICT_JSON, is_json_type, parse_typed
from coinflow.functions.time_buckets import record_order
from coinflow.operators import asof, decode
from coinflow.schemas import TRANSACTION

SATOSHIS = 100_000_000


def last_messages(tx_records: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per accepted non-null hash: the order key of its last record, and the text of that message's ``keys``.

    Records are reduced to one a hash inside each map task, so a hash repeated
    all through the feed doesn't gather in one.  Archive copies change nothing.
    """
    parsed = decode.parse_records(tx_records, TRANSACTION, keys)
    accepted = F.when(F.col("code") == decode.ACCEPTED, F.col("transaction_hash"))
    last = (parsed.select(accepted.alias("transaction_hash"), record_order().alias("ord"), F.struct(*keys).alias("message"))
            .groupBy("transaction_hash").agg(F.max_by("message", "ord").alias("message"), F.max("ord").alias("ord"),
                                              F.count("transaction_hash").alias("named")))
    # A filter on the hash itself would run before the aggregation, and parse each message several times more.
    return last.where("named > 0").select("transaction_hash", "ord.*", "message.*")


def payments(out: Column) -> Column:
    """The valid entries of a payment list as ``address`` and ``value`` (satoshis); null where there is no list."""
    def entry(typed: Column) -> Column:
        value = F.try_variant_get(typed["value"], "$", "decimal(38,8)")
        whole = F.when(is_json_type(typed["value"], "BIGINT", "DECIMAL", "DOUBLE") & (value == F.floor(value)), value)
        return F.struct(F.when(is_json_type(typed["addr"], "STRING"), F.try_variant_get(typed["addr"], "$", "string")).alias("address"),
                        whole.try_cast("decimal(28,0)").alias("value"))

    # Parsed in a step of its own, so that each entry is parsed once and not for every use.
    typed = F.transform(F.from_json(out, "array<string>", STRICT_JSON), lambda text: parse_typed(text, ["addr", "value"]))
    return F.filter(F.transform(typed, entry), lambda e: e["address"].isNotNull() & e["value"].isNotNull())


def valued_payments(tx_records: DataFrame, rates: DataFrame, keys: tuple[str, ...] = ("out",)) -> DataFrame:
    """Per hash: its ``payments`` and the rate when its last record arrived, with the text of other ``keys``."""
    last = last_messages(tx_records, keys).withColumn("payments", payments(F.col("out"))).drop("out")
    return asof.asof_last_value(last, rates, "rate", "rate", bucket_seconds=asof.TRANSACTION_BUCKET_SECONDS, times=tx_records)


def address_receipts(tx_records: DataFrame, rates: DataFrame) -> DataFrame:
    """Per address: transactions that pay it, payments, and the sum in BTC and in euros at each transaction's rate."""
    # A row for each payment, and one for each different address of a transaction.
    addresses = F.transform(F.array_distinct(F.transform("payments", lambda p: p["address"])), lambda a: F.struct(
        a.alias("address"), F.lit(1).alias("first"), F.lit(None).cast("decimal(28,0)").alias("value")))
    each = F.transform("payments", lambda p: F.struct(p["address"].alias("address"), F.lit(0).alias("first"), p["value"].alias("value")))
    rows = valued_payments(tx_records, rates).select("rate", F.explode(F.concat(addresses, each)).alias("p")).select("rate", "p.*")
    return rows.groupBy("address").agg(
        F.sum("first").alias("transactions"), F.count("value").alias("payments"),
        (F.sum("value").cast("double") / SATOSHIS).alias("received"),
        (F.sum(F.col("value").cast("double") * F.col("rate")) / SATOSHIS).alias("received_euro"))
