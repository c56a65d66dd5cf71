"""Feed names, message keys and output schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTION = "transaction"
RATE = "rate"
BLOCK = "block"
FEEDS = (TRANSACTION, RATE, BLOCK)

# Table name of each archived feed, by feed tag.
FEED_TABLES = {TRANSACTION: "tx_feed", RATE: "rate_feed", BLOCK: "block_feed"}

# Keys a message must carry to be decoded, exact names with case.
REQUIRED_KEYS = {
    TRANSACTION: ("transaction_total_amount", "transaction_hash", "transaction_timestamp"),
    RATE: ("rate", "timestamp"),
    BLOCK: ("block_reward", "block_found_by", "block_timestamp"),
}

# The one numeric key of each message; it must hold a JSON number.
NUMBER_KEY = {
    TRANSACTION: "transaction_total_amount",
    RATE: "rate",
    BLOCK: "block_reward",
}

# Transaction amounts at or beyond this absolute value are rejected.
AMOUNT_LIMIT = 1e10

# Reasons a record is set aside, in the order they are tested.
MALFORMED = "malformed"
MISSING_KEY = "missing_key"
BAD_NUMBER = "bad_number"

# Envelope of a raw feed record as delivered by the broker.
ENVELOPE = T.StructType([
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

ENVELOPE_COLUMNS = ("partition_id", "seq", "arrival_ts", "value")

TRANSACTION_STATS_COLUMNS = (
    "window_start", "max_amount", "max_amount_euro", "transaction_total_amount",
    "transaction_total_amount_euro", "nb_transaction", "transaction_timestamp",
)

BLOCK_STATS_COLUMNS = (
    "partition_id", "seq", "foundBy", "block_reward", "block_reward_euro", "block_timestamp",
)

INDEX_ACTION_SCHEMA = T.StructType([
    T.StructField("index", T.StringType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("id", T.StringType(), False),
    T.StructField("document", T.StringType(), False),
    T.StructField("params", T.MapType(T.StringType(), T.StringType(), True), True),
])

REJECT_COLUMNS = ("feed", "partition_id", "seq", "value", "reason")
