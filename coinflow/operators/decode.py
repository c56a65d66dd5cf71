"""Decoding and validation of the three feeds, and the rejects table.

A record is accepted when its message is a strict JSON object holding every
required key of its feed (a key holding null counts as present) and the
feed's numeric key holds a JSON number (for transactions, below 10^10 in
absolute value).  Otherwise it is set aside with the first reason that
applies: ``malformed``, ``missing_key`` or ``bad_number``.

Plan shape.  The message is parsed in one projection, next to the scan, and
reduced to narrow typed columns plus a numeric reject code.  Archive copies
(same ``partition_id`` and ``seq``, equal in every column) are then merged by
a hash aggregation on those narrow columns; the raw message travels through
that shuffle only for rejected records.  Accepted and rejected rows are
split *after* the aggregation: a filter placed before it would be rewritten
by the optimizer into one JSON parse for every use of the parsed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflow.functions.json_fields import (
    has_keys,
    last_value,
    number_value,
    parse_object,
    parse_typed,
    text_value,
)
from coinflow.schemas import (
    AMOUNT_LIMIT,
    BAD_NUMBER,
    BLOCK,
    MALFORMED,
    MISSING_KEY,
    NUMBER_KEY,
    RATE,
    REQUIRED_KEYS,
    TRANSACTION,
)

ACCEPTED = 0
# Reject codes, in the order the reasons are tested.
REASON_CODES = {MALFORMED: 1, MISSING_KEY: 2, BAD_NUMBER: 3}

ENVELOPE_KEYS = ("partition_id", "seq", "arrival_ts")

# Typed columns of an accepted record, by feed.
FIELDS = {
    TRANSACTION: ("transaction_total_amount", "transaction_hash", "transaction_timestamp"),
    RATE: ("rate", "timestamp"),
    BLOCK: ("foundBy", "block_timestamp", "block_reward", "block_hash"),
}


# The key whose text may be a number, by feed.
TIME_KEY = {TRANSACTION: "transaction_timestamp", RATE: "timestamp", BLOCK: "block_timestamp"}


def _fields(feed: str, obj: Column, number: Column, time: Column) -> list[Column]:
    if feed == TRANSACTION:
        return [number.alias("transaction_total_amount"),
                last_value(obj, "transaction_hash").alias("transaction_hash"),
                time.alias("transaction_timestamp")]
    if feed == RATE:
        return [number.alias("rate"), time.alias("timestamp")]
    return [last_value(obj, "block_found_by").alias("foundBy"),
            time.alias("block_timestamp"),
            number.alias("block_reward"),
            last_value(obj, "block_hash").alias("block_hash")]


def reject_code(feed: str, obj: Column, number: Column) -> Column:
    """0 for an accepted message, else the code of the first reason that applies."""
    bad = number.isNull()
    if feed == TRANSACTION:
        bad = bad | (F.abs(number) >= F.lit(AMOUNT_LIMIT))
    return (F.when(obj.isNull(), F.lit(REASON_CODES[MALFORMED]))
            .when(~has_keys(obj, REQUIRED_KEYS[feed]), F.lit(REASON_CODES[MISSING_KEY]))
            .when(bad, F.lit(REASON_CODES[BAD_NUMBER]))
            .otherwise(F.lit(ACCEPTED)))


def reason_name(code: Column) -> Column:
    """The reason text of a reject code; null for accepted records."""
    names = [None] * (max(REASON_CODES.values()) + 1)
    for name, value in REASON_CODES.items():
        names[value] = name
    return F.when(code > ACCEPTED, F.element_at(F.array(*[F.lit(n) for n in names[1:]]), code))


def parse_records(records: DataFrame, feed: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Envelope, typed fields, ``code`` and, for rejected messages only, the
    raw ``value``.  Copies are not merged.  ``extra`` names further keys of the
    message, whose text is added under their names.

    The two parses, the number and the code are projected as columns one after
    another, and what follows reads those columns: expressions that use them
    inside a conditional branch would otherwise evaluate them again, since
    common-subexpression elimination does not reach into branches.
    """
    key, time_key = NUMBER_KEY[feed], TIME_KEY[feed]
    parsed = records.select(
        *ENVELOPE_KEYS, "value",
        parse_object(F.col("value")).alias("_obj"),
        parse_typed(F.col("value"), [key, time_key]).alias("_typed"))
    obj, number, code = F.col("_obj"), F.col("_number"), F.col("code")
    numbered = parsed.select("*", number_value(obj, F.col("_typed")[key], key).alias("_number"))
    coded = numbered.select("*", reject_code(feed, obj, number).alias("code"))
    return coded.select(
        *ENVELOPE_KEYS,
        *_fields(feed, obj, F.when(code == ACCEPTED, number), text_value(obj, F.col("_typed")[time_key], time_key)),
        "code",
        F.when(code != ACCEPTED, F.col("value")).alias("value"),
        *[last_value(obj, key).alias(key) for key in extra],
    )


def classified_records(records: DataFrame, feed: str) -> DataFrame:
    """Every distinct record of ``feed``, decoded: envelope, typed fields,
    ``code`` (0 when accepted), ``value`` for rejected records and ``rows``,
    the number of table rows (archive copies) the record had."""
    parsed = parse_records(records, feed)
    keys = [c for c in parsed.columns if c != "code"]
    return parsed.groupBy(*keys).agg(F.max("code").alias("code"),
                                     F.count(F.lit(1)).alias("rows"))


def accepted(classified: DataFrame, feed: str) -> DataFrame:
    """Typed rows of the accepted records of a classified feed."""
    return (classified.where(F.col("code") == ACCEPTED)
            .select(*ENVELOPE_KEYS, *FIELDS[feed]))


def rejected(classified: DataFrame, feed: str) -> DataFrame:
    """``feed, partition_id, seq, value, reason`` of a classified feed's rejects."""
    return (classified.where(F.col("code") != ACCEPTED)
            .select(F.lit(feed).alias("feed"), "partition_id", "seq", "value",
                    reason_name(F.col("code")).alias("reason")))


def rejected_union(parsed: DataFrame) -> DataFrame:
    """The rejects table of parsed rows of several feeds, tagged by ``feed``; copies are merged."""
    return (parsed.where(F.col("code") != ACCEPTED)
            .select("feed", "partition_id", "seq", "value", reason_name(F.col("code")).alias("reason")).distinct())


def decode(records: DataFrame, feed: str) -> DataFrame:
    """Accepted records of ``feed`` as typed rows, one row per record."""
    return accepted(classified_records(records, feed), feed)


def decode_transactions(records: DataFrame) -> DataFrame:
    """``partition_id, seq, arrival_ts, transaction_total_amount,
    transaction_hash, transaction_timestamp`` of accepted transactions."""
    return decode(records, TRANSACTION)


def decode_rates(records: DataFrame) -> DataFrame:
    """``partition_id, seq, arrival_ts, rate, timestamp`` of accepted rates."""
    return decode(records, RATE)


def decode_blocks(records: DataFrame) -> DataFrame:
    """``partition_id, seq, arrival_ts, foundBy, block_timestamp,
    block_reward, block_hash`` of accepted blocks."""
    return decode(records, BLOCK)


def rejects(records: DataFrame, feed: str) -> DataFrame:
    """``feed, partition_id, seq, value, reason`` of the records set aside."""
    return rejected(classified_records(records, feed), feed)


def feed_rejects(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rejects of every feed given, as one table."""
    parts = [rejects(df, feed) for feed, df in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_required_keys(records: DataFrame, feed: str) -> DataFrame:
    """``feed, partition_id, seq, value`` of the distinct messages that are
    strict JSON objects holding every required key, whatever the keys hold:
    the accepted records plus the ``bad_number`` rejects."""
    obj = parse_object(F.col("value"))
    flagged = records.select(
        "partition_id", "seq", "value",
        (obj.isNotNull() & has_keys(obj, REQUIRED_KEYS[feed])).alias("has_keys"))
    merged = flagged.groupBy("partition_id", "seq", "value").agg(
        F.bool_or("has_keys").alias("has_keys"))
    return (merged.where(F.col("has_keys"))
            .select(F.lit(feed).alias("feed"), "partition_id", "seq", "value"))
