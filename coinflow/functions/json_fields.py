"""Strict JSON decoding of feed messages as Spark column expressions.

A message is decoded twice by Spark's JSON reader, both times strictly
(no single quotes, no NaN/Infinity literals):

* as ``map<string,string>``: null when the text is not a JSON object, so it
  tells malformed messages apart and shows which keys are present (a key
  holding ``null`` is present).  The map keeps every occurrence of a
  repeated key, in message order; ``last_value`` reads the last one;
* as a struct of variants for the number and the timestamp, which keep the
  type of the value: a quoted number is told from a real one, and a
  fractional timestamp keeps its digits.

Text after the first complete object is ignored by the reader.  When a key
is repeated, the struct keeps the last value that converted, so the number
is also checked against the map's last value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}


def parse_object(value: Column) -> Column:
    """The message as a string map, or null when it is not a strict JSON object."""
    return F.from_json(value, "map<string,string>", STRICT_JSON)


def parse_typed(value: Column, keys: Sequence[str]) -> Column:
    """The message's ``keys`` as a struct of variants."""
    return F.from_json(value, ", ".join(f"`{key}` variant" for key in keys), STRICT_JSON)


def has_keys(obj: Column, keys: Sequence[str]) -> Column:
    """True when the parsed object holds every key, whatever the values."""
    required = F.array(*[F.lit(k) for k in keys])
    return F.size(F.array_except(required, F.map_keys(obj))) == 0


def last_value(obj: Column, key: str) -> Column:
    """Text of the last occurrence of ``key`` in the parsed object, or null."""
    keys = F.map_keys(obj)
    from_end = F.array_position(F.reverse(keys), F.lit(key))
    return F.when(from_end > 0,
                  F.element_at(F.map_values(obj), (F.size(keys) - from_end + F.lit(1)).cast("int")))


def is_json_type(typed: Column, *kinds: str) -> Column:
    """Whether a variant is of one of the kinds, named as in its schema."""
    return F.substring_index(F.schema_of_variant(typed), "(", 1).isin(*kinds)


def number_value(obj: Column, typed: Column, key: str) -> Column:
    """The key's last value as a double when it is a JSON number, else null."""
    number = F.try_variant_get(typed, "$", "double")
    return F.when(is_json_type(typed, "BIGINT", "DECIMAL", "DOUBLE") & (last_value(obj, key).try_cast("double") == number), number)


def text_value(obj: Column, typed: Column, key: str) -> Column:
    """The key's last value as text; a fraction is written without an exponent."""
    return F.when(is_json_type(typed, "DECIMAL"), F.try_variant_get(typed, "$", "string")).otherwise(last_value(obj, key))
