"""Parsing of the free-text timestamps that messages carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinflow.functions.text import trim_space

# Accepted text forms: ISO date and time with 'T' or a space, an optional
# fraction of up to six digits and an optional final 'Z'; or digits only.
ISO_FORM = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$"
EPOCH_FORM = r"^\d+$"
# Largest epoch second that still fits a microsecond timestamp.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def parse_payload_ts(text: Column) -> Column:
    """The instant a payload timestamp names, read as UTC; null otherwise."""
    t = trim_space(text)
    iso = F.concat(F.regexp_extract(t, ISO_FORM, 1), F.lit("T"),
                   F.regexp_extract(t, ISO_FORM, 2),
                   F.regexp_extract(t, ISO_FORM, 3), F.lit("Z"))
    seconds = t.try_cast("long")
    return (F.when(t.rlike(ISO_FORM), iso.try_cast("timestamp"))
            .when(t.rlike(EPOCH_FORM) & (seconds <= F.lit(MAX_EPOCH_SECONDS)),
                  F.timestamp_seconds(seconds)))
