"""Text normalisation for hashes and pool names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_space(text: Column) -> Column:
    """``text`` without white space (spaces, tabs, newlines, ...) at either end."""
    return F.regexp_replace(text, EDGE_SPACE, "")


def normal_name(text: Column) -> Column:
    """Trimmed and lower-cased by Unicode rules; accents and inner spaces stay."""
    return F.lower(trim_space(text))
