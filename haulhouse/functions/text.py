"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Single characters treated as numeric: digits, signs, separators and the dollar sign.
NUMERIC_CHARACTER = "[0-9+.,$-]"


def strip_numeric_suffix(name: Column | str) -> Column:
    """Remove the single numeric character that the export appends to some names. Whitespace is not trimmed."""
    return F.regexp_replace(name, NUMERIC_CHARACTER + r"\z", "")


def normalize_spelling(value: Column | str) -> Column:
    """Lowercase a value and trim trailing spaces so that spelling variants compare equal."""
    return F.lower(F.rtrim(value))


def sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
