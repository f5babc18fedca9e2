"""Tokenizing prose the way the word-count jobs do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than these five separators: space, tab, line feed,
# carriage return and form feed. Vertical tab, no-break space and every other character stay inside tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(col: Column) -> Column:
    """Array of the tokens of a line, in order; empty for an empty or blank line."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: characters outside the Basic Multilingual Plane count 2."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")
