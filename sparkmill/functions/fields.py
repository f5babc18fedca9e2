"""Splitting delimited text into fields and casting them strictly.

Java's ``String.split`` drops trailing empty fields while Spark's ``split`` keeps them; the record layouts
this library reads depend on which rule applies, so both are offered. Casts that must fail the job on a bad
value do so through ``raise_error`` with a message naming the value, independent of ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end of the text; $ would also match before a final line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# What a reader does with a bad line: stop the job with a message naming it, or leave the line out.
ON_ERROR = ("fail", "drop")


def check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def strip_trailing(col: Column, sep: str) -> Column:
    """Remove every separator at the end of the text, so that split drops trailing empty fields."""
    return F.regexp_replace(col, re.escape(sep) + r"+\z", "")


def split_fields(col: Column, sep: str, drop_trailing_empty: bool = False) -> Column:
    """Array of the fields of ``col`` cut at every ``sep`` (a literal, not a pattern).

    With ``drop_trailing_empty`` the Java rule applies: trailing empty fields vanish, so ``"a|b||"`` has two
    fields and an empty or all-separator line has one (empty) or zero fields.
    """
    text = strip_trailing(col, sep) if drop_trailing_empty else col
    parts = F.split(text, re.escape(sep), -1)
    if drop_trailing_empty:
        # "" and "|||" both become "" after stripping; Java gives [""] and [] respectively.
        parts = F.when((text == "") & (col != ""), F.array().cast("array<string>")).otherwise(parts)
    return parts


def field(parts: Column, index: int) -> Column:
    """0-based field, or null when the array is shorter (never throws, even under ANSI mode)."""
    return F.get(parts, index)


def fail_unless(condition: Column, value: Column, message: Column | str) -> Column:
    """``value`` where ``condition`` holds; otherwise the query fails with ``message``."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, value).otherwise(F.raise_error(msg))


def integer_field(col: Column, dtype: str = "bigint", nullable: bool = False) -> tuple[Column, Column]:
    """Base-10 integer text as ``dtype``, and whether the text is acceptable (an integer that fits, or
    with ``nullable`` an empty or absent field, which gives null)."""
    parsed = F.when(col.rlike(INTEGER_PATTERN), col.try_cast(dtype))
    ok = parsed.isNotNull()
    if nullable:
        ok = ok | col.isNull() | (col == "")
    return parsed, ok


def decimal_field(col: Column, nullable: bool = False) -> tuple[Column, Column]:
    """Decimal text as double, and whether the text is acceptable (with ``nullable`` empty or absent is
    acceptable and gives null)."""
    text = F.trim(col)
    parsed = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    ok = parsed.isNotNull()
    if nullable:
        ok = ok | col.isNull() | (col == "")
    return parsed, ok


def _shown(col: Column) -> Column:
    return F.coalesce(col, F.lit("<absent>"))


def strict_integer(col: Column, what: str, dtype: str = "bigint", nullable: bool = False) -> Column:
    """Base-10 integer text to ``dtype``; anything else fails the query.

    With ``nullable`` an empty or absent field gives null instead of failing.
    """
    parsed, ok = integer_field(col, dtype, nullable)
    return fail_unless(ok, parsed, F.concat(F.lit(f"not an integer {what}: '"), _shown(col), F.lit("'")))


def strict_decimal(col: Column, what: str, nullable: bool = False) -> Column:
    """Decimal text to double; anything else fails the query (empty or absent is null with ``nullable``)."""
    parsed, ok = decimal_field(col, nullable)
    return fail_unless(ok, parsed, F.concat(F.lit(f"not a number {what}: '"), _shown(col), F.lit("'")))
