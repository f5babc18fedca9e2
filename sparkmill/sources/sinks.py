"""Writing job output as text: ``key<TAB>value`` lines in key order, or separator-joined records.

Sorting uses a range-partitioned sort, so the output is split into part files that are each sorted and
ordered among themselves; no single task sees the whole output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def format_key_values(df: DataFrame, key: Column | str, value: Column | str,
                      order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Single ``value`` column of ``key<TAB>value`` lines, ordered by ``order_by`` (default: the key)."""
    key_col = F.col(key) if isinstance(key, str) else key
    order = list(order_by) if order_by else [key_col]
    return (df.select(*[F.col(o) if isinstance(o, str) else o for o in order],
                      F.concat(_text(key_col), F.lit("\t"), _text(value)).alias("_line"))
            .orderBy(*[F.col(o) if isinstance(o, str) else o for o in order])
            .select(F.col("_line").alias("value")))


def write_key_values(df: DataFrame, path: str, key: Column | str, value: Column | str,
                     order_by: Sequence[Column | str] | None = None, mode: str = "overwrite") -> None:
    """Write ``key<TAB>value`` lines ordered by key. ``mode="errorifexists"`` refuses an existing folder."""
    format_key_values(df, key, value, order_by).write.mode(mode).text(path)


def format_records(df: DataFrame, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Single ``value`` column joining ``columns`` with ``sep``; nulls become empty text so nothing shifts."""
    return df.select(F.concat_ws(sep, *[_text(c) for c in columns]).alias("value"))


def write_records(df: DataFrame, path: str, columns: Sequence[str], sep: str = ",",
                  mode: str = "overwrite") -> None:
    """Write one ``sep``-joined line per row, no header, no quoting."""
    format_records(df, columns, sep).write.mode(mode).text(path)
