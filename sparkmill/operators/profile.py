"""Profiling tables: counts per class, shares, means, ordered previews and SQL over named tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def class_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Rows per value of ``col``; null is its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def category_counts_where(df: DataFrame, col: str, condition: Column, name: str | None = None) -> DataFrame:
    """Non-null values per category among rows meeting ``condition`` (a null category counts 0),
    most frequent first, ties in ascending byte order of the category."""
    name = name or f"{col}_count"
    counted = df.where(condition).groupBy(col).agg(F.count(col).alias(name))
    return sort_by_count(counted, name, col)


def category_share(df: DataFrame, col: str, count_name: str | None = None, percent_name: str = "percent") -> DataFrame:
    """Each category's count of non-null values and its percentage of the total count.

    The total is a one-row aggregate of the grouped counts, broadcast back to them; the grouped counts are
    shuffled once and reused for both.
    """
    count_name = count_name or f"count_{col}"
    grouped = df.groupBy(col).agg(F.count(col).alias(count_name))
    total = grouped.agg(F.sum(count_name).alias("_total"))
    return (grouped.crossJoin(F.broadcast(total))
            .select(col, count_name, (F.col(count_name) * 100.0 / F.col("_total")).cast("double").alias(percent_name)))


def column_means(df: DataFrame, cols: Sequence[str], skip_nan: bool = False) -> DataFrame:
    """One row holding the mean of each column under its own name; nulls are ignored, zeros count."""
    def mean(c: str) -> Column:
        value = F.col(c).cast("double")
        if skip_nan:
            value = F.when(~F.isnan(value), value)
        return F.avg(value).alias(c)
    return df.agg(*[mean(c) for c in cols])


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Order by key: byte order for text, numeric order for numbers."""
    return df.orderBy(*keys)


def sort_by_count(df: DataFrame, count_col: str, tie_col: str) -> DataFrame:
    """Largest count first, ties broken by ``tie_col`` ascending."""
    return df.orderBy(F.col(count_col).desc(), F.col(tie_col).asc())


def preview(df: DataFrame, cols: Sequence[str] | None = None, n: int = 20,
            order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``cols``; with ``order_by`` a top-n (each task keeps only n rows)."""
    out = df.select(*cols) if cols else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def project_columns(df: DataFrame, aliases: Mapping[str, str] | None = None, keep: Sequence[str] | None = None,
                    drop: Sequence[str] = ()) -> DataFrame:
    """Copy columns under new names (``{new: old}``), then keep or drop columns; names may have spaces."""
    out = df.withColumns({new: F.col(f"`{old}`") for new, old in (aliases or {}).items()})
    if keep is not None:
        out = out.select(*[F.col(f"`{c}`") for c in keep])
    return out.drop(*drop) if drop else out


def query_records(tables: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """The answer to any SQL ``statement`` over the ``tables``, each under its name.

    The names exist only while the statement is read; one that the session already uses for a temporary view is an
    error, and so is a statement with a name that is not known.
    """
    if not tables:
        raise ValueError("give at least one table")
    named: list[str] = []
    spark = next(iter(tables.values())).sparkSession
    try:
        for name, rows in tables.items():
            rows.createTempView(name)
            named.append(name)
        return spark.sql(statement)
    finally:
        for name in named:
            spark.catalog.dropTempView(name)
