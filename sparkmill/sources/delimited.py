"""Typed records from delimited, fixed-width and paired text, and CSV files with a header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions.fields import (check_on_error, decimal_field, fail_unless, field, integer_field,
                                        split_fields)

INTEGER_TYPES = {"int", "integer", "bigint", "long", "smallint", "tinyint"}
DECIMAL_TYPES = {"double", "float"}


def _typed(raw: Column, name: str, dtype: str, nullable: bool) -> tuple[Column, Column, Column]:
    """The typed value of a field, whether its text is acceptable, and the message for a bad one."""
    shown = F.coalesce(raw, F.lit("<absent>"))
    if dtype in INTEGER_TYPES:
        value, ok = integer_field(raw, "bigint" if dtype in {"bigint", "long"} else "int", nullable)
        return value, ok, F.concat(F.lit(f"not an integer {name}: '"), shown, F.lit("'"))
    if dtype in DECIMAL_TYPES:
        value, ok = decimal_field(raw, nullable)
        return value, ok, F.concat(F.lit(f"not a number {name}: '"), shown, F.lit("'"))
    if dtype == "string":
        ok = F.lit(True) if nullable else raw.isNotNull()
        return (F.when(raw != "", raw) if nullable else raw), ok, F.lit(f"missing field {name}")
    raise ValueError(f"unsupported field type {dtype}")


def _finish(df: DataFrame, keep: Sequence[str], typed: Sequence[tuple[str, Column, Column, Column]],
            row_ok: Column | None, row_message: Column | None, on_error: str) -> DataFrame:
    """Select the typed fields. With ``fail`` a bad field (or a bad row) stops the job with its message;
    with ``drop`` rows with any bad field are left out."""
    if on_error == "fail":
        if row_ok is not None:
            df = df.where(fail_unless(row_ok, F.lit(True), row_message))
        return df.select(*keep, *[fail_unless(ok, value, msg).alias(name) for name, value, ok, msg in typed])
    checks = [ok for _, _, ok, _ in typed] + ([row_ok] if row_ok is not None else [])
    good = checks[0]
    for c in checks[1:]:
        good = good & c
    return df.where(good).select(*keep, *[value.alias(name) for name, value, _, _ in typed])


def read_delimited(lines: DataFrame, sep: str, fields: Sequence[tuple[str, str, bool]],
                   drop_trailing_empty: bool = False, exact_count: bool = False,
                   keep: Sequence[str] = ("file", "line_no"), value_col: str = "value",
                   on_error: str = "fail") -> DataFrame:
    """Typed columns cut by position from headerless delimited lines; quotes mean nothing.

    ``fields`` lists ``(name, type, nullable)`` in position order. A nullable field may be empty or absent
    and is then null; a non-nullable one that is absent, or any field that does not parse, is bad. With
    ``exact_count`` a line with another number of fields is bad too. A bad line fails the job
    (``on_error="fail"``) or is left out (``on_error="drop"``).
    """
    check_on_error(on_error)
    parts = split_fields(F.col(value_col), sep, drop_trailing_empty)
    df = lines.select(*keep, parts.alias("_parts"))
    typed = []
    for i, (name, dtype, nullable) in enumerate(fields):
        raw = field(F.col("_parts"), i)
        value, ok, message = _typed(raw, name, dtype, nullable)
        if not nullable:
            ok = raw.isNotNull() & ok
            message = F.when(raw.isNull(), F.lit(f"missing field {name} (position {i})")).otherwise(message)
        typed.append((name, value, ok, message))
    row_ok = row_message = None
    if exact_count:
        row_ok = F.size("_parts") == len(fields)
        row_message = F.concat(F.lit(f"expected {len(fields)} fields, got "), F.size("_parts").cast("string"))
    return _finish(df, keep, typed, row_ok, row_message, on_error)


def read_fixed_width(lines: DataFrame, fields: Sequence[tuple[str, int, int, str]],
                     keep: Sequence[str] = ("file", "line_no"), value_col: str = "value",
                     on_error: str = "fail") -> DataFrame:
    """Typed slices of fixed-width lines. ``fields`` lists ``(name, start, end, type)`` with 0-based,
    end-exclusive positions. Numbers are read from the trimmed slice; text slices are kept as they are
    (``trimmed`` text is trimmed). A line too short for a slice, or a number that does not parse, fails
    the job (``on_error="fail"``) or is left out (``on_error="drop"``).
    """
    check_on_error(on_error)
    value = F.col(value_col)
    need = max(end for _, _, end, _ in fields)
    df = lines.select(*keep, value.alias("_v"))
    typed = []
    for name, start, end, dtype in fields:
        raw = F.substring(F.col("_v"), start + 1, end - start)
        if dtype == "string":
            typed.append((name, raw, F.lit(True), F.lit("")))
        elif dtype == "trimmed":
            typed.append((name, F.trim(raw), F.lit(True), F.lit("")))
        else:
            typed.append((name, *_typed(F.trim(raw), name, dtype, nullable=False)))
    row_ok = F.length(F.col("_v")) >= need
    row_message = F.concat(F.lit(f"line shorter than {need} characters: '"), F.col("_v"), F.lit("'"))
    return _finish(df, keep, typed, row_ok, row_message, on_error)


def pairs_of(tokens: Column) -> Column:
    """Array of ``(pair_index, first, second)`` structs from tokens taken two at a time from the left;
    with an odd number of tokens the last one has no partner and its ``second`` is null."""
    structs = F.transform(tokens, lambda x, i: F.struct(
        (F.floor(i / 2) + 1).cast("int").alias("pair_index"), x.alias("first"),
        F.get(tokens, i + 1).alias("second")))
    return F.filter(structs, lambda s, i: i % 2 == 0)


def read_pairs(lines: DataFrame, sep_pattern: str, keep: Sequence[str] = ("file", "line_no"),
               value_col: str = "value", on_error: str = "fail") -> DataFrame:
    """One row per (first, second) pair of tokens; a line can hold several pairs.

    The line is cut at every match of ``sep_pattern`` and empty pieces are dropped. A line with an odd
    number of pieces fails the job (``on_error="fail"``) or is left out whole (``on_error="drop"``).
    """
    check_on_error(on_error)
    toks = F.filter(F.split(F.col(value_col), sep_pattern, -1), lambda t: t != "")
    even = F.size(toks) % 2 == 0
    if on_error == "fail":
        pairs = fail_unless(even, pairs_of(toks),
                            F.concat(F.lit("odd number of tokens, last one dangling: '"),
                                     F.array_join(toks, ","), F.lit("'")))
        return lines.select(*keep, pairs.alias("_pairs")).select(*keep, F.inline("_pairs"))
    return (lines.where(even).select(*keep, pairs_of(toks).alias("_pairs"))
            .select(*keep, F.inline("_pairs")))


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: str | None = None,
             columns: Mapping[str, str] | None = None) -> DataFrame:
    """CSV with a header line. Give ``schema`` in production: inference costs a full extra scan.

    ``columns`` maps the column names that a workflow expects to the headers of the files and selects them, in its
    order; a header that the files lack is an error.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    rows = reader.csv(path)
    if columns is None:
        return rows
    missing = [header for header in columns.values() if header not in rows.columns]
    if missing:
        raise ValueError(f"no such header in {path}: {missing}; found {rows.columns}")
    return rows.select(*[F.col(f"`{header}`").alias(name) for name, header in columns.items()])
