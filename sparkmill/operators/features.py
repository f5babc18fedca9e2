"""Cleaning and feature preparation for classifiers.

Statistics (means, value counts) are computed by distributed aggregations and applied as one-row
broadcast joins or fitted Spark ML stages; nothing but those small statistics reaches the driver.
Every fitting function takes ``fit_on`` so that statistics can come from training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.session import ensure_checkpoint_folder


def fill_constant(df: DataFrame, cols: Sequence[str], value: str = "No Info") -> DataFrame:
    """Replace nulls in text columns ``cols`` with ``value``."""
    return df.na.fill(value, subset=list(cols))


def fill_mean(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Replace null and NaN in ``cols`` with the column mean over ``fit_on`` (default ``df``), where the
    mean skips nulls and NaN. The one-row mean is joined by broadcast; the columns become doubles."""
    source = df if fit_on is None else fit_on
    means = source.agg(*[F.avg(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")))
                         .alias(f"_mean_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(means))
    for c in cols:
        v = F.col(c).cast("double")
        out = out.withColumn(c, F.when(v.isNull() | F.isnan(v), F.col(f"_mean_{c}")).otherwise(v))
    return out.drop(*[f"_mean_{c}" for c in cols])


def zero_means(source: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: each column's mean with zeros included, rounded half to even, under ``_m_<col>``."""
    return source.agg(*[F.bround(F.avg(F.col(c).cast("double")), 0).alias(f"_m_{c}") for c in cols])


def replace_zeros(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Replace values exactly 0 in ``cols`` by the column's rounded mean over ``fit_on`` (zeros included
    in the mean); columns keep their type, other values are unchanged."""
    source = df if fit_on is None else fit_on
    dtypes = dict(df.dtypes)
    out = df.crossJoin(F.broadcast(zero_means(source, cols)))
    for c in cols:
        out = out.withColumn(c, F.when(F.col(c) == 0, F.col(f"_m_{c}").cast(dtypes[c])).otherwise(F.col(c)))
    return out.drop(*[f"_m_{c}" for c in cols])


def category_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Value numbering of each column by falling frequency, ties by ascending text (the order Spark's
    ``StringIndexer`` uses): rows ``(column_name, value, idx, n)``. Values are compared as text.

    Rows are counted with a partial aggregation, so only one row per distinct (column, value) is
    shuffled. The counts are then sorted globally (range-partitioned, so no task holds a whole column), each
    row gets an id that encodes its partition and its position there, and the sorted rows are checkpointed so
    the ids stay fixed if tasks are re-run. A value's number is its position plus the count of its column's
    values in earlier partitions, taken from a table with at most one row per (column, partition), which is
    what is broadcast.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_s")).select("_s.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ensure_checkpoint_folder(df.sparkSession)
    return number_by_sort(counts)


def number_by_sort(counts: DataFrame) -> DataFrame:
    """``idx`` for ``(column_name, value, n)`` rows from a checkpointed global sort and per-partition
    offsets; needs the session's checkpoint folder."""
    ranked = (counts.orderBy("column_name", F.col("n").desc(), F.col("value").asc())
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint())
    # monotonically_increasing_id: partition index above bit 33, position within the partition below it
    tagged = ranked.select("column_name", "value", "n", F.shiftright("_id", 33).alias("_part"),
                           F.col("_id").bitwiseAND((1 << 33) - 1).alias("_pos"))
    blocks = tagged.groupBy("column_name", "_part").agg(F.count(F.lit(1)).alias("_cnt"),
                                                       F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("column_name", "_part", "_first",
                            F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), ["column_name", "_part"])
            .select("column_name", "value", (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("int")
                    .alias("idx"), "n"))


def string_indexer(cols: Sequence[str], suffix: str = "_idx", handle_invalid: str = "error") -> StringIndexer:
    """Indexer numbering values by falling frequency (ties by text); unseen values fail by default."""
    return StringIndexer(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def one_hot_encoder(cols: Sequence[str], in_suffix: str = "_idx", out_suffix: str = "_vec") -> OneHotEncoder:
    """k categories to k-1 indicator slots; the last index is all zeros."""
    return OneHotEncoder(inputCols=[c + in_suffix for c in cols], outputCols=[c + out_suffix for c in cols],
                         dropLast=True)


def assembler(cols: Sequence[str], output: str = "features") -> VectorAssembler:
    """Numbers and vectors joined in order into one vector; a null fails the job."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error")


def vector_indexer(input_col: str = "features", output_col: str = "indexed_features",
                   max_categories: int = 4) -> VectorIndexer:
    """Marks slots with at most ``max_categories`` values as categorical and renumbers them (0 stays 0,
    the rest ascending); other slots pass through."""
    return VectorIndexer(inputCol=input_col, outputCol=output_col, maxCategories=max_categories)


def as_array(col: str) -> Column:
    """A vector column as ``array<double>`` (for storage, SQL and comparison)."""
    return vector_to_array(F.col(col), "float64")


def split_bucket(cols: Sequence[str], seed: int) -> Column:
    """Bucket 0-99 from the MD5 of ``'<seed>:<v1>:<v2>...'``: its first 8 hex digits as an unsigned number,
    modulo 100. Depends only on the values, never on row order or partitioning."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def keyed_split(df: DataFrame, cols: Sequence[str] | None = None, seed: int = 1,
                train_percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Reproducible split: rows whose bucket is below ``train_percent`` train, the rest test.

    ``cols`` is the key (rows sharing it fall on one side); by default every column, so repeated rows
    stay together. Unlike ``randomSplit`` the result is the same for any partitioning.
    """
    key = list(cols) if cols else df.columns
    bucket = split_bucket(key, seed)
    return df.where(bucket < train_percent), df.where(bucket >= train_percent)


def split_labels(df: DataFrame, cols: Sequence[str], seed: int = 1, train_percent: int = 80) -> DataFrame:
    """The key columns and ``split`` ('train' or 'test'), one row per distinct key."""
    return (df.select(*cols).distinct()
            .withColumn("split", F.when(split_bucket(cols, seed) < train_percent, "train").otherwise("test")))
