"""Records of two patient files that belong to the same person, although fields were mistyped or left out.

Only records that share a block are compared: an equal ssn, phone or email, or an equal birth date, gender and weight.
Each field of a pair agrees, nearly agrees, differs or is missing. How often it does so by chance is measured on
random pairs; how often it does so for one person is learned by expectation-maximisation. Fields count as independent.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.session import ensure_checkpoint_folder

FIELDS = ("name", "birth_date", "phone", "email", "ssn", "gender", "disease", "weight")
BLOCKS = (("ssn",), ("phone",), ("email",), ("birth_date", "gender", "weight"))
MISSING, DIFFERENT, NEAR, EQUAL = range(4)
#: Most pairs of one block; a larger block is split by name, and left to the other blocks if it is still larger.
MOST_PAIRS = 10_000
LEAST_SHARE = 1e-4


def agreement(field: str) -> Column:
    """How far the two records agree in a field, as a digit."""
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    near = {"name": F.levenshtein(a, b) <= 1, "ssn": F.levenshtein(a, b) <= 2,
            "birth_date": (F.month(a) == F.month(b)) & (F.day(a) == F.day(b))}.get(field, F.lit(False))
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERENT).cast("string")


def patterns(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("pattern", F.concat(*map(agreement, FIELDS)))


def candidates(first: DataFrame, second: DataFrame) -> DataFrame:
    """Pairs (a, b) of records that share a block, each pair once."""
    def keyed(rows: DataFrame, name: str, by_name: bool) -> DataFrame:
        keys = []
        for number, fields in enumerate(BLOCKS):
            whole = [F.col(f).cast("string") for f in fields] + ([F.substring("name", 1, 3)] if by_name else [])
            keys.append(F.when(F.greatest(*[c.isNull().cast("int") for c in whole], F.lit(0)) == 0, F.concat_ws("|", F.lit(number), *whole)))
        return rows.select(F.struct("*").alias(name), F.explode(F.array_compact(F.array(*keys))).alias("block"))

    def sizes(a: DataFrame, b: DataFrame) -> DataFrame:
        left, right = (x.groupBy("block").agg(F.count("*").alias(n)) for x, n in ((a, "left"), (b, "right")))
        return left.join(right, "block").where(F.col("left") * F.col("right") <= MOST_PAIRS).select("block")

    found = None
    for by_name in (False, True):
        a, b = keyed(first, "a", by_name), keyed(second, "b", by_name)
        some = a.join(sizes(a, b), "block").join(b, "block").select("a", "b")
        found = some if found is None else found.unionByName(some)
    return found.dropDuplicates(["a", "b"])


def random_pairs(first: DataFrame, second: DataFrame, count: int) -> DataFrame:
    """About as many pairs as ``second`` has records, met by chance."""
    a, b = (rows.select(F.struct("*").alias(n), F.pmod(F.xxhash64(F.lit(n), *FIELDS), F.lit(max(1, count))).alias("spot")) for rows, n in ((first, "a"), (second, "b")))
    return a.join(b, "spot").select("a", "b")


def counted(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The patterns that occur and how often; there are at most 4 for each field, whatever the number of pairs."""
    rows = patterns(pairs).groupBy("pattern").count().orderBy("pattern").collect()
    return np.array([[int(c) for c in r["pattern"]] for r in rows]).reshape(-1, len(FIELDS)), np.array([r["count"] for r in rows], dtype=float)


def shares(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per field, the share of each degree of agreement among pairs in which the field is not missing."""
    sums = np.stack([np.bincount(column, weights, minlength=4)[:4] for column in found.T]) if len(found) else np.zeros((len(FIELDS), 4))
    sums[:, MISSING] = 0
    result = np.maximum(sums / np.maximum(1e-9, sums.sum(axis=1, keepdims=True)), LEAST_SHARE)
    result[:, MISSING] = 1
    return result


def chances(found: np.ndarray, counts: np.ndarray, by_chance: np.ndarray, all_pairs: float, passes: int = 100) -> np.ndarray:
    """The probability of each pattern to be of one person, by expectation-maximisation."""
    fields = np.arange(len(FIELDS))
    same, matches = np.tile([1.0, 0.05, 0.1, 0.85], (len(FIELDS), 1)), counts.sum() / 2
    for _ in range(passes):
        odds = matches / all_pairs * np.prod(same[fields, found] / by_chance[fields, found], axis=1)
        chance = odds / (1 + odds)
        same, matches = shares(found, counts * chance), (counts * chance).sum()
    return chance


def link_records(first: DataFrame, second: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of patients of two files judged to be one person: ``patient_id``, ``other_id`` and ``probability``.

    Both files have patient_id, which is not compared, and FIELDS as in patient records. Null fields say nothing.
    """
    spark = first.sparkSession
    ensure_checkpoint_folder(spark)
    first, second = (rows.select("patient_id", *FIELDS).checkpoint() for rows in (first, second))
    sizes = first.count(), second.count()
    pairs = candidates(first, second).checkpoint()
    found, counts = counted(pairs)
    if not len(found):
        return spark.createDataFrame([], "patient_id bigint, other_id bigint, probability double")
    probability = chances(found, counts, shares(*counted(random_pairs(first, second, sizes[0]))), float(sizes[0] * sizes[1]))
    judged = spark.createDataFrame([("".join(map(str, p)), float(x)) for p, x in zip(found, probability, strict=True)], "pattern string, probability double")
    return patterns(pairs).join(F.broadcast(judged.where(F.col("probability") >= least)), "pattern").select(
        F.col("a.patient_id").alias("patient_id"), F.col("b.patient_id").alias("other_id"), "probability")
