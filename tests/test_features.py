from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from sparkmill.operators import features as fx
from sparkmill.operators import metrics, profile
from sparkmill.plans import absence


def test_replace_zeros_rounds_half_to_even(spark):
    # means 2.5 and 3.5: half to even gives 2 and 4
    df = spark.createDataFrame([(0, 0.0), (5, 7.0)], "a int, b double")
    out = fx.replace_zeros(df, ["a", "b"])
    assert out.dtypes == df.dtypes and sorted(out.collect()) == [(2, 4.0), (5, 7.0)]


def test_preview_gives_the_first_stored_rows(spark, small_dir):
    stored = spark.read.parquet(f"{small_dir}/absence_records.parquet").select(
        "month_of_absence", "height", "reason_for_absence", "distance_from_residence_to_work", "body_mass_index")
    assert [tuple(r) for r in absence.absence_preview(spark, small_dir).collect()] == [tuple(r) for r in stored.take(20)]


def test_fill_mean_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,), (float("nan"),)], "x double")
    assert sorted(r.x for r in fx.fill_mean(df, ["x"]).collect()) == [1.0, 2.0, 2.0, 3.0]


def test_category_index_ties_by_text(spark):
    df = spark.createDataFrame([("9",), ("10",), ("b",), ("b",)], "c string")
    got = {r.value: r.idx for r in fx.category_index(df, ["c"]).collect()}
    assert got == {"b": 0, "10": 1, "9": 2}


def test_category_index_agrees_with_string_indexer(spark):
    df = spark.createDataFrame([(v,) for v in "aabbbcdd9"] + [("10",)], "c string")
    model = fx.string_indexer(["c"]).fit(df)
    ours = [r.value for r in fx.category_index(df, ["c"]).orderBy("idx").collect()]
    assert ours == list(model.labelsArray[0])


def test_keyed_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    train, test = fx.keyed_split(df, ["k"], seed=1, train_percent=70)
    assert train.count() + test.count() == 2000 and train.join(test, "k").count() == 0
    train2, _ = fx.keyed_split(df.repartition(7), ["k"], seed=1, train_percent=70)
    assert train.exceptAll(train2).count() == 0
    assert 0.6 < train.count() / 2000 < 0.8


def test_split_bucket_rule(spark):
    import hashlib
    df = spark.createDataFrame([(42,), (7,)], "id long")
    got = {r.id: r.b for r in df.select("id", fx.split_bucket(["id"], 1).alias("b")).collect()}
    for k, b in got.items():
        assert b == int(hashlib.md5(f"1:{k}".encode()).hexdigest()[:8], 16) % 100


def test_micro_metrics_equal_accuracy(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 1), (3, 3)], "a int, p int")
    r = metrics.micro_precision_recall(df, "a", "p").first()
    acc = metrics.accuracy(df, "a", "p").first()
    assert math.isclose(r.precision, 0.6) and r.precision == r.recall == r.accuracy
    assert math.isclose(acc.accuracy, 0.6) and math.isclose(acc.error, 0.4)
    cm = {(x.actual, x.predicted): x.n for x in metrics.confusion_matrix(df, "a", "p").collect()}
    assert sum(cm.values()) == 5 and cm[(1, 2)] == 1


def test_category_share(spark):
    df = spark.createDataFrame([("F",), ("F",), ("M",), (None,)], "g string")
    got = {r.g: (r.count_g, r.percent) for r in profile.category_share(df, "g").collect()}
    assert got["F"][0] == 2 and math.isclose(got["F"][1], 200 / 3) and got[None] == (0, 0.0)


def test_sorted_counts(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",)], "w string")
    rows = profile.category_counts_where(df, "w", F.lit(True)).collect()
    assert [(r.w, r.w_count) for r in rows] == [("b", 2), ("a", 1), ("c", 1)]


def test_category_index_across_many_partitions_matches_python(spark):
    import random
    rng = random.Random(2)
    rows = [(f"v{rng.randint(0, 400)}", str(rng.randint(0, 9)),
             None if rng.random() < 0.1 else f"w{rng.randint(0, 50)}") for _ in range(6000)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                                for c in "abc"])).alias("_s"))
                  .select("_s.*").where(F.col("value").isNotNull())
                  .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
        ranked = fx.number_by_sort(counts)
        parts = ranked.rdd.getNumPartitions()
        assert_same = fx.category_index(df, ["a", "b", "c"]).collect()
        got = {(r.column_name, r.value): (r.idx, r.n) for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert parts > 1
    assert {(r.column_name, r.value): (r.idx, r.n) for r in assert_same} == got
    want = {}
    for i, name in enumerate(["a", "b", "c"]):
        counts = {}
        for r in rows:
            if r[i] is not None:
                counts[r[i]] = counts.get(r[i], 0) + 1
        for idx, (value, n) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))):
            want[(name, value)] = (idx, n)
    assert got == want
