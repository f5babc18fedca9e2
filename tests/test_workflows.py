"""Model workflows: each must beat (or, for the rare-stroke tree, nearly match) always guessing the most
common class on its held-out rows, and their descriptions must be consistent."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkmill.operators import metrics, models
from sparkmill.plans import absence, diabetes, evaluation, stroke, tumor, zoo


def _scores(run):
    return run.accuracy().first().accuracy, run.majority_share().first().majority_share


def test_stroke_tree(spark, mid_dir):
    df = stroke.load(spark, mid_dir)
    run = stroke.fit_stroke_tree(df)
    acc, major = _scores(run)
    assert acc >= major - 0.01
    summary = run.summary(spark).first()
    k = {r.column_name: r.n for r in stroke.stroke_category_index(spark, mid_dir)
         .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert summary.features == 5 + sum(v - 1 for v in k.values())
    assert summary.kind == "decision_tree" and summary.trees == 1 and summary.classes == 2
    assert 0 <= summary.depth <= 5 and summary.nodes % 2 == 1 and summary.nodes <= 63
    scored = stroke.score_unlabelled(df, run)
    counts = scored.groupBy("prediction").count().agg(F.sum("count")).first()[0]
    assert counts == stroke.unlabelled(df).count()
    split = stroke.stroke_train_test_split(spark, mid_dir)
    test_ids = {r.id for r in split.where("split = 'test'").collect()}
    assert {r.id for r in run.predictions.select("id").collect()} <= test_ids


def test_stroke_scoring_fails_on_unseen_category(spark, mid_dir):
    df = stroke.load(spark, mid_dir)
    run = stroke.fit_stroke_tree(df)
    odd = stroke.unlabelled(df).limit(1).withColumn("work_type", F.lit("Astronaut"))
    with pytest.raises(Exception):
        stroke.score_unlabelled(odd, run).collect()


def test_stroke_one_hot_shapes(spark, mid_dir):
    index = stroke.stroke_category_index(spark, mid_dir)
    k = {r.column_name: r.k for r in index.groupBy("column_name").agg(F.count(F.lit(1)).alias("k")).collect()}
    row = stroke.stroke_one_hot(spark, mid_dir).first()
    for c in stroke.CATEGORIES:
        vec = row[f"{c}_vec"]
        assert len(vec) == k[c] - 1 and sum(vec) in (0.0, 1.0)


def test_diabetes_forest(spark, mid_dir):
    run = diabetes.fit_diabetes_forest(diabetes.load(spark, mid_dir), num_trees=500)
    acc, major = _scores(run)
    assert acc > major
    s = run.summary(spark).first()
    assert s.kind == "random_forest" and s.trees == 500 and s.depth <= 5
    assert run.predictions.where("BloodPressure = 0 or Insulin = 0 or SkinThickness = 0 or BMI = 0").count() == 0


def test_breast_cancer_forest(spark, mid_dir):
    run = tumor.fit_breast_cancer_forest(tumor.load(spark, mid_dir))
    acc, major = _scores(run)
    assert acc > major
    assert run.summary(spark).first().trees == 20


def test_naive_bayes_closed_form(spark, mid_dir):
    rows = tumor.tumor_feature_vectors(spark, mid_dir).collect()
    params = {r.label: r for r in tumor.tumor_naive_bayes(spark, mid_dir).collect()}
    n = len(rows)
    for c, p in params.items():
        mine = [r.features for r in rows if r.label == c]
        assert math.isclose(p.log_prior, math.log((len(mine) + 1) / (n + 2)))
        s = [sum(f[j] for f in mine) for j in range(9)]
        for j in range(9):
            assert math.isclose(p.log_likelihood[j], math.log((s[j] + 1) / (sum(s) + 9)))


def test_zoo_models(spark, small_dir):
    for kind in ("tree", "forest"):
        run = zoo.fit_zoo(zoo.load(spark, small_dir), kind)
        acc, major = _scores(run)
        assert acc > major
        seen = {r.class_type for r in zoo.load(spark, small_dir).select("class_type").distinct().collect()}
        assert {r.prediction for r in run.predictions.collect()} <= {float(c) for c in seen}


def test_zoo_vector_index(spark, small_dir):
    rows = zoo.zoo_vector_index(spark, small_dir).collect()
    legs = [r for r in rows if r.feature == "legs"]
    hair = sorted((r.value, r.code) for r in rows if r.feature == "hair")
    assert hair == [(0.0, 0.0), (1.0, 1.0)]
    assert len(legs) == 1 and legs[0].categorical is False


def test_absence_workflows_need_consent(spark, mid_dir):
    with pytest.raises(ValueError, match="allow_label_leak"):
        absence.fit_height_workflow(absence.load(spark, mid_dir), "tree")


@pytest.mark.parametrize("kind", ["tree", "forest", "bayes"])
def test_absence_workflows(spark, mid_dir, kind):
    run = absence.fit_height_workflow(absence.load(spark, mid_dir), kind, allow_label_leak=True)
    acc, major = _scores(run)
    if kind != "bayes":
        assert acc > major
    assert 0.0 <= acc <= 1.0


def test_holdout_summary_matches_python(spark):
    rows = [(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (2.0, 2.0), (2.0, 1.0), (1.0, 1.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "label double, prediction double").repartition(3)
    got = metrics.holdout_summary(df).first()
    hits = sum(1 for a, p in rows if a is not None and a == p)
    counts = {}
    for a, _ in rows:
        counts[a] = counts.get(a, 0) + 1
    assert got.test_rows == len(rows)
    assert got.accuracy == pytest.approx(hits / len(rows)) and got.error == pytest.approx(1 - hits / len(rows))
    assert got.majority_share == pytest.approx(max(counts.values()) / len(rows))


def test_accuracy_report_agrees_with_the_workflows(spark, mid_dir):
    report = {r.workflow: r for r in evaluation.model_accuracy_report(spark, mid_dir).collect()}
    assert set(report) == {"stroke_tree", "diabetes_forest", "breast_cancer_forest", "zoo_tree", "zoo_forest",
                           "absenteeism_tree", "absenteeism_forest", "absenteeism_bayes"}
    zoo_rows = zoo.zoo_tree(spark, mid_dir).collect()
    assert report["zoo_tree"].test_rows == len(zoo_rows)
    hits = sum(1 for r in zoo_rows if float(r.class_type) == r.prediction)
    assert report["zoo_tree"].accuracy == pytest.approx(hits / len(zoo_rows))
    for name, r in report.items():
        assert r.label_in_features == name.startswith("absenteeism")
        assert r.error == pytest.approx(1 - r.accuracy)
    # a rare outcome: the tree only has to come within one point of always guessing "no stroke"
    assert report["stroke_tree"].accuracy >= report["stroke_tree"].majority_share - 0.01
    for name in ("diabetes_forest", "breast_cancer_forest", "zoo_tree", "zoo_forest"):
        assert report[name].accuracy > report[name].majority_share, name


def test_scoring_gives_back_label_texts(spark, mid_dir):
    df = absence.load(spark, mid_dir)
    run = absence.fit_height_workflow(df, "tree", allow_label_leak=True)
    labels = models.label_texts(run.model, "indexed_label")
    assert labels and len(labels) == len(set(labels))
    scored = models.score_table(run.model, df, labels).select("height", "indexed_label", "prediction",
                                                              "predicted_label").collect()
    assert len(scored) == df.count()
    for r in scored:
        assert r.predicted_label == labels[int(r.prediction)]
        if r.indexed_label < len(labels):
            assert labels[int(r.indexed_label)] == str(r.height)
    assert models.label_texts(run.model, "no_such_column") is None


def test_confusion_counts_agree_with_the_accuracy_report(spark, mid_dir):
    report = {r.workflow: r for r in evaluation.model_accuracy_report(spark, mid_dir).collect()}
    cells = evaluation.model_confusion_counts(spark, mid_dir).collect()
    for name, r in report.items():
        mine = [c for c in cells if c.workflow == name]
        assert sum(c.n for c in mine) == r.test_rows, name
        assert sum(c.n for c in mine if c.actual == c.predicted) / r.test_rows == pytest.approx(r.accuracy), name
        assert len({(c.actual, c.predicted) for c in mine}) == len(mine)
