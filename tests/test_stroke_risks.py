"""Stroke odds ratios against an independent solution, and scoring of patients as they arrive."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmill.plans import stroke


def newton(rows: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    """The weights that minimise the penalised mean log loss, by Newton's method."""
    x = np.column_stack([np.ones(len(rows)), rows / rows.std(axis=0, ddof=1)])
    w, ridge = np.zeros(x.shape[1]), penalty * np.diag([0.0, *np.ones(rows.shape[1])])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge, x.T @ (p - labels) / len(x) + ridge @ w)
    return w[1:]


def test_odds_ratios_equal_an_independent_solution(spark, mid_dir):
    rows = stroke.filled_labelled(stroke.load(spark, mid_dir)).toPandas()
    names, columns = list(stroke.NUMBERS), [rows[c].to_numpy(float) for c in stroke.NUMBERS]
    for c in stroke.CATEGORIES:
        counts = rows[c].value_counts()
        for value in sorted(counts.index, key=lambda v: (-counts[v], v))[:-1]:
            names.append(f"{c}={value}")
            columns.append((rows[c] == value).to_numpy(float))
    want = dict(zip(names, np.exp(newton(np.column_stack(columns), rows["stroke"].to_numpy(float), 0.001)), strict=True))
    found = {r.feature: r.odds_ratio for r in stroke.stroke_risk_factors(spark, mid_dir).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[k] / want[k] - 1) < 0.001 for k in want)


@pytest.fixture(scope="module")
def stored_model(spark, small_dir, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('stroke')}/model"
    stroke.store_stroke_model(spark, small_dir, path)
    return path


def test_arriving_patients_are_scored_once(spark, small_dir, scratch_dir, stored_model):
    patients, landing = stroke.load(spark, small_dir), f"{scratch_dir}/landing"
    for k in range(2):
        patients.where(F.pmod("id", F.lit(2)) == k).write.parquet(f"{landing}/delivery={k}")
        stroke.score_arriving_patients(spark, landing, f"{scratch_dir}/job", stored_model)
    found = stroke.score_arriving_patients(spark, landing, f"{scratch_dir}/job", stored_model)
    want = stroke.score_unlabelled(patients, stroke.fit_stroke_tree(patients)).select("id", "prediction")
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0


def test_an_unknown_category_stops_the_run(spark, small_dir, scratch_dir, stored_model):
    some = stroke.unlabelled(stroke.load(spark, small_dir)).limit(3)
    some.withColumn("work_type", F.lit("Astronaut")).write.parquet(f"{scratch_dir}/landing/delivery=0")
    with pytest.raises(Exception, match="(?i)unseen label|failed"):
        stroke.score_arriving_patients(spark, f"{scratch_dir}/landing", f"{scratch_dir}/job", stored_model)
