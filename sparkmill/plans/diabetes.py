"""Diabetes workflow over ``diabetes_visits``: repair zero readings and train a 500-tree forest.

Zero stands for a missing reading in BloodPressure, SkinThickness, Insulin and BMI; it is replaced by the
column mean rounded half to even, zeros included in the mean. Glucose zeros are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators import features as fx
from sparkmill.operators import models
from sparkmill.operators import profile
from sparkmill.sources.lines import read_table

TABLE = "diabetes_visits"
ZERO_MEANS_MISSING = ("BloodPressure", "SkinThickness", "Insulin", "BMI")
FEATURES = ("Pregnancies", "Glucose", "BloodPressure", "SkinThickness", "Insulin", "BMI",
            "DiabetesPedigreeFunction", "Age")
LABEL = "Outcome"


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def diabetes_column_means(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_means(load(spark, folder), ZERO_MEANS_MISSING)


def diabetes_zero_replacement(spark: SparkSession, folder: str) -> DataFrame:
    return fx.replace_zeros(load(spark, folder), ZERO_MEANS_MISSING)


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def fit_diabetes_forest(df: DataFrame, num_trees: int = 500, seed: int = 10,
                        train_percent: int = 80) -> models.ModelRun:
    """Split 80/20 by row content, repair zeros with training-side means on both sides, fit the forest."""
    train, test = fx.keyed_split(df, None, seed, train_percent)
    train_fixed = fx.replace_zeros(train, ZERO_MEANS_MISSING, fit_on=train)
    test_fixed = fx.replace_zeros(test, ZERO_MEANS_MISSING, fit_on=train)
    stages = [fx.assembler(FEATURES), models.random_forest(label="label", num_trees=num_trees, seed=seed)]
    model = models.fit_pipeline(_with_label(train_fixed), stages)
    return models.ModelRun(model, model.transform(_with_label(test_fixed)), label="label")


def diabetes_forest(spark: SparkSession, folder: str) -> DataFrame:
    run = fit_diabetes_forest(load(spark, folder))
    return run.predictions.select(*FEATURES, LABEL, "prediction")


DIABETES_COLUMN_MEANS_SQL = """
select avg(BloodPressure) BloodPressure, avg(SkinThickness) SkinThickness, avg(Insulin) Insulin, avg(BMI) BMI
from diabetes_visits"""
DIABETES_ZERO_REPLACEMENT_SQL = """
with m as (select round_even(avg(BloodPressure), 0) bp, round_even(avg(SkinThickness), 0) st,
                  round_even(avg(Insulin), 0) ins, round_even(avg(BMI), 0) m_bmi from diabetes_visits)
select Pregnancies, Glucose,
       case when BloodPressure = 0 then cast(bp as int) else BloodPressure end BloodPressure,
       case when SkinThickness = 0 then cast(st as int) else SkinThickness end SkinThickness,
       case when Insulin = 0 then cast(ins as int) else Insulin end Insulin,
       case when diabetes_visits.BMI = 0 then m_bmi else diabetes_visits.BMI end BMI,
       DiabetesPedigreeFunction, Age, Outcome
from diabetes_visits, m"""
