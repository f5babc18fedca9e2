"""Stroke workflow over ``stroke_patients``: profile, impute, encode, split, train a tree and score.

Training rows have a stroke label; rows with a null label are to be scored. Missing smoking status
becomes 'No Info' and missing bmi the training mean; the five categories are one-hot encoded from
indexes fitted on all labelled rows, and a Gini tree of depth at most 5 is fitted on the training side of
an 80/20 split keyed by patient id.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators import features as fx
from sparkmill.operators import metrics, models
from sparkmill.operators import profile
from sparkmill.sources.lines import read_table
from sparkmill.streaming.scoring import run_scoring

TABLE = "stroke_patients"
CATEGORIES = ("gender", "ever_married", "work_type", "Residence_type", "smoking_status")
FEATURES = ("gender_vec", "age", "hypertension", "heart_disease", "ever_married_vec", "work_type_vec",
            "Residence_type_vec", "avg_glucose_level", "bmi_filled", "smoking_status_vec")
NUMBERS = ("age", "hypertension", "heart_disease", "avg_glucose_level", "bmi")
NO_INFO = "No Info"
PATIENTS = ("id bigint, gender string, age double, hypertension int, heart_disease int, ever_married string, work_type string, "
            "Residence_type string, avg_glucose_level double, bmi double, smoking_status string, stroke int")


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("stroke").isNotNull())


def unlabelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("stroke").isNull())


def stroke_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_counts(labelled(load(spark, folder)), "stroke")


def stroke_work_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.category_counts_where(load(spark, folder), "work_type", F.col("stroke") == 1)


def stroke_gender_share(spark: SparkSession, folder: str) -> DataFrame:
    return profile.category_share(labelled(load(spark, folder)), "gender", "count_gender")


def bmi_mean(df: DataFrame) -> DataFrame:
    return profile.column_means(labelled(df), ["bmi"], skip_nan=True).withColumnRenamed("bmi", "mean_bmi")


def stroke_bmi_mean(spark: SparkSession, folder: str) -> DataFrame:
    return bmi_mean(load(spark, folder))


def fill_missing(df: DataFrame, fit_on: DataFrame) -> DataFrame:
    """'No Info' for missing smoking status, the mean bmi of ``fit_on`` for missing bmi."""
    return fx.fill_mean(fx.fill_constant(df, ["smoking_status"], NO_INFO), ["bmi"], fit_on=fit_on)


def stroke_fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    df = load(spark, folder)
    return fill_missing(df, labelled(df))


def filled_labelled(df: DataFrame) -> DataFrame:
    lab = labelled(df)
    return fill_missing(lab, lab)


def stroke_category_index(spark: SparkSession, folder: str) -> DataFrame:
    return fx.category_index(filled_labelled(load(spark, folder)), CATEGORIES)


def stroke_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    rows = filled_labelled(load(spark, folder))
    indexer = fx.string_indexer(CATEGORIES).fit(rows)
    encoded = fx.one_hot_encoder(CATEGORIES).fit(indexer.transform(rows)).transform(indexer.transform(rows))
    return encoded.select("id", *[fx.as_array(f"{c}_vec").alias(f"{c}_vec") for c in CATEGORIES])


def stroke_risk_factors(spark: SparkSession, folder: str, penalty: float = 0.001) -> DataFrame:
    """Odds ratios of a stroke per standard deviation of each number and of each category's indicator."""
    rows = filled_labelled(load(spark, folder)).withColumn("label", F.col("stroke").cast("double"))
    if rows.isEmpty():
        return spark.createDataFrame([], "feature string, odds_ratio double")
    indexer = fx.string_indexer(CATEGORIES).fit(rows)
    indexed = indexer.transform(rows)
    encoded = fx.one_hot_encoder(CATEGORIES).fit(indexed).transform(indexed)
    names = [*NUMBERS, *(f"{c}={value}" for c, values in zip(CATEGORIES, indexer.labelsArray) for value in values[:-1])]
    columns = [*NUMBERS, *(f"{c}_vec" for c in CATEGORIES)]
    return models.odds_ratios(fx.assembler(columns).transform(encoded).select("features", "label"), names, penalty=penalty)


def stroke_train_test_split(spark: SparkSession, folder: str, seed: int = 1, train_percent: int = 80) -> DataFrame:
    return fx.split_labels(labelled(load(spark, folder)), ["id"], seed, train_percent)


def fit_stroke_tree(df: DataFrame, seed: int = 1, train_percent: int = 80) -> models.ModelRun:
    """Fit imputation, encoding and the tree as one pipeline on the training side; predict the test side."""
    lab = labelled(df).withColumn("label", F.col("stroke").cast("double"))
    lab = fx.fill_constant(lab, ["smoking_status"], NO_INFO)
    indexer = fx.string_indexer(CATEGORIES).fit(lab)
    train, test = fx.keyed_split(lab, ["id"], seed, train_percent)
    stages = [
        Imputer(strategy="mean", inputCols=["bmi"], outputCols=["bmi_filled"]),
        indexer,
        fx.one_hot_encoder(CATEGORIES),
        fx.assembler(FEATURES),
        models.decision_tree(label="label"),
    ]
    model = models.fit_pipeline(train, stages)
    predictions = model.transform(test)
    return models.ModelRun(model, predictions, label="label")


def stroke_tree(spark: SparkSession, folder: str) -> DataFrame:
    run = fit_stroke_tree(load(spark, folder))
    return run.predictions.select("id", "stroke", "prediction")


def score_with(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(fx.fill_constant(unlabelled(df), ["smoking_status"], NO_INFO))


def score_unlabelled(df: DataFrame, run: models.ModelRun) -> DataFrame:
    """Score rows without a label with the fitted pipeline (training bmi mean and encodings reused);
    a category value the encoding has not seen fails the job."""
    return score_with(run.model, df)


def stroke_scoring(spark: SparkSession, folder: str) -> DataFrame:
    df = load(spark, folder)
    return models.prediction_counts(score_unlabelled(df, fit_stroke_tree(df)))


def stroke_screening_gains(spark: SparkSession, folder: str, seed: int = 1, train_percent: int = 80) -> DataFrame:
    """How many strokes are found among the patients at highest risk, for each percentage of patients examined.

    A logistic regression learned on the training side alone orders the patients of the test side.
    """
    lab = fx.fill_constant(labelled(load(spark, folder)), ["smoking_status"], NO_INFO).withColumn("label", F.col("stroke").cast("double"))
    indexer = fx.string_indexer(CATEGORIES).fit(lab)
    train, test = fx.keyed_split(lab, ["id"], seed, train_percent)
    model = models.fit_pipeline(train, [Imputer(strategy="mean", inputCols=["bmi"], outputCols=["bmi_filled"]), indexer,
                                        fx.one_hot_encoder(CATEGORIES), fx.assembler(FEATURES), models.logistic_regression()])
    risk = vector_to_array(F.col("probability"))[1]
    return metrics.screening_gains(model.transform(test).select("id", "stroke", risk.alias("risk"))).withColumnRenamed("found", "strokes_found")


def store_stroke_model(spark: SparkSession, folder: str, path: str) -> None:
    """Fit the stroke tree with its imputation and encoding, and store all of it in the new folder ``path``."""
    fit_stroke_tree(load(spark, folder)).model.save(path)


def score_arriving_patients(spark: SparkSession, landing: str, work: str, model: str) -> DataFrame:
    """Score the unlabelled patients in the files that arrived since the last run, with the model stored in
    ``model``. Returns id and prediction of every patient scored so far."""
    fitted = PipelineModel.load(model)
    return run_scoring(spark, landing, work, PATIENTS, lambda rows: score_with(fitted, rows).select("id", "prediction"))


def stroke_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    return fit_stroke_tree(load(spark, folder)).summary(spark)


STROKE_CLASS_COUNTS_SQL = "select stroke, count(*) n from stroke_patients where stroke is not null group by 1"
STROKE_WORK_TYPE_COUNTS_SQL = """
select work_type, count(work_type) work_type_count from stroke_patients where stroke = 1 group by 1"""
STROKE_GENDER_SHARE_SQL = """
with g as (select gender, count(gender) count_gender from stroke_patients where stroke is not null group by 1)
select gender, count_gender, count_gender * 100.0 / sum(count_gender) over () percent from g"""
STROKE_BMI_MEAN_SQL = """
select avg(bmi) mean_bmi from stroke_patients where stroke is not null and bmi is not null and not isnan(bmi)"""
STROKE_FILL_MISSING_SQL = """
with m as (select avg(bmi) mb from stroke_patients where stroke is not null and bmi is not null and not isnan(bmi))
select id, gender, age, hypertension, heart_disease, ever_married, work_type, Residence_type, avg_glucose_level,
       case when bmi is null or isnan(bmi) then mb else bmi end bmi, coalesce(smoking_status, 'No Info') smoking_status,
       stroke
from stroke_patients, m"""
STROKE_CATEGORY_INDEX_SQL = """
with r as (select gender, ever_married, work_type, Residence_type, coalesce(smoking_status, 'No Info') smoking_status
           from stroke_patients where stroke is not null),
s as (
  select 'gender' column_name, gender "value" from r union all
  select 'ever_married', ever_married from r union all
  select 'work_type', work_type from r union all
  select 'Residence_type', Residence_type from r union all
  select 'smoking_status', smoking_status from r
), c as (select column_name, "value", count(*) n from s where "value" is not null group by 1, 2)
select column_name, "value", cast(row_number() over (partition by column_name order by n desc, "value") - 1 as int) idx, n
from c"""
STROKE_TRAIN_TEST_SPLIT_SQL = """
select distinct id,
  case when cast('0x' || substr(md5('1:' || cast(id as varchar)), 1, 8) as bigint) % 100 < 80 then 'train' else 'test' end split
from stroke_patients where stroke is not null"""

STROKE_ONE_HOT_SQL = """
with r as (select id, gender, ever_married, work_type, Residence_type,
                  coalesce(smoking_status, 'No Info') smoking_status
           from stroke_patients where stroke is not null),
s as (
  select 'gender' column_name, gender "value" from r union all
  select 'ever_married', ever_married from r union all
  select 'work_type', work_type from r union all
  select 'Residence_type', Residence_type from r union all
  select 'smoking_status', smoking_status from r
), c as (select column_name, "value", count(*) n from s group by 1, 2),
i as (select column_name, "value", row_number() over (partition by column_name order by n desc, "value") - 1 idx,
             count(*) over (partition by column_name) k
      from c)
select r.id,
  list_transform(range(a.k - 1), lambda j: case when j = a.idx then 1.0 else 0.0 end)::double[] gender_vec,
  list_transform(range(b.k - 1), lambda j: case when j = b.idx then 1.0 else 0.0 end)::double[] ever_married_vec,
  list_transform(range(w.k - 1), lambda j: case when j = w.idx then 1.0 else 0.0 end)::double[] work_type_vec,
  list_transform(range(h.k - 1), lambda j: case when j = h.idx then 1.0 else 0.0 end)::double[] Residence_type_vec,
  list_transform(range(m.k - 1), lambda j: case when j = m.idx then 1.0 else 0.0 end)::double[] smoking_status_vec
from r
join i a on a.column_name = 'gender' and a."value" = r.gender
join i b on b.column_name = 'ever_married' and b."value" = r.ever_married
join i w on w.column_name = 'work_type' and w."value" = r.work_type
join i h on h.column_name = 'Residence_type' and h."value" = r.Residence_type
join i m on m.column_name = 'smoking_status' and m."value" = r.smoking_status"""
