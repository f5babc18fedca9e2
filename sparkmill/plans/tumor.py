"""Breast-tumor workflow over ``tumor_samples``: index labels, assemble nine scores, forest and Bayes.

``bare_nucleoli`` is text because unknown values are written '?', which is kept as a category of its own.
The class (2 benign, 4 malignant) is indexed by falling frequency, so the common class is label 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.operators import features as fx
from sparkmill.operators import models
from sparkmill.sources.lines import read_table

TABLE = "tumor_samples"
SCORES = ("clump_thickness", "size_uniformity", "shape_uniformity", "marginal_adhesion", "epithelial_size",
          "bare_nucleoli_idx", "bland_chromatin", "normal_nucleoli", "mitoses")
INDEXED = ("class", "bare_nucleoli")


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def tumor_label_index(spark: SparkSession, folder: str) -> DataFrame:
    return fx.category_index(load(spark, folder), INDEXED)


def label_indexer(df: DataFrame):
    """Indexes for class (as ``label``) and bare_nucleoli, fitted on ``df``."""
    return StringIndexer(inputCols=list(INDEXED), outputCols=["label", "bare_nucleoli_idx"],
                         stringOrderType="frequencyDesc").fit(df)


def feature_vectors(df: DataFrame) -> DataFrame:
    """``df`` with ``label`` and the assembled nine-score ``features`` vector (indexes fitted on ``df``)."""
    indexed = label_indexer(df).transform(df)
    return fx.assembler(SCORES).transform(indexed)


def tumor_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return feature_vectors(load(spark, folder)).select("id", fx.as_array("features").alias("features"), "label")


def fit_breast_cancer_forest(df: DataFrame, num_trees: int = 20, seed: int = 10,
                             train_percent: int = 80) -> models.ModelRun:
    """Indexes fitted on the whole table; 80/20 split by row content; 20-tree forest on the train side."""
    rows = feature_vectors(df)
    train, test = fx.keyed_split(rows, df.columns, seed, train_percent)
    model = models.fit_pipeline(train, [models.random_forest(num_trees=num_trees, seed=seed)])
    return models.ModelRun(model, model.transform(test), label="label")


def candidates(seed: int = 10) -> dict:
    """The models to choose from, by name."""
    return {"decision_tree": models.decision_tree(seed=seed), "naive_bayes": models.naive_bayes(),
            "random_forest": models.random_forest(num_trees=20, seed=seed)}


def compare_models(rows: DataFrame, folds: int = 5, seed: int = 10) -> DataFrame:
    """Cross-validation of the ``candidates`` on feature vectors: per model and fold the test rows, the correct ones,
    accuracy, and whether the model is ``chosen`` (most correct over all folds; ties: first name). Rows with one id
    share a fold."""
    fold = fx.split_bucket(["id"], seed) % folds
    counts = []
    for name, classifier in candidates(seed).items():
        for k in range(folds):
            test = rows.where(fold == k)
            predicted = models.fit_pipeline(rows.where(fold != k), [classifier]).transform(test)
            hit = F.count_if(F.col("prediction") == F.col("label"))
            counts.append(predicted.groupBy(F.lit(name).alias("model"), F.lit(k).alias("fold"))
                          .agg(F.count("*").alias("test_rows"), hit.alias("correct")))
    counts = reduce(DataFrame.unionByName, counts)
    total = Window.partitionBy("model")
    best = F.min(F.struct(-F.col("total"), "model")).over(Window.partitionBy(F.lit(0)))
    return (counts.withColumn("total", F.sum("correct").over(total)).withColumn("best", best)
            .select("model", "fold", "test_rows", "correct", (F.col("correct") / F.col("test_rows")).alias("accuracy"),
                    (F.col("best.model") == F.col("model")).alias("chosen")))


def store_best_model(rows: DataFrame, comparison: DataFrame, path: str, seed: int = 10) -> None:
    """Fit the model that ``comparison`` chose on all rows and store it in the new folder ``path``."""
    chosen = comparison.where("chosen").first().model
    models.fit_pipeline(rows, [candidates(seed)[chosen]]).save(path)


def tumor_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Which of tree, Bayes and forest tells tumors apart best, by five-fold cross-validation."""
    return compare_models(feature_vectors(load(spark, folder)))


def tumor_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    rows = feature_vectors(load(spark, folder))
    model = models.fit_pipeline(rows, [models.naive_bayes()])
    return models.naive_bayes_parameters(spark, model)


def breast_cancer_forest(spark: SparkSession, folder: str) -> DataFrame:
    run = fit_breast_cancer_forest(load(spark, folder))
    return run.predictions.select("id", "class", "label", "prediction")


TUMOR_LABEL_INDEX_SQL = """
with s as (select 'class' column_name, cast(class as varchar) "value" from tumor_samples
           union all select 'bare_nucleoli', bare_nucleoli from tumor_samples),
c as (select column_name, "value", count(*) n from s group by 1, 2)
select column_name, "value", cast(row_number() over (partition by column_name order by n desc, "value") - 1 as int) idx, n
from c"""

TUMOR_NAIVE_BAYES_SQL = """
with s as (select 'class' column_name, cast(class as varchar) "value" from tumor_samples
           union all select 'bare_nucleoli', bare_nucleoli from tumor_samples),
c as (select column_name, "value", count(*) n from s group by 1, 2),
i as (select column_name, "value", row_number() over (partition by column_name order by n desc, "value") - 1 idx from c),
v as (
  select cast(ic.idx as double) label,
         [clump_thickness, size_uniformity, shape_uniformity, marginal_adhesion, epithelial_size, ib.idx,
          bland_chromatin, normal_nucleoli, mitoses]::double[] x
  from tumor_samples t
  join i ic on ic.column_name = 'class' and ic."value" = cast(t.class as varchar)
  join i ib on ib.column_name = 'bare_nucleoli' and ib."value" = t.bare_nucleoli
),
n as (select count(*) n_all, count(distinct label) k from v),
s2 as (select v.label, j, sum(x[j]) s_cj from v, range(1, 10) r(j) group by v.label, j),
t2 as (select label, sum(s_cj) s_c from s2 group by label),
c2 as (select label, count(*) n_c from v group by label)
select c2.label, ln((c2.n_c + 1) / (n.n_all + n.k)) log_prior,
       list(ln((s2.s_cj + 1) / (t2.s_c + 9)) order by s2.j) log_likelihood
from c2, n, s2, t2
where s2.label = c2.label and t2.label = c2.label
group by c2.label, c2.n_c, n.n_all, n.k"""

TUMOR_FEATURE_VECTORS_SQL = """
with s as (select 'class' column_name, cast(class as varchar) "value" from tumor_samples
           union all select 'bare_nucleoli', bare_nucleoli from tumor_samples),
c as (select column_name, "value", count(*) n from s group by 1, 2),
i as (select column_name, "value", row_number() over (partition by column_name order by n desc, "value") - 1 idx from c)
select t.id,
       [clump_thickness, size_uniformity, shape_uniformity, marginal_adhesion, epithelial_size, ib.idx,
        bland_chromatin, normal_nucleoli, mitoses]::double[] features,
       cast(ic.idx as double) label
from tumor_samples t
join i ic on ic.column_name = 'class' and ic."value" = cast(t.class as varchar)
join i ib on ib.column_name = 'bare_nucleoli' and ib."value" = t.bare_nucleoli"""
