"""Zoo workflow over ``zoo_animals``: predict an animal's class (1-7) from sixteen traits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators import features as fx
from sparkmill.operators import models
from sparkmill.sources.lines import read_table

TABLE = "zoo_animals"
TRAITS = ("hair", "feathers", "eggs", "milk", "airborne", "aquatic", "predator", "toothed", "backbone",
          "breathes", "venomous", "fins", "legs", "tail", "domestic", "catsize")
LABEL = "class_type"


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def fit_zoo(df: DataFrame, classifier: str = "tree", num_trees: int = 20, seed: int = 10,
            train_percent: int = 80) -> models.ModelRun:
    """80/20 split by row content; the class is used as given (not re-indexed)."""
    rows = df.withColumn("label", F.col(LABEL).cast("double"))
    train, test = fx.keyed_split(rows, df.columns, seed, train_percent)
    model_stage = (models.decision_tree(label="label", seed=seed) if classifier == "tree"
                   else models.random_forest(label="label", num_trees=num_trees, seed=seed))
    model = models.fit_pipeline(train, [fx.assembler(TRAITS), model_stage])
    return models.ModelRun(model, model.transform(test), label="label")


def zoo_tree(spark: SparkSession, folder: str) -> DataFrame:
    return fit_zoo(load(spark, folder), "tree").predictions.select("animal_name", LABEL, "prediction")


def zoo_forest(spark: SparkSession, folder: str) -> DataFrame:
    return fit_zoo(load(spark, folder), "forest").predictions.select("animal_name", LABEL, "prediction")


def vector_index(spark: SparkSession, df: DataFrame, names: tuple[str, ...], max_categories: int = 4) -> DataFrame:
    """Which slots of the assembled ``names`` vector are categorical, and the code of each of their values.

    The decision comes from a fitted ``VectorIndexer``; its category maps hold at most ``max_categories``
    values per slot, so only that bounded description is turned into rows here.
    """
    assembled = fx.assembler(names).transform(df)
    model = fx.vector_indexer(max_categories=max_categories).fit(assembled)
    maps = model.categoryMaps
    rows = []
    for slot, name in enumerate(names):
        if slot in maps:
            rows += [(slot, name, True, float(v), float(code)) for v, code in sorted(maps[slot].items())]
        else:
            rows.append((slot, name, False, None, None))
    return spark.createDataFrame(rows, "slot int, feature string, categorical boolean, value double, code double")


def zoo_vector_index(spark: SparkSession, folder: str) -> DataFrame:
    return vector_index(spark, load(spark, folder), TRAITS)


# One row per (slot, value) of the sixteen traits, slot numbers in feature order.
_TRAIT_VALUES = "\n  union all ".join(f"select {i} slot, '{name}' feature, cast({name} as double) v from zoo_animals"
                                       for i, name in enumerate(TRAITS))
ZOO_VECTOR_INDEX_SQL = f"""
with s as (
  {_TRAIT_VALUES}
), d as (select distinct slot, feature, v from s),
k as (select slot, feature, count(*) k, bool_or(v = 0) has_zero from d group by 1, 2)
select d.slot, d.feature, true categorical, d.v "value",
       cast(case when d.v = 0 then 0
                 else row_number() over (partition by d.slot, d.v = 0 order by d.v) - 1
                      + case when k.has_zero then 1 else 0 end end as double) code
from d join k on k.slot = d.slot where k.k <= 4
union all
select slot, feature, false, null, null from k where k > 4"""
