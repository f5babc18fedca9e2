"""Tracks that the same listeners play, as association rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def track_rules(plays: DataFrame, min_support: float = 0.02, min_confidence: float = 0.5, min_users: int = 10) -> DataFrame:
    """Rules "who plays all of ``if_tracks`` also plays ``then_track``" from plays (user_id, track_id).

    ``users`` play all tracks of the rule; ``support`` is their share of all users, ``confidence`` their share of
    those who play ``if_tracks``, and ``lift`` how many times that is the share of ``then_track`` among all users.
    Every rule that reaches the three limits is returned. Tracks that too few users play cannot be part of one, so
    they are left out before the users' sets are built; a set then holds frequent tracks only.
    """
    pairs = plays.select("user_id", "track_id").distinct()
    total = pairs.select("user_id").distinct().count()
    least = max(min_users, min_support * total)
    listeners = pairs.groupBy("track_id").agg(F.count("*").alias("listeners")).where(F.col("listeners") >= least * (1 - 1e-9))
    sets = pairs.join(listeners, "track_id", "left").groupBy("user_id").agg(
        F.collect_set(F.when(F.col("listeners").isNotNull(), F.col("track_id"))).alias("tracks"))
    # The limits are inclusive and divisions are inexact, so rules are found a little below them and tested once more.
    model = FPGrowth(itemsCol="tracks", minSupport=min(1.0, least * (1 - 1e-9) / max(1, total)), minConfidence=min_confidence * (1 - 1e-9),
                     numPartitions=int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))).fit(sets)
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("if_tracks"), F.col("consequent")[0].alias("then_track"), F.round(F.col("support") * total).cast("bigint").alias("users"),
        "confidence", "lift")
    return rules.withColumn("support", F.col("users") / F.lit(total)).where(
        (F.col("users") >= min_users) & (F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)).select(
        "if_tracks", "then_track", "users", "support", "confidence", "lift")
