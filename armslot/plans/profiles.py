"""Jobs that compare whole athletes: likeness of delivery and pooled levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armslot.operators.clustering import cluster_centres, nearest_centre
from armslot.operators.neighbours import nearest_neighbours
from armslot.operators.ranking import long_form
from armslot.plans.build import curated_path, write_table
from armslot.plans.grains import cohort, materialized
from armslot.presets import MEASURES

# The measures that describe a delivery, whatever its speed.
DELIVERY = (
    "stride_length",
    "arm_angle",
    "max_hip_shoulder_sep",
    "max_shoulder_er",
    "elbow_flexion_fp",
    "shoulder_abduction_fp",
    "torso_anterior_tilt_fp",
    "torso_lateral_tilt_br",
)


def delivery_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id`` and each athlete's mean of the delivery measures over the default
    cohort, written as a table.  Athletes lacking a measure are left out."""
    means = cohort(spark, data_dir).groupBy(F.col("athlete_id").alias("id")).agg(*[F.avg(m).alias(m) for m in DELIVERY])
    return materialized(means.dropna())


def scaled_deliveries(means: DataFrame) -> DataFrame:
    """``id`` and ``point``: the delivery measures in standard deviations between
    athletes, without those that are the same for all."""
    spread = means.agg(*[F.when(F.min(m) < F.max(m), F.stddev_samp(m)).alias(m) for m in DELIVERY]).first()
    scaled = [F.col(m) / F.lit(spread[m]) for m in DELIVERY if spread[m]]
    return means.select("id", F.array(*scaled).cast("array<double>").alias("point"))


def similar_athletes(spark: SparkSession, data_dir: str, others: int = 5) -> DataFrame:
    """For every athlete the ``others`` whose delivery is most alike."""
    found = nearest_neighbours(scaled_deliveries(delivery_means(spark, data_dir)), others)
    return found.select(F.col("id").alias("athlete_id"), F.col("other").alias("other_athlete_id"), "rank", "distance")


def delivery_archetypes(spark: SparkSession, data_dir: str, groups: int = 5, path: str | None = None) -> DataFrame:
    """Athletes divided into a few typical deliveries.

    ``archetype`` counts from 1 for the largest group, ties by smallest athlete_id;
    ``distance`` is that from the athlete to the group's centre.  The centres, in the
    measures' own units, are written to ``path``, by default the curated table
    ``archetype_centres``.
    """
    means = delivery_means(spark, data_dir)
    points = materialized(scaled_deliveries(means))
    placed = points.select("id", nearest_centre(F.col("point"), cluster_centres(points, groups)).alias("x"))
    placed = materialized(placed.select("id", "x.*"))
    sizes = placed.groupBy("group").agg(F.count("*").alias("n_members"), F.min("id").alias("first"))
    by_size = Window.partitionBy(F.lit(0)).orderBy(F.desc("n_members"), "first")  # one row for each group
    sizes = sizes.select("group", "n_members", F.row_number().over(by_size).alias("archetype"))
    found = placed.join(F.broadcast(sizes), "group")
    centres = found.join(means, "id").groupBy("archetype", "n_members").agg(*[F.avg(m).alias(m) for m in DELIVERY])
    write_table(centres, path or curated_path(spark, data_dir, "archetype_centres"))
    return found.select(F.col("id").alias("athlete_id"), "archetype", "n_members", "distance")


def athlete_levels_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's likely true level on every measure over the default cohort.

    The variance of the values within athletes and that between athletes' levels
    tell how far an athlete's own mean is to be trusted: ``own_weight`` is near 1
    with many values and near 0 with few.  ``pooled_mean`` moves the own mean
    towards the cohort's level by the rest.  Both are null where the variances
    can't be told: fewer than two athletes, one value each, or only equal values.
    """
    values = long_form(cohort(spark, data_dir), ["athlete_id"], MEASURES).where(F.col("value").isNotNull())
    own = materialized(
        values.groupBy(F.col("metric").alias("measure"), "athlete_id").agg(
            F.count("*").alias("n"), F.avg("value").alias("m"), F.var_pop("value").alias("v"), F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    n, m = F.col("n"), F.col("m")
    # One row per measure, so these joins are small on one side.
    overall = own.groupBy("measure").agg(
        F.count("*").alias("k"),
        F.sum("n").alias("all_n"),
        (F.sum(n * m) / F.sum("n")).alias("all_m"),
        F.sum(n * n).alias("squares"),
        F.sum(n * F.col("v")).alias("within"),
        (F.min("low") < F.max("high")).alias("varies"),
    )
    between = own.join(F.broadcast(overall), "measure").groupBy("measure").agg(
        F.sum(n * (m - F.col("all_m")) * (m - F.col("all_m"))).alias("between"), *[F.first(c).alias(c) for c in overall.columns[1:]]
    )
    k, all_n = F.col("k"), F.col("all_n")
    known = (k >= 2) & (all_n > k) & F.col("varies")
    between = between.withColumn("w", F.when(known, F.try_divide("within", all_n - k)))
    per_athlete = F.try_divide(all_n - F.col("squares") / all_n, k - 1)
    found = F.try_divide(F.try_divide("between", k - 1) - F.col("w"), per_athlete)
    between = between.select("measure", "w", F.when(known, F.greatest(found, F.lit(0.0))).alias("b"))
    joined = own.join(F.broadcast(between), "measure")
    trust = F.lit(1.0) / (F.col("b") + F.col("w") / n)
    centre = joined.groupBy("measure").agg((F.sum(m * trust) / F.sum(trust)).alias("c"))
    weight = F.col("b") * trust
    return joined.join(F.broadcast(centre), "measure").select(
        "athlete_id", "measure", n.alias("n_values"), m.alias("own_mean"), weight.alias("own_weight"),
        (F.col("c") + weight * (m - F.col("c"))).alias("pooled_mean"),
    )
