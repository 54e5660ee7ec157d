"""Typical deliveries: planted groups, and plain NumPy k-means as the yardstick."""

import numpy as np
import pytest

from armslot.operators.clustering import cluster_centres, nearest_centre
from armslot.plans import profiles
from armslot.plans.build import curated_path
from tests import brute

SCHEMA = "id long, point array<double>"


def plain_cost(at: np.ndarray, groups: int, tries: int = 200) -> float:
    draw, best = np.random.default_rng(0), np.inf
    for _ in range(tries):
        centres = at[draw.choice(len(at), groups, replace=False)]
        for _ in range(40):
            index = ((at[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([at[index == g].mean(axis=0) if (index == g).any() else centres[g] for g in range(groups)])
        best = min(best, ((at[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return best


def test_planted_groups_are_found_in_any_row_order(spark):
    draw = np.random.default_rng(5)
    at = np.concatenate([draw.normal(size=(n, 3)) * 0.3 + 4 * np.array(c) for n, c in ((90, (0, 0, 1)), (40, (1, 1, 0)), (7, (2, 0, 2)))])
    rows = [(i, p.tolist()) for i, p in enumerate(at)]
    centres = cluster_centres(spark.createDataFrame(rows, SCHEMA).repartition(5), 3)
    again = cluster_centres(spark.createDataFrame(rows[::-1], SCHEMA).repartition(2), 3)
    assert centres.tobytes() == again.tobytes()
    want = sorted(at[a:b].mean(axis=0).tolist() for a, b in ((0, 90), (90, 130), (130, 137)))
    assert np.allclose(sorted(centres.tolist()), want)


def test_few_distinct_points_and_none(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(30)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(cluster_centres(df, 5).tolist()) == [[0, 1], [1, 1], [2, 1]]
    none = cluster_centres(df.limit(0), 5)
    assert len(none) == 0 and df.limit(0).select(nearest_centre(df["point"], none)).count() == 0
    assert cluster_centres(spark.createDataFrame([(1, []), (2, [])], SCHEMA), 5).shape == (1, 0)


def test_delivery_archetypes(spark, odd_dir):
    cohort = brute.cohort(brute.session_means(brute.load(odd_dir)))
    means = cohort.groupby("athlete_id")[list(profiles.DELIVERY)].agg(lambda v: v.astype(float).mean()).dropna().sort_index()
    at = (means / means.std()).to_numpy(float)
    found = profiles.delivery_archetypes(spark, odd_dir).orderBy("athlete_id").collect()
    assert [r["athlete_id"] for r in found] == means.index.tolist()
    group = np.array([r["archetype"] for r in found])
    sizes = [(group == g).sum() for g in range(1, 6)]
    assert sizes == sorted(sizes, reverse=True) and min(sizes) > 0
    assert [r["n_members"] for r in found] == [sizes[g - 1] for g in group]
    centres = np.array([at[group == g].mean(axis=0) for g in range(1, 6)])
    distance = np.sqrt(((at[:, None] - centres) ** 2).sum(axis=2))
    own = distance[np.arange(len(at)), group - 1]
    assert [r["distance"] for r in found] == pytest.approx(own.tolist(), abs=1e-8)
    assert (own <= distance.min(axis=1) * (1 + 1e-6) + 1e-9).all()
    assert (own**2).sum() <= 1.1 * plain_cost(at, 5)
    written = spark.read.parquet(curated_path(spark, odd_dir, "archetype_centres")).orderBy("archetype").collect()
    assert [r["arm_angle"] for r in written] == pytest.approx([means["arm_angle"][group == g].mean() for g in range(1, 6)])
