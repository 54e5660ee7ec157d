"""Iterative clustering (k-means) with centres that merge across partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Divisions tried at once, and the scans of the points after which only the best goes on.
STARTS = 16
TRIAL_SCANS = 12

# Values are summed as whole multiples of 1/UNIT, and squared distances of 1/COST_UNIT,
# so that sums are the same in any order.
UNIT = 2.0**32
COST_UNIT = 2.0**20


def _array(points: pd.Series) -> np.ndarray:
    return np.array(points.tolist(), float).reshape(len(points), -1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest centre, and the squared distance to it."""
    squares = ((points[:, None] - centres) ** 2).sum(axis=2)
    index = squares.argmin(axis=1)
    return index, squares[np.arange(len(points)), index]


def _chance(ids: np.ndarray, salt: int) -> np.ndarray:
    """A number between 0 and 1 that depends on id and salt alone."""
    x = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt * 0x632BE59BD9B4E019 % 2**64)
    for _ in range(2):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x >> np.uint64(11)).astype(float) + 0.5) / 2.0**53


def _scan(points: DataFrame, make: Callable[[pd.DataFrame], list[tuple]], schema: str) -> DataFrame:
    """Rows that ``make`` derives from each batch of points."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame(make(frame), columns=[x.split()[0] for x in schema.split(", ")])

    return points.mapInPandas(batches, schema)


def _first_centres(points: DataFrame, groups: int) -> list[np.ndarray]:
    """Starting centres: each next one is drawn with a chance in proportion to the
    squared distance from those before it.  Fewer if there are fewer distinct points."""
    centres: list[list[list[float]]] = [[] for _ in range(STARTS)]
    for turn in range(groups):

        def drawn(frame: pd.DataFrame) -> list[tuple]:
            at, ids, rows = _array(frame["point"]), frame["id"].to_numpy(), []
            for start, chosen in enumerate(centres):
                weight = _nearest(at, np.array(chosen))[1] if chosen else np.ones(len(at))
                free = np.flatnonzero(weight > 0)
                if len(free):
                    # The smallest of exponential times with these rates is a weighted draw.
                    times = -np.log(_chance(ids[free], start * groups + turn)) / weight[free]
                    i = free[times.argmin()]
                    rows.append((start, float(times.min()), int(ids[i]), at[i].tolist()))
            return rows

        found = _scan(points, drawn, "start int, time double, id long, point array<double>")
        for row in found.groupBy("start").agg(F.min(F.struct("time", "id", "point")).alias("x")).collect():
            centres[row["start"]].append(row["x"]["point"])
    return [np.array(x) for x in centres if x]


def _moved(points: DataFrame, starts: list[np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """For each division its cost, the sum of squared distances, and the means of
    its groups.  A group without points moves to the point farthest from its centre."""
    size = starts[0].shape[1]
    sums = [f"s{j}" for j in range(size)]

    def totals(frame: pd.DataFrame) -> list[tuple]:
        at, ids, rows = _array(frame["point"]), frame["id"].to_numpy(), []
        whole = np.rint(at * UNIT).astype(np.int64)
        for start, centres in enumerate(starts):
            index, squares = _nearest(at, centres)
            for group in np.unique(index):
                own = np.flatnonzero(index == group)
                far = own[np.lexsort((ids[own], -squares[own]))[0]]
                cost = int(np.rint(squares[own] * COST_UNIT).sum())
                rows.append((start, int(group), len(own), cost, float(squares[far]), -int(ids[far]), at[far].tolist(), *whole[own].sum(axis=0).tolist()))
        return rows

    fields = ", ".join(["start int, group int, n long, cost long, far double, far_id long, far_point array<double>", *[f"{s} long" for s in sums]])
    exact = [F.sum(F.col(s).cast("decimal(20,0)")).alias(s) for s in sums]
    found = _scan(points, totals, fields).groupBy("start", "group").agg(
        F.sum("n").alias("n"), F.sum(F.col("cost").cast("decimal(20,0)")).alias("cost"), F.max(F.struct("far", "far_id", "far_point")).alias("far"), *exact
    )
    rows, moved = found.collect(), []
    for start, centres in enumerate(starts):
        own = {r["group"]: r for r in rows if r["start"] == start}
        farthest = max(r["far"] for r in own.values())["far_point"]
        means = [[int(own[g][s]) / own[g]["n"] / UNIT for s in sums] if g in own else farthest for g in range(len(centres))]
        moved.append((int(sum(r["cost"] for r in own.values())), np.array(means).reshape(len(centres), size)))
    return moved


def cluster_centres(points: DataFrame, groups: int) -> np.ndarray:
    """Centres that divide ``points`` (id long, point array<double>) into ``groups``.

    Every point is nearest to the centre that is the mean of its own group.  Several
    divisions start from different centres and share each scan; after
    ``TRIAL_SCANS`` only the one with the smallest sum of squared distances goes on,
    until no centre moves.  Only centres and sums reach the Spark driver, and they
    don't depend on the order of rows.  Fewer distinct points than groups get a centre
    each; no points give no centres.

    ``points`` is scanned many times: pass a written table.
    """
    starts = _first_centres(points, groups)
    if not starts:
        return np.empty((0, 0))
    for _ in range(TRIAL_SCANS):
        moved = _moved(points, starts)
        starts = [centres for _, centres in moved]
    costs = [cost for cost, _ in _moved(points, starts)]
    centres, seen = starts[costs.index(min(costs))], set()
    while centres.tobytes() not in seen:
        seen.add(centres.tobytes())
        centres = _moved(points, [centres])[0][1]
    return centres


def nearest_centre(point: Column, centres: np.ndarray) -> Column:
    """Struct with the index of the nearest centre (``group``) and its ``distance``."""

    @F.pandas_udf("group int, distance double")
    def placed(points: pd.Series) -> pd.DataFrame:
        index, squares = _nearest(_array(points), centres)
        return pd.DataFrame({"group": index.astype("int32"), "distance": np.sqrt(squares)})

    return placed(point)
