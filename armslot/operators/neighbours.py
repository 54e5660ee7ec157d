"""Exact nearest neighbours without comparing all pairs.

Space is halved again and again at medians, into cells of similar numbers of points.
Each point first looks in its own cell; the distance to its last neighbour there
bounds the search, and only cells within that distance are visited as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armslot.plans.grains import materialized

CELL_POINTS = 2_048
# Points from which the medians are estimated; the search is exact for any medians.
SAMPLE = 100_000
_CHUNK = 128
_PAIRS = "id long, other long, distance double"


class Cells:
    """A binary tree over space.  Node i has the children 2i and 2i + 1; the last
    level holds the cells."""

    def __init__(self, sample: np.ndarray, levels: int):
        width = sample.shape[1] if sample.size else 1
        nodes = 2 << levels
        self.levels = levels
        self.axis, self.at = np.zeros(nodes, int), np.zeros(nodes)
        self.low, self.high = np.full((nodes, width), -np.inf), np.full((nodes, width), np.inf)
        held = {1: sample}
        for node in range(1, 1 << levels):
            points = held.pop(node)
            # Across the widest side.
            axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
            at = float(np.median(points[:, axis])) if len(points) else 0.0
            self.axis[node], self.at[node] = axis, at
            for child, kept in ((2 * node, points[:, axis] <= at), (2 * node + 1, points[:, axis] > at)):
                held[child] = points[kept]
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node, axis] = self.low[2 * node + 1, axis] = at

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), int)
        for _ in range(self.levels):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.at[node])
        return node

    def within(self, points: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a point's position and a cell that its distance reaches."""
        who, node = np.arange(len(points)), np.ones(len(points), int)
        for level in range(self.levels + 1):
            gap = np.maximum(0, np.maximum(self.low[node] - points[who], points[who] - self.high[node]))
            near = np.sqrt((gap**2).sum(axis=1)) <= distance[who] * (1 + 1e-9)
            who, node = who[near], node[near]
            if level < self.levels:
                who, node = np.repeat(who, 2), np.stack([2 * node, 2 * node + 1], axis=1).ravel()
        return who, node


def _closest(asking: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` closest stored points of each asking one, by distance, then id."""
    stored = stored.sort_values("id")
    ids = stored["id"].to_numpy()
    points, questions = (np.stack(x["point"].to_list()) if len(x) else np.empty((0, 1)) for x in (stored, asking))
    out = []
    for start in range(0, len(asking) if len(stored) else 0, _CHUNK):
        asked = questions[start : start + _CHUNK]
        distance = np.sqrt(((asked[:, None] - points[None]) ** 2).sum(axis=2))
        names = asking["id"].to_numpy()[start : start + _CHUNK]
        distance[names[:, None] == ids[None]] = np.inf
        best = np.argsort(distance, axis=1, kind="stable")[:, :k]
        found = np.take_along_axis(distance, best, axis=1)
        out.append(pd.DataFrame({"id": np.repeat(names, best.shape[1]), "other": ids[best].ravel(), "distance": found.ravel()}))
    found = pd.concat(out) if out else pd.DataFrame({"id": [], "other": [], "distance": []})
    return found[np.isfinite(found["distance"].astype(float))]


def nearest_neighbours(points: DataFrame, k: int = 5, cell_points: int = CELL_POINTS) -> DataFrame:
    """``id, other, distance, rank`` of the ``k`` nearest other points of each of
    ``points`` (id long, point array<double>); all others where there are fewer.

    Equal distances are ordered by the smaller id.  Ids are distinct, and points
    have neither nulls nor NaN.
    """
    points = materialized(points.select("id", "point"))
    n = points.count()
    levels = max(0, int(np.ceil(np.log2(max(1, n) / cell_points))))
    sample = points.sample(min(1.0, SAMPLE / max(1, n)), seed=0) if levels else points.limit(0)
    cells = Cells(np.array([r["point"] for r in sample.select("point").collect()]), levels)
    held = points.sparkSession.sparkContext.broadcast(cells)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=held.value.cell_of(np.stack(batch["point"].to_list())))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = np.stack(batch["point"].to_list())
                who, cell = held.value.within(at, batch["reach"].to_numpy())
                visits = batch.iloc[who][["id", "point"]].assign(visited=cell)
                yield visits[cell != batch["cell"].to_numpy()[who]]

    placed = materialized(points.mapInPandas(place, "id long, point array<double>, cell long"))
    own = materialized(placed.groupBy("cell").applyInPandas(lambda cell: _closest(cell, cell, k), _PAIRS))
    # With fewer than k in the cell, the search is unbounded.
    reach = own.groupBy("id").agg(F.when(F.count("*") >= k, F.max("distance")).alias("reach"))
    asking = placed.join(reach, "id", "left").fillna(float("inf"), ["reach"])
    visits = asking.mapInPandas(visit, "id long, point array<double>, visited long")
    beyond = visits.groupBy("visited").cogroup(placed.groupBy("cell")).applyInPandas(lambda asking, stored: _closest(asking, stored, k), _PAIRS)
    order = Window.partitionBy("id").orderBy("distance", "other")
    ranked = own.unionByName(beyond).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k)
