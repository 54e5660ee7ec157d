"""Hard negatives for anchors: rows of another label that are alike, but not too alike.

Rows are grouped into buckets of similar length, and large buckets into blocks.
A block keeps its rows' directions sorted by each coordinate.  For an anchor and a
score to reach, the angle between the two directions is limited, and with it the
value of every coordinate: the anchor's largest coordinates each leave a range of
the sorted lists.  Only rows within all these ranges are compared exactly.

All anchors meet all blocks, in lots of bounded size, and each meeting passes on a
few rows for each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armslot.plans.grains import materialized

# Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores from 30 to 90 percent of the positive.
PERCENT = (30, 90)
# Rows in a block, anchors in a lot, and the coordinates that limit an anchor's rows.
BLOCK_ROWS = 16_384
LOT_ANCHORS = 4_096
FOCUS = 3
# Every so many rows are scored first; they tell a score that the best rows reach.
FIRST_LOOK = 32
# Buckets of length to a doubling.
LENGTH_STEPS = 8


class Block:
    """Rows of similar length with their directions sorted by each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        lengths = np.sqrt((self.vectors**2).sum(axis=1))
        self.shortest, self.longest = lengths.min(), lengths.max()
        self._directions = self.vectors / np.where(lengths > 0, lengths, 1.0)[:, None]
        self._lists = np.argsort(self._directions, axis=0)
        self._sorted = np.take_along_axis(self._directions, self._lists, axis=0)

    def reaching(self, anchor: np.ndarray, score: float) -> np.ndarray:
        """Positions, in order, of all rows that can have ``score`` or more with the
        anchor, and maybe of others."""
        everything = np.arange(len(self.ids))
        length = np.sqrt(anchor @ anchor)
        # Below zero the shortest rows need the widest angle.
        most = length * (self.longest if score > 0 else self.shortest)
        if most == 0:
            return everything if score <= 0 else everything[:0]
        if score > most * (1 + 1e-9):
            return everything[:0]
        reach = np.arccos(np.clip(score / most, -1.0, 1.0))
        direction = anchor / length
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        angles = np.arccos(np.clip(direction[focus], -1.0, 1.0))
        low, high = np.cos(np.minimum(np.pi, angles + reach)) - 1e-9, np.cos(np.maximum(0.0, angles - reach)) + 1e-9
        ranges = [np.searchsorted(self._sorted[:, f], (a, b)) for f, a, b in zip(focus, low, high)]
        first = int(np.argmin([stop - start for start, stop in ranges]))
        start, stop = ranges[first]
        found = self._lists[start:stop, focus[first]]
        kept = self._directions[np.ix_(found, focus)]
        return np.sort(found[((kept >= low) & (kept <= high)).all(axis=1)])

    def best(self, anchor: np.ndarray, allowed: np.ndarray, bands: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each band of scores, from low to high, the positions and scores of the
        first ``k`` allowed rows in it, by score and then by id."""
        look = np.flatnonzero(allowed[::FIRST_LOOK]) * FIRST_LOOK
        scores = self.vectors[look] @ anchor
        floors = []
        for low, high in bands:
            inside = scores[(scores >= low) & (scores <= high)]
            floors.append(np.partition(inside, -k)[-k] if len(inside) >= k else low)
        found = self.reaching(anchor, min(floors))
        found = found[allowed[found]]
        scores = self.vectors[found] @ anchor
        out = []
        for floor, (_, high) in zip(floors, bands):
            inside = np.flatnonzero((scores >= floor) & (scores <= high))
            # Positions are in the order of the ids, which a stable sort keeps.
            inside = inside[np.argsort(-scores[inside], kind="stable")[:k]]
            out.append((found[inside], scores[inside]))
        return out


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1).astype(float)


def prepared(rows: DataFrame, key: str, vector: str, label: str, anchors: Column) -> DataFrame:
    """``id, label, vector, anchor, bucket`` of the rows that take part, with whole
    components and equal numbers of them."""
    value = F.col("vector")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = rows.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    whole = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & value.isNotNull()).where(sound)
    whole = whole.withColumn("vector", F.transform(value, lambda x: F.floor(x * SCALE)))
    once = whole.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    once = materialized(once)
    size = once.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat(value, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(value)))
    square = F.aggregate(value, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    bucket = F.when(square > 0, F.floor(F.log2(square) / 2 * LENGTH_STEPS)).otherwise(F.lit(-1))
    return once.select("id", "label", filled.alias("vector"), "anchor", bucket.alias("bucket"))


def _numbered_blocks(rows: DataFrame) -> tuple[DataFrame, int]:
    """Rows with the number of their ``block``, and how many blocks there are.

    There are few buckets, as each spans an eighth of a doubling of the length."""
    sizes = sorted(tuple(r) for r in rows.groupBy("bucket").count().collect())
    blocks, table = 0, []
    for bucket, n in sizes:
        parts = -(-n // BLOCK_ROWS)
        table.append((bucket, blocks, parts))
        blocks += parts
    placed = rows.join(F.broadcast(rows.sparkSession.createDataFrame(table, "bucket long, first int, parts int")), "bucket")
    return placed.withColumn("block", (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int")).drop("first", "parts"), blocks


_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def _meet(rows: DataFrame, blocks: int, anchors: DataFrame, same_label: bool, k: int, percent: tuple[int, int]) -> DataFrame:
    """The first ``k`` rows for each anchor (same label) or each of its positives
    (other labels), searched in every block."""
    lots = max(1, -(-anchors.count() // LOT_ANCHORS))
    every_lot = F.explode(F.sequence(F.lit(0), F.lit(lots - 1))).alias("lot")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))).alias("block")
    left = rows.select("block", every_lot, "id", "label", "vector")
    lot = F.pmod(F.xxhash64("id"), F.lit(lots)).cast("int").alias("lot")
    named = [F.col(name).alias(f"anchor_{name}") for name in ("id", "label", "vector")]
    right = anchors.select(every_block, lot, *named, "positives")
    schema = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "other_id", "score")])

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[np.ndarray] = []
        if rows.num_rows and anchors.num_rows:
            block = Block(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"]))
            keys, labels, positives_of = (anchors[c].to_pylist() for c in ("anchor_id", "anchor_label", "positives"))
            for key, label, vector, positives in zip(keys, labels, _matrix(anchors["anchor_vector"]), positives_of):
                if same_label:
                    allowed, bands = (block.labels == label) & (block.ids != key), [(-np.inf, np.inf)]
                    positives = [{"id": 0, "score": 0}]
                else:
                    # In whole numbers: low * positive <= 100 * score <= high * positive.
                    bands = [(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in positives]
                    allowed = block.labels != label
                for positive, (found, scores) in zip(positives, block.best(vector, allowed, bands, k)):
                    part = np.empty((len(found), 5), np.int64)
                    part[:, :3] = key, positive["id"], positive["score"]
                    part[:, 3], part[:, 4] = block.ids[found], scores
                    out.append(part)
        columns = np.concatenate(out).T.copy() if out else np.empty((5, 0), np.int64)
        return pa.Table.from_arrays([pa.array(c) for c in columns], schema=schema)

    found = left.groupBy("block", "lot").cogroup(right.groupBy("block", "lot")).applyInArrow(search, _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: tuple[int, int] = PERCENT,
) -> DataFrame:
    """For each row that fulfils ``anchors`` and each of its positives, the first
    ``negatives`` rows of other labels whose score lies between the two percentages
    of the positive's.

    A score is the inner product of the whole-numbered vectors.  Higher scores come
    first, equal ones by smaller key.  An anchor's positives are its first
    ``positives`` other rows of its label.  Columns: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.

    Rows without a key, label or vector, or with a null, NaN or infinite component,
    take no part.  Rows that share a key count once, as the one with the smallest
    label and vector.  Shorter vectors are filled up with zeros.  An anchor without
    positives, or a positive without such negatives, has no row.  Scores are exact
    below 2^53.
    """
    placed, blocks = _numbered_blocks(prepared(rows, key, vector, label, anchors))
    placed = materialized(placed)
    chosen = placed.where("anchor")
    none = F.array().cast("array<struct<id: bigint, score: bigint>>")
    near = _meet(placed, blocks, chosen.withColumn("positives", none), True, positives, percent)
    listed = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives"))
    ready = materialized(chosen.join(listed, chosen["id"] == listed["anchor_id"]).drop("anchor_id"))
    found = _meet(placed, blocks, ready, False, negatives, percent)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
