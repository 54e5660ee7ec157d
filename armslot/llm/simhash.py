"""SimHash near-duplicates: texts whose fingerprints differ in a few bits.

Two fingerprints that differ in at most ``distance`` bits agree on all but that
many of any blocks the 64 bits are cut into.  With ``distance + 3`` blocks they
share three whole blocks, about half of the bits, so joining on every choice of
three blocks finds each close pair among few others, and the distance of the
pairs is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot.llm.columns import documents, limit_batches
from armslot.llm.components import connected_components
from armslot.plans.grains import materialized

SHINGLE = 3
DISTANCE = 3
BITS = 64
SHARED_BLOCKS = 3
HASHES_AT_ONCE = 1 << 18
COMPARED_AT_ONCE = 1 << 20


def _fingerprint(text: str | None, shingle: int) -> int:
    # bytes.split() without arguments cuts at ASCII white space, and
    # bytes.lower() changes A-Z alone.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """64-bit SimHash of a text's word shingles, repeats included, as a long.

    Letters A-Z are lower-cased.  A text of fewer words than a shingle is one
    shingle; a null text or one without words has fingerprint 0.
    """

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_fingerprint(x, shingle) for x in texts], dtype="int64")

    return fingerprints(text)


def _block_keys(value: Column, distance: int) -> Column:
    """The fingerprint's bits in every choice of three blocks, with the choice."""
    n_blocks = distance + SHARED_BLOCKS
    edges = [round(i * BITS / n_blocks) for i in range(n_blocks + 1)]
    masks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, SHARED_BLOCKS)):
        mask = sum(chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).alias("choice"), value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def _links_in_run(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same values as all close pairs of one block do.

    A breadth-first search compares each value with those not reached yet, and
    keeps one link for each value reached: memory stays linear in the run.
    """
    froms, tos = [], []
    rest = values
    while len(rest) > 1:
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            step = max(1, COMPARED_AT_ONCE // len(rest))
            part, frontier = frontier[:step], frontier[step:]
            close = np.bitwise_count(part[:, None] ^ rest[None, :]) <= distance
            reached = close.any(axis=0)
            froms.append(part[close[:, reached].argmax(axis=0)])
            tos.append(rest[reached])
            frontier, rest = np.concatenate([frontier, rest[reached]]), rest[~reached]
    none = np.empty(0, values.dtype)
    return np.concatenate([none, *froms]), np.concatenate([none, *tos])


def close_links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join exactly those that a
    chain of pairs within ``distance`` bits joins.

    ``fingerprints`` has one column ``fingerprint`` of distinct longs.  Blocks
    are sorted runs in a partition; a block never yields more links than it has
    values, however many close pairs it holds.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        last = None
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def links() -> pa.RecordBatch:
            a, b = (np.concatenate(x) for x in zip(*found))
            found.clear()
            return pa.RecordBatch.from_pydict({"a": a.view("<i8"), "b": b.view("<i8")})

        for batch in batches:
            if not batch.num_rows:
                continue
            choice, bits = batch["choice"].to_numpy(), batch["bits"].to_numpy()
            values = batch["fingerprint"].to_numpy().view("<u8")
            cuts = np.flatnonzero((choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])) + 1
            starts = [0, *cuts.tolist()]
            for start, stop in zip(starts, [*starts[1:], len(values)]):
                key = (choice[start], bits[start])
                if key != last:
                    if sum(map(len, kept)) > 1:
                        found.append(_links_in_run(np.concatenate(kept), distance))
                    kept, last = [], key
                kept.append(values[start:stop])
            if found:
                yield links()
        if sum(map(len, kept)) > 1:
            found.append(_links_in_run(np.concatenate(kept), distance))
            yield links()

    blocks = fingerprints.select(
        "fingerprint", F.explode(_block_keys(F.col("fingerprint"), distance)).alias("key")
    ).select("key.choice", "key.bits", "fingerprint")
    runs = blocks.repartition("choice", "bits").sortWithinPartitions("choice", "bits")
    return runs.mapInArrow(search, "a long, b long").distinct()


def _groups(marked: DataFrame, distance: int) -> DataFrame:
    """The group of each distinct fingerprint, named by one of its fingerprints.

    Copies are reduced to their distinct fingerprint before any comparison, so
    a group of a million copies costs as much as one document.
    """
    distinct = materialized(marked.select("fingerprint").distinct())
    roots = connected_components(close_links(distinct, distance))
    # A fingerprint without links is a group of its own.
    joined = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    return materialized(joined.select("fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest doc_id of the
    group, for each row of ``docs``.

    Rows with a null id belong to groups too but name one only if all its ids
    are null.
    """
    limit_batches(docs.sparkSession)
    marked = materialized(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    groups = _groups(marked, distance)
    # Smallest ids per fingerprint first, so that no group's rows meet in one task.
    least = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).join(groups, "fingerprint")
    named = least.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = materialized(groups.join(named, "root").select("fingerprint", "component_id"))
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns.

    The row with the smallest doc_id stays; null ids come last and equal ids are
    told apart by their text.
    """
    limit_batches(docs.sparkSession)
    text_key = F.xxhash64("text")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", text_key.alias("text_key"))
    marked = docs.select(place.alias("place"), fingerprint(F.col("text"), shingle).alias("fingerprint"))
    marked = materialized(marked)
    first = marked.groupBy("fingerprint").agg(F.min("place").alias("place"))
    chosen = first.join(_groups(marked, distance), "fingerprint").groupBy("root").agg(F.min("place").alias("place"))
    chosen = materialized(chosen.select(F.struct("place.doc_id", "place.text_key").alias("_chosen")))
    # Copies meet where the join brings rows of one place together: texts move once.
    own = F.struct("doc_id", text_key.alias("text_key")).cast(chosen.schema["_chosen"].dataType)
    placed = docs.withColumn("_place", own)
    stay = placed.join(chosen, F.col("_place") == F.col("_chosen"), "left_semi")
    return stay.dropDuplicates(["_place", "text"]).drop("_place")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = near_duplicate_groups(documents(spark, data_dir))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
