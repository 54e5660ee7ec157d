"""Relabelling columns through the metric dictionary.

The dictionary is schema-sized (one row per known column name), so the
column-to-label map is computed with a join on Spark and then collected:
it decides the output schema, which the Spark driver must know.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def label_map(spark: SparkSession, columns: Sequence[str], dictionary: DataFrame) -> DataFrame:
    """``(position, column_name, label)`` for each column, in order.

    ``dictionary`` must be trimmed (see ``sources.dictionary``).  A column's
    label is the label of the dictionary rows naming it exactly; rows with
    two different labels for one column fail the job; no row gives null.
    """
    cols = spark.createDataFrame([(i + 1, c) for i, c in enumerate(columns)], "position int, column_name string")
    d = dictionary.select(F.col("start_colnames").alias("column_name"), F.col("clean_colnames").alias("label"))
    joined = cols.join(d, "column_name", "left")
    g = joined.groupBy("position", "column_name").agg(
        F.count_distinct("label").alias("_labels"),
        F.min("label").alias("_label"),
    )
    conflict = F.raise_error(F.concat(F.lit("conflicting dictionary labels for column "), F.col("column_name")))
    label = F.when(F.col("_labels") > 1, conflict.cast("string")).otherwise(F.col("_label"))
    return g.select("position", "column_name", label.alias("label"))


def mapped_only(mapping: DataFrame) -> DataFrame:
    """The mapping rows of labelled columns."""
    return mapping.where(F.col("label").isNotNull())


def relabel(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``df`` with unlabelled columns dropped and the rest renamed to their
    labels, in the original order.  Two kept columns with one label in the
    same frame raise, since a table cannot hold two equal column names."""
    mapping = mapped_only(label_map(df.sparkSession, df.columns, dictionary)).orderBy("position").collect()
    labels = [r["label"] for r in mapping]
    dupes = sorted({x for x in labels if labels.count(x) > 1})
    if dupes:
        raise ValueError(f"columns share the labels {dupes} in one table")
    return df.select(*[F.col(r["column_name"]).alias(r["label"]) for r in mapping])
