"""The metric dictionary: raw column name to the label shown to users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot import schemas
from armslot.sources.tables import read_table

# Surrounding white space trimmed from dictionary fields: spaces and tabs.
_TRIM_CHARS = " \t"


def trim_blank(c) -> Column:
    """Leading and trailing spaces and tabs removed."""
    return F.trim(c if isinstance(c, Column) else F.col(c), F.lit(_TRIM_CHARS))


def clean_dictionary(df: DataFrame) -> DataFrame:
    """Both fields with leading and trailing spaces and tabs removed; inner
    white space, case and Unicode kept; nulls stay null; repeats kept."""
    return df.select(
        trim_blank(F.col("start_colnames")).alias("start_colnames"),
        trim_blank(F.col("clean_colnames")).alias("clean_colnames"),
    )


def dictionary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary table of a data folder, trimmed."""
    return clean_dictionary(read_table(spark, data_dir, "metric_dictionary"))


def dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """A hand-maintained dictionary CSV (header ``start_colnames,
    clean_colnames``), trimmed the same way."""
    raw = spark.read.schema(schemas.METRIC_DICTIONARY).option("header", "true").csv(path)
    return clean_dictionary(raw)
