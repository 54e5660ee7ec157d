"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot.sources.tables import table_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


# Texts handed to a Python worker at once, in bytes: rows differ in length by a
# factor of a thousand, so a number of rows bounds no memory.
BATCH_BYTES = 8 * 1024 * 1024


def limit_batches(spark: SparkSession) -> None:
    """Limit the bytes in a batch of rows for Python workers, unless the session
    already has a smaller limit."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(name, str(min(int(spark.conf.get(name, None) or BATCH_BYTES), BATCH_BYTES)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Binding it to a lambda variable keeps Spark from repeating an expensive
    expression at each place that uses it, without adding a column whose name
    could clash with one of the caller's.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")
