"""CSV export: a folder of headered part files, read back with the same rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Writer and reader options shared by both directions: one header row, NA for
# missing values, RFC 4180 quoting (a quote inside a field is doubled), dates as
# YYYY-MM-DD.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    # Names keep their outer spaces.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV part files into ``folder``, replacing a previous run.

    Each task writes its own part file; nothing is collapsed to one file, so
    the export scales with the cluster.  Text holding commas, quotes or line
    breaks is quoted; doubles are written in round-trip form.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_csv(spark_or_df, folder: str, schema) -> DataFrame:
    """Read an exported folder back with its schema (quoted line breaks
    allowed)."""
    spark = spark_or_df if hasattr(spark_or_df, "read") else spark_or_df.sparkSession
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(folder)


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and return the folder read back."""
    write_csv(df, folder)
    return read_csv(df.sparkSession, folder, df.schema)
