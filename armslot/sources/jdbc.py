"""Loading the pitch, session and athlete join from an external SQL database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The three-table join pushed to the database: pitches with their session and
# athlete columns.  Left joins keep orphan pitches.
PITCH_JOIN_QUERY = """
SELECT p.*, s.user_id, s.session_date, s.playing_level, s.session_tag,
       s.session_throws, s.session_height_m, s.session_mass_kg,
       a.athlete_id, a.name
FROM pitch_metrics p
LEFT JOIN sessions s ON s.session_id = p.session_id
LEFT JOIN athletes a ON a.user_id = s.user_id
"""


def jdbc_source(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a table or query over JDBC.

    With a numeric ``partition_column`` and bounds, Spark opens
    ``num_partitions`` connections, each reading one stride of the column, so
    the load is parallel instead of one long cursor.  A string starting with
    SELECT is sent as a subquery.  Credentials go in ``properties``
    (``user``, ``password``, ``driver``), never in the code.
    """
    text = table_or_query.strip()
    dbtable = f"({text}) AS q" if text.lower().startswith("select") else text
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def load_pitch_join(
    spark: SparkSession,
    url: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """The pitch, session and athlete join, partitioned on the session id."""
    return jdbc_source(spark, url, PITCH_JOIN_QUERY, "session_id", lower_bound, upper_bound, num_partitions, properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite") -> None:
    """Write a DataFrame to a database table (each task opens its own
    connection and inserts in batches)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()

