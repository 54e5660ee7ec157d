"""The regular full run: four curated tables, published as one set.

Each run writes its tables into a folder of its own.  Readers follow one small
file that names the current folder, and the last step of a run replaces that file
in a single rename.  So a run that fails at any point leaves the last set as it
was, and no reader sees tables of different runs.  Folders of earlier sets stay,
as jobs may still read them; remove them when none does.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot.operators.enrich import build_pitch_grain
from armslot.operators.quality import data_quality_report, quarantine_reasons
from armslot.operators.rollup import session_rollup
from armslot.plans.build import curated_path, write_table
from armslot.presets import SESSION_KEYS
from armslot.sources.tables import read_inputs

PITCHES, SESSIONS, QUARANTINE, REPORT = PUBLISHED = ("pitch_grain", "session_means", "quarantine", "quality_report")
_POINTER = "current"


def _replace_pointer(spark: SparkSession, root: str, name: str) -> None:
    """Let the pointer file name another set, by a rename that replaces it whole."""
    fs = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    written, pointer = fs.Path(root, f"{_POINTER}-{name}"), fs.Path(root, _POINTER)
    out = written.getFileSystem(conf).create(written)
    out.write(name.encode())
    out.close()
    kind = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    fs.FileContext.getFileContext(written.toUri(), conf).rename(written, pointer, options)


def write_set(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the four tables below ``folder``, all from one listing of the raw files.

    The session grain and the quarantine start from the written pitch grain, so
    the raw tables are joined once."""
    raw = read_inputs(spark, data_dir)
    path = {name: posixpath.join(folder, name) for name in PUBLISHED}
    write_table(build_pitch_grain(*raw.values()), path[PITCHES])
    pitches = spark.read.parquet(path[PITCHES])
    write_table(session_rollup(pitches), path[SESSIONS])
    known = raw["sessions"].select("session_id", F.lit(True).alias("known")).distinct()
    found = F.coalesce("known", F.lit(False)).alias("_session_found")
    write_table(quarantine_reasons(pitches.join(known, "session_id", "left").select(*pitches.columns, found)), path[QUARANTINE])
    write_table(data_quality_report(*raw.values()), path[REPORT])


def publish(spark: SparkSession, data_dir: str, root: str | None = None) -> None:
    """Build a new set and make it the current one."""
    root = root or curated_path(spark, data_dir, "published")
    name = uuid.uuid4().hex
    write_set(spark, data_dir, posixpath.join(root, name))
    _replace_pointer(spark, root, name)


def published_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> dict[str, DataFrame] | None:
    """The four tables of the current set by name; None if none was published."""
    root = root or curated_path(spark, data_dir, "published")
    pointer = spark._jvm.org.apache.hadoop.fs.Path(root, _POINTER)
    if not pointer.getFileSystem(spark._jsc.hadoopConfiguration()).exists(pointer):
        return None
    name = spark.read.text(posixpath.join(root, _POINTER)).first()["value"]
    return {table: spark.read.parquet(posixpath.join(root, name, table)) for table in PUBLISHED}


def publish_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new set and report, per table, its rows and the distinct pitches
    behind them (null for the quality report)."""
    publish(spark, data_dir)
    tables = published_tables(spark, data_dir)
    pitches = tables[PITCHES]
    behind = {
        PITCHES: pitches.agg(F.count_distinct("pitch_id")),
        SESSIONS: pitches.dropna(subset=list(SESSION_KEYS)).agg(F.count_distinct("pitch_id")),
        QUARANTINE: tables[QUARANTINE].agg(F.count_distinct("pitch_id")),
    }
    rows = [(name, tables[name].count(), behind[name].first()[0] if name in behind else None) for name in PUBLISHED]
    return spark.createDataFrame(rows, "table_name string, n_rows long, n_pitches long")


def stored_session_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published session grain; publishes a first set where there is none."""
    if published_tables(spark, data_dir) is None:
        publish(spark, data_dir)
    return published_tables(spark, data_dir)[SESSIONS]
