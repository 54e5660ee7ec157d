"""Table-viewer operators: projection, column filters, search, sort and pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, StringType

from armslot.presets import TABLE_FIXED_COLUMNS


def table_projection(df: DataFrame, extra: Sequence[str] = (), fixed: Sequence[str] = TABLE_FIXED_COLUMNS) -> DataFrame:
    """Name, date and pitch type, then the chosen columns in the order given
    (a column is shown once)."""
    cols = list(dict.fromkeys([*fixed, *extra]))
    return df.select(*cols)


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first of identically named columns."""
    names = df.columns
    tmp = [f"_c{i}" for i in range(len(names))]
    renamed = df.toDF(*tmp)
    seen: dict[str, str] = {}
    for t, n in zip(tmp, names):
        seen.setdefault(n, t)
    return renamed.select(*[F.col(t).alias(n) for n, t in seen.items()])


def column_filters(df: DataFrame, spec: Mapping[str, object]) -> DataFrame:
    """AND of per-column filters; a null fails its condition.

    ``spec`` maps a column to ``("range", lo, hi)`` (inclusive, numbers or
    dates), ``("in", values)`` (exact set) or ``("contains", text)`` (substring,
    ignoring case).
    """
    cond: Column | None = None
    for name, rule in spec.items():
        kind = rule[0]
        c = F.col(name)
        if kind == "range":
            lo, hi = rule[1], rule[2]
            if isinstance(df.schema[name].dataType, DateType):
                part = c.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
            else:
                part = c.between(F.lit(lo), F.lit(hi))
        elif kind == "in":
            part = c.isin(list(rule[1]))
        elif kind == "contains":
            part = F.lower(c.cast("string")).contains(F.lit(str(rule[1]).lower()))
        else:
            raise ValueError(f"unknown filter kind {kind!r} for column {name!r}")
        part = F.coalesce(part, F.lit(False))
        cond = part if cond is None else cond & part
    return df if cond is None else df.where(cond)


def search_text(df: DataFrame, name: str) -> Column:
    """Text form of a shown column for searching: dates as YYYY-MM-DD, numbers
    in shortest round-trip decimal (whole doubles end in .0)."""
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dt, (DoubleType, FloatType)):
        return c.cast("string")
    if isinstance(dt, StringType):
        return c
    return c.cast("string")


def global_search(df: DataFrame, text: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows where every space-separated term of ``text`` occurs, ignoring case,
    in the text form of at least one shown column; nulls never match."""
    columns = list(columns or df.columns)
    terms = [t.lower() for t in text.split(" ") if t]
    if not terms:
        return df
    lowered = {c: F.lower(search_text(df, c)) for c in columns}
    cond = None
    for t in terms:
        any_col = None
        for c in columns:
            hit = F.coalesce(lowered[c].contains(F.lit(t)), F.lit(False))
            any_col = hit if any_col is None else any_col | hit
        cond = any_col if cond is None else cond & any_col
    return df.where(cond)


def table_sort(df: DataFrame, order: Sequence[tuple[str, bool]], key: Sequence[str]) -> DataFrame:
    """Sort on the shown columns, nulls last in either direction, speed buckets
    in bin order, then on ``key`` so the order is total.

    ``order`` holds ``(column, ascending)`` pairs.
    """
    return df.orderBy(*sort_columns(order, key))


def sort_columns(order: Sequence[tuple[str, bool]], key: Sequence[str]) -> list[Column]:
    """Sort expressions for :func:`table_sort` and :func:`table_page`."""
    from armslot.functions.scalar import bucket_order

    cols = []
    for name, ascending in order:
        c = bucket_order(name) if name == "velo_bucket" else F.col(name)
        cols.append(c.asc_nulls_last() if ascending else c.desc_nulls_last())
    cols += [F.col(k).asc_nulls_last() for k in key if k not in {n for n, _ in order}]
    return cols


def table_page(df: DataFrame, order: Sequence[Column], page: int = 1, size: int = 25) -> DataFrame:
    """Rows of one page of the sorted table with their 1-based ``position``.

    The sort is a distributed top-k (each partition keeps its best
    ``page * size`` rows); numbering then runs over at most that many rows.
    The order must be total (end with a unique key) for pages to be stable.
    """
    top = df.orderBy(*order).limit(page * size)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.where(F.col("position") > (page - 1) * size)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)``: rows per stored value of each column, the
    null value included, in one aggregation."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
