"""Small general-purpose DataFrame operators used by the feed jobs.

Column choice by type or name, date parsing that is all-or-nothing per
column, date formatting, generated keys, top-group filters and previews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def select_columns(df: DataFrame, kinds: Sequence[str] = (), name_contains: Sequence[str] = ()) -> DataFrame:
    """Columns of the given kinds ('numeric', 'text', 'boolean', 'date') or whose
    name contains one of the fragments (case-insensitive)."""
    def kind(t: str) -> str:
        if t in NUMERIC_TYPES or t.startswith("decimal"):
            return "numeric"
        if t == "string":
            return "text"
        if t == "boolean":
            return "boolean"
        if t in ("date", "timestamp", "timestamp_ntz"):
            return "date"
        return t

    frags = [f.lower() for f in name_contains]
    keep = [c for c, t in df.dtypes
            if kind(t) in kinds or any(f in c.lower() for f in frags)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def parse_dates(df: DataFrame, cols: Sequence[str] | None = None, fmt: str | None = None) -> DataFrame:
    """Parse text columns as dates (default: names containing 'date').

    A column is converted only if every non-NULL value parses; one bad value
    leaves the whole column as it was.  One aggregation decides all columns.
    """
    cols = [c for c in (cols if cols is not None else [c for c in df.columns if "date" in c.lower()])
            if dict(df.dtypes)[c] == "string"]
    if not cols:
        return df

    def parsed(c: str) -> Column:
        return F.try_to_date(F.col(c), fmt) if fmt else F.try_to_date(F.col(c))

    row = df.agg(*[F.count_if(F.col(c).isNotNull() & parsed(c).isNull()).alias(f"b{i}")
                   for i, c in enumerate(cols)]).first()
    good = {c: parsed(c) for i, c in enumerate(cols) if row[f"b{i}"] == 0}
    return df.withColumns(good) if good else df


def format_date(c: str | Column) -> Column:
    """Dates and timestamps (or date text) as 'YYYY-MM-DD' text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(F.to_date(col), "yyyy-MM-dd")


def generated_key(*natural: str, length: int = 20) -> Column:
    """A repeatable id of ``length`` characters from the natural key columns
    (SHA-256 of their values), for rows that arrive without one."""
    return F.substring(F.sha2(F.concat_ws("\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in natural]), 256), 1, length)


def fill_keys_and_defaults(df: DataFrame, key: str, natural: Sequence[str],
                           defaults: dict | None = None) -> DataFrame:
    """Adds ``key`` from the natural key when the column is absent, and fills
    defaults such as ``is_primary = false``."""
    out = df if key in df.columns else df.withColumn(key, generated_key(*natural))
    for c, v in (defaults or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v))) if c in out.columns else out.withColumn(c, F.lit(v))
    return out


def keep_top_groups(df: DataFrame, col: str, n: int = 10) -> DataFrame:
    """Rows whose ``col`` value is among the ``n`` most frequent (ties by value)."""
    top = (df.where(F.col(col).isNotNull()).groupBy(col).count()
           .orderBy(F.desc("count"), F.asc(col)).limit(n).select(col))
    return df.join(F.broadcast(top), col, "left_semi")


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)
