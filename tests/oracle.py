"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return round(f, digits - 1 - int(math.floor(math.log10(abs(f)))))
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, con, sql: str, digits: int = 6) -> None:
    """Same columns, same row count, and the same rows up to float tolerance.

    Rows are ordered by a coarse rounding, then compared value by value with a
    relative tolerance, so values on a rounding boundary still match.
    """
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))

    def prepared(rows):
        fine = [tuple(_norm(v, 15) for v in r) for r in rows]
        return sorted(fine, key=lambda r: _key(tuple(_norm(v, 4) if isinstance(v, float) else v for v in r)))

    for a, b in zip(prepared(got), prepared(expected)):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)
