"""Timestamp-named snapshots: ``<name>_YYYYMMDD_HHMMSS`` folders under a zone root.

A writer never replaces an existing snapshot; a reader takes the snapshot
whose name sorts last among those that finished writing (``_SUCCESS``
marker).  Listing goes through the Hadoop file system of the session, so the
same code works on local disks, HDFS or object stores.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession


def snapshot_name(name: str, at: dt.datetime) -> str:
    return f"{name}_{at:%Y%m%d_%H%M%S}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    fs, p, _ = _fs(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def list_snapshots(spark: SparkSession, root: str, name: str) -> list[str]:
    """Completed snapshot names of ``name`` under ``root``, sorted."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    pattern = re.compile(rf"^{re.escape(name)}_\d{{8}}_\d{{6}}$")
    out = []
    for st in fs.listStatus(p):
        n = st.getPath().getName()
        if st.isDirectory() and pattern.match(n):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(n)
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str, name: str) -> str | None:
    names = list_snapshots(spark, root, name)
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current snapshot of ``name`` (the one whose name sorts last), or None."""
    path = latest_snapshot(spark, root, name)
    return spark.read.parquet(path) if path else None


def write_snapshot(df: DataFrame, root: str, name: str, at: dt.datetime) -> str:
    """Write ``df`` as a new snapshot; fails rather than replace an existing one."""
    path = f"{root.rstrip('/')}/{snapshot_name(name, at)}"
    df.write.mode("errorifexists").parquet(path)
    return path


def snapshot_rows(spark: SparkSession, path: str) -> int:
    """Row count of a written snapshot (served from Parquet footers)."""
    return spark.read.parquet(path).count()


def write_report(df: DataFrame, path: str) -> str:
    """Save a small result table as JSON lines (one file)."""
    df.coalesce(1).write.mode("errorifexists").json(path)
    return path


def write_records(spark: SparkSession, records: list[dict], path: str) -> str:
    """Save a handful of report records (counts, parameters) as JSON."""
    import json

    lines = spark.createDataFrame([(json.dumps(r, default=str),) for r in records], "value string")
    lines.coalesce(1).write.mode("errorifexists").text(path)
    return path


def stage_raw_feeds(
    spark: SparkSession,
    data_dir: str,
    raw_root: str | None = None,
    at: dt.datetime | None = None,
    feeds=("hospital_stays", "readmission_records", "drug_ratings"),
) -> DataFrame:
    """Copy feeds unchanged into a raw zone as ``<feed>_YYYYMMDD_HHMMSS`` snapshots.

    Returns (feed, snapshot, rows).  A later run time adds snapshots and never
    touches older ones.
    """
    from carepath.sources.tables import read_table, run_dir

    raw_root = raw_root or run_dir(spark, "raw")
    at = at or dt.datetime.now().replace(microsecond=0)
    out = []
    for feed in feeds:
        path = write_snapshot(read_table(spark, data_dir, feed), raw_root, feed, at)
        out.append((feed, snapshot_name(feed, at), snapshot_rows(spark, path)))
    return spark.createDataFrame(out, "feed string, snapshot string, rows bigint")
