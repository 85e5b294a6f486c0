"""Reading the raw feeds and shared helpers for output locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

FEEDS = (
    "patients",
    "patient_updates",
    "hospital_stays",
    "diagnoses",
    "procedures",
    "medications",
    "medication_drugs",
    "lab_results",
    "comorbidities",
    "drug_ratings",
    "readmission_records",
    "facility_feed",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one feed stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


class Feeds:
    """Lazy access to the feeds of one data folder: ``Feeds(spark, d).hospital_stays``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def distinct_stays(stays: DataFrame, *columns: str) -> DataFrame:
    """One row per stay_id, with stay_id and ``columns`` (default: every column).

    Rows sharing a stay_id are identical re-sent copies, so removing duplicate
    rows is exact, whichever columns are asked for; the others are then neither
    read nor shuffled.  A plain ``distinct`` is a hash aggregate with map-side
    removal of copies (``dropDuplicates`` on the key would need a sort-based
    aggregate to carry the other columns).
    """
    return (stays.select("stay_id", *columns) if columns else stays).distinct()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that need scratch output or lineage cuts write below it, never to a
    machine-local folder.  Without that setting a local session uses its SQL
    warehouse folder; on a cluster, where that may be one machine's, this is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = spark.conf.get("spark.sql.warehouse.dir") + "/_carepath"
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/carepath/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder (reliable checkpoint).

    Used before iterative work (k-means restarts, grid search) so that a lost
    executor recomputes from the checkpoint, not from the raw scan.
    """
    spark = spark or df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str, reader: SparkSession | None = None) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, by session ``reader`` if given.

    Written before a join, a side brings no partitioning of its own, so both
    sides are exchanged there and adaptive execution can split a hot key.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)
