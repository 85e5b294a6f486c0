"""The transform job: raw snapshots -> cleaned feeds -> merged table -> features.

``merge_datasets`` is a many-to-many full outer join on patient_id.  It is
written as a left outer join (stays with their records, or alone) plus the
records without any stay, because Spark's adaptive skew handling can split a
hot key on the preserved side of an outer join but not inside a full join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators.history import thirty_day_labels
from carepath.plans import cleaning
from carepath.sources import snapshots
from carepath.sources.tables import Feeds, distinct_stays, run_dir

# Text columns with more distinct values than this are one-hot encoded.
ONE_HOT_ABOVE = 10
KEY_COLUMNS = {"stay_id", "patient_id", "previous_stay_id", "record_id"}


def merge_datasets(stays: DataFrame, records: DataFrame, suffix: str = "_readmission") -> DataFrame:
    """Full outer join of stays and readmission records on exact patient_id."""
    clash = [c for c in records.columns if c in stays.columns and c != "patient_id"]
    right = records.withColumnsRenamed({c: f"{c}{suffix}" for c in clash})
    right_cols = [c for c in right.columns if c != "patient_id"]
    r = right.withColumnRenamed("patient_id", "_rpid")
    matched = stays.join(r, stays["patient_id"] == r["_rpid"], "left").drop("_rpid")
    # Most records name no patient: they match no stay and skip the join.
    named = right.where(F.col("patient_id").isNotNull())
    unmatched = named.join(stays.select("patient_id"), "patient_id", "left_anti").unionByName(right.where(F.col("patient_id").isNull()))
    out_cols = ["patient_id"] + [c for c in stays.columns if c != "patient_id"] + right_cols
    return matched.select(*out_cols).unionByName(unmatched, allowMissingColumns=True).select(*out_cols)


def merge_stays_with_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    stays = distinct_stays(f.hospital_stays).drop("received_at")
    return merge_datasets(stays, f.readmission_records)


def smallest_values(df: DataFrame, cols: list[str], above: int) -> dict[str, str]:
    """The smallest value of each text column with more than ``above`` distinct values.

    Each task reduces its rows to distinct values first, so its memory follows the values, not the rows.
    """
    if not cols:
        return {}
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in cols])))
    found = values.where(F.col("value").isNotNull()).distinct().groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("smallest"))
    return {r["name"]: r["smallest"] for r in found.where(F.col("n") > above).collect()}


def one_hot_columns(df: DataFrame, above: int = ONE_HOT_ABOVE) -> DataFrame:
    """Add a map column ``one_hot`` with the non-zero indicators of each row.

    A text column with more than ``above`` distinct values has one indicator
    per value, named ``<column>_<value>``, but for its smallest value.  A map
    has room for any number of values and needs no list of them.  The columns
    themselves stay; key columns have no indicators.
    """
    text = [c for c, t in df.dtypes if t == "string" and c not in KEY_COLUMNS]
    smallest = smallest_values(df, text, above)
    entries = [
        F.when(F.col(c) != smallest[c], F.struct(F.concat(F.lit(f"{c}_"), F.col(c)).alias("key"), F.lit(1).alias("value")))
        for c in text if c in smallest
    ]
    empty = F.lit(None).cast("struct<key:string,value:int>")
    return df.withColumn("one_hot", F.map_from_entries(F.array_compact(F.array(empty, *entries))))


def build_features(clean_stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Model feature table: patient age, 30-day label, one-hot text, age x stay length."""
    base = thirty_day_labels(clean_stays).join(
        patients.select("patient_id", "age", "gender", "race", "insurance_type"), "patient_id", "left"
    )
    return one_hot_columns(base).withColumn(
        "age_los_interaction", F.col("age") * F.col("length_of_stay")
    )


def build_stay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    stays, _ = cleaning.clean_stays(f.hospital_stays)
    return build_features(stays, f.patients)


def run_transform(spark: SparkSession, data_dir: str, raw_root: str | None = None,
                  out_root: str | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Read the latest raw snapshots (staging the feeds first when no raw zone is
    given), clean the three feeds, merge stays with records, build features, and
    write the merged and feature snapshots, the cleaned and enriched drugs, and
    an audit.  Returns the audit as a table."""
    at = at or dt.datetime.now().replace(microsecond=0)
    if raw_root is None:
        raw_root = run_dir(spark, "raw")
        snapshots.stage_raw_feeds(spark, data_dir, raw_root, at)
    out_root = out_root or run_dir(spark, "processed")
    raw = {n: snapshots.read_latest(spark, raw_root, n)
           for n in ("hospital_stays", "readmission_records", "drug_ratings")}
    missing = [n for n, df in raw.items() if df is None]
    if missing:
        raise FileNotFoundError(f"no raw snapshot for {missing} under {raw_root}")
    stays, a1 = cleaning.clean_stays(raw["hospital_stays"])
    records, a2 = cleaning.clean_readmission_records(raw["readmission_records"])
    drugs, a3 = cleaning.clean_drug_ratings(raw["drug_ratings"])
    merged = merge_datasets(stays, records)
    features = build_features(stays, Feeds(spark, data_dir).patients)
    written = {
        "merged_data": snapshots.write_snapshot(merged, out_root, "merged_data", at),
        "ml_features": snapshots.write_snapshot(features, out_root, "ml_features", at),
        "drug_ratings_clean": snapshots.write_snapshot(drugs, out_root, "drug_ratings_clean", at),
        "drug_ratings_enriched": snapshots.write_snapshot(
            cleaning.enrich_drug_ratings(raw["drug_ratings"]), out_root, "drug_ratings_enriched", at),
    }
    audits = [a1, a2, a3]
    snapshots.write_records(spark, [r for a in audits for r in a.records()],
                            f"{out_root}/{snapshots.snapshot_name('transform_audit', at)}")
    rows = [(a.name, a.rows_before, a.rows_after, sum(a.filled.values()), "; ".join(a.steps))
            for a in audits]
    rows += [(name, None, snapshots.snapshot_rows(spark, p), None, f"wrote {p}") for name, p in written.items()]
    return spark.createDataFrame(
        rows, "dataset string, rows_before bigint, rows_after bigint, cells_filled bigint, detail string"
    )


MERGE_STAYS_WITH_READMISSIONS_SQL = """
WITH s AS (SELECT DISTINCT * EXCLUDE (received_at) FROM hospital_stays)
SELECT COALESCE(s.patient_id, r.patient_id) AS patient_id, s.stay_id, s.admission_date, s.discharge_date,
       s.length_of_stay, s.n_outpatient, s.n_inpatient, s.n_emergency, s.admission_type,
       s.discharge_disposition, s.admission_source, s.room_number, s.billing_amount, s.hospital,
       s.medical_condition, r.record_id, r.age, r.time_in_hospital, r.n_lab_procedures, r.n_procedures,
       r.n_medications, r.n_outpatient AS n_outpatient_readmission, r.n_inpatient AS n_inpatient_readmission,
       r.n_emergency AS n_emergency_readmission, r.medical_specialty, r.diag_1, r.diag_2, r.diag_3,
       r.glucose_test, r.a1c_test, r.change, r.diabetes_med, r.readmitted
FROM s FULL OUTER JOIN readmission_records r ON r.patient_id = s.patient_id"""
