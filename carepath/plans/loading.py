"""Loading the warehouse tables: patients (upsert), stays, diagnoses.

Validation produces a reasons array per row; rejected rows go to a
quarantine table with their reasons before anything is written, and the
accepted rows are merged or appended as a new snapshot.  Patient batches are
all-or-nothing: one bad row rejects its whole batch_id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators.history import stay_history
from carepath.operators.upsert import last_per_key, merge_upsert
from carepath.plans.integrity import LENGTH_LIMITS
from carepath.sources import snapshots
from carepath.sources.tables import Feeds, distinct_stays, run_dir, written

PATIENT_COLUMNS = [
    "patient_name", "age", "gender", "blood_type", "race", "marital_status", "language",
    "socioeconomic_status", "insurance_type", "zip_code",
]
# Change-feed names of patient columns.
FEED_NAMES = {"insurance": "insurance_type", "zipcode": "zip_code"}
PATIENT_REQUIRED = ["patient_id", "age", "gender"]

STAY_COLUMNS = [
    "stay_id", "patient_id", "admission_date", "discharge_date", "length_of_stay",
    "n_outpatient", "n_inpatient", "n_emergency", "admission_type", "discharge_disposition",
    "admission_source", "room_number", "billing_amount",
]
LOADED_STAY_COLUMNS = STAY_COLUMNS + [
    "is_readmission", "previous_stay_id", "days_since_last_discharge", "created_at", "updated_at",
]
DIAGNOSIS_COLUMNS = [
    "diagnosis_id", "stay_id", "icd_code", "icd_version", "description", "diagnosis_type",
    "is_primary", "created_at", "updated_at",
]


def _reasons(required, limits: dict, columns) -> F.Column:
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in required]
    checks += [F.when(F.length(F.col(c)) > n, F.lit(f"too_long:{c}")) for c, n in limits.items()
               if c in columns]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def conform_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id, feed names mapped to register names."""
    renamed = updates.withColumnsRenamed({k: v for k, v in FEED_NAMES.items() if k in updates.columns})
    return renamed.dropDuplicates(["update_id"])


def validate_patient_batches(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with reasons); a bad row rejects its batch."""
    checked = updates.withColumn(
        "reasons", _reasons(PATIENT_REQUIRED, LENGTH_LIMITS["patients"], updates.columns)
    )
    bad_batches = checked.where(F.size("reasons") > 0).select("batch_id").distinct()
    accepted = checked.join(bad_batches, "batch_id", "left_anti").drop("reasons")
    rejected = checked.join(bad_batches, "batch_id", "left_semi").withColumn(
        "reasons",
        F.when(F.size("reasons") > 0, F.col("reasons")).otherwise(F.array(F.lit("batch_rejected"))),
    )
    return accepted, rejected


@dataclass
class LoadResult:
    table: DataFrame
    quarantine: DataFrame
    processed: int
    inserted: int
    rejected: int


def upsert_patients(patients: DataFrame, updates: DataFrame, at: dt.datetime) -> LoadResult:
    """Validate the change feed and merge accepted updates into the register."""
    conformed = written(conform_updates(updates), "patient-updates")
    accepted, rejected = validate_patient_batches(conformed)
    latest = last_per_key(accepted, "patient_id", ["received_at", "update_id"], PATIENT_COLUMNS)
    merged = written(merge_upsert(patients, latest, "patient_id", PATIENT_COLUMNS, at), "merged-patients")
    stats = merged.agg(F.count_if("_inserted").alias("ins")).first()
    table = merged.select("patient_id", *PATIENT_COLUMNS, "created_at", "updated_at")
    return LoadResult(table, rejected, conformed.count(), int(stats["ins"]), rejected.count())


def validate_stays(stays: DataFrame, patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) distinct stays: admission date, registered patient, lengths."""
    distinct = distinct_stays(stays)
    known = written(patients.select(F.col("patient_id").alias("_pid"), F.lit(True).alias("_known")).distinct(), "patient-keys")
    checked = (
        distinct.join(known, distinct["patient_id"] == known["_pid"], "left")
        .withColumn(
            "reasons",
            F.concat(
                _reasons(["admission_date"], LENGTH_LIMITS["hospital_stays"], distinct.columns),
                F.when(F.col("_known").isNull(), F.array(F.lit("unknown_patient")))
                .otherwise(F.array().cast("array<string>")),
            ),
        )
        .drop("_pid", "_known")
    )
    checked = written(checked, "checked-stays")
    return checked.where(F.size("reasons") == 0).drop("reasons"), checked.where(F.size("reasons") > 0)


def load_stays(stays: DataFrame, patients: DataFrame, at: dt.datetime) -> LoadResult:
    """Accepted distinct stays with history over accepted stays and audit times."""
    accepted, rejected = validate_stays(stays, patients)
    now = F.lit(at).cast("timestamp")
    table = stay_history(accepted.select(*STAY_COLUMNS)).withColumns(
        {"created_at": now, "updated_at": now}
    ).select(*LOADED_STAY_COLUMNS)
    n_ok = accepted.count()
    n_bad = rejected.count()
    return LoadResult(table, rejected, n_ok + n_bad, n_ok, n_bad)


def load_diagnoses(diagnoses: DataFrame, loaded_stays: DataFrame, at: dt.datetime) -> LoadResult:
    """Accepted diagnoses of loaded stays; a NULL primary flag becomes false."""
    keys = written(loaded_stays.select(F.col("stay_id").alias("_sid"), F.lit(True).alias("_known")).distinct(), "stay-keys")
    checked = (
        diagnoses.join(keys, diagnoses["stay_id"] == keys["_sid"], "left")
        .withColumn(
            "reasons",
            F.concat(
                _reasons(["icd_code"], LENGTH_LIMITS["diagnoses"], diagnoses.columns),
                F.when(F.col("_known").isNull(), F.array(F.lit("unknown_stay")))
                .otherwise(F.array().cast("array<string>")),
            ),
        )
        .drop("_sid", "_known")
    )
    checked = written(checked, "checked-diagnoses")
    now = F.lit(at).cast("timestamp")
    table = (
        checked.where(F.size("reasons") == 0)
        .withColumns({"is_primary": F.coalesce("is_primary", F.lit(False)),
                      "created_at": now, "updated_at": now})
        .select(*DIAGNOSIS_COLUMNS)
    )
    rejected = checked.where(F.size("reasons") > 0)
    counts = checked.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.size("reasons") > 0).alias("bad")).first()
    return LoadResult(table, rejected, counts["n"], counts["n"] - counts["bad"], counts["bad"])


def _persist_result(spark: SparkSession, res: LoadResult, root: str, name: str, at: dt.datetime) -> DataFrame:
    """Quarantine first, then the table as a new snapshot; returns the table read back."""
    snapshots.write_snapshot(res.quarantine, f"{root}/quarantine", name, at)
    path = snapshots.write_snapshot(res.table, root, name, at)
    return spark.read.parquet(path)


def _defaults(spark, out_root, at):
    return (out_root or run_dir(spark, "warehouse"),
            at or dt.datetime.now().replace(microsecond=0))


def upsert_patients_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                        at: dt.datetime | None = None) -> DataFrame:
    out_root, at = _defaults(spark, out_root, at)
    f = Feeds(spark, data_dir)
    res = upsert_patients(f.patients, f.patient_updates, at)
    table = _persist_result(spark, res, out_root, "patients", at)
    snapshots.write_records(spark, [{"table": "patients", "rows_processed": res.processed,
                                     "rows_inserted": res.inserted}],
                            f"{out_root}/reports/{snapshots.snapshot_name('patients_load', at)}")
    return table


def load_stays_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                   at: dt.datetime | None = None) -> DataFrame:
    out_root, at = _defaults(spark, out_root, at)
    f = Feeds(spark, data_dir)
    res = load_stays(f.hospital_stays, f.patients, at)
    table = _persist_result(spark, res, out_root, "hospital_stays", at)
    snapshots.write_records(spark, [{"table": "hospital_stays", "rows_processed": res.processed,
                                     "rows_inserted": res.inserted}],
                            f"{out_root}/reports/{snapshots.snapshot_name('stays_load', at)}")
    return table


def load_diagnoses_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                       at: dt.datetime | None = None) -> DataFrame:
    out_root, at = _defaults(spark, out_root, at)
    f = Feeds(spark, data_dir)
    stays = load_stays(f.hospital_stays, f.patients, at).table
    res = load_diagnoses(f.diagnoses, stays, at)
    table = _persist_result(spark, res, out_root, "diagnoses", at)
    snapshots.write_records(spark, [{"table": "diagnoses", "rows_processed": res.processed,
                                     "rows_inserted": res.inserted}],
                            f"{out_root}/reports/{snapshots.snapshot_name('diagnoses_load', at)}")
    return table


def load_warehouse(spark: SparkSession, data_dir: str, out_root: str | None = None,
                   at: dt.datetime | None = None) -> DataFrame:
    """Upsert patients, then load stays against the new register, then diagnoses.

    Each table is written (quarantine first) before the next starts, and the
    next one reads the written snapshot, so a failure stops the later tables.
    Returns per-table counts plus a total row; the same report is saved as JSON.
    """
    out_root, at = _defaults(spark, out_root, at)
    f = Feeds(spark, data_dir)
    results = []
    pres = upsert_patients(f.patients, f.patient_updates, at)
    patients = _persist_result(spark, pres, out_root, "patients", at)
    results.append(("patients", pres))
    sres = load_stays(f.hospital_stays, patients, at)
    stays = _persist_result(spark, sres, out_root, "hospital_stays", at)
    results.append(("hospital_stays", sres))
    dres = load_diagnoses(f.diagnoses, stays, at)
    _persist_result(spark, dres, out_root, "diagnoses", at)
    results.append(("diagnoses", dres))
    rows = [(name, r.processed, r.inserted, r.rejected) for name, r in results]
    rows.append(("total", *[sum(r[i] for r in rows) for i in (1, 2, 3)]))
    report = spark.createDataFrame(
        rows, "table_name string, rows_processed bigint, rows_inserted bigint, rows_rejected bigint"
    )
    snapshots.write_report(report, f"{out_root}/reports/{snapshots.snapshot_name('load_report', at)}")
    return report


# Reference SQL (DuckDB dialect); the run time is the parameter $at.
def _len_checks(table: str) -> str:
    return " OR ".join(f"length({c}) > {n}" for c, n in LENGTH_LIMITS[table].items())


_PATIENT_VALUES = ", ".join(PATIENT_COLUMNS)

UPSERT_PATIENTS_SQL = f"""
WITH u AS (SELECT DISTINCT ON (update_id) update_id, batch_id, received_at, patient_id, patient_name, age,
                  gender, blood_type, race, marital_status, language, socioeconomic_status,
                  insurance AS insurance_type, zipcode AS zip_code
           FROM patient_updates),
bad AS (SELECT DISTINCT batch_id FROM u
        WHERE patient_id IS NULL OR age IS NULL OR gender IS NULL OR {_len_checks('patients')}),
ok AS (SELECT * FROM u WHERE batch_id NOT IN (SELECT batch_id FROM bad)),
last AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id
                                   ORDER BY received_at DESC, update_id DESC) AS k FROM ok) WHERE k = 1)
SELECT COALESCE(l.patient_id, p.patient_id) AS patient_id,
       {", ".join(f"CASE WHEN l.patient_id IS NOT NULL THEN l.{c} ELSE p.{c} END AS {c}" for c in PATIENT_COLUMNS)},
       CASE WHEN p.patient_id IS NULL THEN CAST($at AS TIMESTAMP) ELSE p.created_at END AS created_at,
       CASE WHEN p.patient_id IS NULL THEN CAST($at AS TIMESTAMP)
            WHEN l.patient_id IS NOT NULL AND ({" OR ".join(f"l.{c} IS DISTINCT FROM p.{c}" for c in PATIENT_COLUMNS)})
            THEN CAST($at AS TIMESTAMP) ELSE p.updated_at END AS updated_at
FROM patients p FULL OUTER JOIN last l ON l.patient_id = p.patient_id"""

_ACCEPTED_STAYS_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM hospital_stays) s
WHERE admission_date IS NOT NULL AND patient_id IN (SELECT patient_id FROM patients)
  AND NOT COALESCE({_len_checks('hospital_stays')}, false)"""

LOAD_STAYS_SQL = f"""
WITH a AS ({_ACCEPTED_STAYS_SQL}),
h AS (SELECT a.*, LAG(stay_id) OVER w AS previous_stay_id, LAG(discharge_date) OVER w AS prev_dis,
             ROW_NUMBER() OVER w AS rn
      FROM a WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, stay_id))
SELECT {", ".join(STAY_COLUMNS)}, rn > 1 AS is_readmission, previous_stay_id,
       CAST(date_diff('day', prev_dis, admission_date) AS INTEGER) AS days_since_last_discharge,
       CAST($at AS TIMESTAMP) AS created_at, CAST($at AS TIMESTAMP) AS updated_at
FROM h"""

LOAD_DIAGNOSES_SQL = f"""
SELECT diagnosis_id, stay_id, icd_code, icd_version, description, diagnosis_type,
       COALESCE(is_primary, false) AS is_primary,
       CAST($at AS TIMESTAMP) AS created_at, CAST($at AS TIMESTAMP) AS updated_at
FROM diagnoses
WHERE icd_code IS NOT NULL AND stay_id IN (SELECT stay_id FROM ({_ACCEPTED_STAYS_SQL}))
  AND NOT COALESCE({_len_checks('diagnoses')}, false)"""
