"""Warehouse integrity checks: NOT NULL, primary keys, length limits, foreign keys.

Checks are set-based: a violation is a row of a result table, found by
filters, grouped key counts and anti joins, never by a per-row lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources.tables import Feeds

# Warehouse length limits in characters, per table and text column.
LENGTH_LIMITS = {
    "patients": {
        "patient_id": 20, "patient_name": 100, "gender": 10, "blood_type": 5, "race": 50,
        "marital_status": 20, "language": 20, "socioeconomic_status": 20,
        "insurance_type": 30, "zip_code": 10,
    },
    "hospital_stays": {
        "stay_id": 20, "patient_id": 20, "admission_type": 20, "room_number": 20,
        "discharge_disposition": 50, "admission_source": 50,
    },
    "diagnoses": {
        "diagnosis_id": 20, "stay_id": 20, "icd_code": 20, "diagnosis_type": 20,
        "description": 255,
    },
}

# Columns declared NOT NULL besides the key, per table.
NOT_NULL = {
    "patients": ["age", "gender"],
    "hospital_stays": ["patient_id", "admission_date"],
    "diagnoses": ["stay_id", "icd_code"],
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("hospital_stays", "patient_id", "patients", "patient_id"),
    ("lab_results", "patient_id", "patients", "patient_id"),
    ("comorbidities", "patient_id", "patients", "patient_id"),
    ("diagnoses", "stay_id", "hospital_stays", "stay_id"),
    ("procedures", "stay_id", "hospital_stays", "stay_id"),
    ("medications", "stay_id", "hospital_stays", "stay_id"),
    ("lab_results", "stay_id", "hospital_stays", "stay_id"),
    ("medication_drugs", "medication_id", "medications", "medication_id"),
    ("medication_drugs", "drug_id", "drug_ratings", "drug_id"),
]


def violation_reasons(df: DataFrame, table: str) -> list:
    """Row-level reason expressions (NULL when the rule holds)."""
    reasons = [
        F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(table, [])
    ]
    reasons += [
        F.when(F.length(F.col(c)) > limit, F.lit(f"too_long:{c}"))
        for c, limit in LENGTH_LIMITS.get(table, {}).items()
        if c in df.columns
    ]
    return reasons


def row_violations(df: DataFrame, table: str) -> DataFrame:
    """(row_id, reason) for NOT NULL and length violations of each row."""
    key = df.columns[0]
    return (
        df.select(F.col(key).cast("string").alias("row_id"),
                  F.explode(F.filter(F.array(*violation_reasons(df, table)), lambda x: x.isNotNull())).alias("reason"))
    )


def duplicate_keys(df: DataFrame) -> DataFrame:
    """(row_id, 'duplicate_key') for first-column values on more than one row."""
    key = df.columns[0]
    return (
        df.groupBy(F.col(key).cast("string").alias("row_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("row_id", F.lit("duplicate_key").alias("reason"))
    )


def table_constraint_violations(df: DataFrame, table: str) -> DataFrame:
    return (
        row_violations(df, table)
        .unionByName(duplicate_keys(df))
        .select(F.lit(table).alias("table_name"), "row_id", "reason")
        .distinct()
    )


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every NOT NULL, primary-key and length violation of patients, stays and diagnoses."""
    f = Feeds(spark, data_dir)
    out = None
    for table in ("patients", "hospital_stays", "diagnoses"):
        part = table_constraint_violations(getattr(f, table), table)
        out = part if out is None else out.unionByName(part)
    return out


def orphans(child: DataFrame, child_table: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent (exact match), via an anti join."""
    child_id = child.columns[0]
    keys = parent.select(F.col(pk).alias("_pk"))
    return (
        child.where(F.col(fk).isNotNull())
        .join(keys, F.col(fk) == F.col("_pk"), "left_anti")
        .select(
            F.lit(child_table).alias("child_table"),
            F.lit(fk).alias("fk_column"),
            F.col(child_id).cast("string").alias("child_id"),
            F.col(fk).cast("string").alias("missing_value"),
        )
    )


def find_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose foreign key has no parent, over every foreign key."""
    f = Feeds(spark, data_dir)
    out = None
    for child, fk, parent, pk in FOREIGN_KEYS:
        part = orphans(getattr(f, child), child, fk, getattr(f, parent), pk)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def _limits_sql(table: str) -> str:
    parts = [f"SELECT {list(LENGTH_LIMITS[table])[0]} AS row_id, 'not_null:{c}' AS reason FROM {table} WHERE {c} IS NULL"
             for c in NOT_NULL[table]]
    key = list(LENGTH_LIMITS[table])[0]
    parts += [f"SELECT {key}, 'too_long:{c}' FROM {table} WHERE length({c}) > {n}"
              for c, n in LENGTH_LIMITS[table].items()]
    parts.append(f"SELECT {key}, 'duplicate_key' FROM {table} GROUP BY {key} HAVING COUNT(*) > 1")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT DISTINCT '{table}' AS table_name, CAST(row_id AS VARCHAR) AS row_id, reason FROM ({body})"


# Reference SQL (DuckDB dialect): every constraint violation of the three tables.
CHECK_TABLE_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    _limits_sql(t) for t in ("patients", "hospital_stays", "diagnoses")
)

# Reference SQL (DuckDB dialect): orphans over every foreign key.
FIND_ORPHAN_ROWS_SQL = "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{fk}' AS fk_column, CAST(x.{{first_{c}}} AS VARCHAR) AS child_id, "
    f"CAST(x.{fk} AS VARCHAR) AS missing_value FROM {c} x WHERE x.{fk} IS NOT NULL "
    f"AND x.{fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, fk, p, pk in FOREIGN_KEYS
).format(
    first_hospital_stays="stay_id", first_lab_results="result_id",
    first_comorbidities="comorbidity_id", first_diagnoses="diagnosis_id",
    first_procedures="procedure_id", first_medications="medication_id",
    first_medication_drugs="id",
) + ")"
