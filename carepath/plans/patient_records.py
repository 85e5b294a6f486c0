"""Nested patient records for hand-over to a health-record system.

Records are built level by level.  All rows that belong to one stay (the stay
itself, its diagnoses, procedures and medications) are stacked and grouped once
by stay_id, then the stays, conditions and register entry of each patient once by patient_id.
Each table is shuffled once, and none is joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources.tables import Feeds, run_dir

STAY_FIELDS = ("stay_id", "admission_date", "discharge_date", "hospital")
RECORD_SCHEMA = (
    "patient_id string, patient_name string, age int, gender string, conditions array<string>, "
    "stays array<struct<stay_id: string, admission_date: date, discharge_date: date, hospital: string, "
    "icd_codes: array<string>, procedure_codes: array<string>, medication_names: array<string>>>"
)


def _stacked(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _in_order(entries: str) -> Column:
    """The values of collected (id, value) entries, ordered by id."""
    return F.transform(F.sort_array(F.collect_list(entries)), lambda entry: entry["value"])


def stays_with_codes(feeds: Feeds) -> DataFrame:
    """(patient_id, stay): one row per distinct stay, with its codes and medications inside."""
    stays = feeds.hospital_stays.select("stay_id", F.struct("patient_id", *STAY_FIELDS).alias("stay"))
    entry = lambda key, value: F.struct(F.col(key).alias("id"), F.col(value).alias("value"))
    rows = _stacked([
        stays,
        feeds.diagnoses.select("stay_id", entry("diagnosis_id", "icd_code").alias("icd")),
        feeds.procedures.select("stay_id", entry("procedure_id", "procedure_code").alias("procedure")),
        feeds.medications.select("stay_id", entry("medication_id", "medication_name").alias("medication")),
    ])
    # Re-sent copies of a stay are equal, so the greatest is that stay.
    grouped = rows.groupBy("stay_id").agg(
        F.max("stay").alias("stay"), _in_order("icd").alias("icd_codes"), _in_order("procedure").alias("procedure_codes"),
        _in_order("medication").alias("medication_names"),
    )
    inside = [F.col(f"stay.{c}").alias(c) for c in STAY_FIELDS]
    return grouped.where("stay IS NOT NULL").select(
        "stay.patient_id", F.struct(*inside, "icd_codes", "procedure_codes", "medication_names").alias("stay")
    )


def patient_records(feeds: Feeds) -> DataFrame:
    """One record per registered patient.

    ``conditions`` are distinct, trimmed, lower-cased and sorted.  Stays are
    ordered by admission and stay_id, the entries of a stay by their own id.  A
    patient or stay without entries has empty lists.  Entries of unknown stays
    and stays of unregistered patients are left out.
    """
    by_admission = F.struct(F.col("stay.admission_date").alias("day"), F.col("stay.stay_id").alias("id"), "stay")
    rows = _stacked([
        feeds.patients.select("patient_id", F.struct("patient_name", "age", "gender").alias("entry")),
        stays_with_codes(feeds).select("patient_id", by_admission.alias("dated")),
        feeds.comorbidities.select("patient_id", F.lower(F.trim("condition_name")).alias("condition")).distinct(),
    ])
    return rows.groupBy("patient_id").agg(
        F.max("entry").alias("entry"), F.sort_array(F.collect_list("condition")).alias("conditions"),
        F.transform(F.sort_array(F.collect_list("dated")), lambda x: x["stay"]).alias("stays"),
    ).where("entry IS NOT NULL").select("patient_id", "entry.*", "conditions", "stays")


def export_patient_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the records to folder ``out`` as JSON, one object per patient, and read them back."""
    out = out or f"{run_dir(spark, 'patient-records')}/records"
    patient_records(Feeds(spark, data_dir)).write.option("ignoreNullFields", False).json(out)
    return spark.read.schema(RECORD_SCHEMA).json(out)


EXPORT_PATIENT_RECORDS_SQL = """
WITH s AS (SELECT DISTINCT stay_id, patient_id, admission_date, discharge_date, hospital FROM hospital_stays),
d AS (SELECT stay_id, list(icd_code ORDER BY diagnosis_id) AS v FROM diagnoses GROUP BY stay_id),
p AS (SELECT stay_id, list(procedure_code ORDER BY procedure_id) AS v FROM procedures GROUP BY stay_id),
m AS (SELECT stay_id, list(medication_name ORDER BY medication_id) AS v FROM medications GROUP BY stay_id),
t AS (SELECT patient_id, list({'stay_id': s.stay_id, 'admission_date': admission_date, 'discharge_date': discharge_date,
        'hospital': hospital, 'icd_codes': coalesce(d.v, []), 'procedure_codes': coalesce(p.v, []),
        'medication_names': coalesce(m.v, [])} ORDER BY admission_date, s.stay_id) AS stays
      FROM s LEFT JOIN d USING (stay_id) LEFT JOIN p USING (stay_id) LEFT JOIN m USING (stay_id) GROUP BY patient_id),
c AS (SELECT patient_id, list(DISTINCT lower(trim(condition_name)) ORDER BY lower(trim(condition_name))) AS conditions
      FROM comorbidities GROUP BY patient_id)
SELECT patient_id, patient_name, age, gender, coalesce(conditions, []) AS conditions, coalesce(stays, []) AS stays
FROM patients LEFT JOIN c USING (patient_id) LEFT JOIN t USING (patient_id)"""
