"""30-day readmissions by what patients have, and of hospitals against what their patients let expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.values import age_group, rate
from carepath.plans.views import primary_diagnosis, stays_with_history
from carepath.sources.tables import Feeds


def hospital_excess_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmissions of each hospital against those expected for its mix of ages and conditions.

    A stay of a registered patient is expected to be a readmission as often as
    all stays of its age group and medical condition are (indirect
    standardisation).  Over all hospitals the expected values add up to the
    readmissions, less those of stays without a hospital.

    Stays are counted per hospital and group first, and all rates come from these counts.
    """
    feeds = Feeds(spark, data_dir)
    stays = stays_with_history(feeds.hospital_stays, "hospital", "medical_condition")
    rows = stays.join(feeds.patients.select("patient_id", age_group().alias("ages")), "patient_id")
    cells = rows.groupBy(
        F.lower(F.trim("hospital")).alias("hospital"), "ages", F.lower(F.trim("medical_condition")).alias("condition")
    ).agg(F.count("*").alias("stays"), F.sum("is_30day_readmission").alias("readmissions"))
    groups = cells.groupBy("ages", "condition").agg((F.sum("readmissions") / F.sum("stays")).alias("usual"))
    same = cells["ages"].eqNullSafe(groups["ages"]) & cells["condition"].eqNullSafe(groups["condition"])
    return (
        cells.join(groups, same).where("hospital IS NOT NULL").groupBy("hospital")
        .agg(F.sum("stays").alias("stays"), F.sum("readmissions").alias("readmissions"), F.sum(F.col("stays") * F.col("usual")).alias("expected_readmissions"))
        .withColumn("excess_ratio", F.try_divide("readmissions", "expected_readmissions"))
    )


def readmission_rate_by_primary_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day readmission rate of registered patients per medical condition and
    chapter (first character of the code) of the primary diagnosis.

    Stays that lack either are left out; case and outer spaces don't matter.
    """
    feeds = Feeds(spark, data_dir)
    stays = stays_with_history(feeds.hospital_stays, "medical_condition").join(feeds.patients.select("patient_id"), "patient_id", "left_semi")
    chapter = F.upper(F.substring(F.trim("primary_diagnosis"), 1, 1)).alias("diagnosis_chapter")
    rows = stays.join(primary_diagnosis(feeds.diagnoses), "stay_id").select(F.lower(F.trim("medical_condition")).alias("medical_condition"), chapter, "is_30day_readmission")
    return (
        rows.where("medical_condition <> '' AND diagnosis_chapter <> ''").groupBy("medical_condition", "diagnosis_chapter")
        .agg(F.count("*").alias("stays"), F.sum("is_30day_readmission").alias("readmissions")).withColumn("rate", rate("readmissions", "stays"))
    )


READMISSION_RATE_BY_PRIMARY_CONDITION_SQL = """
WITH s AS (SELECT DISTINCT stay_id, patient_id, admission_date, discharge_date, medical_condition FROM hospital_stays),
h AS (SELECT *, CASE WHEN date_diff('day', lag(discharge_date) OVER (PARTITION BY patient_id ORDER BY admission_date, stay_id),
        admission_date) <= 30 THEN 1 ELSE 0 END AS flag FROM s),
d AS (SELECT stay_id, arg_min(icd_code, diagnosis_id) AS icd_code FROM diagnoses WHERE is_primary GROUP BY stay_id),
r AS (SELECT lower(trim(medical_condition)) AS medical_condition, upper(left(trim(icd_code), 1)) AS diagnosis_chapter, flag
      FROM h JOIN d USING (stay_id) WHERE patient_id IN (SELECT patient_id FROM patients))
SELECT medical_condition, diagnosis_chapter, count(*) AS stays, CAST(sum(flag) AS BIGINT) AS readmissions,
       100.0 * sum(flag) / count(*) AS rate
FROM r WHERE medical_condition <> '' AND diagnosis_chapter <> '' GROUP BY 1, 2"""

HOSPITAL_EXCESS_READMISSIONS_SQL = """
WITH s AS (SELECT DISTINCT stay_id, patient_id, admission_date, discharge_date, hospital, medical_condition FROM hospital_stays),
h AS (SELECT *, CASE WHEN date_diff('day', lag(discharge_date) OVER (PARTITION BY patient_id ORDER BY admission_date, stay_id),
        admission_date) <= 30 THEN 1 ELSE 0 END AS flag FROM s),
g AS (SELECT lower(trim(hospital)) AS hospital, flag, lower(trim(medical_condition)) AS condition,
        CASE WHEN age > 0 AND age <= 18 THEN 1 WHEN age <= 0 THEN 0 WHEN age <= 35 THEN 2 WHEN age <= 50 THEN 3
             WHEN age <= 65 THEN 4 WHEN age <= 80 THEN 5 WHEN age <= 120 THEN 6 ELSE 0 END AS ages
      FROM h JOIN patients USING (patient_id)),
e AS (SELECT *, avg(flag) OVER (PARTITION BY ages, condition) AS expected FROM g)
SELECT hospital, count(*) AS stays, CAST(sum(flag) AS BIGINT) AS readmissions, sum(expected) AS expected_readmissions,
       CASE WHEN sum(expected) > 0 THEN sum(flag) / sum(expected) END AS excess_ratio
FROM e WHERE hospital IS NOT NULL GROUP BY hospital"""
