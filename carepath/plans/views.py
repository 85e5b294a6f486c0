"""The stay-level readmission views.

Both views join a stay with its patient, its history, its primary diagnosis
and counts of child rows.  Child tables are aggregated per key *before* they
are joined, so a stay never fans out into medication x procedure x diagnosis
rows; counts of distinct ids, maxima and per-stay means are unchanged by this
rewrite.  Stay-keyed aggregates share the stay_id hash partitioning, so they
join the stays with one exchange of the stay side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.values import parse_number
from carepath.operators.history import stay_history, thirty_day_labels
from carepath.sources.tables import distinct_stays, written

PATIENT_FIELDS = ["age", "gender", "race", "socioeconomic_status", "insurance_type"]
WIDE_STAY_FIELDS = [
    "length_of_stay", "n_outpatient", "n_inpatient", "n_emergency", "admission_type", "room_number", "billing_amount",
]
CHILD_COUNTS = ["comorbidity_count", "medication_count", "procedure_count"]

BASIC_COLUMNS = [
    "patient_id", "age", "gender", "race", "socioeconomic_status", "insurance_type",
    "stay_id", "admission_date", "discharge_date", "length_of_stay", "is_readmission",
    "days_since_last_discharge", "is_30day_readmission", "primary_diagnosis",
    "primary_diagnosis_description", "comorbidity_count", "medication_count",
    "procedure_count",
]

WIDE_COLUMNS = [
    "patient_id", "patient_name", "age", "gender", "blood_type", "race",
    "socioeconomic_status", "insurance_type", "stay_id", "admission_date",
    "discharge_date", "length_of_stay", "n_outpatient", "n_inpatient", "n_emergency",
    "admission_type", "room_number", "billing_amount", "is_readmission",
    "days_since_last_discharge", "is_30day_readmission", "primary_diagnosis",
    "primary_diagnosis_description", "comorbidity_count", "medication_count",
    "procedure_count", "glucose_result", "a1c_result", "avg_medication_effectiveness",
    "avg_medication_satisfaction",
]


def primary_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """Per stay: code and description of the primary diagnosis with the smallest id."""
    return (
        diagnoses.where(F.col("is_primary"))
        .groupBy("stay_id")
        .agg(
            F.min_by(
                F.struct(F.col("icd_code"), F.col("description")), F.col("diagnosis_id")
            ).alias("_pd")
        )
        .select(
            "stay_id",
            F.col("_pd.icd_code").alias("primary_diagnosis"),
            F.col("_pd.description").alias("primary_diagnosis_description"),
        )
    )


def distinct_primary_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Per stay: every distinct (code, description) among its primary diagnoses."""
    return (
        diagnoses.where(F.col("is_primary"))
        .select(
            "stay_id",
            F.col("icd_code").alias("primary_diagnosis"),
            F.col("description").alias("primary_diagnosis_description"),
        )
        .distinct()
    )


def child_count(children: DataFrame, key: str, child_id: str, name: str) -> DataFrame:
    """Distinct child ids per parent key.

    Repeated (key, id) pairs go first and counts are combined before the
    exchange by key, so one parent with very many children is no single task.
    """
    return (
        children.select(key, child_id)
        .where(F.col(key).isNotNull() & F.col(child_id).isNotNull())
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
    )


def lab_pivot(labs: DataFrame) -> DataFrame:
    """Per stay: the greatest glucose and A1C result in binary text order.

    Test names match on lower-case equality, so 'HbA1c' or padded names do not
    count.  Results stay text: '99' is greater than '140'.
    """
    name = F.lower(F.col("test_name"))
    return (
        labs.where(name.isin("glucose", "a1c"))
        .groupBy("stay_id")
        .agg(
            F.max(F.when(name == "glucose", F.col("test_result"))).alias("glucose_result"),
            F.max(F.when(name == "a1c", F.col("test_result"))).alias("a1c_result"),
        )
    )


def drug_scores_per_stay(
    medications: DataFrame, bridge: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Per stay: mean Effective and Satisfaction of the rated drugs of its medications.

    One vote per bridge row.
    """
    scores = drugs.select(
        "drug_id",
        parse_number("Effective").alias("_eff"),
        parse_number("Satisfaction").alias("_sat"),
    )
    return (
        medications.select("medication_id", "stay_id")
        .join(bridge.select("medication_id", "drug_id"), "medication_id")
        .join(scores, "drug_id")
        .groupBy("stay_id")
        .agg(
            F.avg("_eff").alias("avg_medication_effectiveness"),
            F.avg("_sat").alias("avg_medication_satisfaction"),
        )
    )


def stays_with_history(stays: DataFrame, *columns: str) -> DataFrame:
    """Distinct stays with ``columns``, history and both 30-day labels."""
    return thirty_day_labels(stay_history(distinct_stays(stays, "patient_id", "admission_date", "discharge_date", *columns)))


def with_patients(stays: DataFrame, patients: DataFrame, comorbidities: DataFrame) -> DataFrame:
    """Stays of registered patients with the patient's columns and comorbidity_count.

    Patients get their counts first and are written, so that the stays meet
    them in one join, which can split a patient with very many stays.
    """
    counts = child_count(comorbidities, "patient_id", "comorbidity_id", "comorbidity_count")
    return stays.join(written(patients.join(counts, "patient_id", "left"), "patients"), "patient_id")


def readmission_analysis(
    patients: DataFrame,
    stays: DataFrame,
    diagnoses: DataFrame,
    comorbidities: DataFrame,
    medications: DataFrame,
    procedures: DataFrame,
) -> DataFrame:
    """One row per distinct stay of a registered patient (18 columns).

    History runs over all distinct stays (registered or not); the inner join
    to patients happens after it.  Counts are 0 when a stay has no children.
    """
    hist = stays_with_history(stays, "length_of_stay")
    per_stay = (
        hist.join(primary_diagnosis(diagnoses), "stay_id", "left")
        .join(child_count(medications, "stay_id", "medication_id", "medication_count"), "stay_id", "left")
        .join(child_count(procedures, "stay_id", "procedure_id", "procedure_count"), "stay_id", "left")
    )
    pats = patients.select("patient_id", *PATIENT_FIELDS)
    out = with_patients(per_stay, pats, comorbidities).fillna(0, CHILD_COUNTS)
    return out.select(*BASIC_COLUMNS)


def comprehensive_readmission_analysis(
    patients: DataFrame,
    stays: DataFrame,
    diagnoses: DataFrame,
    comorbidities: DataFrame,
    medications: DataFrame,
    procedures: DataFrame,
    labs: DataFrame,
    bridge: DataFrame,
    drugs: DataFrame,
) -> DataFrame:
    """One row per distinct stay of a registered patient and distinct primary
    (code, description); a stay without one gives one row with NULLs there."""
    hist = stays_with_history(stays, *WIDE_STAY_FIELDS)
    per_stay = (
        hist.join(child_count(medications, "stay_id", "medication_id", "medication_count"), "stay_id", "left")
        .join(child_count(procedures, "stay_id", "procedure_id", "procedure_count"), "stay_id", "left")
        .join(lab_pivot(labs), "stay_id", "left")
        .join(drug_scores_per_stay(medications, bridge, drugs), "stay_id", "left")
        .join(distinct_primary_diagnoses(diagnoses), "stay_id", "left")
    )
    pats = patients.select("patient_id", "patient_name", "blood_type", *PATIENT_FIELDS)
    out = with_patients(per_stay, pats, comorbidities).fillna(0, CHILD_COUNTS)
    return out.select(*WIDE_COLUMNS)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view under ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


# Reference SQL (DuckDB dialect).  The parts that both views share: each stay
# with its gap to the patient's stay before it, and one count per child table.
_SHARED_SQL = """
chain AS (
  SELECT *, lag(stay_id) OVER earlier IS NOT NULL AS is_readmission,
         CAST(admission_date - lag(discharge_date) OVER earlier AS INTEGER) AS days_since_last_discharge
  FROM (SELECT DISTINCT * FROM hospital_stays)
  WINDOW earlier AS (PARTITION BY patient_id ORDER BY admission_date, stay_id)
),
illnesses AS (SELECT patient_id, count(DISTINCT comorbidity_id) AS comorbidity_count FROM comorbidities GROUP BY patient_id),
drugs_given AS (SELECT stay_id, count(DISTINCT medication_id) AS medication_count FROM medications GROUP BY stay_id),
treatments AS (SELECT stay_id, count(DISTINCT procedure_id) AS procedure_count FROM procedures GROUP BY stay_id),
counted AS (
  SELECT chain.*, CAST(coalesce(days_since_last_discharge <= 30, false) AS INTEGER) AS is_30day_readmission,
         coalesce(comorbidity_count, 0) AS comorbidity_count, coalesce(medication_count, 0) AS medication_count,
         coalesce(procedure_count, 0) AS procedure_count
  FROM chain LEFT JOIN illnesses USING (patient_id) LEFT JOIN drugs_given USING (stay_id) LEFT JOIN treatments USING (stay_id)
)"""

READMISSION_ANALYSIS_SQL = f"""
WITH {_SHARED_SQL},
main_diagnosis AS (
  SELECT DISTINCT ON (stay_id) stay_id, icd_code AS primary_diagnosis, description AS primary_diagnosis_description
  FROM diagnoses WHERE is_primary ORDER BY stay_id, diagnosis_id
)
SELECT {", ".join(BASIC_COLUMNS)}
FROM counted JOIN patients USING (patient_id) LEFT JOIN main_diagnosis USING (stay_id)
"""

COMPREHENSIVE_READMISSION_ANALYSIS_SQL = f"""
WITH {_SHARED_SQL},
main_diagnoses AS (
  SELECT DISTINCT stay_id, icd_code AS primary_diagnosis, description AS primary_diagnosis_description
  FROM diagnoses WHERE is_primary
),
blood_tests AS (
  SELECT stay_id, max(test_result) FILTER (lower(test_name) = 'glucose') AS glucose_result,
         max(test_result) FILTER (lower(test_name) = 'a1c') AS a1c_result
  FROM lab_results GROUP BY stay_id
),
votes AS (
  SELECT drug_id, score, CASE WHEN regexp_full_match(trim(vote), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(vote) AS DOUBLE) END AS vote
  FROM (UNPIVOT (SELECT drug_id, Effective, Satisfaction FROM drug_ratings) ON Effective, Satisfaction INTO NAME score VALUE vote)
),
ratings AS (
  SELECT stay_id, avg(vote) FILTER (score = 'Effective') AS avg_medication_effectiveness,
         avg(vote) FILTER (score = 'Satisfaction') AS avg_medication_satisfaction
  FROM votes JOIN medication_drugs USING (drug_id) JOIN medications USING (medication_id) GROUP BY stay_id
)
SELECT {", ".join(WIDE_COLUMNS)}
FROM counted JOIN patients USING (patient_id) LEFT JOIN main_diagnoses USING (stay_id)
LEFT JOIN blood_tests USING (stay_id) LEFT JOIN ratings USING (stay_id)
"""
