"""Further stay reports: rates per hospital, billing by readmission, repeat readmitters.

All three start from the stay history of distinct stays.  Per-patient
windows run on one row per (patient, admission day), whose size per patient
is bounded by the calendar rather than by the number of stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.values import rate
from carepath.operators.quantiles import order_statistics
from carepath.plans.views import stays_with_history
from carepath.sources.tables import Feeds

# Sliding span and count that make a repeat readmitter.
REPEAT_SPAN_DAYS = 365
REPEAT_MIN_READMISSIONS = 3


def readmission_rate_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day readmission rate (0 to 30 days after the previous discharge) per
    hospital, names matched up to case and outer spaces."""
    hist = stays_with_history(Feeds(spark, data_dir).hospital_stays, "hospital")
    return (
        hist.where(F.col("hospital").isNotNull())
        .groupBy(F.lower(F.trim("hospital")).alias("hospital"))
        .agg(F.count(F.lit(1)).alias("stays"),
             F.count_if("readmitted_30_days").alias("readmissions"))
        .withColumn("rate", rate("readmissions", "stays"))
    )


def billing_by_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission type and 30-day flag: stays with a billing amount, mean,
    and exact interpolated quartiles of billing_amount."""
    hist = stays_with_history(Feeds(spark, data_dir).hospital_stays, "admission_type", "billing_amount")
    rows = hist.where(F.col("admission_type").isNotNull() & F.col("billing_amount").isNotNull()).select(
        "admission_type", "readmitted_30_days", F.col("billing_amount").cast("double").alias("v"))
    groups = rows.groupBy("admission_type", "readmitted_30_days").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("v").alias("mean_billing")).collect()
    counts = (
        rows.select(F.concat_ws("|", "admission_type", F.col("readmitted_30_days").cast("string")).alias("name"), "v")
        .groupBy("name", "v").agg(F.count(F.lit(1)).alias("n")).persist()
    )
    wanted, positions = {}, {}
    for g in groups:
        name = f"{g['admission_type']}|{str(g['readmitted_30_days']).lower()}"
        n = g["stays"]
        for p in (0.25, 0.5, 0.75):
            pos = p * (n - 1)
            lo, hi = int(pos), min(int(pos) + 1, n - 1)
            wanted.setdefault(name, set()).update({lo, hi})
            positions[(name, p)] = (pos, lo, hi)
    stats = order_statistics(counts, wanted)
    counts.unpersist()
    out = []
    for g in groups:
        name = f"{g['admission_type']}|{str(g['readmitted_30_days']).lower()}"
        qs = []
        for p in (0.25, 0.5, 0.75):
            pos, lo, hi = positions[(name, p)]
            a, b = stats[(name, lo)], stats[(name, hi)]
            qs.append(a + (b - a) * (pos - lo))
        out.append((g["admission_type"], g["readmitted_30_days"], g["stays"], g["mean_billing"], *qs))
    return spark.createDataFrame(
        out, "admission_type string, readmitted_30_days boolean, stays bigint, mean_billing double, "
             "q25_billing double, median_billing double, q75_billing double")


def repeat_readmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with at least REPEAT_MIN_READMISSIONS 30-day readmissions
    admitted within some REPEAT_SPAN_DAYS-day span: patient, the most
    readmissions in any such span, and when that span ends."""
    hist = stays_with_history(Feeds(spark, data_dir).hospital_stays)
    per_day = (
        hist.where(F.col("readmitted_30_days"))
        .groupBy("patient_id", "admission_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_d", F.datediff("admission_date", F.lit("1970-01-01")))
    )
    span = (Window.partitionBy("patient_id").orderBy("_d")
            .rangeBetween(-(REPEAT_SPAN_DAYS - 1), Window.currentRow))
    windowed = per_day.withColumn("in_span", F.sum("n").over(span))
    return (
        windowed.groupBy("patient_id")
        .agg(F.max_by(F.struct("in_span", "admission_date"), F.struct("in_span", F.col("_d") * -1)).alias("b"))
        .select("patient_id", F.col("b.in_span").alias("readmissions_in_span"),
                F.col("b.admission_date").alias("span_end"))
        .where(F.col("readmissions_in_span") >= REPEAT_MIN_READMISSIONS)
    )


_HISTORY = """
WITH s AS (SELECT DISTINCT * FROM hospital_stays),
g AS (SELECT s.*, date_diff('day', LAG(discharge_date) OVER
        (PARTITION BY patient_id ORDER BY admission_date, stay_id), admission_date) AS gap FROM s),
h AS (SELECT *, COALESCE(gap BETWEEN 0 AND 30, false) AS readmitted_30_days FROM g)"""

READMISSION_RATE_BY_HOSPITAL_SQL = _HISTORY + """
SELECT lower(trim(hospital)) AS hospital, COUNT(*) AS stays,
       COUNT(*) FILTER (WHERE readmitted_30_days) AS readmissions,
       100.0 * COUNT(*) FILTER (WHERE readmitted_30_days) / COUNT(*) AS rate
FROM h WHERE hospital IS NOT NULL GROUP BY 1"""

BILLING_BY_READMISSION_SQL = _HISTORY + """
SELECT admission_type, readmitted_30_days, COUNT(*) AS stays,
       AVG(CAST(billing_amount AS DOUBLE)) AS mean_billing,
       quantile_cont(CAST(billing_amount AS DOUBLE), 0.25) AS q25_billing,
       quantile_cont(CAST(billing_amount AS DOUBLE), 0.5) AS median_billing,
       quantile_cont(CAST(billing_amount AS DOUBLE), 0.75) AS q75_billing
FROM h WHERE admission_type IS NOT NULL AND billing_amount IS NOT NULL
GROUP BY admission_type, readmitted_30_days"""

REPEAT_READMITTERS_SQL = _HISTORY + """,
d AS (SELECT patient_id, admission_date, COUNT(*) AS n FROM h WHERE readmitted_30_days
      GROUP BY patient_id, admission_date),
w AS (SELECT patient_id, admission_date,
             SUM(n) OVER (PARTITION BY patient_id ORDER BY admission_date
                          RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW) AS in_span
      FROM d),
b AS (SELECT patient_id, in_span, admission_date,
             ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY in_span DESC, admission_date) AS k FROM w)
SELECT patient_id, CAST(in_span AS BIGINT) AS readmissions_in_span, admission_date AS span_end
FROM b WHERE k = 1 AND in_span >= 3"""
