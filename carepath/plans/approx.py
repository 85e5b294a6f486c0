"""Approximate summaries for stay and diagnosis tables too large for exact ones.

* distinct patients per hospital: a HyperLogLog++ sketch per hospital, with
  small hospitals (where a sketch is not exact) recounted exactly;
* length-of-stay quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* frequent diagnosis codes: codes above a share of the rows, counted exactly,
  since codes are few next to diagnoses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.values import days_between
from carepath.sources.tables import Feeds, distinct_stays

# Relative standard deviation of the distinct-count sketch; 5% is five of them.
SKETCH_RSD = 0.01
# Below this estimate a hospital is recounted exactly.
EXACT_BELOW = 400


def approx_distinct_by(df: DataFrame, group: str, value: str) -> DataFrame:
    """Estimated distinct ``value`` per non-NULL ``group``; exact for small groups."""
    rows = df.where(F.col(group).isNotNull())
    est = rows.groupBy(group).agg(
        F.approx_count_distinct(value, rsd=SKETCH_RSD).alias("estimate")
    )
    small = est.where(F.col("estimate") < EXACT_BELOW).select(group)
    exact = (
        rows.join(small, group, "left_semi")
        .where(F.col(value).isNotNull())
        .select(group, value)
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return (
        est.join(exact, group, "left")
        .select(
            group,
            F.when(F.col("estimate") < EXACT_BELOW, F.coalesce("exact", F.lit(0)))
            .otherwise(F.col("estimate"))
            .cast("long")
            .alias("estimate"),
        )
    )


def approx_distinct_patients_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per hospital (exact for small hospitals)."""
    stays = Feeds(spark, data_dir).hospital_stays
    return approx_distinct_by(stays, "hospital", "patient_id").withColumnRenamed(
        "estimate", "patients_estimate"
    )


def approx_length_of_stay_quantiles(
    spark: SparkSession, data_dir: str, probs=(0.5, 0.9, 0.99)
) -> DataFrame:
    """Length-of-stay quantiles with rank error at most 1/10000 of the rows."""
    stays = distinct_stays(Feeds(spark, data_dir).hospital_stays, "admission_date", "discharge_date")
    lengths = stays.select(days_between("discharge_date", "admission_date").alias("len")).where(
        F.col("len").isNotNull()
    )
    qs = lengths.agg(F.percentile_approx("len", list(probs), 10000).alias("q"))
    return qs.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(p)) for p in probs]).alias("q"),
                F.col("q").cast("array<int>").alias("value"),
            )
        )
    )


def frequent_items(df: DataFrame, col: str, support: float = 0.01) -> DataFrame:
    """Non-NULL values holding at least ``support`` of all rows, with their row counts.

    Counts are combined before the shuffle, so it carries one row per value and partition.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.where(F.col("estimated_rows") >= F.lit(support * df.count()))


def approx_frequent_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis codes holding at least one percent of the rows, with their counts."""
    return frequent_items(Feeds(spark, data_dir).diagnoses, "icd_code")
