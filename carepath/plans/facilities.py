"""Facility readmission measures: landed API pages to typed rows, and benchmarks.

The landed responses stay as they are; parsing reads the ``results`` array of
each payload with a fixed schema (every field as text), so a missing key is a
NULL rather than a schema change.  Overlapping pages and retried requests
repeat records; one row per (facility_id, measure_name) is kept, from the
greatest response_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.functions.values import parse_number, rate
from carepath.operators.history import stay_history, thirty_day_labels
from carepath.sources import snapshots
from carepath.sources.tables import Feeds, distinct_stays, run_dir

RESULT_FIELDS = [
    "facility_name", "facility_id", "state", "measure_name", "number_of_discharges",
    "excess_readmission_ratio", "predicted_readmission_rate", "expected_readmission_rate",
    "number_of_readmissions", "start_date", "end_date", "footnote",
]
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("count", T.StringType()),
        T.StructField("offset", T.StringType()),
        T.StructField("limit", T.StringType()),
        T.StructField(
            "results",
            T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in RESULT_FIELDS])),
        ),
    ]
)
FACILITY_COLUMNS = [
    "facility_id", "measure_name", "facility_name", "state", "number_of_discharges",
    "excess_readmission_ratio", "predicted_readmission_rate", "expected_readmission_rate",
    "number_of_readmissions", "start_date", "end_date", "footnote",
]


def _date(c: str):
    return F.try_to_date(F.trim(F.col(c)), "MM/dd/yyyy")


def parse_facility_pages(feed: DataFrame) -> DataFrame:
    """Typed facility-measure rows from landed API responses."""
    records = feed.select(
        "response_id",
        F.inline_outer(F.from_json("payload", PAYLOAD_SCHEMA)["results"]),
    ).where(F.col("measure_name").isNotNull() | F.col("facility_id").isNotNull())
    typed = records.select(
        "response_id",
        "facility_id",
        "measure_name",
        F.trim("facility_name").alias("facility_name"),
        "state",
        parse_number("number_of_discharges").try_cast("int").alias("number_of_discharges"),
        parse_number("excess_readmission_ratio").alias("excess_readmission_ratio"),
        parse_number("predicted_readmission_rate").alias("predicted_readmission_rate"),
        parse_number("expected_readmission_rate").alias("expected_readmission_rate"),
        parse_number("number_of_readmissions").try_cast("int").alias("number_of_readmissions"),
        _date("start_date").alias("start_date"),
        _date("end_date").alias("end_date"),
        "footnote",
    )
    rest = [c for c in FACILITY_COLUMNS if c not in ("facility_id", "measure_name")]
    latest = typed.groupBy("facility_id", "measure_name").agg(
        F.max_by(F.struct(*rest), F.col("response_id")).alias("r")
    )
    return latest.select("facility_id", "measure_name", *[F.col(f"r.{c}").alias(c) for c in rest])


def ingest_facility_json(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         at: dt.datetime | None = None) -> DataFrame:
    """Parse the landed pages and write the typed facility table as a snapshot."""
    out_root = out_root or run_dir(spark, "facilities")
    at = at or dt.datetime.now().replace(microsecond=0)
    path = snapshots.write_snapshot(
        parse_facility_pages(Feeds(spark, data_dir).facility_feed), out_root, "facilities", at
    )
    return spark.read.parquet(path)


def excess_readmission_summary(facilities: DataFrame) -> DataFrame:
    """Per state and measure: facilities, rated ones, ones above ratio 1, mean ratio, readmissions."""
    ratio = F.col("excess_readmission_ratio")
    return facilities.groupBy("state", "measure_name").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count(ratio).alias("rated_facilities"),
        F.count_if(ratio > 1).alias("facilities_with_excess"),
        F.avg(ratio).alias("mean_excess_ratio"),
        F.sum(F.col("number_of_readmissions").cast("long")).alias("total_readmissions"),
    )


def state_excess_readmission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excess-readmission summary per state and measure from the landed pages."""
    return excess_readmission_summary(parse_facility_pages(Feeds(spark, data_dir).facility_feed))


def observed_vs_expected(stays: DataFrame, facilities: DataFrame) -> DataFrame:
    """Observed 30-day rate per facility (stays matched by trimmed, lower-cased
    name) against the facility's mean expected rate.

    Stays are first reduced to one row per normalised hospital name, so the
    large hospital never meets the facility table as individual rows.
    """
    hist = thirty_day_labels(stay_history(distinct_stays(stays, "patient_id", "admission_date", "discharge_date", "hospital")))
    per_name = (
        hist.where(F.col("hospital").isNotNull())
        .groupBy(F.lower(F.trim("hospital")).alias("_name"))
        .agg(F.count(F.lit(1)).alias("stays"),
             F.count_if(F.col("readmitted_30_days")).alias("readmissions"))
    )
    fac = facilities.groupBy("facility_id").agg(
        F.min("facility_name").alias("facility_name"),
        F.avg("expected_readmission_rate").alias("expected_rate"),
    ).withColumn("_name", F.lower(F.trim("facility_name")))
    return (
        fac.join(per_name, "_name")
        .select(
            "facility_id",
            "facility_name",
            "stays",
            "readmissions",
            rate("readmissions", "stays").alias("observed_rate"),
            "expected_rate",
            (rate("readmissions", "stays") - F.col("expected_rate")).alias("rate_difference"),
        )
    )


def hospital_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed 30-day rate of each facility's stays against its expected rate."""
    f = Feeds(spark, data_dir)
    return observed_vs_expected(f.hospital_stays, parse_facility_pages(f.facility_feed))


# Reference SQL (DuckDB dialect).
_NUM = "CASE WHEN regexp_full_match(trim(r.{c}), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(r.{c}) AS DOUBLE) END"

INGEST_FACILITY_JSON_SQL = f"""
WITH r AS (
  SELECT response_id, unnest(from_json(payload, '{{"results": [{{{", ".join(f'"{c}": "VARCHAR"' for c in RESULT_FIELDS)}}}]}}').results) AS r
  FROM facility_feed),
t AS (
  SELECT response_id, r.facility_id AS facility_id, r.measure_name AS measure_name,
         trim(r.facility_name) AS facility_name, r.state AS state,
         CAST({_NUM.format(c="number_of_discharges")} AS INTEGER) AS number_of_discharges,
         {_NUM.format(c="excess_readmission_ratio")} AS excess_readmission_ratio,
         {_NUM.format(c="predicted_readmission_rate")} AS predicted_readmission_rate,
         {_NUM.format(c="expected_readmission_rate")} AS expected_readmission_rate,
         CAST({_NUM.format(c="number_of_readmissions")} AS INTEGER) AS number_of_readmissions,
         CAST(try_strptime(trim(r.start_date), '%m/%d/%Y') AS DATE) AS start_date,
         CAST(try_strptime(trim(r.end_date), '%m/%d/%Y') AS DATE) AS end_date,
         r.footnote AS footnote
  FROM r),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY facility_id, measure_name ORDER BY response_id DESC) AS n
      FROM t WHERE facility_id IS NOT NULL OR measure_name IS NOT NULL)
SELECT {", ".join(FACILITY_COLUMNS)} FROM k WHERE n = 1"""

STATE_EXCESS_READMISSION_SUMMARY_SQL = f"""
WITH f AS ({INGEST_FACILITY_JSON_SQL})
SELECT state, measure_name, COUNT(*) AS facilities, COUNT(excess_readmission_ratio) AS rated_facilities,
       COUNT(*) FILTER (WHERE excess_readmission_ratio > 1) AS facilities_with_excess,
       AVG(excess_readmission_ratio) AS mean_excess_ratio,
       CAST(SUM(number_of_readmissions) AS BIGINT) AS total_readmissions
FROM f GROUP BY state, measure_name"""

HOSPITAL_VS_BENCHMARK_SQL = f"""
WITH f AS ({INGEST_FACILITY_JSON_SQL}),
fac AS (SELECT facility_id, MIN(facility_name) AS facility_name,
               AVG(expected_readmission_rate) AS expected_rate FROM f GROUP BY facility_id),
s AS (SELECT DISTINCT * FROM hospital_stays),
h AS (SELECT hospital, date_diff('day', LAG(discharge_date) OVER
        (PARTITION BY patient_id ORDER BY admission_date, stay_id), admission_date) AS gap FROM s)
SELECT fac.facility_id, fac.facility_name, COUNT(*) AS stays,
       COUNT(*) FILTER (WHERE gap BETWEEN 0 AND 30) AS readmissions,
       100.0 * COUNT(*) FILTER (WHERE gap BETWEEN 0 AND 30) / COUNT(*) AS observed_rate,
       ANY_VALUE(fac.expected_rate) AS expected_rate,
       100.0 * COUNT(*) FILTER (WHERE gap BETWEEN 0 AND 30) / COUNT(*) - ANY_VALUE(fac.expected_rate)
         AS rate_difference
FROM fac JOIN h ON lower(trim(h.hospital)) = lower(trim(fac.facility_name))
GROUP BY fac.facility_id, fac.facility_name"""
