"""Descriptive jobs over the raw stay feed and the other warehouse tables.

Each job takes (spark, data_dir) and returns a DataFrame.  Profiles that cover
many columns expand each row into a (column, value) long form once and
aggregate that, so one scan serves all columns and the grouping keeps
map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.values import days_between
from carepath.operators.history import stay_history, thirty_day_labels
from carepath.operators.quantiles import exact_quantiles
from carepath.plans.views import lab_pivot
from carepath.sources.tables import Feeds, distinct_stays, written

HISTORY_COLUMNS = [
    "stay_id", "patient_id", "admission_date", "discharge_date", "is_readmission",
    "previous_stay_id", "previous_admission_date", "previous_discharge_date",
    "days_since_last_discharge", "readmitted_30_days", "is_30day_readmission",
]

STAY_NUMBERS = ["length_of_stay", "n_outpatient", "n_inpatient", "n_emergency", "billing_amount"]


def stay_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stay with its place in the patient's history and 30-day labels."""
    stays = distinct_stays(Feeds(spark, data_dir).hospital_stays, "patient_id", "admission_date", "discharge_date")
    return thirty_day_labels(stay_history(stays)).select(*HISTORY_COLUMNS)


def readmission_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays per distinct gap (days from the previous discharge), negatives included."""
    stays = distinct_stays(Feeds(spark, data_dir).hospital_stays, "patient_id", "admission_date", "discharge_date")
    return (
        stay_history(stays)
        .where(F.col("days_since_last_discharge").isNotNull())
        .groupBy(F.col("days_since_last_discharge").alias("gap_days"))
        .agg(F.count(F.lit(1)).alias("stays"))
    )


def length_of_stay_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose stored length disagrees with the dates, or whose dates are impossible."""
    stays = distinct_stays(Feeds(spark, data_dir).hospital_stays, "admission_date", "discharge_date", "length_of_stay")
    computed = days_between("discharge_date", "admission_date")
    stored = F.col("length_of_stay")
    reason = (
        F.when(F.col("computed_length") < 0, F.lit("discharge_before_admission"))
        .when(stored.isNull() & F.col("computed_length").isNotNull(), F.lit("missing_stored"))
        .when(stored.isNotNull() & F.col("computed_length").isNotNull()
              & (stored != F.col("computed_length")), F.lit("mismatch"))
    )
    return (
        stays.select("stay_id", stored.alias("stored_length"), computed.alias("computed_length"),
                     "length_of_stay")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("stay_id", "stored_length", "computed_length", "reason")
    )


def describe_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles, max per column."""
    spark = df.sparkSession
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs).first()
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    data = []
    for c in cols:
        n = row[f"{c}__n"]
        qs = q.get(c, [None, None, None])
        data.append((c, n, row[f"{c}__mean"], row[f"{c}__std"] if n and n >= 2 else None,
                     row[f"{c}__min"], qs[0], qs[1], qs[2], row[f"{c}__max"]))
    schema = ("column_name string, count bigint, mean double, std double, min double, "
              "q25 double, median double, q75 double, max double")
    return spark.createDataFrame(data, schema)


def describe_stay_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the numeric stay columns."""
    stays = distinct_stays(Feeds(spark, data_dir).hospital_stays, *STAY_NUMBERS).select(*STAY_NUMBERS).persist()
    try:
        # describe_numbers reads its statistics eagerly; the result is small.
        return describe_numbers(stays, STAY_NUMBERS)
    finally:
        stays.unpersist()


def equal_width_histogram(values: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """``bins`` equal-width bins [lower, upper) over min..max; the last bin also
    holds the maximum; with one distinct value every row is in bin 0."""
    spark = values.sparkSession
    # Bounds and counts are two passes over the same narrow input, kept between them.
    rows = values.where(F.col(col).isNotNull()).select(col)
    rows = written(rows, "binned-values")
    mm = rows.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if mm["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, stays bigint")
    lo, hi = float(mm["lo"]), float(mm["hi"])
    w = (hi - lo) / bins
    bounds = [(i, lo + i * w, lo + (i + 1) * w) for i in range(bins)]
    x = F.col(col).cast("double")
    if w == 0:
        b = F.lit(0)
    else:
        b = None
        for i, lower, _ in reversed(bounds[1:]):
            b = F.when(x >= F.lit(lower), F.lit(i)) if b is None else b.when(x >= F.lit(lower), F.lit(i))
        b = b.otherwise(F.lit(0))
    counted = rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("stays"))
    frame = spark.createDataFrame(bounds, "bin int, lower double, upper double")
    return (
        F.broadcast(frame)
        .join(counted, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce("stays", F.lit(0)).cast("long").alias("stays"))
    )


def length_of_stay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of the length computed from the dates."""
    stays = distinct_stays(Feeds(spark, data_dir).hospital_stays, "admission_date", "discharge_date")
    lengths = stays.select(days_between("discharge_date", "admission_date").alias("length"))
    return equal_width_histogram(lengths, "length", 20)


def _top_n(df: DataFrame, n: int, order, rank_name: str = "rank") -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def longest_stay_hospitals(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n hospitals with the longest mean computed length of stay."""
    stays = distinct_stays(Feeds(spark, data_dir).hospital_stays, "hospital", "admission_date", "discharge_date")
    grouped = (
        stays.where(F.col("hospital").isNotNull())
        .groupBy("hospital")
        .agg(
            F.avg(days_between("discharge_date", "admission_date")).alias("mean_length_of_stay"),
            F.count(F.lit(1)).alias("stays"),
        )
    )
    return _top_n(grouped, n, [F.desc_nulls_last("mean_length_of_stay"), F.asc("hospital")])


def top_medical_conditions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most frequent medical conditions among distinct stays."""
    stays = distinct_stays(Feeds(spark, data_dir).hospital_stays, "medical_condition")
    grouped = (
        stays.where(F.col("medical_condition").isNotNull())
        .groupBy("medical_condition")
        .agg(F.count(F.lit(1)).alias("stays"))
    )
    return _top_n(grouped, n, [F.desc("stays"), F.asc("medical_condition")])


def _long_form(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    packed = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    )
    return df.select(F.inline(packed))


def distinct_counts(df: DataFrame, table: str) -> DataFrame:
    """Exact distinct non-NULL values per column, via (column, value) pairs."""
    return (
        _long_form(df, df.columns)
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .select(F.lit(table).alias("table_name"), "column_name", "distinct_values")
    )


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-NULL values per column of patients and stays."""
    f = Feeds(spark, data_dir)
    out = None
    for name in ("patients", "hospital_stays"):
        df = getattr(f, name)
        part = distinct_counts(df, name)
        # Columns whose values are all NULL still get a row, with 0.
        cols = spark.createDataFrame([(name, c) for c in df.columns], "table_name string, column_name string")
        part = F.broadcast(cols).join(part, ["table_name", "column_name"], "left").select(
            "table_name", "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")
        )
        out = part if out is None else out.unionByName(part)
    return out


def profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: position, type name, table rows and NULL cells; one aggregation."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    packed = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("__rows").alias("row_count"),
                F.col(f"m{i}").cast("long").alias("missing_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return wide.select(F.inline(packed))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of patients, stays and diagnoses: position, type, rows and NULL cells."""
    f = Feeds(spark, data_dir)
    out = None
    for name in ("patients", "hospital_stays", "diagnoses"):
        part = profile(getattr(f, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def stay_lab_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay with a glucose or A1C row: the greatest result of each, as text."""
    return lab_pivot(Feeds(spark, data_dir).lab_results)


# Reference SQL (DuckDB dialect) for the jobs above.
_HISTORY_CTE = """
WITH s AS (SELECT DISTINCT * FROM hospital_stays),
h AS (
  SELECT s.*,
         LAG(stay_id) OVER w AS previous_stay_id,
         LAG(admission_date) OVER w AS previous_admission_date,
         LAG(discharge_date) OVER w AS previous_discharge_date,
         ROW_NUMBER() OVER w AS rn
  FROM s WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, stay_id)
),
g AS (SELECT *, CAST(date_diff('day', previous_discharge_date, admission_date) AS INTEGER) AS gap FROM h)
"""

STAY_HISTORY_SQL = _HISTORY_CTE + """
SELECT stay_id, patient_id, admission_date, discharge_date, rn > 1 AS is_readmission,
       previous_stay_id, previous_admission_date, previous_discharge_date,
       gap AS days_since_last_discharge,
       COALESCE(gap BETWEEN 0 AND 30, false) AS readmitted_30_days,
       CASE WHEN gap <= 30 THEN 1 ELSE 0 END AS is_30day_readmission
FROM g"""

READMISSION_GAP_HISTOGRAM_SQL = _HISTORY_CTE + """
SELECT gap AS gap_days, COUNT(*) AS stays FROM g WHERE gap IS NOT NULL GROUP BY gap"""

LENGTH_OF_STAY_MISMATCHES_SQL = """
WITH s AS (SELECT DISTINCT * FROM hospital_stays),
c AS (SELECT stay_id, length_of_stay AS stored_length,
             CAST(date_diff('day', admission_date, discharge_date) AS INTEGER) AS computed_length
      FROM s)
SELECT * FROM (
  SELECT stay_id, stored_length, computed_length,
         CASE WHEN computed_length < 0 THEN 'discharge_before_admission'
              WHEN stored_length IS NULL AND computed_length IS NOT NULL THEN 'missing_stored'
              WHEN stored_length <> computed_length THEN 'mismatch' END AS reason
  FROM c) WHERE reason IS NOT NULL"""

DESCRIBE_STAY_NUMBERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT(x) AS count, AVG(x) AS mean,
       CASE WHEN COUNT(x) >= 2 THEN STDDEV_SAMP(x) END AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q75, MAX(x) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS x FROM (SELECT DISTINCT * FROM hospital_stays))"""
    for c in STAY_NUMBERS
)

LENGTH_OF_STAY_HISTOGRAM_SQL = """
WITH l AS (SELECT CAST(date_diff('day', admission_date, discharge_date) AS DOUBLE) AS x
           FROM (SELECT DISTINCT * FROM hospital_stays) WHERE discharge_date IS NOT NULL),
mm AS (SELECT MIN(x) AS lo, (MAX(x) - MIN(x)) / 20 AS w FROM l),
b AS (SELECT CAST(range AS INTEGER) AS bin, lo + range * w AS lower, lo + (range + 1) * w AS upper
      FROM range(0, 20), mm),
lb AS (SELECT (SELECT MAX(bin) FROM b WHERE l.x >= b.lower OR b.bin = 0) AS bin FROM l)
SELECT b.bin, b.lower, b.upper, COUNT(lb.bin) AS stays
FROM b LEFT JOIN lb ON lb.bin = b.bin GROUP BY b.bin, b.lower, b.upper"""

LONGEST_STAY_HOSPITALS_SQL = """
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY mean_length_of_stay DESC NULLS LAST, hospital) AS INTEGER) AS rank
FROM (SELECT hospital, AVG(date_diff('day', admission_date, discharge_date)) AS mean_length_of_stay,
             COUNT(*) AS stays
      FROM (SELECT DISTINCT * FROM hospital_stays) WHERE hospital IS NOT NULL GROUP BY hospital
      ORDER BY mean_length_of_stay DESC NULLS LAST, hospital LIMIT 10)"""

TOP_MEDICAL_CONDITIONS_SQL = """
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY stays DESC, medical_condition) AS INTEGER) AS rank
FROM (SELECT medical_condition, COUNT(*) AS stays
      FROM (SELECT DISTINCT * FROM hospital_stays) WHERE medical_condition IS NOT NULL
      GROUP BY medical_condition ORDER BY stays DESC, medical_condition LIMIT 10)"""

STAY_LAB_PIVOT_SQL = """
SELECT stay_id,
       MAX(CASE WHEN lower(test_name) = 'glucose' THEN test_result END) AS glucose_result,
       MAX(CASE WHEN lower(test_name) = 'a1c' THEN test_result END) AS a1c_result
FROM lab_results WHERE lower(test_name) IN ('glucose', 'a1c') GROUP BY stay_id"""

# Columns of the two profiled feeds, in feed order.
PATIENT_FEED_COLUMNS = (
    "patient_id", "patient_name", "age", "gender", "blood_type", "race", "marital_status",
    "language", "socioeconomic_status", "insurance_type", "zip_code", "created_at", "updated_at",
)
STAY_FEED_COLUMNS = (
    "stay_id", "patient_id", "admission_date", "discharge_date", "length_of_stay", "n_outpatient",
    "n_inpatient", "n_emergency", "admission_type", "discharge_disposition", "admission_source",
    "room_number", "billing_amount", "hospital", "medical_condition", "received_at",
)

DISTINCT_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, cols in (("patients", PATIENT_FEED_COLUMNS), ("hospital_stays", STAY_FEED_COLUMNS))
    for c in cols
)
