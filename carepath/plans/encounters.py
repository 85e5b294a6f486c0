"""Reports over the diabetes encounter extract and the drug feeds.

Labels come from ``readmitted`` ('yes' 1, 'no' 0 after trimming and
lower-casing; anything else is left out of rate reports).  Grids (crosstab,
rate pivot) are the product of each side's distinct values, which are small
category sets; counts are aggregated once and joined onto the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.values import combine_key, condition_category, parse_number, readmission_label
from carepath.sources.tables import Feeds

LAB_TESTS = ["glucose_test", "a1c_test"]
GRID_PARTS = 32


def labelled(records: DataFrame) -> DataFrame:
    """Records whose readmitted text reads yes or no, with a 0/1 ``label``."""
    return records.withColumn("label", readmission_label("readmitted")).where(F.col("label").isNotNull())


def value_counts_long(df: DataFrame, cols, name: str = "test", count_name: str = "records") -> DataFrame:
    """(column, value, rows) for each non-NULL value of several columns in one scan."""
    packed = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias("value")) for c in cols])
    return (
        df.select(F.inline(packed))
        .where(F.col("value").isNotNull())
        .groupBy(name, "value")
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def lab_test_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per glucose and A1C test result value."""
    return value_counts_long(Feeds(spark, data_dir).readmission_records, LAB_TESTS)


def rate_by_lab_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per glucose and A1C test result value."""
    rows = labelled(Feeds(spark, data_dir).readmission_records)
    packed = F.array(*[F.struct(F.lit(c).alias("test"), F.col(c).alias("value")) for c in LAB_TESTS])
    return (
        rows.select(F.inline(packed), "label")
        .where(F.col("value").isNotNull())
        .groupBy("test", "value")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("label").cast("long").alias("readmissions"),
             (F.avg("label") * 100.0).alias("rate"))
    )


def _grid(rows: DataFrame, a: str, b: str) -> DataFrame:
    """Every combination of the distinct values of two columns.

    The values of ``b`` are dealt to GRID_PARTS parts and each value of ``a``
    meets every part, so that the grid is built by an ordinary join in many
    tasks, however many values there are.
    """
    left = rows.select(a).distinct().withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(GRID_PARTS - 1))))
    right = rows.select(b).distinct().withColumn("_part", F.pmod(F.hash(b), F.lit(GRID_PARTS)))
    return left.join(right, "_part").select(a, b)


def medication_change_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per diabetes-medication status and medication change, full grid."""
    rows = Feeds(spark, data_dir).readmission_records.where(
        F.col("diabetes_med").isNotNull() & F.col("change").isNotNull()
    )
    counts = rows.groupBy("diabetes_med", "change").agg(F.count(F.lit(1)).alias("records"))
    return (
        _grid(rows, "diabetes_med", "change")
        .join(counts, ["diabetes_med", "change"], "left")
        .select("diabetes_med", "change", F.coalesce("records", F.lit(0)).cast("long").alias("records"))
    )


def medication_change_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per diabetes-medication status and change, full grid."""
    rows = labelled(Feeds(spark, data_dir).readmission_records).where(
        F.col("diabetes_med").isNotNull() & F.col("change").isNotNull()
    )
    counts = rows.groupBy("diabetes_med", "change").agg(
        F.count(F.lit(1)).alias("records"), (F.avg("label") * 100.0).alias("rate")
    )
    return (
        _grid(rows, "diabetes_med", "change")
        .join(counts, ["diabetes_med", "change"], "left")
        .select("diabetes_med", "change", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                "rate")
    )


def glucose_medication_rates(spark: SparkSession, data_dir: str, min_records: int = 10) -> DataFrame:
    """Readmission rate per glucose result and medication combination with enough records."""
    rows = labelled(Feeds(spark, data_dir).readmission_records).withColumn(
        "combination", combine_key("glucose_test", "diabetes_med")
    )
    grouped = (
        rows.where(F.col("combination").isNotNull())
        .groupBy("combination")
        .agg(F.count(F.lit(1)).alias("records"), (F.avg("label") * 100.0).alias("rate"))
        .where(F.col("records") >= min_records)
    )
    # Ranking a result whose size is the number of glucose x medication values.
    w = Window.orderBy(F.desc("rate"), F.asc("combination"))
    return grouped.withColumn("rate_rank", F.row_number().over(w))


def top_drug_effectiveness(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most prescribed medication names and their mean rated effectiveness."""
    f = Feeds(spark, data_dir)
    meds = f.medications
    top = (
        meds.groupBy("medication_name")
        .agg(F.count(F.lit(1)).alias("prescriptions"))
        .orderBy(F.desc("prescriptions"), F.asc("medication_name"))
        .limit(n)
    )
    scores = f.drug_ratings.select("drug_id", parse_number("Effective").alias("eff"))
    votes = (
        meds.select("medication_id", "medication_name")
        .join(F.broadcast(top.select("medication_name")), "medication_name", "left_semi")
        .join(f.medication_drugs.select("medication_id", "drug_id"), "medication_id")
        .join(scores, "drug_id")
        .groupBy("medication_name")
        .agg(F.avg("eff").alias("mean_effectiveness"))
    )
    w = Window.orderBy(F.desc_nulls_last("mean_effectiveness"), F.asc("medication_name"))
    return (
        top.join(votes, "medication_name", "left")
        .withColumn("effectiveness_rank", F.row_number().over(w))
        .select("medication_name", "prescriptions", "mean_effectiveness", "effectiveness_rank")
    )


def top_drug_categories(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The most frequent drug condition categories."""
    drugs = Feeds(spark, data_dir).drug_ratings
    cats = drugs.select(condition_category(F.coalesce("Condition", F.lit("Unknown"))).alias("condition_category"))
    grouped = cats.groupBy("condition_category").agg(F.count(F.lit(1)).alias("drugs"))
    order = [F.desc("drugs"), F.asc("condition_category")]
    return grouped.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# Reference SQL (DuckDB dialect).
_LABEL = ("CASE WHEN lower(trim(readmitted)) = 'yes' THEN 1 "
          "WHEN lower(trim(readmitted)) = 'no' THEN 0 END")

LAB_TEST_DISTRIBUTION_SQL = """
SELECT 'glucose_test' AS test, glucose_test AS value, COUNT(*) AS records
FROM readmission_records WHERE glucose_test IS NOT NULL GROUP BY glucose_test
UNION ALL
SELECT 'a1c_test', a1c_test, COUNT(*) FROM readmission_records WHERE a1c_test IS NOT NULL GROUP BY a1c_test"""

RATE_BY_LAB_RESULT_SQL = f"""
WITH r AS (SELECT *, {_LABEL} AS label FROM readmission_records)
SELECT 'glucose_test' AS test, glucose_test AS value, COUNT(*) AS records, CAST(SUM(label) AS BIGINT) AS readmissions,
       100.0 * AVG(label) AS rate
FROM r WHERE label IS NOT NULL AND glucose_test IS NOT NULL GROUP BY glucose_test
UNION ALL
SELECT 'a1c_test', a1c_test, COUNT(*), CAST(SUM(label) AS BIGINT), 100.0 * AVG(label)
FROM r WHERE label IS NOT NULL AND a1c_test IS NOT NULL GROUP BY a1c_test"""

MEDICATION_CHANGE_CROSSTAB_SQL = """
WITH r AS (SELECT * FROM readmission_records WHERE diabetes_med IS NOT NULL AND change IS NOT NULL)
SELECT a.diabetes_med, b.change, COUNT(r.record_id) AS records
FROM (SELECT DISTINCT diabetes_med FROM r) a CROSS JOIN (SELECT DISTINCT change FROM r) b
LEFT JOIN r ON r.diabetes_med = a.diabetes_med AND r.change = b.change
GROUP BY a.diabetes_med, b.change"""

MEDICATION_CHANGE_RATE_PIVOT_SQL = f"""
WITH r AS (SELECT *, {_LABEL} AS label FROM readmission_records),
l AS (SELECT * FROM r WHERE label IS NOT NULL AND diabetes_med IS NOT NULL AND change IS NOT NULL)
SELECT a.diabetes_med, b.change, COUNT(l.record_id) AS records, 100.0 * AVG(l.label) AS rate
FROM (SELECT DISTINCT diabetes_med FROM l) a CROSS JOIN (SELECT DISTINCT change FROM l) b
LEFT JOIN l ON l.diabetes_med = a.diabetes_med AND l.change = b.change
GROUP BY a.diabetes_med, b.change"""

GLUCOSE_MEDICATION_RATES_SQL = f"""
WITH r AS (SELECT glucose_test || '_' || diabetes_med AS combination, {_LABEL} AS label
           FROM readmission_records),
g AS (SELECT combination, COUNT(*) AS records, 100.0 * AVG(label) AS rate FROM r
      WHERE label IS NOT NULL AND combination IS NOT NULL GROUP BY combination HAVING COUNT(*) >= 10)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY rate DESC, combination) AS INTEGER) AS rate_rank FROM g"""

TOP_DRUG_EFFECTIVENESS_SQL = """
WITH t AS (SELECT medication_name, COUNT(*) AS prescriptions FROM medications
           GROUP BY medication_name ORDER BY prescriptions DESC, medication_name LIMIT 10),
d AS (SELECT drug_id, CASE WHEN regexp_full_match(trim(Effective), '[+-]?[0-9]+(\\.[0-9]+)?')
                            THEN CAST(trim(Effective) AS DOUBLE) END AS eff FROM drug_ratings),
v AS (SELECT m.medication_name, AVG(d.eff) AS mean_effectiveness
      FROM medications m JOIN medication_drugs b ON b.medication_id = m.medication_id
      JOIN d ON d.drug_id = b.drug_id GROUP BY m.medication_name)
SELECT t.medication_name, t.prescriptions, v.mean_effectiveness,
       CAST(ROW_NUMBER() OVER (ORDER BY v.mean_effectiveness DESC NULLS LAST, t.medication_name) AS INTEGER)
         AS effectiveness_rank
FROM t LEFT JOIN v ON v.medication_name = t.medication_name"""
