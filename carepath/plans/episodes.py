"""Care episodes: overlapping stays and same-day transfers of a patient joined into one stretch of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.values import days_between
from carepath.sources.tables import Feeds, distinct_stays

RETURN_DAYS = 30


def episodes(stays: DataFrame) -> DataFrame:
    """One row per episode of ``stays`` (one row per stay_id).

    A stay covers the days from admission to discharge, both included, or only
    its admission day if the discharge is missing or earlier.  Stays that share
    a day, directly or through others, form one episode.

    Stays are first reduced to one row per patient and admission day with the
    last day covered from there.  Windows run on these rows, of which a
    patient has no more than the calendar has days, however many stays there are.
    """
    last_day = F.greatest("admission_date", F.coalesce("discharge_date", "admission_date"))
    days = stays.groupBy("patient_id", "admission_date").agg(F.max(last_day).alias("last_day"), F.count("*").alias("stays"))
    by_day = Window.partitionBy("patient_id").orderBy("admission_date")
    covered = F.max("last_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("admission_date") > covered).cast("int"), F.lit(1))
    found = (
        days.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(by_day))
        .groupBy("patient_id", "episode")
        .agg(F.min("admission_date").alias("episode_start"), F.max("last_day").alias("episode_end"), F.sum("stays").alias("stays"))
    )
    previous = F.lag("episode_end").over(Window.partitionBy("patient_id").orderBy("episode"))
    return found.withColumn("days_since_previous", days_between("episode_start", previous)).select(
        "patient_id", "episode_start", "episode_end", "stays", "days_since_previous",
        F.coalesce(F.col("days_since_previous") <= RETURN_DAYS, F.lit(False)).alias("is_30day_return"),
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of all patients, with the true 30-day returns between them.

    A transfer between wards or hospitals looks like a readmission when single
    stays are compared; between episodes only real returns are left.
    """
    return episodes(distinct_stays(Feeds(spark, data_dir).hospital_stays, "patient_id", "admission_date", "discharge_date"))


CARE_EPISODES_SQL = """
WITH s AS (
  SELECT DISTINCT stay_id, patient_id, admission_date AS first_day,
         greatest(admission_date, coalesce(discharge_date, admission_date)) AS last_day
  FROM hospital_stays),
c AS (SELECT *, max(last_day) OVER (PARTITION BY patient_id ORDER BY first_day, stay_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM s),
n AS (SELECT *, sum(CASE WHEN first_day <= covered THEN 0 ELSE 1 END)
                OVER (PARTITION BY patient_id ORDER BY first_day, stay_id) AS episode FROM c),
e AS (SELECT patient_id, min(first_day) AS episode_start, max(last_day) AS episode_end, count(*) AS stays
      FROM n GROUP BY patient_id, episode),
g AS (SELECT *, date_diff('day', lag(episode_end) OVER (PARTITION BY patient_id ORDER BY episode_start), episode_start)
                AS days_since_previous FROM e)
SELECT *, coalesce(days_since_previous <= 30, false) AS is_30day_return FROM g"""
