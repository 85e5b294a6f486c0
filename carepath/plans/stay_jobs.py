"""Jobs over the stay-level views, each taking (spark, data_dir).

``data_dir`` holds the feeds as ``<name>.parquet``.  Each job builds the view it
needs lazily and returns the report DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.plans import reports, views
from carepath.sources.tables import Feeds


def basic_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic readmission view over the feeds of ``data_dir``."""
    f = Feeds(spark, data_dir)
    return views.readmission_analysis(
        f.patients, f.hospital_stays, f.diagnoses, f.comorbidities, f.medications, f.procedures
    )


def wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide readmission view over the feeds of ``data_dir``."""
    f = Feeds(spark, data_dir)
    return views.comprehensive_readmission_analysis(
        f.patients,
        f.hospital_stays,
        f.diagnoses,
        f.comorbidities,
        f.medications,
        f.procedures,
        f.lab_results,
        f.medication_drugs,
        f.drug_ratings,
    )


def readmission_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic view, registered as ``readmission_analysis``."""
    return views.register_view(basic_view(spark, data_dir), "readmission_analysis")


def comprehensive_readmission_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide view, registered as ``comprehensive_readmission_analysis``."""
    return views.register_view(wide_view(spark, data_dir), "comprehensive_readmission_analysis")


def readmission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall 30-day rate, its complement, patients, stays and readmissions."""
    return reports.readmission_summary(basic_view(spark, data_dir))


def rate_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day rate per age group, all six groups present."""
    return reports.rate_by_age_group(basic_view(spark, data_dir))


def rate_by_gender_and_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day rate per gender value and per race value, in long form."""
    return reports.rate_by_gender_and_race(basic_view(spark, data_dir))


def rate_by_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day rate per band of the stored length of stay, all six bands present."""
    return reports.rate_by_length_of_stay(basic_view(spark, data_dir))


def rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day rate per calendar month of admission."""
    return reports.rate_by_month(basic_view(spark, data_dir))


def rate_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonality: 30-day rate per month of the year, all twelve months present."""
    return reports.rate_by_month_of_year(basic_view(spark, data_dir))


def readmission_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day rates for every grouping set of gender, race, insurance and age group."""
    return reports.readmission_rate_cube(basic_view(spark, data_dir))


def top_diagnosis_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day rates of the ten most frequent primary diagnoses, ranked by rate."""
    return reports.top_diagnosis_rates(basic_view(spark, data_dir))


def stay_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between the numeric view columns, lower triangle."""
    return reports.correlation_matrix(basic_view(spark, data_dir))


def rate_by_effectiveness_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day rate over five equal-width bins of mean medication effectiveness."""
    return reports.rate_by_effectiveness_bin(wide_view(spark, data_dir))
