"""Cleaning of the three analysis feeds: stays, diabetes encounter records, drug ratings.

Each cleaner is a DataFrame function returning the cleaned frame and an audit
(rows before and after, cells filled per column, steps applied).  Imputation
statistics are exact (see ``operators.quantiles``) and computed in one pass
for all columns of a kind; only the statistics reach the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.values import (
    CONDITION_RULES,
    RELEASE_SUFFIXES,
    condition_category,
    generic_name,
    parse_number,
)
from carepath.operators.history import stay_history
from carepath.operators.quantiles import impute_median, impute_mode, standardize
from carepath.sources import snapshots
from carepath.sources.tables import Feeds, distinct_stays, run_dir, written

STAY_NUMERIC = ["length_of_stay", "n_outpatient", "n_inpatient", "n_emergency", "billing_amount"]
STAY_TEXT = [
    "admission_type", "discharge_disposition", "admission_source", "room_number",
    "hospital", "medical_condition",
]
CLEAN_STAY_COLUMNS = [
    "stay_id", "patient_id", "admission_date", "discharge_date", *STAY_NUMERIC[:4],
    "admission_type", "discharge_disposition", "admission_source", "room_number",
    "billing_amount", "hospital", "medical_condition", "is_readmission", "previous_stay_id",
    "previous_admission_date", "previous_discharge_date", "days_since_last_discharge",
]

RECORD_NUMERIC = [
    "time_in_hospital", "n_lab_procedures", "n_procedures", "n_medications",
    "n_outpatient", "n_inpatient", "n_emergency",
]
RECORD_TEXT = [
    "age", "medical_specialty", "diag_1", "diag_2", "diag_3", "glucose_test",
    "a1c_test", "change", "diabetes_med", "readmitted",
]
# Text columns with fewer distinct values than this get a label encoding.
ENCODE_BELOW = 10

DRUG_SCORES = ["Reviews", "Effective", "EaseOfUse", "Satisfaction"]
DRUG_TEXT = ["Drug", "Condition", "Indication", "Type", "Information"]
RATING_SCORES = ["Effective", "EaseOfUse", "Satisfaction"]
# Weights of the composite drug score.
COMPOSITE_WEIGHTS = {"Effective": 0.5, "EaseOfUse": 0.2, "Satisfaction": 0.3}


@dataclass
class Audit:
    name: str
    rows_before: int = 0
    rows_after: int = 0
    filled: dict = field(default_factory=dict)
    steps: list = field(default_factory=list)

    def records(self) -> list[dict]:
        return [
            {
                "dataset": self.name,
                "rows_before": self.rows_before,
                "rows_after": self.rows_after,
                "cells_filled": self.filled,
                "steps": self.steps,
            }
        ]


def _null_counts(df: DataFrame, cols) -> dict:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def clean_stays(stays: DataFrame) -> tuple[DataFrame, Audit]:
    """One row per stay_id; numbers take the exact median, text the mode; history added.

    Keys and dates are never imputed.
    """
    audit = Audit("hospital_stays")
    base = written(distinct_stays(stays), "distinct-stays")
    audit.rows_before = stays.count()
    audit.steps.append("dropped repeated stay rows")
    audit.filled = _null_counts(base, STAY_NUMERIC + STAY_TEXT)
    filled, _ = impute_median(base, STAY_NUMERIC)
    audit.steps.append("filled missing numbers with the exact median")
    filled, _ = impute_mode(filled, STAY_TEXT)
    audit.steps.append("filled missing text with the most frequent value")
    out = stay_history(filled).select(*CLEAN_STAY_COLUMNS)
    audit.steps.append("added readmission history")
    audit.rows_after = base.count()
    return out, audit


def clean_readmission_records(records: DataFrame) -> tuple[DataFrame, Audit]:
    """Impute numbers (exact median, to double) and text (mode), then label-encode
    text columns with fewer than ENCODE_BELOW distinct values."""
    audit = Audit("readmission_records")
    audit.rows_before = audit.rows_after = records.count()
    text = [c for c in RECORD_TEXT if c in records.columns]
    numeric = [c for c in RECORD_NUMERIC if c in records.columns]
    audit.filled = _null_counts(records, numeric + text)
    filled, _ = impute_median(records, numeric)
    filled, _ = impute_mode(filled, text)
    audit.steps += ["filled missing numbers with the exact median",
                    "filled missing text with the most frequent value"]
    out = label_encode(filled, text, ENCODE_BELOW)
    audit.steps.append(f"label-encoded text columns with fewer than {ENCODE_BELOW} values")
    return out, audit


def small_vocabularies(df: DataFrame, cols, below: int) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values of each column that has fewer than ``below``."""
    packed = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
    pairs = df.select(F.inline(packed)).where(F.col("v").isNotNull()).distinct()
    sizes = pairs.groupBy("c").agg(F.count(F.lit(1)).alias("n"))
    small = sizes.where(F.col("n") < below).select("c")
    vocab: dict[str, list[str]] = {c: [] for c in cols if c in {r["c"] for r in small.collect()}}
    for r in pairs.join(F.broadcast(small), "c").collect():
        vocab[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in vocab.items()}


def label_encode(df: DataFrame, cols, below: int = ENCODE_BELOW) -> DataFrame:
    """Adds ``<col>_encoded``: zero-based rank of the value among the column's
    distinct values in binary order; NULL everywhere when the column has
    ``below`` or more distinct values."""
    vocab = small_vocabularies(df, cols, below)
    exprs = {}
    for c in cols:
        values = vocab.get(c)
        if values is None:
            exprs[f"{c}_encoded"] = F.lit(None).cast("int")
        else:
            m = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
            exprs[f"{c}_encoded"] = m[F.col(c)].cast("int")
    return df.withColumns(exprs)


def clean_drug_ratings(drugs: DataFrame) -> tuple[DataFrame, Audit]:
    """Scores parsed (regex-guarded), median-filled and z-scored; text mode-filled."""
    audit = Audit("drug_ratings")
    parsed = drugs.withColumns({c: parse_number(c) for c in DRUG_SCORES})
    audit.rows_before = audit.rows_after = parsed.count()
    audit.filled = _null_counts(parsed, DRUG_SCORES + DRUG_TEXT)
    out, _ = impute_median(parsed, DRUG_SCORES)
    out, _ = impute_mode(out, DRUG_TEXT)
    out, _ = standardize(out, DRUG_SCORES)
    audit.steps += ["parsed scores as numbers", "filled missing scores with the exact median",
                    "filled missing text with the most frequent value",
                    "standardised scores (population deviation)"]
    return out.select("drug_id", "Drug", "Condition", "Indication", "Type", *DRUG_SCORES,
                      "Information"), audit


def enrich_drug_ratings(drugs: DataFrame) -> DataFrame:
    """Scored drugs: 0-100 scale, composite score, condition category, generic
    name and the mean effectiveness of that generic name."""
    base = drugs.fillna("Unknown", ["Drug", "Condition", "Type"]).withColumns(
        {c: parse_number(c) for c in DRUG_SCORES}
    )
    filled, _ = impute_median(base, DRUG_SCORES)
    maxima = filled.agg(*[F.max(c).alias(c) for c in RATING_SCORES]).first()
    scaled = filled.withColumns(
        {
            c: F.col(c) / 10 * 100
            for c in RATING_SCORES
            if maxima[c] is not None and maxima[c] <= 10
        }
    )
    scored = scaled.withColumns(
        {
            "composite_score": sum(F.col(c) * w for c, w in COMPOSITE_WEIGHTS.items()),
            "condition_category": condition_category("Condition"),
            "generic_name": generic_name("Drug", "Type"),
        }
    )
    means = scored.groupBy("generic_name").agg(F.avg("Effective").alias("avg_drug_effectiveness"))
    return scored.join(means, "generic_name", "left").select(
        "drug_id", "Drug", "Condition", "Type", "Reviews", "Effective", "EaseOfUse",
        "Satisfaction", "composite_score", "condition_category", "generic_name",
        "avg_drug_effectiveness",
    )


def _write_clean(spark: SparkSession, df: DataFrame, audit: Audit, name: str,
                 out_root: str | None, at: dt.datetime | None) -> DataFrame:
    """Write the cleaned snapshot and its audit; return the snapshot as read back."""
    out_root = out_root or run_dir(spark, "processed")
    at = at or dt.datetime.now().replace(microsecond=0)
    path = snapshots.write_snapshot(df, out_root, name, at)
    snapshots.write_records(spark, audit.records(),
                            f"{out_root}/{snapshots.snapshot_name(name + '_audit', at)}")
    return spark.read.parquet(path)


def clean_stays_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                    at: dt.datetime | None = None) -> DataFrame:
    df, audit = clean_stays(Feeds(spark, data_dir).hospital_stays)
    return _write_clean(spark, df, audit, "hospital_stays_clean", out_root, at)


def clean_readmission_records_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                                  at: dt.datetime | None = None) -> DataFrame:
    df, audit = clean_readmission_records(Feeds(spark, data_dir).readmission_records)
    return _write_clean(spark, df, audit, "readmission_records_clean", out_root, at)


def clean_drug_ratings_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                           at: dt.datetime | None = None) -> DataFrame:
    df, audit = clean_drug_ratings(Feeds(spark, data_dir).drug_ratings)
    return _write_clean(spark, df, audit, "drug_ratings_clean", out_root, at)


def enrich_drug_ratings_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                            at: dt.datetime | None = None) -> DataFrame:
    """Enriched drugs, written beside the cleaned drug snapshot.

    Without ``out_root`` the output folder is new, so the cleaned snapshot is written there too.
    """
    at = at or dt.datetime.now().replace(microsecond=0)
    if out_root is None:
        out_root = run_dir(spark, "processed")
        clean_drug_ratings_job(spark, data_dir, out_root, at)
    path = snapshots.write_snapshot(
        enrich_drug_ratings(Feeds(spark, data_dir).drug_ratings), out_root, "drug_ratings_enriched", at
    )
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) for the cleaners.
_NUM_SQL = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim({c}) AS DOUBLE) END"


def _mode_sql(table: str, c: str) -> str:
    return (f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY COUNT(*) DESC, {c} LIMIT 1)")


def _clean_stays_sql() -> str:
    fills = ", ".join(
        [f"COALESCE(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM s)) AS {c}"
         for c in STAY_NUMERIC]
        + [f"COALESCE({c}, {_mode_sql('s', c)}) AS {c}" for c in STAY_TEXT]
    )
    return f"""
WITH s AS (SELECT DISTINCT * FROM hospital_stays),
f AS (SELECT stay_id, patient_id, admission_date, discharge_date, {fills} FROM s),
h AS (SELECT f.*, ROW_NUMBER() OVER w > 1 AS is_readmission,
             LAG(stay_id) OVER w AS previous_stay_id,
             LAG(admission_date) OVER w AS previous_admission_date,
             LAG(discharge_date) OVER w AS previous_discharge_date
      FROM f WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, stay_id))
SELECT {", ".join(CLEAN_STAY_COLUMNS[:-1])},
       CAST(date_diff('day', previous_discharge_date, admission_date) AS INTEGER) AS days_since_last_discharge
FROM h"""


def _clean_records_sql() -> str:
    fills = ", ".join(
        [f"COALESCE(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM readmission_records)) AS {c}"
         for c in RECORD_NUMERIC]
        + [f"COALESCE({c}, {_mode_sql('readmission_records', c)}) AS {c}" for c in RECORD_TEXT]
    )
    enc = ", ".join(
        f"CASE WHEN (SELECT COUNT(DISTINCT {c}) FROM f) < {ENCODE_BELOW} "
        f"THEN CAST(DENSE_RANK() OVER (ORDER BY {c}) - 1 AS INTEGER) END AS {c}_encoded"
        for c in RECORD_TEXT
    )
    cols = ["record_id", "patient_id", "age", *RECORD_NUMERIC, *RECORD_TEXT[1:]]
    return f"""
WITH f AS (SELECT record_id, patient_id, {fills} FROM readmission_records)
SELECT {", ".join(cols)}, {enc} FROM f"""


def _clean_drugs_sql() -> str:
    parsed = ", ".join(f"{_NUM_SQL.format(c=c)} AS {c}" for c in DRUG_SCORES)
    fills = ", ".join(
        [f"COALESCE({c}, (SELECT median({c}) FROM p)) AS {c}" for c in DRUG_SCORES]
        + [f"COALESCE({c}, {_mode_sql('drug_ratings', c)}) AS {c}" for c in DRUG_TEXT]
    )
    z = ", ".join(
        f"CASE WHEN (SELECT stddev_pop({c}) FROM f) > 0 THEN ({c} - (SELECT AVG({c}) FROM f)) / "
        f"(SELECT stddev_pop({c}) FROM f) ELSE 0.0 END AS {c}"
        for c in DRUG_SCORES
    )
    return f"""
WITH p AS (SELECT drug_id, {", ".join(DRUG_TEXT)}, {parsed} FROM drug_ratings),
f AS (SELECT drug_id, {fills} FROM p)
SELECT drug_id, Drug, Condition, Indication, Type, {z}, Information FROM f"""


def _enrich_sql() -> str:
    parsed = ", ".join(f"{_NUM_SQL.format(c=c)} AS {c}" for c in DRUG_SCORES)
    fills = ", ".join(f"COALESCE({c}, (SELECT median({c}) FROM p)) AS {c}" for c in DRUG_SCORES)
    scaled = ", ".join(
        f"CASE WHEN (SELECT MAX({c}) FROM f) <= 10 THEN {c} / 10 * 100 ELSE {c} END AS {c}"
        for c in RATING_SCORES
    )
    cat = "split_part(Condition, ',', 1)"
    rules = "CASE " + " ".join(
        f"WHEN {' OR '.join(f'contains(lower(Condition), {chr(39)}{w}{chr(39)})' for w in words)} THEN '{category}'"
        for category, words in reversed(CONDITION_RULES)
    ) + f" ELSE {cat} END"
    generic = "lower(Drug)"
    for s in RELEASE_SUFFIXES:
        generic = f"replace({generic}, '{s}', '')"
    return f"""
WITH p AS (SELECT drug_id, COALESCE(Drug, 'Unknown') AS Drug, COALESCE(Condition, 'Unknown') AS Condition,
                  COALESCE(Type, 'Unknown') AS Type, {parsed} FROM drug_ratings),
f AS (SELECT drug_id, Drug, Condition, Type, {fills} FROM p),
sc AS (SELECT drug_id, Drug, Condition, Type, Reviews, {scaled} FROM f),
e AS (SELECT *, 0.5 * Effective + 0.2 * EaseOfUse + 0.3 * Satisfaction AS composite_score,
             {rules} AS condition_category,
             CASE WHEN lower(Type) = 'generic' THEN lower(Drug) ELSE {generic} END AS generic_name
      FROM sc)
SELECT *, AVG(Effective) OVER (PARTITION BY generic_name) AS avg_drug_effectiveness FROM e"""



CLEAN_STAYS_SQL = _clean_stays_sql()
CLEAN_READMISSION_RECORDS_SQL = _clean_records_sql()
CLEAN_DRUG_RATINGS_SQL = _clean_drugs_sql()
ENRICH_DRUG_RATINGS_SQL = _enrich_sql()
