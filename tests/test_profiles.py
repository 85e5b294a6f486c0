"""Stay profiles, integrity checks and approximate summaries."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from carepath.plans import approx, integrity, stay_profiles
from tests.oracle import assert_same, duck

CASES = [
    ("stay_history_job", stay_profiles.STAY_HISTORY_SQL),
    ("readmission_gap_histogram", stay_profiles.READMISSION_GAP_HISTOGRAM_SQL),
    ("length_of_stay_mismatches", stay_profiles.LENGTH_OF_STAY_MISMATCHES_SQL),
    ("describe_stay_numbers", stay_profiles.DESCRIBE_STAY_NUMBERS_SQL),
    ("length_of_stay_histogram", stay_profiles.LENGTH_OF_STAY_HISTOGRAM_SQL),
    ("longest_stay_hospitals", stay_profiles.LONGEST_STAY_HOSPITALS_SQL),
    ("top_medical_conditions", stay_profiles.TOP_MEDICAL_CONDITIONS_SQL),
    ("stay_lab_pivot", stay_profiles.STAY_LAB_PIVOT_SQL),
    ("distinct_value_counts", stay_profiles.DISTINCT_VALUE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_match_reference_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    got = getattr(stay_profiles, name)(spark, data_dir)
    assert_same(got, duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_integrity_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    assert_same(integrity.check_table_constraints(spark, data_dir), con,
                integrity.CHECK_TABLE_CONSTRAINTS_SQL)
    assert_same(integrity.find_orphan_rows(spark, data_dir), con, integrity.FIND_ORPHAN_ROWS_SQL)


def test_distinct_counts_and_profile_against_pandas(spark, odd):
    for table in ("patients", "hospital_stays"):
        pdf = pd.read_parquet(f"{odd}/{table}.parquet")
        got = {
            r["column_name"]: r["distinct_values"]
            for r in stay_profiles.distinct_value_counts(spark, odd)
            .where(f"table_name = '{table}'").collect()
        }
        assert got == {c: pdf[c].nunique(dropna=True) for c in pdf.columns}
    prof = stay_profiles.profile_columns(spark, odd).collect()
    pdf = pd.read_parquet(f"{odd}/diagnoses.parquet")
    rows = {r["column_name"]: r for r in prof if r["table_name"] == "diagnoses"}
    for i, c in enumerate(pdf.columns, start=1):
        assert rows[c]["position"] == i
        assert rows[c]["row_count"] == len(pdf)
        assert rows[c]["missing_count"] == int(pdf[c].isna().sum())


def test_exact_quantiles_with_ties_and_wide_range(spark):
    from carepath.operators.quantiles import exact_quantiles, READ_WHOLE
    import numpy as np

    rng = np.random.default_rng(7)
    # Wide dynamic range and many distinct values force range narrowing.
    vals = np.concatenate([rng.normal(0, 1, READ_WHOLE + 500) * 1e6, [1e12, -1e12, 5, 5, 5]])
    df = spark.createDataFrame(pd.DataFrame({"x": vals, "y": np.r_[np.arange(len(vals) - 1) % 4, np.nan]}))
    got = exact_quantiles(df, ["x", "y"], [0.0, 0.25, 0.5, 0.9, 1.0])
    for c in ("x", "y"):
        s = pd.Series(df.select(c).toPandas()[c]).dropna().to_numpy()
        want = np.quantile(s, [0.0, 0.25, 0.5, 0.9, 1.0])
        assert np.allclose(got[c], want, rtol=0, atol=1e-6)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approximate_summaries_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    exact = dict(con.execute(
        "SELECT hospital, COUNT(DISTINCT patient_id) FROM hospital_stays "
        "WHERE hospital IS NOT NULL GROUP BY hospital").fetchall())
    est = {r[0]: r[1] for r in approx.approx_distinct_patients_by_hospital(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for h, n in exact.items():
        if n < 100:
            assert est[h] == n
        else:
            assert abs(est[h] - n) <= 0.05 * n

    lengths = sorted(x for (x,) in con.execute(
        "SELECT date_diff('day', admission_date, discharge_date) FROM "
        "(SELECT DISTINCT * FROM hospital_stays) WHERE discharge_date IS NOT NULL").fetchall())
    n = len(lengths)
    for q, v in approx.approx_length_of_stay_quantiles(spark, data_dir).collect():
        below = sum(1 for x in lengths if x < v) / n
        at_or_below = sum(1 for x in lengths if x <= v) / n
        assert below <= q + 0.01 and at_or_below >= q - 0.01

    counts = dict(con.execute("SELECT icd_code, COUNT(*) FROM diagnoses GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = dict(approx.approx_frequent_diagnosis_codes(spark, data_dir).collect())
    for code, c in counts.items():
        if c >= 0.01 * total:
            assert code in got
        if c < 0.009 * total:
            assert code not in got
    for code, e in got.items():
        assert abs(e - counts[code]) <= math.ceil(0.001 * total)
