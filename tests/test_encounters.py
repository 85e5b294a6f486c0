"""Encounter, drug and facility reports against reference SQL."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from carepath.functions.values import CONDITION_RULES
from carepath.plans import encounters, facilities
from tests.oracle import assert_same, duck

CASES = [
    (encounters, "lab_test_distribution", encounters.LAB_TEST_DISTRIBUTION_SQL),
    (encounters, "rate_by_lab_result", encounters.RATE_BY_LAB_RESULT_SQL),
    (encounters, "medication_change_crosstab", encounters.MEDICATION_CHANGE_CROSSTAB_SQL),
    (encounters, "medication_change_rate_pivot", encounters.MEDICATION_CHANGE_RATE_PIVOT_SQL),
    (encounters, "glucose_medication_rates", encounters.GLUCOSE_MEDICATION_RATES_SQL),
    (encounters, "top_drug_effectiveness", encounters.TOP_DRUG_EFFECTIVENESS_SQL),
    (facilities, "state_excess_readmission_summary", facilities.STATE_EXCESS_READMISSION_SUMMARY_SQL),
    (facilities, "hospital_vs_benchmark", facilities.HOSPITAL_VS_BENCHMARK_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_reference_sql(spark, request, folder, mod, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(mod, name)(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_facility_ingest(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    got = facilities.ingest_facility_json(spark, data_dir, out_root=scratch_dir)
    assert_same(got, duck(data_dir), facilities.INGEST_FACILITY_JSON_SQL)


def test_count_too_large_for_its_column_is_null(spark):
    # Made-up response.
    payload = '{"results": [{"facility_id": "1", "measure_name": "m", "number_of_discharges": "99999999999", "number_of_readmissions": "7"}]}'
    page = spark.createDataFrame([(1, payload)], "response_id long, payload string")
    row = facilities.parse_facility_pages(page).first()
    assert (row["number_of_discharges"], row["number_of_readmissions"]) == (None, 7)


def _category(condition: str) -> str:
    low = condition.lower()
    cat = condition.split(",")[0]
    for name, words in CONDITION_RULES:
        if any(w in low for w in words):
            cat = name
    return cat


def test_top_drug_categories_brute_force(spark, odd):
    pdf = pd.read_parquet(f"{odd}/drug_ratings.parquet")
    counts = Counter(_category(c if c is not None else "Unknown") for c in pdf["Condition"])
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:5]
    got = encounters.top_drug_categories(spark, odd).orderBy("rank").collect()
    assert [(r[0], r[1]) for r in got] == want
    assert [r[2] for r in got] == list(range(1, len(want) + 1))


@pytest.mark.parametrize("name,sql", [
    ("readmission_rate_by_hospital", "READMISSION_RATE_BY_HOSPITAL_SQL"),
    ("billing_by_readmission", "BILLING_BY_READMISSION_SQL"),
    ("repeat_readmitters", "REPEAT_READMITTERS_SQL"),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_extra_reports_match_reference_sql(spark, request, folder, name, sql):
    from carepath.plans import extra_reports

    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(extra_reports, name)(spark, data_dir), duck(data_dir), getattr(extra_reports, sql))
