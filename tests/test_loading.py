"""Loading jobs against reference SQL with a fixed run time."""

from __future__ import annotations

import datetime as dt

import pytest

from carepath.plans import loading
from carepath.sources.tables import read_table
from tests.oracle import duck, normalise

AT = dt.datetime(2025, 6, 1, 12, 0, 0)


def _same(df, con, sql):
    expected = con.execute(sql, {"at": AT}).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert normalise(got) == normalise(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loading_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    pats = read_table(spark, data_dir, "patients")
    res = loading.upsert_patients(pats, read_table(spark, data_dir, "patient_updates"), AT)
    _same(res.table, con, loading.UPSERT_PATIENTS_SQL)
    stays = loading.load_stays(read_table(spark, data_dir, "hospital_stays"), pats, AT)
    _same(stays.table, con, loading.LOAD_STAYS_SQL)
    diags = loading.load_diagnoses(read_table(spark, data_dir, "diagnoses"), stays.table, AT)
    _same(diags.table, con, loading.LOAD_DIAGNOSES_SQL)


def test_upsert_twice_changes_nothing(spark, odd):
    pats = read_table(spark, odd, "patients")
    updates = read_table(spark, odd, "patient_updates")
    once = loading.upsert_patients(pats, updates, AT).table.persist()
    later = AT + dt.timedelta(days=1)
    twice = loading.upsert_patients(once, updates, later)
    assert twice.inserted == 0
    assert twice.table.exceptAll(once).count() == 0 and once.exceptAll(twice.table).count() == 0


def test_upsert_rules_on_made_up_rows(spark):
    # Made-up register and change feed for the test.
    reg = spark.createDataFrame(
        [("P1", "Ann", 40, "F", None, None, None, None, None, "A", "12345",
          dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1))],
        "patient_id string, patient_name string, age int, gender string, blood_type string, "
        "race string, marital_status string, language string, socioeconomic_status string, "
        "insurance_type string, zip_code string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    t0 = dt.datetime(2024, 1, 1)
    feed = spark.createDataFrame(
        [
            (1, 1, t0, "P1", "Ann", 41, "F", None, None, None, None, None, "A", "12345"),
            (2, 1, t0, "P1", None, 42, "F", None, None, None, None, None, "A", "12345"),
            (2, 1, t0, "P1", None, 42, "F", None, None, None, None, None, "A", "12345"),
            (3, 2, t0, "P2", "Bob", 30, "M", None, None, None, None, None, "B", "9"),
            (4, 2, t0, "P3", "Cy", None, "M", None, None, None, None, None, "B", "9"),
            (5, 3, t0, "P4", "Di", 50, "F", None, None, None, None, None, "C", "1"),
        ],
        "update_id long, batch_id long, received_at timestamp_ntz, patient_id string, "
        "patient_name string, age int, gender string, blood_type string, race string, "
        "marital_status string, language string, socioeconomic_status string, insurance string, "
        "zipcode string",
    )
    res = loading.upsert_patients(reg, feed, AT)
    rows = {r["patient_id"]: r for r in res.table.collect()}
    # Batch 2 has a NULL age, so P2 and P3 are rejected with it.
    assert set(rows) == {"P1", "P4"}
    assert rows["P1"]["age"] == 42 and rows["P1"]["patient_name"] is None
    assert rows["P1"]["created_at"] == dt.datetime(2020, 1, 1) and rows["P1"]["updated_at"] == AT
    assert rows["P4"]["created_at"] == AT
    assert res.processed == 5 and res.rejected == 2 and res.inserted == 1


def test_load_warehouse_report(spark, sf001, scratch_dir):
    report = {r["table_name"]: r for r in loading.load_warehouse(spark, sf001, scratch_dir, AT).collect()}
    assert set(report) == {"patients", "hospital_stays", "diagnoses", "total"}
    for k in ("rows_processed", "rows_inserted", "rows_rejected"):
        assert report["total"][k] == sum(report[t][k] for t in ("patients", "hospital_stays", "diagnoses"))
    stays = read_table(spark, sf001, "hospital_stays").dropDuplicates(["stay_id"]).count()
    assert report["hospital_stays"]["rows_processed"] == stays


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merge_matches_reference_sql(spark, request, folder):
    from carepath.plans import transform_job
    from tests.oracle import assert_same

    data_dir = request.getfixturevalue(folder)
    assert_same(transform_job.merge_stays_with_readmissions(spark, data_dir), duck(data_dir),
                transform_job.MERGE_STAYS_WITH_READMISSIONS_SQL)


def test_features_and_transform_job(spark, sf001, scratch_dir):
    from carepath.plans import transform_job

    feats = transform_job.build_stay_features(spark, sf001)
    assert "age_los_interaction" in feats.columns and "readmitted_30_days" in feats.columns
    rows = feats.select("hospital", "one_hot").collect()
    smallest = min(r.hospital for r in rows if r.hospital is not None)
    for r in rows:
        own = {k: v for k, v in r.one_hot.items() if k.startswith("hospital_")}
        assert own == ({} if r.hospital in (None, smallest) else {f"hospital_{r.hospital}": 1})
    audit = transform_job.run_transform(spark, sf001, out_root=scratch_dir + "/out", at=AT).collect()
    assert {r["dataset"] for r in audit} >= {"hospital_stays", "merged_data", "ml_features"}


def test_wide_text_columns_keep_all_indicators(spark):
    from carepath.plans import transform_job

    rows = [(f"v{i:04}", "a", f"p{i}") for i in range(1000)] + [(None, "b", "p")]
    found = transform_job.one_hot_columns(spark.createDataFrame(rows, "hospital string, gender string, patient_id string")).collect()
    assert [r.one_hot for r in found] == [{}] + [{f"hospital_v{i:04}": 1} for i in range(1, 1000)] + [{}]


def test_smallest_values_of_text_columns_with_many_values(spark):
    from carepath.plans import transform_job

    rows = [("b", "x", None), ("a", "y", None), ("c", None, None), ("a", "x", None), (None, "y", None)] * 3
    df = spark.createDataFrame(rows, "hospital string, gender string, race string")
    assert transform_job.smallest_values(df, df.columns, above=2) == {"hospital": "a"}
    assert transform_job.smallest_values(df, df.columns, above=1) == {"hospital": "a", "gender": "x"}
    assert transform_job.smallest_values(df, [], above=1) == {}
