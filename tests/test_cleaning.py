"""Cleaners against their reference SQL, plus snapshot round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from carepath.plans import cleaning
from carepath.sources import snapshots
from carepath.sources.tables import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cleaners_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    stays, audit = cleaning.clean_stays(read_table(spark, data_dir, "hospital_stays"))
    assert_same(stays, con, cleaning.CLEAN_STAYS_SQL)
    assert audit.rows_after <= audit.rows_before
    records, _ = cleaning.clean_readmission_records(read_table(spark, data_dir, "readmission_records"))
    assert_same(records, con, cleaning.CLEAN_READMISSION_RECORDS_SQL)
    drugs, _ = cleaning.clean_drug_ratings(read_table(spark, data_dir, "drug_ratings"))
    assert_same(drugs, con, cleaning.CLEAN_DRUG_RATINGS_SQL)
    enriched = cleaning.enrich_drug_ratings(read_table(spark, data_dir, "drug_ratings"))
    assert_same(enriched, con, cleaning.ENRICH_DRUG_RATINGS_SQL)


def test_drug_text_rules(spark):
    from carepath.functions.values import condition_category, generic_name

    rows = [
        ("Diabetes, nerve pain", "Metformin ER", "RX"),
        ("Heartburn", "Metformin ER", "Generic"),
        ("Asthma, acute", "Advair HCT XR", "generic"),
        ("Migraine, chronic", "Tylenol", None),
    ]
    df = spark.createDataFrame(rows, "c string, d string, t string")
    got = df.select(condition_category("c").alias("cat"), generic_name("d", "t").alias("g")).collect()
    # 'pain' is the last matching group; 'heartburn' contains 'heart'.
    assert [r["cat"] for r in got] == ["pain", "heart", "respiratory", "Migraine"]
    assert [r["g"] for r in got] == ["metformin", "metformin er", "advair hct xr", "tylenol"]


def test_enriched_drugs_lie_beside_the_cleaned_ones(spark, sf001):
    enriched = cleaning.enrich_drug_ratings_job(spark, sf001)
    root = os.path.dirname(os.path.dirname(enriched.inputFiles()[0]))
    assert len(snapshots.list_snapshots(spark, root, "drug_ratings_clean")) == 1


def test_snapshots_keep_older_and_read_latest(spark, sf001, scratch_dir):
    t1 = dt.datetime(2024, 1, 2, 3, 4, 5)
    t2 = dt.datetime(2024, 1, 2, 3, 4, 6)
    first = snapshots.stage_raw_feeds(spark, sf001, scratch_dir, t1).collect()
    second = snapshots.stage_raw_feeds(spark, sf001, scratch_dir, t2).collect()
    src = read_table(spark, sf001, "hospital_stays")
    assert {r["feed"]: r["rows"] for r in first}["hospital_stays"] == src.count()
    assert snapshots.list_snapshots(spark, scratch_dir, "hospital_stays") == [
        "hospital_stays_20240102_030405", "hospital_stays_20240102_030406"]
    latest = snapshots.read_latest(spark, scratch_dir, "hospital_stays")
    assert latest.schema == src.schema
    assert latest.exceptAll(src).count() == 0 and src.exceptAll(latest).count() == 0
    assert second[0]["snapshot"] == "hospital_stays_20240102_030406"
    with pytest.raises(Exception):
        snapshots.stage_raw_feeds(spark, sf001, scratch_dir, t1)


def test_small_operators(spark, scratch_dir):
    from carepath.operators import prep
    from carepath.sources import io

    # Made-up CSV with every missing-value spelling.
    path = f"{scratch_dir}/feed.csv"
    with open(path, "w") as fh:
        fh.write('id,score,when,name\n1,4.5,2024-01-02,"a, b"\n2,NA,N/A,None\n3,null,,NaN\n4,7,2024-02-03,x\n')
    df = io.read_csv(spark, path)
    assert dict(df.dtypes) == {"id": "bigint", "score": "double", "when": "date", "name": "string"}
    assert df.where("score IS NULL").count() == 2 and df.where("name IS NULL").count() == 2
    dates = spark.createDataFrame([("2024-01-02", "2024-01-05"), ("bad", "2024-02-01")],
                                  "admission_date string, discharge_date string")
    parsed = prep.parse_dates(dates)
    assert dict(parsed.dtypes) == {"admission_date": "string", "discharge_date": "date"}
    keyed = prep.fill_keys_and_defaults(spark.createDataFrame([("S1", "E11", None)], "stay_id string, icd_code string, is_primary boolean"),
                                        "diagnosis_id", ["stay_id", "icd_code"], {"is_primary": False}).first()
    assert len(keyed["diagnosis_id"]) == 20 and keyed["is_primary"] is False
    top = prep.keep_top_groups(spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("c",)], "v string"), "v", 2)
    assert sorted(r[0] for r in top.collect()) == ["a", "a", "c", "c"]
    old = spark.createDataFrame([("P1", 40, "F")], "patient_id string, age int, gender string")
    evolved = io.evolve_schema(old, "patients")
    assert evolved.columns[1] == "patient_name" and evolved.first()["patient_name"] is None
    io.write_table(old, "patients", f"{scratch_dir}/patients")
    assert spark.read.parquet(f"{scratch_dir}/patients").columns == evolved.columns
    assert io.read_first_available(spark, [("table", "no_such_table"), ("parquet", f"{scratch_dir}/patients")]).count() == 1


def test_parameterised_sql(spark):
    from carepath.sources import io

    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").createOrReplaceTempView("sql_params_check")
    assert io.read_sql(spark, "SELECT v FROM sql_params_check WHERE k = :k", k=2).first()[0] == "b"
