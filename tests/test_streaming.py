"""Streaming jobs: final results equal their batch counterparts, also across a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carepath.operators.history import stay_history, thirty_day_labels
from carepath.plans import loading
from carepath.sources.tables import read_table
from carepath.streaming import jobs


def _land(df, folder, chunks=6):
    ranged = df.repartitionByRange(chunks, "received_at", df.columns[0]).withColumn(
        "_c", F.spark_partition_id()).persist()
    parts = sorted(r[0] for r in ranged.select("_c").distinct().collect())
    paths = []
    for i in parts:
        p = f"{folder}/arrival_{i:04d}"
        ranged.where(F.col("_c") == i).drop("_c").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _same(a, b):
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.select(*a.columns).collect()), key=key)


@pytest.fixture()
def stays_landing(spark, odd, scratch_dir):
    _land(read_table(spark, odd, "hospital_stays"), f"{scratch_dir}/landing")
    return scratch_dir


def test_stay_ingest_equals_distinct_rows(spark, odd, stays_landing):
    d = stays_landing
    got = jobs.stay_ingest(spark, f"{d}/landing/*", f"{d}/out", f"{d}/ckpt")
    _same(got, read_table(spark, odd, "hospital_stays").distinct())


def test_alerts_and_daily_counts_equal_batch(spark, odd, stays_landing):
    d = stays_landing
    stays = read_table(spark, odd, "hospital_stays").dropDuplicates(["stay_id"])
    alerts = jobs.readmission_alerts(spark, f"{d}/landing/*", f"{d}/alerts", f"{d}/ck1")
    want = (thirty_day_labels(stay_history(stays)).where("readmitted_30_days")
            .select("stay_id", "patient_id", "previous_stay_id", "days_since_last_discharge"))
    _same(alerts, want)
    daily = jobs.daily_admissions(spark, f"{d}/landing/*", f"{d}/daily", f"{d}/ck2")
    _same(daily, stays.groupBy("hospital", "admission_date").agg(F.count(F.lit(1)).alias("admissions")))


def test_lab_counts_equal_batch(spark, odd, scratch_dir):
    labs = read_table(spark, odd, "lab_results")
    _land(labs, f"{scratch_dir}/landing")
    got = jobs.lab_abnormal_counts(spark, f"{scratch_dir}/landing/*", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    flag = F.upper(F.trim("abnormal_flag"))
    want = (labs.where(F.col("test_time").isNotNull())
            .groupBy(F.lower(F.trim("test_name")).alias("test"),
                     F.date_trunc("hour", "test_time").cast("timestamp_ntz").alias("hour"))
            .agg(F.count(F.lit(1)).alias("results"), F.count_if(flag.isin("H", "L")).alias("abnormal")))
    _same(got, want)


def test_restart_neither_loses_nor_repeats(spark, odd, scratch_dir):
    stays = read_table(spark, odd, "hospital_stays")
    staged = f"{scratch_dir}/staged"
    paths = _land(stays, staged)
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    half = len(paths) // 2
    # First run sees the early arrivals only, then the query stops.
    for p in paths[:half]:
        os.rename(p, f"{landing}/{os.path.basename(p)}")
    jobs.stay_ingest(spark, f"{landing}/*", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    jobs.readmission_alerts(spark, f"{landing}/*", f"{scratch_dir}/alerts", f"{scratch_dir}/ck2")
    for p in paths[half:]:
        os.rename(p, f"{landing}/{os.path.basename(p)}")
    got = jobs.stay_ingest(spark, f"{landing}/*", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    _same(got, stays.distinct())
    alerts = jobs.readmission_alerts(spark, f"{landing}/*", f"{scratch_dir}/alerts", f"{scratch_dir}/ck2")
    want = (thirty_day_labels(stay_history(stays.dropDuplicates(["stay_id"]))).where("readmitted_30_days")
            .select("stay_id", "patient_id", "previous_stay_id", "days_since_last_discharge"))
    _same(alerts, want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_patient_updates_equal_batch_upsert(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    pats = read_table(spark, data_dir, "patients")
    updates = read_table(spark, data_dir, "patient_updates")
    _land(updates, f"{scratch_dir}/landing")
    got = jobs.patient_updates(spark, pats, f"{scratch_dir}/landing/*", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    want = loading.upsert_patients(pats, updates, dt.datetime(2030, 1, 1)).table
    cols = ["patient_id", *loading.PATIENT_COLUMNS]
    _same(got.select(*cols), want.select(*cols))


def test_late_stays_count_in_daily_admissions(spark, odd, scratch_dir, monkeypatch):
    """A stay that arrives 194 days late counts although newer ones came in earlier micro-batches."""
    monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", 1)
    row = read_table(spark, odd, "hospital_stays").where(F.col("stay_id").isNotNull()).limit(1)
    for i, (stay, day) in enumerate([("s1", "2024-01-01"), ("s2", "2024-12-31"), ("s3", "2024-01-01")]):
        arrived = row.withColumns({"stay_id": F.lit(stay), "hospital": F.lit("h"), "admission_date": F.lit(day).cast("date"),
                                   "received_at": F.lit("2024-07-13").cast("timestamp_ntz")})
        arrived.write.parquet(f"{scratch_dir}/landing/arrival_{i}")
    daily = jobs.daily_admissions(spark, f"{scratch_dir}/landing/*", f"{scratch_dir}/daily", f"{scratch_dir}/ck")
    assert {str(r.admission_date): r.admissions for r in daily.collect()} == {"2024-01-01": 2, "2024-12-31": 1}
