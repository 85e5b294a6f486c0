"""Episodes, patient records, drug links and case-mix reports, against reference SQL and direct computations."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from glob import glob

import pytest

from carepath.plans import case_mix, drug_links, episodes, patient_records
from carepath.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    (episodes.care_episodes, episodes.CARE_EPISODES_SQL),
    (drug_links.link_medications_to_drugs, drug_links.LINK_MEDICATIONS_TO_DRUGS_SQL),
    (case_mix.hospital_excess_readmissions, case_mix.HOSPITAL_EXCESS_READMISSIONS_SQL),
    (case_mix.readmission_rate_by_primary_condition, case_mix.READMISSION_RATE_BY_PRIMARY_CONDITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_episodes_equal_a_sweep_over_days(spark):
    # Made-up stays: missing and early discharges, stays within others, same-day transfers and one busy patient.
    draw, first = random.Random(3), dt.date(2024, 1, 1)
    stays = []
    for k in range(900):
        day = first + dt.timedelta(days=draw.randrange(700))
        end = draw.choice([None, day - dt.timedelta(days=1), day, day + dt.timedelta(days=draw.randrange(15)), day + dt.timedelta(days=90)])
        stays.append((f"s{k}", draw.choice(["busy", f"p{draw.randrange(90)}"]), day, end))
    expected = []
    for patient in {p for _, p, _, _ in stays}:
        spans = sorted((a, max(a, b or a)) for _, p, a, b in stays if p == patient)
        found = []
        for start, end in spans:
            if found and start <= found[-1][1]:
                found[-1] = [found[-1][0], max(end, found[-1][1]), found[-1][2] + 1]
            else:
                found.append([start, end, 1])
        for before, (start, end, n) in zip([None, *found], found):
            gap = (start - before[1]).days if before else None
            expected.append((patient, start, end, n, gap, gap is not None and gap <= 30))
    rows = spark.createDataFrame(stays, "stay_id string, patient_id string, admission_date date, discharge_date date")
    assert Counter(tuple(r) for r in episodes.episodes(rows.repartition(7)).collect()) == Counter(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_patient_records_hold_everything_once(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    found = patient_records.export_patient_records(spark, data_dir, f"{scratch_dir}/records")
    expected = duck(data_dir).execute(patient_records.EXPORT_PATIENT_RECORDS_SQL).fetchall()
    records = {r.patient_id: tuple(r.asDict(recursive=True).values()) for r in found.collect()}
    assert records == {row[0]: row for row in expected} and found.count() == len(expected)
    written = [json.loads(line) for path in glob(f"{scratch_dir}/records/part-*") for line in open(path)]
    assert len(written) == len(expected) and all(set(record) == set(found.columns) for record in written)
    stays = read_table(spark, data_dir, "hospital_stays").join(read_table(spark, data_dir, "patients"), "patient_id", "left_semi").select("stay_id").distinct()
    assert sorted(s["stay_id"] for record in written for s in record["stays"]) == sorted(r.stay_id for r in stays.collect())


def test_drug_links_are_found_in_steps(spark):
    # Made-up drugs and prescriptions for each source of a link.
    drugs = spark.createDataFrame([("d2", "Alpha XR"), ("d1", " alpha xr "), ("d3", "alpha"), ("d4", "Beta HCT ER"), ("d5", "gamma")], "drug_id string, Drug string")
    medications = spark.createDataFrame(
        [("m1", "ALPHA XR"), ("m2", "Alpha SR "), ("m3", "beta"), ("m4", "delta"), ("m5", "gamma"), ("m6", "gamma"), ("m7", "gamma")],
        "medication_id string, medication_name string")
    links = spark.createDataFrame([("m5", "d1"), ("m5", "d1"), ("m5", "d2"), ("m6", "gone"), ("m9", "d1"), ("m9", "gone")], "medication_id string, drug_id string")
    bridge, unknown = drug_links.complete_links(medications, links, drugs)
    assert sorted(tuple(r) for r in bridge.fillna("-").collect()) == [
        ("m1", "d1", "name"), ("m2", "d1", "generic_name"), ("m3", "d4", "generic_name"), ("m4", "-", "none"),
        ("m5", "d1", "given"), ("m5", "d2", "given"), ("m6", "d5", "name"), ("m7", "d5", "name"),
    ]
    assert sorted(tuple(r) for r in unknown.collect()) == [("m6", "gone", True, False), ("m9", "d1", False, True), ("m9", "gone", False, False)]


def test_expected_readmissions_add_up(spark, sf001):
    con = duck(sf001)
    no_hospital = con.execute("SELECT count(*) FROM hospital_stays WHERE hospital IS NULL").fetchone()[0]
    rows = case_mix.hospital_excess_readmissions(spark, sf001).collect()
    gap = abs(sum(r.expected_readmissions for r in rows) - sum(r.readmissions for r in rows))
    assert gap <= no_hospital + 1e-6
