"""The risk of a return, scored on a stream with a saved model."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from carepath.sources.tables import distinct_stays, read_table
from carepath.streaming import risk

PAST = "received_at < timestamp_ntz'2024-01-01'"
LATER = f"NOT {PAST}"


def learned(spark, data_dir, folder):
    stays, patients = read_table(spark, data_dir, "hospital_stays"), read_table(spark, data_dir, "patients")
    risk.learn_return_risk(stays.where(PAST), patients, "2023-12-01", f"{folder}/model")
    return stays, patients


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_a_restart_neither_loses_nor_repeats_scores(spark, request, folder, scratch_dir):
    stays, patients = learned(spark, request.getfixturevalue(folder), scratch_dir)
    later = stays.where(LATER)
    early = F.pmod(F.xxhash64("received_at"), F.lit(2)) == 0
    os.makedirs(f"{scratch_dir}/landing")
    for name, rows in (("first", later.where(early)), ("second", later.where(~early).union(later.where(early).limit(5)))):
        rows.write.parquet(f"{scratch_dir}/landing/{name}")
        scored = risk.discharge_risk(spark, f"{scratch_dir}/model", patients, f"{scratch_dir}/landing/*", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    found = {r.stay_id: r.return_probability for r in scored.collect()}
    assert scored.count() == len(found)
    batch = risk.return_probabilities(PipelineModel.load(f"{scratch_dir}/model"), distinct_stays(later), patients)
    assert found == pytest.approx({r.stay_id: r.return_probability for r in batch.collect()})
    assert all(0 <= p <= 1 for p in found.values())
