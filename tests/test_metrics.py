"""Metrics on fixed scores against reference SQL, and split/fold laws."""

from __future__ import annotations

import math

import pytest

from carepath.ml import data
from carepath.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_split_and_fold_laws(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rec = read_table(spark, data_dir, "readmission_records")
    split = data.labelled_split(rec).persist()
    rows = split.select("record_id", "label", "split").collect()
    n = len(rows)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for c in (0, 1):
        n_c = sum(1 for r in rows if r["label"] == c)
        t_c = sum(1 for r in test if r["label"] == c)
        assert abs(t_c - 0.2 * n_c) < 1
    again = data.labelled_split(rec.repartition(3)).select("record_id", "split").collect()
    assert sorted(again) == sorted((r["record_id"], r["split"]) for r in rows)
    train = split.where("split = 'train'")
    folds = data.stratified_folds(train).select("label", "fold").collect()
    for c in (0, 1):
        n_c = sum(1 for r in folds if r["label"] == c)
        for k in range(1, 6):
            assert abs(sum(1 for r in folds if r["label"] == c and r["fold"] == k) - n_c / 5) < 1
    rnd = data.random_split(rec).select("split").collect()
    share = sum(1 for r in rnd if r["split"] == "test") / len(rnd)
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / len(rnd))
