"""Models, neighbours and segments: brute-force comparisons and laws."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from carepath.ml import data, jobs, models
from carepath.operators import blocks


def _planted(spark, n=600, signal=True, seed=3):
    # Made-up encounters: label driven by n_inpatient when ``signal``.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n)
    noise = rng.normal(size=n)
    label = (x + 0.3 * rng.normal(size=n) > 0).astype(int) if signal else rng.integers(0, 2, n)
    pdf = pd.DataFrame({
        "record_id": np.arange(n, dtype="int64"),
        "n_inpatient": (x * 3).round().astype("int32"),
        "n_emergency": (noise * 2).round().astype("int32"),
        "glucose_test": np.where(rng.random(n) < 0.5, "no", "high"),
        "label": label.astype("int32"),
    })
    df = spark.createDataFrame(pdf)
    return data.stratified_split(df)


def _brute_silhouette(x, lab):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(n):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_blocks_grow_with_the_input():
    assert blocks.block_counts(4000, 16_000) == (2, 8)
    left, right = blocks.block_counts(400_000, 1_600_000)  # every row is exchanged once per block of the other side
    assert (left, right) == (7, 25)


def test_saved_model_scores_equal(spark, sf001, scratch_dir):
    rec = spark.read.parquet(f"{sf001}/readmission_records.parquet")
    rows = data.labelled_split(rec).persist()
    model = models.fit_pipeline(rows.where("split = 'train'"), "logistic")
    before = {r["record_id"]: r["probability"] for r in models.score_frame(model, rows).collect()}
    model.write().save(f"{scratch_dir}/m")
    from pyspark.ml import PipelineModel

    after = {r["record_id"]: r["probability"] for r in
             models.score_frame(PipelineModel.load(f"{scratch_dir}/m"), rows).collect()}
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) <= 1e-9 for k in before)


def test_preprocess_unseen_values_are_zero(spark):
    from carepath.ml.preprocess import feature_names, fit_preprocessor, features_long

    # Made-up rows: 'c' has a value in scoring that training never saw.
    train = spark.createDataFrame([(1, 1.0, "a"), (2, 3.0, "b"), (3, None, None)], "record_id long, v double, c string")
    prep = fit_preprocessor(train, ["v"], ["c"])
    assert feature_names(prep) == ["v", "c=a", "c=b"]
    score = spark.createDataFrame([(9, None, "z")], "record_id long, v double, c string")
    got = {r["feature"]: r["value"] for r in features_long(prep, score, ["record_id"]).collect()}
    # NULL v takes the train median 2.0, which is the train mean: z-score 0.
    assert got == {"v": 0.0, "c=a": 0.0, "c=b": 0.0}
    m = features_long(prep, train, ["record_id"]).where("record_id = 3").collect()
    # NULL c takes the train mode: the smallest of the tied values, 'a'.
    assert {r["feature"]: r["value"] for r in m}["c=a"] == 1.0


def test_search_uses_every_row_of_a_fold(spark):
    from pyspark.ml import PipelineModel

    rows = spark.range(30_000).selectExpr("id AS record_id", "if(id % 5 = 0, 'test', 'train') AS split")
    assert [part.count() for part in jobs.search_rows((rows, PipelineModel(stages=[])))] == [24_000, 6_000]


def test_text_column_of_any_width_keeps_every_value(spark):
    from carepath.ml.preprocess import feature_names, fit_preprocessor

    # Made-up codes, more than any list of categories would hold.
    train = spark.range(6000).selectExpr("id AS record_id", "concat('code', id) AS c")
    prep = fit_preprocessor(train, [], ["c"])
    assert len(feature_names(prep)) == 6000
    assert all(r.features.numNonzeros() == 1 for r in prep.transform(train.limit(20)).select("features").collect())


def test_diagnostics_hold_coefficients_and_roc(spark):
    model, scored = jobs.fit_and_score(_planted(spark, n=300).persist(), "logistic")
    found = jobs.diagnostics("logistic", model, scored).toPandas()
    assert set(found.metric) == {"coefficient", "roc"}
    assert found[found.metric == "coefficient"].set_index("item").value["n_inpatient"] > 0
    assert found[found.metric == "roc"].value.max() == 1


def test_fourier_features_hold_one_buffer():
    rng = np.random.default_rng(5)
    x, w, b = rng.normal(size=(2001, 4)), rng.normal(size=(300, 4)), rng.uniform(size=300)
    rows = pa.array(list(x), pa.list_(pa.float64()))[1:]
    tracemalloc.start()
    found = models.fourier_features(rows, w, b, 0.5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * 2000 * 300 * 8
    assert np.allclose(np.array(found.to_pylist()), 0.5 * np.cos(x[1:] @ w.T + b), rtol=0, atol=1e-12)
    assert len(models.fourier_features(rows[:0], w, b, 0.5)) == 0
