"""Modelling jobs over the diabetes encounter extract, each taking (spark, data_dir).

The labelled, split table is computed once per job and cut from its lineage
with a reliable checkpoint in the shared folder, so the many model fits that
reuse it neither recompute the split nor lose it with an executor.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.ml import boosting_grid, data, metrics, models, neighbors
from carepath.ml.preprocess import feature_names, features_long, fit_preprocessor, save_preprocessor
from carepath.sources import snapshots
from carepath.sources.tables import Feeds, cut_lineage, run_dir, written

METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "roc_auc")
# Grid of the boosting search: stages, learning rate, depth.
GRID_STAGES = (50, 100, 200)
GRID_RATES = (0.01, 0.1, 0.2)
GRID_DEPTHS = (3, 5, 7)
# Concurrent Spark jobs for independent fits (folds, models, grid points).
PARALLEL_FITS = 8


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled records with the stratified split, materialised once."""
    rec = Feeds(spark, data_dir).readmission_records
    return cut_lineage(data.labelled_split(rec), spark)


def model_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model role of every encounter column: target, identifier, dropped, numeric or categorical."""
    rec = Feeds(spark, data_dir).readmission_records
    return spark.createDataFrame(data.feature_roles(rec), "column_name string, position int, role string")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified, repeatable 80/20 split of the labelled encounter records."""
    return split_records(spark, data_dir).select("record_id", "label", "split")


def random_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unstratified 80/20 split of all encounter records, a function of record_id and seed."""
    return data.random_split(Feeds(spark, data_dir).readmission_records).select("record_id", "split")


def preprocess_features(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Long-form features of every labelled record, fitted on the training rows;
    the fitted preprocessing is saved with its feature names."""
    rows = split_records(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    numeric, text = models.feature_columns(rows)
    prep = fit_preprocessor(train, numeric, text)
    save_preprocessor(prep, f"{out_root or run_dir(spark, 'models')}/preprocessing")
    return features_long(prep, rows, ["record_id", "split"])


def _save_and_report(spark: SparkSession, name: str, model, scored: DataFrame,
                     out_root: str | None) -> None:
    root = out_root or run_dir(spark, "models")
    if hasattr(model, "write"):
        model.write().save(f"{root}/{name}")
    elif hasattr(model, "save"):
        model.save(f"{root}/{name}")
    m = metrics.holdout_metrics(scored)
    snapshots.write_records(spark, [{"model": name, **m}], f"{root}/{name}_metrics")


def fit_and_score(rows: DataFrame, name: str, prep: PipelineModel | None = None, **params):
    """(fitted model, test scores) for one model name; ``prep`` is the preprocessing, if already fitted."""
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    if name == "calibrated_svm":
        model = models.CalibratedSvm.fit(train, prep=prep, **params)
        return model, model.transform(test)
    if name in ("knn", "approx_knn"):
        prep = prep or fit_preprocessor(train, *models.feature_columns(rows))
        tr, te = prep.transform(train), prep.transform(test)
        scorer = neighbors.knn_exact if name == "knn" else neighbors.knn_approximate
        return prep, scorer(tr, te, **params)
    model = models.fit_pipeline(train, name, prep, **params)
    return model, models.score_frame(model, test)


def _train_job(name: str):
    def job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
        rows = split_records(spark, data_dir)
        model, scored = fit_and_score(rows, name)
        scored = cut_lineage(scored, spark)
        _save_and_report(spark, name, model, scored, out_root)
        return scored

    job.__name__ = f"train_{name}"
    job.__doc__ = f"Fit the {name.replace('_', ' ')} readmission model on the training split; score the test split."
    return job


train_logistic_readmission = _train_job("logistic")
train_decision_tree_readmission = _train_job("decision_tree")
train_random_forest_readmission = _train_job("random_forest")
train_gradient_boosting_readmission = _train_job("gradient_boosting")
calibrated_svm_readmission = _train_job("calibrated_svm")
stochastic_boosting_readmission = _train_job("stochastic_boosting")


def knn_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five-neighbour vote over the whole training split."""
    _, scored = fit_and_score(split_records(spark, data_dir), "knn")
    return scored


def approx_knn_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-neighbour vote among LSH candidates, for training sets too large for exact search."""
    _, scored = fit_and_score(split_records(spark, data_dir), "approx_knn")
    return scored


def score_saved_model(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Fit the logistic model, save it with its preprocessing, reload it and
    score every labelled record (train and test)."""
    rows = split_records(spark, data_dir)
    model = models.fit_pipeline(rows.where(F.col("split") == "train"), "logistic")
    path = f"{out_root or run_dir(spark, 'models')}/logistic_pipeline"
    model.write().save(path)
    # A fresh session knows only what was saved.
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    return models.score_frame(reloaded, written(rows, "labelled", fresh))


def training_folds(rows: DataFrame, folds: int = data.FOLDS) -> DataFrame:
    """The training split with stratified ``fold`` numbers, materialised once."""
    return cut_lineage(data.stratified_folds(rows.where(F.col("split") == "train"), folds=folds),
                       rows.sparkSession)


def prepared_folds(rows: DataFrame, folds: int = data.FOLDS) -> dict[int, tuple[DataFrame, PipelineModel]]:
    """Per fold, the training rows split into those to fit and that fold, and the preprocessing fitted for it."""
    folded = training_folds(rows, folds)

    def one(k: int):
        split = folded.withColumn("split", F.when(F.col("fold") == k, "test").otherwise("train"))
        return k, (split, fit_preprocessor(split.where("split = 'train'"), *models.feature_columns(split)))

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return dict(pool.map(one, range(1, folds + 1)))


def training_preprocessor(rows: DataFrame) -> PipelineModel:
    """Preprocessing fitted on the training split."""
    return fit_preprocessor(rows.where("split = 'train'"), *models.feature_columns(rows))


def fold_auc(fold: tuple[DataFrame, PipelineModel], name: str, **params) -> tuple[int, float]:
    """(held rows, AUC) of ``name`` on one prepared fold."""
    _, scored = fit_and_score(fold[0], name, fold[1], **params)
    auc, p, n = metrics.roc_auc_value(scored, score="probability")
    return p + n, auc


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validated AUC of the logistic model on the training split."""
    folds = prepared_folds(split_records(spark, data_dir))
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        found = list(pool.map(lambda fold: fold_auc(fold, "logistic"), folds.values()))
    total = sum(held for held, _ in found)
    res = [(k, total - held, held, auc) for k, (held, auc) in zip(folds, found)]
    aucs = [r[3] for r in res]
    mean = sum(aucs) / len(aucs)
    std = math.sqrt(sum((a - mean) ** 2 for a in aucs) / len(aucs))
    return spark.createDataFrame(
        [(k, tr, te, auc, mean, std) for k, tr, te, auc in res],
        "fold int, train_rows bigint, test_rows bigint, auc double, cv_mean double, cv_std double",
    )


def compare(rows: DataFrame, folds: dict[int, tuple[DataFrame, PipelineModel]], prep: PipelineModel,
            names=models.MODEL_NAMES, out_root: str | None = None) -> DataFrame:
    """Long-form test metrics and CV AUC per model; a failing model records its error.

    ``folds`` are the :func:`prepared_folds` of ``rows``, ``prep`` the preprocessing of its training split.

    The test fit of every model and the fits of its five folds are independent
    Spark jobs; they run concurrently from a small thread pool.
    """
    spark = rows.sparkSession

    def test_fit(name: str):
        model, scored = fit_and_score(rows, name, prep)
        scored = cut_lineage(scored, spark)
        if out_root:
            _save_and_report(spark, name, model, scored, out_root)
        return metrics.holdout_metrics(scored)

    def fold_fit(name: str, k: int):
        return fold_auc(folds[k], name)[1]

    def guarded(fn, *args):
        try:
            return fn(*args), None
        except Exception as exc:  # a failed model is reported, the others still run
            return None, f"{type(exc).__name__}: {exc}"[:2000]

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        tests = {n: pool.submit(guarded, test_fit, n) for n in names}
        held = {(n, k): pool.submit(guarded, fold_fit, n, k) for n in names for k in folds}
        out, best, best_auc = [], None, None
        for name in names:
            m, err = tests[name].result()
            fold_results = [held[(name, k)].result() for k in folds]
            err = err or next((e for _, e in fold_results if e), None)
            if err:
                out.append((name, "error", None, err))
                continue
            aucs = [a for a, _ in fold_results]
            mean = sum(aucs) / len(aucs)
            m["cv_auc_mean"] = mean
            m["cv_auc_std"] = math.sqrt(sum((a - mean) ** 2 for a in aucs) / len(aucs))
            out += [(name, k, v, None) for k, v in m.items()]
            if m["roc_auc"] is not None and (best_auc is None or m["roc_auc"] > best_auc):
                best, best_auc = name, m["roc_auc"]
    table = [(n, k, v, n == best, e) for n, k, v, e in out]
    return spark.createDataFrame(table, "model string, metric string, value double, is_best boolean, error string")


def compare_models(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """All seven classifiers compared on the test split and by cross-validation; report saved."""
    root = out_root or run_dir(spark, "models")
    rows = split_records(spark, data_dir)
    result = compare(rows, prepared_folds(rows), training_preprocessor(rows), out_root=root)
    snapshots.write_report(result, f"{root}/comparison_report")
    return result


def search_rows(fold: tuple[DataFrame, PipelineModel]) -> tuple[DataFrame, DataFrame]:
    """All prepared rows to fit and to score in a boosting search, from one prepared fold."""
    rows, prep = fold
    return tuple(prep.transform(rows.where(F.col("split") == split)) for split in ("train", "test"))


def grid_search(folds: dict[int, tuple[DataFrame, PipelineModel]], shares: tuple[float, ...] = (1.0,)) -> tuple[list, dict]:
    """Mean AUC of boosting over :func:`prepared_folds` per grid point, and the best point's parameters.

    A grid point is (stages, learning rate, depth, share of rows per tree).
    """
    aucs = boosting_grid.search([(k, *search_rows(fold)) for k, fold in folds.items()], GRID_RATES, GRID_DEPTHS, GRID_STAGES, shares)
    points = itertools.product(GRID_STAGES, GRID_RATES, GRID_DEPTHS, shares)
    results = [(*point, sum(aucs[(*point, k)] for k in folds) / len(folds)) for point in points]
    best = min(results, key=lambda found: (-found[-1], found))
    return results, dict(zip(("n_estimators", "learning_rate", "max_depth", "subsample"), best))


# Parameter grids per model for ``grid_search_cv`` (the tuning grids of the
# modelling job; None for depth means the deepest tree MLlib grows).
MODEL_GRIDS = {
    "logistic": {"C": [0.01, 0.1, 1, 10, 100]},
    "decision_tree": {"max_depth": [3, 5, 7, 10, None], "min_leaf": [1, 2, 4]},
    "random_forest": {"n_estimators": [50, 100, 200], "max_depth": [5, 10, None], "min_leaf": [1, 2, 4]},
    "gradient_boosting": {"n_estimators": [50, 100, 200], "learning_rate": [0.01, 0.1, 0.2],
                          "max_depth": [3, 5, 7]},
    "knn": {"k": [3, 5, 7, 9, 11], "weights": ["uniform", "distance"], "metric": ["euclidean", "manhattan"]},
    "calibrated_svm": {"c": [0.1, 1, 10], "kernel": ["linear", "rbf"], "gamma": ["scale", "auto"]},
    "stochastic_boosting": {"n_estimators": [50, 100, 200], "learning_rate": [0.01, 0.1, 0.2],
                            "max_depth": [3, 5, 7], "subsample": [0.8, 0.9, 1.0]},
}


def grid_search_cv(folds: dict[int, tuple[DataFrame, PipelineModel]], name: str, grid: dict | None = None) -> list[tuple[dict, float]]:
    """(parameters, mean AUC over :func:`prepared_folds`) for every combination of
    ``grid`` (default MODEL_GRIDS[name]), best first; ties keep grid order.

    The fits are independent Spark jobs.
    """
    grid = grid or MODEL_GRIDS[name]
    settings = [{k: v for k, v in zip(grid, values) if v is not None} for values in itertools.product(*grid.values())]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        fits = [[pool.submit(fold_auc, fold, name, **params) for fold in folds.values()] for params in settings]
        means = [sum(fit.result()[1] for fit in of_setting) / len(folds) for of_setting in fits]
    return sorted(zip(settings, means), key=lambda found: -found[1])


def tuned_settings(folds: dict[int, tuple[DataFrame, PipelineModel]], name: str) -> dict:
    """The best settings of any model by cross-validation."""
    if name in ("gradient_boosting", "stochastic_boosting"):
        return grid_search(folds, tuple(MODEL_GRIDS[name].get("subsample", (1.0,))))[1]
    return grid_search_cv(folds, name)[0][0]


def grid_search_tuning(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Five-fold grid search of gradient boosting; the winner is refitted, saved and reported."""
    rows = split_records(spark, data_dir)
    found, best = grid_search(prepared_folds(rows))
    ranked = sorted(found, key=lambda point: (-point[-1], point))
    table = [(stages, rate, depth, auc, rank, rank == 1) for rank, (stages, rate, depth, _, auc) in enumerate(ranked, start=1)]
    model, scored = fit_and_score(rows, "gradient_boosting", **best)
    _save_and_report(spark, "gradient_boosting_tuned", model, cut_lineage(scored, spark), out_root)
    return spark.createDataFrame(
        table, "n_estimators int, learning_rate double, max_depth int, cv_auc double, cv_rank int, selected boolean"
    )


def tuning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the default against the tuned gradient-boosting model."""
    rows = split_records(spark, data_dir)
    _, original = fit_and_score(rows, "gradient_boosting")
    _, best = grid_search(prepared_folds(rows))
    _, tuned = fit_and_score(rows, "gradient_boosting", **best)
    mo, mt = metrics.holdout_metrics(original), metrics.holdout_metrics(tuned)
    out = [(k, mo[k], mt[k], ((mt[k] - mo[k]) / mo[k] * 100.0) if mo[k] else None) for k in METRIC_NAMES]
    return spark.createDataFrame(out, "metric string, original double, tuned double, change_pct double")


def _ranked(spark: SparkSession, pairs: list[tuple[str, float]], value: str, n: int, key) -> DataFrame:
    top = sorted(pairs, key=key)[:n]
    return spark.createDataFrame(
        [(f, v, i) for i, (f, v) in enumerate(top, start=1)], f"feature string, {value} double, rank int"
    )


def feature_importance(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Top impurity importances of the random forest, by feature name."""
    rows = split_records(spark, data_dir)
    model = models.fit_pipeline(rows.where(F.col("split") == "train"), "random_forest")
    names = feature_names(model)
    imp = model.stages[-1].featureImportances.toArray()
    return _ranked(spark, list(zip(names, map(float, imp))), "importance", n, lambda x: (-x[1], x[0]))


def top_coefficients(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The largest logistic coefficients by magnitude, with sign."""
    rows = split_records(spark, data_dir)
    model = models.fit_pipeline(rows.where(F.col("split") == "train"), "logistic")
    names = feature_names(model)
    coef = model.stages[-1].coefficients.toArray()
    return _ranked(spark, list(zip(names, map(float, coef))), "coefficient", n, lambda x: (-abs(x[1]), x[0]))


def diagnostics(name: str, model, scored: DataFrame) -> DataFrame:
    """(model, metric, item, value): importances or coefficients by feature, and the ROC curve.

    A ROC point has its false positive rate as item and the true positive rate as value.
    """
    spark = scored.sparkSession
    last = model.stages[-1] if isinstance(model, PipelineModel) else None
    weights = []
    for metric, attribute in (("importance", "featureImportances"), ("coefficient", "coefficients")):
        if hasattr(last, attribute):
            values = getattr(last, attribute).toArray()
            weights += [(name, metric, feature, float(value)) for feature, value in zip(feature_names(model), values)]
    points = metrics.roc_curve(scored, score="probability").select(
        F.lit(name).alias("model"), F.lit("roc").alias("metric"), F.col("fpr").cast("string").alias("item"), F.col("tpr").alias("value"))
    return spark.createDataFrame(weights, "model string, metric string, item string, value double").unionByName(points)


def run_modeling(spark: SparkSession, data_dir: str, out_root: str | None = None,
                 at: dt.datetime | None = None, names=models.MODEL_NAMES) -> DataFrame:
    """Whole modelling job: roles, split, the classifiers ``names`` compared, the best one
    tuned, its diagnostics, and a JSON report, which is also returned."""
    root = out_root or run_dir(spark, "modeling")
    at = at or dt.datetime.now().replace(microsecond=0)
    rows = split_records(spark, data_dir)
    folds, prep = prepared_folds(rows), training_preprocessor(rows)
    comparison = compare(rows, folds, prep, names, root)
    best = comparison.where("is_best").first()["model"]
    settings = tuned_settings(folds, best)
    model, tuned = fit_and_score(rows, best, prep, **settings)
    name, tuned = f"{best}_tuned", cut_lineage(tuned, spark)
    _save_and_report(spark, name, model, tuned, root)
    extra = [(name, k, None, v) for k, v in metrics.holdout_metrics(tuned).items()]
    extra += [(name, "setting", k, float(v)) if isinstance(v, (int, float)) else (name, "setting", f"{k}={v}", None) for k, v in settings.items()]
    extra += [(column, "role", role, float(position)) for column, position, role in data.feature_roles(Feeds(spark, data_dir).readmission_records)]
    report = comparison.unionByName(
        spark.createDataFrame(extra, "model string, metric string, item string, value double").unionByName(diagnostics(name, model, tuned)),
        allowMissingColumns=True,
    )
    report = cut_lineage(report, spark)
    snapshots.write_report(report, f"{root}/{snapshots.snapshot_name('modeling_report', at)}")
    return report
