"""Readmission classifiers: preprocessing plus one MLlib classifier per model.

Every model is fitted on the training split only and scored as
(record_id, label, probability of class 1, prediction = probability > 0.5).
The fitted preprocessing and classifier are saved together as one MLlib
``PipelineModel``; the calibrated SVM, which has no MLlib counterpart, saves
its parts beside each other.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.ml.data import SEED
from carepath.ml.preprocess import (
    FEATURE_NAMES,
    default_feature_columns,
    feature_names,
    fit_preprocessor,
)

MODEL_NAMES = (
    "logistic", "decision_tree", "random_forest", "gradient_boosting", "knn",
    "calibrated_svm", "stochastic_boosting",
)
# Columns that are never features of the encounter models.
NOT_FEATURES = ("record_id", "patient_id", "readmitted", "label", "split", "fold")


def feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    return default_feature_columns(df, NOT_FEATURES)


def make_classifier(name: str, n_train: int, **params):
    """The MLlib estimator for a model name, with its defaults set explicitly."""
    if name == "logistic":
        c = params.get("C", 1.0)
        return LogisticRegression(regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                                  standardization=False, maxIter=params.get("max_iter", 1000), tol=1e-6)
    if name == "decision_tree":
        return DecisionTreeClassifier(impurity="gini", maxDepth=params.get("max_depth", 30),
                                      minInstancesPerNode=params.get("min_leaf", 1), maxBins=64, seed=SEED)
    if name == "random_forest":
        # With cached node ids a pass sends out the new splits only, not all trees grown so far.
        return RandomForestClassifier(numTrees=params.get("n_estimators", 100), impurity="gini",
                                      featureSubsetStrategy="sqrt", bootstrap=True,
                                      cacheNodeIds=True, maxMemoryInMB=FOREST_MEMORY_MB,
                                      maxDepth=params.get("max_depth", 30),
                                      minInstancesPerNode=params.get("min_leaf", 1), seed=SEED)
    if name == "gradient_boosting":
        return GBTClassifier(lossType="logistic", maxIter=params.get("n_estimators", 100),
                             stepSize=params.get("learning_rate", 0.1), maxDepth=params.get("max_depth", 3),
                             subsamplingRate=params.get("subsample", 1.0), seed=SEED)
    if name == "stochastic_boosting":
        return GBTClassifier(lossType="logistic", maxIter=params.get("n_estimators", 100),
                             stepSize=params.get("learning_rate", 0.3), maxDepth=params.get("max_depth", 6),
                             subsamplingRate=params.get("subsample", 1.0), seed=SEED)
    raise ValueError(f"unknown model {name}")


def positive_probability(scored: DataFrame, col: str = "probability") -> DataFrame:
    return scored.withColumn(col, vector_to_array(F.col(col))[1])


def score_frame(model: PipelineModel, df: DataFrame) -> DataFrame:
    """(record_id, label, probability, prediction) from a fitted pipeline."""
    out = positive_probability(model.transform(df))
    return out.select(
        "record_id", "label", F.col("probability"),
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
    )


# Training rows per partition of a model's input: iterative learners run a
# Spark job per step, so small inputs gain from few, fuller partitions.
ROWS_PER_PARTITION = 200_000
# A forest works on every row once per tree, so its partitions are smaller.
FOREST_ROWS_PER_PARTITION = 5_000
# Split statistics that one pass over the rows may gather.
FOREST_MEMORY_MB = 512


def training_input(features: DataFrame) -> tuple[DataFrame, int]:
    """Persisted (features, label) sized to about ROWS_PER_PARTITION rows per partition."""
    n = features.count()
    parts = max(1, min(features.rdd.getNumPartitions(), math.ceil(n / ROWS_PER_PARTITION)))
    return features.coalesce(parts).persist(), n


def forest_input(features: DataFrame) -> tuple[DataFrame, int]:
    """Persisted (features, label) in about FOREST_ROWS_PER_PARTITION rows per partition.

    Bootstrap samples follow the order of rows, which is fixed by record_id here.
    """
    n = features.count()
    parts = max(1, math.ceil(n / FOREST_ROWS_PER_PARTITION))
    dealt = features.repartition(parts, "record_id").sortWithinPartitions("record_id")
    return dealt.select("features", "label").persist(), n


def fit_pipeline(train: DataFrame, name: str, prep: PipelineModel | None = None, **params) -> PipelineModel:
    """Preprocessing (``prep``, by default fitted on ``train``) followed by the fitted classifier."""
    prep = prep or fit_preprocessor(train, *feature_columns(train))
    prepared = prep.transform(train)
    if name == "random_forest":
        features, n = forest_input(prepared)
    else:
        features, n = training_input(prepared.select("features", "label"))
    clf = make_classifier(name, n, **params).setLabelCol("label").setFeaturesCol("features")
    fitted = clf.fit(features)
    features.unpersist()
    model = PipelineModel(stages=[*prep.stages, fitted])
    FEATURE_NAMES[model.uid] = feature_names(prep)
    return model


def fourier_features(rows: pa.Array, w: np.ndarray, b: np.ndarray, scale: float) -> pa.Array:
    """scale * cos(W x + b) of each row x, in one buffer that every step overwrites."""
    z = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), w.shape[1]) @ w.T
    z += b
    np.cos(z, out=z)
    z *= scale
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * np.int32(len(w)), z.ravel())


class CalibratedSvm:
    """RBF support-vector classifier with sigmoid-calibrated probabilities.

    The RBF kernel is approximated by random Fourier features (Rahimi and
    Recht, 2007): z(x) = sqrt(2 / D) cos(W x + b), W ~ N(0, 2 gamma), with
    gamma = 1 / (features * variance of all feature values).  A linear SVM on
    z gives margins; following cross-fitted calibration, the training rows are
    cut into folds, an SVM is fitted on all folds but one and a sigmoid
    (logistic regression on the margin) on the held-out fold; the
    probability is the mean over folds of the calibrated probabilities.
    """

    def __init__(self, prep: PipelineModel, w: np.ndarray, b: np.ndarray,
                 svms: list, sigmoids: list):
        self.prep, self.w, self.b, self.svms, self.sigmoids = prep, w, b, svms, sigmoids

    @staticmethod
    def _lift(df: DataFrame, w: np.ndarray | None, b: np.ndarray | None) -> DataFrame:
        if w is None:
            return df.withColumn("rff", F.col("features"))
        scale = math.sqrt(2.0 / w.shape[0])

        @F.arrow_udf("array<double>")
        def rff(col: pa.Array) -> pa.Array:
            return fourier_features(col, w, b, scale)

        return df.withColumn("rff", array_to_vector(rff(vector_to_array("features"))))

    @classmethod
    def fit(cls, train: DataFrame, c: float = 1.0, components: int = 300, folds: int = 3,
            seed: int = SEED, kernel: str = "rbf", gamma: str | float = "scale",
            prep: PipelineModel | None = None) -> "CalibratedSvm":
        """``kernel`` 'rbf' or 'linear'; ``gamma`` 'scale' (1 / (features x
        variance)), 'auto' (1 / features) or a number."""
        prep = prep or fit_preprocessor(train, *feature_columns(train))
        feats, _ = training_input(prep.transform(train).select("record_id", "label", "features"))
        p = len(feature_names(prep))
        if gamma == "scale":
            var = feats.select(F.explode(vector_to_array("features")).alias("v")).agg(
                F.var_pop("v").alias("var")).first()["var"] or 0.0
            g = 1.0 / (p * var) if var > 0 else 1.0
        elif gamma == "auto":
            g = 1.0 / p
        else:
            g = float(gamma)
        if kernel == "linear":
            # The identity map: margins come from the features themselves.
            w, b = None, None
        else:
            rng = np.random.default_rng(seed)
            w = rng.normal(0.0, math.sqrt(2.0 * g), size=(components, p))
            b = rng.uniform(0.0, 2.0 * math.pi, size=components)
        lifted = cls._lift(feats, w, b).withColumn(
            "_fold", (F.abs(F.xxhash64(F.col("record_id").cast("string"), F.lit(seed))) % folds).cast("int")
        ).persist()
        sizes = {r["_fold"]: r["count"] for r in lifted.groupBy("_fold").count().collect()}
        n = sum(sizes.values())
        svms, sigmoids = [], []
        for k in range(folds):
            fit_rows = lifted.where(F.col("_fold") != k)
            svm = LinearSVC(featuresCol="rff", labelCol="label", regParam=1.0 / (c * max(n - sizes.get(k, 0), 1)),
                            maxIter=100, standardization=False).fit(fit_rows)
            held = svm.transform(lifted.where(F.col("_fold") == k))
            margin = held.select("label", array_to_vector(F.array(vector_to_array("rawPrediction")[1])).alias("m"))
            sig = LogisticRegression(featuresCol="m", labelCol="label", regParam=0.0).fit(margin)
            svms.append(svm)
            sigmoids.append(sig)
        feats.unpersist()
        lifted.unpersist()
        return cls(prep, w, b, svms, sigmoids)

    def transform(self, df: DataFrame) -> DataFrame:
        """(record_id, label, probability, prediction); one projection chain, no joins."""
        out = self._lift(self.prep.transform(df), self.w, self.b)
        probs = []
        for i, (svm, sig) in enumerate(zip(self.svms, self.sigmoids)):
            out = svm.copy().setRawPredictionCol(f"_raw{i}").setPredictionCol(f"_svm{i}").transform(out)
            out = out.withColumn(f"_m{i}", array_to_vector(F.array(vector_to_array(f"_raw{i}")[1])))
            out = (sig.copy().setFeaturesCol(f"_m{i}").setProbabilityCol(f"_prob{i}")
                   .setRawPredictionCol(f"_sraw{i}").setPredictionCol(f"_spred{i}").transform(out))
            probs.append(vector_to_array(f"_prob{i}")[1])
        mean = sum(probs) / len(probs)
        return out.select("record_id", "label", mean.alias("probability"),
                          (mean > 0.5).cast("int").alias("prediction"))

    def save(self, path: str) -> None:
        self.prep.write().save(f"{path}/preprocessing")
        for i, (svm, sig) in enumerate(zip(self.svms, self.sigmoids)):
            svm.write().save(f"{path}/svm_{i}")
            sig.write().save(f"{path}/sigmoid_{i}")
        meta = json.dumps({"w": None if self.w is None else self.w.tolist(),
                           "b": None if self.b is None else self.b.tolist(), "folds": len(self.svms)})
        from pyspark.sql import SparkSession

        SparkSession.builder.getOrCreate().createDataFrame([(meta,)], "value string") \
            .coalesce(1).write.text(f"{path}/feature_map")

    @classmethod
    def load(cls, path: str) -> "CalibratedSvm":
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.getOrCreate()
        meta = json.loads(spark.read.text(f"{path}/feature_map").first()[0])
        prep = PipelineModel.load(f"{path}/preprocessing")
        svms = [LinearSVCModel.load(f"{path}/svm_{i}") for i in range(meta["folds"])]
        sigs = [LogisticRegressionModel.load(f"{path}/sigmoid_{i}") for i in range(meta["folds"])]
        w = None if meta["w"] is None else np.array(meta["w"])
        b = None if meta["b"] is None else np.array(meta["b"])
        return cls(prep, w, b, svms, sigs)
