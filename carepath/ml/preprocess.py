"""Feature preprocessing fitted on training rows only.

Numeric columns: NULL takes the training median (exact), then
``(x - mean) / std`` with the training mean and population deviation of the
filled column (0 when the deviation is 0).  Text columns: NULL takes the
training mode, then one 0/1 feature per value seen in training
(``<column>=<value>``); a value never seen in training is 0 everywhere.

The fitted state is a ``PipelineModel``: a ``SQLTransformer`` with the
statistics as constants, an index and one-hot encoding of the text columns, and
a ``VectorAssembler``.  Vectors are sparse where that is shorter, so a text
column may have any number of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators.quantiles import exact_medians, modes


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def default_feature_columns(df: DataFrame, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """(numeric, text) input columns: integer/float columns and strings, minus ``exclude``."""
    numeric, text = [], []
    for c, t in df.dtypes:
        if c in exclude:
            continue
        if t in ("tinyint", "smallint", "int", "bigint", "float", "double") or t.startswith("decimal"):
            numeric.append(c)
        elif t in ("string", "boolean"):
            text.append(c)
    return numeric, text


def fit_preprocessor(train: DataFrame, numeric: Sequence[str], text: Sequence[str],
                     output: str = "features") -> PipelineModel:
    """Fit the statistics on ``train`` and return the scoring pipeline."""
    numeric, text = list(numeric), list(text)
    med = exact_medians(train, numeric)
    filled = train.select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(med[c])).alias(c) for c in numeric]
    )
    aggs = []
    for c in numeric:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = filled.agg(*aggs).first() if numeric else None
    # A column without any training value has no feature.
    mode = {c: v for c, v in modes(train, text).items() if v is not None}
    exprs = [_ident(c) for c in train.columns if c not in numeric and c not in text]
    for i, c in enumerate(numeric):
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        x = f"COALESCE(CAST({_ident(c)} AS DOUBLE), {med[c]!r})" if med[c] is not None else f"CAST({_ident(c)} AS DOUBLE)"
        e = f"({x} - {m!r}) / {s!r}" if s else f"CASE WHEN {x} IS NULL THEN NULL ELSE 0.0 END"
        exprs.append(f"{e} AS _number_{i}")
    exprs += [f"COALESCE(CAST({_ident(c)} AS STRING), {_sql_str(v)}) AS _text_{i}" for i, (c, v) in enumerate(mode.items())]
    stages = [SQLTransformer(statement=f"SELECT {', '.join(exprs)} FROM __THIS__")]
    names, inputs = list(numeric), [f"_number_{i}" for i in range(len(numeric))]
    if mode:
        texts, indexes, flags = ([f"_{kind}_{i}" for i in range(len(mode))] for kind in ("text", "index", "flags"))
        # Values unseen in training share one more index, which the encoder leaves out.
        indexer = StringIndexer(inputCols=texts, outputCols=indexes, handleInvalid="keep", stringOrderType="alphabetAsc")
        prepared = stages[0].transform(train)
        indexer = indexer.fit(prepared)
        stages += [indexer, OneHotEncoder(inputCols=indexes, outputCols=flags, dropLast=True).fit(indexer.transform(prepared))]
        names += [f"{c}={v}" for c, values in zip(mode, indexer.labelsArray) for v in values]
        inputs += flags
    model = PipelineModel(stages=[*stages, VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="keep")])
    FEATURE_NAMES[model.uid] = names
    return model


# Feature names of preprocessors fitted in this process, by model uid.
FEATURE_NAMES: dict[str, list[str]] = {}


def feature_names(model: PipelineModel) -> list[str]:
    """Feature names in vector order."""
    return FEATURE_NAMES[model.uid]


def save_preprocessor(model: PipelineModel, path: str) -> None:
    """Save the pipeline and, beside it, its feature names as JSON lines."""
    from pyspark.sql import SparkSession

    model.write().save(f"{path}/pipeline")
    spark = SparkSession.builder.getOrCreate()
    spark.createDataFrame([(i, n) for i, n in enumerate(feature_names(model))], "position int, feature string") \
        .coalesce(1).write.json(f"{path}/feature_names")


def load_preprocessor(path: str) -> PipelineModel:
    from pyspark.sql import SparkSession

    model = PipelineModel.load(f"{path}/pipeline")
    spark = SparkSession.builder.getOrCreate()
    rows = spark.read.json(f"{path}/feature_names").orderBy("position").collect()
    FEATURE_NAMES[model.uid] = [r["feature"] for r in rows]
    return model


def features_long(model: PipelineModel, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., feature, value): one row per row and feature."""
    names = F.lit(feature_names(model))
    rows = model.transform(df).select(*keys, F.posexplode(vector_to_array("features")).alias("_position", "_value"))
    return rows.select(*keys, names[F.col("_position")].alias("feature"), F.when(~F.isnan("_value"), F.col("_value")).alias("value"))
