"""Score stays as they arrive for the risk of a return within 30 days.

The model is learned once from past stays and saved with its preprocessing.
The stream only reads the saved model, so later stays never change it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.values import days_between
from carepath.ml import models
from carepath.ml.preprocess import fit_preprocessor
from carepath.operators.history import stay_history, thirty_day_labels
from carepath.sources.tables import cut_lineage, distinct_stays
from carepath.streaming.jobs import FILES_PER_TRIGGER, STAY_SCHEMA, landing_stream, run_stream

STAY_NUMBERS = ("n_outpatient", "n_inpatient", "n_emergency", "length_of_stay", "billing_amount")
STAY_TEXTS = ("admission_type", "discharge_disposition", "admission_source", "hospital", "medical_condition")
PATIENT_TEXTS = ("gender", "race", "insurance_type", "socioeconomic_status", "marital_status", "language")
NUMBERS = (*STAY_NUMBERS, "age", "days")
TEXTS = (*STAY_TEXTS, *PATIENT_TEXTS)


def with_returns(stays: DataFrame) -> DataFrame:
    """Adds ``label``: 1 if the same patient's next stay starts 0 to 30 days after the discharge, else 0."""
    returned = thirty_day_labels(stay_history(stays)).where("readmitted_30_days").select(F.col("previous_stay_id").alias("stay_id"), F.lit(1).alias("label"))
    return stays.join(returned, "stay_id", "left").fillna(0, ["label"])


def risk_fields(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """What the model sees of a stay and its patient; a patient who is not registered has NULLs."""
    known = stays.join(patients.select("patient_id", "age", *PATIENT_TEXTS), "patient_id", "left")
    fields = known.withColumn("days", days_between("discharge_date", "admission_date"))
    return fields.select(
        "stay_id", "patient_id", "label", *[F.col(c).cast("double").alias(c) for c in NUMBERS], *[F.lower(F.trim(c)).alias(c) for c in TEXTS]
    )


def learn_return_risk(stays: DataFrame, patients: DataFrame, discharged_by: str, path: str) -> None:
    """Learn from ``stays`` (all that is known so far) and save the model with its preprocessing at ``path``.

    Only stays discharged up to ``discharged_by`` teach, since for later ones a return may still be to come.
    """
    known = with_returns(distinct_stays(stays)).where(F.col("discharge_date") <= F.lit(discharged_by).cast("date"))
    rows = cut_lineage(risk_fields(known, patients))
    models.fit_pipeline(rows, "logistic", fit_preprocessor(rows, NUMBERS, TEXTS)).write().save(path)


def return_probabilities(model: PipelineModel, stays: DataFrame, patients: DataFrame) -> DataFrame:
    """(stay_id, patient_id, return_probability) for every row of ``stays``, a stream or a table."""
    fields = risk_fields(stays.withColumn("label", F.lit(None).cast("int")), patients)
    return model.transform(fields).select("stay_id", "patient_id", vector_to_array("probability")[1].alias("return_probability"))


def discharge_risk(spark: SparkSession, model_path: str, patients: DataFrame, landing: str, out: str, checkpoint: str,
                   continuous: bool = False, files: int = FILES_PER_TRIGGER) -> DataFrame:
    """Append the risk of each stay that lands to ``out``; re-sent copies are scored once.

    A restart with the same checkpoint goes on where the last run stopped.
    """
    model = PipelineModel.load(model_path)
    stays = landing_stream(spark, landing, STAY_SCHEMA, files).dropDuplicates(["stay_id"])
    scores = return_probabilities(model, stays, patients)
    query = run_stream(scores.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, continuous, "discharge_risk")
    return query if continuous else spark.read.parquet(out)
