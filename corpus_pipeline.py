"""The training corpus: documents filtered, deduplicated, mixed and packed into sequences.

Each stage takes (spark, docs, data_dir), where docs is all that the stage
before it kept, and data_dir holds the other tables.  All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.near_dedup import without_near_duplicates
from carepath.llm.packing import pack_documents
from carepath.llm.quality_rules import accepted
from carepath.llm.source_mixing import WEIGHTS, by_length, mix
from carepath.llm.substring_dedup import without_repeats
from carepath.llm.tokens import tokenizer_file
from carepath.sources.tables import read_table, run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return accepted(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep a passage only in the first document that has it."""
    cleaned = without_repeats(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents to the production weights, each once at most."""
    return mix(docs, by_length(), WEIGHTS, share=0.8, epochs=1, vocabulary=tokenizer_file()).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokenised documents into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table; each result is written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
