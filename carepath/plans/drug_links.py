"""Complete the bridge between prescribed medications and rated drugs.

Links are found in steps, and each step gets only what the one before left:
given links that point to known ids, then equal names, then names that are equal without their release form.
Names are matched once each, not once per prescription.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.values import RELEASE_SUFFIXES
from carepath.sources.tables import Feeds, run_dir, written


def plain_name(name: str) -> Column:
    """A drug name without outer spaces, in lower case."""
    return F.lower(F.trim(name))


def without_release_form(name: Column) -> Column:
    for suffix in RELEASE_SUFFIXES:
        name = F.replace(name, F.lit(suffix), F.lit(""))
    return name


def given_links(links: DataFrame, medications: DataFrame, drugs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (medication_id, drug_id) links with both ids known, and the others with what is unknown."""
    known_drugs = drugs.select("drug_id").distinct().withColumn("drug_known", F.lit(True))
    known_medications = medications.select("medication_id").distinct().withColumn("medication_known", F.lit(True))
    checked = (links.select("medication_id", "drug_id").distinct()
               .join(known_drugs, "drug_id", "left").join(known_medications, "medication_id", "left").fillna(False))
    checked = written(checked.select("medication_id", "drug_id", "medication_known", "drug_known"), "checked-links")
    both = F.col("medication_known") & F.col("drug_known")
    return checked.where(both).select("medication_id", "drug_id"), checked.where(~both)


def matched_names(names: DataFrame, drugs: DataFrame) -> DataFrame:
    """(name, drug_id, link_source) for each distinct ``name``; of equal drugs, the smallest drug_id is taken."""
    rated = drugs.select(plain_name("Drug").alias("name"), "drug_id")
    exact = rated.groupBy("name").agg(F.min("drug_id").alias("by_name"))
    generic = rated.groupBy(without_release_form(F.col("name")).alias("generic")).agg(F.min("drug_id").alias("by_generic"))
    found = names.join(exact, "name", "left").withColumn("generic", without_release_form(F.col("name"))).join(generic, "generic", "left")
    source = F.when(F.col("by_name").isNotNull(), "name").when(F.col("by_generic").isNotNull(), "generic_name").otherwise("none")
    return found.select("name", F.coalesce("by_name", "by_generic").alias("drug_id"), source.alias("link_source"))


def complete_links(medications: DataFrame, links: DataFrame, drugs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(completed bridge, given links that point to unknown ids).

    The bridge has one row per usable given link and one per medication without
    any; link_source tells the step that found it, and ``none`` that no drug matches.
    """
    given, unknown = given_links(links, medications, drugs)
    open_ones = medications.select("medication_id", plain_name("medication_name").alias("name")).join(given.select("medication_id"), "medication_id", "left_anti")
    # Written first, so that Spark can split a drug that makes up a large part of all prescriptions.
    names = written(matched_names(medications.select(plain_name("medication_name").alias("name")).distinct(), drugs), "drug-names")
    found = open_ones.join(names, "name", "left").select("medication_id", "drug_id", F.coalesce("link_source", F.lit("none")).alias("link_source"))
    return given.withColumn("link_source", F.lit("given")).unionByName(found), unknown


def link_medications_to_drugs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the completed bridge and the list of unusable given links below ``out``; return the bridge."""
    feeds = Feeds(spark, data_dir)
    out = out or run_dir(spark, "drug-links")
    bridge, unknown = complete_links(feeds.medications, feeds.medication_drugs, feeds.drug_ratings)
    bridge.write.parquet(f"{out}/medication_drugs")
    unknown.write.parquet(f"{out}/unknown_links")
    return spark.read.schema(bridge.schema).parquet(f"{out}/medication_drugs")


LINK_MEDICATIONS_TO_DRUGS_SQL = r"""
WITH r AS (SELECT drug_id, lower(trim("Drug")) AS name FROM drug_ratings),
m AS (SELECT medication_id, lower(trim(medication_name)) AS name FROM medications),
g AS (SELECT DISTINCT medication_id, drug_id FROM medication_drugs
      WHERE medication_id IN (SELECT medication_id FROM m) AND drug_id IN (SELECT drug_id FROM r)),
strip AS (SELECT name, replace(replace(replace(replace(replace(replace(replace(replace(name,
        ' xr', ''), ' er', ''), ' sr', ''), ' cr', ''), ' ir', ''), ' dr', ''), ' xl', ''), ' hct', '') AS generic
      FROM (SELECT name FROM r UNION SELECT name FROM m)),
a AS (SELECT name, min(drug_id) AS drug_id FROM r GROUP BY name),
b AS (SELECT generic, min(drug_id) AS drug_id FROM r JOIN strip USING (name) GROUP BY generic)
SELECT medication_id, drug_id, 'given' AS link_source FROM g
UNION ALL
SELECT medication_id, coalesce(a.drug_id, b.drug_id) AS drug_id,
       CASE WHEN a.drug_id IS NOT NULL THEN 'name' WHEN b.drug_id IS NOT NULL THEN 'generic_name' ELSE 'none' END
FROM m LEFT JOIN strip USING (name) LEFT JOIN a USING (name) LEFT JOIN b USING (generic)
WHERE medication_id NOT IN (SELECT medication_id FROM g)"""
