"""Mix documents to target weights over a tree of domains, languages and sources.

A token budget is shared out from the root by weight.  A node that cannot fill
its share gives the rest to its siblings, and only what all of them cannot
fill goes to the siblings of their parent.  Each source then supplies whole
epochs of its documents and a prefix of the next one, in seeded order.  The
prefix ends with the document that reaches the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.llm.tokens import shared_encoder, tokenizer_file
from carepath.sources.tables import cut_lineage, read_table

LEVELS = ("domain", "language", "source")
#: Tokens by which a budget may miss a whole number through floating point.
ROUNDING = 1e-3
LONG_TEXT_WORDS = 400
#: Target weights of a production mix; nodes not named weigh 1.
WEIGHTS = {
    ("long",): 7.0, ("short",): 3.0,
    ("long", "en"): 6.0, ("long", "de"): 1.5, ("long", "fr"): 1.5, ("long", "es"): 1.0,
    ("short", "en"): 4.0, ("short", "de"): 2.0, ("short", "fr"): 2.0, ("short", "es"): 2.0,
}


def count_words() -> Column:
    """Words of the text column."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(nodes: DataFrame, parent: list[str], child: str) -> DataFrame:
    """Add share: the part of ``budget`` for each child of a parent, by weight and up to ``capacity``.

    Children that fill up first come first; the level that the others reach
    follows from the budget and weight they leave.
    """
    fill = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf"))
    order = Window.partitionBy(*parent).orderBy("fill", child)
    taken = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = nodes.withColumn("fill", fill).withColumn("level", F.coalesce(F.try_divide(F.col("budget") - taken, weight), F.lit(0.0)))
    full = F.col("fill") <= F.col("level")
    reached = F.max(F.when(~full, F.greatest("level", F.lit(0.0)))).over(Window.partitionBy(*parent))
    return levelled.withColumn("share", F.when(full, F.col("capacity")).otherwise(F.col("weight") * reached)).drop("fill", "level")


def leaf_budgets(leaves: DataFrame, weights: dict[tuple[str, ...], float], budget: Column) -> DataFrame:
    """``leaves`` (the levels and capacity) with the token budget of each."""
    spark = leaves.sparkSession
    plan = leaves.groupBy().agg(budget.cast("double").alias("budget"))
    keys: list[str] = []
    for depth, level in enumerate(LEVELS, 1):
        known = [(*path, float(w)) for path, w in weights.items() if len(path) == depth]
        schema = ", ".join(f"{x} string" for x in LEVELS[:depth]) + ", weight double"
        nodes = leaves.groupBy(*keys, level).agg(F.sum("capacity").cast("double").alias("capacity"))
        nodes = nodes.join(plan, keys) if keys else nodes.crossJoin(F.broadcast(plan))
        keys = [*keys, level]
        nodes = nodes.join(spark.createDataFrame(known, schema), keys, "left").fillna({"weight": 1.0})
        plan = share_out(nodes, keys[:-1] or [F.lit(0)], level).select(*keys, F.col("share").alias("budget"))
    return plan


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``documents`` with the number of tokens in place of text, the end id of each document included."""
    kept = [c for c in documents.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        for batch in batches:
            tokens = [len(ids) // 4 + 1 for ids in encoder.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(tokens, pa.int64())], names=[*kept, "tokens"])

    schema = T.StructType([documents.schema[c] for c in kept]).add("tokens", "long")
    return documents.select(*kept, "text").mapInArrow(count, schema)


def prefix_ends(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The last place inside the prefix of each source that ends before its last document.

    ``documents`` holds the levels, place and tokens; ``plan`` the levels, rest
    (tokens wanted) and steps.  The first search goes over equal ranges of
    places and the second over the documents of one range, so neither orders a
    whole source.
    """
    step = F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("steps"))
    # Written first, so that Spark can split a source with very many documents in the join.
    placed = cut_lineage(documents.join(plan.where("rest > 0"), list(LEVELS)).withColumn("step", step))
    by_step = Window.partitionBy(*LEVELS).orderBy("step")
    steps = placed.groupBy(*LEVELS, "step", "rest").agg(F.sum("tokens").alias("tokens")).withColumn("reached", F.sum("tokens").over(by_step))
    last_steps = steps.where("reached >= rest and reached - tokens < rest").select(*LEVELS, "step", (F.col("reached") - F.col("tokens")).alias("before"))
    inside = placed.join(cut_lineage(last_steps), [*LEVELS, "step"])
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place"))  # equal places count together
    return inside.withColumn("reached", reached).where("reached >= rest").groupBy(*LEVELS).agg(F.min("place").alias("last"))


def mix(
    documents: DataFrame, domain: Column, weights: dict[tuple[str, ...], float], share: float, epochs: int, vocabulary: str, seed: int = 17
) -> DataFrame:
    """Documents drawn so that the tokens of each domain, language and source follow ``weights``.

    The budget is ``share`` of all tokens, counted with the tokenizer file
    ``vocabulary``; each document has one more for its end, so a null or empty
    text counts as one.  ``domain`` is computed from the columns of
    ``documents``, which include doc_id, lang, source and text; a null or empty
    name counts as an unnamed node.  A source gives each document up to
    ``epochs`` times.  Its last epoch is the shortest prefix, in an order set
    by ``seed``, that reaches its budget.

    Returns the columns of ``documents`` and epoch (from 0; replaces a column of
    that name).  Repeated rows are drawn together.
    """
    names = {"domain": domain, "language": F.col("lang"), "source": F.col("source")}
    node = {f"__{k}": F.coalesce(v.cast("string"), F.lit("")) for k, v in names.items()}
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    narrow = cut_lineage(count_tokens(documents.select(*(v.alias(k[2:]) for k, v in node.items()), place.alias("place"), "text"), vocabulary))
    leaves = narrow.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
    leaves = cut_lineage(leaves.withColumn("capacity", F.col("tokens") * epochs))
    budgets = leaf_budgets(leaves, weights, F.sum("tokens") * share)
    # A share may miss a whole number of epochs by a rounding error.
    whole = F.least(F.floor((F.col("budget") + ROUNDING) / F.col("tokens")), F.lit(epochs))
    rest = F.col("budget") - F.col("whole") * F.col("tokens")
    plan = leaves.join(budgets, list(LEVELS)).withColumn("whole", whole).select(
        *LEVELS, "whole", F.when((F.col("whole") < epochs) & (rest > ROUNDING), rest).otherwise(0.0).alias("rest"), F.ceil(F.sqrt("documents")).alias("steps")
    )
    plan = cut_lineage(plan)
    cuts = plan.join(prefix_ends(narrow, plan), list(LEVELS), "left").select(*(F.col(x).alias(f"__{x}") for x in (*LEVELS, "whole", "last")))
    drawn = documents.drop("epoch").withColumns(node).withColumn("__place", place).join(cut_lineage(cuts), list(node))
    times = F.col("__whole") + F.coalesce(F.col("__place") <= F.col("__last"), F.lit(False)).cast("long")
    drawn = drawn.where(times > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), times - 1)))
    return drawn.select(*documents.drop("epoch").columns, F.col("epoch").cast("int").alias("epoch"))


def by_length() -> Column:
    """The domain of a document in the production mix: long or short text."""
    return F.when(count_words() >= LONG_TEXT_WORDS, "long").otherwise("short")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole document table mixed to the production weights, each document up to four times."""
    return mix(read_table(spark, data_dir, "documents"), by_length(), WEIGHTS, share=0.7, epochs=4, vocabulary=tokenizer_file())
