"""Find damaged records of WARC archives by comparing hash trees of two replicas.

Every record has a digest.  The records that start in one range of offsets form
a leaf node, and ranges join into wider ones up to the whole archive.  Replicas
whose roots agree are equal.  Where roots differ, only nodes that differ are
followed down to their records.  Both trees use the offsets of the trusted
replica, so a lost, added or longer record does not move those after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.sources.tables import cut_lineage

#: Bytes of the archive below one leaf node, and nodes below one node of the next level.
RANGE_BYTES = 1 << 16
FAN_OUT = 16


def resource_record(uri: Column, body: Column) -> Column:
    """A WARC resource record as text, with the two line breaks that end it; a null body is empty."""
    body = F.coalesce(body.cast("string"), F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"),
    )


def index_records(records: DataFrame) -> DataFrame:
    """Offset, length and digest of each record of (archive, record_id, record).

    Records stand in their archive by record_id, nulls first; equal record_ids
    by digest.  Only the index is shuffled, never the records.
    """
    index = records.select("archive", "record_id", F.octet_length("record").cast("long").alias("length"), F.sha2(F.col("record").cast("binary"), 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return index.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def place_records(trusted: DataFrame, replica: DataFrame) -> list[DataFrame]:
    """Both indexes with place: the trusted offset of the record_id, or of the last one before it.

    Archives that only the replica has keep their own offsets.
    """
    both = trusted.withColumn("trusted", F.lit(True)).unionByName(replica.withColumn("trusted", F.lit(False)))
    up_to = Window.partitionBy("archive").orderBy("record_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.max(F.col("trusted")).over(Window.partitionBy("archive"))
    place = F.coalesce(F.max(F.when(F.col("trusted"), F.col("offset"))).over(up_to), F.when(known, F.lit(0)), F.col("offset"))
    placed = cut_lineage(both.withColumn("place", place))
    return [placed.where("trusted"), placed.where("not trusted")]


def _digest_of(order: str) -> Column:
    """Digest of the digests of a group in their order."""
    name = lambda x: F.coalesce(x[order].cast("string"), F.lit(""))
    ordered = F.transform(F.sort_array(F.collect_list(F.struct(order, "digest"))), lambda x: F.concat(name(x), F.lit(":"), x["digest"]))
    return F.sha2(F.concat_ws(",", ordered).cast("binary"), 256).alias("digest")


def hash_tree(index: DataFrame) -> list[DataFrame]:
    """Nodes (archive, node, digest) per level, from leaf ranges up to one root per archive."""
    span = index.agg(F.max("place")).first()[0] or 0
    levels = [cut_lineage(index.groupBy("archive", F.floor(F.col("place") / RANGE_BYTES).alias("node")).agg(_digest_of("record_id")))]
    nodes = span // RANGE_BYTES
    while nodes:
        nodes //= FAN_OUT
        above = levels[-1].groupBy("archive", F.floor(F.col("node") / FAN_OUT).alias("parent")).agg(_digest_of("node"))
        levels.append(cut_lineage(above.withColumnRenamed("parent", "node")))
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of either side whose digest the other side lacks under the same keys."""
    other = right.select(*keys, F.col("digest").alias("other"))
    return left.join(other, keys, "full").where(~F.col("digest").eqNullSafe(F.col("other")))


def audit(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` differs from ``trusted``; both are results of :func:`index_records`.

    Returns archive, record_offset, record_id, length and damage: ``changed``,
    ``missing`` (from the replica) or ``unexpected`` (only there).  The offset and length
    are the trusted ones where there are any.  Records are matched by record_id
    and digest, wherever they start.  Equal replicas give no rows; so do two
    empty ones.  An archive name may not be null.
    """
    trusted, replica = place_records(trusted, replica)
    trees = [hash_tree(trusted), hash_tree(replica)]
    depth = max(map(len, trees))
    for tree in trees:  # a shorter replica gets more levels, each with its root alone
        while len(tree) < depth:
            tree.append(cut_lineage(tree[-1].groupBy("archive", F.floor(F.col("node") / FAN_OUT).alias("parent")).agg(_digest_of("node")).withColumnRenamed("parent", "node")))
    suspects = None
    for left, right in zip(*map(reversed, trees)):
        if suspects is not None:
            parent = [F.col("archive"), F.floor(F.col("node") / FAN_OUT).alias("parent")]
            below = suspects.select("archive", F.col("node").alias("parent"))
            left, right = (x.select(*parent, "node", "digest").join(below, ["archive", "parent"], "left_semi") for x in (left, right))
        suspects = cut_lineage(_differing(left, right, ["archive", "node"]).select("archive", "node"))
    inside = trusted.unionByName(replica).withColumn("node", F.floor(F.col("place") / RANGE_BYTES)).join(suspects, ["archive", "node"], "left_semi")
    # Copies are counted, so that each record matches one other at most.
    same = Window.partitionBy("archive", "record_id", "digest", "trusted").orderBy("offset")
    pair = Window.partitionBy("archive", "record_id", "digest", "copy")
    alone = inside.withColumn("copy", F.row_number().over(same)).withColumn("sides", F.count("*").over(pair)).where("sides = 1")
    turn = F.row_number().over(Window.partitionBy("archive", "record_id", "trusted").orderBy("offset", "digest"))
    sides = [F.max(F.when(F.col("trusted") == side, F.struct("offset", "length"))).alias(name) for side, name in ((True, "own"), (False, "other"))]
    found = alone.withColumn("turn", turn).groupBy("archive", "record_id", "turn").agg(*sides)
    damage = F.when(F.col("other").isNull(), "missing").when(F.col("own").isNull(), "unexpected").otherwise("changed")
    at = F.coalesce("own", "other")
    return found.select("archive", at["offset"].alias("record_offset"), "record_id", at["length"].alias("length"), damage.alias("damage"))
