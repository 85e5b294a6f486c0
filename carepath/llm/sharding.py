"""Deal documents into shards of equal row counts on a consistent-hash ring.

Every shard owns many points of a ring (virtual nodes), and a document belongs
to the next point clockwise from its own place.  Loads are bounded: a shard
takes its share of all rows and no more, and what overflows goes on clockwise to
the next shard with room.  One more shard therefore moves few documents beyond
those that it takes itself.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources.tables import cut_lineage, read_table

#: Places on the ring (a power of two) and points that each shard owns.
PLACE_BITS = 16
POINTS = 256


def ring(shards: int) -> list[int]:
    """The shard that owns each place of the ring."""
    places = 1 << PLACE_BITS
    points: dict[int, int] = {}
    for number in range(POINTS):
        for shard in range(shards):
            at = int.from_bytes(hashlib.blake2b(f"{shard}/{number}".encode(), digest_size=8).digest(), "little") % places
            points.setdefault(at, shard)
    owners, owner = [0] * places, points[min(points)]
    for place in reversed(range(places)):
        owner = owners[place] = points.get(place, owner)
    return owners


def assigned(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(place, first, last, shard, slot) ranges for the rows of each place, numbered from 0 there.

    Shards first keep the rows of their own places, then take what overflows.
    Row counts differ by one at most.
    """
    owners = ring(shards)
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled, ranges, over = [0] * shards, [], []

    def take(place: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - filled[shard])
        if taken:
            ranges.append((place, first, first + taken - 1, shard, filled[shard]))
            filled[shard] += taken
        return first + taken

    for place, n in sorted(counts.items()):
        left = take(place, 0, n, owners[place])
        if left < n:
            over.append((place, left, n))
    for place, first, end in over:
        at = place
        while first < end:
            at = (at + 1) % len(owners)
            if filled[owners[at]] < room[owners[at]]:
                first = take(place, first, end, owners[at])
    return ranges


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Give every row a shard (from 0) and a slot there (from 0, without gaps).

    The row counts of shards differ by one at most.  Any number of rows may
    share a doc_id, have none or be equal: each gets a slot of its own.  Other
    columns are ignored, and an empty table stays empty.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has
    none), text_crc32 (0 for a null text), law (``rows``: equal row counts), shard, slot
    and grown_shard (always null: overflow depends on all rows, so a larger ring cannot be told from one).
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    key = F.xxhash64("doc_id")
    # The last sort key splits rows that agree in all others between tasks.
    order = ["place", "key", "text_crc32", "row"]
    rows = rows.withColumns({"place": F.shiftrightunsigned(key, 64 - PLACE_BITS), "key": key, "row": F.monotonically_increasing_id()})
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("key", "row")
    # A row's number holds its partition above bit 33 and its position there below.
    rows = cut_lineage(rows.withColumn("number", F.monotonically_increasing_id()))
    part = F.shiftright("number", 33)
    held = rows.groupBy(part.alias("part"), "place").count().orderBy("part", "place").collect()  # a place spans few parts
    counts: dict[int, int] = {}
    sizes: dict[int, int] = {}
    for row in held:
        counts[row["place"]] = counts.get(row["place"], 0) + row["count"]
        sizes[row["part"]] = sizes.get(row["part"], 0) + row["count"]
    parts = list(zip(sizes, accumulate(sizes.values(), initial=0)))
    places = dict(zip(sorted(counts), accumulate((counts[p] for p in sorted(counts)), initial=0)))
    ranges = [(place, places[place] + first, places[place] + last, shard, slot) for place, first, last, shard, slot in assigned(counts, shards)]
    offsets = F.broadcast(spark.createDataFrame(parts, "part long, before long"))
    targets = F.broadcast(spark.createDataFrame(ranges, "place long, first long, last long, shard int, slot long"))
    ranked = rows.withColumn("part", part).join(offsets, "part").withColumn("rank", F.col("before") + F.col("number").bitwiseAND((1 << 33) - 1))
    return ranked.join(targets, (ranked["place"] == targets["place"]) & F.col("rank").between(F.col("first"), F.col("last"))).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole document table dealt into 16 shards."""
    return shard_documents(read_table(spark, data_dir, "documents"))
