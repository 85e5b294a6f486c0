"""Pack tokenised documents into fixed-length sequences by hierarchical best fit.

Every group of pieces is packed by best fit, longest first.  Nearly full
sequences are done.  The others are merged, several groups at a time, and
packed again as items, until one group is left.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.tokens import END_ID, shared_encoder, tokenizer_file
from carepath.llm.words import sorted_groups
from carepath.sources.tables import cut_lineage, read_table

#: Pieces packed in one group, and groups merged into one for the next round.
GROUP_ITEMS = 50_000
MERGED_GROUPS = 8
#: A group passes on its sequences of at most half the capacity (one at most)
#: and so many of the emptiest others, the only ones worth another round.
PASSED_ON = 256


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Put each length into the fullest bin that has room: (bin, offset) of each, and the fill of each bin."""
    bins, offsets, fills = [], [], []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin has room r
    for n in lengths:
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(fills)
            fills.append(0)
        bins.append(number)
        offsets.append(capacity - room)
        fills[number] += n
        if left := room - n:
            with_room.setdefault(left, []).append(number)
            rooms |= 1 << left
    return bins, offsets, fills


def _packed(round_no: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["group"]):
            bins, offsets, fills = best_fit(group.column("length").to_pylist(), capacity)
            fills = np.array(fills)
            again = np.zeros(len(fills), bool)
            again[np.argsort(fills, kind="stable")[:PASSED_ON]] = True
            again &= fills < capacity
            first = (round_no << 56) + (group.column("group")[0].as_py() << 24)
            for name, values in (("bin", first + np.array(bins)), ("at", np.array(offsets)), ("fill", fills[bins]), ("again", again[bins])):
                group = group.append_column(name, pa.array(values))
            yield from group.drop_columns(["group"]).to_batches()

    return run


def _fit(items: DataFrame, key: list[str], groups: int, round_no: int, capacity: int) -> DataFrame:
    """``items`` (with a length) plus the bin of each, its offset there, the bin's fill and whether to pack that again."""
    dealt = items.withColumn("group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    dealt = dealt.repartition("group").sortWithinPartitions("group", F.desc("length"), *key)
    schema = ", ".join(f"{c} {t}" for c, t in items.dtypes) + ", bin long, at long, fill long, again boolean"
    return cut_lineage(dealt.mapInArrow(_packed(round_no, capacity), schema))


def pack(pieces: DataFrame, key: list[str], capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose long column length is from 1 to ``capacity``.

    ``key`` names columns that tell pieces apart; where rows repeat, each gets
    a place of its own.  Pieces fill a sequence from offset 0 without gaps.  An
    empty table stays empty.
    """
    groups = max(1, math.ceil(pieces.count() / GROUP_ITEMS))
    rounds = [_fit(pieces, key, groups, 0, capacity)]
    while groups > 1:
        groups = math.ceil(groups / MERGED_GROUPS)
        again = rounds[-1].where("again").select(F.col("bin").alias("item"), F.col("fill").alias("length")).distinct()
        rounds.append(_fit(again, ["item"], groups, len(rounds), capacity))
    places = None
    for packed in reversed(rounds):
        if places is not None:
            packed = packed.join(places.withColumnRenamed("item", "bin"), "bin", "left").withColumns(
                {"bin": F.coalesce("final", "bin"), "at": F.col("at") + F.coalesce("shift", F.lit(0))}
            )
        if packed is not None and "item" in packed.columns:
            places = packed.select("item", F.col("bin").alias("final"), F.col("at").alias("shift"))
    return packed.select(*pieces.columns, F.col("bin").alias("sequence_id"), F.col("at").alias("offset"))


def _cut(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(path)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids += END_ID
                total = len(ids) // 4
                start = 0
                for piece in range(math.ceil(total / capacity)):
                    end = total - capacity * (math.ceil(total / capacity) - 1 - piece)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    start = end
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), *[pa.int64()] * 3])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most ``capacity`` ids.

    A document is its ids and the end id 0, so a null or empty text has one id.
    Only a document longer than ``capacity`` is cut, into pieces of
    ``capacity`` ids of which the first may be shorter.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit integers), sequence_id and offset.  Repeated rows are
    packed once each, rows without doc_id too; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = texts.mapInArrow(_cut(tokenizer, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long")
    return pack(cut_lineage(pieces), ["doc_id", "piece", "ids_crc32"], capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole document table packed into sequences of 2,048 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
