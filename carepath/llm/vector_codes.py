"""Compress vectors to four bytes with learned codebooks, in integers throughout.

A vector is cut into four parts, and each part is replaced by the number of the
nearest of 256 codebook entries.  The Walsh-Hadamard transform of parts padded
with zeros to a power-of-two length D keeps distances up to the factor D, and
its first coefficients, in order of sign changes, carry most of them in smooth
vectors.  Squared differences are summed in that order, and an entry is out once
its sum passes the full distance of another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources.tables import cut_lineage, read_table, written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Integer steps per unit of a component.
SCALE = 1024
#: Coefficients summed between two eliminations, after the first three quarters.
STRIDE = 4
#: Vectors compared with a codebook at once.
BLOCK = 1024


def transformed(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, zero-padded to a power of two, by rising number of sign changes."""
    bits = max(parts.shape[1] - 1, 0).bit_length()
    x = np.zeros((len(parts), 1 << bits), np.int64)
    x[:, : parts.shape[1]] = parts
    for k in range(bits):
        pairs = x.reshape(len(x), -1, 2, 1 << k)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
    changes = np.arange(1 << bits)
    gray = changes ^ (changes >> 1)
    order = sum((gray >> k & 1) << (bits - 1 - k) for k in range(bits)) if bits else changes
    return x[:, order]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each part, ties to the lower number; both are transformed."""
    codes, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    width = parts.shape[1]
    dense = max(1, 3 * width // 4)
    for at in range(0, len(parts), BLOCK):
        x = parts[at : at + BLOCK]
        sums = np.zeros((len(x), len(entries)), np.int64)
        for k in range(dense):
            sums += (x[:, k, None] - entries[None, :, k]) ** 2
        likely = entries[sums.argmin(axis=1)]
        bound = ((x - likely) ** 2).sum(axis=1)
        row, entry = np.nonzero(sums <= bound[:, None])
        sums = sums[row, entry]
        for first in range(dense, width, STRIDE):
            sums += ((x[row, first : first + STRIDE] - entries[entry, first : first + STRIDE]) ** 2).sum(axis=1)
            left = sums <= bound[row]
            row, entry, sums = row[left], entry[left], sums[left]
        order = np.lexsort((entry, sums, row))
        best = order[np.searchsorted(row, np.arange(len(x)))]  # rows stay sorted, and each has an entry left
        codes[at : at + BLOCK], errors[at : at + BLOCK] = entry[best], sums[best] // width
    return codes, errors


def _parts(column: pa.Array, length: int) -> np.ndarray:
    """Vectors padded with zeros to ``length`` and cut: (row, part, component)."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    x = np.zeros((len(column), length), np.int64)
    x[np.arange(length) < sizes[:, None]] = column.flatten().to_numpy()
    return x.reshape(len(column), PARTS, length // PARTS)


def _sums(codebooks: np.ndarray):
    """Per task, the count of each entry's parts and the sums of their components, one row per number."""
    entries = [transformed(book) for book in codebooks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for batch in batches:
            x = _parts(batch.column("vector"), PARTS * codebooks.shape[2])
            for part, book in enumerate(entries):
                codes = nearest(transformed(x[:, part]), book)[0]
                np.add.at(totals[part], (codes, slice(0, -1)), x[:, part])
                totals[part, :, -1] += np.bincount(codes, minlength=len(book))
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.reshape(-1)[cells])], names=["cell", "total"])

    return run


def _codes(codebooks: np.ndarray):
    entries = [transformed(book) for book in codebooks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _parts(batch.column("vector"), PARTS * codebooks.shape[2])
            found = [nearest(transformed(x[:, part]), book) for part, book in enumerate(entries)]
            codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(errors for _, errors in found))],
                names=["vec_id", "label", "code", "error"],
            )

    return run


def learned_codebooks(vectors: DataFrame, length: int) -> np.ndarray:
    """Codebooks (part, entry, component) after all rounds, started from the vectors with the smallest vec_ids."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").toArrow()
    books = _parts(first.column("vector").combine_chunks(), length).transpose(1, 0, 2).copy()
    for _ in range(ROUNDS):
        sums = vectors.select("vector").mapInArrow(_sums(books), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        totals.reshape(-1)[sums.column("cell").to_numpy()] = sums.column("total").to_numpy()
        used = totals[:, :, -1] > 0
        books[used] = totals[used][:, :-1] // totals[used][:, -1:]
    return books


def compress(vectors: DataFrame) -> DataFrame:
    """Learn four codebooks from all vectors and give each vector its code.

    ``vectors`` has vec_id, embedding and label; a component x counts as
    ``floor(1024 * x)``.  Vectors that are null or hold null or non-finite
    components are left out.  Shorter vectors, and a length that four does not
    divide, are padded with zeros.  Repeated rows, and rows without vec_id, get a
    code each; the latter start a codebook only if other vectors do not fill it.  Other columns
    are ignored, and no usable vectors give no rows.  Components too large for exact 64-bit
    distances (about 20,000 for 64 components) are an error.

    Returns vec_id, code (two hexadecimal digits per part), error (squared
    distance to the coded vector), label_error (sum of the errors of all vectors
    with that label; null is a label) and codebooks_sha256 (of all components by part, entry and position,
    joined by commas).
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("long")).alias("vector")
    )
    usable = cut_lineage(usable)
    largest = F.array_max(F.transform("vector", lambda x: F.greatest(x, -x)))
    size, most = usable.agg(F.max(F.size("vector")), F.max(largest)).first()
    length = PARTS * max(1, -(-(size or 0) // PARTS))
    padded = 1 << (length // PARTS - 1).bit_length()
    if 4 * padded**3 * (most or 0) ** 2 >= 2**63:
        raise ValueError(f"component {most / SCALE} is too large for exact distances")
    books = learned_codebooks(usable, length)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    label = dict(usable.dtypes)["label"]
    coded = cut_lineage(usable.mapInArrow(_codes(books), f"vec_id long, label {label}, code string, error long"))
    totals = written(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, coded["label"].eqNullSafe(totals["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all vectors of the embedding table."""
    return compress(read_table(spark, data_dir, "embeddings"))
