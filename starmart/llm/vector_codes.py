"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and every part position has a codebook that
is learned in a few passes over all vectors: assign each part to its nearest
entry, then move every entry to the mean of its parts.  A pass sends only sums
to the driver, as many as the codebooks have components.

The nearest entry is found in whole numbers.  Parts and entries are padded
with zeros to a power of two and put through the Walsh-Hadamard transform,
which multiplies every squared distance by the padded width and gathers most
of it in the coefficients that change sign least often.  Squared differences
are added up in that order, and an entry is given up once its sum is above the
full distance of the best first guess.

A component x counts as ``floor(1024 * x)``, kept within the range where all
distances fit into 64 bits (beyond 65,536 either way for parts of 16
components).  Vectors that are null or hold a null or non-finite component are
dropped; shorter vectors are padded with zeros.  Rows without an id get codes
but never start a codebook while there are others.  A table without vectors
gives empty codebooks and no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import read_table
from starmart.session import broadcast_if_small, checkpoint_dir

PARTS, ENTRIES, PASSES = 4, 256, 4
_SCALE = 1024.0
# Rows that are compared with all entries at once, and coefficients between two checks of the sums.
_TILE, _STEP = 512, 4


@cache
def _sequency_order(size: int) -> np.ndarray:
    """Places of the transform's coefficients, by how often their function changes sign."""
    index = np.arange(size)
    signs = np.bitwise_count(index[:, None] & index) % 2
    return np.argsort(np.count_nonzero(np.diff(signs, axis=1), axis=1), kind="stable")


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, padded with zeros to a power of two, in sequency order."""
    size = 1 << max(0, rows.shape[1] - 1).bit_length()
    out = np.zeros((len(rows), size), np.int64)
    out[:, : rows.shape[1]] = rows
    half = 1
    while half < size:
        pairs = out.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        out = np.stack([a + b, a - b], axis=2).reshape(len(rows), size)
        half *= 2
    return out[:, _sequency_order(size)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the first nearest row of ``entries`` and the squared distance; both transformed."""
    size = parts.shape[1]
    partial = np.zeros((len(parts), len(entries)), np.int64)
    for i in range(min(_STEP, size)):
        partial += np.square(parts[:, i, None] - entries[:, i])
    limit = np.square(parts - entries[partial.argmin(axis=1)]).sum(axis=1)
    row, entry = np.nonzero(partial <= limit[:, None])
    total = partial[row, entry]
    for at in range(_STEP, size, _STEP):
        columns = slice(at, at + _STEP)
        total += np.square(parts[row, columns] - entries[entry, columns]).sum(axis=1)
        alive = total <= limit[row]
        row, entry, total = row[alive], entry[alive], total[alive]
    # What is left is ordered by row, then by entry; every row keeps its first guess at least.
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.repeat(np.minimum.reduceat(total, starts), np.diff(starts, append=len(row)))
    hits = np.flatnonzero(total == least)
    first = hits[np.flatnonzero(np.diff(row[hits], prepend=-1))]
    return entry[first], total[first] // size


def _whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, cut into parts of ``width`` components: rows, parts, components."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(_SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    size = 1 << max(0, width - 1).bit_length()
    bound = 2.0 ** ((60 - (size * max(1, width)).bit_length()) // 2)
    out = np.zeros((len(lengths), PARTS * width), np.int64)
    out[np.arange(PARTS * width) < lengths[:, None]] = np.clip(flat, -bound, bound).astype(np.int64)
    return out.reshape(len(lengths), PARTS, width)


def _assigned(vectors: pa.Array, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts, entry numbers and squared distances of the vectors, a tile at a time."""
    entries = [transform(book) for book in books]
    for at in range(0, len(vectors), _TILE):
        parts = _whole_numbers(vectors.slice(at, _TILE), books.shape[2])
        found = [nearest_entries(transform(parts[:, i]), entries[i]) for i in range(PARTS)]
        yield parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _sums(shared):
    """Each task's sums for new entries: ``slot`` numbers part, entry, and count or component."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        n_parts, n_entries, width = books.shape
        totals = np.zeros((n_parts * n_entries, width + 1), np.int64)
        for batch in batches:
            for parts, entry, _ in _assigned(batch.column(0), books):
                place = (entry + np.arange(n_parts) * n_entries).ravel()
                order = np.argsort(place, kind="stable")
                starts = np.flatnonzero(np.diff(place[order], prepend=-1))
                counted = np.hstack([np.ones((len(place), 1), np.int64), parts.reshape(-1, width)])
                totals[place[order[starts]]] += np.add.reduceat(counted[order], starts)
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.ravel()[slots])], ["slot", "total"])

    return add_up


def sound_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & ~bad)


def learn_codebooks(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Codebooks over all vectors: parts, entries, components.

    They start from the vectors with the smallest ids (of equal ids, the
    smaller vectors); entries that no part is nearest to stay as they are.
    """
    spark = vectors.sparkSession
    rows = sound_vectors(vectors, vector).select(F.col(vec_id).alias("id"), F.col(vector).alias("v"))
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 0
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(ENTRIES).toArrow()["v"].combine_chunks()
    books = _whole_numbers(first, -(-longest // PARTS)).transpose(1, 0, 2).copy()
    if not books.size:
        return books
    for _ in range(PASSES):
        summed = rows.select("v").mapInArrow(_sums(spark.sparkContext.broadcast(books)), "slot long, total long")
        # One row for each component of the codebooks at most.
        found = summed.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        totals.ravel()[found["slot"].to_numpy()] = found["total"].to_numpy()
        used = totals[:, :, 0] > 0
        books[used] = totals[used][:, 1:] // totals[used][:, :1]
    return books


def encode(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Sound rows of ``vectors`` with ``code`` (two hexadecimal digits a part) and ``error`` (squared distance)."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    @F.arrow_udf("struct<code:string,error:long>")
    def coded(batch: pa.Array) -> pa.Array:
        codes, errors = [], [np.zeros(0, np.int64)]
        for _, entry, distance in _assigned(batch, shared.value) if shared.value.size else ():
            codes += [row.tobytes().hex() for row in entry.astype(np.uint8)]
            errors.append(distance.sum(axis=1))
        if len(codes) < len(batch):  # vectors without components
            codes, errors = ["00" * PARTS] * len(batch), [np.zeros(len(batch), np.int64)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate(errors))], ["code", "error"])

    made = sound_vectors(vectors, vector).withColumn("__coded", coded(F.col(vector)))
    return made.withColumn("code", F.col("__coded.code")).withColumn("error", F.col("__coded.error")).drop("__coded")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors with its label, and a digest of the codebooks."""
    checkpoint_dir(spark)
    vectors = read_table(spark, tables_dir, "embeddings")
    books = learn_codebooks(vectors)
    coded = encode(vectors, books).select("vec_id", "label", "code", "error").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
