"""Exact nearest vectors by integer inner product, from tiled matrix products.

Queries are packed into a block of bounded size that every task gets; more
queries than one block holds take further passes.  A task multiplies the block
with one tile of vectors after the other and keeps each query's best few, so
it holds one tile of scores at a time.  The lists of all tasks are merged in a
tree, a few lists at a time.

Each component x counts as ``floor(256 * x)``.  Vectors that are null or hold
a null or non-finite component, and rows without an id, take no part; shorter
vectors count as padded with zeros.  A vector is never a neighbour of its own
id.  Rows that share an id count as one: the best of their scores stands.  Ties
go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import read_table

#: Queries of one pass; with their vectors they go to every task.
QUERIES_PER_PASS = 50_000
_QUERY_TILE, _VECTOR_TILE = 512, 2048
# Lists that are merged into one at each level of the tree.
_FAN_IN = 16
_LARGEST = 2**63 - 1
# Score of an empty place.
_NONE = -_LARGEST
_LISTS = "query_id long, task int, best array<struct<lowness:long,vec_id:long>>"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of whole numbers, held exactly by doubles; padded with zeros to one width."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(256.0 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; beyond 64 bits they count as the largest such number."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, width) < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = whole(a) @ whole(b).T if width else np.zeros((len(a), len(b)), object)
    return np.clip(exact, _NONE + 1, _LARGEST).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``k`` highest scores and their ids, ties to the smaller id."""
    if scores.shape[1] > k:
        # Everything at least as high as the k-th score of its row is in reach.
        bar = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        kept = np.flatnonzero((scores >= bar[:, None]).any(axis=0))
        scores, ids = scores[:, kept], ids[:, kept] if ids.ndim == 2 else ids[kept]
    ids = np.broadcast_to(ids, scores.shape)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def _one_for_each_id(scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores with one column for each distinct id, the highest of its columns."""
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))
    if len(first) == len(ids):
        return scores, ids
    return np.maximum.reduceat(scores[:, order], first, axis=1), ids[order[first]]


def _merge(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``k`` best places of several lists; an id that several lists hold takes one place."""
    for _ in range(2):
        order = np.lexsort((ids, -scores), axis=1)
        scores, ids = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)
        again = np.tril(ids[:, :, None] == ids[:, None, :], -1).any(axis=2) & (scores > _NONE)
        if not again.any():
            break
        scores, ids = np.where(again, _NONE, scores), np.where(again, _LARGEST, ids)
    return scores[:, :k], ids[:, :k]


def _searcher(block, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = block.value
        scores = np.full((len(query_ids), k), _NONE, np.int64)
        found = np.full((len(query_ids), k), _LARGEST, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _VECTOR_TILE):
                tile = batch.slice(at, _VECTOR_TILE)
                ids, vectors = tile.column(0).to_numpy(), _matrix(tile.column(1))
                for q in range(0, len(query_ids), _QUERY_TILE):
                    rows = slice(q, q + _QUERY_TILE)
                    own = _product(queries[rows], vectors)
                    own[query_ids[rows, None] == ids] = _NONE
                    top, top_ids = _best(*_one_for_each_id(own, ids), k)
                    scores[rows], found[rows] = _merge(np.hstack([scores[rows], top]), np.hstack([found[rows], top_ids]), k)
        real = scores > _NONE
        if real.any():
            lists = pa.StructArray.from_arrays([pa.array(-scores[real]), pa.array(found[real])], ["lowness", "vec_id"])
            ends = np.concatenate([[0], np.cumsum(real.sum(axis=1))]).astype(np.int32)
            task = np.full(len(query_ids), TaskContext.get().partitionId(), np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(task), pa.ListArray.from_arrays(pa.array(ends), lists)], ["query_id", "task", "best"])

    return search


def _first_of_each_id(lists: Column, k: int) -> Column:
    """The ``k`` best entries of several lists, one for each id."""
    ordered = F.array_sort(F.flatten(lists))
    full = lambda kept, b: (F.size(kept) >= k) | F.exists(kept, lambda x: x["vec_id"] == b["vec_id"])
    return F.aggregate(ordered, F.slice(ordered, 1, 0), lambda kept, b: F.when(full(kept, b), kept).otherwise(F.concat(kept, F.array(b))))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best neighbours of each row that ``is_query`` selects: query_id, rank, vec_id, score."""
    spark = vectors.sparkSession
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & ~bad)
    asked = sound.where(is_query).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v")).distinct()
    rows = sound.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"))
    n_passes = max(1, -(-asked.count() // QUERIES_PER_PASS))
    lists = None
    for i in range(n_passes):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(n_passes)) == i).toArrow().combine_chunks()
        ids = block["id"].to_numpy()
        queries = _matrix(block["v"].combine_chunks()) if len(ids) else np.zeros((0, 0))
        own = rows.mapInArrow(_searcher(spark.sparkContext.broadcast((ids, queries)), k), _LISTS)
        lists = own if lists is None else lists.unionByName(own)
    n_tasks = 1 + (vectors.select(F.spark_partition_id().alias("task")).agg(F.max("task")).first()[0] or 0)
    merged = _first_of_each_id(F.collect_list("best"), k).alias("best")
    # Tasks are numbered on from pass to pass.
    n_lists = n_passes * n_tasks
    while n_lists > _FAN_IN:
        lists = lists.groupBy("query_id", F.floor(F.col("task") / _FAN_IN).alias("task")).agg(merged)
        n_lists = -(-n_lists // _FAN_IN)
    # The last level takes all lists of a query, whatever their numbers.
    lists = lists.groupBy("query_id").agg(merged)
    found = lists.select("query_id", F.posexplode("best").alias("place", "b"))
    return found.select("query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", (-F.col("b.lowness")).alias("score"))


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best neighbours of every fiftieth vector among all others."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
