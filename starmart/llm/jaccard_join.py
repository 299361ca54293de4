"""Groups of documents whose sets of word shingles overlap almost wholly, found by T-occurrence search.

Two documents are linked if their shingles in common are at least 90 % of
their shingles together.  A document of n shingles then needs T of them in
each partner.  An inverted list holds the documents of one shingle.  Long
lists can be left aside at first (DivideSkip): if a document's T - 1 longest
lists are left out, a partner must still occur in one of the others.

The join uses this twice:

1. *Across the cluster*, only each document's shortest lists are built.
   Documents that meet in one, and that a sketch of their sets can't tell
   apart, belong to one block.  All links lie within blocks.
2. *Within a block*, the short lists are merged over a heap, and the long ones
   are probed by binary search for what was found often enough.  A block too
   large for one task is cut into shards that are searched pair by pair.

Equal sets count as one throughout.  Searches return links enough to connect
what is connected, not all pairs.  Shingles are compared by 64-bit hashes, and
whole sets by 128-bit ones.  How often a shingle occurs is counted over all
documents, in a table of fixed size; it decides which lists count as short,
never which links exist.

Null and blank texts have empty sets and are linked with nothing.  Rows that
share an id are told apart by their sets.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.simhash import components
from starmart.llm.texts import groups, mix, read_table, split_words
from starmart.session import broadcast_if_small, checkpoint_dir

#: Linked documents share at least this part of all their shingles, in per cent.
OVERLAP = 90
_SHINGLE = 3
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)

# Shingle counts are kept in 2**18 places, and sent on in blocks of 2**12.
_COUNT_BITS, _COUNT_BLOCK = 18, 1 << 12
# Bytes of the sketch of a set.
_SKETCH = 256
# Members of one list that are compared with one another; those of longer lists are joined unseen.
_COMPARED = 2048
# Shingles that one search holds, about.
_SEARCH_SHINGLES = 2_000_000


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles (fewer words than a shingle: all of them as one)."""
    words = split_words([t.encode() for t in texts])
    h, first = words.hashes, words.first
    n = max(0, len(h) - _SHINGLE + 1)
    rolled = mix(sum((h[i : i + n] * _FACTORS[i] for i in range(_SHINGLE)), np.zeros(n, np.uint64)))
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= _SHINGLE:
            made = np.sort(rolled[start : end - _SHINGLE + 1])
            yield made[np.concatenate([[True], made[1:] != made[:-1]])]
        elif end > start:
            yield mix((h[start:end] * _FACTORS[: end - start]).sum(keepdims=True) + _FACTORS[3] * np.uint64(end - start))
        else:
            yield np.zeros(0, np.uint64)


def _all_sets(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[np.ndarray]:
    for batch in batches:
        for group in groups(batch.column(column)):
            yield from shingle_sets(group)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _COUNT_BITS, np.int64)
    for made in _all_sets(batches):
        np.add.at(counts, made >> np.uint64(64 - _COUNT_BITS), 1)
    blocks = counts.reshape(-1, _COUNT_BLOCK)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks))), pa.array(list(blocks))], ["block", "counts"])


def _add_counts(table: pa.Table) -> pa.Table:
    counts = table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, _COUNT_BLOCK).sum(axis=0)
    return pa.table({"block": table["block"][:1], "counts": pa.array([counts])})


def shingle_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """In how many documents the shingles of each place of the count table occur."""
    kind = "block long, counts array<long>"
    summed = docs.select(text).mapInArrow(_count_shingles, kind).groupBy("block").applyInArrow(_add_counts, kind).toArrow()
    counts = np.zeros(1 << _COUNT_BITS, np.int64).reshape(-1, _COUNT_BLOCK)
    for block, own in zip(summed["block"].to_pylist(), summed["counts"]):
        counts[block] = own.values.to_numpy()
    return counts.ravel()


def _needed(n: int) -> int:
    """Shingles that a set of ``n`` shares with any linked set."""
    return -(-OVERLAP * n // 100)


def _key(made: np.ndarray, i: int) -> int:
    """The ``i``-th half of the key of a whole set."""
    return int(mix(made * _FACTORS[i]).sum(dtype=np.uint64).view(np.int64))


def _profiler(shared):
    """For each text: size, 128-bit key and sketch of its set, and its shingles with the shortest lists."""
    kind = pa.struct([("n", pa.int64()), ("key1", pa.int64()), ("key2", pa.int64()), ("sketch", pa.binary()), ("rare", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n:long,key1:long,key2:long,sketch:binary,rare:array<long>>")
    def profile(texts: pa.Array) -> pa.Array:
        counts, rows = shared.value, []
        for group in groups(texts):
            for made in shingle_sets(group):
                often = counts[made >> np.uint64(64 - _COUNT_BITS)]
                rare = made[np.lexsort((made, often))[: len(made) - _needed(len(made)) + 1]]
                sketch = np.bincount(made % np.uint64(_SKETCH), minlength=_SKETCH).clip(max=255).astype(np.uint8)
                rows.append((len(made), _key(made, 0), _key(made, 1), sketch.tobytes(), rare.view(np.int64)))
        columns = list(zip(*rows)) or [()] * len(kind)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))

    return profile


def _near(n: np.ndarray, sketches: np.ndarray, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
    """Whether sizes and sketches allow rows ``a`` and ``b`` to be linked.

    Sketches count a set's shingles by hash range, so they lie no further
    apart than the number of shingles that only one of the sets holds.
    """
    apart = np.abs(sketches[a].astype(np.int16) - sketches[b]).sum(axis=-1, dtype=np.int64)
    similar = (100 + OVERLAP) * apart <= (100 - OVERLAP) * (n[a] + n[b])
    return similar & (100 * np.minimum(n[a], n[b]) >= OVERLAP * np.maximum(n[a], n[b]))


def _joined(n: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of rows, ordered by size, that connect all that near pairs connect."""
    label = np.arange(len(n))
    for x in range(len(n) - 1):
        end = int(np.searchsorted(n, 100 * n[x] // OVERLAP, side="right"))
        others = x + 1 + np.flatnonzero(label[x + 1 : end] != label[x])
        for y in others[_near(n, sketches, x, others)].tolist():
            if label[x] != label[y]:
                yield x, y
                label[label == label[y]] = label[x]


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, ordered by shingle, next to another with the same shingle; those at the ends of a batch stay too."""
    for batch in batches:
        shingle = batch["shingle"].to_numpy()
        same = np.concatenate([[True], shingle[1:] == shingle[:-1], [True]])
        yield batch.filter(pa.array((same[1:] | same[:-1])[: len(shingle)]))


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that join the members of each list into blocks.

    Rows come ordered by shingle, then by size.  A list may go on in the next
    or the last partition, so the first and the last list of a partition join
    all their members and are named, for joining their pieces.
    """
    left, right, ends = [], [], []

    def finish(table: pa.Table, at_edge: bool) -> None:
        shingle, node, n = (table[c].to_numpy() for c in ("shingle", "node", "n"))
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, _SKETCH)
        starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        sizes = np.diff(starts, append=len(shingle))
        edges = {0, len(starts) - 1} if at_edge else set()
        # Most lists have two members; these are compared all at once.
        twos = starts[sizes == 2]
        close = twos[_near(n, sketches, twos, twos + 1)]
        left.extend(node[close].tolist())
        right.extend(node[close + 1].tolist())
        for i in sorted(edges.union(np.flatnonzero(sizes > 2).tolist())):
            own = slice(starts[i], starts[i] + sizes[i])
            if i in edges or sizes[i] > _COMPARED:
                left.extend(node[own][:-1].tolist())
                right.extend(node[own][1:].tolist())
                if i in edges:
                    ends.append((int(shingle[starts[i]]), int(node[starts[i]])))
            else:
                for a, b in _joined(n[own], sketches[own]):
                    left.append(int(node[starts[i] + a]))
                    right.append(int(node[starts[i] + b]))

    # The last list of a batch waits for the next batch.
    waiting, first = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if waiting is not None:
            table = pa.concat_tables([waiting, table])
        shingle = table["shingle"].to_numpy()
        cut = int(np.searchsorted(shingle, shingle[-1]))
        if cut:
            finish(table.slice(0, cut), first)
            first = False
        elif len(shingle) > _COMPARED:
            # A very long list: its members are joined piece by piece.
            finish(table, True)
            cut, first = len(shingle) - 1, True
        waiting = table.slice(cut).combine_chunks()
    if waiting is not None:
        finish(waiting, True)
    kind = [pa.array(left + [e[1] for e in ends], pa.int64()), pa.array(right + [None] * len(ends), pa.int64())]
    yield pa.RecordBatch.from_arrays([*kind, pa.array([None] * len(left) + [e[0] for e in ends], pa.int64())], ["a", "b", "shingle"])


def _blocks(sets: DataFrame) -> DataFrame:
    """Blocks of more than one set, outside of which no set has a link: node, component."""
    order = ["shingle", "n", "node"]
    listed = sets.select(F.explode("rare").alias("shingle"), "n", "node").repartitionByRange(*order).sortWithinPartitions(*order)
    # Most shingles occur in one document only; sketches are added to the other lists.
    shared = listed.mapInArrow(_repeated, "shingle long, n long, node long").checkpoint()
    sketched = shared.join(broadcast_if_small(sets.select("node", "sketch"), 32 * sets.count()), "node")
    ordered = sketched.select(*order, "sketch").repartitionByRange(*order).sortWithinPartitions(*order)
    found = ordered.mapInArrow(_block_links, "a long, b long, shingle long").checkpoint()
    # Two rows for each partition at most, unless lists are very long.
    pieces = found.where("b is null")
    whole = pieces.groupBy("shingle").agg(F.min("a").alias("b"))
    across = pieces.select("a", "shingle").join(whole, "shingle").select("a", "b")
    joined = components(found.where("b is not null").select("a", "b").unionByName(across))
    return joined.unionByName(joined.select(F.col("component").alias("node"), "component").distinct())


def _merge(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct members of sorted lists, and in how many lists each occurs; the shortest lists are merged first."""
    heap = [(len(own), i, own) for i, own in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        length, i, b = heap[0]
        both = np.concatenate([a, b])
        both.sort(kind="stable")  # merges the two runs
        heapq.heapreplace(heap, (length + len(a), i, both))
    merged = heap[0][2] if heap else np.zeros(0, np.int64)
    starts = np.flatnonzero(np.diff(merged, prepend=-1))
    return merged[starts], np.diff(starts, append=len(merged))


def linked_sets(sets: list[np.ndarray], shard: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of ``sets`` with the required overlap, enough of them to connect all that such pairs connect.

    With ``shard`` numbers, only pairs from different shards count.
    """
    by_size = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in by_size], np.int64)
    m, label, links = len(sets), np.arange(len(sets)), []
    shard = None if shard is None else shard[by_size]
    flat = np.concatenate([sets[i] for i in by_size])
    order = np.argsort(flat, kind="stable")
    member = np.repeat(np.arange(m), sizes)[order]
    new = np.concatenate([[True], np.diff(flat[order]) != 0])
    numbers = np.cumsum(new) - 1
    ends = np.append(np.flatnonzero(new)[1:], len(flat))[numbers]
    # Lists one after the other, each in ascending order, as one sorted array for binary search.
    entries = numbers * m + member
    place = np.empty(len(flat), np.int64)
    place[order] = np.arange(len(flat))
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    for x in range(m):
        n = int(sizes[x])
        # Later members are at least as large, so a link needs this many shingles in common.
        needed = -(-2 * OVERLAP * n // (100 + OVERLAP))
        own = place[firsts[x] : firsts[x + 1]]
        lengths = ends[own] - own - 1
        if np.count_nonzero(lengths) < needed:
            continue
        longest = int(lengths.max())
        aside = min(needed - 1, int(needed / (0.01 * np.log(longest) + 1)))
        by_length = np.argsort(lengths, kind="stable")
        short, long = own[by_length[: n - aside]], own[by_length[n - aside :]]
        found, count = _merge([member[p + 1 : ends[p]] for p in short if ends[p] > p + 1])
        wanted = (count >= needed - aside) & (label[found] != label[x]) & (OVERLAP * sizes[found] <= 100 * n)
        if shard is not None:
            wanted &= shard[found] != shard[x]
        found, count = found[wanted], count[wanted]
        required = -(-OVERLAP * (n + sizes[found]) // (100 + OVERLAP))
        for at in range(0, len(long), 64):
            probed = numbers[long[at : at + 64], None] * m + found
            hit = np.minimum(np.searchsorted(entries, probed), len(entries) - 1)
            count = count + (entries[hit] == probed).sum(axis=0)
            alive = count + max(0, len(long) - at - 64) >= required
            found, count, required = found[alive], count[alive], required[alive]
            if not len(found):
                break
        for y in found[count >= required].tolist():
            if label[x] != label[y]:
                links.append((int(by_size[x]), int(by_size[y])))
                label[label == label[y]] = label[x]
    return links


def _search(table: pa.Table) -> pa.Table:
    """Links between the sets of one group of whole blocks, or of two shards of one block."""
    node, shard = table["node"].to_numpy(), table["shard"].to_numpy()
    flat = table["shingles"].combine_chunks()
    bounds = flat.offsets.to_numpy()
    hashes = flat.values.to_numpy().view(np.uint64)
    sets = [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
    # Within a shard, pairs are searched by the group that holds this shard alone.
    links = linked_sets(sets, shard if table["apart"][0].as_py() else None)
    return pa.table({"a": pa.array([node[a] for a, _ in links], pa.int64()), "b": pa.array([node[b] for _, b in links], pa.int64())})


def _set_reader():
    """For each text the 128-bit key of its set, and the set itself."""

    @F.arrow_udf("struct<key1:long,key2:long,shingles:array<long>>")
    def whole(texts: pa.Array) -> pa.Array:
        sets = [made for group in groups(texts) for made in shingle_sets(group)]
        keys = [pa.array([_key(made, i) for made in sets], pa.int64()) for i in range(2)]
        shingles = pa.array([made.view(np.int64) for made in sets], pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([*keys, shingles], ["key1", "key2", "shingles"])

    return whole


def _links(docs: DataFrame, sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links between sets of the same block: a, b."""
    members = sets.join(blocks, "node").select("node", "least_id", "key1", "key2", "n", "component").checkpoint()
    per_block = members.groupBy("component").agg(F.sum("n").alias("weight"))
    n_groups = 1 + (per_block.agg(F.sum("weight")).first()[0] or 0) // _SEARCH_SHINGLES
    per_block = per_block.select("component", F.ceil(F.col("weight") / _SEARCH_SHINGLES).alias("shards"))
    members = members.join(broadcast_if_small(per_block), "component")
    # Whole blocks are packed together; a shard k of a larger block meets each shard j in a group of its own.
    together = F.array(F.struct(F.lit(None).cast("long").alias("block"), F.pmod(F.xxhash64("component"), F.lit(n_groups)).alias("i"), F.lit(0).cast("long").alias("j"), F.lit(False).alias("apart")))
    meet = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("shards") - 1),
        lambda j: F.struct(F.col("component").alias("block"), F.least("shard", j).alias("i"), F.greatest("shard", j).alias("j"), (F.col("shard") != j).alias("apart")),
    )
    members = members.withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")))
    members = members.withColumn("search", F.when(F.col("shards") > 1, meet).otherwise(together))
    # The texts are read again for the few documents in blocks, found by id and told apart by their sets.
    wanted = broadcast_if_small(members.select(F.col("least_id").alias("__id")).distinct())
    again = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi").select(_set_reader()("text").alias("s"))
    searched = again.select("s.*").join(broadcast_if_small(members), ["key1", "key2"]).select("node", "shard", "shingles", F.explode("search").alias("at"))
    searched = searched.select("node", "shard", "shingles", "at.*")
    return searched.groupBy("block", "i", "j", "apart").applyInArrow(_search, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest id that can be reached over links, the
    row's own id included; null if no row that can be reached has an id.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counts = spark.sparkContext.broadcast(shingle_counts(docs))
    profiled = docs.select("doc_id", _profiler(counts)("text").alias("p")).select("doc_id", "p.*").checkpoint()
    sets = profiled.where("n > 0").groupBy("key1", "key2", "n")
    sets = sets.agg(F.min("doc_id").alias("least_id"), F.any_value(F.struct("sketch", "rare")).alias("first"))
    sets = sets.select(F.monotonically_increasing_id().alias("node"), "key1", "key2", "n", "least_id", "first.*").checkpoint()
    joined = components(_links(docs, sets, _blocks(sets)))
    member = sets.select("node", "key1", "key2", "least_id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = member.join(least, "component").select("key1", "key2", "component_id")
    found = profiled.where("n > 0").select("doc_id", "n", "key1", "key2").join(named, ["key1", "key2"])
    alone = profiled.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "n", "component_id").unionByName(alone).withColumnRenamed("n", "n_shingles")


def run_jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count of every document and the smallest id of its group."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
