"""Near-duplicate groups by SimHash, found with the generalised pigeonhole principle.

Every text gets a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits are linked, and links are followed to whole
components.  To find all links without comparing all pairs, the 64 bits are
cut into parts that keep correlated bits together, and each part gets its own
threshold t (or none).  If the thresholds of m parts add up to
``distance - m + 1``, two fingerprints within ``distance`` bits differ in at
most t bits of at least one part.  So each fingerprint is stored under the
value of each part, probed under all values up to t bits away, and checked in
full.  The parts and thresholds that promise the fewest candidates are chosen
by dynamic programming on a sample; the sample steers the cost only, never
which links are found.

Equal fingerprints are folded into one before any join.  A null or empty text
has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import groups, read_table
from starmart.session import checkpoint_dir, new_run_dir

BITS = 64
_SEED = 42
_WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Row v holds the eight bits of byte v, highest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)

# Fingerprints sampled to estimate candidate counts.
SAMPLE = 2048
# A probe costs about as much as checking this many candidates.
_PROBE_COST = 4.0


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text's word shingles (fewer words: all of them; none: zero)."""
    words = _WORDS(text.translate(_LOWER))
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [" ".join(words)]
    else:
        shingles = map(" ".join, zip(*(words[i:] for i in range(shingle))))
    hashed = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in shingles], ">u8")
    of_bytes = hashed.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(of_bytes[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashed)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash of each whole text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        made = [fingerprint(t, shingle) for group in groups(texts) for t in group]
        return pa.array(np.array(made, np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", simhash(F.col(text)))


@dataclass(frozen=True)
class Part:
    """Bit positions (0: lowest) that are compared together, and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int


def _correlated_parts(sample: np.ndarray, m: int) -> list[list[int]]:
    """Cut the bits into ``m`` parts of near-equal width, each grown around its most correlated bits."""
    ones = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    spread = ones - ones.mean(axis=0)
    norm = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    strength = np.abs(spread.T @ spread / np.outer(norm, norm))
    free, parts = set(range(BITS)), []
    for i in range(m):
        width = len(free) // (m - i)
        rest = sorted(free)
        part = [rest[int(strength[np.ix_(rest, rest)].sum(axis=1).argmax())]]
        while len(part) < width:
            rest = sorted(free.difference(part))
            part.append(rest[int(strength[np.ix_(rest, part)].sum(axis=1).argmax())])
        free.difference_update(part)
        parts.append(sorted(part))
    return parts


def _n_probes(width: int, threshold: int) -> int:
    return sum(len(list(combinations(range(width), k))) for k in range(threshold + 1))


def allocate(sample: np.ndarray, n: int, distance: int) -> list[Part]:
    """Parts and thresholds that promise the least work for ``n`` distinct fingerprints.

    For each number of parts, a dynamic programme spreads the thresholds (-1:
    part not probed) that the pigeonhole principle asks for, using the share
    of sampled pairs that agree in a part up to each threshold.
    """
    if not len(sample):
        sample = np.zeros(1, np.uint64)
    best_cost, best = np.inf, [Part(tuple(range(BITS)), distance)]
    differing = sample[:, None] ^ sample[None, :]
    upper = np.triu_indices(len(sample), 1)
    differing = differing[upper]
    for m in range(2, distance + 2):
        parts = _correlated_parts(sample, m)
        budget = distance - m + 1
        costs = []
        for bits in parts:
            mask = np.uint64(sum(1 << b for b in bits))
            apart = np.bitwise_count(differing & mask)
            cost = {-1: 0.0}
            for t in range(budget + m):
                if t > 2:
                    break  # such a part would need thousands of probes for each fingerprint
                # One pair more than seen, spread over the values the part can take.
                seen = (np.count_nonzero(apart <= t) + _n_probes(len(bits), t) * len(apart) / 2 ** len(bits)) / max(1, len(apart))
                cost[t] = _PROBE_COST * _n_probes(len(bits), t) * n + seen * n * n
            costs.append(cost)
        reach: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            following: dict[int, tuple[float, list[int]]] = {}
            for spent, (total, chosen) in reach.items():
                for t, own in cost.items():
                    if total + own < following.get(spent + t, (np.inf,))[0]:
                        following[spent + t] = (total + own, [*chosen, t])
            reach = following
        total, thresholds = reach.get(budget, (np.inf, []))
        if total < best_cost:
            best_cost = total
            best = [Part(tuple(bits), t) for bits, t in zip(parts, thresholds) if t >= 0]
    return best


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``distance`` bits.

    ``prints`` has one row for each distinct ``fingerprint``.
    """
    n = prints.count()
    share = min(1.0, 2 * SAMPLE / max(1, n))
    seen = prints.select("fingerprint").where(F.rand(7) < share).limit(SAMPLE).collect()
    parts = allocate(np.array([r[0] for r in seen], np.int64).view(np.uint64), n, distance)
    masks = [_signed(sum(1 << b for b in part.bits)) for part in parts]
    flips = [
        [_signed(sum(1 << b for b in chosen)) for k in range(part.threshold + 1) for chosen in combinations(part.bits, k)]
        for part in parts
    ]
    value = F.col("fingerprint")

    def entry(part: int, flip: Column) -> Column:
        key = value.bitwiseAND(F.lit(masks[part])).bitwiseXOR(flip)
        return F.struct(F.lit(part).alias("part"), key.alias("key"))

    def variants(part: int) -> Column:
        return F.transform(F.array(*[F.lit(flip).cast("long") for flip in flips[part]]), lambda flip: entry(part, flip))

    same = F.array(*[entry(part, F.lit(0).cast("long")) for part in range(len(parts))])
    stored = prints.select(value.alias("b"), F.explode(same).alias("at")).select("b", "at.part", "at.key")
    probed = F.concat(*[variants(part) for part in range(len(parts))])
    probes = prints.select(value.alias("a"), F.explode(probed).alias("at")).select("a", "at.part", "at.key")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    found = probes.join(stored, ["part", "key"]).where((F.col("a") != F.col("b")) & near)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns a, b): node, component.

    Alternates two steps until nothing changes: every node hands the least of
    its neighbours to its larger neighbours, then to its smaller ones.  Both
    keep the graph's connections and turn each component into a star around
    its smallest node, in a number of steps that grows with the logarithm of
    the graph.  Each step is a grouped minimum and a join; the edges are
    checkpointed, so a lost executor costs one step.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Larger neighbours, and the node itself unless it is the least.
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.unionByName(least.where("m < u").select("u", F.col("m").alias("v"))).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now


def _with_component(distinct: DataFrame, distance: int) -> DataFrame:
    """``distinct``, a row for each fingerprint, with the least fingerprint of its ``component``."""
    joined = components(links(distinct, distance))
    member = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return member.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (signed 64-bit), component_id.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``distance`` bits apart, the row's own id included.
    Rows without an id keep their fingerprint; their component is the least id
    among linked rows, or null if there is none.
    """
    checkpoint_dir(docs.sparkSession)
    printed = fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle)
    printed = printed.select("doc_id", "fingerprint").checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).checkpoint()
    member = _with_component(distinct, distance)
    least = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = member.join(least, "component").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", distance: int = 3) -> DataFrame:
    """One row of each component of ``docs``: the one with the smallest id, or any if none has an id.

    Ids can be missing or repeated, so rows get a key of their own in a stored
    copy, where it stays the same however often the copy is read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    path = new_run_dir(spark, "keyed-rows")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    rows = stored.select("__row", F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("__row").alias("row"))
    distinct = fingerprints(rows).groupBy("fingerprint").agg(F.min(order).alias("first")).checkpoint()
    first = _with_component(distinct, distance).groupBy("component").agg(F.min("first").alias("first"))
    return stored.join(first.select(F.col("first.row").alias("__row")), "__row", "left_semi").select(docs.columns)


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: its fingerprint in hexadecimal and its group's smallest id."""
    grouped = near_duplicates(read_table(spark, tables_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
