"""How far the word use of each source lies from that of the other sources in its language.

Every source of a language, and the language as a whole, gives each of the
language's common terms a smoothed share of its words.  The audit lists how far
every two sources lie apart, summed over all terms, and the terms that mark a
source.

A term's share depends only on its count in the source, its *level*.  So the
distance of two sources follows from their joint table: how many terms have
level a in one and level b in the other.  Terms are cut into blocks.  In each
block the counts become indicator columns, one for each source and level, and
the product of the transposed columns with the columns gives the joint tables
of all sources at once, which are then priced by the levels' shares.  Blocks
with many sources are cut once more into tiles of sources, which meet pair by
pair.  All numbers are whole and exact.

Null texts, languages and sources count as empty strings.  A source without
common terms still takes part, with the same share for every term; so does a
language without common terms, where all distances are zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.texts import read_table
from starmart.session import broadcast_if_small, checkpoint_dir

#: Documents of a language that must hold a term, and terms listed for each source.
LEAST_DOCUMENTS, LISTED_TERMS = 30, 50
_SHARES, _SMOOTHING = 1_000_000_000, 5
# Terms consist of ASCII letters and all characters beyond ASCII. Only A-Z get lower case; other ASCII characters become spaces.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
# Terms that a task counts before it hands them on.
_HELD_TERMS = 1 << 19
# Terms of one block, and sources of one tile.
_BLOCK, _TILE = 256, 64


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts of a task's documents, handed on whenever there are many."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> pa.RecordBatch:
        sizes = [len(counts) for counts, _ in found.values()]
        columns = [
            pa.array(chain.from_iterable(repeat(lang, n) for (lang, _), n in zip(found, sizes)), pa.string()),
            pa.array(chain.from_iterable(repeat(source, n) for (_, source), n in zip(found, sizes)), pa.string()),
            pa.array(chain.from_iterable(counts for counts, _ in found.values()), pa.binary()),
            pa.array(chain.from_iterable(counts.values() for counts, _ in found.values()), pa.int64()),
            pa.array(chain.from_iterable(documents.values() for _, documents in found.values()), pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])

    held = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            counts, documents = found.setdefault((lang, source), (Counter(), Counter()))
            words = text.as_py().translate(_TERM_BYTES).split()
            held -= len(counts)
            counts.update(words)
            # In the order of first use, so that both counters list their terms alike.
            documents.update(iter(dict.fromkeys(words)))
            held += len(counts)
            if held >= _HELD_TERMS:
                yield counted()
                found, held = {}, 0
    if held:
        yield counted()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each source, and documents with it: lang, source, term, count, documents."""
    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(_count_terms, "lang string, source string, term binary, count long, documents long")
    found = found.withColumn("term", F.col("term").cast("string"))
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: Column | str, words: Column | str, terms: Column | str) -> Column:
    """1 + floor(10**9 * (count + 5) / (words + 5 * terms)), exactly."""
    wide = lambda value: (F.col(value) if isinstance(value, str) else value).cast("decimal(20,0)")
    part = F.lit(_SHARES).cast("decimal(10,0)") * (wide(count) + _SMOOTHING)
    whole = wide(words) + _SMOOTHING * wide(terms)
    return F.lit(1).cast("long") + F.call_function("div", part, whole)


def _distances(table: pa.Table) -> pa.Table:
    """Distances of all sources in one block, summed over the ``seen`` terms; each row is a source's share of a term.

    Rows without a term hold the share that a source gives to terms it lacks.
    Terms that no source of these tiles uses aren't in the table; each adds
    the sources' ``gap``.
    """
    sources, source = np.unique(table["source"].to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    share = table["share"].to_numpy()
    named = table["term"].is_valid().to_numpy()
    terms, term = np.unique(table["term"].filter(pa.array(named)).to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    base = np.zeros(len(sources), np.int64)
    base[source[~named]] = share[~named]
    shares = np.repeat(base[None, :], len(terms), axis=0)
    shares[term, source[named]] = share[named]
    # One indicator column for each source and level.
    levels = [np.unique(column, return_inverse=True) for column in shares.T]
    edges = np.concatenate([[0], np.cumsum([len(values) for values, _ in levels])])
    columns = np.zeros((len(terms), edges[-1]), np.float32)
    for start, (_, level) in zip(edges, levels):
        columns[np.arange(len(terms)), start + level] = 1
    prices = np.concatenate([values for values, _ in levels])
    tile = np.zeros(len(sources), np.int64)
    tile[source] = table["tile"].to_numpy()
    a, b, distance, gap = [], [], [], []
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        # Counts of at most one block's terms, which 32-bit floats hold exactly.
        joint = (columns[:, start:end].T @ columns[:, start:]).astype(np.int64)
        priced = (joint * np.abs(prices[start:end, None] - prices[start:])).sum(axis=0)
        own = np.add.reduceat(priced, edges[i:-1] - start) if len(terms) else np.zeros(len(sources) - i, np.int64)
        for j in range(i + 1, len(sources)):
            if tile[i] != tile[j] or not table["apart"][0].as_py():
                a.append(sources[i])
                b.append(sources[j])
                distance.append(int(own[j - i]))
                gap.append(int(abs(base[i] - base[j])))
    n = len(a)
    columns = {
        "lang": pa.array([table["lang"][0].as_py()] * n, pa.string()),
        "a": pa.array(a, pa.string()),
        "b": pa.array(b, pa.string()),
        "value": pa.array(distance, pa.int64()),
        "seen": pa.array([len(terms)] * n, pa.int64()),
        "gap": pa.array(gap, pa.int64()),
    }
    return pa.table(columns)


def _source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance of every two sources of a language, both ways: lang, source, item, value."""
    n_sources = groups.groupBy("lang").agg(F.count("*").alias("n_sources"))
    tiled = groups.join(broadcast_if_small(n_sources), "lang")
    tiled = tiled.withColumn("tiles", F.ceil(F.col("n_sources") / _TILE)).withColumn("tile", F.pmod(F.xxhash64("source"), F.col("tiles")))
    meet = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1),
        lambda j: F.struct(F.least("tile", j).alias("i"), F.greatest("tile", j).alias("j"), (F.col("tile") != j).alias("apart")),
    )
    tiled = tiled.select("lang", "source", "terms", "base", "tile", F.explode(meet).alias("at")).select("lang", "source", "terms", "base", "tile", "at.*")
    blocks = F.ceil(F.col("terms") / _BLOCK)
    used = shares.join(broadcast_if_small(tiled), ["lang", "source"])
    used = used.withColumn("block", F.pmod(F.xxhash64("term"), blocks))
    lacking = tiled.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    columns = ["lang", "i", "j", "apart", "block", "source", "tile", "term", "share"]
    rows = used.select(columns).unionByName(lacking.where("terms > 0").select(*columns[:-2], F.lit(None).cast("string").alias("term"), F.col("base").alias("share")))
    kind = "lang string, a string, b string, value long, seen long, gap long"
    summed = rows.groupBy("lang", "i", "j", "apart", "block").applyInArrow(_distances, kind).groupBy("lang", "a", "b")
    summed = summed.agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.max("gap").alias("gap"))
    n_terms = groups.groupBy("lang").agg(F.max("terms").alias("terms"))
    summed = summed.join(broadcast_if_small(n_terms), "lang").withColumn("value", F.col("value") + (F.col("terms") - F.col("seen")) * F.col("gap"))
    both = summed.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value")
    both = both.unionByName(summed.select("lang", F.col("b").alias("source"), F.col("a").alias("item"), "value"))
    # Languages without common terms have no blocks; all their distances are zero.
    bare = groups.where("terms = 0")
    zero = bare.select("lang", "source").join(bare.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    return both.unionByName(zero.withColumn("value", F.lit(0).cast("long")))


def divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """How sources differ: lang, source, part, item, value, rank.

    Part ``pair`` ranks the other sources of the language by distance, part
    ``term`` the terms that a source uses more than its language does.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counted = term_counts(docs).checkpoint()
    in_lang = counted.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
    common = in_lang.where(F.col("documents") >= LEAST_DOCUMENTS).select("lang", "term", "lang_count").checkpoint()
    used = counted.join(common, ["lang", "term"]).where("count > 0").select("lang", "source", "term", "count", "lang_count").checkpoint()
    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_words"))
    words = used.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(words, ["lang", "source"], "left")
    groups = groups.fillna(0, ["terms", "lang_words", "words"])
    groups = groups.withColumn("base", F.when(F.col("terms") > 0, _share(F.lit(0), "words", "terms"))).checkpoint()
    shares = used.join(broadcast_if_small(groups), ["lang", "source"])
    shares = shares.select("lang", "source", "term", _share("count", "words", "terms").alias("share"), _share("lang_count", "lang_words", "terms").alias("lang_share"))
    more = shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    pairs = _source_distances(shares.select("lang", "source", "term", "share"), groups)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LISTED_TERMS)
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(order))
    return ranked.unionByName(terms)


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return divergence(read_table(spark, tables_dir, "documents"))
