"""Store documents as compressed token ids, in document order, and read them back.

Documents are sorted by id, encoded with a tokenizer of the ``tokenizers``
library, closed with an end id and written as Parquet rows.  A row holds a run
of whole documents: ``part`` and ``start`` (its place in the order: the part,
and the number of ids before it in that part), ``doc_ids``, ``lengths`` and
``ids``, one block of the adaptive range coder.  Blocks are compressed and
checksummed independently, so any row can be read alone.

A null text counts as empty and is stored as its end id.  Rows without an id
come first, and rows that repeat an id follow each other in the order of a
hash of their texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.range_coder import decode_block, encode_block
from starmart.llm.texts import read_table, slices, tokenizer_file
from starmart.session import new_run_dir

END_ID = 2
#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 20

_CACHED_WORDS = 200_000
# Texts split into words in one pass, in bytes.
_GROUP_BYTES = 1 << 22
# Stands between words that are encoded in one call, and how many are.
_BORDER, _TOGETHER = "\x01", 32

# How tokenizers of the CLIP family take texts apart.  In words of ASCII and the letters of
# European languages, that amounts to lower case and the pieces below, each encoded on its own.
_NORMAL = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zÀ-ſ]+|[0-9]|[^a-z0-9À-ſ]+")
# The vocabulary writes bytes as characters: these bytes as other ones than in Latin-1.
_BYTES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}

_STORED = pa.schema(
    [("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())]
)


def _piece_tokenizer(definition: str) -> Tokenizer | None:
    """The same vocabulary and merges for pieces with spaces between; None if texts are split otherwise."""
    parts = json.loads(definition)
    steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    known = (
        (parts["normalizer"] or {}).get("normalizers") == _NORMAL
        and [s["type"] for s in steps] == ["Split", "ByteLevel"]
        and (steps[0]["pattern"], steps[0]["behavior"], steps[0]["invert"]) == ({"Regex": _SPLIT}, "Removed", True)
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and parts["model"].get("end_of_word_suffix")
        and all(t["special"] for t in parts["added_tokens"])
    )
    if not known:
        return None
    return Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}))


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Only for tokenizers that drop white space and never merge across it.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._border = self._ids(self._tokenizer, [_BORDER])
        if len(self._border) != 1:
            raise ValueError("the tokenizer needs one id for the character U+0001")
        self._pieces = _piece_tokenizer(definition)
        if self._pieces:
            suffix, vocabulary = self._pieces.model.end_of_word_suffix, self._pieces.get_vocab()
            self._closing = np.zeros(max(vocabulary.values()) + 1, bool)
            self._closing[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._cache: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
        """The ids of all texts in one row."""
        coded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(c.ids for c in coded), "<u4")

    def _keep(self, words: list[str], flat: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Cache words whose ids end at ``ends`` of ``flat``, with ``gap`` ids between two words."""
        packed, stops = flat.tobytes(), (4 * ends).tolist()
        self._cache.update((w, packed[a:b]) for w, a, b in zip(words, [0, *(e + 4 * gap for e in stops)], stops, strict=False))

    def _learn(self, words: list[str]) -> None:
        """Add words to the cache.  Many are encoded in one call, since a call costs more than a word."""
        if self._pieces:
            split = {w: _PIECES.findall(w.lower()) for w in words if _PLAIN.fullmatch(w)}
            new = sorted(set(chain.from_iterable(split.values())).difference(self._cache))  # alike words share merges
            if new:
                spelled = [w if w.isascii() else w.encode().decode("latin-1").translate(_BYTES) for w in new]
                flat = self._ids(self._pieces, [" ".join(spelled[i : i + _TOGETHER]) for i in range(0, len(new), _TOGETHER)])
                self._keep(new, flat, np.flatnonzero(self._closing[flat]) + 1, 0)
            self._cache.update({w: b"".join(map(self._cache.__getitem__, own)) for w, own in split.items()})
            words = [w for w in words if w not in split]
        alone = [w for w in words if _BORDER in w]
        self._cache.update((w, self._ids(self._tokenizer, [w]).tobytes()) for w in alone)
        words = [w for w in words if _BORDER not in w] if alone else words
        if words:
            joined = [" ".join(f"{w} {_BORDER}" for w in words[i : i + _TOGETHER]) for i in range(0, len(words), _TOGETHER)]
            flat = self._ids(self._tokenizer, joined)
            self._keep(words, flat, np.flatnonzero(flat == self._border), 1)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text (null: none) as packed 32-bit integers."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._cache) > _CACHED_WORDS:  # words that are still in use come back from the older half
            self._older, self._cache = self._cache, {"": b""}
        new = [w for w in distinct if w not in self._cache]
        self._cache.update((w, self._older[w]) for w in new if w in self._older)
        self._learn([w for w in new if w not in self._older])
        packed = [self._cache[w] for w in distinct]
        # Put the ids of each word at all its places.
        size = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        at = coded.indices.to_numpy()
        own = size[at]
        ends = np.concatenate([[0], np.cumsum(own)])
        shift = (np.cumsum(size) - size)[at] - ends[:-1]
        flat = np.frombuffer(b"".join(packed), "<u4")[np.arange(ends[-1]) + np.repeat(shift, own)].tobytes()
        edges = (4 * ends[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]).tolist()
        return [flat[a:b] for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker: each new one would leave memory behind."""
    return WordEncoder(definition)


def _writer(definition: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition), np.array([END_ID], "<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids = [], [], bytearray()

        def block() -> pa.RecordBatch:
            coded = encode_block(np.frombuffer(bytes(ids), "<u4"))
            return pa.RecordBatch.from_pylist([{"part": part, "start": start, "doc_ids": doc_ids, "lengths": lengths, "ids": coded}], _STORED)

        for batch in batches:
            at = iter(batch.column(0).to_pylist())
            for group in slices(batch.column(1), _GROUP_BYTES):
                for own in encoder.encode(group):
                    doc_ids.append(next(at))
                    lengths.append(len(own) // 4 + 1)
                    ids += own + end
                    if len(ids) >= 4 * BLOCK_IDS:
                        yield block()
                        start += len(ids) // 4
                        doc_ids, lengths, ids = [], [], bytearray()
        if doc_ids:
            yield block()

    return write


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of each whole text to ``path``, in ascending order of ``doc_id``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    stored = "part int, start long, doc_ids array<long>, lengths array<long>, ids binary"
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(_writer(definition), stored).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(i)[at].as_py() for i, name in enumerate(batch.schema.names)}
            packed = decode_block(row["ids"]).astype("<u4").tobytes()
            ends = [0, *accumulate(row["lengths"])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["start"] + e for e in ends[:-1]], pa.int64()),
                    pa.array([packed[4 * a : 4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ],
                ["doc_id", "start", "token_ids"],
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents: doc_id, start (ids of all documents before it), token_ids.

    ``token_ids`` has little-endian unsigned 32-bit integers, the end id included.
    """
    stored = spark.read.parquet(path)
    total = F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")
    # One count for each part.
    counts = stored.groupBy("part").agg(total).orderBy("part").collect()
    before = [0, *accumulate(r["n"] for r in counts)]
    offsets = spark.createDataFrame([(r["part"], n) for r, n in zip(counts, before)], "part int, before long")
    placed = stored.join(F.broadcast(offsets), "part").select("doc_ids", "lengths", (F.col("start") + F.col("before")).alias("start"), "ids")
    return placed.mapInArrow(_read, "doc_id long, start long, token_ids binary")


def run_token_store(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store every document's ids, read the files back, and return each one's place, length and checksum."""
    path = new_run_dir(spark, "tokens")
    docs = read_table(spark, tables_dir, "documents")
    write_tokens(docs, path, tokenizer_file("word_bpe_49k.json", folder))
    return read_tokens(spark, path).select(
        "doc_id",
        "start",
        F.floor(F.length("token_ids") / 4).alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
