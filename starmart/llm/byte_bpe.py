"""Byte-level BPE encoding and decoding in length-bucketed numpy matrices.

Texts are cut by the vocabulary's split pattern and every distinct piece is
merged once per task.  Pieces of similar length form the rows of one padded id
matrix; in each round every row merges its leftmost pair of lowest rank, found
through a hash table of all mergeable pairs, and finished rows leave the
matrix.  A piece of hundreds of bytes, such as an encoded file without spaces,
keeps its pairs in a priority queue instead, in the same order of mergers, so
its time grows almost in line with its length.  A null text counts as empty and encodes to no ids; an id without a
token, or a null list, decodes to no bytes.
"""

from __future__ import annotations

import base64
from array import array
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import groups, read_table, tokenizer_file

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NO_RANK = 2**31 - 1
# Pieces in each of the two generations of a worker's cache.
_CACHED_PIECES = 120_000
# Cells of one padded matrix.
_MATRIX_CELLS = 1 << 20
# From this length on, a piece is merged by a queue of its pairs: a matrix has a round for each merger.
_LONG_PIECE = 256


class PairTable:
    """Open-addressing hash table from a pair of ids to the rank of their merger."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        bits = max(4, int(len(rank) * 4).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, np.int64)
        self._ranks = np.full(1 << bits, _NO_RANK, np.int32)
        keys = (left.astype(np.int64) << 32) | right
        slot, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self._keys[slot[todo]] == -1]
            self._keys[slot[free]] = keys[free]  # of several for one slot, the last stays
            placed = free[self._keys[slot[free]] == keys[free]]
            self._ranks[slot[placed]] = rank[placed]
            todo = np.setdiff1d(todo, placed, assume_unique=True)
            slot[todo] = (slot[todo] + 1) & self._mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merger; the highest integer for pairs that never merge."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slot = self._slot(keys)
        out = np.full(len(keys), _NO_RANK, np.int32)
        todo = np.flatnonzero(keys >= 0)
        while len(todo):
            found = self._keys[slot[todo]]
            hit = found == keys[todo]
            out[todo[hit]] = self._ranks[slot[todo[hit]]]
            todo = todo[~hit & (found != -1)]
            slot[todo] = (slot[todo] + 1) & self._mask
        return out


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Tokens and their ids from the text of a rank file (base64 token and rank a line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class ByteDecoder:
    """The bytes of each id of a vocabulary."""

    def __init__(self, rank_file: bytes):
        ranks = read_ranks(rank_file)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def decode(self, ids: list[int]) -> bytes:
        known = self.tokens
        return b"".join([known[i] for i in ids if i is not None and 0 <= i < len(known)])


class ByteEncoder:
    """Merges the pieces of texts by the ranks of a vocabulary."""

    def __init__(self, rank_file: bytes):
        ranks = read_ranks(rank_file)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self._pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)
        self._ranks = ranks
        self._whole = {token: np.array([rank], np.int32).tobytes() for token, rank in ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        pieces = [self._split(text) if text else [] for text in texts]
        if len(self._cache) > _CACHED_PIECES:  # pieces that are still in use come back from the older half
            self._older, self._cache = self._cache, {}
        new = set(chain.from_iterable(pieces)).difference(self._cache)
        self._cache.update({p: self._older[p] for p in new.intersection(self._older)})
        new = list(new.difference(self._older))
        self._cache.update(zip(new, self._encode_pieces([p.encode("utf-8", "replace") for p in new])))
        return [b"".join(map(self._cache.__getitem__, p)) for p in pieces]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out = [self._whole.get(p, b"") for p in pieces]
        todo = sorted((i for i, ids in enumerate(out) if not ids), key=lambda i: len(pieces[i]))
        while todo and len(pieces[todo[-1]]) >= _LONG_PIECE:
            i = todo.pop()
            out[i] = self._merge_long(pieces[i])
        at = 0
        while at < len(todo):
            # A bucket's rows are at most a quarter longer than its first one.
            width, end = len(pieces[todo[at]]) * 5 // 4 + 1, at
            while end < len(todo) and len(pieces[todo[end]]) <= width and (end - at) * width < _MATRIX_CELLS:
                end += 1
            bucket = todo[at:end]
            for i, ids in zip(bucket, self._merge_bucket([pieces[i] for i in bucket])):
                out[i] = ids
            at = end
        return out

    def _merge_bucket(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[np.arange(width) < lengths[:, None]] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        done: list[bytes] = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        ranks = self._pairs.ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), width - 1)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NO_RANK)
            over = best == _NO_RANK
            for row, own in zip(rows[over], ids[over]):
                done[row] = own[own >= 0].tobytes()
            rows, ids, ranks, at, best = rows[~over], ids[~over], ranks[~over], at[~over], best[~over]
            if not len(rows):
                break
            each, width = np.arange(len(rows)), ids.shape[1]
            ids[each, at] = best
            # Close the gap that the right half of each merged pair leaves.
            columns = np.arange(width - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            for offset in (-1, 0):
                own = np.flatnonzero((at + offset >= 0) & (at + offset < width - 2))
                column = at[own] + offset
                ranks[own, column] = self._pairs.ranks(ids[own, column], ids[own, column + 1])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one long piece: the lowest pair first, of equal ones the leftmost."""
        n, rank_of = len(piece), self._ranks.get
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)]
        # Parts are named by their first byte; a part that was merged into its neighbour has no pair.
        after, before = array("q", range(1, n + 2)), array("q", range(-1, n))
        pair = array("q", self._pairs.ranks(ids[:-1], ids[1:]).tolist())
        pair.append(_NO_RANK)
        queue = [rank << 40 | at for at, rank in enumerate(pair) if rank != _NO_RANK]
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), 1 << 40)
            if pair[at] != rank:
                continue  # one of the two has been merged since
            right = after[at]
            end = after[right]
            ids[at], ids[right], pair[right] = rank, -1, -1
            after[at], before[end] = end, at
            for left in (before[at], at):
                if left >= 0:
                    middle = after[left]
                    new = rank_of(piece[left : after[middle]], _NO_RANK) if middle < n else _NO_RANK
                    pair[left] = new
                    if new != _NO_RANK:
                        heappush(queue, new << 40 | left)
        return ids[ids >= 0].tobytes()


_loaded: dict[tuple[type, int], ByteEncoder | ByteDecoder] = {}


def _vocabulary(kind: type, rank_file: bytes):
    """An encoder or decoder for ``rank_file``, built once per Python worker."""
    key = (kind, hash(rank_file))
    if key not in _loaded:
        for other in [k for k in _loaded if k[0] is kind]:
            del _loaded[other]  # of another vocabulary
        _loaded[key] = kind(rank_file)
    return _loaded[key]


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


class _Packed:
    """Values of varying length, gathered in one buffer for Arrow."""

    def __init__(self, width: int):
        self._data, self._ends, self._width = bytearray(), [0], width

    def append(self, value: bytes) -> None:
        self._data += value
        self._ends.append(len(self._data) // self._width)

    def ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self._ends, pa.int32()), pa.array(np.frombuffer(self._data, np.int32)))

    def binary(self) -> pa.Array:
        ends = pa.array(self._ends, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(pa.binary(), len(self._ends) - 1, [None, ends, pa.py_buffer(self._data)])


def encoder(rank_path: str):
    """A column function from text to its list of token ids."""
    rank_file = _read(rank_path)

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        bpe, ids = _vocabulary(ByteEncoder, rank_file), _Packed(4)
        for group in groups(text):
            for own in bpe.encode(group):
                ids.append(own)
        return ids.ids()

    return encode


def round_trip(rank_path: str):
    """A column function from text to its ``token_ids`` and what they decode to, ``decoded``.

    One Python worker does both, where :func:`encoder` and :func:`decoder` take one each.
    """
    rank_file = _read(rank_path)

    @F.arrow_udf("struct<token_ids:array<int>,decoded:binary>")
    def both(text: pa.Array) -> pa.Array:
        bpe, back = _vocabulary(ByteEncoder, rank_file), _vocabulary(ByteDecoder, rank_file)
        ids, decoded = _Packed(4), _Packed(1)
        for group in groups(text):
            for own in bpe.encode(group):
                ids.append(own)
                decoded.append(back.decode(np.frombuffer(own, np.int32).tolist()))
        return pa.StructArray.from_arrays([ids.ids(), decoded.binary()], ["token_ids", "decoded"])

    return both


def decoder(rank_path: str):
    """A column function from a list of token ids to the bytes they stand for."""
    rank_file = _read(rank_path)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = _vocabulary(ByteDecoder, rank_file)
        return pa.array([bpe.decode(own.as_py() or []) for own in ids], pa.binary())

    return decode


def encode_documents(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text."""
    return docs.withColumn("token_ids", encoder(rank_path)(F.col(text)))


def decode_documents(docs: DataFrame, rank_path: str, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the bytes that each list of ids stands for."""
    return docs.withColumn("decoded", decoder(rank_path)(F.col(ids)))


def _digest(ids: Column) -> Column:
    return F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256)


def run_byte_bpe(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document; return its token count and digests of ids and bytes."""
    rank_path = tokenizer_file("byte_bpe_50k.tiktoken", folder)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", round_trip(rank_path)("text").alias("coded"))
    return docs.select(
        "doc_id",
        F.size("coded.token_ids").cast("long").alias("n_tokens"),
        _digest(F.col("coded.token_ids")).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded"), 256).alias("decoded_sha256"),
    )
