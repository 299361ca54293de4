"""Vectorised word splitting and hashing over batches of texts, shared by the operators.

A batch of texts is joined into one byte buffer; words are runs of bytes of a
given class, and every word gets a 64-bit polynomial hash computed with
cumulative sums, so no Python code runs per word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))

# Bytes put together in one pass; a longer text is a pass of its own.
CHUNK_BYTES = 1 << 19

#: Byte tables: identity, and A-Z to a-z.
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32

#: True for bytes other than the six ASCII white-space characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: True for ASCII letters and digits and for every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        if size > 8 * CHUNK_BYTES:
            return tuple(made)  # for one huge text; not kept
        _powers = tuple(made)
    return _powers


@dataclass
class Words:
    """The words of several texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: list[bytes], word_bytes: np.ndarray = NOT_SPACE, fold: np.ndarray = LOWER) -> Words:
    """Split UTF-8 texts into runs of ``word_bytes`` and hash each run after ``fold``."""
    buffer = np.frombuffer(b"\n".join([*texts, b""]) or b"\n", np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)]).astype(np.int64)
    inside = np.zeros(len(buffer) + 2, np.int8)
    inside[1:-1] = word_bytes[buffer]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    powers, inverse = _powers_up_to(len(buffer) + 1)
    total = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum((fold[buffer].astype(np.uint64) + np.uint64(1)) * powers[: len(buffer)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Words(buffer, starts, ends, hashes, np.searchsorted(starts, offsets), offsets)


def slices(text: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Consecutive slices of a batch of texts of about ``limit`` bytes, one text at least."""
    if not len(text):
        return
    size = pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(size, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(text)]
    for start, end in zip(edges, edges[1:]):
        yield text[start:end]


def groups(text: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """Consecutive texts of a batch (null: empty) in lists of about ``limit`` bytes, one text at least."""
    for part in slices(text, limit):
        yield [t or "" for t in part.to_pylist()]
