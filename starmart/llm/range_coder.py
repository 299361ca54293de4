"""Adaptive range coder for token ids that mixes order-0 to order-2 predictions.

A block of ids is laid out as parallel streams that advance together, one id
each at a time, and share one adaptive model.  For each next id the model has
a prediction from the last two ids, one from the last id, and the frequencies
of all ids so far.  How far each prediction is trusted is learned from how
often it came true at its present confidence; the three are mixed into one
interval for the range coder.  Every block starts from an empty model and
carries a checksum, so blocks are read independently of one another.

Layout of a block, little-endian: number of ids (8 bytes), CRC-32 of the ids
as 32-bit integers (4), number of streams (4), length of each stream in 16-bit
words (4 each), the streams.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids must be below this.
ALPHABET = 1 << 16

_MAX_STREAMS = 4096
_IDS_PER_STREAM = 128
_MIX_BITS, _ID_BITS = 12, 20
_CONTEXTS = 1 << 18
_TRUST_BITS = 2  # of a prediction's confidence
_LEVELS = 1 << _TRUST_BITS
_TOP, _LOW_MASK = 1 << 47, (1 << 47) - 1
_ALL = (1 << 63) - 1


class _Model:
    """Predictions and frequencies learned so far in a block.

    A prediction and its confidence share one number, the confidence in the
    lowest bits.  An id's outcome is 0 if order 2 predicted it, else 1 if order
    1 did, else 2; its ``case`` joins that to how far both are trusted.
    """

    def __init__(self, n_streams: int):
        self.last = np.zeros(n_streams, np.int64)
        self.before = np.zeros(n_streams, np.int64)
        self.said = [np.full(size, -_LEVELS, np.int32) for size in (_CONTEXTS, ALPHABET)]
        self.outcomes = np.ones((_LEVELS * _LEVELS, 3)) * (1, 1, 2)
        self.counts = np.zeros(ALPHABET, np.int64)
        self.uncounted: list[np.ndarray] = []
        self.steps, self.next_refresh = 0, 1
        self._refresh()

    def _refresh(self) -> None:
        """Set the intervals of order 0 from the counts; every id keeps a little room."""
        if self.uncounted:
            self.counts += np.bincount(np.concatenate(self.uncounted), minlength=ALPHABET)
            self.uncounted = []
        total = 1 << _ID_BITS
        share = self.counts * ((total - ALPHABET) / max(1, self.counts.sum()))
        ends = np.floor(np.cumsum(share)).astype(np.int64) + np.arange(1, ALPHABET + 1)
        ends[-1] = total
        self.start = np.concatenate([[0], ends[:-1]])
        self.width = ends - self.start
        self.id_at = None

    def look_up(self, places: np.ndarray) -> np.ndarray:
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(ALPHABET, dtype=np.uint16), self.width)
        return self.id_at.take(places)

    def predict(self, n: int) -> None:
        """Look up what both orders say next in the first ``n`` streams, and set the mixture's borders."""
        last = self.last[:n]
        self.at = [(self.before[:n] * 40503 + last * 9973) & (_CONTEXTS - 1), last]
        self.now = [said.take(at) for said, at in zip(self.said, self.at)]
        self.two, self.one = (now >> _TRUST_BITS for now in self.now)
        self.mix = (self.now[0] & (_LEVELS - 1)) * _LEVELS + (self.now[1] & (_LEVELS - 1))
        room = (1 << _MIX_BITS) - 3
        shares = np.floor(self.outcomes / self.outcomes.sum(axis=1, keepdims=True) * room).astype(np.int64) + 1
        shares[:, 2] = (1 << _MIX_BITS) - shares[:, 0] - shares[:, 1]
        self.borders = np.cumsum(shares, axis=1) << _ID_BITS
        # An interval is a fixed part and, for outcome 2, so many times that of order 0.
        self.fixed_start = (self.borders - (shares << _ID_BITS)).ravel()
        self.fixed_width = ((shares << _ID_BITS) * (1, 1, 0)).ravel()
        self.plain = (shares * (0, 0, 1)).ravel()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's interval; what came true is kept for :meth:`learn`."""
        self.right = [self.two == ids, self.one == ids]
        outcome = np.where(self.right[0], 0, 2 - self.right[1])
        self.case = self.mix * 3 + outcome
        plain = self.plain.take(self.case)
        start = self.fixed_start.take(self.case) + plain * self.start.take(ids)
        return start, self.fixed_width.take(self.case) + plain * self.width.take(ids)

    def learn(self, ids: np.ndarray) -> None:
        n = len(ids)
        self.outcomes += np.bincount(self.case, minlength=self.outcomes.size).reshape(-1, 3)
        fresh = ids << _TRUST_BITS
        for said, at, now, right in zip(self.said, self.at, self.now, self.right):
            level = now & (_LEVELS - 1)
            # A guess gives way once its confidence is used up.
            said[at] = np.where(right, now + (level < _LEVELS - 1), np.where(level > 0, now - 1, fresh))
        self.uncounted.append(ids)
        self.before[:n], self.last[:n] = self.last[:n], ids
        self.steps += 1
        if self.steps >= self.next_refresh:
            self.next_refresh = self.steps + min(32, self.steps)
            self._refresh()


def _layout(n: int) -> tuple[int, int]:
    """Streams and steps for ``n`` ids; stream s has ids s, s + 1 * streams and so on by rows of steps."""
    streams = min(_MAX_STREAMS, max(1, -(-n // _IDS_PER_STREAM)))
    return streams, -(-n // streams)


def _at_step(n: int, streams: int, steps: int, step: int) -> np.ndarray:
    """Places in the block of the ids coded at ``step``: each stream holds a consecutive run."""
    places = np.arange(streams, dtype=np.int64) * steps + step
    return places[: int(np.searchsorted(places, n))]


def encode_block(ids: np.ndarray) -> bytes:
    ids = np.asarray(ids, np.int64)
    if len(ids) and not 0 <= ids.min() <= ids.max() < ALPHABET:
        raise ValueError(f"ids must be from 0 to {ALPHABET - 1}")
    streams, steps = _layout(len(ids))
    model = _Model(streams)
    low, span = np.zeros(streams, np.int64), np.full(streams, _ALL)
    room = 2 * steps + 16
    words, begin = np.zeros(streams * room, np.uint16), np.arange(streams) * room
    end = begin.copy()

    def emit(rows: np.ndarray) -> None:
        own, at = low[rows], end[rows]
        words[at] = own >> 47
        end[rows] = at + 1
        low[rows] = (own & _LOW_MASK) << 16

    for step in range(steps):
        own = ids[_at_step(len(ids), streams, steps, step)]
        n = len(own)
        model.predict(n)
        start, width = model.interval(own)
        unit = span[:n] >> (_MIX_BITS + _ID_BITS)
        low[:n] += unit * start
        span[:n] = unit * width
        carried = np.flatnonzero(low[:n] < 0)  # past 63 bits: carry into the words already written
        low[carried] &= _ALL
        at = end[carried] - 1
        while len(at):
            words[at] += 1
            at = at[words[at] == 0] - 1
        rows = np.flatnonzero(span[:n] < _TOP)
        while len(rows):
            emit(rows)
            left = span[rows] << 16
            span[rows] = left
            rows = rows[left < _TOP]
        model.learn(own)
    for _ in range(4 if len(ids) else 0):
        emit(np.arange(streams))
    filled = end - begin
    body = [words[a:b].astype("<u2").tobytes() for a, b in zip(begin.tolist(), end.tolist())]
    checksum = zlib.crc32(ids.astype("<u4").tobytes())
    return struct.pack("<QII", len(ids), checksum, streams) + filled.astype("<u4").tobytes() + b"".join(body)


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if they don't fit its checksum."""
    n_ids, checksum, streams = struct.unpack_from("<QII", block)
    if (streams, n_ids) != (_layout(n_ids)[0], n_ids):
        raise ValueError("damaged block: wrong number of streams")
    steps = _layout(n_ids)[1]
    filled = np.frombuffer(block, "<u4", streams, 16).astype(np.int64)
    if 16 + 4 * streams + 2 * int(filled.sum()) != len(block):
        raise ValueError("damaged block: wrong length")
    words = np.concatenate([np.frombuffer(block, "<u2", -1, 16 + 4 * streams), np.zeros(8, np.uint16)]).astype(np.int64)
    read = np.concatenate([[0], np.cumsum(filled)[:-1]])
    ids, model = np.zeros(n_ids, np.int64), _Model(streams)
    span, ahead, spare = np.full(streams, _ALL), np.zeros(streams, np.int64), np.zeros(streams, np.int64)
    if n_ids:
        # 63 bits: three words and the upper 15 bits of a fourth, whose last bit comes with the next.
        first = [words[read + i] for i in range(4)]
        ahead = (first[0] << 47) | (first[1] << 31) | (first[2] << 15) | (first[3] >> 1)
        spare = first[3] & 1
        read += 4
    highest = np.uint64((1 << (_MIX_BITS + _ID_BITS)) - 1)
    for step in range(steps):
        at = _at_step(n_ids, streams, steps, step)
        n = len(at)
        model.predict(n)
        unit = span[:n] >> (_MIX_BITS + _ID_BITS)
        place = np.minimum(ahead[:n].view(np.uint64) // unit.view(np.uint64), highest).astype(np.int64)
        own = np.where(place < model.borders[:, 0].take(model.mix), model.two, model.one)
        border = model.borders[:, 1].take(model.mix)
        rest = np.flatnonzero(place >= border)
        plain = model.plain.take(model.mix[rest] * 3 + 2)
        own[rest] = model.look_up((place[rest] - border[rest]) // plain)
        if n and own.min() < 0:
            raise ValueError("damaged block: unknown id")
        start, width = model.interval(own)
        ahead[:n] -= unit * start
        span[:n] = unit * width
        rows = np.flatnonzero(span[:n] < _TOP)
        while len(rows):
            to = read[rows]
            word = words.take(to, mode="clip")
            ahead[rows] = (ahead[rows] << 16) | (spare[rows] << 15) | (word >> 1)
            spare[rows] = word & 1
            read[rows] = to + 1
            left = span[rows] << 16
            span[rows] = left
            rows = rows[left < _TOP]
        ids[at] = own
        model.learn(own)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("damaged block: wrong checksum")
    return ids
