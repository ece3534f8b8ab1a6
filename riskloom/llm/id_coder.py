"""Range coder for token ids that mixes predictions of order 0 to 2.

A segment starts with a table of its distinct ids and their counts, the order-0
prediction.  The ids are cut into blocks that start from that table and from nothing else,
so blocks decode independently, and all blocks are coded side by side, one array lane each.
Within a block the coder remembers which id last followed the last two ids and which
followed the last one, and how often that held.  Adaptive chances, kept for each state of
both memories, say how likely each guess holds; any other id is coded by the table.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048
#: Ids must be below this.
ID_LIMIT = (1 << 20) - 1
#: Blocks coded at once, which bounds the memory that a very long segment takes.
LANES = 1024

_PAIRS, _SINGLES = 4096, 2048  # slots for what followed two ids and one id
_TABLE_BITS, _GUESS_BITS = 20, 11
_UNIT, _WORD = np.uint64(_TABLE_BITS + _GUESS_BITS), np.uint64(32)
_LEAST = np.uint64(1 << 32)
#: First chance, of 65,536, that a guess holds: never seen, seen once, held once, held again.
_CHANCES = np.array([500, 12_000, 30_000, 50_000])


class _Table:
    """The distinct ids of a segment, frequent ones first, and each one's part of the range."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.lexsort((ids, -counts))
        self.ids, counts = ids[order].astype("int64"), counts[order].astype("int64")
        whole = 1 << _TABLE_BITS
        self.share = 1 + counts * (whole - len(ids)) // max(counts.sum(), 1)
        self.share[:1] += whole - self.share.sum()
        self.start = np.cumsum(self.share) - self.share

    def places(self) -> np.ndarray:
        """The place in the table of every point of the range."""
        return np.repeat(np.arange(len(self.ids), dtype="int32"), self.share)


class _Model:
    """What each lane remembers; a slot holds 4 * place in the table + how well it held (0: empty)."""

    def __init__(self, lanes: int, table: _Table):
        self.table, lane = table, np.arange(lanes)
        self.pairs, self.singles = np.zeros(lanes * _PAIRS, "int32"), np.zeros(lanes * _SINGLES, "int32")
        self.first_pair, self.first_single, self.first_state = lane * _PAIRS, lane * _SINGLES, lane * 32
        states = np.arange(32)
        self.long_chance = np.tile(_CHANCES[states >> 3], lanes)
        self.short_chance = np.tile(_CHANCES[states >> 1 & 3], lanes)
        self.last = np.zeros(lanes, "int64")
        self.pair, self.single = self.first_pair, self.first_single

    def predict(self) -> None:
        """Guess each lane's next id and give every guess its part of the range."""
        self.long, self.short = self.pairs.take(self.pair), self.singles.take(self.single)
        self.guess, self.other = self.long >> 2, self.short >> 2
        self.state = self.first_state + ((self.long & 3) << 3) + ((self.short & 3) << 1) + (self.guess == self.other)
        self.p, self.q = self.long_chance.take(self.state), self.short_chance.take(self.state)
        self.a = 1 + (self.p * ((1 << _GUESS_BITS) - 3) >> 16)
        self.b = self.a + 1 + (self.q * ((1 << _GUESS_BITS) - 2 - self.a) >> 16)

    def interval(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each lane's id in [0, 2**31)."""
        self.held, self.other_held = places == self.guess, places == self.other
        rest = (1 << _GUESS_BITS) - self.b
        start = (self.b << _TABLE_BITS) + rest * self.table.start.take(places)
        width = rest * self.table.share.take(places)
        start = np.where(self.held, 0, np.where(self.other_held, self.a << _TABLE_BITS, start))
        width = np.where(self.held, self.a << _TABLE_BITS,
                         np.where(self.other_held, (self.b - self.a) << _TABLE_BITS, width))
        return start.view("uint64"), width.view("uint64")

    def find(self, point: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The place of the id whose interval holds each lane's ``point``; ``at`` is ``places()`` of the table."""
        part = point >> _TABLE_BITS
        found = np.where(part < self.a, self.guess, self.other).astype("int64")
        lane = np.flatnonzero(part >= self.b)
        before = self.b[lane]
        found[lane] = at.take((point[lane] - (before << _TABLE_BITS)) // ((1 << _GUESS_BITS) - before))
        return found

    def learn(self, places: np.ndarray) -> None:
        self.long_chance[self.state] = self.p + (((self.held << 16) - self.p) >> 5)
        missed = ~self.held
        self.short_chance[self.state] = self.q + (missed * ((self.other_held << 16) - self.q) >> 5)
        new = places * 4
        self.pairs[self.pair] = np.where(self.held, np.minimum(self.long + 1, new + 3), new + 1)
        self.singles[self.single] = np.where(self.other_held, np.minimum(self.short + 1, new + 3), new + 1)
        self.pair = self.first_pair + ((self.last * 40503 + places * 2654435761 >> 16) & (_PAIRS - 1))
        self.single = self.first_single + (places & (_SINGLES - 1))
        self.last = places


def _encode_lanes(rows: np.ndarray, table: _Table) -> list[bytes]:
    """One block of bytes for each column of ``rows``, which holds places in the table."""
    steps, lanes = rows.shape
    model, size = _Model(lanes, table), np.zeros(lanes, "int64")
    # A word may exceed 32 bits by carries, which move up at the end.
    words = np.zeros((lanes, steps + 2), "uint64")
    low, width = np.zeros(lanes, "uint64"), np.full(lanes, ~np.uint64(0))
    for places in rows:
        model.predict()
        start, share = model.interval(places)
        unit = width >> _UNIT
        start = start * unit
        low += start
        carried = np.flatnonzero(low < start)
        words[carried, size[carried] - 1] += np.uint64(1)
        width = share * unit
        full = np.flatnonzero(width < _LEAST)
        words[full, size[full]] = low[full] >> _WORD
        size[full] += 1
        low[full] <<= _WORD
        width[full] <<= _WORD
        model.learn(places)
    words[np.arange(lanes), size] = low >> _WORD
    words[np.arange(lanes), size + 1] = low & (_LEAST - np.uint64(1))
    for i in range(int(size.max()) + 1, 0, -1):
        words[:, i - 1] += words[:, i] >> _WORD
    return [row[:n + 2].tobytes() for row, n in zip(words.astype("<u4"), size.tolist())]


def _decode_lanes(blocks: list[bytes], steps: int, table: _Table, at: np.ndarray) -> np.ndarray:
    lanes, longest = len(blocks), max(map(len, blocks)) + 4
    words = np.frombuffer(b"".join([b.ljust(longest, b"\0") for b in blocks]), "<u4").astype("uint64")
    following = np.arange(lanes) * (longest // 4) + 2
    code, width = (words[following - 2] << _WORD) | words[following - 1], np.full(lanes, ~np.uint64(0))
    model, rows = _Model(lanes, table), np.zeros((steps, lanes), "int32")
    for step in range(steps):
        model.predict()
        unit = width >> _UNIT
        places = model.find((code // unit).view("int64"), at)
        start, share = model.interval(places)
        code -= start * unit
        width = share * unit
        full = np.flatnonzero(width < _LEAST)
        code[full] = (code[full] << _WORD) | words[following[full]]
        following[full] += 1
        width[full] <<= _WORD
        model.learn(places)
        rows[step] = places
    return rows


def encode_ids(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids into one segment of independent, checksummed blocks."""
    if len(ids) and int(ids.max()) >= ID_LIMIT:
        raise ValueError(f"ids must be below {ID_LIMIT}")
    counts = np.bincount(ids, minlength=1)
    known = np.flatnonzero(counts)
    table = _Table(known, counts[known])
    place = np.zeros(len(counts), "int64")
    place[table.ids] = np.arange(len(known))
    steps, blocks = min(BLOCK_IDS, len(ids)), -(-len(ids) // BLOCK_IDS)
    coded = []
    for first in range(0, blocks, LANES):
        part = place[ids[first * BLOCK_IDS:(first + LANES) * BLOCK_IDS]]
        lanes = -(-len(part) // steps)
        rows = np.zeros(lanes * steps, "int64")
        rows[:len(part)] = part
        coded += _encode_lanes(np.ascontiguousarray(rows.reshape(lanes, steps).T), table)
    # Bytes of equal weight lie together, which packs better.
    columns = np.array([np.diff(known, prepend=0), counts[known]], "<u4")
    header = zlib.compress(np.ascontiguousarray(columns.view("u1").reshape(2, -1, 4).transpose(0, 2, 1)).tobytes())
    ends = [(len(block), zlib.crc32(block)) for block in coded]
    return b"".join([struct.pack("<4I", len(ids), len(coded), len(header), zlib.crc32(header)),
                     np.array(ends, "<u4").tobytes(), header, *coded])


def decode_ids(data: bytes) -> np.ndarray:
    """The ids of a segment; raises ``ValueError`` if its table or a block is damaged."""
    total, n, header_size, header_sum = struct.unpack_from("<4I", data)
    at = 16 + 8 * n
    header = data[at:at + header_size]
    if zlib.crc32(header) != header_sum:
        raise ValueError("the table of ids is damaged")
    at, blocks = at + header_size, []
    for i, (size, checksum) in enumerate(np.frombuffer(data, "<u4", 2 * n, 16).reshape(n, 2).tolist()):
        blocks.append(data[at:at + size])
        at += size
        if zlib.crc32(blocks[-1]) != checksum:
            raise ValueError(f"block {i} is damaged")
    planes = np.frombuffer(zlib.decompress(header), "u1").reshape(2, 4, -1)
    gaps, counts = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0]
    table = _Table(np.cumsum(gaps, dtype="int64"), counts)
    places, steps = table.places() if total else None, min(BLOCK_IDS, total)
    parts = [table.ids[_decode_lanes(blocks[i:i + LANES], steps, table, places).T.reshape(-1)]
             for i in range(0, n, LANES)]
    return np.concatenate([*parts, np.zeros(0, "int64")])[:total].astype("<u4")
