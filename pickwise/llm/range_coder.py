"""Compresses token ids with predictions of order 0 to 2 that drive a range coder.

Ids are cut into blocks of equal length. A block learns as it goes which id last
followed the id before (order 1) and the two ids before (order 2), and how often
in a row each of these was right. That record decides how the coder's range is
shared between the two predictions and the ids' overall frequencies (order 0).
Every block starts without memory and has a checksum, so each can be read, or
found damaged, by itself. All blocks of a segment advance together, one id at a
time, as numpy arrays with an entry per block.
"""

from __future__ import annotations

import dataclasses
from zlib import crc32

import numpy as np

BLOCKS = 2048  # blocks that advance together at most
SHORTEST, LONGEST = 1024, 2048  # ids in a block
SEGMENT = BLOCKS * LONGEST  # ids that are quickest to compress at once
STRIP = 16  # ids of each block whose parts of the range are worked out at once
SHARES = 128  # parts in which the range is shared out
TABLE_BITS = 7, 8  # slots for contexts of order 1 and 2 in a block

# The range is a whole number from 2**28 to 2**52, so that float64 holds it exactly; a smaller one takes in 24 more bits.
WORD, LEAST, MOST = 2.0**24, 2.0**28, 2.0**52

_MIX = np.uint32(0x9E3779B1)
_RIGHT = np.array([1, 2, 3, 3, 0], np.uint32)  # times right in a row, after one more try; 4 stands for a miss


class _Contexts:
    """What each of ``n`` blocks has learned: per context the id that came last and how often in a row it was right.

    An entry is the id times four plus that record, from 0 to 3.
    """

    def __init__(self, n: int):
        self.tables = [np.zeros(n << bits, np.uint32) for bits in TABLE_BITS]
        self.first = [np.arange(n, dtype=np.int64) << bits for bits in TABLE_BITS]
        self.keys = [np.zeros(n, np.uint32) for _ in TABLE_BITS]
        self.slots = [np.zeros(n, np.int64) for _ in TABLE_BITS]

    def look(self) -> list[np.ndarray]:
        """The entries of the present contexts of order 1 and 2."""
        for slot, key, first, bits in zip(self.slots, self.keys, self.first, TABLE_BITS):
            np.add(first, key >> np.uint32(32 - bits), out=slot)
        return [table[slot] for table, slot in zip(self.tables, self.slots)]

    def learn(self, ids: np.ndarray, entries: list[np.ndarray]) -> None:
        """Note which ids followed, and move on to the contexts that they begin."""
        own = ids << np.uint32(2)
        for table, slot, entry in zip(self.tables, self.slots, entries):
            table[slot] = own | _RIGHT[np.minimum(entry - own, 4)]
        one, two = self.keys
        mixed = ids * _MIX
        np.multiply(one + mixed, _MIX | np.uint32(2), out=two)
        two ^= mixed
        self.keys[0] = mixed


def _record(entries: list[np.ndarray]) -> np.ndarray:
    """How often in a row both predictions were right, as one number from 0 to 15."""
    one, two = entries
    return (two & np.uint32(3)) << np.uint32(2) | one & np.uint32(3)


@dataclasses.dataclass(frozen=True)
class Segment:
    """Compressed ids: the blocks' codes on end, and what all of them need to be read."""

    n_ids: int
    ids: np.ndarray  # the distinct ids
    frequencies: np.ndarray  # of the distinct ids; their sum is a power of two
    shares: np.ndarray  # (16, 2): parts of the range for the predictions of order 2 and 1, by their record
    sizes: np.ndarray  # 24-bit words in each block's code
    checksums: np.ndarray  # CRC-32 of each block's ids
    code: np.ndarray


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(ids)
    found = np.flatnonzero(counts)
    counts = counts[found]
    total = 1 << max(16, int(2 * len(found)).bit_length())
    if total > 1 << 20:
        raise ValueError(f"{len(found)} distinct ids in a segment are too many")
    scaled = 1 + counts * (total - len(found)) // len(ids)
    scaled[scaled.argmax()] += total - scaled.sum()
    return found.astype(np.uint32), scaled.astype(np.uint32)


class _Split:
    """How the range is shared out: for each record, where the parts of order 2, 1 and 0 begin, and their weights."""

    def __init__(self, shares: np.ndarray, frequencies: np.ndarray):
        own = shares.astype(np.float64)
        self.total = float(frequencies.sum(dtype=np.int64))
        self.first = own[:, 0] * self.total  # the end of order 2 and begin of order 1
        self.plain = own.sum(axis=1) * self.total
        self.width = own[:, 1] * self.total
        self.weight = SHARES - own.sum(axis=1)
        self.frequencies = frequencies.astype(np.float64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.step = 1 / (self.total * SHARES)


def _block_length(n_ids: int) -> int:
    """Blocks are as long as they can be while all advance together, within their limits."""
    return min(n_ids, max(SHORTEST, min(LONGEST, -(-n_ids // BLOCKS))))


def _blocks(ids: np.ndarray) -> np.ndarray:
    """Ids as a column per block. The last block repeats its last id to its end."""
    length = _block_length(len(ids))
    blocks = -(-len(ids) // length)
    return np.pad(ids, (0, blocks * length - len(ids)), mode="edge").reshape(blocks, length).T


def _shares(record: np.ndarray, second: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Parts of the range for each record, by how often its predictions of order 2, else 1, were right."""
    tries = np.bincount(record.ravel(), minlength=16)
    right = np.stack([np.bincount(record[hit], minlength=16) for hit in (second, first)], axis=1)
    return (1 + right * (SHARES - 3) // np.maximum(1, tries)[:, None]).astype(np.uint8)


class _Writer:
    """The range coder of ``n`` blocks: each step narrows every block's range to a part of it.

    A word may get a carry from those after it; carries are kept above its 24 bits and added at the end.
    """

    def __init__(self, n: int, step: float):
        self.base, self.range, self.step = np.zeros(n), np.full(n, MOST), step
        self.owners: list[np.ndarray] = []
        self.words: list[np.ndarray] = []

    def narrow(self, low: np.ndarray, width: np.ndarray) -> None:
        unit = np.floor(self.range * self.step)
        self.base += unit * low
        self.range = unit * width
        short = (self.range < LEAST).nonzero()[0]
        if len(short):
            self._put(short)
            self.range[short] *= WORD

    def _put(self, blocks: np.ndarray) -> None:
        word = np.floor(self.base[blocks] / LEAST)
        self.owners.append(blocks)
        self.words.append(word)
        self.base[blocks] = (self.base[blocks] - word * LEAST) * WORD

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of words of each block, and all words."""
        everyone = np.arange(len(self.base))
        for _ in range(3):
            self._put(everyone)
        owner = np.concatenate(self.owners).astype(np.uint16)
        word = np.concatenate(self.words).astype(np.uint32)[np.argsort(owner, kind="stable")]
        while len(over := np.flatnonzero(word >> 24)):
            word[over] &= 0xFFFFFF
            word[over - 1] += 1
        return np.bincount(owner, minlength=len(self.base)).astype(np.uint32), word


def encode(ids: np.ndarray) -> Segment:
    """Compress an array of token ids. Memory grows with the largest id: 8 bytes for each below it."""
    ids = np.ascontiguousarray(ids, np.uint32)
    if not len(ids):
        none = np.zeros(0, np.uint32)
        return Segment(0, none, none, np.ones((16, 2), np.uint8), none, none, none)
    found, frequencies = _frequencies(ids)
    place = np.zeros(int(found[-1]) + 1, np.int64)
    place[found] = np.arange(len(found))
    columns = _blocks(ids)
    length, blocks = columns.shape
    shares, sizes, codes = None, [], []
    for begin in range(0, blocks, BLOCKS):
        own = np.ascontiguousarray(columns[:, begin : begin + BLOCKS])
        contexts = _Contexts(own.shape[1])
        record, second, first = np.empty(own.shape, np.uint8), np.empty(own.shape, bool), np.empty(own.shape, bool)
        for i, now in enumerate(own):
            entries = contexts.look()
            record[i] = _record(entries)
            first[i], second[i] = (entry >> np.uint32(2) == now for entry in entries)
            contexts.learn(now, entries)
        first &= ~second
        if shares is None:
            shares = _shares(record, second, first)
            split = _Split(shares, frequencies)
        writer = _Writer(own.shape[1], split.step)
        for i in range(0, length, STRIP):
            at, case, two = place[own[i : i + STRIP]], record[i : i + STRIP].astype(np.int64), second[i : i + STRIP]
            weight = split.weight[case]
            low = split.plain[case] + weight * split.starts[at]
            width = weight * split.frequencies[at]
            hit = (two | first[i : i + STRIP]).nonzero()
            two, case = two[hit], case[hit]
            low[hit] = np.where(two, 0, split.first[case])
            width[hit] = np.where(two, split.first[case], split.width[case])
            for part in zip(low, width):
                writer.narrow(*part)
        size, code = writer.finish()
        sizes.append(size)
        codes.append(code)
    cuts = range(0, len(ids), length)
    checksums = np.array([crc32(ids[i : i + length].astype("<u4", copy=False)) for i in cuts], np.uint32)
    return Segment(len(ids), found, frequencies, shares, np.concatenate(sizes), checksums, np.concatenate(codes))


def decode(segment: Segment) -> np.ndarray:
    """The ids of a segment. Raises ValueError if a block's checksum differs."""
    if not segment.n_ids:
        return np.zeros(0, np.uint32)
    blocks, length = len(segment.sizes), _block_length(segment.n_ids)
    begins = np.cumsum(segment.sizes, dtype=np.int64) - segment.sizes
    ids = np.empty((blocks, length), np.uint32)
    try:
        for begin in range(0, blocks, BLOCKS):
            ids[begin : begin + BLOCKS] = _read(segment, begins[begin : begin + BLOCKS], length).T
    except IndexError:
        raise ValueError("a block is damaged beyond reading") from None
    ids = ids.reshape(-1)[: segment.n_ids]
    for block, want in enumerate(segment.checksums.tolist()):
        if crc32(ids[block * length : (block + 1) * length].astype("<u4", copy=False)) != want:
            raise ValueError(f"block {block} is damaged")
    return ids


def _read(segment: Segment, at: np.ndarray, length: int) -> np.ndarray:
    """The ids of the blocks whose codes begin ``at`` these words, a column per block."""
    split = _Split(segment.shares, segment.frequencies)
    each = 1 / split.weight
    slot = np.repeat(np.arange(len(segment.ids), dtype=np.int32), segment.frequencies)  # whose is each part of the order-0 range
    code = np.append(segment.code, np.uint32(0))
    # The range's 52 bits are two words and the first 4 bits of a third, whose other 20 are kept for later.
    value = (code[at] * WORD + code[at + 1]) * 16 + (code[at + 2] >> np.uint32(20))
    at = at + 2
    n = len(at)
    reach = np.full(n, MOST)
    contexts = _Contexts(n)
    out = np.empty((length, n), np.uint32)
    for i in range(length):
        entries = contexts.look()
        record = _record(entries).astype(np.int64)
        unit = np.floor(reach * split.step)
        part = np.floor(value / unit)
        plain = split.plain[record]
        rest = part - plain
        own = slot[((np.maximum(rest, 0) + 0.5) * each[record]).astype(np.int64)]
        weight = split.weight[record]
        low = plain + weight * split.starts[own]
        width = weight * split.frequencies[own]
        now = segment.ids[own]
        hit = (rest < 0).nonzero()[0]
        if len(hit):
            case = record[hit]
            two = part[hit] < split.first[case]
            low[hit] = np.where(two, 0, split.first[case])
            width[hit] = np.where(two, split.first[case], split.width[case])
            now[hit] = np.where(two, entries[1][hit], entries[0][hit]) >> np.uint32(2)
        value -= unit * low
        reach = unit * width
        short = (reach < LEAST).nonzero()[0]
        if len(short):
            place = at[short]
            more = (code[place] & np.uint32(0xFFFFF)) << np.uint32(4) | code[place + 1] >> np.uint32(20)
            value[short] = value[short] * WORD + more
            reach[short] *= WORD
            at[short] = place + 1
        out[i] = now
        contexts.learn(now, entries)
    return out
