"""Adaptive context-mixing range coder for token ids.

Ids are coded in blocks that share nothing, so each can be read alone. Within
a block three predictions adapt to the ids so far: the id that last followed
the two previous ones (order 2), the one that last followed the previous one
(order 1), and a table of recent ids with their frequencies (order 0). How
often each has been right sets its share of the coder's range; an id that none
of them has is stored as it is. Equal steps are taken in many blocks at once,
as numpy columns.

The coder keeps one 32-bit number a block (range asymmetric numeral systems).
It codes from the last id to the first, so that reading starts at the first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK = 8192
LARGEST_ID = 0xFFFF
# Blocks that are coded side by side.
ABREAST = 1024
_ONE, _TWO, _RECENT = 1 << 10, 1 << 11, 512
# What is coded for an id: the prediction that has it, none, or its place among recent ids.
_BY_TWO, _BY_ONE, _NEW, _FIRST_RECENT = range(4)
_SYMBOLS = _FIRST_RECENT + _RECENT
_BITS = 12
_TOTAL = 1 << _BITS
_LEAST = 1 << 16
# Steps between new shares of the range; the first ones come sooner.
_SPAN = 512
# Spreads ids over the places of a table.
_FACTOR = 40503


def _spans(length: int) -> Iterator[tuple[int, int]]:
    """Stretches of steps in which the shares of the range stay as they are."""
    start = 0
    while start < length:
        end = min(length, start + min(max(start, 32), _SPAN))
        yield start, end
        start = end


class _Shares:
    """The share of each symbol in the range of ``n`` blocks, by its frequency so far."""

    def __init__(self, n: int):
        self.seen = np.zeros((n, _SYMBOLS), np.int32)
        self.seen[:, :_FIRST_RECENT] = 2, 2, 12
        self._weigh()

    def _weigh(self) -> None:
        scale = (_TOTAL - _SYMBOLS) / self.seen.sum(axis=1, keepdims=True)
        self.size = (self.seen * scale).astype(np.int32) + 1
        self.size[:, _NEW] += _TOTAL - self.size.sum(axis=1)
        start = self.size.cumsum(axis=1, dtype=np.int32) - self.size
        self.packed = (start << 16 | self.size).ravel()

    def count(self, symbols: np.ndarray) -> None:
        self.seen += np.bincount(symbols.ravel(), minlength=self.seen.size).reshape(self.seen.shape)
        self._weigh()


def _encode(ids: np.ndarray) -> list[bytes]:
    """Codes the rows of a matrix of ids."""
    n, length = ids.shape
    rows, columns, shares = np.arange(n), np.ascontiguousarray(ids.T, np.uint16), _Shares(n)
    two, one, recent = (np.zeros(n * size, np.uint16) for size in (_TWO, _ONE, _RECENT))
    coded, unknown = np.empty((length, n), np.int32), np.empty((length, n), bool)
    hashes = np.zeros((2, n), np.int64)
    for start, end in _spans(length):
        now = columns[start:end]
        # All places are known beforehand; only what they hold depends on the order.
        hashes = np.concatenate([hashes[-2:], now * np.int64(_FACTOR)])
        two_at = (hashes[1:-1] + 5 * hashes[:-2] >> 4 & _TWO - 1) + rows * _TWO
        one_at = (hashes[1:-1] >> 5 & _ONE - 1) + rows * _ONE
        slots = hashes[2:] >> 6 & _RECENT - 1
        recent_at = slots + rows * _RECENT
        by_two, by_one, by_recent = (np.empty(now.shape, np.uint16) for _ in range(3))
        for t, column in enumerate(now):
            for table, at, found in ((two, two_at[t], by_two), (one, one_at[t], by_one),
                                     (recent, recent_at[t], by_recent)):
                found[t] = table[at]
                table[at] = column
        symbols = np.where(by_recent == now, slots + _FIRST_RECENT, _NEW)
        symbols[by_one == now] = _BY_ONE
        symbols[by_two == now] = _BY_TWO
        np.equal(symbols, _NEW, out=unknown[start:end])
        symbols += rows * _SYMBOLS
        coded[start:end] = shares.packed[symbols]
        shares.count(symbols)
    state, words = np.full(n, _LEAST, np.uint32), np.empty((n, length + 2), np.uint16)
    flat, at = words.ravel(), np.arange(1, n + 1) * (length + 2)
    for end in range(length, 0, -_SPAN):
        span = coded[max(end - _SPAN, 0):end][::-1].astype(np.uint32)
        sizes, starts = span & 0xFFFF, span >> 16
        for size, most, rest, first in zip(sizes, sizes << 32 - _BITS, _TOTAL - sizes, starts,
                                           strict=True):
            full = (state >= most).nonzero()[0]
            above, to = state[full], at[full] - 1
            at[full], flat[to], state[full] = to, above, above >> 16
            state += state // size * rest + first
    flat[at - 1], flat[at - 2] = state & 0xFFFF, state >> 16
    at -= rows * (length + 2) + 2
    # Ids without a prediction follow, the last one first: they are read from the end.
    return [words[i, at[i]:].astype("<u2").tobytes()
            + columns[unknown[:, i], i][::-1].astype("<u2").tobytes() for i in range(n)]


def _decode(blocks: list[bytes], length: int) -> np.ndarray:
    n = len(blocks)
    rows, shares, words = np.arange(n), _Shares(n), np.frombuffer(b"".join(blocks), "<u2")
    ends = np.cumsum([len(b) // 2 for b in blocks])
    at, unknown = np.concatenate([[0], ends[:-1]]), ends - 1
    two, one = np.zeros(n * _TWO, np.uint16), np.zeros(n * _ONE, np.uint16)
    two_row, one_row, total_row, row = (rows * k for k in (_TWO, _ONE, _TOTAL, _SYMBOLS))
    # Recent ids, at the places of their symbols.
    ids, recent_row = np.zeros(n * _SYMBOLS, np.uint16), row + _FIRST_RECENT

    def word(places: np.ndarray) -> np.ndarray:
        # Damaged blocks may lead anywhere; their checksums tell.
        return words.take(places, mode="clip")

    state = word(at).astype(np.int64) << 16 | word(at + 1)
    at += 2
    out = np.empty((length, n), np.uint16)
    last, before = np.zeros(n, np.int64), np.zeros(n, np.int64)
    every = np.tile(np.arange(_SYMBOLS, dtype=np.uint16), n)
    for start, end in _spans(length):
        symbol_of, packed = np.repeat(every, shares.size.ravel()), shares.packed
        symbols = np.empty((end - start, n), np.int64)
        for t in range(start, end):
            two_at = (last + 5 * before >> 4 & _TWO - 1) + two_row
            one_at = (last >> 5 & _ONE - 1) + one_row
            inside = state & _TOTAL - 1
            kind = symbol_of[inside + total_row]
            symbol = np.add(kind, row, out=symbols[t - start])
            share = packed[symbol]
            state >>= _BITS
            state *= share & 0xFFFF
            state += inside - (share >> 16)
            short = (state < _LEAST).nonzero()[0]
            place = at[short]
            state[short] = state[short] << 16 | word(place)
            at[short] = place + 1
            now = ids[symbol]
            for which, table, places in (_BY_TWO, two, two_at), (_BY_ONE, one, one_at):
                found = (kind == which).nonzero()[0]
                now[found] = table[places[found]]
            new = (kind == _NEW).nonzero()[0]
            place = unknown[new]
            now[new] = word(place)
            unknown[new] = place - 1
            out[t] = two[two_at] = one[one_at] = now
            before, last = last, now.astype(np.int64) * _FACTOR
            ids[(last >> 6 & _RECENT - 1) + recent_row] = now
        shares.count(symbols)
    return out.T.astype("<u4", order="C")


def encode_blocks(ids: np.ndarray) -> tuple[list[bytes], list[int]]:
    """Coded blocks of ``BLOCK`` ids each, the last one shorter, and the CRC-32
    of each block's ids as little-endian unsigned 32-bit integers.

    No ids give no blocks. Ids above 65,535 raise ValueError.
    """
    if not len(ids):
        return [], []
    if ids.max() > LARGEST_ID:
        raise ValueError(f"ids above {LARGEST_ID} can't be coded")
    plain = np.ascontiguousarray(ids, "<u4")
    sums = [zlib.crc32(plain[i:i + BLOCK]) for i in range(0, len(plain), BLOCK)]
    # The last block is coded beside the others, so it is filled up with zeros.
    length = min(BLOCK, len(plain))
    rows = np.zeros((len(sums), length), np.uint16)
    rows.ravel()[:len(plain)] = plain
    return [b for i in range(0, len(rows), ABREAST) for b in _encode(rows[i:i + ABREAST])], sums


def decode_blocks(blocks: list[bytes], sums: list[int], total: int) -> np.ndarray:
    """The ids of ``encode_blocks``. A wrong checksum raises ValueError."""
    if not total:
        return np.empty(0, "<u4")
    ids = np.concatenate([_decode(blocks[i:i + ABREAST], min(BLOCK, total)).ravel()
                          for i in range(0, len(blocks), ABREAST)])[:total]
    for i, wanted in enumerate(sums):
        if zlib.crc32(ids[i * BLOCK:(i + 1) * BLOCK]) != wanted:
            raise ValueError(f"block {i} is damaged: its checksum differs")
    return ids
