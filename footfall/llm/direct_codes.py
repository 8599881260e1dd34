"""Directly addressable codes: whole numbers in few bytes, each readable without the others.

A number is split into bytes. The first level holds everyone's lowest byte, and a
bitmap marks the numbers that go on. Those have their next byte in the second
level, in the same order, and so on. The place of a number in the next level is
the count of marks before it, which a directory gives for every 64 numbers.

Layout, little-endian: the number of levels and the entries of each (unsigned 32
bits); then per level its bytes, padded to 8, and, but for the last, the bitmap
in 64-bit words and the directory with one unsigned 32-bit count a word.
"""

from __future__ import annotations

import numpy as np

_U64 = np.dtype("<u8")
_U32 = np.dtype("<u4")


def _padded(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)


def encode(numbers: np.ndarray) -> bytes:
    """The codes of ``numbers``, which are unsigned and below 2**32."""
    numbers = np.asarray(numbers, dtype=_U32)
    sizes, body = [], []
    while True:
        sizes.append(len(numbers))
        body.append(_padded((numbers & 255).astype(np.uint8).tobytes()))
        numbers = numbers >> np.uint32(8)
        more = numbers > 0
        if not more.any():
            break
        words = np.frombuffer(_padded(np.packbits(more, bitorder="little").tobytes()), _U64)
        marks = np.cumsum(np.bitwise_count(words), dtype=np.uint64)
        body += [words.tobytes(), _padded(np.concatenate([[0], marks[:-1]]).astype(_U32).tobytes())]
        numbers = numbers[more]
    return _padded(np.array([len(sizes), *sizes], _U32).tobytes()) + b"".join(body)


class DirectCodes:
    """Encoded numbers, read in place."""

    def __init__(self, data: bytes):
        n_levels = int(np.frombuffer(data, _U32, 1)[0])
        sizes = np.frombuffer(data, _U32, n_levels, 4).astype(np.int64)
        at = -(-(4 + 4 * n_levels) // 8) * 8
        self.levels = []
        for level, size in enumerate(sizes):
            chunks = np.frombuffer(data, np.uint8, size, at)
            at += -(-size // 8) * 8
            words = before = None
            if level + 1 < n_levels:
                n = -(-size // 64)
                words, before = np.frombuffer(data, _U64, n, at), np.frombuffer(data, _U32, n, at + 8 * n)
                at += 8 * n + -(-4 * n // 8) * 8
            self.levels.append((chunks, words, before))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def take(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``, counted from 0; nothing else is decoded."""
        places = np.asarray(places, dtype=np.int64)
        found = np.zeros(len(places), dtype=np.uint32)
        open_ = np.arange(len(places))
        for level, (chunks, words, before) in enumerate(self.levels):
            found[open_] |= chunks[places].astype(np.uint32) << np.uint32(8 * level)
            if words is None:
                break
            word, bit = words[places >> 6], (places & 63).astype(np.uint64)
            goes_on = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            places = (before[places >> 6].astype(np.int64) + below)[goes_on]
            open_ = open_[goes_on]
        return found
