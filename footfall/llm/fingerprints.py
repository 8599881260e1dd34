"""64-bit fingerprints of the words and word shingles of whole texts.

Words are runs of non-space bytes (space and tab to carriage return separate
them) with A-Z lower-cased. The functions work on many texts at once with
numpy, inside the tasks that read them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are fingerprinted in runs of about this many bytes, to bound memory.
RUN_BYTES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def text_runs(texts: list[bytes | None], most: int = RUN_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Split ``texts`` into consecutive runs of about ``most`` bytes; null counts as empty."""
    begin, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or b""
        if run and size + len(text) > most:
            yield begin, run
            begin, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield begin, run


def word_fingerprints(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, and the bounds of each text's words among them."""
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    place = _places(len(data), starts)
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    values = _BYTE[data] * powers[place]
    values[~inside] = 0
    return mixed(np.add.reduceat(values, starts)), bounds


def _places(n: int, starts: np.ndarray) -> np.ndarray:
    """How far each byte lies behind the start of its word (0 before the first word)."""
    begin = np.zeros(n, dtype=np.int64)
    begin[starts] = starts
    place = np.arange(n) - np.maximum.accumulate(begin)
    place[: starts[0]] = 0
    return place


def shingle_fingerprints(words: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per text, the fingerprints of its ``width``-word shingles in text order.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    weights = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words) - width + 1)
    sums = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        sums += words[i:i + n] * weights[i]
    sums = mixed(sums)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            yield sums[a:b - width + 1]
        elif b > a:
            yield mixed(np.array([(words[a:b] * weights[:b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
        else:
            yield sums[:0]
