"""Texts cut into pieces that no token reaches across, so a tokenizer sees each distinct piece once.

A text may be cut before a space that follows a character other than white
space. Byte-level merges never join a word with the space behind it, and no entry of
the sentence-piece vocabulary has a space after another character. So the pieces'
tokens, one after another, are the text's tokens. Words repeat, and looking one
up takes far less time than encoding it again. The one exception is a text with the
character U+2581, which the sentence-piece model cannot tell from a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A table of pieces starts anew beyond this many entries, to bound a task's memory.
MOST_PIECES = 200_000
# Texts are encoded in runs of about this many characters.
RUN_CHARS = 500_000

# ``PieceEncoder`` does best with runs of about this many bytes, as larger ones repeat more pieces.
RUN_BYTES = 16_000_000
# It remembers the ids of this many pieces, the first it meets, which are mostly the usual ones.
KNOWN_PIECES = 500_000
# It joins this many pieces into a text, and gives the tokenizer this many texts at once.
JOINED_PIECES, JOINED_TEXTS = 50, 200

_CUT = re.compile(r"(?<=\S)(?= )")
_NARROW_SPACE = np.array([b < 128 and chr(b).isspace() for b in range(256)])
_WIDE_SPACES = [int.from_bytes(c.encode()) for c in map(chr, range(128, 0x3001)) if c.isspace()]


def cut(text: str) -> list[str]:
    """The pieces of ``text``; all but the first begin with a space."""
    return _CUT.split(text)


def runs(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive runs of ``texts`` of bounded size; null counts as empty."""
    run, size = [], 0
    for text in texts:
        text = text or ""
        if run and size + len(text) > RUN_CHARS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


class PieceTable(dict):
    """What ``encode`` returns for each distinct piece met so far."""

    def __init__(self, encode: Callable[[list[str]], list]):
        super().__init__()
        self.encode = encode
        # Spark runs a task on every core already; more threads only get in their way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"

    def learn(self, cuts: list[list[str]]) -> None:
        """Make sure that all pieces of ``cuts`` have an entry."""
        if len(self) > MOST_PIECES:
            self.clear()
        new = list(set().union(*cuts).difference(self))
        self.update(zip(new, self.encode(new)))


def _ends_solid(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the UTF-8 character that ends before each place is no white space."""
    last = data[ends - 1]
    solid = ~_NARROW_SPACE[last]
    wide = np.flatnonzero(last >= 128)
    code = sum(data[np.maximum(ends[wide] - i, 0)].astype(np.int64) << 8 * (i - 1) for i in (1, 2, 3))
    solid[wide] = ~(np.isin(code, _WIDE_SPACES) | np.isin(code & 0xFFFF, _WIDE_SPACES))
    return solid


def distinct_pieces(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct pieces of UTF-8 ``texts``, which of them follow one another, and the bounds of each text's."""
    joined = b"".join(texts)
    data, ends = np.frombuffer(joined, np.uint8), np.cumsum([0, *map(len, texts)])
    spaces = np.flatnonzero(data[1:] == 32) + 1
    starting = np.zeros(len(data), bool)
    starting[spaces[_ends_solid(data, spaces)]] = True
    starting[ends[ends < len(data)]] = True
    starts = np.flatnonzero(starting)
    offsets = np.append(starts, len(data)).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(joined)]).dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), np.searchsorted(starts, ends)


class PieceEncoder:
    """Token ids of whole texts; the tokenizer sees each distinct piece of a run of texts at most once.

    Pieces are joined for the tokenizer, as a call for each would take longer than its
    merges. The tokens' lengths in bytes tell where a piece ends among them.
    """

    def __init__(self, vocabulary: bytes):
        # Spark runs a task on every core already; more threads only get in their way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        # A character of a byte-level token stands for one byte; added tokens are plain text.
        added = {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab().items()} | added
        self.token_sizes = np.zeros(max(sizes, default=0) + 1, np.int64)
        self.token_sizes[list(sizes)] = list(sizes.values())
        self.known, self.ids, self.counts = pa.array([], pa.binary()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        few = (texts[i:i + JOINED_TEXTS] for i in range(0, len(texts), JOINED_TEXTS))
        return [np.array(e.ids, np.uint32) for some in few for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]

    def _joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``pieces``, and how many each has."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[: len(pieces) + 1]
        data = pieces.buffers()[2].to_pybytes()
        bounds = offsets[[*range(0, len(pieces), JOINED_PIECES), len(pieces)]]
        ids = np.concatenate(self._encoded([data[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:])]))
        ends = np.concatenate([[0], np.cumsum(self.token_sizes[ids])])
        at = np.searchsorted(ends, offsets)
        if ends[-1] == offsets[-1] and (ends[at] == offsets).all():
            return ids, np.diff(at)
        return self._single(pieces)  # the vocabulary is not byte-level

    def _single(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._encoded(pieces.cast(pa.string()).to_pylist())
        return np.concatenate(ids), np.array([len(i) for i in ids])

    def _learn(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each of ``pieces`` stands among the known and new ones, whose ids and their counts follow."""
        at = pc.index_in(pieces, value_set=self.known)
        new = np.flatnonzero(at.is_null())
        rows, ids, counts, n = at.fill_null(0).to_numpy().astype(np.int64), [self.ids], [self.counts], len(self.known)
        if len(new):
            data, offsets = np.frombuffer(pieces.buffers()[2], np.uint8), np.frombuffer(pieces.buffers()[1], np.int32)
            # Texts may begin without a space or end with white space; such pieces can't be joined.
            inner = (data[offsets[new]] == 32) & _ends_solid(data, offsets[new + 1])
            for these, encode in ((new[inner], self._joined), (new[~inner], self._single)):
                if len(these):
                    some = pieces.take(pa.array(these))
                    found, often = encode(some)
                    rows[these] = n + np.arange(len(these))
                    ids.append(found)
                    counts.append(often)
                    n += len(these)
                    room = KNOWN_PIECES - len(self.known)
                    if room > 0:
                        self.known = pa.concat_arrays([self.known, some[:room]])
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        self.counts = counts[: len(self.known)].copy()
        self.ids = ids[: self.counts.sum()].copy()
        return rows, ids, counts

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after another, and the bounds of each text's."""
        pieces, which, bounds = distinct_pieces(texts)
        if not len(pieces):
            return np.zeros(0, np.uint32), bounds
        rows, ids, counts = self._learn(pieces)
        begins, which = np.cumsum(counts) - counts, rows[which]
        often = counts[which]
        ends = np.concatenate([[0], np.cumsum(often)])
        return ids[np.repeat(begins[which] - ends[:-1], often) + np.arange(ends[-1])], ends[bounds]


@lru_cache(maxsize=1)
def piece_encoder(vocabulary: bytes) -> PieceEncoder:
    """The encoder of a tokenizer file's content, which tasks of one process share with all it knows."""
    return PieceEncoder(vocabulary)
