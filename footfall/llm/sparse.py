"""Sparse matrices in compressed rows, with the one product that linking tokens needs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``lengths[i]`` numbers each, one span after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@dataclass(frozen=True)
class Rows:
    """A matrix of whole numbers: row ``i`` has ``data`` at ``columns``, both from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    data: np.ndarray
    width: int

    @classmethod
    def incidence(cls, lengths: np.ndarray, columns: np.ndarray, width: int) -> Rows:
        """Ones at ``columns``, of which each row takes the next ``lengths[i]``."""
        return cls(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64), columns, np.ones(len(columns), np.int64), width)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def row_numbers(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=self.width)
        return Rows(np.concatenate([[0], np.cumsum(counts)]), self.row_numbers()[order], self.data[order], len(self))

    def times(self, other: Rows) -> Rows:
        """The matrix product, row by row.

        A row of the product is the sum of the rows of ``other`` that the entries of
        this matrix's row name, each taken as often as the entry says.
        """
        lengths = np.diff(other.starts)[self.columns]
        taken = spans(other.starts[self.columns], lengths)
        place = np.repeat(self.row_numbers(), lengths) * other.width + other.columns[taken]
        value = np.repeat(self.data, lengths) * other.data[taken]
        order = np.argsort(place, kind="stable")
        place, value = place[order], value[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        rows, columns = np.divmod(place[first], max(1, other.width))
        counts = np.bincount(rows, minlength=len(self))
        data = np.add.reduceat(value, first) if len(first) else value
        return Rows(np.concatenate([[0], np.cumsum(counts)]), columns, data, other.width)
