"""Ragged arrays: variable-length lists, one per text, stored flat for vectorized NumPy operations."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split `values` into rows of the given sizes."""
        return cls(values, _offsets(sizes))

    @classmethod
    def ranges(cls, starts: np.ndarray | int, sizes: np.ndarray) -> "Ragged":
        """Build rows of consecutive integers beginning at `starts`."""
        offsets = _offsets(sizes)
        return cls(
            np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1]), offsets
        )

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Convert an Arrow list array, which must not contain nulls."""
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row. `weights` has one entry per value."""
        return np.bincount(self.rows, weights, len(self)).astype(np.float64)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by `mask`, preserving all rows."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        differs = np.ones(len(self.values) + 1, bool)
        differs[1:-1] = self.values[1:] != self.values[:-1]
        differs[self.offsets] = True
        return differs[:-1]

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for start, end in pairwise(self.offsets.tolist()):
            sorted_rows.values[start:end].sort()
        return sorted_rows.where(sorted_rows.changes())

    def to_arrow(self, **fields: np.ndarray) -> pa.ListArray:
        """Convert to Arrow lists of the values, or of structs if `fields` (one entry per value each) are given."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32),
            to_struct_array(**fields) if fields else self.values,
        )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
