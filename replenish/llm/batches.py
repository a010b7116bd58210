"""Cutting Arrow batches so that Python objects for one cut stay small."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 << 10

#: The one large helper object that this process keeps between batches and tasks.
_kept: dict[str, object] = {}


T = TypeVar("T")


def keep_latest(key: str, make: Callable[[], T]) -> T:
    """The object kept under ``key``, made if it isn't there; any other is let go first.

    Workers outlive a stage, so caches of different operators would otherwise add up."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def drop_kept() -> None:
    """Let go of the kept object, in operators that need none."""
    _kept.clear()


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` that hold about ``most`` bytes each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
        if last > first:
            yield texts.slice(first, last - first)


def segment_sums(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive segments of ``rows`` that are ``counts`` long; an empty one gives zeros."""
    sums = np.zeros((len(counts), rows.shape[1]))
    full = counts > 0
    if full.any():
        sums[full] = np.add.reduceat(rows, (np.cumsum(counts) - counts)[full], axis=0, dtype=np.float64)
    return sums


class Seen:
    """Distinct strings in the order of their first appearance, held compactly."""

    def __init__(self) -> None:
        self.strings = pa.array([], pa.string())

    def __len__(self) -> int:
        return len(self.strings)

    def places(self, strings: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Where each of these distinct strings stands, and the new ones, which now stand last."""
        found = pc.index_in(strings, value_set=self.strings)
        new = strings.filter(found.is_null())
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = len(self) + np.arange(len(new))
        self.strings = pa.concat_arrays([self.strings, new])
        return places, new.to_pylist()
