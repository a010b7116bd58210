"""Word n-gram hashes of whole texts, computed on Arrow buffers for a batch at a time.

Words are runs of characters other than ASCII white space. A text with fewer than n
words, but at least one, has a single n-gram: all of its words. A null, empty or blank
text has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)
#: Bytes whose words are hashed at once; the hashing takes about 40 times as much memory.
_HASHED_BYTES = 256 << 10


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> _SHIFT)) * _MIX_1
    values = (values ^ (values >> _SHIFT)) * _MIX_2
    return values ^ (values >> _SHIFT)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _BASE, np.uint64))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and 64-bit hash of every word in a UTF-8 buffer."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    lengths = ends - starts
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.flatnonzero(np.diff(ends // _HASHED_BYTES)) + 1
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(starts)]):
        own, low, high = lengths[first:last], starts[first], ends[last - 1]
        letters = data[low:high][inside[low:high]].astype(np.uint64) + np.uint64(1)
        firsts = np.cumsum(own) - own
        place = np.arange(len(letters)) - np.repeat(firsts, own)
        hashes[first:last] = np.add.reduceat(letters * _powers(own.max())[place], firsts)
    return starts, mix64(hashes)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words."""
    rolled = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        rolled = rolled * _BASE + words[k : k + len(rolled)]
    return mix64(rolled)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and the offsets between them, with a line break after each text."""
    texts = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), *pa.array(["", "\n"], pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    if not len(texts):
        return []
    data, offsets = text_buffer(texts)
    starts, words = word_hashes(data)
    bounds = np.searchsorted(starts, offsets)
    rolled = window_hashes(words, n)
    sets = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= n:
            sets.append(np.unique(rolled[first : last - n + 1]))
        elif last > first:
            weights = _powers(last - first + 1)
            sets.append(mix64((words[first:last] * weights[:-1]).sum(keepdims=True, dtype=np.uint64) + weights[-1:]))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
