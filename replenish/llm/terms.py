"""Search terms of whole texts: runs of ASCII letters, digits and all characters beyond ASCII.

Only A to Z are lower-cased, so a term is the same on every platform and Unicode version.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from replenish.llm.shingles import text_buffer

_KEPT = (string.ascii_lowercase + string.digits).encode()
#: What each byte of a text becomes: itself, a lower-case letter or a space.
FOLDED = np.full(256, 32, np.uint8)
FOLDED[np.frombuffer(_KEPT, np.uint8)] = np.frombuffer(_KEPT, np.uint8)
FOLDED[np.arange(ord("A"), ord("Z") + 1)] = np.arange(ord("a"), ord("z") + 1)
FOLDED[128:] = np.arange(128, 256)


def folded(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts with a space for all that parts terms, one at the end of each included, and
    how many terms each holds. A null text has none."""
    data, offsets = text_buffer(texts)
    data = FOLDED[data]
    ends = np.concatenate([[0], np.cumsum((data[:-1] != 32) & (data[1:] == 32))]) if len(data) else np.zeros(1, np.int64)
    counts = np.diff(ends[np.maximum(offsets - 1, 0)])
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)), counts
