"""Names for helper columns beside a caller's own."""

from __future__ import annotations

from collections.abc import Iterable


def unused(name: str, columns: Iterable[str]) -> str:
    """``name``, lengthened until no column is called so, in whatever case."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name
