"""Cutting Arrow columns and long texts into pieces of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 16
WORD_END = re.compile(r"\S(?= )")


def by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts``, in order, of about ``limit`` bytes each.

    A text longer than ``limit`` forms a slice of its own; nulls weigh
    nothing. An empty array gives no slice.
    """
    if not len(texts):
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def pieces(text: str, limit: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut, past every ``limit`` characters, before the next space
    that ends a word.

    No word and no run of white space is divided, so tokenizers that split at
    white space give the same tokens for the pieces as for the whole text. A
    text with no such space stays whole.
    """
    start = 0
    while len(text) - start > limit:
        found = WORD_END.search(text, start + limit)
        if not found:
            break
        yield text[start:found.end()]
        start = found.end()
    yield text[start:] if start else text
