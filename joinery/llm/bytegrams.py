"""Byte trigrams of texts: a closed vocabulary, so tables over it have a fixed size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SIZE = 1 << 24
#: Bytes of text turned into trigrams at a time.
SLICE = 4_000_000


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batch in parts of bounded text size (at least one row each), with the texts' bytes."""
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"").to_pylist()
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size + len(text) > limit and i > first:
            yield batch.slice(first, i - first), texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield batch.slice(first), texts[first:]


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of all texts in one array, and where each text starts.

    A text stands between two line breaks on either side: every byte and the end have a trigram, so a text
    of n bytes has n + 2.
    """
    line = np.frombuffer(b"\n\n" + b"\n\n".join(texts) + b"\n\n", "u1").astype("u4")
    sizes = np.fromiter(map(len, texts), "i8", len(texts)) + 2
    return line[:-2] << 16 | line[1:-1] << 8 | line[2:], np.cumsum(sizes) - sizes
