"""Splitting UTF-8 text into words, on bytes, inside Arrow batches.

Lower-casing touches the letters A-Z only, so every other byte keeps its
place and a word can be cut without decoding the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_LOWERED = bytes.maketrans(_UPPER, _LOWER)
_ALPHANUMERIC = bytes(
    c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else 0x20 for c in range(256)
)
_LETTERS_AND_DIGITS = _LOWERED.translate(_ALPHANUMERIC)


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space."""
    return text.translate(_LOWERED).split()


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of any non-ASCII characters."""
    return text.translate(_LETTERS_AND_DIGITS).split()


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's values as UTF-8 bytes; a null is an empty text."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, max_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows holding about ``max_bytes`` of text, one row at least."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = size = 0
    for row, length in enumerate(lengths):
        if row > start and size + length > max_bytes:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)
