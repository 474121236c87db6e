"""Vectorised reading of words in Arrow text columns.

Texts are handled as UTF-8 bytes, about a megabyte at a time: lower case, with
every separator a space or, at sentence ends, a line feed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SENTENCE_END = r"[.!?\n]+"
_SLICE_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15            # odd, so it has an inverse modulo 2**64

_BYTES = np.full(256, 32, np.uint8)
_BYTES[128:] = range(128, 256)
_BYTES[ord("a"):ord("z") + 1] = range(ord("a"), ord("z") + 1)
_BYTES[ord("0"):ord("9") + 1] = range(ord("0"), ord("9") + 1)
_BYTES[list(b".!?\n")] = 10


def plain_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes of lower-case text with separators as 32, sentence ends as 10.

    Of characters outside ASCII, the signs of the Latin-1 block (such as quotation
    marks) and general punctuation (such as dashes) separate words.
    """
    out = _BYTES[data]
    for lead, seconds, width in ((0xC2, range(0x80, 0xC0), 2), (0xE2, (0x80, 0x81), 3)):
        at = np.flatnonzero(data[:len(data) - width + 1] == lead)
        at = at[np.isin(data[at + 1], list(seconds))]
        for k in range(width):
            out[at + k] = 32
    return out


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary or string column without gaps, and the rows' bounds in them."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column as plain bytes, about a megabyte at a time.

    Yields the first row's number, the bytes of the rows without gaps, and the
    rows' bounds in them (one more than rows).  Null reads as empty.  A longer row
    comes alone.
    """
    if not len(column):
        return
    column = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = (np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] is not None
            else np.zeros(0, np.uint8))
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, "right")) - 1
        end = min(max(row + 1, end), len(column))
        yield row, plain_bytes(data[offsets[row]:offsets[end]]), offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def word_hashes(data: np.ndarray, bounds: np.ndarray,
                stem: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words in a slice of plain bytes.

    Returns the words' 64-bit hashes, the byte at which each starts, and the
    rows' bounds in these two arrays.  With ``stem``, the hashes have two columns:
    the word, and its first ``stem`` bytes.
    """
    n = len(data)
    inside = data > 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = bounds[:-1][bounds[:-1] < n]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    up, down = _powers(_ODD, n + 1), _powers(pow(_ODD, -1, 1 << 64), n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(data * up[:n], out=total[1:])
    span = lambda end: mix((total[end] - total[starts]) * down[starts])
    hashes = np.stack([span(ends), span(np.minimum(ends, starts + stem))], 1) if stem else span(ends)
    return hashes, starts, np.searchsorted(starts, bounds)
