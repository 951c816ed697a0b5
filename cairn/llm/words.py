"""Vectorised word and shingle hashing over Arrow string columns.

The helpers read the UTF-8 buffer of a column directly, so a task touches no
Python string per word.  Byte-level temporaries cover about a megabyte at a
time however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_tables: dict = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def odd_multipliers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and its inverse modulo 2**64 for i below ``n``."""
    if len(_tables.get("powers", ((),))[0]) < n:
        size = 1 << (n - 1).bit_length()
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _tables["powers"] = tuple(both)
    return _tables["powers"]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``max_bytes`` together."""
    if not batch.num_rows:
        return
    ends = np.cumsum(np.asarray(pc.binary_length(batch[column]).fill_null(0)), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a column and the offset at which each text begins."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array, separators: bytes = SPACE, latin: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of every text, in order.

    Words are maximal runs of bytes outside ``separators``; A-Z count as a-z,
    and with ``latin`` so do accented capitals of the Latin-1 block.  Returns
    the hashes and, for each text, the position of its first word (one more
    entry closes the last text).  Null and empty texts have no words.
    """
    data, offsets = _buffer(column)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    separate = np.zeros(256, dtype=bool)
    separate[list(separators)] = True
    codes = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)
    codes[separate] = 0
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + _BLOCK)
        while end < len(data) and not separate[data[end]]:  # a block ends with a word
            more = np.flatnonzero(separate[data[end : end + _BLOCK]])
            end = end + int(more[0]) if len(more) else min(len(data), end + _BLOCK)
        part = lower[data[at:end]]
        if latin:
            capital = (part[1:] >= 0x80) & (part[1:] <= 0x9E) & (part[:-1] == 0xC3) & (part[1:] != 0x97)
            part[1:][capital] += 32
        inside = ~separate[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        borders = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        first[borders] = inside[borders]
        begins = np.flatnonzero(first)
        if len(begins):
            up, down = _powers(len(part))
            sums = np.add.reduceat(codes[part] * up[: len(part)], begins)
            hashes.append(mix(sums * down[begins]))
            starts.append(begins + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def count_words(column: pa.Array) -> np.ndarray:
    """Number of runs without white space in each text; 0 for null."""
    data, offsets = _buffer(column)
    inside = np.ones(256, dtype=bool)
    inside[list(SPACE)] = False
    counts = np.zeros(len(offsets) - 1, dtype=np.int64)
    for at in range(0, len(data), _BLOCK):
        part = inside[data[max(0, at - 1) : at + _BLOCK]]
        first = part.copy()
        first[1:] &= ~part[:-1]
        first = first[at > 0 :]
        low, high = np.searchsorted(offsets, [at, at + len(first)])
        borders = offsets[low:high] - at
        first[borders] = part[at > 0 :][borders]
        counts += np.bincount(np.searchsorted(offsets, np.flatnonzero(first) + at, side="right") - 1, minlength=len(counts))
    return counts


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words inside each text.

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle.  Returns hashes (repeats included) and bounds per text.
    """
    factors = odd_multipliers(size + 1, 11)
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.zeros(len(bounds), dtype=np.int64)
    np.cumsum(n, out=out[1:])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], n)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total += padded[at + k] * factors[k]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[bounds[i] : bounds[i + 1]]
        total[out[i] : out[i] + 1] = (own * factors[: len(own)]).sum(dtype=np.uint64) ^ (factors[size:] >> np.uint64(len(own)))
    return mix(total), out
