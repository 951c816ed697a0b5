"""Threshold-scaled document fingerprints.

A fingerprint keeps every character-shingle hash below a fixed fraction of
the hash range.  Whether a hash is kept depends on the hash alone, so the
fingerprint of a union is the union of fingerprints, and containment and
likeness can be estimated between texts of very unequal length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from cairn.llm.words import mix, odd_multipliers

SHINGLE_CHARS = 12
FRACTION = 1 / 16
_CHUNK = 1 << 19
_FACTORS = odd_multipliers(64, 3)


def _windows(points: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values, from doubled windows."""
    width, step = 1, 0
    while width < size:
        ahead = min(width, size - width)  # the last step may overlap
        points = points[:-ahead] * _FACTORS[step] + points[ahead:]
        width, step = width + ahead, step + 1
    return points


def _hashes(text: str, fraction: float, size: int) -> tuple[np.ndarray, int]:
    """Sorted 32-bit hashes of shingles below ``fraction``, and the smallest of all."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    limit, kept, least = np.uint64(int(fraction * (1 << 32)) << 32), [], []
    for at in range(0, max(1, len(points) - size + 1), _CHUNK):
        part = points[at : at + _CHUNK + size - 1].astype(np.uint64)
        if len(part) < size:  # the whole text
            total = mix((part * _FACTORS[: len(part)]).sum(dtype=np.uint64, keepdims=True))
        else:
            total = mix(_windows(part, size))
        kept.append(total[total < limit])
        least.append(total.min())
    low = np.uint64(0xFFFFFFFF)
    return np.unique((np.concatenate(kept) & low).astype(np.uint32)), int(min(least) & low)


def sketch(text: str | None, fraction: float = FRACTION, size: int = SHINGLE_CHARS) -> np.ndarray:
    """Sorted 32-bit hashes of the text's shingles that fall below ``fraction``.

    Case doesn't count.  A text shorter than a shingle is one shingle.  Null,
    empty and many short texts have an empty sketch.
    """
    return _hashes(text, fraction, size)[0] if text else np.zeros(0, np.uint32)


def encode(hashes: np.ndarray) -> str:
    """Eight hexadecimal digits for each hash, in ascending order."""
    return hashes.astype(">u4").tobytes().hex()


def fingerprint_text(text: str | None) -> str:
    """The encoded sketch; empty for null and empty texts.

    If no hash is below the fraction, the smallest one follows a minus sign.
    It only tells short texts apart and is no part of the sketch.
    """
    hashes, least = _hashes(text, FRACTION, SHINGLE_CHARS) if text else (np.zeros(0, np.uint32), 0)
    return encode(hashes) if len(hashes) or not text else f"-{least:08x}"


def decode(fingerprint: str) -> np.ndarray:
    """The sketch in a fingerprint."""
    return np.frombuffer(bytes.fromhex("" if fingerprint[:1] == "-" else fingerprint), dtype=">u4").astype(np.uint32)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of both texts together."""
    return np.union1d(a, b)


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; 1 for two empty sketches."""
    shared = _shared(a, b)
    union = len(a) + len(b) - shared
    return shared / union if union else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of ``a``'s shingles that ``b`` has; NaN (no estimate) if ``a`` is empty."""
    return _shared(a, b) / len(a) if len(a) else float("nan")


@F.arrow_udf(StringType())
def fingerprint_of(texts: pa.Array) -> pa.Array:
    """Column expression: the fingerprint of each text."""
    return pa.array([fingerprint_text(t.as_py()) for t in texts], pa.string())


@F.arrow_udf(DoubleType())
def likeness_of(left: pa.Array, right: pa.Array) -> pa.Array:
    """Column expression: the likeness of two fingerprints, 0 to 1.

    Equal ones give 1.  A text too short for a sketch is like no other.
    """
    both = ((a.as_py(), b.as_py()) for a, b in zip(left, right))
    return pa.array([1.0 if a == b else likeness(decode(a), decode(b)) if "-" not in a[:1] + b[:1] else 0.0
                     for a, b in both], pa.float64())
