"""Compression for arrays of small integers and lists of words.

Spark's built-in compression works on sequential bytes and does poorly on integers. Splitting them into byte planes
(all first bytes, then all second bytes, and so on) roughly halves their size, which matters when shuffling every token.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelspark.llm.words import WHITESPACE_BYTE_CLASSES, Words

CompressedArray = tuple[int, list[bytes]]


def compress_ints(values: np.ndarray) -> CompressedArray:
    """Compress non-negative integers with zstd, one byte plane at a time."""
    raw_bytes = np.ascontiguousarray(values, values.dtype.newbyteorder("<")).view(
        np.uint8
    )
    n_planes = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = (raw_bytes[offset :: values.itemsize] for offset in range(n_planes))
    return len(values), [
        pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes
    ]


def unsqueeze(
    compact: CompressedArray,
    at: np.ndarray | None = None,
    dtype: type | None = np.int64,
) -> np.ndarray:
    """Decompress all integers, or only those indexed by ``at``. ``dtype=None`` uses the narrowest type that fits."""
    length, planes = compact
    values = np.zeros(length if at is None else len(at), np.uint8)
    for n_decoded, plane in enumerate(reversed(planes)):
        plane_bytes = np.frombuffer(pa.decompress(plane, length, "zstd"), np.uint8)
        values = values.astype(np.min_scalar_type(256**n_decoded), copy=False)
        values <<= 8 * bool(n_decoded)
        values |= plane_bytes if at is None else plane_bytes[at]
    return values.astype(dtype or values.dtype, copy=False)


def compress_sorted_ints(values: np.ndarray) -> CompressedArray:
    return compress_ints(np.diff(values, prepend=0))


def decompress_sorted_ints(compact: CompressedArray) -> np.ndarray:
    deltas = unsqueeze(compact)
    return np.cumsum(deltas, out=deltas)


def _join_with_spaces(words: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b" ")


def as_words(words: pa.Array) -> Words:
    """Join words into a single `Words` text. They must not contain whitespace or uppercase A-Z."""
    return Words(_join_with_spaces(words), WHITESPACE_BYTE_CLASSES)


def compress_words(words: pa.Array) -> CompressedArray:
    joined = _join_with_spaces(words)[0].as_py()
    return len(joined), [pa.compress(joined, "zstd", asbytes=True)]


def decompress_words(compact: CompressedArray) -> Words:
    length, (payload,) = compact
    return Words(
        pa.array([pa.decompress(payload, length, "zstd", asbytes=True)]),
        WHITESPACE_BYTE_CLASSES,
    )
