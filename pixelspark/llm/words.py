"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

SPACE = ord(" ")


def _build_byte_classes(separators: str, punctuation: str = "") -> bytes:
    """Build a byte-to-class lookup table. A word is a maximal run of bytes of the same nonzero class."""
    return bytes(
        0 if chr(byte) in separators else 2 if chr(byte) in punctuation else 1
        for byte in range(256)
    )


WHITESPACE_BYTE_CLASSES = _build_byte_classes(string.whitespace)
ALPHANUMERIC_BYTE_CLASSES = _build_byte_classes(
    "".join(chr(byte) for byte in range(128) if not chr(byte).isalnum())
)
WORD_PUNCT_BYTE_CLASSES = _build_byte_classes(string.whitespace, string.punctuation)


def bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and offset within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - bounds(sizes)[run_ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every complete window of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    combined = word_hashes[:count].copy()
    for offset in range(1, n):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += word_hashes[offset : offset + count]
    return mix64(combined)


class Words:
    """A tokenized batch of UTF-8 texts, with ASCII letters lowercased and words indexed across the whole batch.

    Text ``t`` has ``counts[t]`` words, starting at index ``first[t]``. Word ``w`` belongs to text ``owner[w]``.
    """

    def __init__(self, texts: pa.Array, byte_classes: bytes):
        raw_texts = texts.to_pylist()
        translation = bytes(
            byte if byte_class else SPACE
            for byte, byte_class in enumerate(byte_classes)
        ).lower()
        # Pad with trailing spaces so that an eight-byte read from any position in a word stays in bounds.
        self._bytes = b" ".join([b"", *raw_texts, b" " * 8]).translate(translation)
        class_ids = np.frombuffer(self._bytes.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        start_indices = np.flatnonzero(class_ids[boundaries])
        self._starts = boundaries[start_indices]
        self._ends = boundaries[start_indices + 1]
        self.lengths = self._ends - self._starts
        self.first = np.searchsorted(
            self._starts, bounds([len(text) + 1 for text in raw_texts])
        )
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(raw_texts)), self.counts)

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the starting word index of each n-gram that lies within a single text."""
        end_text_ids = self.owner[n - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_ids)] == end_text_ids)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words in ``[start, end)``. Intended for inspecting small ranges."""
        return [
            self._bytes[left:right]
            for left, right in zip(self._starts[start:end], self._ends[start:end])
        ]

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(bounds(self.lengths).astype(np.int32)),
            pa.py_buffer(self._letters()),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.lengths), buffers)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by a space, and their byte offsets (see `bounds`)."""
        return np.insert(
            self._letters(), np.cumsum(self.lengths), SPACE
        ).tobytes(), bounds(self.lengths + 1)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word by combining its eight-byte blocks."""
        block_counts = (self.lengths + 7) // 8
        word_idx, block_idx = expand_runs(block_counts)
        excess_bits = 8 * np.maximum(8 * (block_idx + 1) - self.lengths[word_idx], 0)
        values = self._eights()[
            self._starts[word_idx] + 8 * block_idx
        ] << excess_bits.view(np.uint64)
        mixed = mix64(
            mix64(values) + (64 * block_idx + excess_bits + 1).view(np.uint64)
        )
        return np.add.reduceat(mixed, bounds(block_counts)[:-1])

    def buckets(self, n_bits: int) -> np.ndarray:
        """Hash each word's length and first and last eight bytes to ``n_bits`` bits. Much cheaper than `hashes`."""
        excess_bits = (64 - 8 * np.minimum(self.lengths, 8)).view(np.uint64)
        mixed = self.lengths.astype(np.uint64)
        for offsets in (self._starts, np.maximum(self._ends - 8, self._starts)):
            mixed += self._eights()[offsets] << excess_bits >> excess_bits
            mixed *= np.uint64(0x9E3779B97F4A7C15)
        return mixed >> np.uint64(64 - n_bits)

    def endings(self, n_buckets: int) -> np.ndarray:
        """Hash each word's three-byte suffix (the whole word if shorter) into ``[0, n_buckets)``."""
        suffix_lengths = np.minimum(self.lengths, 3)
        suffixes = self._eights()[self._ends - suffix_lengths] << (
            64 - 8 * suffix_lengths
        ).view(np.uint64)
        return (mix64(suffixes) % np.uint64(n_buckets)).view(np.int64)

    def _eights(self) -> np.ndarray:
        return np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))

    def _letters(self) -> np.ndarray:
        return np.frombuffer(self._bytes.translate(None, b" "), np.uint8)
