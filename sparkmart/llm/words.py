"""Vectorized word tokenization and hashing for text batches, avoiding a Python object per word."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_NORMALIZATION_TABLE = bytes(
    b if b in _WORD_BYTES else 0x20 for b in range(0x100)
).lower()
_LANE_BYTES = 8
_PREFIX_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)
# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """The words of a batch of UTF-8 texts, ASCII-lowercased and indexed from 0 across the batch.

    A word is a run of ASCII letters, digits and non-ASCII characters. Text `t` contains the words
    from index `bounds[t]` (inclusive) to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([b"", *texts, bytes(_LANE_BYTES)]).translate(
            _NORMALIZATION_TABLE
        )
        in_word = np.frombuffer(self._data, np.uint8) != 0x20
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._lengths = self._ends - self._starts
        self._lanes = np.ndarray(
            len(self._data) - _LANE_BYTES + 1, "<u8", self._data, strides=1
        )
        self.bounds = np.searchsorted(
            self._starts, np.cumsum([0, *(len(t) + 1 for t in texts)])
        )

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words in the index range [start, end). Requires `end > start`."""
        return self._data[self._starts[start] : self._ends[end - 1]].split()

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def longer_than(self, n_bytes: int) -> np.ndarray:
        """Return the indices of the words longer than `n_bytes`."""
        return np.flatnonzero(self._lengths > n_bytes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = mix64(
            self._lanes[self._starts]
            & _PREFIX_MASKS[np.minimum(self._lengths, _LANE_BYTES)]
        )
        long_indices = self.longer_than(_LANE_BYTES)
        suffixes = self._lanes[self._ends[long_indices] - _LANE_BYTES]
        lengths = self._lengths[long_indices]
        hashes[long_indices] = mix64(
            (hashes[long_indices] + lengths.astype(np.uint64)) * _HASH_MULTIPLIER
            ^ suffixes
        )
        fallback_indices = long_indices[lengths > 2 * _LANE_BYTES]
        spans = zip(
            self._starts[fallback_indices].tolist(),
            self._ends[fallback_indices].tolist(),
            strict=True,
        )
        fallback_hashes = (
            xxh3_64_intdigest(self._data[start:end]) for start, end in spans
        )
        hashes[fallback_indices] = np.fromiter(
            fallback_hashes, np.uint64, len(fallback_indices)
        )
        return hashes

    def stem_hashes(self, n_bytes: int, word_indices: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the first `n_bytes` bytes of each given word.

        `n_bytes` must be at most 8, and each word must be at least that long.
        """
        return mix64(self._lanes[self._starts[word_indices]] & _PREFIX_MASKS[n_bytes])

    def per_text(
        self, word_indices: np.ndarray, values: np.ndarray | pa.Array
    ) -> pa.ListArray:
        """Group per-word values into one list per text. `word_indices` must be ascending."""
        return pa.ListArray.from_arrays(
            np.searchsorted(word_indices, self.bounds), values
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values
