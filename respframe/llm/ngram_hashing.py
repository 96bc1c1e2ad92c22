"""Hashed word n-grams of a whole batch of texts at once, for use inside tasks.

The texts are joined by a sentinel, one regex pass finds all words, and a search among the document offsets tells whose
they are, so that n-grams which cross a sentinel can be masked. N-grams are never spelled out: CRC-32 is linear, so the
checksum of 'a b' follows from the checksums of 'a' and 'b' and the length of 'b'.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# After lower-casing, words consist of ASCII digits and letters and of everything beyond ASCII.
_WORD_PATTERN = re.compile(rb"([0-9a-z\x80-\xff]+)")
_WORD_BOUNDARY_PATTERN = re.compile(rb"[^0-9a-z\x80-\xff]|\Z")
_SENTINEL = b"\0"
_WINDOW_BYTES = 1 << 18
_MAX_CACHED_LENGTHS = 1024
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.uint32)


class Ngrams(NamedTuple):
    """N-grams of `n_words` words each: the `row` of their text, ascending, and their `bucket`."""

    n_words: int
    row: np.ndarray
    bucket: np.ndarray


def _words(
    texts: pa.Array, window_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The row, length and checksum of all words. They come in windows, so a huge text is never expanded at once."""
    joined = _SENTINEL.join(texts.to_pylist()).lower()
    next_text = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + len(_SENTINEL)
    )
    start = 0
    while start < len(joined):
        stop = _WORD_BOUNDARY_PATTERN.search(joined, start + window_bytes).start()
        gaps_and_words = _WORD_PATTERN.split(joined[start:stop])
        sizes = np.fromiter(map(len, gaps_and_words), np.int64, len(gaps_and_words))
        rows = np.searchsorted(next_text, start + np.cumsum(sizes)[:-1:2], "right")
        yield rows, sizes[1::2], np.fromiter(
            map(zlib.crc32, gaps_and_words[1::2]), np.uint32, len(rows)
        )
        start = stop


class NgramHasher:
    """Buckets all runs of up to `max_words` words, lower-cased in A to Z and joined by spaces, by their CRC-32."""

    def __init__(
        self, n_buckets: int, max_words: int, window_bytes: int = _WINDOW_BYTES
    ):
        if min(n_buckets, max_words, window_bytes) < 1:
            raise ValueError("n_buckets, max_words and window_bytes must be positive")
        self.n_buckets = n_buckets
        self.max_words = max_words
        self._window_bytes = window_bytes
        self._shifts: dict[int, np.ndarray] = {}

    def _shift(self, length: int) -> np.ndarray:
        """For each of a checksum's four bytes and each value of it, what it adds after `length` more bytes."""
        if length in self._shifts:
            return self._shifts[length]
        zeros = bytes(length)
        of_bits = np.array(
            [zlib.crc32(zeros, 1 << bit) for bit in range(32)], np.uint32
        ) ^ np.uint32(zlib.crc32(zeros))
        table = np.bitwise_xor.reduce(
            of_bits.reshape(4, 1, 8) * _BYTE_BITS, axis=2
        ).ravel()
        if length <= _MAX_CACHED_LENGTHS:
            self._shifts[length] = table
        return table

    def _shifted(self, checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The part that strings with these checksums have in the checksum after `lengths` more bytes."""
        distinct = pa.array(lengths).dictionary_encode()
        tables = np.concatenate(
            [np.empty(0, np.uint32), *map(self._shift, distinct.dictionary.to_pylist())]
        )
        first = distinct.indices.to_numpy().astype(np.int64) << 10
        shifted = np.zeros(len(lengths), np.uint32)
        for place in range(4):
            shifted ^= tables[first + (place << 8) + (checksums >> 8 * place & 0xFF)]
        return shifted

    def ngrams(self, texts: pa.Array) -> Iterator[Ngrams]:
        """All n-grams of binary texts, repeats included, in parts of bounded size."""
        words = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32))
        for window in _words(texts, self._window_bytes):
            # The last words of the previous window begin n-grams that end in this one.
            n_carried = min(self.max_words - 1, len(words[0]))
            words = tuple(
                np.r_[old[len(old) - n_carried :], new]
                for old, new in zip(words, window)
            )
            rows, lengths, checksums = words
            spaced = checksums ^ self._shifted(
                np.full(len(rows), zlib.crc32(b" "), np.uint32), lengths
            )
            for extra in range(min(self.max_words, len(rows))):
                if extra:
                    checksums = (
                        self._shifted(checksums[:-1], lengths[extra:] + 1)
                        ^ spaced[extra:]
                    )
                is_whole = rows[: len(rows) - extra] == rows[extra:]
                is_whole[: max(0, n_carried - extra)] = False
                yield Ngrams(
                    extra + 1,
                    rows[extra:][is_whole],
                    checksums[is_whole] % np.uint32(self.n_buckets),
                )
