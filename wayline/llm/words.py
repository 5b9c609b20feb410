"""Vectorized tokenization and word hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_SPACE = ord(" ")
_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_CHUNK_BYTES + 1)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Byte translation tables that lowercase A-Z and map every word delimiter to a space.
NON_SPACE = bytes(_SPACE if bytes([b]).isspace() else b for b in range(256)).lower()
ALPHANUMERIC = bytes(
    b if b > 127 or bytes([b]).isalnum() else _SPACE for b in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit `values`."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def sliding_reduce(
    reduce_fn: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute a sliding-window minimum or maximum by repeatedly doubling the window up to `window_size`."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reduce_fn(values[:-step], values[step:])
        current_size += step
    return values


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch. Word `i` is `data[starts[i]:ends[i]]`; text `t` contains words `bounds[t]:bounds[t + 1]`.

    Text `t` starts at byte `offsets[t]` of `data`, with its original byte length preserved.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
        data = b" ".join([b"", *texts, b" " * _CHUNK_BYTES]).translate(
            translation_table
        )
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = word_boundaries.reshape(-1, 2).T.copy()
        offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(data, starts, ends, np.searchsorted(starts, offsets), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def n_left(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def between(self, start: int, stop: int) -> bytes:
        """Return the bytes spanning words `start:stop`, including the spaces between them."""
        return self.data[self.starts[start] : self.ends[stop - 1]]

    def _cells(self, byte_offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian uint64."""
        strided_view = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return (
            strided_view[byte_offsets] & _CHUNK_MASKS[np.minimum(n_bytes, _CHUNK_BYTES)]
        )

    @cached_property
    def _first_cells(self) -> np.ndarray:
        return self._cells(self.starts, self.ends - self.starts)

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first `n_bytes` of each word. `n_bytes` must be at most eight."""
        return mix64(
            (self._first_cells & _CHUNK_MASKS[n_bytes])
            ^ np.uint64(_HASH_MULTIPLIER * n_bytes % 2**64)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._first_cells
            + lengths.view(np.uint64) * np.uint64(_HASH_MULTIPLIER // 3)
        )
        long_word_idx = np.flatnonzero(lengths > _CHUNK_BYTES)
        n_extra_chunks = (lengths[long_word_idx] - 1) // _CHUNK_BYTES
        chunk_offsets = _CHUNK_BYTES * concat_ranges(
            np.ones_like(n_extra_chunks), n_extra_chunks
        )
        chunks = self._cells(
            np.repeat(self.starts[long_word_idx], n_extra_chunks) + chunk_offsets,
            np.repeat(lengths[long_word_idx], n_extra_chunks) - chunk_offsets,
        )
        chunks = mix64(
            chunks + chunk_offsets.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        )
        hashes[long_word_idx] = mix64(
            hashes[long_word_idx]
            + np.add.reduceat(chunks, np.cumsum(n_extra_chunks) - n_extra_chunks)
        )
        return hashes

    def gram_hashes(self, n_words: int) -> np.ndarray:
        """Hash the n-gram of `n_words` starting at each word. The hash is invalid where `n_left < n_words`."""
        ngram_hashes = np.zeros(len(self.starts), np.uint64)
        block_hashes = np.concatenate([self.hashes, np.zeros(2 * n_words, np.uint64)])
        offset = 0
        for bit in range(n_words.bit_length()):
            width = 1 << bit
            factor = np.uint64(pow(_HASH_MULTIPLIER, width, 2**64))
            if n_words & width:
                ngram_hashes = (
                    ngram_hashes * factor
                    + block_hashes[offset : offset + len(ngram_hashes)]
                )
                offset += width
            block_hashes = block_hashes[:-width] * factor + block_hashes[width:]
        return mix64(ngram_hashes)

    def winnow(
        self, ngram_words: int, span_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of each n-gram with the minimum hash in some span of `span_words`.

        Selection depends only on the span, so texts that share a span select the same fingerprint
        (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). All tied n-grams are selected.
        """
        ngram_hashes = self.gram_hashes(ngram_words) | np.uint64(1)
        window_size = span_words - ngram_words + 1
        padding = np.zeros(window_size - 1, np.uint64)
        minima = sliding_reduce(
            np.minimum, np.concatenate([ngram_hashes, padding]), window_size
        )
        minima = np.where(self.n_left >= span_words, minima, np.uint64(0))
        selected_idx = np.flatnonzero(
            sliding_reduce(np.maximum, np.concatenate([padding, minima]), window_size)
            == ngram_hashes
        )
        return selected_idx, ngram_hashes[selected_idx]
