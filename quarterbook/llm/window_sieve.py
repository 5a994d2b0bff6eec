"""A Bloom filter of benchmark item n-grams, used to skip texts that cannot contain a match.

The filter needs a few bytes per n-gram where a suffix automaton needs dozens, so a single filter
can prefilter the input of many automata.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from quarterbook.llm.arrays import sizes_to_bounds, bounds_to_row_indices
from quarterbook.llm.suffix_automaton import BenchmarkItem
from quarterbook.llm.words import TokenizedTexts

# These settings give a false positive rate of about one in three million n-grams.
BYTES_PER_WINDOW, PROBES = 4, 16

# A filter is serialized as pages: rows holding a slice of its bit array and its n-gram lengths.
PAGE_SCHEMA = "start long, bits binary, lengths array<long>"
_PAGE_BYTES = 1 << 16

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(words: Iterable[str]) -> np.ndarray:
    return np.fromiter((xxh64_intdigest(word.encode()) for word in words), np.uint64)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * _GOLDEN_RATIO


def _iter_ngram_hashes(
    word_hashes: np.ndarray, bounds: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each of ``lengths`` with its n-gram start indices and hashes. N-grams never span rows."""
    starts = np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes), np.uint64)
    remaining_words = bounds[1:][bounds_to_row_indices(bounds)] - starts
    for length in range(1, max(lengths, default=0) + 1):
        fits_in_row = remaining_words[starts] >= length
        starts = starts[fits_in_row]
        hashes = _mix_hashes(hashes[fits_in_row] + word_hashes[starts + length - 1])
        if length in lengths:
            yield length, starts, hashes


def _build_page(
    start: int, bits: np.ndarray, lengths: Collection[int]
) -> pa.RecordBatch:
    lengths_array = pa.array([sorted(lengths)], pa.list_(pa.int64()))
    return pa.record_batch(
        {"start": [start], "bits": [bits.tobytes()], "lengths": lengths_array}
    )


def merge_pages(pages: pa.Table) -> pa.Table:
    """Merge ``pages`` by bitwise OR. They must have the same offset in filters of the same size."""
    bits = np.bitwise_or.reduce(
        [np.frombuffer(page_bits, np.uint8) for page_bits in pages["bits"].to_pylist()]
    )
    lengths = set().union(*pages["lengths"].to_pylist())
    return pa.Table.from_batches(
        [_build_page(pages["start"][0].as_py(), bits, lengths)]
    )


class NgramBloomFilter:
    """A Bloom filter of ``size`` bytes over the n-grams of all items in ``blocks``.

    An undersized filter only increases the false positive rate.
    """

    def __init__(self, blocks: Iterable[Sequence[BenchmarkItem]], size: int):
        self._bits = np.zeros(max(size, 1), np.uint8)
        self._lengths = set()
        for items in blocks:
            self._add(items)

    def _slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and bit mask for each hash."""
        return (hashes >> 16) % len(self._bits), 1 << (hashes >> 13 & 7).astype(
            np.uint8
        )

    def _add(self, items: Sequence[BenchmarkItem]) -> None:
        bounds = sizes_to_bounds(
            np.array([len(item.words) for item in items], np.int64)
        )
        window_sizes = np.array([item.window for item in items], np.int64)[
            bounds_to_row_indices(bounds)
        ]
        lengths = {item.window for item in items}
        word_hashes = _hash_words(word for item in items for word in item.words)
        for length, starts, hashes in _iter_ngram_hashes(word_hashes, bounds, lengths):
            probes = hashes[window_sizes[starts] == length]
            for _ in range(PROBES):
                probes = _mix_hashes(probes)
                np.bitwise_or.at(self._bits, *self._slots(probes))
        self._lengths |= lengths

    def pages(self) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(self._bits), _PAGE_BYTES):
            yield _build_page(
                start, self._bits[start : start + _PAGE_BYTES], self._lengths
            )

    def add_page(self, start: int, bits: bytes, lengths: Iterable[int]) -> None:
        """Merge in a page from another filter of the same size."""
        self._bits[start : start + len(bits)] |= np.frombuffer(bits, np.uint8)
        self._lengths.update(lengths)

    def suspects(self, words: TokenizedTexts) -> np.ndarray:
        """Return a mask of texts that may contain an indexed n-gram, testing each independently."""
        word_ids, vocabulary = words.numbered()
        word_hashes = _hash_words(vocabulary.to_pylist())[word_ids]
        rows = bounds_to_row_indices(words.bounds)
        is_candidate = np.zeros(len(words.bounds) - 1, bool)
        for _, starts, probes in _iter_ngram_hashes(
            word_hashes, words.bounds, self._lengths
        ):
            for _ in range(PROBES):
                probes = _mix_hashes(probes)
                byte_indices, masks = self._slots(probes)
                is_set = self._bits[byte_indices] & masks != 0
                starts, probes = starts[is_set], probes[is_set]
            is_candidate[rows[starts]] = True
        return is_candidate
