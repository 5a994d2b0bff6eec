"""Split batches of texts into words or lines with vectorized operations on their UTF-8 bytes."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quarterbook.llm.arrays import to_binary_array, flatten_bytes


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Return a boolean lookup table of the byte values that match character class ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
NOT_NEWLINE = build_byte_mask(rb"[^\n]")
# All bytes except ASCII whitespace, punctuation and control characters.
NOT_PUNCTUATION = build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    ``bounds`` holds each text's word offsets, and ``text_bounds`` its byte offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words and return their IDs and the vocabulary."""
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        separators_and_words = to_binary_array(self.data, offsets).view(pa.string())
        encoded = separators_and_words.take(
            np.arange(1, len(separators_and_words), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def split_words(texts: pa.Array, byte_mask: np.ndarray) -> TokenizedTexts:
    """Split each text into maximal runs of the bytes in ``byte_mask`` (see ``build_byte_mask``)."""
    data, text_bounds = flatten_bytes(texts)
    is_word_byte = byte_mask[data]
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_continuation[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    return TokenizedTexts(
        data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )
