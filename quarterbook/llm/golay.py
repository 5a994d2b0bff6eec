"""Fuzzy keys for 64-bit fingerprints: any two within a small Hamming distance share a key.

The perfect Golay code has 4,096 codewords of 23 bits, and every 23-bit value is within three bits of
exactly one. Values that differ in one bit either decode to the same codeword, or each is three bits
from its own codeword and four bits from the other's. A value therefore has one or six nearby
codewords, which include the codeword of every neighbour (Berkovich and El-Qawasmeh, 2000).

A fingerprint is split into three segments. Each segment has zero, one or more bit errors, and there
is a hash table for each combination: an exact segment goes into the key unchanged, a segment with a
single error as the index of a nearby codeword, and the others are omitted. For three errors this
gives ten tables, with keys of at least 33 bits, and about 55 keys per fingerprint.
"""

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np

from quarterbook.llm.arrays import sizes_to_bounds, concat_ranges

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. A codeword is its 12-bit index followed by 11 check bits.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11

# The bit offset and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))

EXACT, NEAR, FREE = 0, 1, 2
MAX_DISTANCE = FREE * len(SEGMENTS) - 1

Table = tuple[int, ...]


def _compute_syndromes(values: np.ndarray) -> np.ndarray:
    """Return the remainders of division by the generator polynomial, which are 0 for codewords."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        values = values ^ (values >> bit & 1) * (
            GENERATOR_POLYNOMIAL << bit - CHECK_BITS
        )
    return values


def _build_error_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables from syndrome to the error patterns for the nearest and nearby codewords."""
    bit_masks = 1 << np.arange(WORD_BITS)
    errors = np.array(
        [sum(masks) for weight in range(4) for masks in combinations(bit_masks, weight)]
    )
    nearest_errors = errors[np.argsort(_compute_syndromes(errors))]
    neighbour_errors = (
        bit_masks
        ^ nearest_errors[
            np.arange(len(nearest_errors))[:, None] ^ _compute_syndromes(bit_masks)
        ]
    )
    nearby_errors = [np.unique(row) for row in neighbour_errors]
    return (
        nearest_errors,
        np.concatenate(nearby_errors),
        sizes_to_bounds(np.array(list(map(len, nearby_errors)))),
    )


_OWN_ERROR, _NEARBY_ERRORS, _NEARBY_BOUNDS = _build_error_tables()


def decode(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit value."""
    return (values ^ _OWN_ERROR[_compute_syndromes(values)]) >> CHECK_BITS


def decode_neighbours(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode each value's one-bit neighbours into parallel arrays of input position and codeword index."""
    syndromes = _compute_syndromes(values)
    counts = np.diff(_NEARBY_BOUNDS)[syndromes]
    positions = np.repeat(np.arange(len(values)), counts)
    errors = _NEARBY_ERRORS[concat_ranges(_NEARBY_BOUNDS[syndromes], counts)]
    return positions, (values[positions] ^ errors) >> CHECK_BITS


def select_tables(max_distance: int) -> list[Table]:
    """Return the distributions of up to ``max_distance`` errors over segments that no other one covers."""
    candidates = [
        table
        for table in product((EXACT, NEAR, FREE), repeat=3)
        if sum(table) <= max_distance
    ]

    def covers(general: Table, specific: Table) -> bool:
        return general != specific and all(
            mode in (FREE, other) for mode, other in zip(general, specific)
        )

    return [
        table
        for table in candidates
        if not any(covers(other, table) for other in candidates)
    ]


def _compute_table_keys(
    fingerprints: np.ndarray, table_id: int, table: Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys, join sides and fingerprints for one table.

    A single error flips a segment's parity. So only odd-parity segments need their nearby codewords,
    and the parity of the first ``NEAR`` segment puts the two fingerprints of a pair on opposite sides.
    """
    keys = np.full(len(fingerprints), table_id)
    sides = None
    for (shift, width), mode in zip(SEGMENTS, table):
        segments = fingerprints >> shift & (1 << width) - 1
        if mode == EXACT:
            keys = keys << width | segments
        elif mode == NEAR:
            is_odd = np.bitwise_count(segments) % 2 == 1
            sides = is_odd if sides is None else sides
            keys = keys << 1 | (is_odd != sides)
            even_rows = np.flatnonzero(~is_odd)
            odd_rows = np.flatnonzero(is_odd)
            positions, nearby_indexes = decode_neighbours(segments[odd_rows])
            rows = np.append(even_rows, odd_rows[positions])
            keys = keys[rows] << INDEX_BITS | np.append(
                decode(segments[even_rows]), nearby_indexes
            )
            sides = sides[rows]
            fingerprints = fingerprints[rows]
    if sides is None:
        return (
            np.tile(keys, 2),
            np.repeat([False, True], len(keys)),
            np.tile(fingerprints, 2),
        )
    return keys, sides, fingerprints


def generate_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the keys, join sides and fingerprints (signed 64-bit integers) for each table.

    Any two fingerprints within Hamming distance ``max_distance`` share a key on opposite sides.
    """
    for index, table in enumerate(select_tables(max_distance)):
        yield _compute_table_keys(fingerprints, index + 1, table)
