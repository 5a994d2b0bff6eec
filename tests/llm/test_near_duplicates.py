import random
from itertools import combinations

import numpy as np
import pytest

from quarterbook.llm import golay, jobs
from quarterbook.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    cluster_fingerprints,
)
from tests.llm.brute_force import find_connected_components, simhash
from tests.llm.samples import documents, generate_prose, table
from tests.support import assert_rows


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def test_golay_code_is_perfect():
    assert set(np.bincount(golay.decode(np.arange(2**23, dtype=np.int32)))) == {2**11}


def test_decode_neighbours_matches_decoding_each_single_bit_flip():
    values = np.random.default_rng(0).integers(2**23, size=300)
    positions, indexes = golay.decode_neighbours(values)
    assert set(np.bincount(positions)) == {1, 6}
    for i, value in enumerate(values):
        assert set(indexes[positions == i]) == set(
            golay.decode(value ^ 1 << np.arange(23))
        )


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    base_fingerprint = random.Random(seed).getrandbits(64)
    bit_flips = [bits for count in (1, 2, 3) for bits in combinations(range(64), count)]
    neighbours = np.array(
        [
            to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        ]
    )
    matched = set()
    tables = zip(
        golay.generate_fuzzy_keys(np.array([to_signed_int64(base_fingerprint)]), 3),
        golay.generate_fuzzy_keys(neighbours, 3),
    )
    for (base_keys, base_sides, _), (keys, sides, fingerprints) in tables:
        matched.update(
            fingerprints[np.isin(2 * keys + sides, 2 * base_keys + ~base_sides)]
        )
    assert len(matched) == len(bit_flips)


def test_unrelated_fingerprints_rarely_collide():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, size=50_000)
    collisions = 0
    for keys, sides, key_fingerprints in golay.generate_fuzzy_keys(fingerprints, 3):
        _, left, right = np.intersect1d(keys[sides], keys[~sides], return_indices=True)
        collisions += (
            key_fingerprints[sides][left] != key_fingerprints[~sides][right]
        ).sum()
    assert collisions < 20


@pytest.mark.parametrize(
    "max_distance, tile_size", [(3, 1024), (3, 2), (0, 1024), (5, 1024)]
)
def test_clusters_match_brute_force(spark, max_distance, tile_size):
    rng = random.Random(max_distance)
    hashes = [rng.getrandbits(64) for _ in range(20)]
    hashes += [hashes[0] ^ rng.getrandbits(12) << 15 for _ in range(300)]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(0, max_distance + 2))
        hashes.append(
            rng.choice(hashes[:20] + hashes[-40:])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = dict(enumerate(map(to_signed_int64, hashes)))
    fingerprints_df = table(
        spark, fingerprints.items(), "doc_id long, fingerprint long"
    )
    expected = find_connected_components(fingerprints, max_distance)
    assert_rows(
        cluster_fingerprints(fingerprints_df, max_distance, tile_size).drop(
            "component"
        ),
        {(fingerprints[doc_id], group_id) for doc_id, group_id in expected.items()},
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_rows, without_broadcasts):
    expected = [
        (doc_id, to_signed_int64(simhash(text)), 0 if doc_id in (1, 2) else doc_id)
        for doc_id, text in odd_rows
    ]
    assert_rows(group_near_duplicates(documents(spark, odd_rows)), expected)
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_prose(1, 3000)
    expected = [
        (1, long_text, "a"),
        (4, "twice", "b"),
        (None, "no id", "c"),
        (None, "nor this", "d"),
    ]
    expected += [(7, None, "e"), (7, "the same id", "f")]
    duplicates = [
        (2, long_text.upper(), "g"),
        (3, f"{long_text} End.", "h"),
        (None, long_text, "i"),
        (8, "", "j"),
    ]
    duplicates += [expected[1], expected[2]] * 50
    docs_df = table(
        spark, duplicates + expected, "doc_id long, text string, fingerprint string"
    )
    assert_rows(drop_near_duplicates(docs_df), expected)


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in sample_texts.items()}
    group_ids = find_connected_components(fingerprints)
    assert len(set(group_ids.values())) < len(group_ids)
    expected = [
        (doc_id, f"{bits:016x}", group_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_rows(jobs.find_near_duplicate_groups(spark, sample_dir), expected)
