"""Near-duplicate detection using SimHash (Charikar, 2002) and blocking keys from ``golay``.

Fingerprints are deduplicated before the join, so any number of exact duplicates costs one row. All
matching pairs are found, but each task emits only the edges needed to keep components connected.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarterbook.core.graphs import connected_components, label_local_components
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import top_k_per_group
from quarterbook.core.sizing import MAX_PARTITIONS, get_shuffle_partitions
from quarterbook.core.storage import (
    observe_count,
    materialize,
    materialize_with_count,
    materialize_unless_empty,
)
from quarterbook.llm.arrays import (
    to_struct_array,
    count_set_bits,
    sizes_to_bounds,
    chunk_by_size,
    concat_ranges,
)
from quarterbook.llm.batches import (
    sliced_udf,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from quarterbook.llm.golay import MAX_DISTANCE, generate_fuzzy_keys
from quarterbook.llm.words import NOT_SPACE, split_words

HASH_SEED = 42

# Fingerprints that share a blocking key are compared in tiles of about this many per join side.
TILE_SIZE = 1024

_FINGERPRINTS_PER_TASK = 50_000
_PAIRS_PER_BATCH = 1 << 19
_SAMPLES_PER_TILE = 16


def _simhash(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    # Normalize to one space after each word so that every shingle is a contiguous slice.
    sizes = words.ends - words.starts + 1
    offsets = sizes_to_bounds(sizes)
    normalized = np.append(words.data, np.uint8(0))[concat_ranges(words.starts, sizes)]
    normalized[offsets[1:] - 1] = ord(" ")
    content = normalized.tobytes()
    n_words = np.diff(words.bounds)
    widths = np.clip(n_words, 1, shingle_words)
    n_shingles = n_words - widths + 1
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    spans = zip(
        memoryview(offsets[starts]),
        memoryview(offsets[starts + widths.repeat(n_shingles)] - 1),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(content[start:end], HASH_SEED) for start, end in spans), "<u8"
    )
    bit_counts = count_set_bits(
        hashes.view(np.uint8).reshape(-1, 8), sizes_to_bounds(n_shingles)
    )
    bits = np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
    return to_struct_array(fingerprint=bits.view("<i8").ravel())


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add each text's SimHash ``fingerprint`` as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words
    (or the whole text, if shorter) is joined with spaces and hashed with XXH64. A bit is set if it
    is set in more than half of the hashes, so ties give 0. A text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    simhash_udf = sliced_udf(
        partial(_simhash, shingle_words=shingle_words), "fingerprint long"
    )
    return with_struct_fields(documents, simhash_udf(sanitized_text()))


def _add_blocking_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    def add_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in generate_fuzzy_keys(
                batch["fingerprint"].to_numpy(), max_distance
            ):
                yield pa.record_batch(list(columns), ["key", "side", "fingerprint"])

    return fingerprints.mapInArrow(add_keys, "key long, side boolean, fingerprint long")


def _tile_hot_keys(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Apply ``_add_blocking_keys`` and salt each hot key into a square grid of tiles to limit skew.

    Fingerprints on one join side are replicated across a grid row and those on the other side
    across a column, so each pair is compared exactly once. Sampling only affects the grid sizes.
    """
    keyed = _add_blocking_keys(fingerprints, max_distance)
    sample_fraction = min(_SAMPLES_PER_TILE / tile_size, 1.0)
    hot_keys = materialize_unless_empty(
        _add_blocking_keys(fingerprints.sample(sample_fraction, seed=0), max_distance)
        .groupBy("key")
        .agg(F.ceil(F.count("*") / (2 * sample_fraction * tile_size)).alias("ways"))
        .filter("ways > 1")
    )
    if hot_keys is None:
        return keyed
    grid_size = F.coalesce("ways", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), grid_size)
    replica = F.col("other")
    tile = F.when(F.col("side"), salt * grid_size + replica).otherwise(
        replica * grid_size + salt
    )
    return (
        lookup_join(keyed, hot_keys, ["key"], spread_by=["fingerprint"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), grid_size - 1)))
        .select(F.xxhash64("key", tile).alias("key"), "side", "fingerprint")
    )


def _align_batches_to_keys(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted input so that no key spans more than one batch."""
    pending = []
    for batch in batches:
        keys = batch["key"].to_numpy()
        if last_key_start := np.searchsorted(keys, keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)


def _join_sides(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Join both sides on key and yield a spanning forest of the pairs within ``max_distance``.

    Input rows must be sorted by key and side.
    """
    for batch in _align_batches_to_keys(batches):
        keys, sides, fingerprints = map(np.asarray, batch.columns)
        left = np.flatnonzero(~sides)
        right = np.flatnonzero(sides)
        starts = np.searchsorted(keys[right], keys[left])
        counts = np.searchsorted(keys[right], keys[left], "right") - starts
        bits = fingerprints.view(np.uint64)
        roots = np.arange(len(keys))
        for rows in chunk_by_size(counts, _PAIRS_PER_BATCH):
            src = left[rows].repeat(counts[rows])
            dst = right[concat_ranges(starts[rows], counts[rows])]
            is_match = np.bitwise_count(bits[src] ^ bits[dst]) <= max_distance
            edges = np.column_stack([src[is_match], dst[is_match]])
            roots = label_local_components(roots[edges], len(keys))[roots]
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )


def cluster_fingerprints(
    fingerprinted: DataFrame, max_distance: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Cluster distinct ``fingerprint`` values into connected components by Hamming distance.

    Two fingerprints share an edge if they differ in at most ``max_distance`` bits. ``component`` is
    an arbitrary fingerprint in the component, and ``component_id`` is its minimum ``doc_id``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}.")
    distinct, n_distinct = materialize_with_count(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    parallelism = fingerprinted.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_distinct // _FINGERPRINTS_PER_TASK, MAX_PARTITIONS)
    partitioned = distinct.select("fingerprint").repartition(
        max(n_partitions, parallelism), "fingerprint"
    )
    # Use the session's shuffle partition count unless the keys need more partitions.
    repartition_args = (
        (n_partitions, "key")
        if n_partitions > get_shuffle_partitions(partitioned)
        else ("key",)
    )
    edges = (
        _tile_hot_keys(partitioned, max_distance, tile_size)
        .repartition(*repartition_args)
        .sortWithinPartitions("key", "side")
        .mapInArrow(partial(_join_sides, max_distance=max_distance), "a long, b long")
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(distinct.join(components, "fingerprint", "left"))
    clustered = members.filter("component is not null")
    singletons = members.filter("component is null")
    component_ids = clustered.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return (
        lookup_join(
            clustered,
            component_ids,
            ["component"],
            spread_by=["fingerprint"],
            bounded_by=members,
        )
        .select("fingerprint", "component", "component_id")
        .union(singletons.select("fingerprint", "fingerprint", "first_id"))
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Join each row to its ``cluster_fingerprints`` result.

    The ``digest`` column distinguishes different texts that share a ``doc_id``.
    """
    fingerprinted = materialize(
        with_fingerprints(documents.select("doc_id", "text"), shingle_words).select(
            "doc_id", F.xxhash64("text").alias("digest"), "fingerprint"
        )
    )
    components = cluster_fingerprints(fingerprinted, max_distance)
    return lookup_join(
        fingerprinted,
        components,
        ["fingerprint"],
        spread_by=["doc_id"],
        bounded_by=fingerprinted,
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Documents match if their fingerprints differ in at most ``max_distance`` bits. Each group is a
    connected component of matches, identified by its minimum id. Texts are read once, in full.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. A row with a null id is assigned to a group but never supplies its ``component_id``.
    Empty input gives empty output, and only the ``doc_id`` and ``text`` columns are read.
    """
    grouped = _assign_components(documents, shingle_words, max_distance)
    return grouped.select("doc_id", "fingerprint", "component_id")


def _row_key(digest: Column) -> Column:
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", digest.alias("digest")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, with all columns unchanged.

    The row with the minimum id is kept, with nulls last. Ties are broken by a hash of the text,
    then of the whole row. Duplicate rows collapse to one row, as do all texts with no words.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    grouped = _assign_components(documents, shingle_words, max_distance)
    keys = grouped.groupBy(
        "component", _row_key(F.col("digest")).alias(key_col)
    ).count()
    keys, get_duplicate_key_count = observe_count(keys, where=F.col("count") > 1)
    min_keys = materialize(keys).groupBy("component").agg(F.min(key_col).alias(key_col))
    keyed = documents.withColumn(key_col, _row_key(F.xxhash64("text")))
    if get_duplicate_key_count():
        row_hash = F.xxhash64(F.to_json(F.struct("*")))
        keyed = top_k_per_group(keyed, [key_col], [row_hash], 1, rank_col).drop(
            rank_col
        )
    return keyed.join(
        min_keys.select(key_col).hint("shuffle_hash"), key_col, "semi"
    ).drop(key_col)
