"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are stored transposed, with
one bit per language in each slot, so a few lookups and a bitwise AND give the bitmask of all
languages that contain an n-gram, regardless of the number of languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.arrays import (
    to_list_array,
    to_struct_array,
    count_set_bits,
    sizes_to_bounds,
    flatten_bytes,
    row_sums,
    bounds_to_row_indices,
)
from quarterbook.llm.batches import sliced_udf, sanitized_text, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# N-gram lengths range from 2 to this value. Non-letters are treated as word separators.
MAX_NGRAM_LENGTH = 4

# An n-gram's hash is the concatenation of its PROBES slot indices.
SLOT_BITS, PROBES = 20, 2
_HASH_BITS = SLOT_BITS * PROBES
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# This step allocates several numbers per character, so it uses smaller slices than other steps.
_SLICE_BYTES = 1 << 16


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, ordered by descending language frequency.

    Bit ``i`` of each row of ``slots`` belongs to ``languages[i]``, and ``false_positives[i]`` is
    the false positive rate of that language's filter.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positives: np.ndarray


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and per-text bounds, with a 0 on both sides of each word."""
    lowered = pc.utf8_lower(texts)
    characters = np.frombuffer(
        str(flatten_bytes(lowered)[0], "utf-8").encode("utf-32-le"), "<U1"
    )
    lengths = pc.utf8_length(lowered).to_numpy()
    code_points = characters.view("<u4") * np.strings.isalpha(characters)
    code_points = np.insert(code_points, sizes_to_bounds(lengths).repeat(2)[1:-1], 0)
    bounds = sizes_to_bounds(lengths + 2)
    keep_mask = np.append(True, (code_points[1:] | code_points[:-1]) != 0)
    keep_mask[bounds[:-1]] = True
    return code_points[keep_mask], sizes_to_bounds(keep_mask)[bounds]


def _hash_ngrams(
    code_points: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the hashes of the n-grams ending at each position and a validity mask.

    An n-gram is valid if it lies within a single text.
    """
    rolling_hash = code_points * _GOLDEN_RATIO
    is_valid = np.ones(len(code_points), bool)
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        rolling_hash = (
            np.roll(rolling_hash ^ rolling_hash >> 32, 1) + code_points + length
        ) * _GOLDEN_RATIO
        is_valid = is_valid.copy()
        is_valid[np.minimum(bounds[:-1] + length - 2, bounds[1:] - 1)] = False
        yield (rolling_hash >> 64 - _HASH_BITS).view(np.int64), is_valid


def _distinct_ngram_hashes(texts: pa.Array) -> pa.ListArray:
    code_points, bounds = _to_code_points(texts)
    row_bits = bounds_to_row_indices(bounds) << _HASH_BITS
    keys = np.sort(
        np.hstack(
            [
                (row_bits | h)[is_valid]
                for h, is_valid in _hash_ngrams(code_points, bounds)
            ]
        )
    )
    rows, hashes = np.divmod(keys[np.diff(keys, prepend=-1) > 0], 1 << _HASH_BITS)
    return to_list_array(hashes, np.searchsorted(rows, np.arange(len(bounds))))


def _build_filter_bits(profiles: DataFrame, language_count: int) -> np.ndarray:
    """Build each language's Bloom filter bitset. Executors pack the bits into 64-bit words."""
    probes = (
        F.shiftright("ngram", probe * SLOT_BITS) % 2**SLOT_BITS
        for probe in range(PROBES)
    )
    packed_words = (
        profiles.select("language", F.explode(F.array(*probes)).alias("slot"))
        .groupBy("language", F.expr("slot div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
    )
    languages, positions, bits = map(np.asarray, packed_words.toArrow().columns)
    filters = np.zeros((language_count, 2**SLOT_BITS // 64), "<i8")
    filters[languages, positions] = bits
    return filters


def _to_bit_sliced(filters: np.ndarray) -> np.ndarray:
    slots = np.zeros((2**SLOT_BITS, max(-(-len(filters) // 8), 1)), np.uint8)
    for language, bitset in enumerate(filters):
        is_set = np.unpackbits(bitset.view(np.uint8), bitorder="little")
        slots[:, language // 8] |= is_set << language % 8
    return slots


def fit_language_filters(
    documents: DataFrame,
    examples_per_language: int = 1500,
    min_share: float = 0.002,
    min_relative_share: float = 0.25,
) -> LanguageFilters:
    """Fit the filters on the ``text`` and ``lang`` columns, skipping rows with a null ``lang``.

    About ``examples_per_language`` documents per language (or all, if there are fewer) are sampled
    by a hash of ``doc_id``. An n-gram is typical of a language if its share of those documents is
    at least ``min_share``, and at least ``min_relative_share`` times its highest share in any
    language. This filters out foreign quotations and mislabelled documents. Only the filter bits
    are collected to the driver.
    """
    labelled = documents.filter("lang is not null").selectExpr(
        "doc_id", "text", "string(lang)"
    )
    lang_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = dict(lang_counts.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"More than {MAX_LANGUAGES} values of lang; is it a language code?"
        )
    language_index = (
        F.array_position(F.lit(list(doc_counts)).cast("array<string>"), F.col("lang"))
        - 1
    )
    doc_count = F.lit(list(doc_counts.values())).cast("array<long>")[F.col("language")]
    ngrams = sliced_udf(_distinct_ngram_hashes, "array<long>", _SLICE_BYTES)(
        sanitized_text()
    )
    share = F.col("share")
    max_share = F.max("share").over(Window.partitionBy("ngram"))
    profiles = (
        labelled.withColumn("language", language_index.cast("int"))
        .filter(F.pmod(F.xxhash64("doc_id"), doc_count) < examples_per_language)
        .select("language", F.explode(ngrams).alias("ngram"))
        .groupBy("language", "ngram")
        .agg(
            (F.count("*") / F.least(doc_count, F.lit(examples_per_language))).alias(
                "share"
            )
        )
        .filter(share >= min_share)
        .withColumn("is_typical", share >= min_relative_share * max_share)
        .filter("is_typical")
    )
    filters = _build_filter_bits(profiles, len(doc_counts))
    fill_ratio = np.bitwise_count(filters.view(np.uint64)).sum(axis=1) / 2**SLOT_BITS
    return LanguageFilters(
        tuple(doc_counts), _to_bit_sliced(filters), fill_ratio**PROBES
    )


def _predict_languages(texts: pa.Array, filters: LanguageFilters) -> pa.StructArray:
    code_points, bounds = _to_code_points(texts)
    hits = ngram_counts = 0
    for hashes, is_valid in _hash_ngrams(code_points, bounds):
        slots = (
            hashes >> probe * SLOT_BITS & 2**SLOT_BITS - 1 for probe in range(PROBES)
        )
        masks = reduce(
            np.bitwise_and, (filters.slots.take(slot, axis=0) for slot in slots)
        )
        hits += count_set_bits(masks * is_valid[:, None], bounds)[
            :, : len(filters.languages)
        ]
        ngram_counts += row_sums(is_valid, bounds)
    # Correct for false positives: a true share s has an expected hit rate of s + (1 - s) * fp_rate.
    fp_rate = filters.false_positives
    shares = (hits / ngram_counts[:, None].clip(1) - fp_rate) / (1 - fp_rate).clip(1e-9)
    # The extra column is UNDETERMINED, chosen only if there are no letters or no fitted languages.
    has_letter = np.diff(bounds) > 1
    best_index = np.column_stack(
        [shares, np.where(has_letter, -np.inf, np.inf)]
    ).argmax(axis=1)
    return to_struct_array(
        lang_pred=pa.array([*filters.languages, UNDETERMINED]).take(best_index),
        score=shares.max(axis=1, initial=0).clip(0, 1),
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, the language matching the most n-grams, and their share as ``score``.

    Shares are corrected for each filter's false positive rate. Predictions use only the text, read
    in full, and need no shuffle. Ties go to the more frequent language. Null texts and texts with
    no letters get ``und`` with score 0, as do all texts if no languages were fitted. Duplicate rows
    get identical results, empty input gives empty output, and existing columns with these names are
    overwritten.
    """
    predict = partial(_predict_languages, filters=filters)
    predictions = sliced_udf(predict, "lang_pred string, score double", _SLICE_BYTES)(
        sanitized_text()
    )
    return with_struct_fields(documents, predictions)
