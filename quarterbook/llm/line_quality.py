"""Document quality filtering based on line-level boilerplate detection.

A conditional random field labels each line as content or boilerplate using its surface features and
the labels of adjacent lines, so the same short line can be content in prose but not in a menu.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarterbook.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    row_sums,
    bounds_to_row_indices,
    flatten_lists,
)
from quarterbook.llm.batches import sliced_udf, sanitized_text, with_struct_fields
from quarterbook.llm.chain import ChainModel
from quarterbook.llm.fitting import sample_labelled_documents
from quarterbook.llm.words import (
    NOT_NEWLINE,
    NOT_SPACE,
    TokenizedTexts,
    build_byte_mask,
    split_words,
)

# Line features and their weights before training. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "constant": -1.5,
    "log_length": 3.0,
    "capitals_per_letter": -5.0,
    "digits_per_character": -4.0,
    "symbols_per_word": -7.0,
    "marks_per_word": -0.5,
    "ends_sentence": 1.5,
    "stuttered_words": -5.0,
    "repeated_words": -1.5,
    "repeats_a_line": -3.0,
    "is_notice": -6.0,
    "is_first": 0.0,
    "is_last": 0.0,
}
PRIOR_MODEL = ChainModel(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0, -1.0], [-1.0, 0]])
)

# Legal notice and site boilerplate phrases. Only applied to lines of up to SHORT_LINE_WORDS words.
NOTICE_PATTERN = (
    r"(?i)©|copyright|rights reserved|licen[sc]e|cookie|privacy policy|terms of (use|service)"
    r"|subscribe|\b(sign|log) (in|up)\b|read more|javascript"
)
SHORT_LINE_WORDS = 20

_BYTE_KINDS = {
    "symbols": build_byte_mask(rb"[#*$%&|<>]"),
    "capitals": build_byte_mask(rb"[A-Z]"),
    "other_letters": build_byte_mask(rb"[a-z\xC0-\xFF]"),
    "digits": build_byte_mask(rb"[0-9]"),
    "no_characters": build_byte_mask(rb"[\x20\x09-\x0D\x80-\xBF]"),
    "marks": np.ones(256, bool),
}
_BYTE_TO_KIND = np.argmax(list(_BYTE_KINDS.values()), axis=0).astype(np.uint8)
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["')»”]?\s*$"""

# Use Spark's seed so that hashes computed in Python match ``xxhash64``.
_hash_line = partial(xxh64_intdigest, seed=42)

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class _LineFeatures:
    """Features of non-blank lines. Summing ``counts`` per text gives ``_COUNTS_SCHEMA`` columns."""

    bounds: np.ndarray
    texts: pa.DictionaryArray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer id to each distinct pair. Inputs must fit in 32 bits."""
    return pd.factorize(first << 32 | second)[0]


def _flag_repeated_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of words that equal the previous word and of words in a repeated trigram."""
    rows = bounds_to_row_indices(words.bounds)
    word_ids = _encode_pairs(rows, words.numbered()[0])
    trigram_ids = _encode_pairs(
        _encode_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    return np.diff(word_ids, prepend=-1) == 0, is_repeated


def _count_byte_kinds(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Count the bytes of each kind between consecutive start offsets."""
    n_kinds = len(_BYTE_KINDS)
    bins = (
        bounds_to_row_indices(np.r_[0, starts, len(data)]) * n_kinds
        + _BYTE_TO_KIND[data]
    )
    counts = np.bincount(bins, minlength=n_kinds * (len(starts) + 1)).reshape(
        -1, n_kinds
    )
    return dict(zip(_BYTE_KINDS, counts[1:].T))


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    words = split_words(texts, NOT_SPACE)
    all_lines = split_words(texts, NOT_NEWLINE)
    word_bounds = np.append(
        np.searchsorted(words.starts, all_lines.starts), len(words.starts)
    )
    has_word = np.diff(word_bounds) > 0
    bounds, word_bounds = sizes_to_bounds(has_word)[all_lines.bounds], np.unique(
        word_bounds
    )
    line_ids, distinct_lines = all_lines.numbered()
    line_ids, rows, n_words = (
        line_ids[has_word],
        bounds_to_row_indices(bounds),
        np.diff(word_bounds),
    )

    def has_match(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(distinct_lines, pattern))[line_ids]

    byte_counts = _count_byte_kinds(words.data, all_lines.starts[has_word])
    n_adjacent_repeats, n_repeat_words = (
        row_sums(flags, word_bounds) for flags in _flag_repeated_words(words)
    )
    n_letters = byte_counts["capitals"] + byte_counts["other_letters"]
    counts = {
        "n_words": n_words,
        "word_chars": sum(byte_counts.values()) - byte_counts["no_characters"],
        "n_symbols": byte_counts["symbols"],
        "n_dup_lines": pd.Index(rows << 32 | line_ids).duplicated(),
        "n_repeat_words": n_repeat_words,
    }
    features = {
        "constant": np.ones(len(rows)),
        "log_length": np.minimum(np.log(counts["word_chars"]) / 5, 1.2),
        "capitals_per_letter": np.maximum(byte_counts["capitals"] - 1, 0)
        / np.maximum(n_letters, 1),
        "digits_per_character": byte_counts["digits"] / counts["word_chars"],
        "symbols_per_word": np.minimum(2 * byte_counts["symbols"] / n_words, 1),
        "marks_per_word": np.clip((byte_counts["marks"] - 1) / n_words, 0, 2),
        "ends_sentence": has_match(_SENTENCE_END_PATTERN),
        "stuttered_words": n_adjacent_repeats / n_words,
        "repeated_words": n_repeat_words / n_words,
        "repeats_a_line": counts["n_dup_lines"],
        "is_notice": has_match(NOTICE_PATTERN) & (n_words <= SHORT_LINE_WORDS),
        "is_first": np.diff(rows, prepend=-1) != 0,
        "is_last": np.diff(rows, append=-1) != 0,
    }
    matrix = np.column_stack([features[name] for name in PRIOR_WEIGHTS]).astype(
        np.float32
    )
    return _LineFeatures(
        bounds, pa.DictionaryArray.from_arrays(line_ids, distinct_lines), counts, matrix
    )


def _extract_training_lines(texts: pa.Array) -> pa.ListArray:
    lines = _extract_line_features(texts)
    n_lines, n_features = lines.features.shape
    line_bytes = lines.texts.cast(pa.binary()).to_pylist()
    records = to_struct_array(
        digest=np.fromiter(map(_hash_line, line_bytes), np.uint64).view(np.int64),
        n_words=lines.counts["n_words"],
        features=to_list_array(
            lines.features.ravel(), np.arange(n_lines + 1) * n_features
        ),
    )
    return to_list_array(records, lines.bounds)


def _count_document_frequencies(documents: DataFrame, digests: pa.Array) -> np.ndarray:
    """For each line digest, count the distinct texts in ``documents`` that contain the line."""
    target_digests = documents.sparkSession.createDataFrame(
        pa.table({"digest": digests.unique()})
    )
    line_digests = F.transform(
        F.split(sanitized_text(), "\n"), lambda line: F.xxhash64(line)
    )
    counts = (
        documents.select(
            F.xxhash64(sanitized_text()).alias("holder"), line_digests.alias("digests")
        )
        .select("holder", F.explode_outer("digests").alias("digest"))
        .join(F.broadcast(target_digests), "digest", "semi")
        .groupBy("digest")
        .agg(F.count_distinct("holder").alias("holders"))
        .toArrow()
    )
    return (
        counts["holders"]
        .take(pc.index_in(digests, counts["digest"]))
        .fill_null(0)
        .to_numpy()
    )


def _is_boilerplate(
    documents: DataFrame,
    lines: pa.StructArray,
    bounds: np.ndarray,
    min_documents: int = 5,
) -> np.ndarray:
    """Flag short lines shared by many documents, except in near-duplicate documents."""
    rows = bounds_to_row_indices(bounds)
    n_words = lines.field("n_words").to_numpy()
    is_shared = (
        _count_document_frequencies(documents, lines.field("digest")) >= min_documents
    )
    is_near_duplicate = 2 * row_sums(n_words * is_shared, bounds) > row_sums(
        n_words, bounds
    )
    return is_shared & ~is_near_duplicate[rows] & (n_words <= SHORT_LINE_WORDS)


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    max_lines: int = 200,
) -> ChainModel:
    """Train the line classifier from document ``quality`` labels (0 or 1), joined on ``doc_id``.

    Training is weakly supervised, so no line labels are needed. A line is treated as content if its
    document has quality 1, it does not duplicate an earlier line, and it is not a header or footer
    shared by many documents. Document frequencies are computed over all ``documents``, labelled or
    not, counting exact duplicates once. The model is fitted on at most ``max_examples`` documents,
    excluding those with more than ``max_lines`` lines. Returns ``PRIOR_MODEL`` unless both classes
    are present.
    """
    extract_lines_udf = sliced_udf(
        _extract_training_lines,
        "array<struct<digest: long, n_words: long, features: array<float>>>",
    )
    sample = sample_labelled_documents(documents, labels, "quality", max_examples)
    examples = (
        with_struct_fields(sample, F.struct(extract_lines_udf("text").alias("lines")))
        .where(F.size("lines").between(1, max_lines))
        .select(F.xxhash64("text", "label").alias("order"), "label", "lines")
        .toArrow()
        .sort_by("order")
    )
    is_positive = examples["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return PRIOR_MODEL
    lines, bounds = flatten_lists(examples["lines"].combine_chunks())
    features = lines.field("features").flatten().to_numpy().reshape(len(lines), -1)
    is_duplicate = features[:, list(PRIOR_WEIGHTS).index("repeats_a_line")] == 1
    is_content = (
        is_positive[bounds_to_row_indices(bounds)]
        & ~is_duplicate
        & ~_is_boilerplate(documents, lines, bounds)
    )
    return PRIOR_MODEL.refit(features, is_content, bounds)


def _label_lines(texts: pa.Array, model: ChainModel) -> pa.StructArray:
    lines = _extract_line_features(texts)
    is_content = model.decode(lines.features, lines.bounds)
    totals = {
        name: row_sums(counts, lines.bounds) for name, counts in lines.counts.items()
    }
    content_chars = row_sums(lines.counts["word_chars"] * is_content, lines.bounds)
    return to_struct_array(
        **totals,
        content_lines=to_list_array(is_content, lines.bounds),
        content_share=content_chars / np.maximum(totals["word_chars"], 1),
    )


def assess_quality(
    documents: DataFrame,
    model: ChainModel = PRIOR_MODEL,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Label each line and flag the documents that pass the quality filter, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds. Adds these columns:

    - ``n_words``, ``word_chars`` and ``n_symbols``, which counts ``#*$%&|<>``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words in trigrams that occur more than once in the text;
    - ``content_lines``: whether each non-blank line is content;
    - ``content_share``: fraction of ``word_chars`` in content lines;
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated;
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

    Null and empty texts get zero counts and a zero share, and fail the filter. Label ties resolve
    to content. Long texts are not truncated, duplicate rows get identical results, empty input
    gives empty output, and existing columns with these names are overwritten.
    """
    label_udf = sliced_udf(
        partial(_label_lines, model=model),
        f"{_COUNTS_SCHEMA}, content_lines array<boolean>, content_share double",
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return with_struct_fields(documents, label_udf(sanitized_text())).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("content_share") >= min_content_share),
        }
    )
