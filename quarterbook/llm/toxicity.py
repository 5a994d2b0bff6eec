"""Score text toxicity with a factorization machine over hashed terms.

Unlike a linear model, a factorization machine captures pairwise term interactions, so it can learn
that an insult is toxic when it occurs with the name of a group but harmless with that of an object.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from quarterbook.core.storage import materialize
from quarterbook.llm.arrays import (
    to_binary_array,
    to_struct_array,
    sizes_to_bounds,
    bounds_to_row_indices,
)
from quarterbook.llm.batches import sliced_udf, sanitized_text, with_struct_fields
from quarterbook.llm.factorization import (
    TrainingSet,
    FactorizationMachine,
    fit_factorization_machine,
)
from quarterbook.llm.fitting import sample_labelled_documents
from quarterbook.llm.words import NOT_PUNCTUATION, split_words

# Word prefixes of these lengths are added as terms, so inflected forms share features.
STEM_LENGTHS = (4, 6)

# Terms are hashed into a fixed number of buckets to bound model size regardless of vocabulary.
NUM_BUCKETS = 1 << 20

_ENTRY_DTYPE = np.dtype([("bucket", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model where feature ``i`` of ``machine`` is log1p of the count of ``buckets[i]``.

    ``buckets`` holds only the hash buckets seen in training, since the rest have no training signal.
    """

    buckets: np.ndarray
    machine: FactorizationMachine


def _hash_terms(terms: pa.Array, seed: int) -> np.ndarray:
    encoded = terms.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter((xxh32_intdigest(term, seed) for term in vocabulary), np.int64)[
        encoded.indices
    ]


def _extract_term_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all words and their stems, and each text's offsets into them."""
    words = split_words(texts, NOT_PUNCTUATION)
    word_ids, vocabulary = words.numbered()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[\pP\pZ\p{Cf}]", ""
    )
    forms = [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS),
    ]
    hashes = np.column_stack(
        [_hash_terms(form, seed) for seed, form in enumerate(forms)]
    )
    return (hashes % NUM_BUCKETS)[word_ids].ravel(), len(forms) * words.bounds


def _count_terms(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, term) pairs and their counts."""
    pairs, counts = np.unique(rows << 32 | terms, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_feature_index(buckets: np.ndarray) -> np.ndarray:
    """Map every hash bucket to its index in ``buckets``, or to -1 if absent."""
    feature_index = np.full(NUM_BUCKETS, -1, np.int32)
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _extract_features(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix over ``buckets`` in COO format: rows, features, values."""
    hashes, bounds = _extract_term_buckets(texts)
    features = _build_feature_index(buckets)[hashes]
    rows, features, counts = _count_terms(
        bounds_to_row_indices(bounds)[features >= 0], features[features >= 0]
    )
    return rows, features, np.log1p(counts)


def _pack_features(texts: pa.Array) -> pa.BinaryArray:
    hashes, bounds = _extract_term_buckets(texts)
    rows, buckets, counts = _count_terms(bounds_to_row_indices(bounds), hashes)
    entries = np.empty(len(rows), _ENTRY_DTYPE)
    entries["bucket"], entries["value"] = buckets, np.log1p(counts)
    return to_binary_array(entries, np.searchsorted(rows, np.arange(len(bounds))))


def _collect_examples(sample: DataFrame) -> tuple[np.ndarray, TrainingSet]:
    """Collect ``sample`` one partition at a time and return its used buckets and training set."""
    sort_key = F.xxhash64("text", "label")
    packed = sample.select(
        sort_key, "label", sliced_udf(_pack_features, "binary")("text")
    )
    _, labels, rows = zip(*sorted(materialize(packed).toLocalIterator()))
    entries = np.frombuffer(b"".join(rows), _ENTRY_DTYPE)
    bounds = sizes_to_bounds(
        np.array([len(row) // _ENTRY_DTYPE.itemsize for row in rows])
    )
    del rows
    buckets = np.flatnonzero(np.bincount(entries["bucket"]))
    features = _build_feature_index(buckets)[entries["bucket"]]
    return buckets, TrainingSet(features, entries["value"], bounds, np.array(labels))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    rank: int = 8,
) -> ToxicityModel:
    """Fit a toxicity model on ``documents``, joined by ID to the 0/1 ``toxic`` column of ``labels``.

    Training uses at most ``max_examples`` deduplicated, labelled documents and all of their terms,
    stored as a sparse matrix. Each hash bucket has ``rank`` latent factors; a rank of 0 gives a
    linear model. Null labels are ignored. Unless both classes are present, the model predicts a
    constant: the toxic rate, smoothed with pseudocounts of one toxic and nine non-toxic examples.
    """
    sample = materialize(
        sample_labelled_documents(documents, labels, "toxic", max_examples)
    )
    toxic_count, total_count = sample.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    if toxic_count in (0, total_count):
        bias = np.log((toxic_count + 1) / (total_count - toxic_count + 9))
        machine = FactorizationMachine(bias, np.zeros(0), np.zeros((0, rank)))
        return ToxicityModel(np.zeros(0, np.int64), machine)
    buckets, examples = _collect_examples(sample)
    return ToxicityModel(buckets, fit_factorization_machine(examples, rank))


def _score_batch(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    return to_struct_array(
        score=model.machine.chances(
            *_extract_features(texts, model.buckets), len(texts)
        )
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Scoring uses only the text, without truncation, and needs no shuffle. Null or empty text is
    scored from the bias alone. Duplicate rows get equal scores, empty input gives empty output, and
    existing columns with these names are overwritten.
    """
    score_udf = sliced_udf(partial(_score_batch, model=model), "score double")
    predicted = (F.col("score") >= threshold).cast("int")
    return with_struct_fields(documents, score_udf(sanitized_text())).withColumn(
        "predicted", predicted
    )
