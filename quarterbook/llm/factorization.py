"""A second-order factorization machine (Rendle, 2010) for binary labels and sparse features."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np

from quarterbook.llm.arrays import sizes_to_bounds, chunk_by_size, concat_ranges
from quarterbook.llm.fitting import minimize, sigmoid

# The L1 penalty on weights is smoothed within this distance of zero.
_SMOOTHING = 0.2

# Thread count and entries per block for sparse matrix multiplication.
_THREADS, _BLOCK_ENTRIES = 4, 1 << 15


@dataclass(frozen=True)
class FactorizationMachine:
    """Feature ``i`` has weight ``weights[i]``, and its interaction with ``j`` is weighted by the dot
    product of ``factors[i]`` and ``factors[j]``. Pairs unseen in training thus have a weight too.

    The interaction term is divided by the norm of the features, since the sheer number of pairs in
    a long text would otherwise dominate the score.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def chances(
        self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, row_count: int
    ) -> np.ndarray:
        """Return the probability of label 1 per row of a sparse matrix, in time linear in its entries."""

        def sum_by_row(terms: np.ndarray) -> np.ndarray:
            return np.bincount(rows, terms, row_count)

        factor_terms = (self.factors[features] * values[:, None]).T
        interactions = (
            sum(sum_by_row(terms) ** 2 - sum_by_row(terms**2) for terms in factor_terms)
            / 2
        )
        linear = sum_by_row(self.weights[features] * values)
        return sigmoid(
            self.bias + linear + interactions / np.sqrt(1 + sum_by_row(values**2))
        )


class _SparseMatrix:
    """A sparse matrix with rows bucketed by length and padded, so products run on dense blocks."""

    def __init__(self, columns: np.ndarray, values: np.ndarray, bounds: np.ndarray):
        sizes = np.diff(bounds)
        buckets = (8 * np.log2(sizes + 1)).astype(int)
        self._height, self._blocks = len(sizes), []
        for bucket_rows in (
            np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)
        ):
            for rows in (
                bucket_rows[chunk]
                for chunk in chunk_by_size(sizes[bucket_rows], _BLOCK_ENTRIES)
            ):
                offsets = np.arange(sizes[rows].max())
                is_entry = offsets < sizes[rows, None]
                indexes = (bounds[rows, None] + offsets) * is_entry
                self._blocks.append(
                    (rows, columns[indexes], (values[indexes] * is_entry)[:, None])
                )

    def times(self, dense: np.ndarray, squared: bool = False) -> np.ndarray:
        """Multiply by a dense vector or matrix, first squaring the sparse entries if ``squared``."""
        dense_2d = (dense if dense.ndim == 2 else dense[:, None]).astype(
            np.float32, copy=False
        )
        product = np.empty((self._height, 1, dense_2d.shape[1]), np.float32)

        def multiply_blocks(blocks: list[tuple]) -> None:
            for rows, columns, values in blocks:
                product[rows] = (values**2 if squared else values) @ dense_2d.take(
                    columns, axis=0
                )

        with ThreadPoolExecutor(_THREADS) as pool:
            list(
                pool.map(
                    multiply_blocks,
                    (self._blocks[i::_THREADS] for i in range(_THREADS)),
                )
            )
        return product.reshape(self._height, *dense.shape[1:])


def _transpose(
    columns: np.ndarray, values: np.ndarray, bounds: np.ndarray, num_columns: int
) -> _SparseMatrix:
    column_bounds = sizes_to_bounds(np.bincount(columns, minlength=num_columns))
    row_ids = np.arange(len(bounds) - 1, dtype=np.min_scalar_type(len(bounds)))
    rows = np.repeat(row_ids, np.diff(bounds))
    order = np.argsort(columns, kind="stable")
    return _SparseMatrix(rows[order], values[order], column_bounds)


def _group_near_duplicate_rows(
    features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> list[list[int]]:
    """Group rows that share their label and at least two thirds of their features with a group's first row.

    Every row ends up in one group. MinHash LSH bands select the candidate groups to compare it with.
    """
    multipliers = (
        np.random.default_rng(0).integers(1 << 32, size=(8, 3, 1), dtype=np.uint32) | 1
    )
    rows = np.split(features, bounds[1:-1])
    group_by_band = {}
    groups = {}

    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> bool:
        shared = np.intersect1d(left, right, assume_unique=True)
        return 3 * len(shared) >= 2 * max(len(left), len(right))

    for row_id, (row, label) in enumerate(zip(rows, labels.tolist())):
        bands = (multipliers * (row.astype(np.uint32) + 1)).min(
            axis=2, initial=0xFFFFFFFF
        )
        keys = [(label, band.tobytes()) for band in bands]
        candidates = sorted(
            {group_by_band[key] for key in keys if key in group_by_band}
        )
        group_id = next(
            (
                candidate
                for candidate in candidates
                if is_near_duplicate(row, rows[candidate])
            ),
            row_id,
        )
        groups.setdefault(group_id, []).append(row_id)
        group_by_band.update(dict.fromkeys(keys, group_id))
    return list(groups.values())


def _compute_log_count_ratios(
    features: np.ndarray,
    values: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Return each feature's absolute smoothed log-count ratio between the two labels.

    Features shared by near duplicates count once. Otherwise the ordinary words of a repeated text
    would look predictive.
    """
    totals = np.zeros((2, num_features), np.float32)
    sizes = np.diff(bounds)
    for group in _group_near_duplicate_rows(features, bounds, labels):
        entries = concat_ranges(bounds[group], sizes[group])
        distinct_features, first_indexes = np.unique(
            features[entries], return_index=True
        )
        totals[labels[group[0]], distinct_features] += values[entries[first_indexes]]
    negative, positive = totals
    expected = negative * (positive.sum() + 1) / (negative.sum() + 1)
    return np.abs(np.log((positive + 1) / (expected + 1)))


class TrainingSet:
    """A sparse feature matrix stored both by row and by feature. ``bounds`` delimits one row per label."""

    def __init__(
        self,
        features: np.ndarray,
        values: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
    ):
        self.labels = labels
        self.width = int(features.max(initial=-1)) + 1
        self.lifts = _compute_log_count_ratios(
            features, values, bounds, labels, self.width
        )
        self.by_feature = _transpose(features, values, bounds, self.width)
        self.by_row = _SparseMatrix(features, values, bounds)


def fit_factorization_machine(
    examples: TrainingSet,
    rank: int,
    weight_penalty: float = 1.0,
    factor_penalty: float = 5.0,
    steps: int = 150,
) -> FactorizationMachine:
    """Minimize the logistic loss on ``examples``, in time linear in the number of sparse entries.

    Weights have an adaptive L1 penalty (Zou, 2006), which is weaker for features with a high
    log-count ratio. Factors have an L2 penalty, which shrinks them to zero unless interactions
    explain something that individual features do not.
    """
    by_row = examples.by_row
    by_feature = examples.by_feature
    labels = examples.labels
    num_features = examples.width
    row_scales = 1 / np.sqrt(1 + by_row.times(np.ones(num_features), squared=True))
    weight_scales = (examples.lifts + 0.1) ** 2

    def build_model(params: np.ndarray) -> FactorizationMachine:
        bias, weights, factors = np.split(params, [1, 1 + num_features])
        return FactorizationMachine(
            bias[0], weights * weight_scales, factors.reshape(num_features, rank)
        )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        squared_norms = np.einsum("ij,ij->i", model.factors, model.factors)
        factor_sums = by_row.times(model.factors).astype(float)
        interactions = (
            (factor_sums**2).sum(axis=1) - by_row.times(squared_norms, squared=True)
        ) / 2
        logits = model.bias + by_row.times(model.weights) + row_scales * interactions
        errors = sigmoid(logits) - labels
        raw_weights = model.weights / weight_scales
        smoothed_abs = np.hypot(raw_weights, _SMOOTHING)
        scaled_errors = errors * row_scales
        factor_grad = by_feature.times(scaled_errors[:, None] * factor_sums)
        shrinkage = factor_penalty - by_feature.times(scaled_errors, squared=True)
        factor_grad += shrinkage[:, None] * model.factors
        weight_grad = (
            by_feature.times(errors) * weight_scales
            + weight_penalty * raw_weights / smoothed_abs
        )
        value = (np.logaddexp(0, logits) - labels * logits).sum()
        value += weight_penalty * smoothed_abs.sum(dtype=float)
        value += factor_penalty * squared_norms.sum(dtype=float) / 2
        gradient = np.concatenate(
            [[errors.sum()], weight_grad, factor_grad.ravel()], dtype=params.dtype
        )
        # Zero weights must add no loss, or a large feature count would loosen the relative tolerance.
        return value - weight_penalty * _SMOOTHING * num_features, gradient

    odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    initial_params = np.zeros(1 + num_features + num_features * rank, np.float32)
    initial_params[0] = np.log(odds)
    initial_params[1 + num_features :] = np.random.default_rng(0).normal(
        0, 0.02, num_features * rank
    )
    return build_model(minimize(loss, initial_params, steps, 1e-6))
