"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from quarterbook.llm.fitting import minimize


@dataclass(frozen=True)
class ChainModel:
    """A binary CRF whose emission score is ``features @ weights`` for label 1 and zero for label 0.

    ``transitions[a, b]`` is the score of label ``a`` followed by label ``b``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels of each sequence by Viterbi decoding. Ties go to 1."""
        scores = (features * self.weights).sum(axis=1).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = np.zeros(len(scores), bool)
        for start, stop in pairwise(np.unique(bounds).tolist()):
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : stop]:
                into_0 = (best_0 + trans_00, best_1 + trans_10)
                into_1 = (best_0 + trans_01, best_1 + trans_11)
                backpointers.append((into_0[1] >= into_0[0], into_1[1] >= into_1[0]))
                best_0, best_1 = max(into_0), max(into_1) + score
            path = [best_1 >= best_0]
            for previous_labels in reversed(backpointers):
                path.append(previous_labels[path[-1]])
            labels[start:stop] = path[::-1]
        return labels

    def expectations(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed log partition function, each item's marginal probability of label 1,
        and the expected transition counts. Forward-backward is vectorized across all sequences.
        """
        bounds = np.unique(bounds)
        starts, lengths = bounds[:-1], np.diff(bounds)
        indexes_by_step = [
            starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
        ]
        scores = np.column_stack([np.zeros(len(features)), features @ self.weights])
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for indexes in indexes_by_step:
            path_scores = forward[indexes - 1, :, None] + self.transitions
            forward[indexes] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        log_partitions = np.logaddexp(*forward[bounds[1:] - 1].T)
        forward -= np.repeat(log_partitions, lengths)[:, None]
        transition_counts = np.zeros((2, 2))
        for indexes in reversed(indexes_by_step):
            path_scores = (
                self.transitions + (scores[indexes] + backward[indexes])[:, None, :]
            )
            backward[indexes - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
            transition_counts += np.exp(
                forward[indexes - 1, :, None] + path_scores
            ).sum(axis=0)
        return (
            log_partitions.sum(),
            np.exp(forward[:, 1] + backward[:, 1]),
            transition_counts,
        )

    def refit(
        self, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
    ) -> "ChainModel":
        """Return the MAP fit to ``labels``, using a unit normal prior centered on this model."""
        features, labels = features.astype(float), labels.astype(int)
        non_initial = np.setdiff1d(np.arange(len(labels)), bounds)
        observed_transitions = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        observed = np.append(labels @ features, observed_transitions)
        prior = np.append(self.weights, self.transitions)

        def build_model(params: np.ndarray) -> ChainModel:
            return ChainModel(params[:-4], params[-4:].reshape(2, 2))

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, marginals, transition_counts = build_model(
                params
            ).expectations(features, bounds)
            expected = np.append(marginals @ features, transition_counts)
            delta = params - prior
            return (
                log_partition - observed @ params + delta @ delta / 2,
                expected - observed + delta,
            )

        return build_model(minimize(loss, prior, steps=80, tolerance=1e-5))
