"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np

Features = Sequence[str]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that sums the feature ``weights`` of items labelled true and the transition scores ``steps[prev][next]``."""

    weights: dict[str, float]
    steps: Sequence[Sequence[float]]

    def decode(self, sequence: Iterable[Features]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Unknown features are ignored."""
        (out_to_out, out_to_in), (in_to_out, in_to_in) = self.steps
        out_score = 0.0
        in_score = float("-inf")
        backpointers = []
        for features in sequence:
            backpointers.append(
                (
                    in_score + in_to_out > out_score + out_to_out,
                    in_score + in_to_in > out_score + out_to_in,
                )
            )
            out_score, in_score = max(
                out_score + out_to_out, in_score + in_to_out
            ), max(out_score + out_to_in, in_score + in_to_in)
            in_score += sum(filter(None, map(self.weights.get, features)))
        labels = [in_score > out_score]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[int(labels[-1])])
        return labels[-2::-1]


def fit_crf(
    sequences: Iterable[Sequence[tuple[Features, bool]]],
    l2_penalty: float = 0.3,
    n_iterations: int = 120,
) -> LinearChainCRF:
    """Fit a CRF to labelled sequences by maximising the L2-regularised log-likelihood with Rprop."""
    sequences = sorted(filter(None, sequences), key=len)
    feature_names = sorted(
        {
            name
            for sequence in sequences
            for features, _ in sequence
            for name in features
        }
    )
    feature_index = {name: i for i, name in enumerate(feature_names)}
    batches = [
        _Batch(list(bucket), feature_index)
        for _, bucket in groupby(sequences, lambda seq: len(seq).bit_length())
    ]

    weights, step_sizes, grad = (
        np.zeros(len(feature_names) + 4),
        np.full(len(feature_names) + 4, 0.05),
        0.0,
    )
    for _ in range(n_iterations):
        prev_grad = grad
        grad = sum(batch.slope(weights) for batch in batches) - l2_penalty * weights
        # Rprop: grow a weight's step size while its gradient keeps the same sign, and shrink it when the sign flips.
        step_sizes = np.minimum(
            step_sizes
            * np.select([grad * prev_grad > 0, grad * prev_grad < 0], [1.2, 0.5], 1.0),
            0.5,
        )
        grad[grad * prev_grad < 0] = 0
        weights += step_sizes * np.sign(grad)
    return LinearChainCRF(
        dict(zip(feature_names, weights.tolist())), weights[-4:].reshape(2, 2).tolist()
    )


class _Batch:
    """A padded batch of similar-length sequences, one per column for vectorisation. The longest must come last."""

    def __init__(
        self,
        sequences: list[Sequence[tuple[Features, bool]]],
        feature_index: dict[str, int],
    ) -> None:
        shape = (len(sequences[-1]), len(sequences))
        entries = []
        self._labels = np.zeros(shape, np.int64)
        self._present = np.zeros(shape, np.bool_)
        for column, sequence in enumerate(sequences):
            for row, (features, label) in enumerate(sequence):
                self._labels[row, column], self._present[row, column] = label, True
                entries += [
                    (row * len(sequences) + column, feature_index[name])
                    for name in features
                ]
        self._items, self._features = np.array(entries, np.int64).reshape(-1, 2).T
        prev_labels = np.vstack([np.zeros_like(self._labels[:1]), self._labels[:-1]])
        self._seen_steps = np.bincount(
            (2 * prev_labels + self._labels)[self._present], minlength=4
        )

    def slope(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient for the feature weights, followed by the four transition weights."""
        scores = np.bincount(
            self._items, weights[self._features], self._labels.size
        ).reshape(self._labels.shape)
        marginals, expected_transitions = _compute_marginals(
            scores, weights[-4:].reshape(2, 2), self._present
        )
        feature_grad = np.bincount(
            self._features,
            (self._labels - marginals).ravel()[self._items],
            len(weights) - 4,
        )
        return np.concatenate(
            [feature_grad, self._seen_steps - expected_transitions.ravel()]
        )


def _compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each item's probability of being labelled true and the expected transition counts."""
    factors = np.exp(
        transitions + np.clip(scores, -50, 50)[:, :, None, None] * np.array([0, 1])
    )
    factors[~mask] = np.eye(2)
    forward = np.zeros((*scores.shape, 2))
    backward = np.ones((*scores.shape, 2))
    forward[0, :, 0] = 1
    for row in range(1, len(scores)):
        forward[row] = np.einsum("nb,nba->na", forward[row - 1], factors[row - 1])
        forward[row] /= forward[row].sum(axis=1, keepdims=True)
        backward[-1 - row] = np.einsum("nba,na->nb", factors[-row], backward[-row])
        backward[-1 - row] /= backward[-1 - row].sum(axis=1, keepdims=True)
    joint = forward[:, :, :, None] * factors * backward[:, :, None, :]
    joint /= joint.sum(axis=(2, 3), keepdims=True)
    return joint[:, :, :, 1].sum(axis=2), joint[mask].sum(axis=0)
