"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one array, and ``lengths`` gives the number of items in each.
"""

from dataclasses import dataclass

import numpy as np

from orderloom.llm.fitting import minimize
from orderloom.llm.ragged import concat_ranges

_MAX_LOG_POTENTIAL = 50


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores ``features @ weights + bias`` per item labelled 1 and ``transitions[i, j]`` per transition."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        prior_bias: float,
        penalty: float = 0.05,
    ) -> "ChainCrf":
        """Maximise the sequence likelihood under a Gaussian prior with zero mean (``prior_bias`` for the bias)."""
        prior = np.concatenate([np.zeros(features.shape[1]), [prior_bias], np.zeros(4)])
        successors = np.flatnonzero(concat_ranges(0, lengths))
        observed_transitions = np.bincount(
            2 * labels[successors - 1] + labels[successors], minlength=4
        )
        observed = np.concatenate(
            [labels @ features, [labels.sum()], observed_transitions]
        )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, expected_transitions, log_z = cls._of(params).expectations(
                features, lengths
            )
            expected = np.concatenate(
                [marginals @ features, [marginals.sum()], expected_transitions.ravel()]
            )
            delta = params - prior
            return (
                log_z - observed @ params + penalty * delta @ delta / 2,
                expected - observed + penalty * delta,
            )

        return cls._of(minimize(loss_and_gradient, prior, steps=80))

    @classmethod
    def _of(cls, params: np.ndarray) -> "ChainCrf":
        return cls(params[:-5], params[-5], params[-4:].reshape(2, 2))

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward and return the label 1 marginals, the expected transition counts and log Z."""
        log_odds = features @ self.weights + self.bias
        log_scale = np.maximum(log_odds, 0)
        positions = concat_ranges(0, lengths)
        unary = np.exp(
            np.maximum([-log_scale, log_odds - log_scale], -_MAX_LOG_POTENTIAL)
        )
        transition = np.exp(
            np.maximum(self.transitions - self.transitions.max(), -_MAX_LOG_POTENTIAL)
        )

        forward = _forward_filter(unary, transition, positions)
        backward = _forward_filter(
            unary[:, ::-1], transition.T, concat_ranges(0, lengths[::-1])
        )[:, ::-1]
        beliefs = forward * backward / unary

        successors = np.flatnonzero(positions)
        messages = forward[:, None, successors - 1] * transition[:, :, None]
        pair_beliefs = messages * backward[None, :, successors]
        normalizers = np.concatenate(
            [
                unary[:, positions == 0].sum(axis=0),
                (messages * unary[None, :, successors]).sum(axis=(0, 1)),
            ]
        )
        log_z = (
            np.log(normalizers).sum()
            + log_scale.sum()
            + len(successors) * self.transitions.max()
        )
        return (
            beliefs[1] / beliefs.sum(axis=0),
            (pair_beliefs / pair_beliefs.sum(axis=(0, 1))).sum(axis=2),
            log_z,
        )


def _forward_filter(
    unary: np.ndarray, transition: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the label probabilities at each position, conditioned on the sequence up to that position.

    This is a prefix product of 2 x 2 matrices, computed by recursive doubling, so a million items need twenty passes.
    """
    products = np.where(positions > 0, transition[:, :, None], 1) * unary[None]
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products[0] / products[0].sum(axis=0)
