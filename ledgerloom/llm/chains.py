"""Forward-backward for linear-chain conditional random fields (CRFs) with two states, bad (0) and good (1).

With two states, each message is a scalar: the log odds of the good state. Short chains are processed step by
step, vectorized across chains. Long chains use a parallel prefix scan, so a million lines take twenty passes.
`transitions[a, b]` is the score of moving from state `a` to state `b`.
"""

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import sigmoid
from ledgerloom.llm.optimize import minimize

_MAX_SEQUENTIAL_CHAIN_LENGTH = 128


class Marginals(NamedTuple):
    """Per-step probability of the good state, expected transition counts, and the log partition function."""

    good: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Marginals:
    """Compute exact marginals for concatenated chains of the given `lengths`. `emissions` score good versus bad."""
    lengths = lengths[lengths > 0]
    last_indices = np.cumsum(lengths) - 1
    forward = _forward_log_odds(
        emissions, last_indices - lengths + 1, lengths, 1, transitions
    )
    backward = _forward_log_odds(emissions, last_indices, lengths, -1, transitions.T)

    edges = np.delete(np.arange(len(emissions)), last_indices)
    is_good = np.arange(2)
    scores = (
        forward[edges, None, None] * is_good[:, None]
        + backward[edges + 1, None, None] * is_good
        + transitions
    )
    potentials = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    log_normalizers = np.logaddexp(
        transitions[0, 0], forward[edges] + transitions[1, 0]
    )
    return Marginals(
        sigmoid(forward + backward - emissions),
        (potentials / potentials.sum(axis=(1, 2), keepdims=True)).sum(axis=0),
        log_normalizers.sum() + np.logaddexp(0, forward[last_indices]).sum(),
    )


def fit_chains(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by maximizing the L2-regularized conditional log-likelihood."""
    edges = np.delete(np.arange(len(labels)), np.cumsum(lengths) - 1)
    observed = np.append(
        labels @ features,
        np.bincount(2 * labels[edges] + labels[edges + 1], minlength=4),
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        marginals = forward_backward(
            features @ parameters[:-4], lengths, parameters[-4:].reshape(2, 2)
        )
        expected = np.append(marginals.good @ features, marginals.transitions)
        loss = (
            marginals.log_partition
            - observed @ parameters
            + l2 / 2 * parameters @ parameters
        )
        return loss, expected - observed + l2 * parameters

    parameters = minimize(objective, len(observed))
    return parameters[:-4], parameters[-4:].reshape(2, 2)


def _forward_log_odds(
    emissions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    direction: int,
    transitions: np.ndarray,
) -> np.ndarray:
    """Compute the log odds of the good state at each step, given its chain's emissions up to and including it."""
    log_odds = emissions.astype(float)
    is_long = lengths > _MAX_SEQUENTIAL_CHAIN_LENGTH
    for start, length in zip(starts[is_long], lengths[is_long]):
        positions = start + direction * np.arange(length)
        log_odds[positions] = _scan_chain_log_odds(log_odds[positions], transitions)
    starts = starts[~is_long]
    lengths = lengths[~is_long]
    for step in range(1, lengths.max(initial=0)):
        starts = starts[lengths > step]
        lengths = lengths[lengths > step]
        positions = starts + direction * step
        messages = np.logaddexp(
            transitions[0], log_odds[positions - direction, None] + transitions[1]
        )
        log_odds[positions] += messages[:, 1] - messages[:, 0]
    return log_odds


def _scan_chain_log_odds(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute `_forward_log_odds` for one chain by prefix scan over (previous state, current state) score matrices."""
    steps = transitions + emissions[:, None, None] * np.arange(2)
    steps[0] = [0, emissions[0]]
    prefixes = _prefix_scan_steps(steps)
    return prefixes[:, 0, 1] - prefixes[:, 0, 0]


def _prefix_scan_steps(steps: np.ndarray) -> np.ndarray:
    """Return the inclusive prefix scan of the step matrices under `_compose_steps`."""
    prefixes = steps.copy()
    if len(steps) > 1:
        prefixes[1::2] = _prefix_scan_steps(_compose_steps(steps[:-1:2], steps[1::2]))
        prefixes[2::2] = _compose_steps(prefixes[1:-1:2], steps[2::2])
    return prefixes


def _compose_steps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply step matrices in log space. Only score differences matter, so normalize for numerical stability."""
    scores = np.logaddexp(left[:, :, :1] + right[:, :1], left[:, :, 1:] + right[:, 1:])
    return scores - scores[:, :1, :1]
