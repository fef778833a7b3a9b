"""Batched inference for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges

# Floor on a label's score relative to the best label, in nats, to prevent underflow to zero.
_MIN_SCORE = -200.0


@dataclass(frozen=True)
class Posterior:
    """Posterior ``marginals[label, position]`` and expected transition counts ``steps[from, to]``."""

    marginals: np.ndarray
    steps: np.ndarray


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the exact posterior of the sequences concatenated in ``scores[label, position]``.

    ``transitions[from, to]`` holds the transition scores. Positions are packed in time-major order,
    longest sequence first, so one matrix multiplication advances all sequences by a timestep.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    packed_order = (
        lengths_to_offsets(lengths)[longest_first][concat_ranges(0, batch_sizes)]
        + timesteps
    )
    time_slices = [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(batch_sizes).tolist())
    ]
    # Pair each timestep, restricted to the sequences that continue, with the next timestep.
    transition_slices = [
        (slice(src.start, src.start + dst.stop - dst.start), dst)
        for src, dst in pairwise(time_slices)
    ]

    emissions = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE)).take(
        packed_order, axis=1
    )
    transition_weights = np.exp(transitions)
    forward = emissions / emissions.sum(axis=0)
    scale = np.ones(len(packed_order))
    for src, dst in transition_slices:
        unnormalized = (transition_weights.T @ forward[:, src]) * emissions[:, dst]
        scale[dst] = unnormalized.sum(axis=0)
        forward[:, dst] = unnormalized / scale[dst]

    emissions /= scale
    backward = np.ones_like(forward)
    transition_counts = np.zeros_like(transition_weights)
    for src, dst in reversed(transition_slices):
        weighted_backward = emissions[:, dst] * backward[:, dst]
        backward[:, src] = transition_weights @ weighted_backward
        transition_counts += forward[:, src] @ weighted_backward.T

    marginals = np.empty_like(forward)
    marginals[:, packed_order] = forward * backward
    return Posterior(marginals, transition_counts * transition_weights)
