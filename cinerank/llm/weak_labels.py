"""Reliability of overlapping heuristic labellers, learned without true labels."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

ABSTAIN, NO, YES = -1, 0, 1


class LabelModel(NamedTuple):
    prior: float  # share of items whose true label is YES
    votes: np.ndarray  # [labeller, vote + 1, true label]: how likely each vote is

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of YES for each row of votes."""
        log = np.log(np.array([1 - self.prior, self.prior])) + np.log(self.votes)[
            np.arange(patterns.shape[1]), patterns + 1].sum(axis=1)
        return 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))


def fit(counts: Mapping[tuple[int, ...], int], rounds: int = 50, separate_faults: bool = False) -> LabelModel:
    """Expectation-maximisation over how often each combination of votes occurs.

    The combinations are few whatever the number of items, so every item
    counts.  The first guess follows the majority vote, which also settles
    which of the two classes is YES; without votes the model is undecided.

    ``separate_faults`` suits labellers that each watch for a fault of their
    own.  A vote in the majority then weighs more the more rarely its labeller
    gives it, so one rare NO outweighs a common YES from all the others.  As
    faults that seldom meet in one item leave the classes open, the first guess
    keeps half of the say in every round.  Abstentions say nothing.
    """
    patterns = np.array(list(counts) or [(ABSTAIN,)])
    weight = np.array(list(counts.values()) or [0], float)
    yes, no = patterns == YES, patterns == NO
    if separate_faults:
        n_yes, n_no = weight @ yes + 1, weight @ no + 1
        lean = yes @ np.log((n_yes + n_no) / n_yes) - no @ np.log((n_yes + n_no) / n_no)
    else:
        lean = yes.sum(axis=1) - no.sum(axis=1)
    p = np.where(lean > 0, 0.9, np.where(lean < 0, 0.1, 0.5))
    first = p
    for _ in range(rounds):
        if separate_faults:
            p = (p + first) / 2
        sides = np.stack([weight * (1 - p), weight * p], axis=1)
        votes = np.stack([(patterns == v).T.astype(float) @ sides for v in (ABSTAIN, NO, YES)], axis=1) + 1.0
        if separate_faults:
            votes[:, 1:] /= votes[:, 1:].sum(axis=1, keepdims=True)
            votes[:, 0] = 1
        else:
            votes /= votes.sum(axis=1, keepdims=True)
        model = LabelModel(float((sides[:, 1].sum() + 1) / (weight.sum() + 2)), votes)
        p = model.posterior(patterns)
    return model
