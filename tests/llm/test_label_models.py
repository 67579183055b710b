"""Tests for the label models, using simulated voters with known accuracies."""

import numpy as np
import pytest

from tapewatch.llm.label_models import (
    ABSTAIN,
    AGAINST,
    FOR,
    CorrelatedVoters,
    IndependentVoters,
    pack_votes,
    unpack_votes,
)


def count_vote_patterns(
    votes: np.ndarray, num_choices: int
) -> tuple[np.ndarray, np.ndarray]:
    patterns, counts = np.unique(pack_votes(votes, num_choices), return_counts=True)
    return unpack_votes(patterns, num_choices, votes.shape[1]), counts


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.85, 0.75, 0.7, 0.5])
    labels = rng.random(40_000) < 0.7
    is_correct = rng.random((40_000, 5)) < accuracy
    votes = np.where(is_correct == labels[:, None], FOR, AGAINST)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    def majority_vote(rows):
        return (rows == FOR).sum(axis=1) >= (rows == AGAINST).sum(axis=1)

    patterns, counts = count_vote_patterns(votes, 3)
    model = IndependentVoters.fit(patterns, counts, majority_vote(patterns))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracy == pytest.approx(np.array([accuracy] * 2), abs=0.02)
    predictions = model.posterior(votes) > 0.5
    assert (
        np.mean(predictions == labels) > np.mean(majority_vote(votes) == labels) + 0.03
    )


def test_perfectly_correlated_voters_count_once():
    rng = np.random.default_rng(0)
    rates = np.array([[0.01, 0.02, 0.01, 0.15], [0.8, 0.7, 0.6, 0.5]])
    labels = rng.random(60_000) < 0.2
    votes = (rng.random((60_000, 4)) < rates[labels.astype(int)])[
        :, [0, 1, 2, 3, 3, 3, 3]
    ]
    patterns, counts = count_vote_patterns(votes, 2)
    model = CorrelatedVoters.fit(
        patterns, counts, np.zeros((2, len(counts))), worst=0.3
    )
    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.firing_rate[:, :4] == pytest.approx(rates, abs=0.08)
    assert (model.correlation[:, 3, 4:] > 0.99).all() and abs(
        model.correlation[1, 0, 3]
    ) < 0.15
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0] * 3 + [1] * 4, [1] * 2 + [0] * 5])
    )
    assert correlated_posterior < 0.3 and independent_posterior > 0.9


def test_disjoint_voter_groups_each_yield_positive_predictions():
    votes = np.repeat(np.eye(4, dtype=int)[:, 1:], 2, axis=1)
    model = CorrelatedVoters.fit(votes, np.array([900, 30, 30, 30]), np.zeros((2, 4)))
    assert (model.posterior(votes) > 0.5).tolist() == [False, True, True, True]


def test_known_labels_downweight_random_voter():
    votes = np.array([[0, 0], [1, 0], [0, 1], [1, 1]])
    counts = np.array([720, 80, 180, 20])
    model = CorrelatedVoters.fit(
        votes, counts, np.array([[360, 0, 90, 0], [0, 40, 0, 10]])
    )
    assert (model.posterior(votes) > 0.5).tolist() == [False, True, False, True]
