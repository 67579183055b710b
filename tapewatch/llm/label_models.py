"""Generative label models that combine noisy labeller votes into class probabilities.

The input is the distinct vote patterns of a corpus and the text count for each, aggregated by Spark
over all documents. The number of patterns is bounded by the number of labellers, not corpus size.
"""

from dataclasses import dataclass, replace

import numpy as np

from tapewatch.llm.linear import sigmoid

ABSTAIN, AGAINST, FOR = 0, 1, 2

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
# Weight of the priors, as an equivalent number of texts.
_PRIOR_PSEUDOCOUNT = 4.0
# Without labelled texts, two voters are treated as dependent if their normalised mutual information
# reaches this value. Weaker dependence is then the agreement needed to separate the classes.
_DEPENDENCE_THRESHOLD = 0.25


def pack_votes(votes: np.ndarray, num_choices: int) -> np.ndarray:
    """Encode each row of votes as one integer. Every vote must be less than ``num_choices``."""
    return votes @ num_choices ** np.arange(votes.shape[1])


def unpack_votes(patterns: np.ndarray, num_choices: int, num_voters: int) -> np.ndarray:
    return patterns[:, None] // num_choices ** np.arange(num_voters) % num_choices


@dataclass(frozen=True)
class IndependentVoters:
    """Dawid-Skene (1979) model of labellers that vote ``FOR`` or ``AGAINST`` class 1, or abstain.

    ``accuracy[c, j]`` is the probability that labeller j is correct when it votes on a text of
    class c. Abstentions carry no information about the class.
    """

    prior: float
    accuracy: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        log_correct = np.log(self.accuracy)
        log_incorrect = np.log1p(-self.accuracy)
        log_ratio = (votes == FOR) @ (log_correct[1] - log_incorrect[0])
        log_ratio += (votes == AGAINST) @ (log_incorrect[1] - log_correct[0])
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_ratio)

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        init_probs: np.ndarray,
        max_accuracy: float = 0.995,
    ) -> "IndependentVoters":
        """Fit by expectation-maximisation, starting from the posteriors ``init_probs``.

        Accuracy is capped at ``max_accuracy`` so that no single labeller can outvote all others.
        """
        probs = init_probs.astype(float)
        for _ in range(_MAX_ITERATIONS):
            soft_counts = np.array([1 - probs, probs]) * counts
            correct = np.array(
                [soft_counts[0] @ (votes == AGAINST), soft_counts[1] @ (votes == FOR)]
            )
            accuracy = (correct + 0.7 * _PRIOR_PSEUDOCOUNT) / (
                soft_counts @ (votes != ABSTAIN) + _PRIOR_PSEUDOCOUNT
            )
            prior = (soft_counts[1].sum() + 1) / (counts.sum() + 2)
            model = cls(prior, accuracy.clip(1 - max_accuracy, max_accuracy))
            prev_probs, probs = probs, model.posterior(votes)
            if np.allclose(prev_probs, probs, 0, _TOLERANCE):
                break
        return model


@dataclass(frozen=True)
class CorrelatedVoters:
    """Label model for possibly correlated voters that either fire for class 1 or abstain.

    Given the class, each voter depends on at most one other, its ``parent``; a root is its own
    parent. The forest maximises conditional mutual information (Chow and Liu, 1968), so voters that
    fire together are not double-counted. ``joint[c, i, j, a, b]`` is the probability, given class
    c, that voter i outputs a and voter j outputs b. A text's class 0 probability is divided by the
    largest ``discount`` among the voters that fire on it. If none fires, its posterior is capped at
    ``most_missed``.
    """

    prior: float
    joint: np.ndarray
    parent: np.ndarray
    discount: np.ndarray
    most_missed: float

    @property
    def firing_rate(self) -> np.ndarray:
        """Firing rate per class and voter: row 0 is the false positive rate, row 1 the recall."""
        return np.einsum("cjj->cj", self.joint[..., 1, 1])

    @property
    def correlation(self) -> np.ndarray:
        """Pairwise voter correlation matrix for each class."""
        rate = self.firing_rate
        std = np.sqrt(rate * (1 - rate))
        covariance = self.joint[..., 1, 1] - rate[:, :, None] * rate[:, None, :]
        return covariance / (std[:, :, None] * std[:, None, :])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        voter_idx = np.arange(len(self.parent))
        parent_votes = votes[:, self.parent]
        log_joint = np.log(self.joint[:, voter_idx, self.parent, votes, parent_votes])
        log_parent = np.log(
            self.joint[:, self.parent, self.parent, parent_votes, parent_votes]
        )
        log_lik = log_joint.sum(axis=2) - log_parent @ (self.parent != voter_idx)
        negative_probs = sigmoid(
            np.log((1 - self.prior) / self.prior) + log_lik[0] - log_lik[1]
        )
        probs = 1 - negative_probs / (votes * self.discount).max(axis=1, initial=1)
        return np.where(votes.any(axis=1), probs, np.minimum(probs, self.most_missed))

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labelled_counts: np.ndarray,
        worst: float = 0.6,
    ) -> "CorrelatedVoters":
        """Jointly fit the firing rates and the dependency forest by expectation-maximisation.

        ``counts`` is the number of unlabelled texts per pattern, and ``labelled_counts[c]`` the
        number labelled as class c. Agreement gives no information about a voter that overlaps no
        other. Unless the labelled texts show otherwise, each voter's precision is therefore assumed
        to be at least ``worst``, and nearly all texts without a vote are assumed to be class 0.
        """
        one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
        false_pos, true_pos = labelled_counts @ votes
        precision = (true_pos + worst * _PRIOR_PSEUDOCOUNT) / (
            false_pos + true_pos + _PRIOR_PSEUDOCOUNT
        )
        max_false_pos = (1 - np.minimum(precision, worst)) * (
            counts @ votes
        ) + _TOLERANCE
        true_neg, false_neg = labelled_counts @ ~votes.any(axis=1)
        max_omission_rate = (false_neg + 0.01 * _PRIOR_PSEUDOCOUNT) / (
            false_neg + true_neg + _PRIOR_PSEUDOCOUNT
        )
        min_dependence = (
            _DEPENDENCE_THRESHOLD
            * _PRIOR_PSEUDOCOUNT
            / (_PRIOR_PSEUDOCOUNT + labelled_counts.sum(axis=1).min())
        )
        total_counts = counts + labelled_counts.sum(axis=0)
        recall = (total_counts @ votes + 0.01) / (total_counts @ votes.any(axis=1) + 1)
        pseudocounts = _PRIOR_PSEUDOCOUNT * _independent_joint(
            np.outer([0.001, 1], recall)
        )
        probs = 1 - 0.5 ** np.sqrt(votes.sum(axis=1))
        for _ in range(_MAX_ITERATIONS):
            soft_counts = np.array([1 - probs, probs]) * counts + labelled_counts
            joint_counts = (
                np.einsum(
                    "cp,pia,pjb->cijab", soft_counts, one_hot, one_hot, optimize=True
                )
                + pseudocounts
            )
            sizes = soft_counts.sum(axis=1) + _PRIOR_PSEUDOCOUNT
            joint = joint_counts / sizes[:, None, None, None, None]
            parent = _max_spanning_forest(
                _mutual_information(joint, sizes), min_dependence
            )
            model = cls(
                sizes[1] / sizes.sum(),
                joint,
                parent,
                np.ones(len(parent)),
                max_omission_rate,
            )
            expected_neg = (1 - model.posterior(votes)) * counts
            model = replace(
                model, discount=np.maximum(expected_neg @ votes / max_false_pos, 1)
            )
            prev_probs, probs = probs, model.posterior(votes)
            if np.allclose(prev_probs, probs, 0, _TOLERANCE):
                break
        return model


def _independent_joint(rates: np.ndarray) -> np.ndarray:
    marginals = np.stack([1 - rates, rates], axis=2)
    identity = np.eye(rates.shape[1])
    off_diagonal = np.einsum("ij,cia,cjb->cijab", 1 - identity, marginals, marginals)
    return off_diagonal + np.einsum("ij,cia,ab->cijab", identity, marginals, np.eye(2))


def _mutual_information(joint: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    terms = joint * np.log(np.where(joint > 0, joint / marginal_product, 1))
    return np.einsum("c,cijab->ij", class_sizes, terms)


def _max_spanning_forest(mutual_info: np.ndarray, min_dependence: float) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree, with weak edges pruned."""
    parent = np.arange(len(mutual_info))
    entropy = np.diag(mutual_info)
    weights = mutual_info * (
        mutual_info >= min_dependence * np.minimum.outer(entropy, entropy)
    )
    visited = parent == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        src, dst = np.unravel_index(cut_weights.argmax(), weights.shape)
        parent[dst], visited[dst] = src if weights[src, dst] > 0 else dst, True
    return parent
