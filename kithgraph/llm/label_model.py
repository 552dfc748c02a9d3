"""A generative model that combines votes from noisy labeling functions into probabilistic labels.

As in data programming (Ratner et al., 2016), the true label is latent and each labeling function
(LF) fires or abstains with a probability that depends on it. Given the label, dependencies between
LFs form a tree (Chow and Liu, 1968), so two highly correlated LFs carry little more weight than
one. Expectation-maximisation (EM) fits the probabilities and the tree to the counts of vote
patterns, using ground-truth labels where available.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior firing rates of an LF on the opposite class and on its target class, respectively.
_PRIOR_RATES = (0.002, 0.2)
# Strength of the prior, as a pseudo-count of documents per class.
_PRIOR_WEIGHT = 2.0
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """`joint[label, i, j, a, b]` is the probability that LFs `i` and `j` vote `a` and `b`.

    LF `i` depends on LF `parents[i]`, or only on the label if `parents[i] == i`.
    """

    prevalence: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
    ) -> LabelModel:
        """Fit rows of boolean `votes` observed `counts` times, with `labels` NaN where unknown.

        `polarities` holds each LF's target class, 1 or 0. The first phase treats the LFs as
        independent and the second models their dependencies. Each phase runs until the
        log-likelihood stops improving.
        """
        net_votes = votes @ np.where(polarities, 1, -1)
        posteriors = np.where(
            np.isnan(labels), np.where(net_votes > 0, 0.9, 0.01), labels
        )
        for learn_dependencies in (False, True):
            best_log_likelihood = -np.inf
            while True:
                model = cls._maximise(
                    votes, counts, posteriors, polarities, learn_dependencies
                )
                log_clean, log_toxic = model._log_chances(votes)
                log_marginal = np.logaddexp(log_clean, log_toxic)
                posteriors = np.where(
                    np.isnan(labels), np.exp(log_toxic - log_marginal), labels
                )
                log_likelihood = counts @ np.select(
                    [labels == 0, labels == 1], [log_clean, log_toxic], log_marginal
                )
                if log_likelihood - best_log_likelihood <= _TOLERANCE * counts.sum():
                    break
                best_log_likelihood = log_likelihood
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_clean, log_toxic = self._log_chances(votes)
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))

    @property
    def rates(self) -> np.ndarray:
        """Firing rates, indexed by label and LF."""
        return np.einsum("yii->yi", self.joint[..., 1, 1])

    @property
    def precisions(self) -> np.ndarray:
        """The probability of label 1 given that each LF fires."""
        p_clean, p_toxic = self.rates * [[1 - self.prevalence], [self.prevalence]]
        return p_toxic / (p_clean + p_toxic)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise LF correlations conditional on the label, indexed by label and both LFs."""
        rates = self.rates
        std_devs = np.sqrt(self.rates * (1 - self.rates))
        covariances = self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        return covariances / (std_devs[:, :, None] * std_devs[:, None, :])

    def _log_chances(self, votes: np.ndarray) -> np.ndarray:
        lf_indices = np.arange(votes.shape[1])
        lf_votes = votes.astype(int)
        parent_votes = lf_votes[:, self.parents]
        pair_probs = self.joint[:, lf_indices, self.parents, lf_votes, parent_votes]
        parent_probs = self.joint[
            :, self.parents, self.parents, parent_votes, parent_votes
        ]
        conditional = pair_probs / np.where(self.parents == lf_indices, 1, parent_probs)
        return np.log(conditional).sum(axis=2) + np.log(
            [[1 - self.prevalence], [self.prevalence]]
        )

    @classmethod
    def _maximise(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        posteriors: np.ndarray,
        polarities: np.ndarray,
        learn_dependencies: bool,
    ) -> LabelModel:
        lf_indices = np.arange(votes.shape[1])
        one_hot = np.stack([~votes, votes], axis=2).astype(float)
        weights = counts * np.array([1 - posteriors, posteriors])
        pair_counts = np.array(
            [np.tensordot(one_hot * w[:, None, None], one_hot, (0, 0)) for w in weights]
        )
        prior_rates = np.take(_PRIOR_RATES, [1 - polarities, polarities])
        prior_probs = np.stack([1 - prior_rates, prior_rates], axis=2)
        prior_joint = np.einsum("yia,yjb->yijab", prior_probs, prior_probs)
        prior_joint[:, lf_indices, lf_indices] = prior_probs[..., None] * np.eye(2)
        class_totals = weights.sum(axis=1) + _PRIOR_WEIGHT
        joint = (
            pair_counts.swapaxes(2, 3) + _PRIOR_WEIGHT * prior_joint
        ) / class_totals.reshape(2, 1, 1, 1, 1)
        parents = (
            _dependence_tree(joint, class_totals) if learn_dependencies else lf_indices
        )
        return cls(float(class_totals[1] / class_totals.sum()), joint, parents)


def _dependence_tree(joint: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Build the maximum mutual information forest from edges whose gain exceeds the BIC penalty."""
    marginals = np.einsum("yiiaa->yia", joint)
    independent_joint = np.einsum("yia,yjb->yijab", marginals, marginals)
    mutual_info_terms = joint * np.log(np.maximum(joint, 1e-300) / independent_joint)
    edge_scores = np.einsum("y,yijab->ij", class_totals, mutual_info_terms) - np.log(
        class_totals.sum()
    )
    parents = np.arange(len(edge_scores))
    visited = np.zeros(len(edge_scores), bool)
    while not visited.all():
        candidate_scores = np.where(visited[:, None] & ~visited, edge_scores, 0)
        parent, child = np.unravel_index(
            candidate_scores.argmax(), candidate_scores.shape
        )
        if candidate_scores[parent, child] <= 0:
            parent = child = visited.argmin()
        parents[child], visited[child] = parent, True
    return parents
