"""Logistic regression over feature sets, fitted on a bounded sample and applied inside of tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from subtally.llm.features import FEATURE_COUNT, FeatureSets
from subtally.models.optimise import minimise

# Of ten thousand features that say nothing about two classes, one reaches this G statistic.
G_TEST_THRESHOLD = 15.0

# The weight of the squared coefficients against the summed log loss.
REGULARIZATION_STRENGTH = 1.0

UNLABELLED = -1


class Classifier(NamedTuple):
    """Softmax regression: per class, a ``bias`` and ``weights`` for the chosen ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, examples: pa.ChunkedArray, labels: np.ndarray, classes: int
    ) -> "Classifier":
        """Learn ``labels``, which count from 0 or are ``UNLABELLED``, from lists of features.

        As in Wang and Manning (2012), a feature is held back the less by the penalty, the more
        lopsided its counts are. One rare word can then outweigh many that lean a little.
        """
        features, leeway = _select_features(examples, labels, classes)
        entries = [np.empty((2, 0), np.int32)]
        for first, block in FeatureSets.in_blocks(examples):
            rows, columns = _restrict_to_features(block, features)
            entries.append(np.array([first + rows, columns], np.int32))
        rows, columns = np.hstack(entries)
        truth = np.arange(classes)[:, None] == labels

        def objective(flat: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpacked(flat)
            logs = _log_softmax(model._sums(len(labels), rows, columns))
            errors = np.exp(logs) * (labels != UNLABELLED) - truth
            slopes = [
                np.bincount(columns, error[rows], len(features)) for error in errors
            ]
            gradient = np.concatenate([errors.sum(axis=1), *(slopes * leeway)])
            return (
                REGULARIZATION_STRENGTH / 2 * flat @ flat - (truth * logs).sum(),
                gradient + REGULARIZATION_STRENGTH * flat,
            )

        def unpacked(flat: np.ndarray) -> "Classifier":
            weights = flat[classes:].reshape(classes, len(features)) * leeway
            return cls(features, weights, flat[:classes])

        return unpacked(minimise(objective, np.zeros(classes * (len(features) + 1))))

    def log_posteriors(self, documents: FeatureSets) -> np.ndarray:
        """One row per class, with the log of its probability for each document."""
        return _log_softmax(
            self._sums(documents.size, *_restrict_to_features(documents, self.features))
        )

    def _sums(self, size: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        sums = [np.bincount(rows, weights[columns], size) for weights in self.weights]
        return np.array(sums) + self.bias[:, None]


class Blend(NamedTuple):
    """Log odds as a weighted sum of other log odds. With one input, this is Platt scaling."""

    weights: np.ndarray
    bias: float

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return self.weights @ inputs + self.bias

    def refitted(self, inputs: np.ndarray, labels: np.ndarray) -> "Blend":
        """The blend that predicts ``labels`` best; the fewer they are, the closer to this one."""
        prior = np.append(self.weights, self.bias)
        inputs = np.vstack([inputs, np.ones(len(labels))])

        def objective(flat: np.ndarray) -> tuple[float, np.ndarray]:
            odds, moved = flat @ inputs, flat - prior
            loss = (np.logaddexp(0, odds) - labels * odds).sum()
            return loss + moved @ moved, inputs @ (sigmoid(odds) - labels) + 2 * moved

        best = minimise(objective, prior)
        return Blend(best[:-1], best[-1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _select_features(
    examples: pa.ChunkedArray, labels: np.ndarray, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """The features that pass a G-test, or the strongest if labels are too few for that.

    Each comes with the log of the ratio between its highest and its lowest frequency in a class.
    """
    having = np.zeros((classes, FEATURE_COUNT), np.int32)
    for first, block in FeatureSets.in_blocks(examples):
        label = labels[first + block.row]
        np.add.at(
            having, (label[label != UNLABELLED], block.feature[label != UNLABELLED]), 1
        )
    sizes = np.bincount(labels[labels != UNLABELLED], minlength=classes)[:, None]

    def by_chance(counts: np.ndarray) -> np.ndarray:
        return sizes * counts.sum(axis=0) / max(sizes.sum(), 1)

    def deviance(counts: np.ndarray) -> np.ndarray:
        ratio = np.divide(
            counts, by_chance(counts), out=np.ones(counts.shape), where=counts > 0
        )
        return 2 * (counts * np.log(ratio)).sum(axis=0)

    seen = np.flatnonzero(having.any(axis=0))
    parts = (having[:, some] for some in np.array_split(seen, 16))
    strength = np.concatenate(
        [deviance(part) + deviance(sizes - part) for part in parts]
    )
    telling = seen[strength > min(G_TEST_THRESHOLD, 0.7 * strength.max(initial=0))]
    counts = having[:, telling]
    return telling, np.ptp(np.log((counts + 1) / (by_chance(counts) + 1)), axis=0)


def _restrict_to_features(
    documents: FeatureSets, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have one of ``features``, and its place among them."""
    place = np.full(FEATURE_COUNT, -1, np.int32)
    place[features] = np.arange(len(features))
    columns = place[documents.feature]
    return documents.row[columns >= 0], columns[columns >= 0]


def _log_softmax(sums: np.ndarray) -> np.ndarray:
    return sums - np.logaddexp.reduce(sums, axis=0)
