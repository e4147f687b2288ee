"""Language-agnostic text quality features and a pairwise ranking model trained on them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rolesift.llm.kernels.batches import as_strings, list_array
from rolesift.llm.kernels.fitting import minimise_lbfgs, sigmoid
from rolesift.llm.kernels.passages import (
    CHAR_CLASS_COUNT,
    LINE_END,
    STOP,
    PassageBatch,
    mix_hashes,
    iter_passage_batches,
)

WORD_LENGTH_THRESHOLDS = (3, 4, 6, 9, 13, 20)
NGRAM_SIZES = (1, 2, 4)
TEXT_FEATURE_COUNT = (
    CHAR_CLASS_COUNT + len(WORD_LENGTH_THRESHOLDS) + len(NGRAM_SIZES) + 8
)
# Smoothing term added to each ratio's denominator, so very short texts do not produce extreme values.
PRIOR_COUNT = 5
# Each feature's contribution to the score is piecewise linear, with this many knots evenly spaced over its range.
KNOT_COUNT = 8


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: character class, word length, repetition and line ratios, followed by log length."""
    counts, totals = np.zeros((2, len(texts), TEXT_FEATURE_COUNT - 1))
    for batch in iter_passage_batches(as_strings(texts)):
        batch_counts, batch_totals = zip(*_count_passage_features(batch))
        np.add.at(counts, batch.rows, np.column_stack(batch_counts))
        np.add.at(totals, batch.rows, np.column_stack(batch_totals))
    return np.column_stack(
        [np.sqrt(counts / (totals + PRIOR_COUNT)), np.log1p(totals[:, 0])]
    )


def trait_lists(texts: pa.Array) -> pa.ListArray:
    return list_array(
        extract_text_features(texts).ravel(),
        TEXT_FEATURE_COUNT * np.arange(len(texts) + 1),
    )


@dataclass(frozen=True)
class BradleyTerryRanker:
    """Bradley-Terry model: the log-odds of preferring one text to another equal the difference in their scores."""

    lowest: np.ndarray
    steps: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, values: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
    ) -> BradleyTerryRanker:
        """Minimise the L2-regularised pairwise logistic loss. ``winners`` and ``losers`` index rows of ``values``."""
        lower, upper = (
            np.quantile(values, [0.005, 0.995], axis=0)
            if len(values)
            else np.zeros((2, TEXT_FEATURE_COUNT))
        )
        untrained = cls(
            lower,
            np.maximum(upper - lower, 0.05) / KNOT_COUNT,
            np.zeros(TEXT_FEATURE_COUNT * KNOT_COUNT),
        )
        features = untrained.features(values)

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            scores = features @ weights
            margins = scores[winners] - scores[losers]
            error_probs = sigmoid(-margins)
            score_grads = np.bincount(losers, error_probs, len(values)) - np.bincount(
                winners, error_probs, len(values)
            )
            return (
                np.logaddexp(0, -margins).sum() + penalty * weights @ weights / 2,
                score_grads @ features + penalty * weights,
            )

        return cls(
            untrained.lowest,
            untrained.steps,
            minimise_lbfgs(loss_and_gradient, untrained.weights, steps=300),
        )

    def features(self, values: np.ndarray) -> np.ndarray:
        """Expand each feature into piecewise-linear basis functions that rise from 0 to 1 between adjacent knots."""
        basis = ((values - self.lowest) / self.steps)[:, :, None] - np.arange(
            KNOT_COUNT
        )
        return basis.clip(0, 1).reshape(len(values), TEXT_FEATURE_COUNT * KNOT_COUNT)

    def strengths(self, values: np.ndarray) -> np.ndarray:
        return (self.features(values) * self.weights).sum(axis=1)

    def rate(self, texts: pa.Array) -> pa.Array:
        """Return the Bradley-Terry score of each text."""
        return pa.array(self.strengths(extract_text_features(texts)))


def _count_passage_features(batch: PassageBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the per-passage numerator and denominator of each ratio feature."""

    def count(passage_ids: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(passage_ids, weights, len(batch))

    def histogram(
        passage_ids: np.ndarray, classes: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return (
            np.bincount(
                passage_ids * num_bins + classes, minlength=len(batch) * num_bins
            )
            .reshape(-1, num_bins)
            .T
        )

    def count_duplicates(passage_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(
            passage_ids << 40 | (mix_hashes(hashes, 0) >> np.uint64(24)).view(np.int64)
        )
        return count(keys[1:][keys[1:] == keys[:-1]] >> 40)

    char_counts = np.diff(batch.bounds)
    char_features = histogram(
        np.repeat(np.arange(len(batch)), char_counts), batch.kinds, CHAR_CLASS_COUNT
    )

    starts, ends, passage_ids = batch.words()
    word_counts = count(passage_ids)
    hashes = batch.hashes(starts, ends)
    length_bins = np.digitize(
        np.arange(WORD_LENGTH_THRESHOLDS[-1] + 1), WORD_LENGTH_THRESHOLDS
    )
    word_features = list(
        histogram(
            passage_ids,
            length_bins.take(ends - starts, mode="clip"),
            len(WORD_LENGTH_THRESHOLDS) + 1,
        )
    )
    word_features.append(
        count(
            passage_ids[1:],
            (hashes[1:] == hashes[:-1]) & (passage_ids[1:] == passage_ids[:-1]),
        )
    )
    for n in NGRAM_SIZES:
        last_word = np.arange(n - 1, len(passage_ids))
        last_word = last_word[passage_ids[last_word] == passage_ids[last_word - n + 1]]
        word_features.append(
            count_duplicates(
                passage_ids[last_word],
                batch.hashes(starts[last_word - n + 1], ends[last_word]),
            )
        )

    starts, ends, passage_ids = batch.spans(batch.kinds != LINE_END)
    line_features = [
        count_duplicates(passage_ids, batch.hashes(starts, ends)),
        count(passage_ids, batch.kinds[ends - 1] == STOP),
        count(passage_ids, batch.kinds[starts] >= STOP),
        count(passage_ids, ends - starts < 30),
        count(passage_ids, ends - starts > 1000),
    ]
    feature_groups = [
        (char_features, char_counts),
        (word_features, word_counts),
        (line_features, count(passage_ids)),
    ]
    return [
        (counts, totals) for features, totals in feature_groups for counts in features
    ]
