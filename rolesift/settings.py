"""Profiling and training parameters, with defaults shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

MAX_VOCABULARY_SIZE = 1 << 18
FEATURED_CLASS = 8  # The ninth most frequent title is trained and exported by default.


@dataclass(frozen=True)
class Limits:
    """Size limits and frequency thresholds for keyword profiles.

    Attributes:
        keywords: number of keywords per title, which is also the feature vector length.
        vocabulary: maximum vocabulary size. It is bounded because every executor gets a copy.
        min_documents: minimum document frequency for a word to be included in the vocabulary.
        frequent_above: a title needs more postings than this to get a classifier.
    """

    keywords: int = 20
    vocabulary: int = 400
    min_documents: int = 10
    frequent_above: int = 100

    def __post_init__(self) -> None:
        if self.keywords < 1:
            raise ValueError(
                f"A profile needs at least one keyword, not {self.keywords}."
            )
        if not 1 <= self.vocabulary <= MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"A vocabulary holds 1 to {MAX_VOCABULARY_SIZE} words, not {self.vocabulary}."
            )


@dataclass(frozen=True)
class Training:
    """Sampling settings and logistic regression hyperparameters.

    The objective is the mean log-loss plus ``penalty * (l1_share * sum|s| + (1 - l1_share) / 2 * sum s^2)``,
    where each ``s`` is a coefficient times the sample standard deviation of its feature.

    Attributes:
        penalty: elastic net regularisation strength.
        l1_share: L1 fraction of the penalty, which drives coefficients to exactly 0.
        max_iterations: maximum number of optimiser iterations.
        train_share: probability that an example is assigned to the train set rather than the test set.
        negative_share: negative-to-positive ratio for a title classifier, at most 1. By default the number of
            negatives is random per title, and having few biases the classifier towards the positive class.
        seed: makes all sampling deterministic, regardless of input order and partitioning.
    """

    penalty: float = 0.3
    l1_share: float = 0.01
    max_iterations: int = 100
    train_share: float = 0.7
    negative_share: float | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if self.penalty < 0 or self.max_iterations < 1:
            raise ValueError(
                "The penalty must not be negative, and at least one iteration is needed."
            )
        if not (0 <= self.l1_share <= 1 and 0 < self.train_share <= 1):
            raise ValueError("l1_share and train_share are shares between 0 and 1.")
        if self.negative_share is not None and not 0 < self.negative_share <= 1:
            raise ValueError(
                f"negative_share lies above 0 and at most at 1, not at {self.negative_share}."
            )


@dataclass(frozen=True)
class RequestColumns:
    """Key and text column names of a table to be scored. Rows with the same key must be exact duplicates."""

    id_column: str = "request_id"
    text_column: str = "resume_text"


# Role models are trained on individual postings rather than whole titles, and can use a much larger vocabulary.
BANK_LIMITS = Limits(vocabulary=2000, min_documents=5)
MLLIB_BANK_TRAINING = Training(penalty=0.1, l1_share=0.1, max_iterations=20)
