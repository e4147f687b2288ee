"""Document quality scoring with a Bradley-Terry ranking model.

Strengths are learnt from pairwise preferences, using logistic loss on the feature difference of each pair.
Preferences give no absolute boundary between good and bad, so the threshold is a quantile of the strengths across
the corpus. It is computed from a histogram with a fixed number of bins and is independent of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    struct,
    tanh,
    when,
)

from rolesift.llm.frames import sample_by_label, sample_rows, null_to_empty
from rolesift.llm.kernels.batches import make_arrow_udf
from rolesift.llm.kernels.text_traits import (
    TEXT_FEATURE_COUNT,
    BradleyTerryRanker,
    trait_lists,
)
from rolesift.runtime import checkpoint

L2_PENALTY = 1.0
HISTOGRAM_BINS = 1 << 16


@dataclass(frozen=True)
class QualityModel:
    """Fitted ranker with the sorted strengths of its training winners and losers, and the corpus share of winners."""

    ranker: BradleyTerryRanker
    preferred: np.ndarray
    passed_over: np.ndarray
    preferred_share: float = 0.5

    @classmethod
    def from_preferences(
        cls, docs: DataFrame, pairs: DataFrame, max_pairs: int = 20_000, seed: int = 42
    ) -> QualityModel:
        """Fit on at most ``max_pairs`` (``winner_id``, ``loser_id``) pairs, ignoring those with unknown or null ids."""
        pairs = pairs.select(
            "winner_id", "loser_id", struct("winner_id", "loser_id").alias("pair")
        ).dropna()
        pairs = checkpoint(sample_rows(pairs, "pair", max_pairs, seed, pairs.count()))
        ids = pairs.select(explode(array("winner_id", "loser_id")).alias("doc_id"))
        texts = docs.select("doc_id", "text").join(
            broadcast(ids), "doc_id", "left_semi"
        )
        sample, features = _collect_sample_features(
            texts.groupBy("doc_id").agg(F.max(null_to_empty()).alias("text")), "doc_id"
        )
        row_by_id = {
            doc_id: row for row, doc_id in enumerate(sample["doc_id"].to_pylist())
        }
        index_pairs = [
            (row_by_id[a], row_by_id[b])
            for a, b, _ in pairs.collect()
            if a in row_by_id and b in row_by_id
        ]
        return cls._fit(
            features, *np.array(index_pairs, np.int64).reshape(-1, 2).T, 0.5
        )

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        texts_per_label: int = 5000,
        pairs_per_text: int = 8,
        seed: int = 42,
    ) -> QualityModel:
        """Fit on at most ``texts_per_label`` texts per ``label``, ranking 1 above 0 and ignoring nulls.

        Each text is randomly paired with texts of the other label at least ``pairs_per_text`` times.
        """
        sample_df, label_counts = sample_by_label(docs, labels, texts_per_label, seed)
        sample, features = _collect_sample_features(sample_df, "lot")
        negatives, positives = (
            np.flatnonzero(sample["label"].to_numpy() == label) for label in (0, 1)
        )
        num_pairs = (
            pairs_per_text * max(len(positives), len(negatives))
            if len(positives) and len(negatives)
            else 0
        )
        losers = np.random.default_rng(seed).permutation(
            np.resize(negatives, num_pairs)
        )
        return cls._fit(
            features,
            np.resize(positives, num_pairs),
            losers,
            1 - label_counts[0] / max(sum(label_counts), 1),
        )

    @classmethod
    def _fit(
        cls,
        features: np.ndarray,
        winners: np.ndarray,
        losers: np.ndarray,
        preferred_share: float,
    ) -> QualityModel:
        ranker = BradleyTerryRanker.fit(features, winners, losers, L2_PENALTY)
        strengths = ranker.strengths(features)
        return cls(
            ranker,
            np.sort(strengths[winners]),
            np.sort(strengths[losers]),
            preferred_share,
        )

    def score(self, docs: DataFrame, quantile: float | None = None) -> DataFrame:
        """Score each row of ``docs``, dropping ``text`` and preserving the other columns.

        Adds or replaces ``strength``, ``score`` (the probability of being preferred to a text at the given corpus
        ``quantile``) and ``predicted`` (1 if the score is at least 0.5). Texts tied at the threshold all pass, as
        do all texts if there were no training pairs. The default quantile is the one that best separates winners
        from losers. Texts are never truncated. Null or blank texts get a null strength and a score of 0.
        Duplicate rows are counted separately, and empty input returns no rows.
        """
        strength = when(
            col("text").rlike(r"(?U)\S"),
            make_arrow_udf(self.ranker.rate, "double")("text"),
        )
        strength_df = checkpoint(docs.withColumn("strength", strength).drop("text"))
        threshold = self._cut(strength_df, quantile)
        score = coalesce(
            0.5 + 0.5 * tanh(0.5 * (col("strength") - threshold)), lit(0.0)
        )
        return strength_df.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )

    def _cut(self, strength_df: DataFrame, quantile: float | None) -> float:
        # Features are in [0, 1], so this width fits all strengths into HISTOGRAM_BINS bins.
        width = max(float(np.abs(self.ranker.weights).sum()), 1) / HISTOGRAM_BINS
        bins = (
            strength_df.groupBy(floor(col("strength") / width).alias("bin"))
            .count()
            .dropna()
            .toArrow()
            .sort_by("bin")
        )
        if not len(bins):
            return 0.0
        edges = np.append(bins["bin"].to_numpy(), bins["bin"][-1].as_py() + 1) * width
        cdf = np.append(0, np.cumsum(bins["count"].to_numpy()))
        cdf = cdf / cdf[-1]
        if quantile is None:
            quantile = cdf[
                min(np.searchsorted(edges, self._parting_strength()), len(edges) - 1)
            ]
        return float(edges[np.searchsorted(cdf, quantile, "right") - 1])

    def _parting_strength(self) -> float:
        """Return the midpoint between adjacent sampled strengths that minimises the weighted classification error."""
        strengths = np.unique(np.concatenate([self.preferred, self.passed_over]))
        if len(strengths) < 2:
            return -np.inf
        midpoints = (strengths[1:] + strengths[:-1]) / 2
        false_negatives = (
            np.searchsorted(self.preferred, midpoints) * self.preferred_share
        )
        true_negatives = np.searchsorted(self.passed_over, midpoints) * (
            1 - self.preferred_share
        )
        return midpoints[np.argmax(true_negatives - false_negatives)]


def _collect_sample_features(
    sample_df: DataFrame, sort_col: str
) -> tuple[pa.Table, np.ndarray]:
    """Collect a bounded sample and its feature matrix, sorted by ``sort_col``. The text stays on the executors."""
    features_df = sample_df.withColumn(
        "traits", make_arrow_udf(trait_lists, "array<double>")("text")
    ).drop("text")
    table = features_df.toArrow().sort_by(sort_col)
    return table, table["traits"].combine_chunks().flatten().to_numpy().reshape(
        -1, TEXT_FEATURE_COUNT
    )
