"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is fitted on a bounded sample of labelled texts and serialised with the tasks (8 MB regardless of corpus
size). It tags every word of every text. Its forward-backward marginals give the toxic span offsets, and their
maximum, sum and density give the document score. Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set, octet_length

from rolesift.llm.frames import sample_by_label
from rolesift.llm.kernels.batches import as_strings, make_arrow_udf
from rolesift.llm.kernels.span_labels import compute_duplicate_weights, infer_spans
from rolesift.llm.kernels.span_tagger import SpanTagger

TOXICITY_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Row-wise toxicity scorer. Duplicate rows get identical results, and empty input returns no rows."""

    tagger: SpanTagger
    threshold: float = 0.3

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        spans: DataFrame | None = None,
        texts_per_label: int = 2000,
        max_text_bytes: int = 50_000,
        threshold: float = 0.3,
        seed: int = 42,
    ) -> ToxicityModel:
        """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 for toxic).

        ``spans`` (``doc_id``, ``start``, ``end``) annotates the toxic words; if omitted, they are inferred from the
        labels. The training sample has at most ``texts_per_label`` texts per label and excludes texts longer than
        ``max_text_bytes``. Null labels are ignored. If there are no labels, every text scores near 0.
        """
        sample_df, label_counts = sample_by_label(docs, labels, texts_per_label, seed)
        sample_df = sample_df.filter(octet_length("text") <= max_text_bytes)
        if spans is not None:
            annotations_df = (
                spans.select("doc_id", "start", "end")
                .dropna()
                .join(sample_df.select("doc_id"), "doc_id", "left_semi")
            )
            annotations_df = annotations_df.groupBy("doc_id").agg(
                collect_set(array("start", "end")).alias("spans")
            )
            sample_df = sample_df.join(annotations_df, "doc_id", "left")
        sample = sample_df.toArrow().sort_by("lot")

        texts = as_strings(sample["text"])
        is_toxic = sample["label"].to_numpy().astype(np.int64)
        weights = compute_duplicate_weights(texts)
        if spans is None:
            toxic_spans = infer_spans(texts, is_toxic, weights)
        else:
            toxic_spans = [doc_spans or [] for doc_spans in sample["spans"].to_pylist()]
        # Reweight classes so scores reflect the label distribution of the corpus rather than the sample.
        class_weights = (
            np.array(label_counts)
            / max(sum(label_counts), 1)
            * len(texts)
            / np.bincount(is_toxic, minlength=2).clip(1)
        )
        return cls(
            SpanTagger.fit(
                texts, toxic_spans, is_toxic, weights * class_weights[is_toxic], seed
            ),
            threshold,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score`` (0 to 1), ``predicted`` (1 at or above the threshold) and ``spans``.

        Each span has the ``start`` and ``end`` of a run of toxic words, as 0-based code point offsets, and its
        maximum ``probability``. Texts are never truncated. Null or empty texts have no spans and are scored as
        confidently non-toxic.
        """
        tags = make_arrow_udf(self.tagger.tag, TOXICITY_SCHEMA)("text")
        predicted = (tags["score"] >= self.threshold).cast("int")
        return docs.withColumns(
            {"score": tags["score"], "predicted": predicted, "spans": tags["spans"]}
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        return docs.filter(
            make_arrow_udf(self.tagger.tag, TOXICITY_SCHEMA)("text")["score"]
            < self.threshold
        )
