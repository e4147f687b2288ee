"""Tag toxic spans with a linear-chain CRF over hashed word features, and score documents from its marginals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from rolesift.llm.kernels import chain_field
from rolesift.llm.kernels.batches import as_strings, list_array, offsets, struct_array
from rolesift.llm.kernels.fitting import fit_logistic, sigmoid
from rolesift.llm.kernels.passages import PassageBatch, iter_passage_batches, slots

Spans = Sequence[tuple[int, int]]

FEATURE_BITS = 21
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
# Training splits texts into chains of this many words. Chains with no informative word are downsampled and reweighted.
TRAINING_CHAIN_LENGTH = 8
BACKGROUND_CHAIN_SAMPLE_SIZE = 30_000
MIN_CUE_TOXIC_RATE = 0.2
L2_PENALTY = 1.0
TRAINING_STEPS = 40
DENSITY_PRIOR_WORDS = 50


def hash_word_cues(
    batch: PassageBatch, starts: np.ndarray, ends: np.ndarray, bits: int = FEATURE_BITS
) -> list[np.ndarray]:
    """Return hashed feature indices for each word and its prefixes. Prefixes generalise to other forms of the word."""
    cue_ends = [ends, *(np.minimum(starts + length, ends) for length in PREFIX_LENGTHS)]
    return [
        slots(batch.hashes(starts, cue_end), salt, bits)
        for salt, cue_end in enumerate(cue_ends)
    ]


@dataclass(frozen=True)
class SpanTagger:
    """A linear-chain CRF with a logistic ``calibration`` that maps word marginals to a document score."""

    weights: np.ndarray
    bias: float
    moves: chain_field.Transitions
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: list[str],
        spans: list[Spans],
        labels: np.ndarray,
        weights: np.ndarray,
        seed: int,
    ) -> SpanTagger:
        """Fit the CRF on word tags derived from ``spans``, then calibrate the score on the document ``labels``."""
        features, is_start, tags, chain_weights = _build_training_chains(
            texts, spans, seed
        )
        coefficients = np.zeros(1 << FEATURE_BITS, np.float32)
        bias = -np.inf
        transitions = chain_field.Transitions(1, 1, 1)
        if tags.any():
            is_used = np.zeros(len(coefficients), bool)
            is_used[features] = True
            features = (np.cumsum(is_used, dtype=np.int32) - 1)[features]
            coefficients[is_used], bias, transitions = chain_field.fit(
                features, is_start, tags, chain_weights, L2_PENALTY, TRAINING_STEPS
            )
        tagger = cls(coefficients, bias, transitions, np.zeros(0))
        # A weighted pseudo-example (an empty, clean text) stabilises the score when there is little or no signal.
        doc_features, _ = tagger._read([*texts, ""])
        l2_penalty = np.array([0.01, 0.5, 0.5, 0.5])
        return replace(
            tagger,
            calibration=fit_logistic(
                doc_features, np.append(labels, 0), np.append(weights, 3), l2_penalty
            ),
        )

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Return the toxicity ``score`` and toxic ``spans`` of each text."""
        doc_features, spans = self._read(as_strings(texts))
        return struct_array(
            score=sigmoid((doc_features * self.calibration).sum(axis=1)), spans=spans
        )

    def _read(self, texts: list[str]) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's calibration features and its spans of words with a toxicity marginal above 0.5."""
        word_counts, sum_squares, max_marginals = np.zeros((3, len(texts)))
        span_batches = [np.zeros((4, 0))]
        for batch in iter_passage_batches(texts):
            starts, ends, passage_idx = batch.words()
            rows, is_start = (
                batch.rows[passage_idx],
                np.diff(passage_idx, prepend=-1) > 0,
            )
            scores = (
                sum(
                    self.weights[row]
                    for row in _extract_features(batch, starts, ends, is_start)
                )
                + self.bias
            )
            *_, marginals = chain_field.forward_backward(scores, is_start, self.moves)
            word_counts += np.bincount(rows, minlength=len(texts))
            # Square the marginals so that many small probabilities do not add up over a long clean text.
            sum_squares += np.bincount(rows, marginals**2, minlength=len(texts))
            np.maximum.at(max_marginals, rows, marginals)

            is_toxic = marginals > 0.5
            extends_span = is_toxic & np.roll(is_toxic, 1) & ~is_start
            first_idx = np.flatnonzero(is_toxic & ~extends_span)
            last_idx = np.flatnonzero(is_toxic & ~np.roll(extends_span, -1))
            shift = (batch.places - batch.bounds[:-1])[passage_idx[first_idx]]
            span_probs = np.maximum.reduceat(marginals, first_idx)
            span_batches.append(
                np.stack(
                    [
                        rows[first_idx],
                        starts[first_idx] + shift,
                        ends[last_idx] + shift,
                        span_probs,
                    ]
                )
            )

        rows, starts, ends, span_probs = np.concatenate(span_batches, axis=1)
        spans = struct_array(
            start=starts.astype(np.int32),
            end=ends.astype(np.int32),
            probability=span_probs,
        )
        density = 100 * sum_squares / (word_counts + DENSITY_PRIOR_WORDS)
        doc_features = np.stack(
            [
                np.ones(len(texts)),
                max_marginals,
                np.log1p(sum_squares),
                np.log1p(density),
            ],
            axis=1,
        )
        return doc_features, list_array(
            spans, offsets(np.bincount(rows.astype(int), minlength=len(texts)))
        )


def _extract_features(
    batch: PassageBatch, starts: np.ndarray, ends: np.ndarray, is_start: np.ndarray
) -> list[np.ndarray]:
    """Return feature indices for each word's own cues, the previous word and the next word."""
    cues = hash_word_cues(batch, starts, ends)
    prev_words = np.where(is_start, 0, np.roll(cues[0], 1))
    next_words = np.roll(np.where(is_start, 0, cues[0]), -1)
    return [*cues, prev_words ^ 1, next_words ^ 2]


def _build_training_chains(
    texts: list[str], spans: list[Spans], seed: int
) -> list[np.ndarray]:
    """Return the features, chain start flags, tags and sample weights of the training words.

    A word is informative if the toxic fraction of the words sharing one of its cues exceeds ``MIN_CUE_TOXIC_RATE``.
    """

    def iter_tagged_batches():
        for batch in iter_passage_batches(texts):
            starts, ends, passage_idx = batch.words()
            is_toxic = np.zeros(len(batch.codes), bool)
            for row, offset, passage_start, passage_end in zip(
                batch.rows, batch.places, batch.bounds, batch.bounds[1:]
            ):
                for start, end in spans[row]:
                    is_toxic[passage_start:passage_end][
                        max(start - offset, 0) : max(end - offset, 0)
                    ] = True
            is_start = np.diff(passage_idx, prepend=-1) > 0
            yield np.array(
                _extract_features(batch, starts, ends, is_start), np.int32
            ), is_start, is_toxic[starts] | is_toxic[ends - 1]

    excess_toxicity = np.zeros(1 << FEATURE_BITS, np.float32)
    num_words = 0
    for features, _, tags in iter_tagged_batches():
        for cues in features[:-2]:
            np.add.at(
                excess_toxicity, cues, (tags - MIN_CUE_TOXIC_RATE).astype(np.float32)
            )
        num_words += len(tags)

    sample_rate = min(
        BACKGROUND_CHAIN_SAMPLE_SIZE * TRAINING_CHAIN_LENGTH / max(num_words, 1), 1
    )
    rng = np.random.default_rng(seed)
    parts = [
        (
            np.zeros((len(PREFIX_LENGTHS) + 3, 0), np.int32),
            np.zeros(0, bool),
            np.zeros(0, np.int8),
            np.zeros(0),
        )
    ]
    for features, is_start, tags in iter_tagged_batches():
        is_start[::TRAINING_CHAIN_LENGTH] = True
        chain_idx = np.cumsum(is_start) - 1
        is_informative = (
            np.bincount(
                chain_idx, tags | (excess_toxicity[features[:-2]] > 0).any(axis=0)
            )
            > 0
        )
        weights = np.where(
            is_informative,
            1,
            (rng.random(len(is_informative)) < sample_rate) / sample_rate,
        )[chain_idx]
        parts.append(
            [values[..., weights > 0] for values in (features, is_start, tags, weights)]
        )
    return [np.concatenate(values, axis=-1) for values in zip(*parts)]
