"""Infer weak word-level labels from document labels, for corpora without span annotations.

A cue (a word or prefix) is toxic if it occurs almost exclusively in toxic texts, far more than expected by chance.
Words with such a cue form the toxic spans of a toxic text. Duplicates and near-duplicates are downweighted to count
as one text; otherwise every rare word in a heavily duplicated toxic text would appear toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rolesift.llm.kernels.passages import mix_hashes, iter_passage_batches
from rolesift.llm.kernels.span_tagger import Spans, hash_word_cues

NUM_SKETCHES = 4
# Wide enough to avoid mislabelling a benign word because of a hash collision with a toxic one.
CUE_HASH_BITS = 40
MIN_TOXIC_TEXTS = 2.5
# Minimum ratio of a cue's relative frequency in toxic texts to its relative frequency in clean texts.
MIN_ODDS_RATIO = 15


def compute_duplicate_weights(texts: list[str]) -> np.ndarray:
    """Weight each text by the inverse size of its near-duplicate group, using MinHash sketches of word trigrams."""
    sketches = np.full((NUM_SKETCHES, 2, len(texts)), np.iinfo(np.uint64).max)
    for batch in iter_passage_batches(texts):
        starts, ends, passage_idx = batch.words()
        trigram_ends = np.append(ends, [len(batch.codes)] * 2)[2:]
        trigram_hashes = batch.hashes(
            starts, np.minimum(trigram_ends, batch.bounds[passage_idx + 1])
        )
        for salt, min_hashes in enumerate(sketches.reshape(2 * NUM_SKETCHES, -1)):
            np.minimum.at(
                min_hashes, batch.rows[passage_idx], mix_hashes(trigram_hashes, salt)
            )
    duplicate_counts = np.ones(len(texts))
    for hashes_a, hashes_b in sketches:
        _, bucket_idx, bucket_sizes = np.unique(
            mix_hashes(hashes_a, hashes_b), return_inverse=True, return_counts=True
        )
        duplicate_counts = np.maximum(duplicate_counts, bucket_sizes[bucket_idx])
    return 1 / duplicate_counts


def infer_spans(
    texts: list[str], labels: np.ndarray, weights: np.ndarray
) -> list[Spans]:
    """Return the start and end offsets of the toxic words in each text with label 1.

    A toxic text must contain a toxic span, so fall back to likely cues if it has no high-confidence cue.
    """
    toxic_texts = [text if label else "" for text, label in zip(texts, labels)]
    confident_cues, likely_cues = _select_toxic_cues(
        _find_frequent_cues(toxic_texts, weights), texts, labels, weights
    )
    spans = _find_cue_spans(confident_cues, toxic_texts)
    fallback_spans = _find_cue_spans(
        likely_cues,
        ["" if primary else text for text, primary in zip(toxic_texts, spans)],
    )
    return [primary + fallback for primary, fallback in zip(spans, fallback_spans)]


def _find_cue_spans(cues: np.ndarray, texts: list[str]) -> list[list[tuple[int, int]]]:
    """Return the start and end offsets of the words in each text that match a cue. ``cues`` must be sorted."""
    spans = [[] for _ in texts]
    for batch in iter_passage_batches(texts):
        starts, ends, passage_idx = batch.words()
        shift = (batch.places - batch.bounds[:-1])[passage_idx]
        has_cue = _find_cue_indices(
            cues, np.array(hash_word_cues(batch, starts, ends, CUE_HASH_BITS))
        ) < len(cues)
        for i in np.flatnonzero(has_cue.any(axis=0)):
            spans[batch.rows[passage_idx[i]]].append(
                (starts[i] + shift[i], ends[i] + shift[i])
            )
    return spans


def _find_frequent_cues(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Return the sorted cues whose weighted document frequency is at least ``MIN_TOXIC_TEXTS``."""
    key_batches = (
        np.unique(cues * len(texts) + rows)
        for rows, cues in _iter_cue_occurrences(texts)
    )
    cue_row_keys = np.concatenate([np.zeros(0, np.int64), *key_batches])
    cue_row_keys.sort()
    starts = np.flatnonzero(np.diff(cue_row_keys // len(texts), prepend=-1))
    doc_freqs = np.add.reduceat(weights[cue_row_keys % len(texts)], starts)
    return cue_row_keys[starts[doc_freqs >= MIN_TOXIC_TEXTS]] // len(texts)


def _select_toxic_cues(
    candidates: np.ndarray, texts: list[str], labels: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Filter the sorted candidates to those overrepresented in toxic texts. Return high-confidence and likely sets."""
    counts = np.zeros((2, len(candidates) + 1))
    for rows, cues in _iter_cue_occurrences(texts):
        np.add.at(
            counts.reshape(-1),
            labels[rows] * counts.shape[1] + _find_cue_indices(candidates, cues),
            weights[rows],
        )
    totals = counts.sum(axis=1, keepdims=True) + 1
    observed = counts[:, :-1] + 1e-9
    llr = (
        observed * np.log(observed / observed.sum(axis=0) / (totals / totals.sum()))
    ).sum(axis=0)
    clean_rate, toxic_rate = observed / totals
    is_overrepresented = toxic_rate >= MIN_ODDS_RATIO * clean_rate
    # Multiple testing: about one of n cues reaches a log-likelihood ratio of log n by chance. High-confidence cues
    # are corrected for all equally frequent cues, including those in clean texts; likely cues only for the candidates.
    test_counts = len(candidates) * totals.sum() / totals[1], len(candidates)
    return [
        candidates[is_overrepresented & (llr > np.log1p(num_tests))]
        for num_tests in test_counts
    ]


def _iter_cue_occurrences(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of row indices and cues. Within a passage, a cue counts once per distinct word that has it."""
    for batch in iter_passage_batches(texts):
        starts, ends, passage_idx = batch.words()
        _, unique_idx = np.unique(
            mix_hashes(batch.hashes(starts, ends), passage_idx), return_index=True
        )
        for cues in hash_word_cues(
            batch, starts[unique_idx], ends[unique_idx], CUE_HASH_BITS
        ):
            yield batch.rows[passage_idx[unique_idx]], cues


def _find_cue_indices(sorted_cues: np.ndarray, cues: np.ndarray) -> np.ndarray:
    """Return the index of each cue in ``sorted_cues``, or ``len(sorted_cues)`` if it is missing."""
    indices = np.searchsorted(sorted_cues, cues)
    return np.where(
        np.append(sorted_cues, -1)[indices] == cues, indices, len(sorted_cues)
    )
