"""Vectorised BPE merging of many words stored in flat symbol arrays.

Each result has the same length as its input, with every token at the position of its first symbol and ``TOMBSTONE``
at all other positions.
"""

from __future__ import annotations

import numpy as np

from rolesift.llm.kernels.batches import offsets, concat_ranges

TOMBSTONE = -1
NO_RANK = (1 << 31) - 1
# A word needs one iteration per merge, so longer words are processed in overlapping windows.
WINDOW_SIZE = 128
WINDOW_STRIDE = 96
WINDOWS_PER_BATCH = 4096


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class MergeRules:
    """BPE rules as ``(left, right, merged, rank)`` rows. The lowest rank is applied first, leftmost on ties."""

    def __init__(self, rules: np.ndarray):
        left, right, merged, ranks = rules[np.lexsort((rules[:, 1], rules[:, 0]))].T
        self.no_rule = len(rules)
        self.keys = np.append(pair_keys(left, right), np.iinfo(np.int64).max)
        self.merged = merged.astype(np.int32)
        self.high_ranks = np.append(ranks, NO_RANK).astype(np.int64) << 32

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply the rules to the words concatenated in ``symbols``. All word ``lengths`` must be positive."""
        is_short = lengths <= WINDOW_SIZE
        tokens = np.empty_like(symbols)
        in_short_word = np.repeat(is_short, lengths)
        tokens[in_short_word] = self.in_rounds(
            symbols[in_short_word], lengths[is_short]
        )
        bounds = offsets(lengths)
        for i in np.flatnonzero(~is_short):
            tokens[bounds[i] : bounds[i + 1]] = self.in_windows(
                symbols[bounds[i] : bounds[i + 1]]
            )
        return tokens

    def in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Iteratively merge the best pair in every word, dropping consumed symbols and finished words."""
        tokens = np.full(len(symbols), TOMBSTONE, np.int32)
        symbols, positions = symbols.copy(), np.arange(len(symbols), dtype=np.int32)
        rules = np.empty(len(symbols), np.int32)
        is_stale = np.ones(len(symbols), bool)
        while len(lengths):
            bounds = offsets(lengths)
            stale_idx = np.flatnonzero(is_stale[:-1])
            rules[stale_idx] = self._find_rules(
                pair_keys(symbols[stale_idx], symbols[stale_idx + 1])
            )
            rules[bounds[1:] - 1] = self.no_rule
            # With rank in the high bits and index in the low bits, one min per word finds its leftmost best pair.
            best = np.minimum.reduceat(
                self.high_ranks[rules] | np.arange(len(rules)), bounds[:-1]
            )
            has_merge = best >> 32 != NO_RANK
            keep_mask = np.repeat(has_merge, lengths)
            merge_idx = best[has_merge] & 0xFFFFFFFF
            finished_idx = np.flatnonzero(~keep_mask)
            tokens[positions[finished_idx]] = symbols[finished_idx]

            symbols[merge_idx] = self.merged[rules[merge_idx]]
            keep_mask[merge_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            positions = positions[keep_idx]
            rules = rules[keep_idx]
            is_stale = is_stale[keep_idx]
            lengths = lengths[has_merge] - 1
        return tokens

    def in_windows(self, word: np.ndarray) -> np.ndarray:
        """Compute the exact BPE encoding of one long word in linear time.

        A token sequence is the correct encoding of its text if every adjacent pair is the correct encoding of its
        own substring. Overlapping windows can therefore be spliced at any shared token. A window that shares no
        token with the preceding output, as in a run of one character, is re-encoded from an earlier offset.
        """
        tokens = np.full(len(word), TOMBSTONE, np.int32)
        cache = {}
        all_starts = np.arange(
            0, len(word) - (WINDOW_SIZE - WINDOW_STRIDE), WINDOW_STRIDE
        )
        for starts in np.split(
            all_starts, range(WINDOWS_PER_BATCH, len(all_starts), WINDOWS_PER_BATCH)
        ):
            lengths = np.minimum(WINDOW_SIZE, len(word) - starts)
            windows = np.split(
                self.in_rounds(word[concat_ranges(starts, lengths)], lengths),
                offsets(lengths)[1:-1],
            )
            for start, window in zip(starts.tolist(), windows):
                stop, lookback = start + len(window), 1
                while (
                    not (
                        is_shared := (window == tokens[start:stop])
                        & (window != TOMBSTONE)
                    ).any()
                    and start
                ):
                    start = max(start - lookback, 0)
                    lookback = 4 * lookback
                    while tokens[start] == TOMBSTONE:
                        start -= 1
                    cache_key = word[start:stop].tobytes()
                    if cache_key not in cache:
                        cache[cache_key] = self.in_rounds(
                            word[start:stop], np.array([stop - start])
                        )
                    window = cache[cache_key]
                splice_idx = int(is_shared.argmax()) if start else 0
                tokens[start + splice_idx : stop] = window[splice_idx:]
        return tokens

    def _find_rules(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, indices, self.no_rule)
