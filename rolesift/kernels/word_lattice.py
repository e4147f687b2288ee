"""Maximum-likelihood word segmentation of the texts in one Arrow batch.

A text is a sequence of units: runs of ASCII letters and digits, or any other single code point. A
token is one unit, or several that form a lexicon word. The segmentation with the highest sum of token
log-probabilities is selected (the unigram model of Sproat, Shih, Gale and Chang, 1996).

Merging units into a word adds a fixed gain to that sum. The best segmentation is therefore the set
of disjoint word occurrences with the highest total gain. Occurrences overlap only in short chains,
and the solver is vectorised across all chains in a batch, so nothing loops over rows or characters.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

TIE_TOLERANCE = 1e-9
CODE_POINT_BITS = 21
SLICE_BYTES = 1 << 18

# One level per prefix length, starting at 2. Each level stores its prefixes, keyed by parent prefix and last
# code point; the gain of each prefix that is a complete word; and whether each prefix has children.
Trie = list[tuple[pd.Index, np.ndarray, np.ndarray]]
TokenPredicate = Callable[[pa.StringArray], pa.BooleanArray]


class PackedTexts:
    """Concatenated non-null strings. A position is the boundary before a code point, or the end of the buffer.

    Attributes:
        points: all code points.
        offsets: the start position of each string, followed by the end of the last.
        text_border: whether a string starts or ends at each position.
        unit_border: whether a token may start or end at each position.
    """

    def __init__(self, strings: pa.StringArray):
        strings = strings.cast(pa.string())
        _, offsets, data = strings.buffers()
        byte_offsets = np.frombuffer(
            offsets, np.int32, len(strings) + 1, strings.offset * 4
        )
        self._utf8 = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ]
        is_lead_byte = self._utf8 & 0xC0 != 0x80
        self._byte_of_point = np.flatnonzero(np.append(is_lead_byte, True))

        self.points = np.frombuffer(
            str(self._utf8, "utf-8").encode("utf-32-le"), np.uint32
        )
        self.offsets = np.searchsorted(
            self._byte_of_point, byte_offsets - byte_offsets[0]
        )
        self.text_border = np.zeros(len(self.points) + 1, bool)
        self.text_border[self.offsets] = True
        # Unsigned differences wrap around, so one comparison tests a range. Bit 0x20 makes a letter lower case.
        is_alphanumeric = (self.points - ord("0") < 10) | (
            (self.points | 0x20) - ord("a") < 26
        )
        self.unit_border = self.text_border.copy()
        self.unit_border[1:-1] |= ~(is_alphanumeric[1:] & is_alphanumeric[:-1])

    def split(self, boundary_mask: np.ndarray) -> pa.ListArray:
        """Split each string at the marked positions. The tokens are zero-copy views of the input buffer."""
        boundaries = np.flatnonzero(boundary_mask)
        offsets = pa.py_buffer(self._byte_of_point[boundaries].astype(np.int32))
        tokens = pa.StringArray.from_buffers(
            len(boundaries) - 1, offsets, pa.py_buffer(self._utf8)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, self.offsets).astype(np.int32), tokens
        )


def build_trie(words: pa.StringArray, freqs: np.ndarray, total: float) -> Trie:
    """Build a trie of distinct, non-empty words and their gains. Out-of-vocabulary units get a count of 1."""
    packed_words = PackedTexts(words)
    units = packed_words.split(packed_words.unit_border)
    unit_freqs = np.append(freqs, 1)[
        pc.index_in(units.values, words).fill_null(-1).to_numpy()
    ]
    unmerged_log_probs = np.bincount(
        units.value_parent_indices(), np.log(unit_freqs / total), len(words)
    )
    is_multi_unit = units.value_lengths().to_numpy() > 1

    gain = (np.log(freqs / total) - unmerged_log_probs)[is_multi_unit]
    position = packed_words.offsets[:-1][is_multi_unit]
    end = packed_words.offsets[1:][is_multi_unit]
    prefix = packed_words.points[position].astype(np.int64)
    levels = []
    while len(position):
        position = position + 1
        prefix, keys = pd.factorize(
            prefix << CODE_POINT_BITS | packed_words.points[position]
        )
        has_next = position + 1 < end
        gains = np.full(len(keys), -np.inf)
        has_children = np.zeros(len(keys), bool)
        gains[prefix[~has_next]] = gain[~has_next]
        has_children[prefix[has_next]] = True
        levels.append((pd.Index(keys), gains, has_children))
        position = position[has_next]
        end = end[has_next]
        gain = gain[has_next]
        prefix = prefix[has_next]
    return levels


def segment_strings(
    strings: pa.StringArray, trie: Trie, predicate: TokenPredicate | None = None
) -> pa.ListArray:
    """Segment strings into tokens, optionally filtering them with ``predicate``.

    Ties go to the segmentation whose first differing token is longer. The input is processed
    in slices of whole strings to keep intermediate arrays small.
    """
    slice_ids = np.cumsum(pc.binary_length(strings).to_numpy()) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(strings)]
    tokens = pa.concat_arrays(
        [_cut(PackedTexts(strings[start:end]), trie) for start, end in pairwise(bounds)]
    )
    if predicate is None:
        return tokens
    encoded = tokens.values.dictionary_encode()
    matches = np.flatnonzero(
        predicate(encoded.dictionary).to_numpy(zero_copy_only=False)[
            encoded.indices.to_numpy()
        ]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(matches, tokens.offsets).astype(np.int32),
        tokens.values.take(matches),
    )


def _cut(texts: PackedTexts, trie: Trie) -> pa.ListArray:
    """Split at every unit boundary that is not inside a selected word."""
    start, end, gain = _find_word_occurrences(texts, trie)
    selected = _select_best_disjoint(start, end, gain)
    deltas = np.zeros(len(texts.unit_border), np.int8)
    deltas[start[selected] + 1] = 1
    deltas[end[selected]] = -1
    inside_word = np.cumsum(deltas, dtype=np.int8) != 0
    return texts.split(texts.unit_border & ~inside_word)


def _find_word_occurrences(
    texts: PackedTexts, trie: Trie
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and gain of matches with non-negative gain, sorted by start and then longest first.

    A trie traversal starts at every unit, and all traversals advance together one level at a time.
    """
    start = np.flatnonzero(texts.unit_border[:-1] & ~texts.text_border[1:])
    prefix = texts.points[start].astype(np.int64)
    matches_longest_first = [(start[:0], start[:0], np.empty(0))]
    for length, (keys, gains, has_children) in enumerate(trie, 2):
        if not len(start):
            break
        prefix = keys.get_indexer(
            prefix << CODE_POINT_BITS | texts.points[length - 1 :][start]
        )
        in_trie = np.flatnonzero(prefix >= 0)
        start, prefix = start[in_trie], prefix[in_trie]
        end, gain = start + length, gains[prefix]
        complete = np.flatnonzero(texts.unit_border[end] & (gain >= -TIE_TOLERANCE))
        matches_longest_first.insert(
            0, (start[complete], end[complete], gain[complete])
        )
        extendable = np.flatnonzero(has_children[prefix] & ~texts.text_border[end])
        start = start[extendable]
        prefix = prefix[extendable]
    start, end, gain = map(np.concatenate, zip(*matches_longest_first))
    order = np.argsort(start, kind="stable")
    return start[order], end[order], gain[order]


def _select_best_disjoint(
    start: np.ndarray, end: np.ndarray, gain: np.ndarray
) -> np.ndarray:
    """Return a mask of the disjoint occurrences with the highest total gain; ties go to earlier occurrences."""
    is_chain_start = np.ones(len(start) + 1, bool)
    is_chain_start[1:-1] = start[1:] >= np.maximum.accumulate(end)[:-1]
    is_singleton = is_chain_start[:-1] & is_chain_start[1:]

    # Backward pass over each chain: compare including an occurrence and resuming after its end with skipping it.
    best_suffix_gain = np.zeros(len(start) + 1)
    should_include = np.zeros(len(start), bool)
    next_index = np.empty(len(start), np.int64)
    current = np.flatnonzero(is_chain_start[1:] & ~is_singleton)
    while len(current):
        next_disjoint = np.searchsorted(start, end[current])
        include_gain = (
            gain[current]
            + best_suffix_gain[next_disjoint] * ~is_chain_start[next_disjoint]
        )
        skip_gain = best_suffix_gain[current + 1] * ~is_chain_start[current + 1]
        should_include[current] = include_gain >= skip_gain - TIE_TOLERANCE
        best_suffix_gain[current] = np.maximum(include_gain, skip_gain)
        next_index[current] = np.where(
            should_include[current], next_disjoint, current + 1
        )
        current = current[~is_chain_start[current]] - 1

    # Forward pass over each chain: reconstruct the solution from those decisions.
    selected = is_singleton.copy()
    current = np.flatnonzero(is_chain_start[:-1] & ~is_singleton)
    while len(current):
        selected[current] = should_include[current]
        current = next_index[current]
        current = current[~is_chain_start[current]]
    return selected
