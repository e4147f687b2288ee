"""Classify HTML leaf blocks as main text or boilerplate, based on BoilerNet (Leonhardt et al., 2020)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa

from rolesift.llm.kernels.batches import as_strings, offsets
from rolesift.llm.kernels.html_leaves import HEADING_TAGS, Page
from rolesift.llm.kernels.lstm import WORD_HASH_BITS, BiLstmNetwork, SequenceBatch
from rolesift.llm.kernels.passages import (
    PUNCTUATION_CHARACTERS,
    iter_passage_batches,
    slots,
)

MAX_PATH_NAMES = 256
LAYOUT_FEATURE_COUNT = 14
# An article is the smallest element containing its headline, this many characters after it, and any outer <article>.
OPENING_CHARACTERS = 80
BATCH_PAGES = 32
UNLABELLED = -1


@dataclass(frozen=True)
class BlockLabeller:
    """A BiLSTM block classifier with a vocabulary that maps DOM path tags and class tokens to feature bits."""

    name_bits: dict[str, int]
    network: BiLstmNetwork

    @classmethod
    def fit(
        cls, examples: list[tuple[Page, list[int]]], steps: int, seed: int
    ) -> BlockLabeller:
        """Train on pages with one label per leaf: 1 for main text, 0 for boilerplate, or ``UNLABELLED``."""
        examples = sorted(
            (example for example in examples if example[1]),
            key=lambda example: len(example[1]),
        )
        name_counts = Counter(
            name for page, _ in examples for name in _collect_element_names(page)
        )
        names = sorted(name_counts, key=lambda name: (-name_counts[name], name))[
            :MAX_PATH_NAMES
        ]
        rng = np.random.default_rng(seed)
        labeller = cls(
            {name: 1 << bit for bit, name in enumerate(names)},
            BiLstmNetwork(MAX_PATH_NAMES + LAYOUT_FEATURE_COUNT, rng),
        )
        batches = []
        for start in range(0, len(examples), BATCH_PAGES):
            pages, labels = zip(*examples[start : start + BATCH_PAGES])
            labels = np.concatenate(labels)
            batches.append(
                (
                    labeller.sequences(pages),
                    labels,
                    (labels != UNLABELLED) / len(labels),
                )
            )
        labeller.network.fit(batches, steps, rng)
        return labeller

    def main_texts(self, html_docs: pa.Array) -> pa.Array:
        """Extract the blocks classified as main text from each page, one block per line."""
        pages = [Page(html) for html in as_strings(html_docs)]
        batch = self.sequences(pages)
        is_main = np.split(self.network.logits(batch) > 0, offsets(batch.sizes)[1:-1])
        texts = [
            "\n".join(leaf.text for leaf in compress(page.leaves, mask))
            for page, mask in zip(pages, is_main)
        ]
        return pa.array(texts, pa.string())

    def sequences(self, pages: list[Page]) -> SequenceBatch:
        """Encode each leaf as its DOM path names, layout features and hashed words."""
        texts = [leaf.text for page in pages for leaf in page.leaves]
        paths = np.unpackbits(
            np.frombuffer(b"".join(map(self._paths, pages)), np.uint8)
        ).reshape(-1, MAX_PATH_NAMES)
        layout = np.array(
            [row for page in pages for row in _extract_layout_features(page)]
        ).reshape(-1, LAYOUT_FEATURE_COUNT)
        word_counts = np.zeros(len(texts), np.int64)
        word_ids = [np.zeros(0, np.int16)]
        for batch in iter_passage_batches(texts):
            starts, ends, passage_indices = batch.words()
            word_counts += np.bincount(
                batch.rows[passage_indices], minlength=len(texts)
            )
            word_ids.append(
                slots(batch.hashes(starts, ends), 0, WORD_HASH_BITS).astype(np.int16)
            )
        sizes = np.array([len(page.leaves) for page in pages])
        return SequenceBatch(
            sizes,
            np.hstack([paths, layout], dtype=np.float16),
            word_counts,
            np.concatenate(word_ids),
        )

    def _paths(self, page: Page) -> bytes:
        bits, paths = self.name_bits, [0]
        for element, names in zip(page.elements[1:], _path_names(page)[1:]):
            paths.append(
                paths[element.parent] | sum(bits.get(name, 0) for name in names)
            )
        leaf_paths = (
            paths[leaf.element] | bits.get(f">{page.elements[leaf.element].tag}", 0)
            for leaf in page.leaves
        )
        return b"".join(path.to_bytes(MAX_PATH_NAMES // 8) for path in leaf_paths)


def _collect_element_names(page: Page) -> set[str]:
    """Return a page's element names, plus the tag that directly contains each leaf, prefixed with ``>``."""
    return {f">{page.elements[leaf.element].tag}" for leaf in page.leaves}.union(
        *_path_names(page)
    )


def _path_names(page: Page) -> list[set[str]]:
    """Return each element's names, prefixed with ``*`` if it contains a headline and most of the text.

    This distinguishes, for example, a form that wraps the whole page from a form within the page.
    """
    char_counts = _count_non_link_chars(page)
    headline_counts = _sum_by_element(
        page, [page.elements[leaf.element].tag == "h1" for leaf in page.leaves]
    )
    return [
        (
            {f"*{name}" for name in element.names}
            if has_headline and chars > char_counts[0] / 2
            else set(element.names)
        )
        for element, has_headline, chars in zip(
            page.elements, headline_counts, char_counts
        )
    ]


def _count_non_link_chars(page: Page) -> list[float]:
    """Count the non-link characters in each element's subtree."""
    return _sum_by_element(
        page, [len(leaf.text) * (1 - leaf.linked) + 1 for leaf in page.leaves]
    )


def _sum_by_element(page: Page, leaf_values: list[float]) -> list[float]:
    """Sum the leaf values over each element's subtree."""
    totals = [0.0] * len(page.elements)
    for leaf, value in zip(page.leaves, leaf_values):
        totals[leaf.element] += value
    for index in range(len(totals) - 1, 0, -1):
        totals[page.elements[index].parent] += totals[index]
    return totals


def _extract_layout_features(page: Page) -> list[tuple[float, ...]]:
    """Compute each leaf's text and link features, depth changes, ancestor text ratios and article position."""
    elements = page.elements
    char_counts = _count_non_link_chars(page)
    features = []
    for leaf, next_fork, flags in zip(
        page.leaves,
        [leaf.fork for leaf in page.leaves[1:]] + [0],
        _iter_article_position_flags(page),
    ):
        element = elements[leaf.element]
        levels_down = element.depth - leaf.fork
        levels_up = element.depth - next_fork
        text_features = (
            min(len(leaf.text), 1000) ** 0.25 / 3,
            leaf.linked,
            leaf.text[-1] in PUNCTUATION_CHARACTERS,
            leaf.text == page.title,
        )
        depth_features = (
            levels_down > 1,
            min(levels_down, 5) / 4,
            levels_up > 1,
            min(levels_up, 5) / 4,
        )
        text_ratios = [
            char_counts[i] / char_counts[0]
            for i in (leaf.element, element.parent, elements[element.parent].parent)
        ]
        features.append((1, *text_features, *depth_features, *text_ratios, *flags))
    return features


def _iter_article_position_flags(page: Page) -> Iterator[tuple[bool, bool]]:
    """Yield whether each leaf is inside the most recent headline's article, and whether it comes after it."""
    article_depths = [0]
    for element in page.elements[1:]:
        article_depths.append(
            element.depth
            if element.tag == "article"
            else article_depths[element.parent]
        )
    in_article = False
    after_article = False
    depth = 0
    char_count = 0
    for leaf in page.leaves:
        element = page.elements[leaf.element]
        if element.tag == "h1" or (
            element.tag in HEADING_TAGS and leaf.text == page.title
        ):
            in_article = True
            after_article = False
            depth = article_depths[leaf.element] or element.depth
            char_count = 0
        elif char_count < OPENING_CHARACTERS:
            depth = min(depth, leaf.fork)
            char_count = char_count + len(leaf.text)
        elif leaf.fork < depth:
            in_article, after_article = False, True
        yield in_article, after_article
