"""Extract the main text of web pages with a recurrent block labeller.

Each page is split into leaf blocks. A bidirectional LSTM reads their tag paths and hashed words in page order, so
each block is classified with the whole page as context. The model is trained on a bounded sample and serialised
with each task (about 400 kB). Extraction requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length

from rolesift.llm.frames import sample_rows
from rolesift.llm.kernels.batches import as_strings, make_arrow_udf
from rolesift.llm.kernels.block_labeller import BlockLabeller
from rolesift.llm.kernels.html_leaves import Page
from rolesift.llm.page_labels import (
    collect_filler_words,
    labels_from_markup,
    generate_synthetic_page,
)

# Training weight of a real corpus page relative to a synthetic page.
REAL_PAGE_WEIGHT = 3


@dataclass(frozen=True)
class MainTextModel:
    """Per-page main text extractor. Duplicate rows get identical results, and empty input returns no rows."""

    labeller: BlockLabeller

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        label_col: str | None = None,
        sample_size: int = 200,
        max_page_bytes: int = 200_000,
        layouts: int = 2500,
        steps: int = 600,
        seed: int = 42,
    ) -> MainTextModel:
        """Train on up to ``sample_size`` rows of ``pages`` (``page_id``, ``html``) plus ``layouts`` synthetic pages.

        Synthetic pages reuse the sampled text. ``label_col`` optionally names a column with the ground-truth main
        text, one block per line. Where it is missing, labels are inferred from the markup. Pages larger than
        ``max_page_bytes`` are excluded from the sample.
        """
        ground_truth = col(label_col) if label_col else lit(None).cast("string")
        candidates = pages.select("page_id", "html", ground_truth.alias("answer"))
        candidates = candidates.filter(octet_length("html") <= max_page_bytes)
        sample = sample_rows(
            candidates, "page_id", sample_size, seed, pages.count()
        ).toArrow()

        examples = []
        for page, text in zip(
            map(Page, as_strings(sample["html"])), sample["answer"].to_pylist()
        ):
            lines = set() if text is None else set(text.split("\n"))
            labels = [int(leaf.text in lines) for leaf in page.leaves]
            examples.append(
                (page, labels_from_markup(page) if text is None else labels)
            )
        words = collect_filler_words([page for page, _ in examples])
        synthetic_examples = [
            generate_synthetic_page(words, f"{seed}:{index}")
            for index in range(layouts)
        ]
        return cls(
            BlockLabeller.fit(
                examples * REAL_PAGE_WEIGHT + synthetic_examples, steps, seed
            )
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace ``text`` with the main content of ``html``, one block per line in page order.

        Character references are decoded, and whitespace within a block is collapsed to one space. A single ``<br>``
        counts as whitespace, and two in a row end the block. Pages are parsed in full regardless of length, nesting
        depth or malformed markup. The text is empty if ``html`` is null or has no main content.
        """
        return pages.withColumn(
            "text", make_arrow_udf(self.labeller.main_texts, "string")("html")
        )
