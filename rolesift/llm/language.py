"""Compression-based language identification.

Each language has a raw-content zstandard dictionary made of sample text, with no dictionary training. A document
is assigned the language whose dictionary compresses it best, or is undetermined if the runner-up is too close.
Text is normalised to lowercase letters, so markup, digits and case do not bias the result. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, greatest, lit, substring

from rolesift.functions.values import deterministic_uniform
from rolesift.llm.frames import is_sample_candidate
from rolesift.llm.kernels.batches import as_strings, make_arrow_udf
from rolesift.llm.kernels.compression import classify, iter_normalised_passages
from rolesift.operators.skew import top_k_per_group
from rolesift.runtime import checkpoint

DETECTION_FIELDS = {
    "best_lang": "string",
    "margin": "double",
    "score": "double",
    "detected_lang": "string",
}
MIN_EXCERPT_LENGTH = 256


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one compression dictionary per language, ordered by descending frequency."""

    dictionaries: Mapping[str, bytes]
    min_margin: float = 0.02

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        dictionary_bytes: int = 1 << 16,
        texts_per_language: int = 500,
        most_languages: int = 256,
        min_margin: float = 0.02,
        seed: int = 42,
    ) -> LanguageModel:
        """Build the dictionaries from excerpts of at most ``texts_per_language`` documents per ``lang``.

        Rows with a null language or no letters are ignored. Raises ValueError if there are more than
        ``most_languages`` languages, which bounds the data collected to the driver and sent to every task.
        """
        labelled = docs.select("lang", "text").filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        labelled = labelled.withColumn(
            "lot", deterministic_uniform(seed, "dictionary", "text")
        )
        sample_keys = checkpoint(labelled.select("lang", "lot").distinct())
        lang_counts = checkpoint(
            sample_keys.groupBy("lang")
            .count()
            .orderBy(desc("count"), "lang")
            .limit(most_languages + 1)
        )
        languages = [row["lang"] for row in lang_counts.collect()]
        if len(languages) > most_languages:
            raise ValueError(f"There are more than {most_languages} languages.")

        is_candidate = is_sample_candidate(col("lot"), texts_per_language, col("count"))
        candidate_keys = sample_keys.join(broadcast(lang_counts), "lang").filter(
            is_candidate
        )
        selected_keys = top_k_per_group(
            candidate_keys, ["lang"], ["lot"], texts_per_language
        )
        # Use longer excerpts for languages with few texts.
        length = greatest(
            lit(MIN_EXCERPT_LENGTH), lit(2 * dictionary_bytes) / col("count")
        ).cast("int")
        start = greatest(lit(1), (F.length("text") - length) / 2).cast("int")
        excerpts = labelled.join(broadcast(selected_keys), ["lang", "lot"])
        excerpts = excerpts.select(
            "lang", "lot", substring("text", start, length).alias("text")
        ).distinct()
        sample = excerpts.toArrow().sort_by("lot")

        passages_by_lang = {lang: [] for lang in languages}
        sample_langs = sample["lang"].to_pylist()
        for row, passage in iter_normalised_passages(as_strings(sample["text"])):
            passages_by_lang[sample_langs[row]].append(passage)
        return cls(
            {
                lang: b"".join(parts)[:dictionary_bytes]
                for lang, parts in passages_by_lang.items()
            },
            min_margin,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace four language detection columns, computed from each row's full ``text``.

        ``best_lang`` is the language that compresses it best, with ties going to the more frequent language.
        ``margin`` is the size reduction relative to the runner-up, and ``score`` is a confidence from 0 to 1.
        ``detected_lang`` is ``best_lang``, or ``und`` if the margin is below ``min_margin``. Null texts and texts
        without letters get ``und`` with score 0, as do all texts if the model has no languages. Duplicate rows get
        identical results, and empty input returns no rows.
        """
        classify_batch = partial(
            classify, dictionaries=dict(self.dictionaries), min_margin=self.min_margin
        )
        prediction = make_arrow_udf(
            classify_batch,
            ", ".join(f"{name} {dtype}" for name, dtype in DETECTION_FIELDS.items()),
        )("text")
        return docs.withColumns({name: prediction[name] for name in DETECTION_FIELDS})
