"""Parse, clean and merge lexicons: tables of ``word`` and ``freq`` that define the segmenter's vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    get,
    lit,
    regexp_extract_all,
    size,
    some,
    when,
)

VALID_WORD_CONDITION = "word != '' AND freq > 0"
FIELD_PATTERN = r"[^ \t\r\n]+"
POSITIVE_COUNT_PATTERN = r"\A(?!0+\z)[0-9]{1,12}\z"


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Filter to non-empty words with a positive frequency and deduplicate, keeping the highest frequency."""
    return (
        lexicon.filter(VALID_WORD_CONDITION)
        .groupBy("word")
        .agg(F.max("freq").alias("freq"))
    )


def parse_dictionary_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text`` into ``word`` and ``freq``, with a rejection ``reason`` for invalid lines."""
    with_fields = lines.withColumn(
        "fields", regexp_extract_all("line_text", lit(FIELD_PATTERN), 0)
    ).filter(size("fields") > 0)
    word = get("fields", 0)
    raw_freq = get("fields", 1)
    reason = when(size("fields") != 2, "not two fields").when(
        ~raw_freq.rlike(POSITIVE_COUNT_PATTERN), "bad count"
    )
    return with_fields.withColumns(
        {"word": word, "freq": raw_freq.try_cast("bigint"), "reason": reason}
    ).drop("fields")


def aggregate_dictionary_words(parsed_lines: DataFrame) -> DataFrame:
    """Aggregate valid lines by word, returning the maximum ``freq`` and the line count as ``n_lines``."""
    valid_lines = parsed_lines.filter(col("reason").isNull())
    return valid_lines.groupBy("word").agg(
        F.max("freq").alias("freq"), count("*").alias("n_lines")
    )


def upsert_domain_words(base: DataFrame, domain: DataFrame) -> DataFrame:
    """Upsert domain words into a base lexicon. Domain frequencies take precedence; ``origin`` is base, domain or both."""
    combined = base.selectExpr("word", "freq", "false AS is_domain").union(
        domain.selectExpr("word", "freq", "true")
    )
    return (
        combined.filter(VALID_WORD_CONDITION)
        .groupBy("word")
        .agg(
            coalesce(F.max(when(col("is_domain"), col("freq"))), F.max("freq")).alias(
                "freq"
            ),
            when(every("is_domain"), "domain")
            .when(some("is_domain"), "both")
            .otherwise("base")
            .alias("origin"),
        )
    )
