"""Tests for segmentation against a brute-force reference, and for the lexicon operators it relies on."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size

from rolesift.functions.text import (
    BLOCKED_CHARACTERS,
    format_keyword_list,
    is_word,
    parse_keyword_list,
)
from rolesift.kernels import word_lattice
from rolesift.operators.lexicon import upsert_domain_words
from rolesift.operators.lexicon_mining import discover_words, refit_counts
from rolesift.operators.segmentation import Segmenter
from tests import brute_force
from tests.support import get_executed_plan, collect_sorted_tuples

LEXICON = {
    "产品": 50,
    "经理": 30,
    "需求": 40,
    "分析": 40,
    "研究": 30,
    "研究生": 10,
    "生命": 20,
    "C++": 5,
}
ALPHABET = "甲乙𠯄a1+\n"


def cut(texts: list[str], lexicon: dict[str, int]) -> list[list[str]]:
    freqs = np.array(list(lexicon.values()))
    trie = word_lattice.build_trie(pa.array(lexicon, pa.string()), freqs, freqs.sum())
    return word_lattice.segment_strings(
        pa.array(["skipped", *texts], pa.string())[1:], trie
    ).to_pylist()


def make_lexicon_df(spark, word_freqs: dict[str, int]):
    return spark.createDataFrame(list(word_freqs.items()), "word string, freq bigint")


@pytest.mark.parametrize(
    ("text", "tokens"),
    [
        ("产品经理需求分析", ["产品", "经理", "需求", "分析"]),
        ("研究生命", ["研究", "生命"]),
        ("用SQL分析", ["用", "SQL", "分析"]),
        ("C++和VC++", ["C++", "和", "VC", "+", "+"]),
        ("", []),
    ],
)
def test_segments_known_examples(text, tokens):
    assert cut([text], LEXICON) == [tokens]


def test_tie_break_prefers_longer_first_token():
    assert cut(["甲乙丙"], {"乙丙": 5, "甲乙": 5}) == [["甲乙", "丙"]]
    assert cut(["甲乙"], {"甲": 4, "乙": 4, "甲乙": 1, "丙": 7}) == [["甲乙"]]
    assert cut(["甲乙"], {"甲": 4, "乙": 4, "甲乙": 1, "丙": 6}) == [["甲", "乙"]]


@settings(max_examples=600, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(ALPHABET, max_size=9) | st.text("甲乙", max_size=9), max_size=5
    ),
    lexicon=st.dictionaries(
        st.text(ALPHABET, min_size=1, max_size=3)
        | st.text("甲乙", min_size=1, max_size=4),
        st.sampled_from([1, 2, 4, 8, 1000]),
        max_size=15,
    ),
)
def test_segmentation_matches_brute_force(texts, lexicon):
    assert cut(texts, lexicon) == [
        brute_force.best_segmentation(text, lexicon) for text in texts
    ]


def test_segments_long_texts_and_overlap_chains_without_truncation():
    texts = ["甲" * 20_001, "产品，" * 200_000, "经理"]
    assert cut(texts, {"甲甲": 9, **LEXICON}) == [
        ["甲甲"] * 10_000 + ["甲"],
        ["产品", "，"] * 200_000,
        ["经理"],
    ]


def test_segmenter_word_filter_matches_is_word(spark):
    valid_texts = ["Java", "对", "？", "=", "`", "~", "\t", "\n", "\xa0", "🚀"]
    invalid_texts = [*BLOCKED_CHARACTERS, "C++", "3D", " ", "", None]
    texts_df = spark.createDataFrame(
        [(text,) for text in valid_texts + invalid_texts], "text string"
    )
    segmenter = Segmenter(make_lexicon_df(spark, LEXICON))
    rows = segmenter.words(segmenter.tokens(texts_df, "text"), "text")
    rows = rows.withColumn("filtered", F.filter("tokens", is_word)).collect()
    assert len(set(BLOCKED_CHARACTERS)) == 52
    assert (
        [word for row in rows for word in row.words]
        == [word for row in rows for word in row.filtered]
        == valid_texts
    )


def test_filter_on_words_evaluates_segmentation_udf_once(spark):
    words_df = Segmenter(make_lexicon_df(spark, LEXICON)).words(
        spark.createDataFrame([("产品",)], "text string"), "text"
    )
    plan = get_executed_plan(
        words_df.filter(size("words") > 0).select(explode("words"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_invalid_utf8_becomes_replacement_character(spark):
    invalid_df = spark.sql("SELECT concat('产品', CAST(X'FF' AS string)) AS text")
    assert Segmenter(make_lexicon_df(spark, LEXICON)).tokens(
        invalid_df, "text"
    ).first().tokens == ["产品", "\ufffd"]


def test_domain_terms_are_not_split_and_do_not_affect_other_segmenters(spark):
    base_df = make_lexicon_df(spark, LEXICON)
    domain_df = make_lexicon_df(spark, {"产品经理": 20, "经理": 1})
    text_df = spark.createDataFrame([("产品经理",)], "text string")
    base_segmenter = Segmenter(base_df)
    merged_df = upsert_domain_words(base_df, domain_df)
    assert Segmenter(merged_df).tokens(text_df, "text").first().tokens == ["产品经理"]
    assert base_segmenter.tokens(text_df, "text").first().tokens == ["产品", "经理"]
    assert collect_sorted_tuples(
        upsert_domain_words(merged_df, domain_df).drop("origin")
    ) == collect_sorted_tuples(merged_df.drop("origin"))


def test_refit_counts_returns_lexicon_with_corpus_frequencies(spark):
    texts_df = spark.createDataFrame([("乙丙",)] * 20 + [("甲乙丙",)], "text string")
    refitted_df = refit_counts(
        texts_df, "text", make_lexicon_df(spark, {"甲乙": 9, "乙丙": 3, "丁": 70})
    )
    assert collect_sorted_tuples(refitted_df) == [
        ("丁", 1, 70),
        ("乙丙", 22, 3),
        ("甲乙", 1, 9),
    ]
    assert Segmenter(refitted_df).tokens(texts_df, "text").collect()[-1].tokens == [
        "甲",
        "乙丙",
    ]


def test_discover_words_recovers_held_out_words(spark):
    # Build a synthetic language of 600 words and a few single-character particles.
    rng = random.Random(3)
    chars = [chr(0x4E00 + offset) for offset in range(900)]
    words = list(
        {
            "".join(rng.choices(chars[5:], k=rng.choice([2, 2, 3, 4]))): None
            for _ in range(600)
        }
    )
    words = [
        "".join(rng.choices(chars[5:], k=length)) for length in range(5, 20)
    ] + words
    ground_truth = [rng.choices(chars[:5] * 30 + words, k=20) for _ in range(800)]
    held_out = set(words[:55])
    known_freqs = {word: 20 for word in words[55:]} | {char: 600 for char in chars[:5]}
    lexicon_df = make_lexicon_df(spark, known_freqs)
    texts_df = spark.createDataFrame(
        [("".join(tokens),) for tokens in ground_truth], "text string"
    )

    discovered = dict(discover_words(texts_df, "text", lexicon_df).collect())
    segmentations = [
        row.tokens
        for row in Segmenter(make_lexicon_df(spark, known_freqs | discovered))
        .tokens(texts_df, "text")
        .collect()
    ]
    assert held_out <= discovered.keys() and len(held_out) >= 0.9 * len(discovered)
    assert discovered.keys().isdisjoint(known_freqs) and discovered.keys() <= {
        token for tokens in segmentations for token in tokens
    }
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(segmentations, ground_truth)
            ]
        )
        > 0.95
    )


def test_keyword_list_round_trips_through_format_and_parse(spark):
    keywords_df = spark.createDataFrame(
        [(["产品", "C++", "="],)], "keywords array<string>"
    )
    formatted = format_keyword_list("keywords")
    assert collect_sorted_tuples(
        keywords_df.select(formatted, parse_keyword_list(formatted))
    ) == [("'产品', 'C++', '='", ["产品", "C++", "="])]
