"""Tests for tokenizer encoding and decoding, checked against the sentencepiece library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from rolesift.llm.queries import TOKENIZER_FILE
from rolesift.llm.tokenizer import Tokenizer
from tests.llm.corpora import make_documents_df, with_conflicting_columns

TEXT_FRAGMENTS = [
    "a",
    "b",
    "the",
    " ",
    "▁",
    "\n",
    "\r",
    "\t",
    ";",
    "-",
    "=",
    "é",
    "中",
    "龘",
    "🚀",
    "\0",
    "<s>",
    "<0x41>",
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__,
    st.sampled_from(TEXT_FRAGMENTS),
    st.sampled_from([1, 1, 1, 2, 3, 15, 17, 150]),
)
TOKEN_IDS = (
    st.sampled_from([0, 1, 2, 35, 259, 28705])
    | st.integers(3, 258)
    | st.integers(0, 31_999)
)


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(
        model_file=str(model_file), add_bos=True, add_eos=True, num_threads=1
    )


@pytest.fixture(scope="module")
def tokenizer(model_file) -> Tokenizer:
    return Tokenizer.load(model_file)


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(REPEATED_FRAGMENTS | st.text(max_size=5), max_size=8).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_sentencepiece(tokenizer, library, texts):
    assert tokenizer.codec.encode(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist() == library.encode(texts)


@settings(max_examples=400, deadline=None, database=None)
@given(lists=st.lists(st.lists(TOKEN_IDS, max_size=6), min_size=1, max_size=6))
def test_decode_matches_sentencepiece(tokenizer, library, lists):
    lists += [[210, 1, 188], [210, 188]]
    assert tokenizer.codec.decode(
        pa.array(lists, pa.list_(pa.int32()))
    ).to_pylist() == list(map(library.decode, lists))


def test_bpe_merges_match_sentencepiece_for_long_words(tokenizer, library):
    rng = random.Random(0)
    texts = [
        "a" * 200_001,
        " " * 50_003,
        "x" + "=" * 7777,
        "ab" * 9001,
        "中文的" * 3000,
    ]
    texts += [
        "".join(rng.choices(letters, k=50_000)) for letters in ("ACGT", "etaoinsh")
    ]
    assert tokenizer.codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_column_round_trip_handles_edge_case_rows(spark, tokenizer, library):
    texts = [None, "", " ", "same", "same", "▁sign", "Größe 🚀\n" * 200_000]
    docs = with_conflicting_columns(make_documents_df(spark, texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    table = (
        docs.select("doc_id", "ids", tokenizer.decode("ids").alias("back"))
        .toArrow()
        .sort_by("doc_id")
    )
    assert table["ids"].to_pylist() == library.encode([text or "" for text in texts])
    assert table["back"].to_pylist() == [
        (text or "").replace("▁", " ") for text in texts
    ]


def test_invalid_utf8_replacement_matches_sentencepiece(spark, tokenizer, library):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61E282FF62' AS string) AS text")
    assert invalid_utf8_df.select(tokenizer.encode("text")).first()[
        0
    ] == library.encode(b"a\xe2\x82\xffb")


def test_decode_treats_null_array_as_empty_and_rejects_invalid_ids(tokenizer):
    assert tokenizer.codec.decode(
        pa.array([None], pa.list_(pa.int32()))
    ).to_pylist() == [""]
    for ids in ([32_000], [-1], [None]):
        with pytest.raises(ValueError, match="vocabulary"):
            tokenizer.codec.decode(pa.array([ids], pa.list_(pa.int32())))


def test_load_rejects_non_bpe_model(model_file, tmp_path):
    # Append synthetic trainer settings that set the model type to unigram.
    (tmp_path / "other.model").write_bytes(
        model_file.read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="model_type=bpe"):
        Tokenizer.load(tmp_path / "other.model")
