"""Tests for the join inputs used to encode each posting against its own title's keywords."""

from __future__ import annotations

import pytest

from rolesift.operators import encoding
from rolesift.plans.catalog import QUERIES
from tests.support import assert_tables_equal


@pytest.mark.parametrize("name", ["export_training_lines", "own_keyword_features"])
def test_words_and_keywords_are_integer_encoded_before_join(
    spark, awkward, monkeypatch, name
):
    join_input_types = []
    original_lookup = encoding.lookup

    def spy_lookup(df, lookup_df, *args):
        join_input_types.append(
            (dict(df.dtypes)["words"], dict(lookup_df.dtypes)["keywords"])
        )
        return original_lookup(df, lookup_df, *args)

    monkeypatch.setattr(encoding, "lookup", spy_lookup)
    monkeypatch.setattr("rolesift.operators.skew.fits_broadcast", lambda _: False)
    assert_tables_equal(QUERIES[name](spark, awkward.folder), awkward.table(name))
    assert join_input_types == [("array<int>", "array<int>")]
