"""General-purpose column expressions: large literals, score sort keys, deterministic random values and UTC dates."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    floor,
    from_json,
    lit,
    month,
    rint,
    shiftrightunsigned,
    trunc,
    unix_seconds,
    when,
    xxhash64,
)

SECONDS_PER_DAY = 86_400


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call and constant-folded, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def descending_score_key(score: Column | str) -> Column:
    """Return a sort key that puts high scores first, rounded to nine decimals to ignore floating-point noise."""
    return -rint((col(score) if isinstance(score, str) else score) * 1e9)


def deterministic_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the seed, salt and keys to a uniform value in [0, 1).

    Unlike ``rand``, this gives a row the same value after a task retry or repartitioning. Different
    salts produce independent values.
    """
    return shiftrightunsigned(xxhash64(lit(f"{seed}:{salt}"), *keys), 11) / float(
        1 << 53
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_half_year_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC half-year: 1 January or 1 July."""
    utc_date = to_utc_date(timestamp)
    return add_months(
        trunc(utc_date, "year"), when(month(utc_date) > 6, 6).otherwise(0)
    )
