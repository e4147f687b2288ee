"""Exact deduplication by progressive refinement, using only DataFrame operations.

Texts are grouped by length, then by prefix hash, and only those that match on both are normalised and hashed in
full. Each stage passes its duplicate keys to the next as a fixed-size bitmap, so candidates are found without
shuffling any text. A false positive from a bit collision only causes extra work in the next stage.
Texts are equal when they are identical after lower-casing A to Z; null is treated as empty.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from rolesift.llm.frames import skew_join_groups, unique_column_name, null_to_empty
from rolesift.operators.skew import first_row_per_group
from rolesift.runtime import checkpoint

PREFIX_CHARACTERS = 256
# Maximum size of a broadcast bitmap, with one 64-bit word per row.
BITMAP_WORDS = 1 << 21


def normalise_text(text: Column) -> Column:
    """Lower-case only A to Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the normalised text."""
    return sha2(normalise_text(text), 256)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Annotate each row of ``docs`` (``doc_id``, ``text``) with its duplicate group, dropping only ``text``.

    Adds or replaces ``keep_id`` (the largest id among equal texts), ``group_size`` and ``kept``. Repeated rows
    are counted separately and get the same result. ``keep_id`` is null only if every id in the group is null.
    Empty input returns no rows.
    """
    digest_col = unique_column_name(docs, "digest")
    hashed = checkpoint(
        _add_candidate_digests(
            docs.drop("keep_id", "group_size", "kept"), digest_col
        ).drop("text")
    )
    candidates = hashed.filter(col(digest_col).isNotNull())
    groups = candidates.groupBy(digest_col).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singleton_cols = {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    singletons = hashed.filter(col(digest_col).isNull()).withColumns(singleton_cols)
    annotated = singletons.unionByName(
        skew_join_groups(candidates, checkpoint(groups), digest_col)
    )
    return annotated.drop(digest_col).withColumn(
        "kept", col("doc_id").eqNullSafe(col("keep_id"))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ``doc_id`` and all its columns.

    Only duplicate candidates are shuffled, and at most one row per text from each input partition.
    """
    hashed = _add_candidate_digests(
        docs.select("doc_id", "text", struct("*").alias("row")), "digest"
    )
    deduplicated = first_row_per_group(
        hashed.filter("digest IS NOT NULL"), ["digest"], [desc("doc_id")]
    )
    return hashed.filter("digest IS NULL").unionByName(deduplicated).select("row.*")


def _add_candidate_digests(docs: DataFrame, name: str) -> DataFrame:
    """Add a column with the digest of each duplicate candidate, and null for texts known to be unique."""
    text = null_to_empty()
    length_hash = xxhash64(octet_length(text))
    prefix_hash = xxhash64(
        length_hash, normalise_text(substring(text, 1, PREFIX_CHARACTERS))
    )
    hashes = checkpoint(
        docs.select(length_hash.alias("length"), prefix_hash.alias("beginning"))
    )
    same_length = _add_column_for_duplicate_keys(
        hashes, col("length"), hashes.select("length"), "key", col("beginning")
    )
    return _add_column_for_duplicate_keys(
        docs,
        prefix_hash,
        same_length.select("key").dropna(),
        name,
        unhex(text_digest(text)),
    )


def _add_column_for_duplicate_keys(
    df: DataFrame, key: Column, all_keys: DataFrame, name: str, value: Column
) -> DataFrame:
    """Compute ``value`` for rows whose hashed ``key`` is duplicated in ``all_keys``. False positives are possible."""

    def locate_bit(key_hash: Column) -> tuple[Column, Column]:
        mask = call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftrightunsigned(key_hash, 58).cast("int"),
        )
        return pmod(key_hash, lit(BITMAP_WORDS)), mask

    word_col = unique_column_name(df, "bitmap_word")
    bits_col = unique_column_name(df, "bitmap_bits")
    (build_word, build_mask), (probe_word, probe_mask) = locate_bit(
        col("key")
    ), locate_bit(key)
    duplicate_keys = all_keys.toDF("key").groupBy("key").count().filter("count > 1")
    bitmap = duplicate_keys.groupBy(build_word.alias(word_col)).agg(
        bit_or(build_mask).alias(bits_col)
    )
    joined = df.join(broadcast(checkpoint(bitmap)), probe_word == col(word_col), "left")
    return joined.withColumn(
        name, when(col(bits_col).bitwiseAND(probe_mask) != 0, value)
    ).drop(word_col, bits_col)
