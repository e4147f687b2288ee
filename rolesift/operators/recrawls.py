"""Upserts of re-crawled postings into the posting store.

The store keeps the latest version of every posting. Withdrawn postings are retained as tombstones, so a
late-arriving older version cannot restore them in a subsequent merge.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when

from rolesift.operators.skew import first_row_per_group
from rolesift.runtime import broadcast_if_small, checkpoint


@dataclass(frozen=True)
class PostingStore:
    """Postings stored as a large base snapshot and a small delta. A merge rewrites only the delta.

    Attributes:
        base: one version per posting, as of the first crawl or the last compaction.
        changes: the latest version of each posting upserted since then; ``None`` if no merge has run since.
    """

    base: DataFrame
    changes: DataFrame | None = None

    @classmethod
    def from_first_crawl(cls, postings: DataFrame) -> PostingStore:
        """Create a store from postings with unique IDs, adding ``recrawl_id``, ``withdrawn`` and ``origin``."""
        metadata_columns = {
            "recrawl_id": lit(None).cast("bigint"),
            "withdrawn": lit(False),
            "origin": lit("kept"),
        }
        return cls(postings.withColumns(metadata_columns))

    @cached_property
    def versions(self) -> DataFrame:
        """The latest version of every posting."""
        return self.base if self.changes is None else _upsert(self.base, self.changes)

    def compacted(self) -> PostingStore:
        """Return an equivalent store with the changes merged into the base."""
        return PostingStore(self.versions)

    def merge(self, recrawls: DataFrame) -> MergeResult:
        """Upsert re-crawls, which may arrive out of order and contain duplicates.

        The version with the latest ``crawled_at`` is kept. On a tie, a re-crawl takes precedence over the first crawl,
        and a higher ``recrawl_id`` over a lower one. The comparison reads only IDs and timestamps from the store.
        """
        latest = checkpoint(
            first_row_per_group(
                recrawls, ["posting_id"], [desc("crawled_at"), desc("recrawl_id")]
            )
        )
        matched = self.versions.join(
            _select_posting_ids(latest), "posting_id", "left_semi"
        )

        version = struct("crawled_at", "recrawl_id")
        existing = matched.select("posting_id", "origin", version.alias("held"))
        upserts = latest.join(existing, "posting_id", "left").filter(
            col("held").isNull() | (version > col("held"))
        )
        origin = when(col("origin").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        added = checkpoint(
            upserts.withColumn("origin", origin).select(*self.base.columns)
        )

        changes = added if self.changes is None else _upsert(self.changes, added)
        return MergeResult(
            PostingStore(self.base, changes),
            added,
            matched.join(added, "posting_id", "left_semi"),
        )


class MergeResult(NamedTuple):
    """The updated store, the versions added to it, and the versions they replaced."""

    store: PostingStore
    added: DataFrame
    replaced: DataFrame


def get_active_postings(versions: DataFrame) -> DataFrame:
    """Return the versions that are not withdrawn, with their ``origin``: kept, updated or inserted."""
    return versions.filter(~col("withdrawn")).drop("recrawl_id", "withdrawn")


def _upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
    return target.join(
        _select_posting_ids(updates), "posting_id", "left_anti"
    ).unionByName(updates)


def _select_posting_ids(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df.select("posting_id"))
