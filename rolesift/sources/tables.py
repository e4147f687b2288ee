"""Versioned Parquet tables that are never overwritten in place.

Every write goes to a new subfolder and is committed by an entry in the table's log. Readers use the latest entry.
A failed job therefore leaves the previous version readable, reruns add no duplicate rows, and a job may read the
table it replaces. Log entries are numbered consecutively, so the latest can be found without a directory listing.
A table should have only one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rolesift.runtime import write_parquet
from rolesift.sources import files

log = logging.getLogger(__name__)


class TableVersion(NamedTuple):
    """A committed write: its log index (``place``), writer-assigned ``number`` and parent index (``builds_on``)."""

    place: int
    number: int
    builds_on: int | None
    folder: str

    @property
    def whole(self) -> bool:
        """Whether this version is a full snapshot rather than a delta on top of earlier versions."""
        return self.builds_on is None


def latest_version(spark: SparkSession, path: str) -> TableVersion | None:
    """Return the latest committed version, or ``None`` if there is none."""

    def is_missing(log_index: int) -> bool:
        return not files.exists(spark, _log_entry_path(path, log_index))

    upper_bound = 0
    while not is_missing(upper_bound):
        upper_bound = 2 * upper_bound + 1
    return _read_version(
        spark,
        path,
        bisect_left(range(upper_bound), True, (upper_bound + 1) // 2, key=is_missing)
        - 1,
    )


def live_versions(spark: SparkSession, path: str) -> list[TableVersion]:
    """Return the versions that readers may need: the latest, followed by its ancestors."""
    versions = []
    version = latest_version(spark, path)
    while version:
        versions.append(version)
        version = (
            None if version.whole else _read_version(spark, path, version.builds_on)
        )
    return versions


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of committed versions that new readers no longer need. Cleanup is left to the table owner."""
    live_indices = {version.place for version in live_versions(spark, path)}
    superseded = (
        _read_version(spark, path, i)
        for i in reversed(range(max(live_indices, default=0)))
        if i not in live_indices
    )
    return [
        version.folder for version in superseded if files.exists(spark, version.folder)
    ]


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest version, or ``path`` itself if the table is unversioned."""
    latest = latest_version(spark, path)
    if latest and not latest.whole:
        raise ValueError(
            f"{path} is updated in parts; read it with the reader of the job that keeps it."
        )
    return latest.folder if latest else path


@contextmanager
def new_version(
    spark: SparkSession,
    path: str,
    number: int | None = None,
    whole: bool = True,
    builds_on: TableVersion | None = None,
) -> Iterator[str]:
    """Yield the folder for a new version, and commit it only if the block exits without an error.

    A delta's parent is the latest version, unless ``builds_on`` specifies an older one, superseding those in between.
    """
    latest = latest_version(spark, path)
    log_index = latest.place + 1 if latest else 0
    parent_index = None if whole else builds_on.place if builds_on else log_index - 1
    name = f"v{log_index:010d}-{'whole' if whole else 'changes'}-{uuid.uuid4().hex[:8]}"
    yield f"{path}/{name}"
    temp_path = f"{path}/_log/{name}.draft"
    files.write_json(
        spark,
        temp_path,
        {
            "number": log_index if number is None else number,
            "builds_on": parent_index,
            "name": name,
        },
    )
    files.rename(spark, temp_path, _log_entry_path(path, log_index))
    log.info("Wrote %s/%s", path, name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new snapshot of the table at ``path``, and return a DataFrame over the written files."""
    with new_version(df.sparkSession, path) as folder:
        return write_parquet(df, folder)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table written by ``write_table``, or plain Parquet files."""
    return spark.read.load(current_folder(spark, path), "parquet", schema)


def _log_entry_path(path: str, log_index: int) -> str:
    return f"{path}/_log/{log_index:010d}.json"


def _read_version(
    spark: SparkSession, path: str, log_index: int
) -> TableVersion | None:
    if log_index < 0:
        return None
    entry = files.read_json(spark, _log_entry_path(path, log_index))
    return TableVersion(
        log_index, entry["number"], entry["builds_on"], f"{path}/{entry['name']}"
    )
