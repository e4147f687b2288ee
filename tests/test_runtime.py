"""Tests for size checks, scratch space and settings validation."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from rolesift.runtime import (
    get_checkpoint_folder,
    collect_if_small,
    new_scratch_folder,
    get_parallelism,
)
from rolesift.settings import Training


def test_table_over_size_limit_is_not_collected(spark):
    assert collect_if_small(spark.range(10), 8).num_rows == 10
    assert collect_if_small(spark.range(10), 2**24) is None


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in new_scratch_folder(spark, "a")
        != new_scratch_folder(spark, "a")
    )


def test_missing_checkpoint_folder_raises_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


@pytest.mark.parametrize(
    ("settings", "tasks"), [({}, 4), ({"spark.sql.shuffle.partitions": "50"}, 50)]
)
def test_local_parallelism_defaults_to_core_count_unless_overridden(settings, tasks):
    local_session = SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="local[4]", defaultParallelism=4),
    )
    assert get_parallelism(local_session) == tasks


@pytest.mark.parametrize(
    "settings",
    [{"penalty": -1}, {"l1_share": 2}, {"train_share": 0}, {"negative_share": 1.5}],
)
def test_invalid_training_settings_raise(settings):
    with pytest.raises(ValueError):
        Training(**settings)
