"""Tests that skew-handling operators match standard Spark results and spread hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from rolesift.operators.skew import (
    add_quantile_block,
    deduplicate_by_key,
    lookup,
    add_row_index,
    add_running_totals,
)
from tests.support import get_executed_plan, collect_sorted_tuples


@pytest.fixture
def unmerged(spark):
    """Disable AQE partition coalescing so that small shuffles keep many partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 501) AS key", "id % 7 AS amount"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_matches_standard_join_and_splits_hot_key(
    spark, skewed, no_broadcasts, unmerged, how
):
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS detail")
    joined_df = lookup(skewed, lookup_df, "key", "id", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )
    assert (
        joined_df.filter("key = 0").select(spark_partition_id()).distinct().count() > 2
    )


def test_small_lookup_table_is_broadcast(spark, skewed):
    assert "hashpartitioning" not in get_executed_plan(
        lookup(skewed, spark.range(9).toDF("key"), "key", "id")
    )


def test_streaming_deduplication_drops_duplicates_before_shuffle(
    spark, skewed, tmp_path
):
    skewed.select("key").coalesce(1).write.parquet(f"{tmp_path}/in")
    deduplicated_df = deduplicate_by_key(
        spark.readStream.schema("key bigint").parquet(f"{tmp_path}/in"), "key"
    )
    writer = deduplicated_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    ).trigger(availableNow=True)
    query = writer.start(f"{tmp_path}/out")
    query.awaitTermination()

    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_tuples(skewed.select("key").distinct())
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_row_index_is_consecutive_across_partitions(skewed, unmerged):
    indexed_df, count = add_row_index(skewed, ["key", desc("id")], "place")
    expected = sorted(skewed.collect(), key=lambda row: (row.key, -row.id))
    assert {row.id: row.place for row in indexed_df.collect()} == {
        row.id: index for index, row in enumerate(expected)
    }
    assert count == len(expected)
    assert (
        indexed_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1500
    )


def test_running_totals_match_window_sum_per_key(skewed, unmerged):
    blocked_df = add_quantile_block(skewed, "id", "block")
    expected_df = blocked_df.withColumn(
        "total", F.sum("amount").over(Window.partitionBy("key").orderBy("id"))
    )
    totals_df = add_running_totals(
        blocked_df, "key", "block", "id", total=col("amount")
    )
    assert collect_sorted_tuples(totals_df["id", "total"]) == collect_sorted_tuples(
        expected_df["id", "total"]
    )
    assert blocked_df.groupBy("block").count().agg(F.max("count")).first()[0] < 1500
