"""Helpers for comparing Spark query results with their DuckDB reference queries."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rolesift.plans import sql
from rolesift.sources.data_folder import SCHEMAS


class DuckDBQueryRunner:
    """Run DuckDB queries over a data folder, materializing each query once as a table of the same name."""

    def __init__(self, folder: str):
        self.folder = folder
        self.connection = duckdb.connect(config={"temp_directory": ""})
        self._computed = set()
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            self.connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> pa.Table:
        """Return an input table or a named query's result as an Arrow table."""
        for query_name in (
            [] if name in SCHEMAS else [*sql.resolve_dependencies(name), name]
        ):
            if query_name not in self._computed:
                self.connection.execute(
                    f"CREATE TABLE {query_name} AS {sql.select(query_name)}"
                )
                self._computed.add(query_name)
        return self.connection.sql(f"SELECT * FROM {name}").arrow().read_all()

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def mapping(self, name: str, key_col: str, value_col: str) -> dict:
        return {row[key_col]: row[value_col] for row in self.rows(name)}


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to nine digits."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert actual_row == expected_row or _close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield the block's Spark metrics. ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` are set on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in {sid for job in jobs for sid in job.stageIds}
    ]
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes_shuffled = sum(stage.shuffleWriteBytes() for stage in stages)


def make_random_postings(
    spark: SparkSession, postings: int, titles: int, length: int, kinds: int
) -> DataFrame:
    """Generate synthetic postings of ``length`` words each, sampled uniformly from ``kinds`` distinct words."""
    word_expr = f"translate(md5(string(pmod(xxhash64(id, place), {kinds}))), '0123456789', 'ghijklmnop')"
    words_expr = f"transform(sequence(1, {length}), place -> {word_expr}) AS words"
    ids_df = spark.range(0, postings, 1, 2)
    return ids_df.selectExpr(
        "id AS posting_id", f"concat('job', id % {titles}) AS title", words_expr
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_map(dtype):
            return f"map<{format_type(dtype.key_type)}, {format_type(dtype.item_type)}>"
        if pa.types.is_list(dtype):
            return f"array<{format_type(dtype.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    key_indices = [
        i for i, column in enumerate(columns) if "double" not in str(column.type)
    ]
    return sorted(
        zip(*(column.to_pylist() for column in columns)),
        key=lambda row: repr([row[i] for i in key_indices]),
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_close, a, b))
    return a == b
