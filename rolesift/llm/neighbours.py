"""Approximate nearest neighbour search by cosine similarity, using an IVF index with adaptive dimension scanning.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and split into
equal-sized shards, which packs small lists together and spreads a skewed list over many tasks. Queries are shuffled
to the shards of the lists they probe, in blocks of bounded size, so neither side is broadcast. The number of lists
to probe is calibrated against a brute-force search of all indexed rows.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    pmod,
    xxhash64,
)

from rolesift.functions.values import array_literal
from rolesift.llm.frames import sample_rows
from rolesift.llm.kernels.batches import make_arrow_udf, offsets
from rolesift.llm.kernels.dimension_scan import (
    IvfCentroids,
    Scanner,
    Vectors,
    compare_all,
)
from rolesift.operators.skew import lookup, top_k_per_group
from rolesift.runtime import (
    checkpoint,
    create_local_df,
    materialize_to_parquet,
    get_parallelism,
)
from rolesift.sources import files
from rolesift.sources.tables import current_folder, new_version

NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"
IVF_LIST_SCHEMA = "list int, size bigint, centre array<float>"
TILE_KEYS = ["shard", "block"]
SAMPLE_PER_LIST = 16
SMALLEST_SHARD = 2048
# Approximate limit on vector components per task, applied separately to indexed vectors and queries.
TASK_VALUES = 1 << 21


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. Centroids are fitted on up to ``sample_size`` vectors; recall is measured on ``test_queries``."""

    k: int = 5
    target_recall: float = 0.98
    sample_size: int = 32_768
    test_queries: int = 200
    block_dimensions: int = 16
    caution: float = 2.1
    seed: int = 42


@dataclass(frozen=True)
class VectorIndex:
    """IVF index holding the indexed rows (``vec_id``, ``embedding``, ``list``), list ``sizes`` and probe count.

    A row is excluded, both as a query and as a candidate, if its id is null or its vector is null, all zeros, has a
    null or non-finite component, or does not have the most common dimension. Other columns are ignored.
    """

    rows: DataFrame
    lists: IvfCentroids
    sizes: np.ndarray
    probes: int
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Index the valid rows of ``vectors`` (``vec_id``, ``embedding``). An empty index returns no neighbours."""
        valid_df = _filter_valid_vectors(vectors)
        dimension_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        dimensions, row_count = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_df = valid_df.filter(F.size("embedding") == dimensions)

        sample = sample_rows(
            valid_df, "vec_id", settings.sample_size, settings.seed, row_count
        ).toArrow()
        unit_vectors = (
            Vectors(sample["embedding"], dimensions).units()
            if len(sample)
            else np.ones((1, dimensions))
        )
        centroids = IvfCentroids.fit(
            unit_vectors,
            max(min(math.isqrt(row_count), len(sample) // SAMPLE_PER_LIST), 1),
        )
        rows = materialize_to_parquet(
            valid_df.withColumn(
                "list", make_arrow_udf(centroids.assign, "int")("embedding")
            )
        )
        sizes = np.zeros(len(centroids.centres), np.int64)
        for list_id, size in rows.groupBy("list").count().collect():
            sizes[list_id] = size
        index = cls(rows, centroids, sizes, len(sizes), settings)
        return replace(index, probes=index._probes_needed())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load the latest index saved at ``path``. It returns the same results as the original."""
        folder = current_folder(spark, path)
        manifest = files.read_json(spark, f"{folder}/index.json")
        lists = spark.read.parquet(f"{folder}/lists").toArrow().sort_by("list")
        centroids = (
            lists["centre"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(lists), -1)
        )
        rows = spark.read.parquet(f"{folder}/rows")
        settings = IndexSettings(**manifest["settings"])
        return cls(
            rows,
            IvfCentroids(centroids),
            lists["size"].to_numpy(),
            manifest["probes"],
            settings,
        )

    def save(self, path: str) -> None:
        """Save the index to ``path``. It supersedes any previous version only once the write completes."""
        spark = self.rows.sparkSession
        lists = list(
            zip(
                range(len(self.sizes)), self.sizes.tolist(), self.lists.centres.tolist()
            )
        )
        with new_version(spark, path) as folder:
            self.rows.write.parquet(f"{folder}/rows")
            create_local_df(spark, lists, IVF_LIST_SCHEMA).write.parquet(
                f"{folder}/lists"
            )
            files.write_json(
                spark,
                f"{folder}/index.json",
                {"probes": self.probes, "settings": asdict(self.settings)},
            )

    @property
    def dimensions(self) -> int:
        return self.lists.centres.shape[1]

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The score is the double-precision cosine similarity of the original vectors, and ties go to the smaller id.
        Rows with the query's own id are excluded. If there are fewer than ``k`` candidates, all are returned.
        Queries are deduplicated by id, but candidates are not.
        """
        settings = self.settings
        num_tasks = get_parallelism(self.rows.sparkSession)
        rows_per_task = max(TASK_VALUES // self.dimensions, 1)
        rows_per_shard = min(
            max(int(self.sizes.sum()) // num_tasks + 1, SMALLEST_SHARD), rows_per_task
        )
        index_df, query_df = self._members(rows_per_shard), self._visitors(
            queries, rows_per_shard
        )

        # Salt the queries of a hot shard into blocks and replicate the shard once per block.
        block_counts = checkpoint(
            query_df.groupBy("shard").agg(
                ceil(count("*") / rows_per_task).alias("blocks")
            )
        )
        query_block = pmod(xxhash64("query_id"), "blocks")
        all_blocks = expr("explode(sequence(0, blocks - 1))")
        query_df = lookup(query_df, block_counts, "shard", "query_id").withColumn(
            "block", query_block
        )
        index_df = lookup(index_df, block_counts, "shard", "vec_id").withColumn(
            "block", all_blocks
        )
        index_df, query_df = (
            df.repartition(num_tasks, *TILE_KEYS).groupBy(*TILE_KEYS)
            for df in (index_df, query_df)
        )

        scanner = Scanner(
            self.dimensions, settings.block_dimensions, settings.caution, settings.seed
        )
        k = settings.k
        matches = index_df.cogroup(query_df).applyInArrow(
            lambda shard, block: scanner.scan(shard, block, k), NEIGHBOUR_SCHEMA
        )
        return self._ranked(matches)

    def measure_recall(self, queries: DataFrame) -> float:
        """Measure the recall of ``search`` against exact search on ``test_queries`` rows sampled from ``queries``."""
        sample = self._test_sample(
            _filter_valid_vectors(queries).filter(
                F.size("embedding") == self.dimensions
            ),
            purpose=2,
        )
        matches = (
            self.search(sample)
            .select("query_id", "vec_id", lit(1.0).alias("hit"))
            .distinct()
        )
        hits = (
            self._exact(sample.toArrow())
            .join(matches, ["query_id", "vec_id"], "left")
            .fillna({"hit": 0})
        )
        return hits.agg(coalesce(avg("hit"), lit(1.0))).first()[0]

    def _members(self, rows_per_shard: int) -> DataFrame:
        """Assign each indexed row a ``shard`` by hashing its id to a position within its list's offset range."""
        starts, sizes = (
            array_literal(values.tolist(), "bigint")
            for values in (offsets(self.sizes), self.sizes)
        )
        position = get(starts, "list") + pmod(xxhash64("vec_id"), get(sizes, "list"))
        return self.rows.withColumn(
            "shard", floor(position / rows_per_shard).cast("int")
        )

    def _visitors(self, queries: DataFrame, rows_per_shard: int) -> DataFrame:
        """Return one row per query and target ``shard``, with the ``lists`` to probe in that shard."""
        queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.dimensions
        )
        queries = queries.groupBy(col("vec_id").alias("query_id")).agg(
            F.max("embedding").alias("embedding")
        )
        route_queries = partial(
            self.lists.visits, self.sizes, rows_per_shard, self.probes, self.settings.k
        )
        routes = make_arrow_udf(
            route_queries, "array<struct<shard: int, lists: array<int>>>"
        )("embedding")
        return materialize_to_parquet(queries.withColumn("visits", routes)).select(
            "query_id", "embedding", inline("visits")
        )

    def _probes_needed(self) -> int:
        """Estimate how many of its nearest lists a query must probe to reach the target recall."""
        sample = self._test_sample(
            self.rows.select("vec_id", "embedding"), purpose=1
        ).toArrow()
        ground_truth = self.rows.select("vec_id", "list").join(
            broadcast(self._exact(sample)), "vec_id"
        )
        lists_by_query = dict(
            ground_truth.distinct()
            .groupBy("query_id")
            .agg(collect_list("list"))
            .collect()
        )
        depths = [
            depth
            for query_id, probe_order in zip(
                sample["vec_id"].to_pylist(), self.lists.orders(sample["embedding"])
            )
            for depth in np.argsort(probe_order)[lists_by_query.get(query_id, [])]
        ]
        return (
            int(np.quantile(depths, self.settings.target_recall, method="higher")) + 1
            if depths
            else len(self.sizes)
        )

    def _test_sample(self, df: DataFrame, purpose: int) -> DataFrame:
        seed = self.settings.seed + purpose
        return checkpoint(
            sample_rows(df, "vec_id", self.settings.test_queries, seed, df.count())
        )

    def _exact(self, sample: pa.Table) -> DataFrame:
        compare = partial(
            compare_all, probes=sample, dimensions=self.dimensions, k=self.settings.k
        )
        return self._ranked(self.rows.mapInArrow(compare, NEIGHBOUR_SCHEMA))

    def _ranked(self, found: DataFrame) -> DataFrame:
        top_k_df = top_k_per_group(
            found, ["query_id"], [desc("score"), "vec_id"], self.settings.k
        )
        return top_k_df.select(
            "query_id", col("ranking").alias("rank"), "vec_id", "score"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above every number, so the infinity check also rejects NaN.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    # array_contains returns null if there is no match and a component is null, which filters out the row.
    has_no_nulls = ~array_contains("embedding", lit(math.inf).cast("float"))
    is_valid = (
        col("vec_id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("bigint"), "embedding")
