"""Mix sources to target weights with hierarchical token budgets, using only DataFrame operations.

The corpus is a hierarchy of domain, language and source. Each node splits its token budget among its children by
weight. Budget that a child cannot fill is redistributed to its siblings, and moves to another branch only when all
of them are at capacity. Each leaf then repeats its documents over epochs, each with its own seeded order, and takes
the shortest prefix of that sequence that fills its budget.

The prefix cutoff is computed from token sums per bucket of that order and applied as a filter. For a leaf with n
documents, no task sorts more than about sqrt(n) rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sqrt,
    struct,
    try_element_at,
    when,
)

from rolesift.functions.values import array_literal, deterministic_uniform
from rolesift.llm.frames import null_to_empty
from rolesift.operators.skew import lookup
from rolesift.runtime import checkpoint

HIERARCHY_COLUMNS = ["domain", "lang", "source"]


@dataclass(frozen=True)
class Recipe:
    """Target size and composition of the mixture.

    ``domains`` maps each source to its domain; unmapped sources use ``other_domain``. Weights are relative to a
    node's siblings. Unlisted names default to weight 1, and weight 0 excludes a node. ``tokens`` is the total
    budget and defaults to the corpus size. No leaf is used for more than ``max_epochs`` epochs.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_domain: str = "web"
    tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = 42

    def __post_init__(self):
        weights = [
            *self.domain_weights.values(),
            *self.language_weights.values(),
            *self.source_weights.values(),
        ]
        if not all(
            0 <= value < float("inf")
            for value in [*weights, self.tokens or 0, self.max_epochs]
        ):
            raise ValueError(
                "Weights, tokens and epochs must be finite and not negative."
            )

    def weight(self, level: str) -> Column:
        weights = dict(
            zip(
                HIERARCHY_COLUMNS,
                [self.domain_weights, self.language_weights, self.source_weights],
            )
        )[level]
        return _lookup_or_default(col(level), weights, "double", 1.0)

    def leaf(self) -> Column:
        """Return a document's (domain, lang, source) key. A null language or source becomes an empty string."""
        domain = _lookup_or_default(
            null_to_empty("source"), self.domains, "string", self.other_domain
        )
        return struct(
            domain.alias("domain"),
            null_to_empty("lang").alias("lang"),
            null_to_empty("source").alias("source"),
        )


def word_count(column: str = "text") -> Column:
    """Count whitespace-separated words to approximate the token count without a tokenizer. Null counts as 0."""
    return regexp_count(null_to_empty(column), lit(r"\S+")).cast("bigint")


def compute_token_budgets(
    docs: DataFrame, config: Recipe, token_count: Column
) -> DataFrame:
    """Return ``documents``, ``tokens``, ``capacity`` and ``budget`` per ``domain``, ``lang`` and ``source``."""
    return _allocate_budgets(_get_document_sizes(docs, config, token_count), config)


def build_mixture(docs: DataFrame, config: Recipe, token_count: Column) -> DataFrame:
    """Return each row of ``docs`` (``doc_id``, ``lang``, ``source``) once per epoch in which it is sampled.

    ``token_count`` is the document size; null or negative values count as 0. Adds or replaces ``domain``,
    ``leaf_budget`` and the zero-based ``epoch``. Documents are never truncated, so a leaf may exceed its budget by
    less than its last document. Empty documents are sampled like any other, unless their leaf has no budget.
    Within a leaf, rows with duplicate or null ids are each counted and are sampled together. If the corpus cannot
    fill the budget within ``max_epochs``, the mixture is smaller. Empty input returns no rows.
    """
    doc_sizes = checkpoint(_get_document_sizes(docs, config, token_count))
    budgets = _allocate_budgets(doc_sizes, config).filter("budget > 0")
    budgets = budgets.select(
        struct(*HIERARCHY_COLUMNS).alias("leaf"),
        "budget",
        expr("int(budget div tokens)").alias("full_epochs"),
        (col("budget") % col("tokens")).alias("wanted"),
        ceil(sqrt("documents")).alias("buckets"),
    )
    budgets = _add_epoch_cutoffs(checkpoint(budgets), doc_sizes, config.seed)

    rows = docs.drop("domain", "leaf_budget", "epoch")
    rows = rows.select("doc_id", config.leaf().alias("leaf"), struct("*").alias("row"))
    num_epochs = col("full_epochs") + when(
        _epoch_position(config.seed) <= col("last_place"), 1
    ).otherwise(0)
    sampled = (
        lookup(rows, budgets, "leaf", "doc_id")
        .withColumn("uses", num_epochs)
        .filter("uses > 0")
    )
    return sampled.selectExpr(
        "row.*",
        "leaf.domain",
        "budget AS leaf_budget",
        "explode(sequence(0, uses - 1)) AS epoch",
    )


def _lookup_or_default(
    key: Column, mapping: Mapping, value_type: str, default: str | float
) -> Column:
    map_col = map_from_arrays(
        array_literal(mapping.keys(), "string"),
        array_literal(mapping.values(), value_type),
    )
    return coalesce(try_element_at(map_col, key), lit(default))


def _get_document_sizes(
    docs: DataFrame, config: Recipe, token_count: Column
) -> DataFrame:
    size = greatest(token_count, lit(0)).cast("bigint")
    return docs.select("doc_id", config.leaf().alias("leaf"), size.alias("tokens"))


def _allocate_budgets(doc_sizes: DataFrame, config: Recipe) -> DataFrame:
    """Aggregate capacities bottom-up, then allocate the budget top-down."""
    is_included = least(*map(config.weight, HIERARCHY_COLUMNS)) > 0
    capacity = when(is_included, floor(col("tokens") * config.max_epochs)).otherwise(0)
    leaves = doc_sizes.groupBy("leaf").agg(
        count("*").alias("documents"), F.sum("tokens").alias("tokens")
    )
    leaves = checkpoint(
        leaves.select("leaf.*", "documents", "tokens", capacity.alias("capacity"))
    )
    total_budget = (
        config.tokens
        if config.tokens is not None
        else leaves.agg(F.sum("tokens")).first()[0] or 0
    )

    parent_budgets = None
    for depth in range(len(HIERARCHY_COLUMNS)):
        key_cols = HIERARCHY_COLUMNS[: depth + 1]
        nodes = (
            leaves.filter("capacity > 0")
            .groupBy(*key_cols)
            .agg(F.sum("capacity").alias("capacity"))
        )
        nodes = (
            nodes.join(parent_budgets, key_cols[:-1])
            if depth
            else nodes.withColumn("budget", lit(total_budget))
        )
        parent_budgets = _split_parent_budget(
            nodes.withColumn("weight", config.weight(key_cols[-1])), key_cols
        )
    return leaves.join(parent_budgets, HIERARCHY_COLUMNS, "left").fillna({"budget": 0})


def _split_parent_budget(nodes: DataFrame, key_cols: list[str]) -> DataFrame:
    """Replace the parent's ``budget`` with each node's share, rounded to whole tokens while preserving the total.

    Uses water-filling: each node gets ``min(capacity, level * weight)``, and siblings saturate in order of
    ``capacity / weight``. Assuming that only the preceding siblings are saturated gives each node a lower bound on
    the level. The bound is exact for one node, so the maximum is the true level.
    """
    sibling_window = Window.partitionBy(*key_cols[:-1])
    asc_window = sibling_window.orderBy(col("capacity") / col("weight"), key_cols[-1])
    prefix_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc(key_cols[-1])
    )
    suffix_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)

    remaining_budget = (
        col("budget") - F.sum("capacity").over(prefix_window) + col("capacity")
    )
    nodes = nodes.withColumn(
        "level", remaining_budget / F.sum("weight").over(suffix_window)
    )
    nodes = nodes.withColumn(
        "share", least("capacity", F.max("level").over(sibling_window) * col("weight"))
    )
    nodes = nodes.withColumn("reached", floor(F.sum("share").over(prefix_window) + 0.5))
    budget = least("capacity", col("reached") - lag("reached", 1, 0).over(asc_window))
    return nodes.select(*key_cols, budget.alias("budget"))


def _epoch_position(seed: int) -> Column:
    """Return a document's seeded position, from 0 to 1, in its leaf's final partial epoch."""
    return deterministic_uniform(seed, "epoch", "full_epochs", "doc_id")


def _add_epoch_cutoffs(
    budgets: DataFrame, doc_sizes: DataFrame, seed: int
) -> DataFrame:
    """Add the cutoff position of each leaf's final epoch by finding its bucket, then the document within it."""
    positions = lookup(
        doc_sizes, budgets.filter("wanted > 0"), "leaf", "doc_id"
    ).withColumn("place", _epoch_position(seed))
    positions = positions.withColumn("bucket", floor(col("place") * col("buckets")))
    cutoff_buckets = checkpoint(_find_budget_cutoff(positions, "bucket"))
    bucket_docs = lookup(
        positions.drop("wanted"), cutoff_buckets, "leaf", "doc_id"
    ).filter("bucket = last_bucket")
    return checkpoint(
        budgets.drop("wanted").join(
            _find_budget_cutoff(bucket_docs, "place"), "leaf", "left"
        )
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Per leaf, find the ``order_col`` value where cumulative tokens reach ``wanted``, and the tokens needed there."""
    totals = df.groupBy("leaf", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("tokens")
    cutoffs = totals.withColumn("wanted", col("wanted") - preceding_tokens).filter(
        "wanted BETWEEN 1 AND tokens"
    )
    return cutoffs.select("leaf", "wanted", col(order_col).alias(f"last_{order_col}"))
