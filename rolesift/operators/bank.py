"""Linear text classifiers, and model banks that score a token list against all their models in one pass."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from rolesift.functions.linear import prediction, probability
from rolesift.functions.text import parse_keyword_list
from rolesift.functions.values import array_literal
from rolesift.operators.skew import lookup
from rolesift.operators.tfidf import count_vectors
from rolesift.runtime import get_broadcast_limit, checkpoint, create_local_df

WEIGHT_BYTES = 16  # Size of one weight when embedded in the query plan.


@dataclass(frozen=True)
class RoleModel:
    """A binary classifier whose margin is the intercept plus the coefficients of the keywords in a text.

    Attributes:
        name: the role or title that the model predicts.
        keywords: one per feature slot, ``None`` for an empty slot. A keyword may appear in several slots.
        coefficients: one per slot; missing values default to 0.
        intercept: ``None`` if the model could not be fitted, in which case its scores are null.
        counts_repeats: whether to use term frequencies rather than binary features.
    """

    name: str
    keywords: list[str | None]
    coefficients: list[float]
    intercept: float | None
    counts_repeats: bool = False

    def slots(self) -> list[tuple[int, str, float]]:
        """Return the index, keyword and coefficient of each non-empty slot."""
        pairs = zip(self.keywords, chain(self.coefficients, repeat(0.0)))
        return [
            (slot_index, keyword, value)
            for slot_index, (keyword, value) in enumerate(pairs)
            if keyword is not None
        ]

    def gains(self) -> dict[str, float]:
        """Sum each keyword's coefficients across its slots, sorted by descending total and then by keyword."""
        weights = defaultdict(float)
        for _, keyword, coefficient in self.slots():
            weights[keyword] += coefficient
        return dict(sorted(weights.items(), key=lambda entry: (-entry[1], entry[0])))


class Bank:
    """An ordered collection of independent models.

    Weights that fit within the broadcast limit are embedded in the query plan as literals, making scoring a
    projection. Otherwise they are joined by term as a sparse table. Both strategies sum the margin in slot order with
    the intercept last, as in ``linear.margin``, so a text and its feature vector give identical floating-point results.

    Attributes:
        names: the role names in bank order.
        terms: the distinct keywords of all models, ordered by their first slot.
    """

    def __init__(self, models: Sequence[RoleModel]):
        self.models = list(models)
        self.names = [model.name for model in self.models]
        # A step is a (slot index, keyword) pair. Models with the same vocabulary share all their steps.
        self._steps = sorted(
            {
                (slot_index, keyword)
                for model in self.models
                for slot_index, keyword, _ in model.slots()
            }
        )
        self.terms = list(dict.fromkeys(keyword for _, keyword in self._steps))
        if len({model.counts_repeats for model in self.models}) > 1:
            raise ValueError(
                "The models of a bank must agree on whether repeated keywords count."
            )

    @classmethod
    def from_table(cls, role_models: DataFrame, kind: str | None = None) -> Bank:
        """Load the deployed models, optionally filtered by ``model_kind``, ordered by ``role_order`` and then name."""
        filtered = (
            role_models
            if kind is None
            else role_models.filter(col("model_kind") == kind)
        )
        ordered = parse_role_models(filtered).orderBy("role_order", "role_name")
        rows = ordered.select(
            "role_name", "keywords", "coefficients", "intercept"
        ).collect()
        return cls([RoleModel(*row) for row in rows])

    def roles(self, spark: SparkSession) -> DataFrame:
        """Return one ``role_name`` row per model, so that reports can include roles with no matches."""
        return create_local_df(
            spark, [(name,) for name in self.names], "role_name string"
        )

    def each(self, value_fn: Callable[[RoleModel], Any], element_type: str) -> Column:
        """Build an array literal by applying ``value_fn`` to each model."""
        return array_literal([value_fn(model) for model in self.models], element_type)

    def add_margins(self, df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``margins`` (one per model) and ``term_ids`` (indices of the matched ``terms``)."""
        binary = not any(model.counts_repeats for model in self.models)
        vectors = count_vectors(df, "tokens", self.terms, binary).drop("tokens")
        if WEIGHT_BYTES * len(self._steps) * len(self.models) <= get_broadcast_limit(
            df.sparkSession
        ):
            summed = vectors.withColumn("margins", self._sums_from_constants)
        else:
            summed = self._add_sums_by_join(vectors)
        intercepts = self.each(lambda model: model.intercept, "double")
        margins = zip_with(
            "margins", intercepts, lambda total, intercept: total + intercept
        )
        return summed.withColumn("margins", margins).drop("tfs")

    def matched_roles(self) -> Column:
        """Return the names of the models with a positive value in ``margins``, in bank order."""
        names = array_literal(self.names, "string")
        return F.filter(
            names, lambda _, model_index: get("margins", model_index) > 0
        ).alias("matched_roles")

    def per_role(
        self, df: DataFrame, keep_cols: Sequence[str], **arrays: Column
    ) -> DataFrame:
        """Explode the per-model ``arrays`` into one row per input row and ``role_name``, retaining ``keep_cols``."""
        aliased = [
            array.alias(name)
            for name, array in {
                "role_name": array_literal(self.names, "string"),
                **arrays,
            }.items()
        ]
        return df.select(*keep_cols, inline(arrays_zip(*aliased)))

    def scores(
        self, df: DataFrame, keep_cols: Sequence[str], **arrays: Column
    ) -> DataFrame:
        """Apply ``per_role`` to rows with ``margins``, adding ``margin``, ``probability`` and ``prediction``."""
        margin = col("margin")
        exploded = self.per_role(df, keep_cols, margin=col("margins"), **arrays)
        return exploded.withColumns(
            {"probability": probability(margin), "prediction": prediction(margin)}
        )

    @cached_property
    def _sums_from_constants(self) -> Column:
        """Each model's dot product with a row's term counts, using literal weights. Steps a model lacks contribute 0."""
        weights = {step: [0.0] * len(self.models) for step in self._steps}
        steps_by_term = defaultdict(list)
        for model_index, model in enumerate(self.models):
            for slot_index, keyword, coefficient in model.slots():
                weights[slot_index, keyword][model_index] = coefficient
        for step, (_, keyword) in enumerate(self._steps):
            steps_by_term[keyword].append(step)

        def get_term_steps(term_id: Column, tf: Column) -> Column:
            steps = get(array_literal(steps_by_term.values(), "array<int>"), term_id)
            return transform(
                steps, lambda step: struct(step.alias("step"), tf.alias("tfs"))
            )

        def add_step(totals: Column, hit: Column) -> Column:
            step_weights = get(
                array_literal(weights.values(), "array<double>"), hit["step"]
            )
            return zip_with(
                totals, step_weights, lambda total, weight: total + weight * hit["tfs"]
            )

        if len(self._steps) == len(self.terms):
            hits = arrays_zip(col("term_ids").alias("step"), "tfs")
        else:
            hits = sort_array(flatten(zip_with("term_ids", "tfs", get_term_steps)))
        return aggregate(hits, self.each(lambda _: 0.0, "double"), add_step)

    def _add_sums_by_join(self, vectors: DataFrame) -> DataFrame:
        """Add each model's dot product as ``margins`` by joining a table of the non-zero weights."""
        term_ids = {term: term_id for term_id, term in enumerate(self.terms)}
        slots = [
            (term_ids[keyword], model_index, slot_index, coefficient)
            for model_index, model in enumerate(self.models)
            for slot_index, keyword, coefficient in model.slots()
            if coefficient
        ]
        slots = create_local_df(
            vectors.sparkSession,
            slots,
            "term_id int, model int, place int, weight double",
        )
        weights_by_term = checkpoint(
            slots.groupBy("term_id").agg(
                expr("collect_list((model, place, weight)) AS uses")
            )
        )

        keyed = checkpoint(vectors.withColumn("_row", monotonically_increasing_id()))
        term_counts = keyed.select(
            "_row", inline(arrays_zip("term_ids", "tfs")).alias("term_id", "tf")
        )
        weighted_terms = lookup(term_counts, weights_by_term, "term_id", "_row").select(
            "_row", "tf", inline("uses")
        )
        sum_expr = "aggregate(sort_array(collect_list((place, tf * weight AS gain))).gain, 0D, (sum, gain) -> sum + gain)"
        totals = weighted_terms.groupBy("_row", "model").agg(
            expr(sum_expr).alias("total")
        )
        totals_by_row = totals.groupBy("_row").agg(
            expr("map_from_entries(collect_list((model, total))) AS _totals")
        )
        model_indices = array_literal(range(len(self.models)), "int")
        sums = transform(
            model_indices,
            lambda index: coalesce(try_element_at("_totals", index), lit(0.0)),
        )
        return (
            keyed.join(totals_by_row, "_row", "left")
            .withColumn("margins", sums)
            .drop("_row", "_totals")
        )


def parse_role_models(role_models: DataFrame) -> DataFrame:
    """Parse each model's quoted ``keyword_list`` into ``keywords`` and replace null coefficients with 0."""
    return role_models.withColumns(
        {
            "keywords": parse_keyword_list("keyword_list"),
            "coefficients": transform(
                "coefficients", lambda value: coalesce(value, lit(0.0))
            ),
        }
    )


def explode_model_slots(role_models: DataFrame) -> DataFrame:
    """Return ``role_name``, ``slot_no``, ``keyword`` and ``coefficient`` for each non-empty slot."""
    slots = parse_role_models(role_models).selectExpr(
        "*", "posexplode(keywords) AS (place, keyword)"
    )
    return slots.filter("keyword IS NOT NULL").selectExpr(
        "role_name",
        "place + 1 AS slot_no",
        "keyword",
        "coalesce(get(coefficients, place), 0.0D) AS coefficient",
    )
