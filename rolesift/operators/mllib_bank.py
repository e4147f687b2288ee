"""MLlib model banks, for exchanging role models with other teams and with JVM services.

Each model reads a token column and accepts a row by setting its ``prediction`` to 1. No assumptions are
made about its intermediate stages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    HashingTF,
    IDFModel,
    Normalizer,
    SQLTransformer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from rolesift.functions.linear import verdict
from rolesift.functions.text import drop_empty_tokens
from rolesift.operators.segmentation import Segmenter
from rolesift.operators.tally import count_terms_with_doc_freq
from rolesift.operators.tfidf import Vocabulary
from rolesift.runtime import checkpoint, run_concurrently
from rolesift.settings import Limits, Training

TOKEN_COLUMN = "token"  # Input column of saved role models, unless the model's provider specifies another.
# Class weight exponent: 0 weights all samples equally, and 1 fully balances the two classes.
EMPHASIS = 0.75
# Each concurrent fit caches its own copy of the samples. This caps the total number cached per core.
CACHED_SAMPLES_PER_CORE = 500_000
OUTCOME_SCHEMA = "struct<role_name: string, probability: double, prediction: int>"


def fit_mllib_bank(
    samples: DataFrame, roles: Sequence[str], limits: Limits, training: Training
) -> dict[str, PipelineModel]:
    """Fit a pipeline per role on ``label`` and ``tokens``: term counts, IDF, L2 normalisation and logistic regression.

    All roles share the first three stages, so the samples are vectorised once. To offset class imbalance, a role's
    samples are upweighted by a power of the negative-to-positive ratio. Roles without samples of both classes are
    skipped.
    """
    words = samples.select("label", drop_empty_tokens("tokens").alias("words"))
    terms = Vocabulary.over_rows(count_terms_with_doc_freq(words, by=[]), limits).terms
    if not terms:
        return {}
    count_model = CountVectorizerModel.from_vocabulary(
        terms, inputCol=TOKEN_COLUMN, outputCol="counts"
    )
    counts = checkpoint(
        count_model.transform(words.withColumnRenamed("words", TOKEN_COLUMN)).select(
            "label", "counts"
        )
    )
    idf_model = IDF(inputCol="counts", outputCol="weights").fit(counts)
    normalizer = Normalizer(inputCol="weights", outputCol="features")
    label_counts = dict(
        counts.groupBy(when(col("label").isin(list(roles)), col("label")))
        .count()
        .collect()
    )
    features = checkpoint(
        normalizer.transform(idf_model.transform(counts)).select("label", "features")
    )

    def fit_role(role: str) -> PipelineModel:
        estimator = LogisticRegression(
            labelCol="flag",
            weightCol="emphasis",
            regParam=training.penalty,
            elasticNetParam=training.l1_share,
            maxIter=training.max_iterations,
        )
        is_positive = col("label") == role
        imbalance_ratio = sum(label_counts.values()) / label_counts[role] - 1
        training_columns = {
            "flag": is_positive.cast("int"),
            "emphasis": when(is_positive, imbalance_ratio**EMPHASIS).otherwise(1.0),
        }
        return PipelineModel(
            [
                count_model,
                idf_model,
                normalizer,
                estimator.fit(features.withColumns(training_columns)),
            ]
        )

    trainable_roles = [
        role for role in roles if role in label_counts and len(label_counts) > 1
    ]
    spark = samples.sparkSession
    max_cached_samples = CACHED_SAMPLES_PER_CORE * spark.sparkContext.defaultParallelism
    concurrency = max(max_cached_samples // sum(label_counts.values()), 1)
    models = []
    for start in range(0, len(trainable_roles), concurrency):
        models += run_concurrently(
            spark,
            *(
                partial(fit_role, role)
                for role in trainable_roles[start : start + concurrency]
            ),
        )
    return dict(zip(trainable_roles, models))


def add_outcomes(df: DataFrame, models: Mapping[str, Transformer]) -> DataFrame:
    """Add ``outcomes``, holding each model's ``role_name``, ``probability`` (if available) and ``prediction``.

    Models known to preserve rows are chained in a single scan without a shuffle, and their common leading stages
    run only once. Every other model runs in a separate pass over the checkpointed input, and any row that it drops
    counts as rejected.
    """
    input_columns = df.columns
    if not all(map(_preserves_rows, models.values())):
        df = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
    common_prefix, suffixes = _split_common_stages(
        {role: model for role, model in models.items() if _preserves_rows(model)}
    )
    scored = common_prefix.transform(df)
    outcome_columns = [f"_outcome_{index}" for index in range(len(models))]
    for name, (role, model) in zip(outcome_columns, models.items()):
        if role in suffixes:
            scored = _select_outcome(
                suffixes[role].transform(scored), scored.columns, name
            )
        else:
            predictions = (
                _select_outcome(model.transform(df), ["_row"], name)
                .groupBy("_row")
                .agg(F.max(name).alias(name))
            )
            scored = scored.join(predictions, "_row", "left")

    def build_outcome(role: str, outcome: Column) -> Column:
        return struct(
            lit(role), outcome["probability"], coalesce(outcome["prediction"], lit(0))
        )

    outcomes = array(*map(build_outcome, models, map(col, outcome_columns))).cast(
        f"array<{OUTCOME_SCHEMA}>"
    )
    return scored.select(*input_columns, outcomes.alias("outcomes"))


@dataclass(frozen=True)
class MllibMatcher:
    """Tokenises texts with a segmenter and scores them with saved MLlib models; see ``matching.RoleMatcher``."""

    segmenter: Segmenter
    models: Mapping[str, Transformer]
    token_column: str = TOKEN_COLUMN

    @property
    def names(self) -> list[str]:
        return list(self.models)

    def add_roles(self, resumes: DataFrame) -> DataFrame:
        accepted = F.filter("outcomes", lambda outcome: outcome["prediction"] == 1)
        return (
            self._outcomes(resumes)
            .withColumn("matched_roles", accepted["role_name"])
            .drop("outcomes")
        )

    def verdicts(self, resumes: DataFrame) -> DataFrame:
        scores = self._outcomes(resumes).select("request_id", inline("outcomes"))
        return scores.withColumn("verdict", verdict(col("prediction")))

    def _outcomes(self, resumes: DataFrame) -> DataFrame:
        tokens = self.segmenter.tokens(resumes, "resume_text").withColumnRenamed(
            "tokens", self.token_column
        )
        return add_outcomes(tokens, self.models).drop(self.token_column)


def _split_common_stages(
    models: Mapping[str, Transformer],
) -> tuple[PipelineModel, dict[str, PipelineModel]]:
    """Return the leading stages shared by all models, and each model's remaining stages."""
    stages_by_role = {role: _flatten_stages(model) for role, model in models.items()}
    common_stages = []
    for first, *others in zip(*stages_by_role.values()):
        if (signature := _stage_signature(first)) is None or any(
            _stage_signature(other) != signature for other in others
        ):
            break
        common_stages.append(first)
    return PipelineModel(common_stages), {
        role: PipelineModel(stages[len(common_stages) :])
        for role, stages in stages_by_role.items()
    }


def _flatten_stages(model: Transformer) -> list[Transformer]:
    return (
        [leaf for stage in model.stages for leaf in _flatten_stages(stage)]
        if isinstance(model, PipelineModel)
        else [model]
    )


def _stage_signature(stage: Transformer) -> tuple | None:
    """Return the type, params and fitted state of a vectorisation stage, or ``None`` for any other stage.

    The ``uid`` cannot be used, since models inherit their estimator's ``uid`` even when fitted to different data.
    """
    if isinstance(stage, CountVectorizerModel):
        fitted_state = stage.vocabulary
    elif isinstance(stage, IDFModel):
        fitted_state = stage.idf.toArray().tobytes()
    elif isinstance(stage, (HashingTF, Normalizer)):
        fitted_state = None
    else:
        return None
    return (
        type(stage),
        {param.name: value for param, value in stage.extractParamMap().items()},
        fitted_state,
    )


def _preserves_rows(model: Transformer) -> bool:
    """Return whether the model is known to neither drop nor duplicate rows.

    Among built-in MLlib stages, only ``SQLTransformer`` and stages that skip invalid values can do so.
    """
    if isinstance(model, PipelineModel):
        return all(map(_preserves_rows, model.stages))
    skips_invalid = (
        model.hasParam("handleInvalid")
        and model.getOrDefault("handleInvalid") == "skip"
    )
    return (
        type(model).__module__.startswith("pyspark.ml.")
        and not isinstance(model, SQLTransformer)
        and not skips_invalid
    )


def _select_outcome(
    scored: DataFrame, keep_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Replace a model's output columns with one outcome struct, so the next model can reuse the column names."""
    has_probability = dict(scored.dtypes).get("probability") == "vector"
    probability = (
        get(vector_to_array("probability"), 1)
        if has_probability
        else lit(None).cast("double")
    )
    prediction = col("prediction").eqNullSafe(1).cast("int")
    return scored.select(
        *keep_columns,
        struct(prediction.alias("prediction"), probability.alias("probability")).alias(
            output_column
        ),
    )
