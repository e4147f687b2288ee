"""Build title classifier training examples from segmented postings, and fit a classifier on the full corpus."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from rolesift.functions import linear
from rolesift.functions.values import array_literal
from rolesift.operators.bank import RoleModel
from rolesift.operators.encoding import (
    ENCODINGS,
    add_keyword_features,
    encode_postings,
    map_words_to_ids,
)
from rolesift.operators.logistic import count_patterns, fit_single_model
from rolesift.operators.postings import get_top_titles
from rolesift.operators.profiles import TitleProfiles
from rolesift.operators.sampling import (
    sample_examples,
    sample_for_target,
    build_example_pool,
    with_split,
)
from rolesift.operators.skew import lookup
from rolesift.runtime import broadcast_if_small, checkpoint
from rolesift.settings import Limits, Training


class FittedTitleClassifier(NamedTuple):
    """A fitted classifier for one title, with its keywords in feature order."""

    target: str
    keywords: list[str]
    classifier: LogisticRegressionModel

    @property
    def model(self) -> RoleModel:
        """The classifier as a ``RoleModel`` for scoring text."""
        coefficients = self.classifier.coefficients.toArray().tolist()
        return RoleModel(
            self.target, self.keywords, coefficients, self.classifier.intercept
        )

    @property
    def objective_history(self) -> list[float]:
        """The objective value at the start of training and after each iteration."""
        return self.classifier.summary.objectiveHistory


def build_encoded_examples(
    words: DataFrame,
    profiles: TitleProfiles,
    encoding: str,
    training: Training = Training(),
) -> DataFrame:
    """Return the ``sample_examples`` output for all frequent titles, with encoded ``features``.

    Args:
        words: Materialized DataFrame with ``posting_id``, ``title`` and ``words``.
        encoding: One of ``encoding.ENCODINGS``.
    """
    title_col = _encoding_title_column(encoding)
    targets = profiles.frequent_lists
    negatives = sample_examples(
        build_example_pool(words, profiles.titles), targets, training
    ).filter("flag = 0")
    negative_targets = checkpoint(
        negatives.repartition("posting_id")
        .groupBy("posting_id")
        .agg(collect_list("target"))
    )
    keyword_lists = targets if title_col == "target" else profiles.lists
    keyword_lists = keyword_lists.selectExpr(
        "title", "keyword_ids AS keywords", "is_frequent"
    )

    # Map words to ids once per posting, then emit a positive for its title and a negative per target that sampled it.
    word_ids = map_words_to_ids(words.select("posting_id", "title", "words"), profiles)
    postings = word_ids.join(
        broadcast_if_small(negative_targets.toDF("posting_id", "drawn_by")),
        "posting_id",
        "left",
    )
    exploded = postings.selectExpr(
        "*",
        "posexplode(concat(array(title), coalesce(drawn_by, array()))) AS (place, target)",
    )
    examples = exploded.selectExpr(
        "posting_id", "title", "words", "target", "int(place = 0) AS flag"
    )
    encoded = encode_postings(
        examples, keyword_lists, profiles.limits.keywords, title_col
    )
    return with_split(
        encoded.filter("flag = 0 OR is_frequent").drop("title", "is_frequent"), training
    )


def build_examples_for_title(
    words: DataFrame,
    profiles: TitleProfiles,
    title: str,
    encoding: str,
    training: Training = Training(),
) -> DataFrame:
    """Sample and encode the examples for one target in a single scan. See ``build_encoded_examples``."""
    if _encoding_title_column(encoding) == "target":
        keywords = array_literal(profiles.keywords_of(title), "string")
        pool = build_example_pool(words, profiles.lists).withColumn(
            "keywords", keywords
        )
    else:
        pool = lookup(
            words,
            profiles.lists.filter("has_keywords").select("title", "keywords"),
            "title",
            "posting_id",
        )
    examples = sample_for_target(pool, profiles.lists, title, training)
    return add_keyword_features(examples, "words", profiles.limits.keywords).drop(
        "title"
    )


def _encoding_title_column(encoding: str) -> str:
    """Return the name of the column holding the title whose keywords are used to encode an example."""
    if encoding not in ENCODINGS:
        raise ValueError(f"The encoding is one of {ENCODINGS}, not {encoding!r}.")
    return "target" if encoding == "target" else "title"


def predict(examples: DataFrame, num_features: int) -> DataFrame:
    """Replace ``features``, ``coefficients`` and ``intercept`` with ``probability`` and ``prediction``."""
    probability = linear.probability(linear.margin(num_features)).alias("probability")
    scored = examples.select("target", "posting_id", "flag", "split_name", probability)
    return scored.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def fit_top_title(
    words: DataFrame, limits: Limits = Limits(), training: Training = Training()
) -> FittedTitleClassifier | None:
    """Fit a one-vs-rest classifier for the most frequent title from materialized ``words``, without sampling.

    Returns ``None`` if no title is frequent, or if the example pool contains no other title.
    """
    profiles = TitleProfiles.from_words(words, limits, stored=True)
    top_titles = get_top_titles(profiles.frequent, 1)
    if not top_titles:
        return None
    target = top_titles[0]
    keywords = profiles.keywords_of(top_titles[0])
    labelled = build_example_pool(words, profiles.titles).withColumns(
        {
            "keywords": array_literal(keywords, "string"),
            "flag": (col("title") == target).cast("int"),
        }
    )
    classifier = fit_single_model(
        count_patterns(add_keyword_features(labelled, "words", len(keywords))), training
    )
    return (
        None
        if classifier is None
        else FittedTitleClassifier(target, keywords, classifier)
    )
