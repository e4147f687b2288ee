"""Tests for scoring with externally trained models and on tables that do not use the resume schema."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    CountVectorizerModel,
    HashingTF,
    SQLTransformer,
)
from pyspark.sql.functions import col, expr

from rolesift.jobs import scoring
from rolesift.jobs.role_banks import deploy_models, import_classifier
from rolesift.operators.mllib_bank import add_outcomes
from rolesift.settings import RequestColumns
from rolesift.sources.dictionaries import restore_dictionaries
from rolesift.sources.models import save_mllib_bank
from tests.made_up import WORDS_BY_DOMAIN
from tests.support import get_executed_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def role_tokens(spark, awkward):
    """Return clean, labelled token lists for simulating externally trained models."""
    samples = spark.read.parquet(awkward.path("role_samples"))
    return samples.filter("size(tokens) = 20").withColumnRenamed("tokens", "token")


def test_supplied_pipelines_match_their_standalone_predictions(
    spark, awkward, tmp_path, role_tokens
):
    tfidf_stages = [
        CountVectorizer(inputCol="token", outputCol="counts"),
        IDF(inputCol="counts", outputCol="features"),
    ]
    stages_by_role = {
        "testing": [*tfidf_stages, LogisticRegression(maxIter=5)],
        "backend": [
            HashingTF(inputCol="token", outputCol="features", numFeatures=512),
            NaiveBayes(),
        ],
        "长文": [
            SQLTransformer(
                statement="SELECT *, 1 AS prediction FROM __THIS__ WHERE size(token) > 15"
            )
        ],
    }
    models = {
        role: Pipeline(stages=stages).fit(
            role_tokens.withColumn("label", (col("role_name") == role).cast("int"))
        )
        for role, stages in stages_by_role.items()
    }
    tokens_df = spark.createDataFrame(
        awkward.table("segment_resumes_with_domain_terms")
    ).toDF("request_id", "token")
    matched_ids_by_role = {
        role: {
            row.request_id
            for row in model.transform(tokens_df).filter("prediction = 1").collect()
        }
        for role, model in models.items()
    }
    expected = {
        request_id: [role for role in models if request_id in matched_ids_by_role[role]]
        for request_id, _ in tokens_df.collect()
    }

    restore_dictionaries(
        spark.read.parquet(awkward.path("domain_dict_lines")),
        f"{tmp_path}/dictionaries",
    )
    save_mllib_bank(spark, models, f"{tmp_path}/listed")
    models["backend"].save(f"{tmp_path}/bare/'backend'")

    def run_match_job(folder: str, roles: list[str] | None = None) -> dict:
        input_paths = (
            awkward.path("resumes"),
            awkward.path("base_lexicon"),
            f"{tmp_path}/{folder}",
        )
        matches = scoring.match_supplied(
            spark, *input_paths, f"{tmp_path}/out", f"{tmp_path}/dictionaries", roles
        )
        assert matches.count() == len(expected)
        return dict(matches["request_id", "matched_roles"].collect())

    assert run_match_job("listed") == expected
    plan = get_executed_plan(
        add_outcomes(
            role_tokens, {role: models[role] for role in ("testing", "backend")}
        )
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert {
        request_id
        for request_id, roles in run_match_job("bare", ["backend"]).items()
        if roles
    } == matched_ids_by_role["backend"]
    with pytest.raises(FileNotFoundError, match="testing"):
        run_match_job("bare", ["backend", "testing"])


def test_imported_mllib_classifier_preserves_probabilities(
    spark, awkward, tmp_path, role_tokens
):
    keywords = WORDS_BY_DOMAIN["product"][:20]
    vectorizer = CountVectorizerModel.from_vocabulary(
        keywords, "token", "features", binary=True
    )
    train_df = vectorizer.transform(role_tokens).withColumn(
        "label", expr("int(role_name = 'product')")
    )
    classifier = LogisticRegression(regParam=0.3, elasticNetParam=0.01).fit(train_df)
    classifier.save(f"{tmp_path}/mllib")
    requests = spark.createDataFrame(awkward.table("segment_resumes")).toDF(
        "id", "token"
    )
    expected = {
        row.id: row.probability[1]
        for row in classifier.transform(vectorizer.transform(requests)).collect()
    }

    model_path = f"{tmp_path}/model"
    import_classifier(spark, f"{tmp_path}/mllib", "product", keywords, model_path)
    verdicts = scoring.screen(
        spark,
        awkward.path("resumes"),
        awkward.path("base_lexicon"),
        model_path,
        f"{tmp_path}/out",
    )
    assert dict(verdicts["request_id", "probability"].collect()) == pytest.approx(
        expected
    )


def test_match_supports_custom_id_and_text_columns(spark, awkward, tmp_path):
    # Synthetic cover letters.
    letters_path = f"{tmp_path}/letters"
    model_path = f"{tmp_path}/model"
    rows = [("a-1", "，".join(WORDS_BY_DOMAIN["backend"][:3])), ("a-2", None)]
    spark.createDataFrame(rows, "file string, body string").write.parquet(letters_path)
    deploy_models(spark, awkward.path("role_models"), model_path)

    columns = RequestColumns(id_column="file", text_column="body")
    matches = scoring.match(
        spark,
        letters_path,
        awkward.path("base_lexicon"),
        model_path,
        f"{tmp_path}/out",
        columns=columns,
    )
    assert collect_sorted_tuples(matches.drop("probabilities")) == [
        ("a-1", None, ["backend"]),
        ("a-2", None, []),
    ]
