"""Store a table of logistic regression models as MLlib model folders that any Spark program can load directly.

MLlib's writer runs two jobs per model. This module produces the same format with one job for the weights of all
models and another for their metadata. Folder names are hashed from titles, which may contain any character.
"""

from __future__ import annotations

import hashlib
import time
from functools import partial

from pyspark.ml.linalg import MatrixUDT, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    element_at,
    left,
    lit,
    sha2,
    split,
    struct,
    to_json,
)
from pyspark.sql.types import DataType, StructType

from rolesift.operators.logistic import VECTOR_COLUMN
from rolesift.runtime import run_concurrently, new_scratch_folder, get_parallelism
from rolesift.sources import files

MODEL_CLASS = "org.apache.spark.ml.classification.LogisticRegressionModel"
# Extra fields stored in each model's metadata. MLlib ignores them.
METADATA_FIELDS = {
    "target": "string",
    "keywords": "array<string>",
    "objective_history": "array<double>",
}


def classifier_folder(root: str, title: str) -> str:
    """Return the path of a title's model, for use with ``LogisticRegressionModel.load``."""
    return f"{root}/title={hashlib.sha256(title.encode()).hexdigest()}"


def write_classifier(model: DataFrame, folder: str) -> None:
    """Write a single row of ``coefficients``, ``intercept`` and ``METADATA_FIELDS`` to a new folder."""
    for part, (df, file_format) in _build_model_parts(
        model.withColumn("title", sha2("target", 256))
    ).items():
        df.drop("title").write.save(f"{folder}/{part}", file_format)


def write_classifiers(models: DataFrame, root: str) -> None:
    """Write each model row to its own folder under a new ``root``. ``models`` must be materialized."""
    spark = models.sparkSession
    parts = _build_model_parts(models.withColumn("title", sha2("target", 256)))
    for part, (df, file_format) in parts.items():
        repartitioned = df.repartition(get_parallelism(spark), "title").withColumn(
            "part", lit(part)
        )
        repartitioned.write.save(root, file_format, "append", ["title", "part"])

    # Spark names the partition directory "part=data", but MLlib expects "data".
    folders = [f"{root}/{name}" for name in files.list_names(spark, root, "title=*")]
    renames = [
        (f"{folder}/part={part}", f"{folder}/{part}")
        for folder in folders
        for part in parts
    ]
    run_concurrently(
        spark, *(partial(files.rename, spark, *paths) for paths in renames)
    )


def read_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Read all MLlib models under ``root`` into one row each, with the columns they were written from."""

    def read_part(
        file_format: str, schema: StructType | str, pattern: str
    ) -> DataFrame:
        df = spark.read.load(
            root, file_format, schema, recursiveFileLookup=True, pathGlobFilter=pattern
        )
        return df.withColumn("title", element_at(split("_metadata.file_path", "/"), -3))

    weights = read_part(
        "parquet", _weight_schema(VectorUDT.sqlType(), MatrixUDT.sqlType()), "*.parquet"
    )
    metadata = read_part(
        "json",
        ", ".join(f"{name} {dtype}" for name, dtype in METADATA_FIELDS.items()),
        "*.txt",
    )
    joined = metadata.join(weights, "title")
    return joined.selectExpr(
        *METADATA_FIELDS,
        "coefficientMatrix.values AS coefficients",
        "interceptVector.values[0] AS intercept",
    )


def _build_model_parts(models: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """Return the DataFrame and file format for each model subfolder."""
    metadata = struct(
        lit(MODEL_CLASS).alias("class"),
        lit(int(time.time() * 1000)).alias("timestamp"),
        lit(models.sparkSession.version).alias("sparkVersion"),
        concat(lit("logreg_"), left("title", lit(12))).alias("uid"),
        struct(lit(VECTOR_COLUMN).alias("featuresCol")).alias("paramMap"),
        struct(lit("prediction").alias("predictionCol")).alias("defaultParamMap"),
        *METADATA_FIELDS,
    )
    return {
        "data": (_build_weights_df(models), "parquet"),
        "metadata": (models.select("title", to_json(metadata)), "text"),
    }


def _weight_schema(vector_type: DataType, matrix_type: DataType) -> StructType:
    schema = StructType().add("numClasses", "integer").add("numFeatures", "integer")
    return (
        schema.add("interceptVector", vector_type)
        .add("coefficientMatrix", matrix_type)
        .add("isMultinomial", "boolean")
    )


def _build_weights_df(models: DataFrame) -> DataFrame:
    """Write the weights as structs and read them back as UDTs, since no SQL expression builds an MLlib matrix."""
    spark = models.sparkSession
    folder = new_scratch_folder(models.sparkSession, "weights")
    null_array = "CAST(NULL AS array<int>)"
    models.selectExpr(
        "title",
        "2 AS numClasses",
        "size(coefficients) AS numFeatures",
        f"struct(1Y AS type, int(NULL) AS size, {null_array} AS indices, array(intercept) AS values) AS interceptVector",
        f"struct(1Y AS type, 1 AS numRows, size(coefficients) AS numCols, {null_array} AS colPtrs, {null_array} AS rowIndices, "
        "coefficients AS values, true AS isTransposed) AS coefficientMatrix",
        "false AS isMultinomial",
    ).write.parquet(folder)
    return spark.read.schema(
        _weight_schema(VectorUDT(), MatrixUDT()).add("title", "string")
    ).parquet(folder)
