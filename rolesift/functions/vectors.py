"""Column expressions for sparse vectors, represented as parallel arrays of term ids and values."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    from_json,
    lit,
    sqrt,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

SPARSE_TYPE = 0


def l2_normalise(values: Column | str) -> Column:
    """Scale an array to unit L2 norm, so dot products equal cosine similarities. Zero vectors are unchanged."""
    l2_norm = sqrt(aggregate(values, lit(0.0), lambda acc, value: acc + value * value))
    # Referencing the norm directly inside the lambda would recompute it for every element.
    norms = array_repeat(l2_norm, F.size(values))
    return zip_with(
        values, norms, lambda value, norm: when(norm > 0, value / norm).otherwise(0.0)
    )


def to_mllib_vector(size: int, term_ids: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending term ids. Parsing JSON is the only way to avoid a Python UDF."""
    fields = {
        "type": lit(SPARSE_TYPE),
        "size": lit(size),
        "indices": term_ids,
        "values": values,
    }
    vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def from_mllib_vector(vector: Column | str) -> tuple[Column, Column]:
    """Return an MLlib vector's indices and values: all entries if dense, stored entries (including zeros) if sparse."""
    fields = unwrap_udt(vector)
    dense_indices = transform(fields["values"], lambda _, index: index)
    return (
        when(fields["type"] == SPARSE_TYPE, fields["indices"]).otherwise(dense_indices),
        fields["values"],
    )
