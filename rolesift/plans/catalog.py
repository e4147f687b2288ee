"""Registry of all named queries, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rolesift.plans import (
    exports,
    ingest,
    keywords,
    scoring,
    similarity,
    streams,
    training,
    words,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        words,
        keywords,
        training,
        scoring,
        similarity,
        exports,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
