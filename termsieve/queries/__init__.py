"""Predefined analytical queries over a review warehouse.

Each query takes ``(spark, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables,
and returns a DataFrame. Any output a query writes goes to a new directory under
``spark.checkpoint.dir``. Queries that can be expressed in SQL have a DuckDB equivalent in
an adjacent ``<QUERY>_SQL`` constant, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termsieve.queries import (
    classifiers,
    corpus,
    estimates,
    evaluation,
    exports,
    features,
    jobs,
    ranking,
    streams,
    tokens,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    jobs,
    exports,
    corpus,
    tokens,
    ranking,
    features,
    classifiers,
    evaluation,
    updates,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
