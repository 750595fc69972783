"""Named queries over the shop's tables. Each is a function of a session and the folder that holds the tables.

Where SQL can state a query's result, a constant beside the query does so for DuckDB, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.queries import (
    baselines,
    cleaning,
    factor_model,
    graph,
    jobs,
    model_inputs,
    profiling,
    refresh,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Every query by name."""
    return {
        name: function
        for module in (
            jobs,
            refresh,
            profiling,
            cleaning,
            graph,
            model_inputs,
            baselines,
            factor_model,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
