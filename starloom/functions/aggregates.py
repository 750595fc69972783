"""Aggregate expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    sqrt,
    struct,
)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def rmse(prediction: Column) -> Column:
    """Compute the RMSE against ``rating``, ignoring null predictions. Return null if there are no predictions."""
    error = prediction - col("rating")
    return sqrt(avg(error * error))


def collect_in_order(value: Column, order_col: str) -> Column:
    """Collect a group's values into an array sorted by ``order_col``. Use only for groups of bounded size."""
    return sort_array(collect_list(struct(order_col, value.alias("value"))))["value"]
