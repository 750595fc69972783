"""Distributed running totals over a table or groups of any size, without moving them into a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, spark_partition_id

from starloom.operators.skew import lookup
from starloom.sources.scratch import materialize


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, out_col: str
) -> DataFrame:
    """Add ``out_col``, the inclusive cumulative sum of the integer column ``value_col``, ordered by ``order_by``.

    Rows are range-partitioned and summed within each partition. The driver collects only one subtotal per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    subtotals = dict(partitioned.groupBy("_range").agg(F.sum(value_col)).collect())
    n_partitions = max(subtotals, default=0) + 1
    offsets = list(
        accumulate(
            (subtotals.get(partition_id, 0) for partition_id in range(n_partitions)),
            initial=0,
        )
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_range")] + F.sum(
        value_col
    ).over(window)
    return partitioned.repartitionById(n_partitions, col("_range")).select(
        *df.columns, total.alias(out_col)
    )


def with_running_total_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Apply :func:`with_running_total` within each group. Group keys must be non-null and values non-negative."""
    totals = materialize(
        with_running_total(df, [group_col, *order_by], value_col, out_col)
    )
    offsets = totals.groupBy(group_col).agg(
        F.min(col(out_col) - col(value_col)).alias("_start")
    )
    return lookup(totals, offsets, group_col).select(
        *df.columns, (col(out_col) - col("_start")).alias(out_col)
    )
