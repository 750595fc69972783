"""Row ranking that avoids sorting an entire table or skewed group in a single task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from starloom.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def add_position(
    df: DataFrame, order_by: Sequence[Column | str], per_side: bool = False
) -> DataFrame:
    """Materialize ``df`` and add each row's 0-based ``position``, either globally or within its ``side``.

    ``order_by`` must not produce ties. Rows are range-partitioned and numbered within each partition, so the sort
    runs in parallel. Only partition sizes and first row ids are collected, to compute each partition's offset.
    """
    side = col("side") if per_side else lit("all")
    sort_keys = ["side", *order_by] if per_side else order_by
    ordered = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered = materialize(ordered.withColumn("_row", monotonically_increasing_id()))
    partition = shiftright("_row", _ROW_BITS).cast("int")

    offsets: dict[str, list[int]] = {}
    running_counts: dict[str, int] = {}
    partition_stats = numbered.groupBy(side, partition).agg(F.min("_row"), count("*"))
    for side_name, partition_id, first_row_id, n_rows in sorted(
        partition_stats.collect()
    ):
        side_offsets = offsets.setdefault(side_name, [])
        side_offsets += [0] * (partition_id - len(side_offsets)) + [
            running_counts.get(side_name, 0) - first_row_id
        ]
        running_counts[side_name] = running_counts.get(side_name, 0) + n_rows
    offset = from_json(lit(json.dumps(offsets)), "map<string,array<bigint>>")[side][
        partition
    ]
    return numbered.select(*df.columns, (col("_row") + offset).alias("position"))
