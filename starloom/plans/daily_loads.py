"""Validate and load each daily partition independently, so that one bad day does not block the others."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from starloom.functions.rules import is_complete
from starloom.operators.cleaning import latest_per_pair
from starloom.operators.quality import (
    COUNT_BASED_RULES,
    compute_quality_metrics,
    evaluate_rules,
)
from starloom.operators.sides import count_by
from starloom.sources.outputs import create_small_df
from starloom.sources.scratch import materialize

log = logging.getLogger(__name__)

LOAD_DAY = "load_day"

_LOAD_STATUS_SCHEMA = f"{LOAD_DAY} date, n_raw bigint, n_clean bigint, n_out_of_range bigint, published boolean, broken_rules array<string>"


def load_daily_partitions(feed: DataFrame, table_path: str) -> DataFrame:
    """Clean and validate ``feed`` by arrival date, and overwrite the partitions of passing days in ``table_path``.

    Other partitions are untouched, so a day that fails validation keeps any earlier load. Returns one row per day in
    ``feed``: ``n_raw``, ``n_clean``, ``n_out_of_range``, ``published``, ``broken_rules`` and ``n_stored``, the number
    of rows from this load found in the table after the write.
    """
    raw = feed.withColumn(LOAD_DAY, col("arrived_at").cast("date"))
    cleaned = materialize(latest_per_pair(raw.filter(is_complete()), LOAD_DAY))
    metrics = (
        count_by(raw, LOAD_DAY, "n_raw")
        .join(compute_quality_metrics(cleaned, LOAD_DAY), LOAD_DAY, "left")
        .fillna(0, COUNT_BASED_RULES)
    )
    failed_rules = F.filter(evaluate_rules(), lambda result: ~result["passed"])["rule"]
    # Safe to collect: there is only one row per calendar day.
    statuses = metrics.select(
        LOAD_DAY,
        "n_raw",
        "non_empty",
        "rating_range",
        (size(failed_rules) == 0).alias("published"),
        failed_rules.alias("broken"),
    ).collect()
    for status in sorted(statuses):
        if not status.published:
            rules = ", ".join(status.broken)
            log.warning(
                "holding back %s, which breaks: %s; any earlier load of that day stays",
                status[LOAD_DAY],
                rules,
            )

    is_published = col(LOAD_DAY).isin(
        [status[LOAD_DAY] for status in statuses if status.published]
    )
    valid_df = cleaned.filter(is_published)
    # Rebalancing keeps the file count per day low, while still splitting a day that is too large for one task.
    writer = (
        valid_df.hint("rebalance", LOAD_DAY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(LOAD_DAY).parquet(table_path)

    spark = feed.sparkSession
    stored_df = spark.read.schema(cleaned.schema).parquet(table_path)
    counts = count_by(stored_df.filter(is_published), LOAD_DAY, "n_stored")
    return (
        create_small_df(spark, statuses, _LOAD_STATUS_SCHEMA)
        .join(counts, LOAD_DAY, "left")
        .fillna(0, ["n_stored"])
    )
