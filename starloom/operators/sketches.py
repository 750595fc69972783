"""Approximate statistics for very large datasets. Tasks shuffle fixed-size sketches instead of ids."""

from collections.abc import Sequence
from datetime import UTC, datetime
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    xxhash64,
)

from starloom.functions.aggregates import total
from starloom.functions.times import utc_date
from starloom.operators.profiling import density
from starloom.operators.sides import count_ratings_per_id
from starloom.schema import ITEM, PAIR, USER

# HyperLogLog precision (log2 of the bucket count); the relative standard errors are 0.4% and 0.8%.
PROFILE_PRECISION = 16
MONTHLY_PRECISION = 14

# Sketches are merged in two stages, so that no single task has to merge a sketch from every input split.
MERGE_GROUPS = 64

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99, 0.999)

_END_OF_2099_MS = int(datetime(2100, 1, 1, tzinfo=UTC).timestamp()) * 1000 - 1


def _assign_merge_groups(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)


def _build_hll_sketches(
    df: DataFrame, group_by: list[str], keys: dict[str, list[str]], precision: int
) -> DataFrame:
    """Compute ``n_reviews`` and one HyperLogLog sketch per column list in ``keys``, grouped by ``group_by``."""

    def null_safe_hash(columns: list[str]) -> Column:
        # Spark's hash skips nulls, so add null flags to distinguish (x, null) from (null, x).
        return xxhash64(*columns, *[col(name).isNull() for name in columns])

    partial_sketches = (
        _assign_merge_groups(df)
        .groupBy(*group_by, "merge_group")
        .agg(
            count("*").alias("n_reviews"),
            *[
                hll_sketch_agg(null_safe_hash(columns), precision).alias(name)
                for name, columns in keys.items()
            ],
        )
    )
    merge_exprs = [hll_union_agg(name).alias(name) for name in keys]
    return partial_sketches.groupBy(*group_by).agg(
        total("n_reviews").alias("n_reviews"), *merge_exprs
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself: an unmerged sketch's estimate depends on insertion order, a merged one's does not.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_profile(reviews: DataFrame) -> DataFrame:
    """Count reviews exactly and estimate the distinct users, items and pairs. Null counts as a value."""
    keys = {"n_users": [USER], "n_items": [ITEM], "n_pairs": PAIR}
    sketches = _build_hll_sketches(reviews, [], keys, PROFILE_PRECISION)
    estimates = sketches.withColumns(
        {name: _estimate_cardinality(col(name)) for name in keys}
    )
    return estimates.withColumn("density", density("n_reviews"))


def estimate_monthly_reach(reviews: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct users and items for UTC months from 1970 to 2099."""
    valid_reviews = reviews.dropna(subset=PAIR).filter(
        col("timestamp").between(0, _END_OF_2099_MS)
    )
    with_month = valid_reviews.select(
        *PAIR, trunc(utc_date(col("timestamp")), "month").alias("month_start")
    )
    sketches = _build_hll_sketches(
        with_month,
        ["month_start"],
        {"users": [USER], "items": [ITEM]},
        MONTHLY_PRECISION,
    )
    # There is one row per month, so the unpartitioned window holds at most 1,560 rows.
    window = Window.orderBy("month_start")
    return sketches.select(
        "month_start",
        "n_reviews",
        *[
            _estimate_cardinality(col(name)).alias(f"n_{name}")
            for name in ("users", "items")
        ],
        *[
            _estimate_cardinality(hll_union_agg(name).over(window)).alias(
                f"{name}_to_date"
            )
            for name in ("users", "items")
        ],
    )


def estimate_activity_quantiles(
    pairs: DataFrame, quantiles: Sequence[float] = QUANTILES, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate quantiles of the rating counts per user and per item, within a relative rank error of ``rank_error``."""
    levels = lit(list(quantiles))
    summary = (
        count_ratings_per_id(pairs)
        .groupBy("side")
        .agg(
            count("*").alias("n_ids"),
            percentile_approx("n_ratings", levels, ceil(1 / rank_error)).alias(
                "values"
            ),
        )
    )
    estimates = summary.select(
        "side",
        "n_ids",
        inline(arrays_zip(levels, "values")).alias("quantile", "n_ratings"),
    )
    return estimates.select("side", "quantile", "n_ids", "n_ratings")


def estimate_heavy_items(reviews: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy-hitter items and estimate their review counts.

    Returns every item with at least ``min_share`` of the reviews and none with less than half of that.
    A frequent-items sketch that tracks m items has an error below 3.5 / m of the rows. It is sized for an error
    below a quarter of ``min_share``, and the reporting threshold is three quarters of ``min_share``.
    """
    max_tracked = ceil(16 / min_share)
    items = _assign_merge_groups(reviews.select(ITEM).dropna())
    partial_sketches = items.groupBy("merge_group").agg(
        count("*").alias("n"),
        expr(f"approx_top_k_accumulate({ITEM}, {max_tracked})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would fail with no sketches to combine.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n").alias("n"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    frequent_items = expr(f"approx_top_k_estimate(sketch, {ceil(2 / min_share)})")
    estimates = merged.select("n", inline(frequent_items).alias(ITEM, "n_reviews"))
    shares = estimates.select(
        ITEM, "n_reviews", (col("n_reviews") / col("n")).alias("share")
    )
    return shares.filter(col("share") >= 0.75 * min_share)
