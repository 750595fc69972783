"""Exact descriptive statistics of the user-item matrix."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from starloom.defaults import MAX_RATING_VALUE, MIN_RATINGS
from starloom.functions.aggregates import total
from starloom.functions.rules import is_complete
from starloom.operators.cleaning import (
    filter_min_ratings_stored,
    min_rating_count,
    with_rating_counts,
)
from starloom.operators.sides import (
    explode_sides,
    count_by,
    is_side,
    count_ratings_per_id,
)
from starloom.schema import ITEM, PAIR, SIDE_ID
from starloom.sources.scratch import stage


def density(count_col: str) -> Column:
    """Return the fraction of filled cells in an ``n_users`` by ``n_items`` matrix, or null if it has no cells."""
    return try_divide(count_col, col("n_users").cast("double") * col("n_items"))


def compute_matrix_shapes(
    df: DataFrame, label_col: str, weights: Mapping[str | int, Column]
) -> DataFrame:
    """Compute the matrix shapes of several subsets of ``df`` in one scan, with one row per subset even if empty.

    A subset's weight is the number of times each row is counted; a boolean counts as 1 or 0. The result has
    ``label_col``, ``n_ratings``, ``n_users``, ``n_items``, ``min_per_user``, ``min_per_item`` and ``density``.
    Null counts as one distinct id.
    """
    weight_cols = {subset: f"weight_{i}" for i, subset in enumerate(weights)}
    exploded = explode_sides(
        df,
        *[
            weights[subset].cast("bigint").alias(name)
            for subset, name in weight_cols.items()
        ],
    )
    per_id = exploded.groupBy(SIDE_ID).agg(
        *[F.sum(name).alias(name) for name in weight_cols.values()]
    )

    def build_shape(subset: str | int) -> Column:
        count = col(weight_cols[subset])
        per_user, per_item = (
            when(is_side(side) & (count > 0), count) for side in ("user", "item")
        )
        return struct(
            lit(subset).alias(label_col),
            total(per_user).alias("n_ratings"),
            F.count(per_user).alias("n_users"),
            F.count(per_item).alias("n_items"),
            F.min(per_user).alias("min_per_user"),
            F.min(per_item).alias("min_per_item"),
        )

    shapes = per_id.agg(array(*map(build_shape, weights)).alias("shapes")).select(
        inline("shapes")
    )
    return shapes.withColumn("density", density("n_ratings"))


def compute_matrix_profile(reviews: DataFrame) -> DataFrame:
    """Return one row with the review, user and item counts, and the matrix density and sparsity."""
    return compute_matrix_shapes(reviews, "selection", {"all": lit(1)}).select(
        col("n_ratings").alias("n_reviews"),
        "n_users",
        "n_items",
        "density",
        (1 - col("density")).alias("sparsity"),
    )


def compute_rating_distribution(reviews: DataFrame) -> DataFrame:
    """Return the count and share of reviews per rating value, in ascending order with null first and NaN last."""
    counts = count_by(reviews, "rating", "n_reviews")
    n_reviews = counts.agg(F.sum("n_reviews")).scalar()
    return counts.withColumn("share", col("n_reviews") / n_reviews).orderBy("rating")


def compute_reduction_funnel(
    reviews: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Count rows, users and items at the 'raw', 'complete', 'distinct' and 'reduced' stages. Reads ``reviews`` once."""
    pair_counts = reviews.groupBy(PAIR).agg(
        F.count("*").alias("n_raw"), count_if(is_complete()).alias("n_complete")
    )
    pairs = stage(pair_counts, n_raw=total("n_raw"))
    is_rated = col("n_complete") > 0
    stage_weights = {
        "raw": col("n_raw"),
        "complete": col("n_complete"),
        "distinct": is_rated,
    }
    reduced = filter_min_ratings_stored(
        pairs.df.filter(is_rated), pairs.n_rows, min_ratings
    )
    stages = compute_matrix_shapes(pairs.df, "stage", stage_weights).union(
        compute_matrix_shapes(reduced, "stage", {"reduced": lit(1)})
    )
    share = try_divide("n_ratings", lit(pairs.figures["n_raw"])).alias("share_of_raw")
    return stages.select(
        "stage", col("n_ratings").alias("n_rows"), "n_users", "n_items", share
    )


def sweep_thresholds(pairs: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Compute the matrix shape of materialized ``pairs`` after the single-pass filter, for each threshold ``k``."""
    return compute_matrix_shapes(
        with_rating_counts(pairs), "k", {k: min_rating_count() >= k for k in thresholds}
    )


def compute_activity_stats(
    ratings: DataFrame, key: str, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compute the rating count, mean rating, five-star share and ``active`` flag per user or per item."""
    return ratings.groupBy(key).agg(
        F.count("*").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        (count_if(col("rating") == MAX_RATING_VALUE) / F.count("*")).alias(
            "five_star_share"
        ),
        (F.count("*") >= min_ratings).alias("active"),
    )


def compute_activity_histogram(pairs: DataFrame) -> DataFrame:
    """Count users and items by number of ratings, with cumulative shares of ids and of ratings."""
    histogram = (
        count_ratings_per_id(pairs)
        .groupBy("side", "n_ratings")
        .agg(F.count("*").alias("n_ids"))
    )
    # N pairs yield fewer than sqrt(2N) distinct counts per side, so the window partitions stay small.
    side_window = Window.partitionBy("side")

    def cumulative_share(amount: Column) -> Column:
        return F.sum(amount).over(side_window.orderBy("n_ratings")) / F.sum(
            amount
        ).over(side_window)

    return histogram.withColumns(
        {
            "cumulative_id_share": cumulative_share(col("n_ids")),
            "cumulative_rating_share": cumulative_share(
                col("n_ids") * col("n_ratings")
            ),
        }
    )


def compute_popularity_percentiles(pairs: DataFrame) -> DataFrame:
    """Count the items and ratings in each item popularity percentile, with the cumulative share of ratings.

    Individual items are never sorted. Items with the same rating count form a run of consecutive positions. There
    are fewer than sqrt(2N) runs for N pairs, and each run is split across the percentiles it overlaps.
    """
    runs = count_by(count_by(pairs, ITEM, "each"), "each", "length").select(
        "each",
        "length",
        F.sum("length").over(Window.orderBy(desc("each"))).alias("stop"),
        F.sum("length").over(Window.partitionBy()).alias("n"),
    )
    percentile_range = expr(
        "sequence(100 * (stop - length) div n + 1, 100 * (stop - 1) div n + 1)"
    )
    overlap = expr(
        "least(stop, (percentile * n + 99) div 100) - greatest(stop - length, ((percentile - 1) * n + 99) div 100)"
    )
    percentiles = (
        runs.withColumn("percentile", explode(percentile_range))
        .groupBy("percentile")
        .agg(
            F.sum(overlap).alias("n_items"),
            F.sum(overlap * col("each")).alias("n_ratings"),
        )
        .filter(col("n_items") > 0)
    )
    share = F.sum("n_ratings").over(Window.orderBy("percentile")) / F.sum(
        "n_ratings"
    ).over(Window.partitionBy())
    return percentiles.select(
        col("percentile").cast("int"),
        "n_items",
        "n_ratings",
        share.alias("cumulative_share"),
    )
