"""Deduplicate raw reviews to one rating per user-item pair and filter out users and items with too few ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from starloom.defaults import MIN_RATINGS
from starloom.functions.rules import in_range, is_complete, is_valid
from starloom.operators.sides import explode_sides, count_by
from starloom.operators.skew import lookup, semi_join_ids, tighten_row_bound
from starloom.schema import ITEM, PAIR, RATING_COLUMNS, SIDE_ID, USER
from starloom.sources.scratch import materialize, stage


def filter_complete_rows(reviews: DataFrame) -> DataFrame:
    """Select the four rating columns and drop rows with missing values."""
    return reviews.select(RATING_COLUMNS).filter(is_complete())


def filter_valid_rows(reviews: DataFrame) -> DataFrame:
    """Select the four rating columns and drop rows with missing values or an out-of-range rating."""
    return reviews.select(RATING_COLUMNS).filter(is_valid())


def distinct_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs."""
    return ratings.select(PAIR).distinct()


def latest_per_pair(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest rating per user-item pair, breaking ties by highest rating so the result is deterministic.

    Uses an aggregate instead of a window so that heavily duplicated pairs are partially aggregated before the shuffle.
    """
    latest = ratings.groupBy(*group_cols, *PAIR).agg(
        F.max(struct("timestamp", "rating")).alias("latest")
    )
    return latest.select(*group_cols, *PAIR, "latest.rating", "latest.timestamp")


def filter_min_ratings(ratings: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Keep rows whose user and item each have at least ``min_ratings`` rows in ``ratings``.

    This is a single-pass filter, so some remaining ids may end up below the minimum. Use the k-core for a guarantee.
    """
    staged = stage(ratings)
    return filter_min_ratings_stored(staged.df, staged.n_rows, min_ratings)


def filter_min_ratings_stored(
    ratings: DataFrame, max_rows: int, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Apply :func:`filter_min_ratings` to an already materialized table.

    ``max_rows`` is an upper bound on its row count, which also bounds how many ids can pass the filter.
    """
    filtered = ratings
    for key in PAIR:
        active_ids = (
            count_by(ratings, key).filter(col("n_ratings") >= min_ratings).select(key)
        )
        filtered = semi_join_ids(
            filtered, *tighten_row_bound(active_ids, max_rows // max(min_ratings, 1))
        )
    return filtered.select(ratings.columns)


def reduce_reviews(reviews: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Keep the latest complete rating per pair, then apply :func:`filter_min_ratings`.

    Out-of-range ratings are retained so that validation can report them.
    """
    return filter_min_ratings(
        latest_per_pair(filter_complete_rows(reviews)), min_ratings
    )


def clean_ratings(reviews: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Prepare ratings for training: apply :func:`reduce_reviews`, then drop out-of-range ratings."""
    return reduce_reviews(reviews, min_ratings).filter(in_range())


def with_rating_counts(pairs: DataFrame) -> DataFrame:
    """Add ``n_by_user`` and ``n_of_item``, the row counts per user and per item, to a materialized table."""
    with_user_counts = lookup(pairs, count_by(pairs, USER, "n_by_user"), USER)
    return lookup(with_user_counts, count_by(pairs, ITEM, "n_of_item"), ITEM)


def min_rating_count() -> Column:
    """Return the highest ``min_ratings`` at which a row of :func:`with_rating_counts` passes the single-pass filter."""
    return least("n_by_user", "n_of_item")


def find_remaining_below_minimum(
    pairs: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Find users and items that the single-pass filter keeps but leaves below the minimum, with before/after counts."""
    passes_filter = (min_rating_count() >= min_ratings).alias("kept")
    counts = (
        explode_sides(with_rating_counts(pairs), passes_filter)
        .groupBy(SIDE_ID)
        .agg(count("*").alias("n_before"), count_if("kept").alias("n_after"))
    )
    return counts.filter(col("n_after").between(1, min_ratings - 1))


def find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Summarize duplicate user-item pairs. ``tied`` flags pairs with conflicting ratings at the latest timestamp."""
    versions = ratings.groupBy(RATING_COLUMNS).count()
    max_latest_rating = F.max(struct("timestamp", "rating"))["rating"]
    min_latest_rating = -F.max(struct("timestamp", (-col("rating")).alias("negated")))[
        "negated"
    ]
    pair_stats = versions.groupBy(PAIR).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        (max_latest_rating != min_latest_rating).alias("tied"),
    )
    return pair_stats.filter(col("n_rows") > 1)


def explain_drops(reviews: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Return every row dropped by :func:`reduce_reviews`, with the first ``reason`` that applies."""
    # Materialized row ids distinguish exact duplicates and give the anti join a skew-free key.
    rows = materialize(
        reviews.select(*RATING_COLUMNS, monotonically_increasing_id().alias("row"))
    )
    complete = rows.filter(is_complete())
    latest = complete.groupBy(PAIR).agg(
        F.max(struct("timestamp", "rating", "row")).alias("latest")
    )
    deduped = materialize(latest.select(*PAIR, "latest.*"))

    user_below_min = col("n_by_user") < min_ratings
    item_below_min = col("n_of_item") < min_ratings
    reason = (
        when(user_below_min & item_below_min, "thin_both")
        .when(user_below_min, "thin_user")
        .otherwise("thin_item")
    )

    incomplete = rows.filter(~is_complete()).select(
        *RATING_COLUMNS, lit("incomplete").alias("reason")
    )
    superseded = complete.join(deduped, "row", "left_anti").select(
        *RATING_COLUMNS, lit("superseded")
    )
    below_min = (
        with_rating_counts(deduped)
        .filter(user_below_min | item_below_min)
        .select(*RATING_COLUMNS, reason)
    )
    return incomplete.union(superseded).union(below_min)
