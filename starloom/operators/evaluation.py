"""Evaluation metrics: prediction error and ranking quality on held-out ratings, and recommendation diversity."""

from collections.abc import Sequence
from itertools import accumulate
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from starloom.defaults import MAX_RATING_VALUE, NUM_RECOMMENDATIONS, MIN_RATING_VALUE
from starloom.functions.aggregates import collect_in_order, rmse, total
from starloom.operators.sides import join_to_pairs, count_by, count_ratings_per_id
from starloom.operators.skew import lookup
from starloom.schema import ITEM, PAIR, USER

# Minimum held-out rating for an item to count as relevant to a user.
RELEVANT_RATING = 4.0

ACTIVITY_BANDS = (1, 5, 10, 20, 50)


def prediction_error(predictions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n_scored``, ``rmse`` and ``mean_error`` (prediction minus rating), overall or per group."""
    prediction = col("prediction")
    return predictions.groupBy(*group_cols).agg(
        count(prediction).alias("n_scored"),
        rmse(prediction).alias("rmse"),
        avg(prediction - col("rating")).alias("mean_error"),
    )


def error_breakdown(
    predictions: DataFrame, train: DataFrame, bands: Sequence[int] = ACTIVITY_BANDS
) -> DataFrame:
    """Compute prediction error by user activity ``band`` and by rating rounded down to whole ``stars``.

    A user's band is the highest value in ``bands`` that does not exceed their number of training ratings.
    """
    band = coalesce(
        *[
            when(col("n_ratings") >= bound, bound)
            for bound in sorted(bands, reverse=True)
        ]
    )
    with_counts = lookup(predictions, count_by(train, USER), USER)
    return prediction_error(
        with_counts, band.alias("band"), floor("rating").cast("int").alias("stars")
    )


def cold_start_coverage(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the count and share of test ratings by whether their user, item, both or neither appear in ``train``."""
    with_counts = join_to_pairs(
        test, count_ratings_per_id(train), "n_ratings", how="left"
    )
    user_known = col("user_n_ratings").isNotNull()
    item_known = col("item_n_ratings").isNotNull()
    statuses = {
        "scored": user_known & item_known,
        "unknown_user": ~user_known & item_known,
        "unknown_item": user_known & ~item_known,
        "unknown_both": ~user_known & ~item_known,
    }
    counts = with_counts.agg(
        count("*").alias("n_test"),
        *[count_if(cond).alias(s) for s, cond in statuses.items()]
    )
    per_status = counts.unpivot("n_test", list(statuses), "status", "n_ratings")
    return per_status.select(
        "status", "n_ratings", try_divide("n_ratings", "n_test").alias("share")
    )


def relevant_pairs(test: DataFrame) -> DataFrame:
    """Return the held-out pairs rated at least :data:`RELEVANT_RATING`."""
    return test.filter(col("rating") >= RELEVANT_RATING).select(PAIR)


def get_evaluable_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the training users who have relevant test items, with the number of those items as ``n_relevant``."""
    return count_by(relevant_pairs(test), USER, "n_relevant").join(
        train.select(USER).distinct(), USER, "left_semi"
    )


def ranking_quality(
    recs: DataFrame, users: DataFrame, test: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Evaluate top-``n`` recommendations for the ``users`` returned by :func:`get_evaluable_users`.

    Adds ``listed`` (the recommended items in rank order), ``n_hits`` and ``ndcg``.
    """
    with_hits = recs.join(
        relevant_pairs(test).withColumn("hit", lit(True)), PAIR, "left"
    )
    per_user = with_hits.groupBy(USER).agg(
        collect_in_order(col(ITEM), "rank").alias("listed"),
        count("hit").alias("n_hits"),
        total(when(col("hit"), 1 / F.log2(col("rank") + 1))).alias("gain"),
    )
    ideal_dcgs = lit(list(accumulate(1 / log2(rank + 1) for rank in range(1, n + 1))))
    ideal_dcg = element_at(ideal_dcgs, least("n_relevant", lit(n)).cast("int"))
    return (
        users.join(per_user, USER, "left")
        .fillna(0, ["n_hits", "gain"])
        .select(
            USER,
            "n_relevant",
            coalesce("listed", array()).alias("listed"),
            "n_hits",
            (col("gain") / ideal_dcg).alias("ndcg"),
        )
    )


def mean_ranking_quality(
    per_user: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Aggregate the output of :func:`ranking_quality` into one row of mean precision, recall and NDCG."""
    return per_user.agg(
        count("*").alias("n_users"),
        avg(col("n_hits") / n).alias("mean_precision"),
        avg(col("n_hits") / col("n_relevant")).alias("mean_recall"),
        avg("ndcg").alias("mean_ndcg"),
    )


def item_exposure(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each rated item's ``n_ratings``, and its ``n_lists``, ``user_share`` and ``mean_rank`` in ``recs``."""
    rec_stats = recs.groupBy(ITEM).agg(
        count("*").alias("n_lists"), avg("rank").alias("mean_rank")
    )
    items = count_by(ratings, ITEM).join(rec_stats, ITEM, "left").fillna(0, ["n_lists"])
    n_users = ratings.agg(count_distinct(USER)).scalar()
    return items.select(
        ITEM,
        "n_ratings",
        "n_lists",
        (col("n_lists") / n_users).alias("user_share"),
        "mean_rank",
    )


def concentration(exposure: DataFrame) -> DataFrame:
    """Filter a materialized :func:`item_exposure` table to recommended items.

    Adds ``catalog_coverage``, their share of all items.
    """
    is_recommended = col("n_lists") > 0
    coverage = exposure.agg(try_divide(count_if(is_recommended), count("*"))).scalar()
    return exposure.filter(is_recommended).withColumn("catalog_coverage", coverage)


def score_range(recs: DataFrame) -> DataFrame:
    """Return the min, mean and max score per rank, and the number of scores outside the rating scale."""
    return recs.groupBy("rank").agg(
        count("*").alias("n_scores"),
        count_if(col("score") < MIN_RATING_VALUE).alias("n_below"),
        count_if(col("score") > MAX_RATING_VALUE).alias("n_above"),
        F.min("score").alias("min_score"),
        avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )
