"""Baseline rating predictors and item scores for evaluating latent factor models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from starloom.functions.aggregates import rmse
from starloom.operators.skew import lookup
from starloom.schema import ITEM, USER

# Prior for the smoothed item mean: the number of pseudo-ratings added to each item, and their value.
PRIOR_RATINGS = 5
PRIOR_STARS = 3.0


def mean_predictor_errors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the test RMSE of the global, user and item training means, excluding cold-start users and items."""
    predictions = test
    for key, name in ((USER, "user_mean"), (ITEM, "item_mean")):
        predictions = lookup(
            predictions, train.groupBy(key).agg(avg("rating").alias(name)), key, "left"
        )
    predictions = predictions.withColumn(
        "global_mean", train.agg(avg("rating")).scalar()
    )

    predictors = ["global_mean", "user_mean", "item_mean"]
    is_scored = col("user_mean").isNotNull() & col("item_mean").isNotNull()
    metrics = predictions.agg(
        count("*").alias("n_test"),
        count_if(is_scored).alias("n_scored"),
        *[rmse(when(is_scored, col(name))).alias(name) for name in predictors],
    )
    unpivoted = metrics.unpivot(["n_test", "n_scored"], predictors, "predictor", "rmse")
    return unpivoted.select("predictor", "n_test", "n_scored", "rmse")


def smoothed_means(ratings: DataFrame) -> DataFrame:
    """Score each item by its Bayesian average rating, which shrinks rarely rated items toward the scale midpoint."""
    score = (F.sum("rating") + PRIOR_RATINGS * PRIOR_STARS) / (
        count("*") + PRIOR_RATINGS
    )
    return ratings.groupBy(ITEM).agg(score.alias("score"))


def popularity(ratings: DataFrame) -> DataFrame:
    """Score each item by its number of ratings."""
    return ratings.groupBy(ITEM).agg(count("*").cast("double").alias("score"))
