"""Backtesting: evaluate a model on the year that follows its training cutoff."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit, row_number

from starloom.concurrency import side_by_side
from starloom.operators.cleaning import (
    filter_min_ratings_stored,
    latest_per_pair,
    filter_valid_rows,
)
from starloom.operators.factorization import DEFAULT_HYPERPARAMETERS, Hyperparameters
from starloom.plans.comparisons import HOLDOUT_METRICS_SCHEMA, evaluate_holdout
from starloom.schema import PAIR
from starloom.sources.outputs import create_small_df
from starloom.sources.scratch import StagedTable, scratch_scope, stage

TEST_YEARS = (2020, 2021, 2022, 2023)


def backtest(
    reviews: DataFrame,
    years: Sequence[int] = TEST_YEARS,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """For each ``test_year``, clean and train as of the start of that year (UTC), and score pairs first rated in it.

    Cleaning is point-in-time too: later edits to a rating, and later ratings that bring a user or item up to the
    minimum count, do not leak into training. Returns ``n_train`` and the metrics from
    :func:`starloom.plans.comparisons.evaluate_holdout`.
    """

    def evaluate_year(versions: StagedTable, year: int) -> tuple:
        is_superseded = coalesce(_is_before(year, "next_timestamp"), lit(False))
        snapshot = versions.df.filter(_is_before(year) & ~is_superseded).select(
            *PAIR, "rating"
        )
        staged_train = stage(filter_min_ratings_stored(snapshot, versions.n_rows))
        test_df = versions.df.filter(
            col("is_first") & ~_is_before(year) & _is_before(year + 1)
        ).select(*PAIR, "rating")
        return (
            year,
            staged_train.n_rows,
            *evaluate_holdout(staged_train.df, test_df, params),
        )

    spark = reviews.sparkSession
    with scratch_scope(spark):
        versions = stage(
            _build_rating_versions(
                filter_valid_rows(reviews),
                sorted({*years, *(year + 1 for year in years)}),
            )
        )
        rows = side_by_side(
            spark, [partial(evaluate_year, versions, year) for year in years]
        )
    return create_small_df(
        spark, rows, f"test_year int, n_train bigint, {HOLDOUT_METRICS_SCHEMA}"
    )


def _build_rating_versions(
    valid_reviews: DataFrame, cutoff_years: Sequence[int]
) -> DataFrame:
    """Return each user-item pair's latest rating per period, where periods end at the start of each cutoff year.

    Adds ``next_timestamp``, the timestamp of the next version, and ``is_first``, which flags the earliest version.
    """
    period = sum((_is_before(year).cast("int") for year in cutoff_years), lit(0))
    latest = latest_per_pair(
        valid_reviews.withColumn("period", period).filter("period > 0"), "period"
    ).drop("period")
    # Each pair has at most one row per period, so the window partitions stay small.
    window = Window.partitionBy(*PAIR).orderBy("timestamp")
    is_first = row_number().over(window) == 1
    return latest.withColumns(
        {"next_timestamp": lead("timestamp").over(window), "is_first": is_first}
    )


def _is_before(year: int, column: str = "timestamp") -> Column:
    return col(column) < int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) * 1000
