"""Test that streaming results match their reference SQL regardless of batching, input order and restarts."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import raise_error

from starloom import schema
from starloom.operators.factorization import Hyperparameters
from starloom.operators.recommend import recommend_top_items
from starloom.operators.training import train
from starloom.sources.shop import read_table, stream_parquet
from starloom.streaming.monitors import (
    DailyDistributionStream,
    ModelErrorStream,
    QualityMonitorStream,
)
from starloom.streaming.ratings import (
    ItemStatsStream,
    LatestRatingsStream,
    ReducedRatingsStream,
    ThresholdCrossingsStream,
)
from tests.shops import make_dirty_tables, low_rank_ratings, write_table
from tests.support import assert_rows_equal, create_ratings_df

NOON = datetime(2023, 9, 1, 12)


@pytest.fixture(scope="module")
def models(spark):
    ratings_df = create_ratings_df(spark, low_rank_ratings())
    return [train(ratings_df, Hyperparameters(rank, iterations=2)) for rank in (2, 3)]


def test_threshold_crossings_stream_does_not_reread_initial_reviews_on_restart(
    spark, tmp_path
):
    initial_reviews_df = create_ratings_df(spark, [("u", "i"), ("u", "i")])
    ThresholdCrossingsStream(
        spark, str(tmp_path / "job"), initial_reviews_df, min_ratings=2
    )
    failing_df = initial_reviews_df.withColumn(
        "rating", raise_error("read again").cast("double")
    )
    resumed_stream = ThresholdCrossingsStream(
        spark, str(tmp_path / "job"), failing_df, min_ratings=2
    )
    write_table(
        tmp_path / "in" / "a.parquet", "review_feed", [(NOON, "u", "j", 4.0, 1)]
    )
    assert_rows_equal(
        resumed_stream.catch_up(
            stream_parquet(spark, str(tmp_path / "in"), schema.FEED_SCHEMA)
        ),
        [("user", "u", 1, NOON)],
    )
