from math import sqrt
from statistics import median

from pyspark.ml.feature import StringIndexer

from starloom.operators.indexing import build_index, with_index
from starloom.operators.splits import random_split, sample_users
from starloom.queries.model_inputs import train_test_split
from starloom.queries.sql_steps import CLEANING_CTES
from starloom.schema import PAIR
from tests import brute_force
from tests.shops import skewed_pairs
from tests.support import assert_rows_equal, create_ratings_df, run_sql


def test_index_matches_string_indexer_across_partitions(spark, as_if_large):
    ratings = create_ratings_df(
        spark, skewed_pairs(3, n_users=400, n_items=150, n_draws=2_000)
    )
    indexer = StringIndexer(
        inputCols=PAIR, outputCols=[f"{key}_idx" for key in PAIR]
    ).fit(ratings)
    assert_rows_equal(
        with_index(ratings, build_index(ratings)), indexer.transform(ratings).collect()
    )


def test_split_and_sample_depend_on_seed_but_not_partitioning(spark):
    ratings = create_ratings_df(spark, skewed_pairs(4))
    for sampler in (random_split, sample_users):
        baseline = sampler(ratings).collect()
        assert_rows_equal(sampler(ratings.repartition(7)), baseline)
        assert set(sampler(ratings, seed=1).collect()) != set(baseline)


def test_split_holds_out_about_20_percent_of_each_subgroup(spark, sample_shop):
    rows = train_test_split(spark, sample_shop).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        run_sql(sample_shop, f"WITH {CLEANING_CTES} SELECT * FROM ratings")[1],
    )

    (_, most_rated_item), _ = brute_force.degrees(rows).most_common(1)[0]
    median_timestamp = median(row.timestamp for row in rows)
    groups = [
        rows,
        [row for row in rows if row.parent_asin == most_rated_item],
        [row for row in rows if row.timestamp <= median_timestamp],
        *(
            [row for row in rows if row.rating == rating]
            for rating in {row.rating for row in rows}
        ),
    ]
    for group in groups:
        assert (
            abs(sum(row.split == "test" for row in group) - 0.2 * len(group))
            <= 2 * sqrt(len(group)) + 1
        )
