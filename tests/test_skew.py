"""Query plan tests for large, skewed data in which one key accounts for a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id, struct

from starloom.operators.cleaning import filter_min_ratings
from starloom.operators.ranking import top_per_group, add_position
from starloom.operators.sides import count_by
from starloom.operators.skew import lookup, tiled_join
from starloom.queries.cleaning import latest_ratings
from starloom.schema import RATING_COLUMNS
from starloom.sources.scratch import materialize
from tests.support import assert_rows_equal, get_executed_plan


@pytest.fixture(scope="module")
def hot_pairs(spark):
    """Generate skewed user-item pairs: a third belong to one user and another third to one item."""
    pairs_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id div 15)) AS user_id",
        "if(id % 3 = 1, 'hot', string(id % 9973)) AS parent_asin",
        "rand(1) AS rating",
    )
    return materialize(pairs_df)


@pytest.fixture
def small_skew_limits(configure, as_if_large):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )


def test_min_ratings_filter_uses_skew_joins_for_hot_user_and_item(
    hot_pairs, small_skew_limits
):
    assert (
        get_executed_plan(filter_min_ratings(hot_pairs)).count("Join(skew=true)") == 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(
    hot_pairs, small_skew_limits, how
):
    frequent_items_df = count_by(hot_pairs, "parent_asin").filter("n_ratings > 6")
    aggregated_df = (
        lookup(hot_pairs, frequent_items_df, "parent_asin", how)
        .groupBy("parent_asin")
        .agg(F.max(struct("*")))
    )
    assert "Join(skew=true)" in get_executed_plan(aggregated_df)


def test_top_per_group_limits_hot_group_before_shuffle(hot_pairs):
    plan = get_executed_plan(top_per_group(hot_pairs, ["parent_asin"], ["user_id"], 3))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_cleaning_uses_column_pruning_predicate_pushdown_and_partial_aggregation(
    spark, sample_shop, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(latest_ratings(spark, sample_shop))
    assert (
        "ReadSchema: struct<user_id:string,parent_asin:string,rating:double,timestamp:bigint>"
        in plan
    )
    assert (
        f"PushedFilters: [{', '.join(f'IsNotNull({name})' for name in RATING_COLUMNS)}]"
        in plan
    )
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(120).selectExpr("if(id < 100, 0, id) AS key", "id AS a")
    right_df = spark.range(110).selectExpr("if(id < 60, 0, id) AS key", "id AS b")
    rows = (
        tiled_join(left_df, right_df, "key", tile_rows=10)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_rows_equal(
        [row[:3] for row in rows], left_df.join(right_df, "key").collect()
    )
    assert len({row.task for row in rows if row.key == 0}) > 4


def test_positions_are_consecutive_across_partitions(spark, as_if_large):
    assert_rows_equal(
        add_position(spark.range(1_000).repartition(5), [desc("id")]),
        enumerate(range(999, -1, -1)),
    )
