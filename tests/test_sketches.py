from collections import Counter
from datetime import UTC, datetime

import pytest

from starloom.operators import sketches
from starloom.operators.cleaning import distinct_pairs
from starloom.sources.scratch import materialize
from tests import brute_force
from tests.support import assert_rows_equal, create_ratings_df


@pytest.fixture(scope="module")
def reviews(spark):
    """Generate reviews with enough distinct IDs to saturate every sketch, a hot item and a few edge-case rows."""
    random_df = spark.range(0, 120_000, 1, 6).selectExpr(
        "string(int(pow(rand(1), 2) * 80000)) AS user_id",
        "if(id % 3 = 0, 'hot', string(int(exp(rand(2) * 14)))) AS parent_asin",
        "4.0D AS rating",
        "1600000000000 + id * 100000 AS timestamp",
    )
    edge_cases = [
        (None, "x"),
        ("x", None),
        (None, None),
        ("", ""),
        ("early", "x", 4.0, -1),
        ("late", "x", 4.0, 2**63 - 1),
    ]
    return materialize(random_df.union(create_ratings_df(spark, edge_cases)))


@pytest.fixture(scope="module")
def rows(reviews):
    return reviews.collect()


def test_profile_is_within_three_percent(reviews, rows):
    profile = sketches.estimate_profile(reviews).first()
    exact_counts = [
        len({row[0] for row in rows}),
        len({row[1] for row in rows}),
        len({row[:2] for row in rows}),
    ]
    assert profile.n_reviews == len(rows)
    assert [profile.n_users, profile.n_items, profile.n_pairs] == pytest.approx(
        exact_counts, rel=0.03
    )


def test_profile_counts_null_as_a_distinct_value(spark):
    reviews = create_ratings_df(
        spark, [(None, "x"), ("x", None), (None, None), ("", ""), ("", "")]
    )
    assert_rows_equal(sketches.estimate_profile(reviews), [(5, 3, 3, 4, 5 / 9)])


@pytest.mark.parametrize(
    "estimate", [sketches.estimate_profile, sketches.estimate_monthly_reach]
)
def test_estimates_are_invariant_to_duplicates_and_row_order(reviews, estimate):
    original_df = reviews.coalesce(1)
    duplicated_df = reviews.union(reviews).repartition(11)
    assert_rows_equal(
        estimate(duplicated_df).drop("n_reviews", "density"),
        estimate(original_df).drop("n_reviews", "density").collect(),
    )


def test_monthly_reach_is_within_five_percent(reviews, rows):
    rows_with_month = [
        (
            datetime.fromtimestamp(timestamp_ms / 1_000, UTC).date().replace(day=1),
            user,
            item,
        )
        for user, item, _, timestamp_ms in rows
        if None not in (user, item) and 0 <= timestamp_ms < 2**62
    ]
    months = sketches.estimate_monthly_reach(reviews).collect()
    assert {month.month_start: month.n_reviews for month in months} == Counter(
        row[0] for row in rows_with_month
    )
    for month in months:
        month_rows = [row for row in rows_with_month if row[0] == month.month_start]
        cumulative_rows = [
            row for row in rows_with_month if row[0] <= month.month_start
        ]
        exact_counts = [
            len({row[i] for row in period})
            for period in (month_rows, cumulative_rows)
            for i in (1, 2)
        ]
        assert list(month[2:]) == pytest.approx(exact_counts, rel=0.05)


def test_quantiles_are_within_rank_error_bound(reviews, rows):
    degrees = brute_force.degrees({row[:2] for row in rows if None not in row[:2]})
    quantiles = sketches.estimate_activity_quantiles(
        distinct_pairs(reviews.dropna())
    ).collect()
    assert len(quantiles) == 12
    for side, quantile, n_ids, n_ratings in quantiles:
        counts = sorted(count for node, count in degrees.items() if node[0] == side)
        acceptable_counts = [
            count
            for rank, count in enumerate(counts, 1)
            if abs(rank - quantile * n_ids) <= 0.0005 * n_ids + 1
        ]
        assert n_ids == len(counts)
        assert n_ratings in acceptable_counts


def test_heavy_hitters_include_all_frequent_items_and_no_rare_items(reviews, rows):
    counts = Counter(row.parent_asin for row in rows if row.parent_asin is not None)
    n = counts.total()
    heavy_hitters = {
        row.parent_asin: row.n_reviews
        for row in sketches.estimate_heavy_items(reviews).collect()
    }
    assert {
        item for item, count in counts.items() if count >= 0.002 * n
    } <= heavy_hitters.keys()
    assert all(
        counts[item] >= 0.001 * n >= abs(estimate - counts[item])
        for item, estimate in heavy_hitters.items()
    )
