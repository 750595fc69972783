import pytest

from starloom.operators.cleaning import (
    filter_complete_rows,
    filter_min_ratings,
    latest_per_pair,
    find_remaining_below_minimum,
)
from starloom.operators.cores import k_core
from starloom.operators.profiling import (
    compute_matrix_profile,
    compute_rating_distribution,
)
from starloom.operators.quality import ValidationError, validate, validate_minimum
from tests.shops import NAN, dense_pairs
from tests.support import assert_rows_equal, get_executed_plan, create_ratings_df

# Includes a user who only meets the minimum rating count because of three items that fall below it.
CASCADING_PAIRS = [
    *dense_pairs("b"),
    *(("loner", item) for item in ("b-item0", "b-item1", "x", "y", "z")),
]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_latest_complete_row_and_breaks_ties_by_highest_rating(
    spark, partitions
):
    versions = [(2.0, 1), (5.0, 3), (4.0, 3), (NAN, 9), (None, 9), (5.0, None)]
    reviews = create_ratings_df(
        spark,
        [("u", "i", *version) for version in versions] + [("U", "i"), (None, "i")],
    )
    latest = latest_per_pair(filter_complete_rows(reviews.repartition(partitions)))
    assert_rows_equal(latest, [("u", "i", 5.0, 3), ("U", "i", 4.0, 1)])


def test_k_core_removes_user_left_below_minimum_by_single_pass(spark):
    ratings = create_ratings_df(spark, CASCADING_PAIRS)
    assert filter_min_ratings(ratings).count() == 27
    assert_rows_equal(find_remaining_below_minimum(ratings), [("user", "loner", 5, 2)])
    assert_rows_equal(
        k_core(ratings).select("user_id", "parent_asin"), dense_pairs("b")
    )


@pytest.mark.parametrize(("broadcast_ids", "n_broadcasts"), [(6, 2), (5, 1), (4, 0)])
def test_broadcast_depends_on_active_id_count_not_on_rows_below_minimum(
    spark, as_if_large, monkeypatch, broadcast_ids, n_broadcasts
):
    monkeypatch.setattr("starloom.operators.skew.BROADCAST_IDS", broadcast_ids)
    filtered = filter_min_ratings(
        create_ratings_df(
            spark, [*CASCADING_PAIRS, *((f"once{i}", "b-item0") for i in range(100))]
        )
    )
    assert get_executed_plan(filtered).count("BroadcastHashJoin") == n_broadcasts
    assert_rows_equal(
        filtered.select("user_id", "parent_asin"),
        [*dense_pairs("b"), ("loner", "b-item0"), ("loner", "b-item1")],
    )


def test_profile_counts_null_id_as_one_distinct_value(spark):
    assert_rows_equal(
        compute_matrix_profile(
            create_ratings_df(spark, [(None, "i"), (None, "j"), ("a", "i")])
        ),
        [(3, 2, 2, 0.75, 0.25)],
    )


def test_rating_distribution_sorts_null_first_and_nan_last(spark):
    reviews = create_ratings_df(
        spark, [("u", "i", rating) for rating in (NAN, 5.0, None, 0.5, 5.0)]
    )
    assert [
        str(row.rating) for row in compute_rating_distribution(reviews).collect()
    ] == ["None", "0.5", "5.0", "nan"]


@pytest.mark.parametrize(
    ("rows", "broken"),
    [
        ([("u", "i", 5.5)], ["rating_range"]),
        ([("u", "i", NAN)], ["rating_range"]),
        ([("u", "i", None)], ["no_nulls"]),
        ([("u", "i"), ("u", "i", 1.0, 2)], ["no_repeats"]),
        ([], ["non_empty"]),
        ([(None, "i", 0.5), (None, "i")], ["rating_range", "no_nulls", "no_repeats"]),
    ],
)
def test_validation_reports_all_failed_rules(spark, rows, broken):
    with pytest.raises(ValidationError, match=", ".join(broken)) as exc_info:
        validate(create_ratings_df(spark, rows))
    assert exc_info.value.broken == broken
    assert len(exc_info.value.results) == 6


def test_minimum_rating_count_is_enforced_only_when_requested(spark):
    ratings = filter_min_ratings(create_ratings_df(spark, CASCADING_PAIRS))
    assert validate(ratings)[-2:] == [
        ("min_per_user", False, 2, None),
        ("min_per_item", False, 5, None),
    ]
    for validator in (validate, validate_minimum):
        with pytest.raises(ValidationError) as exc_info:
            validator(ratings, 5)
        assert exc_info.value.broken == ["min_per_user"]
