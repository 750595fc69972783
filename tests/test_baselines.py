import random

import pytest

from starloom.operators.chart_lists import recommend_top_unseen
from starloom.operators.item_similarity import compute_item_neighbours
from starloom.operators.user_similarity import find_similar_users
from starloom.sources.outputs import create_small_df
from tests import brute_force
from tests.shops import dense_pairs, skewed_pairs, with_random_ratings
from tests.support import assert_rows_equal, create_ratings_df


@pytest.mark.parametrize("n", [10, 70])
def test_recommends_top_unseen_items_regardless_of_history_length(spark, n):
    rng = random.Random(0)
    scores = {f"i{i}": float(rng.randrange(20)) for i in range(200)}
    ranked_items = [item for item, _ in brute_force.best(scores, 200)]
    seen = {
        f"top {n_seen}": ranked_items[:n_seen]
        for n_seen in (0, 54, 55, 63, 64, 128, 195, 200)
    }
    seen |= {"scattered": rng.sample(ranked_items, 185), "off the chart": ["unscored"]}

    recommendations = recommend_top_unseen(
        create_small_df(spark, scores.items(), "parent_asin string, score double"),
        create_small_df(spark, zip(seen), "user_id string"),
        create_ratings_df(
            spark,
            [(user, item) for user in seen for item in seen[user]]
            + [("not asked for", "i1")],
        ),
        n,
    )

    expected = {
        user: brute_force.best(scores, n, items) for user, items in seen.items()
    }
    assert_rows_equal(
        recommendations,
        [
            (user, rank, *entry)
            for user in seen
            for rank, entry in enumerate(expected[user], 1)
        ],
    )


@pytest.mark.parametrize(
    "limits",
    [
        {"cells_per_tile": 400},
        {"whale_ratings": 25},
        {"cells_per_tile": 400, "whale_ratings": 25},
    ],
    ids=["items split over tiles", "whales", "both"],
)
def test_item_neighbours_are_exact_with_hot_users_and_items(spark, limits, monkeypatch):
    monkeypatch.setattr("starloom.operators.item_similarity.RATINGS_PER_LIST", 7)
    hot_user_pairs = [
        (f"whale{step}", f"i{item}")
        for step in (1, 2, 3)
        for item in range(0, 120, step)
    ]
    ratings = with_random_ratings(
        [*skewed_pairs(5), *hot_user_pairs, *dense_pairs("ring"), ("alone", "unshared")]
    )
    assert_rows_equal(
        compute_item_neighbours(create_ratings_df(spark, ratings), 4, **limits),
        brute_force.item_neighbours(ratings, 4),
    )


@pytest.mark.parametrize(
    ("min_jaccard", "small_set"), [(0.5, 32), (0.5, 8), (1 / 3, 0)]
)
def test_finds_all_similar_user_pairs(spark, min_jaccard, small_set):
    rng = random.Random(1)
    pairs = [
        *skewed_pairs(6),
        *dense_pairs("ring"),
        *(("ring-friend", f"ring-item{i}") for i in range(6)),
    ]
    for group, size in enumerate([5, 6, 8, 9, 12, 16, 17, 30, 40, 70]):
        item_pool = [f"i{item}" for item in rng.sample(range(150), size * 3 // 2)]
        for member in range(6):
            pairs += [
                (f"f{group}-{member}", item)
                for item in rng.sample(
                    item_pool, rng.randint(size // 2, len(item_pool))
                )
            ]
    expected = brute_force.similar_users(pairs, min_jaccard, 5)
    assert len(expected) > 60
    assert_rows_equal(
        find_similar_users(
            create_ratings_df(spark, pairs), min_jaccard, small_set=small_set
        ),
        expected,
    )
