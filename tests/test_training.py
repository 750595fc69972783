import numpy as np
import pytest
from pyspark import SparkContext

from starloom.operators.factorization import Hyperparameters
from starloom.operators.splits import part, random_split
from starloom.operators.training import compute_block_count, train
from starloom.sources.scratch import materialize
from tests import brute_force
from tests.shops import low_rank_ratings
from tests.support import assert_rows_equal, create_ratings_df, get_vectors_by_id

SMALL_SETTINGS = Hyperparameters(rank=2, reg_param=0.05)
IMPLICIT_SETTINGS = Hyperparameters(rank=3, implicit=True, iterations=3)


@pytest.fixture(scope="module")
def split(spark):
    ratings_df = materialize(random_split(create_ratings_df(spark, low_rank_ratings())))
    return part(ratings_df, "train"), part(ratings_df, "test")


@pytest.fixture(scope="module")
def model(split):
    return train(split[0], SMALL_SETTINGS)


def error_of_the_mean(split):
    train_ratings, test_ratings = ([row.rating for row in df.collect()] for df in split)
    return brute_force.rmse(np.array(test_ratings) - np.mean(train_ratings))


def test_predictions_are_dot_products_and_unknown_ids_are_not_scored(spark, model):
    vectors = model.vectors.collect()
    expected = float(
        get_vectors_by_id(vectors, "user")["u1"]
        @ get_vectors_by_id(vectors, "item")["i2"]
    )
    pairs_df = create_ratings_df(
        spark, [("u1", "i2"), ("i2", "u1"), ("u1", None)]
    ).select("user_id", "parent_asin")
    assert_rows_equal(model.predict(pairs_df), [("u1", "i2", expected)])
    unknown_rows = [("i2", "u1", None), ("u1", None, None)]
    assert_rows_equal(
        model.predict(pairs_df, keep_unknown=True),
        [("u1", "i2", expected), *unknown_rows],
    )


def test_training_is_deterministic(model, split):
    assert_rows_equal(
        train(split[0], SMALL_SETTINGS).predict(split[1]),
        model.predict(split[1]).collect(),
        tolerance=1e-5,
    )


def test_model_is_independent_of_cluster_size(split, monkeypatch):
    monkeypatch.setattr("starloom.operators.training.SMALLEST_BLOCK", 300)

    def train_with_parallelism(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        rows = train(
            materialize(split[0].repartition(n_cores)),
            Hyperparameters(rank=2, iterations=2),
        ).vectors.collect()
        assert None not in {row.idx for row in rows}
        return [(row.side, row.id, row.idx, *row.features) for row in rows]

    assert_rows_equal(
        train_with_parallelism(1), train_with_parallelism(16), tolerance=1e-5
    )


def test_block_count_and_size_grow_with_rating_count():
    assert [
        compute_block_count(n) for n in (0, 8_000, 56_000, 10**6, 10**8, 10**12)
    ] == [1, 1, 4, 4, 10, 1_000]


def test_shuffled_vector_count_scales_linearly_with_rating_count():
    def count_shuffled_user_vectors(n_ratings):
        users, items = np.random.default_rng(0).integers(
            n_ratings // 16, size=(2, n_ratings)
        )
        n_blocks = compute_block_count(n_ratings)
        return np.count_nonzero(np.bincount(users * n_blocks + items % n_blocks))

    assert count_shuffled_user_vectors(5_000_000) == pytest.approx(
        10 * count_shuffled_user_vectors(500_000), rel=0.01
    )


def test_implicit_training_separates_two_user_segments(spark):
    interactions = [
        (user, item) for user in range(20) for item in range(10) if user % 2 == item % 2
    ]
    ratings_df = create_ratings_df(
        spark, [(f"u{user}", f"i{item}") for user, item in interactions if user != item]
    )
    rows = train(ratings_df, Hyperparameters(rank=2, implicit=True)).vectors.collect()
    user_vectors = get_vectors_by_id(rows, "user")
    item_vectors = get_vectors_by_id(rows, "item")
    for held_out in range(10):
        user_vector = user_vectors[f"u{held_out}"]
        assert (
            user_vector @ item_vectors[f"i{held_out}"]
            > user_vector @ item_vectors[f"i{9 - held_out}"]
        )


def test_hyperparameters_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Hyperparameters(reg_param=0)
