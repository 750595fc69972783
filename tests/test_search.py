import numpy as np
import pytest

from starloom.operators.factorization import (
    VECTORS_SCHEMA,
    FactorModel,
    Hyperparameters,
)
from starloom.operators.ranking import top_per_group
from starloom.operators.recommend import (
    recommend_approx_top_items,
    recommend_debiased_items,
    flatten,
    find_similar_items,
    recommend_top_items,
)
from starloom.operators.search import VectorIndex, find_nearest_neighbours
from starloom.sources.outputs import create_small_df
from starloom.sources.scratch import materialize
from tests import brute_force
from tests.shops import EDGE_CASE_IDS
from tests.support import assert_rows_equal, create_vectors_df


def create_factor_model(spark, user_factors, item_factors):
    factors_by_side = {"user": user_factors, "item": item_factors}
    rows = [
        (side, entity_id, 0, 1, vector)
        for side, vectors in factors_by_side.items()
        for entity_id, vector in vectors.items()
    ]
    return FactorModel(
        create_small_df(spark, rows, VECTORS_SCHEMA), Hyperparameters(rank=2)
    )


def dot_product_scores(query, catalog):
    return {item_id: float(query @ vector) for item_id, vector in catalog.items()}


@pytest.mark.parametrize(
    "shelf_vectors",
    [1_000, 20, 3],
    ids=["one shelf", "several shelves", "shelves below n"],
)
def test_search_is_exact_with_ties_zeros_and_exclusions(spark, shelf_vectors):
    rng = np.random.default_rng(0)
    catalog = {
        item_id: rng.integers(-1, 4, 3)
        for item_id in [*EDGE_CASE_IDS, *(f"i{i}" for i in range(60))]
    }
    queries = {f"u{i}": rng.integers(-1, 3, 3) for i in range(40)} | {
        "zero": np.zeros(3)
    }
    exclusions = {
        query_id: set(rng.choice(list(catalog), 30).tolist())
        for query_id in list(queries)[5:]
    }
    exclusions |= {
        "u0": set(catalog),
        "u1": set(list(catalog)[2:]),
        "u2": {"not in the catalog"},
    }
    exclusions_df = create_small_df(
        spark,
        [(a, b) for a in exclusions for b in exclusions[a]],
        "id string, partner string",
    )

    index = VectorIndex(
        create_vectors_df(spark, catalog), shelf_vectors, queries_per_task=2
    )
    results = index.search(
        create_vectors_df(spark, queries), 5, exclusions_df
    ).collect()

    assert {row.id: list(map(tuple, row.matches)) for row in results} == {
        query_id: brute_force.best(
            dot_product_scores(query, catalog), 5, exclusions.get(query_id, ())
        )
        for query_id, query in queries.items()
    }


def test_replicated_vectors_per_shard_do_not_exceed_query_count(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("starloom.operators.search.materialize", materialize_spy)
    catalog = {f"i{i:02d}": np.array([1, 0]) for i in range(40)}
    queries = {f"u{i}": np.array([1, 1]) for i in range(16)}
    index = VectorIndex(
        create_vectors_df(spark, catalog), shelf_vectors=8, queries_per_task=2
    )
    results_df = index.search(create_vectors_df(spark, queries), 1)

    assert_rows_equal(
        materialized_dfs[-1].select("shelf", "copies"),
        [(shard, 2) for shard in range(1, 5)],
    )
    assert_rows_equal(
        results_df.selectExpr("id", "inline(matches)"),
        [(query_id, "i00", 1.0) for query_id in queries],
    )


def test_approximate_search_stops_early_with_high_recall(spark):
    rng = np.random.default_rng(1)
    catalog = {
        f"i{i}": vector
        for i, vector in enumerate(rng.gamma(1, size=(2_000, 16)).astype(np.float32))
    }
    queries = {
        f"u{i}": vector
        for i, vector in enumerate(rng.gamma(1, size=(300, 16)).astype(np.float32))
    }
    queries["zero"] = np.zeros(16)

    model = create_factor_model(
        spark,
        *(
            {entity_id: vector.tolist() for entity_id, vector in vectors.items()}
            for vectors in (queries, catalog)
        ),
    )
    hits = []
    for user, _, recommendations in recommend_approx_top_items(
        model, 10, max_cosine=0.8
    ).collect():
        scores, recs = dot_product_scores(queries[user], catalog), dict(recommendations)
        assert len(recs) == 10
        assert recs == pytest.approx({item: scores[item] for item in recs}, rel=1e-5)
        assert min(recs.values()) >= 0.8 * max(
            score for item, score in scores.items() if item not in recs
        )
        hits += [item in recs for item, _ in brute_force.best(scores, 10)]
    assert 0.9 <= np.mean(hits) < 1


def test_later_shards_return_only_matches_that_can_enter_top_n(spark, monkeypatch):
    merged_ids = []

    def top_per_group_spy(matches_df, *args):
        merged_ids.extend(row.match.id for row in matches_df.collect())
        return top_per_group(matches_df, *args)

    monkeypatch.setattr("starloom.operators.search.top_per_group", top_per_group_spy)
    catalog = {
        "longest": [2, 9],
        "worse": [1, 8],
        "also worse": [0, 7],
        "a tie": [2, 0],
    }
    results_df = VectorIndex(create_vectors_df(spark, catalog), shelf_vectors=1).search(
        create_vectors_df(spark, {"u": [1, 0]}), 1
    )

    assert sorted(merged_ids) == ["a tie", "longest"]
    assert_rows_equal(results_df.selectExpr("inline(matches)"), [("a tie", 2.0)])


def test_nearest_neighbours_exclude_self_and_break_ties_by_smallest_id(spark):
    vectors = {f"i{i:02d}": np.array([i % 3, 1]) for i in range(60)}
    results = find_nearest_neighbours(create_vectors_df(spark, vectors), 4).collect()
    assert {row.id: list(map(tuple, row.matches)) for row in results} == {
        item_id: brute_force.best(dot_product_scores(vector, vectors), 4, {item_id})
        for item_id, vector in vectors.items()
    }


def test_exclusions_are_read_once_for_all_shards(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    exclusions_df = create_small_df(
        spark, [("u", "i4"), ("u", "i2")], "id string, partner string"
    )
    index = VectorIndex(
        create_vectors_df(spark, {f"i{i}": [i] for i in range(1, 5)}), shelf_vectors=2
    )
    results_df = index.search(
        create_vectors_df(spark, {"u": [1]}),
        2,
        exclusions_df.mapInArrow(count_rows, exclusions_df.schema),
    )

    assert_rows_equal(
        results_df.selectExpr("inline(matches)"), [("i3", 3.0), ("i1", 1.0)]
    )
    assert rows_read.value == 2


def test_zero_vector_has_no_neighbours_and_is_never_a_neighbour(spark):
    model = create_factor_model(
        spark,
        {},
        {"a": [1.0, 0.0], "twin": [2.0, 0.0], "b": [3.0, 4.0], "zero": [0.0, 0.0]},
    )
    neighbours = {
        row.parent_asin: dict(row.neighbours)
        for row in find_similar_items(model).collect()
    }
    assert neighbours == {
        "a": pytest.approx({"twin": 1.0, "b": 0.6}),
        "twin": pytest.approx({"a": 1.0, "b": 0.6}),
        "b": pytest.approx({"a": 0.6, "twin": 0.6}),
        "zero": {},
    }


def test_debiased_recommendations_prefer_niche_over_popular_items(spark):
    item_factors = {
        "crowd pleaser": [2.0, 2.0],
        "left niche": [2.0, 0.0],
        "right niche": [0.0, 2.0],
    }
    model = create_factor_model(
        spark, {"left": [2.0, 0.5], "right": [0.5, 2.0]}, item_factors
    )
    assert {
        row.parent_asin for row in flatten(recommend_top_items(model, 1)).collect()
    } == {"crowd pleaser"}
    recs_df = flatten(recommend_debiased_items(model, n=1, discount=1.0))
    assert_rows_equal(
        recs_df, [("left", 1, "left niche", 1.5), ("right", 1, "right niche", 1.5)]
    )
