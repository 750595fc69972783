import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.operators.biases import fit_biases
from starloom.operators.components import connected_components
from starloom.operators.core_decomposition import core_numbers
from starloom.operators.cores import core_additions, core_sweep, peel
from starloom.operators.graph import RatingGraph
from starloom.operators.sides import count_ratings_per_id
from starloom.queries import graph
from starloom.queries.baselines import user_item_bias_model
from starloom.queries.sql_steps import CLEANING_CTES
from starloom.schema import PAIR
from tests import brute_force
from tests.shops import dense_pairs, chained_pairs, skewed_pairs
from tests.support import assert_rows_equal, create_ratings_df, run_sql


def create_pairs_df(spark, pairs):
    return create_ratings_df(spark, pairs).select(PAIR)


def test_peeling_cascades_through_chain_without_broadcast(spark, as_if_large):
    pairs = skewed_pairs(2, n_users=300, n_draws=500) + chained_pairs("c", 24, width=3)
    result = peel(create_pairs_df(spark, pairs), 3)
    assert_rows_equal(result.core, brute_force.k_core(pairs, 3))
    assert len(result.trace) > 6
    assert result.trace[-1].n_ratings == len(pairs) - sum(
        step.n_removed for step in result.trace
    )


def test_empty_core_trace_ends_with_zero_removals(spark):
    result = peel(create_pairs_df(spark, [("a", "x"), ("b", "y")]))
    assert result.trace == [(0, 2, 2, 2, 0), (1, 0, 0, 0, 2), (2, 0, 0, 0, 0)]
    assert result.core.isEmpty()


def test_core_sweep_matches_individual_k_cores(spark):
    pairs = skewed_pairs(2, n_users=300, n_draws=900) + chained_pairs("c", 8, width=3)
    thresholds = [4, 1, 3, 2, 500]
    cores = {k: brute_force.k_core(pairs, k) for k in thresholds}
    expected = [
        (k, len(core), *(len({pair[side] for pair in core}) for side in (0, 1)))
        for k, core in cores.items()
    ]
    assert len({size for _, size, *_ in expected}) == len(thresholds)
    assert_rows_equal(
        core_sweep(create_pairs_df(spark, pairs), thresholds).drop(
            "density", "n_single_pass"
        ),
        expected,
    )


def test_core_additions_include_new_dense_block_and_connecting_edge(spark):
    old_pairs = dense_pairs("old")
    all_pairs = [
        *old_pairs,
        *dense_pairs("new"),
        ("old-user0", "new-item0"),
        ("old-user0", "rare"),
    ]
    assert_rows_equal(
        core_additions(
            create_pairs_df(spark, old_pairs), create_pairs_df(spark, all_pairs)
        ),
        all_pairs[len(old_pairs) : -1],
    )


def test_core_numbers_match_peeling_for_every_k(spark, awkward_shop):
    _, pairs = run_sql(awkward_shop, f"WITH {CLEANING_CTES} SELECT * FROM latest")
    degrees = brute_force.degrees(pairs)
    expected = brute_force.core_numbers(pairs)
    assert_rows_equal(
        graph.core_numbers(spark, awkward_shop),
        [(*node, degrees[node], expected[node]) for node in degrees],
    )


def test_only_nodes_with_decreased_bound_send_messages_after_first_round(
    spark, monkeypatch
):
    original_send = RatingGraph.send
    sender_counts = []

    def spy_send(graph, values, *args):
        sender_counts.append(values.count())
        return original_send(graph, values, *args)

    monkeypatch.setattr(RatingGraph, "send", spy_send)
    rows = core_numbers(
        create_pairs_df(
            spark, [*dense_pairs("b", 20, 20), *chained_pairs("c", 5, width=2)]
        )
    ).collect()
    assert {(row.id[0], row.core_number) for row in rows} == {("b", 20), ("c", 1)}
    assert sender_counts[:2] == [24, 25]
    assert max(sender_counts[2:]) == 2


def test_long_shuffled_chain_is_one_connected_component(spark):
    items = [f"i{number:03d}" for number in random.Random(0).sample(range(200), 200)]
    edges = [(f"u{i}", item) for i in range(199) for item in items[i : i + 2]]
    components = connected_components(
        create_pairs_df(spark, [*edges, ("i000", "island")])
    )
    assert_rows_equal(
        components.groupBy("component", "component_ratings").count(),
        [("i000", 398, 399), ("island", 1, 2)],
    )


def test_high_degree_node_is_split_across_rows_and_messages_all_neighbours(spark):
    pairs = create_pairs_df(spark, [(f"u{i}", "best-seller") for i in range(400)])
    rating_graph = RatingGraph.of(
        pairs, count_ratings_per_id(pairs), neighbours_per_row=20
    )
    assert rating_graph.links.agg(F.max(F.size("neighbours"))).first()[0] < 50
    messages = rating_graph.send(
        rating_graph.nodes.withColumn("value", col("n_ratings")), "item"
    )
    assert_rows_equal(
        messages.join(rating_graph.nodes, "node").select("id", "value"),
        [(f"u{i}", 400) for i in range(400)],
    )


def test_biases_match_dense_ridge_regression(spark, awkward_shop):
    _, ratings = run_sql(awkward_shop, f"WITH {CLEANING_CTES} SELECT * FROM ratings")
    degrees = brute_force.degrees(ratings)
    means = brute_force.adjusted_means(ratings, 5.0)
    assert_rows_equal(
        user_item_bias_model(spark, awkward_shop),
        [(*node, degrees[node], means[node]) for node in degrees],
    )


def test_constant_ratings_have_zero_bias_and_zero_penalty_is_rejected(spark):
    ratings = create_ratings_df(spark, [("a", "x"), ("b", "x")])
    assert_rows_equal(
        fit_biases(ratings),
        [("user", "a", 1, 4.0), ("user", "b", 1, 4.0), ("item", "x", 2, 4.0)],
    )
    with pytest.raises(ValueError, match="penalty"):
        fit_biases(ratings, penalty=0)
