"""Tests for shuffles and materialization in model jobs when tables exceed Spark's broadcast threshold."""

import re
from datetime import UTC, date, datetime

import pytest

from starloom.functions.times import MILLIS_PER_DAY
from starloom.operators.factorization import (
    VECTORS_SCHEMA,
    FactorModel,
    Hyperparameters,
)
from starloom.operators.ranking import top_per_group
from starloom.operators.recommend import (
    flatten,
    rank_candidates,
    recommend_top_items,
    recommend_unseen_with_fallback,
)
from starloom.operators.search import VectorIndex
from starloom.operators.skew import lookup
from starloom.operators.splits import part
from starloom.operators.training import TrainingSet
from starloom.plans.backtest import backtest
from starloom.plans.comparisons import SPLITS, compare_splits, evaluate_holdout
from starloom.plans.export import export_recommendations
from starloom.plans.report import write_chart_tables
from starloom.queries.factor_model import als_popularity_bias
from starloom.queries.inputs import load_train_and_test
from starloom.schema import PAIR
from starloom.sources import scratch
from starloom.sources.outputs import create_small_df, write_csv
from starloom.streaming.monitors import ModelErrorStream
from tests.support import assert_rows_equal, create_ratings_df, create_vectors_df

TINY_SETTINGS = Hyperparameters(rank=2, iterations=1)
RATING_COLUMNS = [*PAIR, "rating"]
REVIEWS = [
    (f"u{i // 6}", f"i{i % 6}", 1.0 + i % 5, i * 7 % 36 * MILLIS_PER_DAY)
    for i in range(36)
]


@pytest.fixture
def stored(configure, monkeypatch):
    """Disable automatic broadcast joins and record every DataFrame written to scratch storage."""
    stored_dfs, original_store = [], scratch._stored

    def store_spy(df, path):
        stored_dfs.append(df)
        return original_store(df, path)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "_stored", store_spy)
    return stored_dfs


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    create_ratings_df(spark, REVIEWS).write.parquet(f"{data_dir}/reviews.parquet")
    create_small_df(spark, [], "parent_asin string, title string").write.parquet(
        f"{data_dir}/products.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def model(spark):
    users = [
        ("user", user_id, idx, 1, [1.0])
        for idx, user_id in enumerate(["asking", "silent"])
    ]
    items = [("item", f"i{idx}", idx, 4 - idx, [float(idx)]) for idx in range(1, 4)]
    return FactorModel(
        create_small_df(spark, [*users, *items], VECTORS_SCHEMA),
        Hyperparameters(rank=1),
    )


def filter_tables_with_columns(columns, dfs):
    return [df for df in dfs if set(columns) <= set(df.columns)]


def count_shuffles_with_columns(columns, *dfs):
    """Count the shuffles in the physical plans of ``dfs`` whose input includes all of ``columns``."""
    explain = dfs[0].sparkSession._jvm.PythonSQLUtils.explainString
    plans = "".join(explain(df._jdf.queryExecution(), "formatted") for df in dfs)
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans)
    return sum(
        set(columns) <= set(re.findall(r"(\w+)#", exchange_input))
        for exchange_input in exchange_inputs
    )


@pytest.mark.parametrize("shelf_vectors", [4, 2], ids=["one shelf", "two shelves"])
def test_search_exclusions_add_no_vector_shuffles(spark, stored, shelf_vectors):
    index = VectorIndex(
        create_vectors_df(spark, {f"i{i}": [i] for i in range(1, 5)}), shelf_vectors
    )

    def count_vector_shuffles(exclude_df, expected_ids):
        stored.clear()
        results_df = index.search(create_vectors_df(spark, {"u": [1]}), 3, exclude_df)
        assert [match.id for match in results_df.first().matches] == expected_ids
        return count_shuffles_with_columns(["features"], results_df, *stored)

    pairs_df = create_small_df(
        spark, [("u", "i4"), ("u", "i2"), ("absent", "i1")], "id string, partner string"
    )
    assert (
        count_vector_shuffles(pairs_df, ["i3", "i1"])
        == count_vector_shuffles(None, ["i4", "i3", "i2"])
        > 0
    )


def test_compare_splits_materializes_ratings_once(spark, stored):
    ratings_df = create_ratings_df(spark, REVIEWS)
    comparison_df = compare_splits(ratings_df, TINY_SETTINGS)
    assert len(filter_tables_with_columns(RATING_COLUMNS, stored)) == 1

    split_dfs = {name: add_split(ratings_df) for name, add_split in SPLITS.items()}
    expected = [
        (name, *evaluate_holdout(part(df, "train"), part(df, "test"), TINY_SETTINGS))
        for name, df in split_dfs.items()
    ]
    assert_rows_equal(comparison_df, expected, tolerance=1e-6)


def test_backtest_deduplicates_reviews_once_for_all_years(spark, stored):
    def get_year_start_ms(year):
        return int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) * 1000

    early_reviews = [(user, item, 3.0, 0) for user, item, *_ in REVIEWS[1:]]
    edits = [
        (1.0, get_year_start_ms(2020)),
        (5.0, get_year_start_ms(2021) - 1),
        (3.0, get_year_start_ms(2021)),
        (1.0, get_year_start_ms(2022)),
    ]
    late_reviews = [
        ("u1", "i6", 3.0, get_year_start_ms(2022)),
        ("u2", "i6", 3.0, get_year_start_ms(2023)),
    ]
    reviews_df = create_ratings_df(
        spark, [*early_reviews, *(("u0", "i0", *edit) for edit in edits), *late_reviews]
    )
    backtest_df = backtest(reviews_df, [2020, 2022], TINY_SETTINGS)

    assert_rows_equal(
        backtest_df.drop("rmse"), [(2020, 35, 1, 1, 2.0), (2022, 36, 1, 0, None)]
    )
    assert len(filter_tables_with_columns(["timestamp"], stored)) == 1


@pytest.mark.parametrize(("broadcast_ids", "n_shuffles"), [(3, 0), (2, 1), (1, 2)])
def test_id_indexing_skips_ratings_shuffle_for_each_broadcast_side(
    spark, stored, monkeypatch, broadcast_ids, n_shuffles
):
    monkeypatch.setattr("starloom.operators.skew.BROADCAST_IDS", broadcast_ids)
    TrainingSet(
        create_ratings_df(
            spark, [("a", "y", 1.0), ("b", "y", 2.0), ("c", "y", 3.0), ("c", "x", 4.0)]
        )
    )
    assert count_shuffles_with_columns(["rating"], stored[-1]) == n_shuffles
    assert_rows_equal(stored[-1], [(1, 0, 1.0), (2, 0, 2.0), (0, 0, 3.0), (0, 1, 4.0)])


def test_tuning_split_does_not_shuffle_timestamps_after_deduplication(
    spark, shop, stored, as_if_large
):
    train_df, test_df = load_train_and_test(spark, shop)
    assert count_shuffles_with_columns(["timestamp"], *stored[1:]) == 0
    assert_rows_equal(train_df.union(test_df), [review[:3] for review in REVIEWS])


def test_report_does_not_shuffle_timestamps_after_deduplication(
    spark, stored, as_if_large, tmp_path
):
    charts_df = write_chart_tables(
        create_ratings_df(spark, REVIEWS * 2), str(tmp_path), [TINY_SETTINGS]
    )
    assert count_shuffles_with_columns(["timestamp"], *stored[1:]) == 0
    assert_rows_equal(
        charts_df.filter("figure = 'data_reduction'").select("label", "value"),
        [("raw", 72.0), ("cleaned", 36.0)],
    )


@pytest.mark.parametrize(
    ("broadcast_ids", "searched"), [(1, ["asking"]), (0, ["asking", "silent"])]
)
def test_recommend_top_items_prefilters_ratings_for_small_user_sets(
    spark, model, monkeypatch, broadcast_ids, searched
):
    exclusion_user_ids = []
    original_search = VectorIndex.search

    def search_spy(index, queries, n, exclude):
        exclusion_user_ids.extend(row.id for row in exclude.collect())
        return original_search(index, queries, n, exclude)

    monkeypatch.setattr(VectorIndex, "search", search_spy)
    monkeypatch.setattr("starloom.operators.skew.BROADCAST_IDS", broadcast_ids)
    users_df = create_small_df(
        spark, [("asking",), ("stranger",), (None,)], "user_id string"
    )
    recommendations_df = recommend_top_items(
        model,
        1,
        users_df,
        create_ratings_df(spark, [("asking", "i3"), ("silent", "i2")]),
    )

    assert sorted(exclusion_user_ids) == searched
    assert_rows_equal(flatten(recommendations_df), [("asking", 1, "i2", 2.0)])


def test_rank_candidates_joins_only_ratings_of_requesting_users(
    spark, model, monkeypatch
):
    joined_user_ids = []

    def lookup_spy(df, lookup_df, *args):
        joined_user_ids.extend(row.user_id for row in lookup_df.collect())
        return lookup(df, lookup_df, *args)

    monkeypatch.setattr("starloom.operators.recommend.lookup", lookup_spy)
    request_rows = [(1, "asking", ["i1", "i2", "unheard of"])] * 2 + [
        (2, "stranger", ["i1"]),
        (3, None, ["i1"]),
    ]
    requests_df = create_small_df(
        spark,
        request_rows,
        "request_id bigint, user_id string, candidates array<string>",
    )
    ranked_df = rank_candidates(
        model,
        requests_df,
        create_ratings_df(spark, [("asking", "i1", 5.0), ("silent", "i2", 1.0)]),
    )

    assert joined_user_ids == ["asking"]
    assert_rows_equal(
        ranked_df, [(1, "i2", "asking", None, 2.0, 1), (1, "i1", "asking", 5.0, 1.0, 2)]
    )


def test_reviews_of_non_requesting_users_are_filtered_at_scan(spark, model, stored):
    users_df = create_small_df(
        spark, [("asking",), ("stranger",), ("stranger",), (None,)], "user_id string"
    )
    reviews_df = create_ratings_df(
        spark,
        [("asking", "i3"), ("asking", "i3"), ("stranger", "i1"), ("silent", "i2")],
    )
    recommendations_df = recommend_unseen_with_fallback(model, users_df, reviews_df, 1)

    assert (
        count_shuffles_with_columns(PAIR, filter_tables_with_columns(PAIR, stored)[0])
        == 1
    )
    assert_rows_equal(
        recommendations_df,
        [("asking", 1, "model", "i2", 2.0), ("stranger", 1, "popular", "i2", 2.0)],
    )


def test_export_joins_titles_from_large_catalog_without_shuffling_recommendations(
    spark, stored, configure, monkeypatch, tmp_path
):
    def write_csv_spy(df, *args, **kwargs):
        stored.append(df)
        write_csv(df, *args, **kwargs)

    monkeypatch.setattr("starloom.plans.export.write_csv", write_csv_spy)
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    products_df = spark.range(50_000).selectExpr(
        "concat('i', id div 2) AS parent_asin", "concat('title ', id) AS title"
    )
    rows = [("u", 1, "i1", 4.5678), ("u", 2, "unheard of", 3.0)]
    recommendations_df = create_small_df(
        spark, rows, "user_id string, rank int, parent_asin string, score double"
    )
    exported_df = export_recommendations(recommendations_df, products_df, str(tmp_path))

    assert count_shuffles_with_columns(["score"], *stored) == 0
    assert_rows_equal(
        exported_df,
        [("u", 1, "i1", "title 2", 4.568), ("u", 2, "unheard of", None, 3.0)],
    )


def test_search_skips_merge_for_results_later_shards_cannot_improve(spark, monkeypatch):
    merged_ids = set()

    def top_per_group_spy(matches_df, *args):
        merged_ids.update(row.id for row in matches_df.collect())
        return top_per_group(matches_df, *args)

    monkeypatch.setattr("starloom.operators.search.top_per_group", top_per_group_spy)
    index = VectorIndex(
        create_vectors_df(spark, {"long": [9, 0], "short": [0, 2]}), shelf_vectors=1
    )
    results_df = index.search(
        create_vectors_df(spark, {"settled": [1, 0], "unsettled": [0, 1]}), 1
    )

    assert merged_ids == {"unsettled"}
    expected = [
        ("settled", [1.0, 0.0], "long", 9.0),
        ("unsettled", [0.0, 1.0], "short", 2.0),
    ]
    assert_rows_equal(
        results_df.selectExpr("id", "features", "inline(matches)"), expected
    )


def test_index_shards_catalog_without_shuffling_or_materializing_vectors(spark, stored):
    catalog = {"e": [3], "a": [2], "b": [-2], "c": [2], "d": [1], "f": [0], "g": [0]}
    index = VectorIndex(create_vectors_df(spark, catalog), shelf_vectors=2)

    assert not filter_tables_with_columns(["features"], stored)
    assert count_shuffles_with_columns(["features"], *stored) == 0
    assert_rows_equal(
        index._shelved.select("id", "shelf"),
        [(item_id, i // 2) for i, item_id in enumerate(catalog)],
    )


def test_full_dataset_model_does_not_shuffle_timestamps_after_deduplication(
    spark, shop, stored, as_if_large
):
    exposure_df = als_popularity_bias(spark, shop)
    assert count_shuffles_with_columns(["timestamp"], exposure_df, *stored[1:]) == 0
    assert_rows_equal(exposure_df, [(f"i{i}", None, 6, 6, 1.0) for i in range(6)])
