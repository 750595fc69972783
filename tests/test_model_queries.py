"""Model training queries, validated against brute-force results on the returned vectors or by held-out accuracy."""

from collections import Counter, defaultdict
from math import floor, log2, sqrt
from statistics import fmean, pstdev

import numpy as np
import pytest

from starloom.queries import baselines, factor_model, jobs, model_inputs
from starloom.queries.sql_steps import (
    SPLIT_CTES,
    TITLES_CTE,
    latest_sql,
    single_pass_sql,
    valid_ratings_sql,
)
from tests import brute_force
from tests.support import assert_rows_equal, run_sql, get_vectors_by_id


class ReferenceDataset:
    """Reference ratings, splits and statistics for a data directory, queried with DuckDB."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.ratings, self.train, self.test = map(
            self.select, ["* FROM ratings", "* FROM train", "* FROM test"]
        )
        self.titles = dict(self.select("* FROM titles"))
        self.counts, self.train_counts = brute_force.degrees(
            self.ratings
        ), brute_force.degrees(self.train)
        self.users, self.items = (
            {rating[i] for rating in self.ratings} for i in (0, 1)
        )
        self.scored = filter_ratings_by_ids(self.test, self.train_counts)
        self.error_of_the_mean = error_of_the_mean(self.train, self.scored)

    def select(self, select_body):
        return run_sql(
            self.data_dir, f"WITH {SPLIT_CTES}, {TITLES_CTE} SELECT {select_body}"
        )[1]


def filter_ratings_by_ids(ratings, ids):
    return [
        rating
        for rating in ratings
        if ("user", rating[0]) in ids and ("item", rating[1]) in ids
    ]


def error_of_the_mean(train, test):
    return brute_force.rmse(
        np.array([rating[2] for rating in test]) - fmean(rating[2] for rating in train)
    )


def mean_rating_lift(recommended_items, ratings):
    """Return the average of the recommended items' mean ratings minus the global mean rating."""
    ratings_by_item = defaultdict(list)
    for _, item, rating, _ in ratings:
        ratings_by_item[item].append(rating)
    item_means = {item: fmean(values) for item, values in ratings_by_item.items()}
    return fmean(item_means[item] for item in recommended_items) - fmean(
        rating[2] for rating in ratings
    )


def validate_ranked_lists(rows, get_expected_length=lambda user: 10):
    """Return rows grouped by user, asserting consecutive ranks from 1, unique items and descending scores."""
    recs_by_user = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank):
        recs_by_user[row.user_id].append(row)
    for user, recs in recs_by_user.items():
        assert [rec.rank for rec in recs] == list(
            range(1, get_expected_length(user) + 1)
        )
        assert len({rec.parent_asin for rec in recs}) == len(recs)
        assert recs == sorted(recs, key=lambda rec: -rec.score)
    return recs_by_user


def precision_at_10(rows):
    """Return the fraction of nested recommendations in their user's exact top 10, asserting all scores are correct."""
    users = get_vectors_by_id(rows, "user")
    items = get_vectors_by_id(rows, "item")
    item_matrix = np.array(list(items.values()))
    assert all((row.recommendations is None) == (row.side == "item") for row in rows)
    hits = []
    for row in (row for row in rows if row.side == "user"):
        recs = dict(row.recommendations)
        assert len(recs) == 10
        assert list(recs.values()) == sorted(recs.values(), reverse=True)
        assert recs == pytest.approx(
            {item: users[row.id] @ items[item] for item in recs}, abs=1e-4
        )
        hits += [
            score >= np.sort(item_matrix @ users[row.id])[-10] - 1e-4
            for score in recs.values()
        ]
    return fmean(hits)


@pytest.fixture(scope="module")
def shop(sample_shop):
    return ReferenceDataset(sample_shop)


@pytest.fixture(scope="module")
def awkward(awkward_shop):
    return ReferenceDataset(awkward_shop)


@pytest.fixture(params=["shop", "awkward"])
def either_shop(request):
    return request.getfixturevalue(request.param)


def test_train_and_recommend_returns_highly_rated_items_for_ten_users(spark, shop):
    rows = jobs.train_and_recommend_job(spark, shop.data_dir).collect()
    assert len(validate_ranked_lists(rows)) == 10
    assert all(
        row.title == shop.titles.get(row.parent_asin)
        and row.score == round(row.score, 3)
        for row in rows
    )
    assert mean_rating_lift([row.parent_asin for row in rows], shop.ratings) >= 0.15


def test_raw_files_job_returns_recommendations_with_titles(spark, sample_shop):
    rows = jobs.raw_files_to_recommendations_job(spark, sample_shop).collect()
    titles = {
        item: title for item, title, _ in run_sql(sample_shop, jobs.TITLE_LOOKUP_SQL)[1]
    }
    assert len(validate_ranked_lists(rows)) == 10
    assert all(row.title == titles.get(row.parent_asin) for row in rows)
    assert (
        mean_rating_lift(
            [row.parent_asin for row in rows],
            run_sql(sample_shop, jobs.PREPARED_RATINGS_SQL)[1],
        )
        >= 0.15
    )


def test_report_tables(spark, shop):
    rows = jobs.report_tables_job(spark, shop.data_dir).collect()
    raw_counts = Counter(rating for (rating,) in shop.select("rating FROM reviews"))
    counts = {
        **{str(star): raw_counts[star] for star in range(1, 6)},
        "raw": raw_counts.total(),
        "cleaned": len(shop.ratings),
    }
    rmse_by_params = {
        row.label: row.value for row in rows if row.figure == "rmse_tuning"
    }
    assert {
        row.label: row.value for row in rows if row.figure != "rmse_tuning"
    } == counts
    assert sorted(rmse_by_params) == ["10/0.05", "10/0.10", "50/0.05", "50/0.10"]
    assert [row.value for row in rows if row.best] == [min(rmse_by_params.values())]
    assert (
        0.5
        < min(rmse_by_params.values()) / pstdev(rating[2] for rating in shop.ratings)
        < 0.95
    )


def test_als_factors_fit_ratings_and_are_near_convergence(spark, shop):
    rows = factor_model.als_factors(spark, shop.data_dir).collect()
    users = get_vectors_by_id(rows, "user")
    items = get_vectors_by_id(rows, "item")
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*node, count) for node, count in shop.counts.items()],
    )
    assert all(len(row.features) == 50 and min(row.features) >= 0 for row in rows)
    assert brute_force.training_rmse(shop.ratings, users, items) < 0.6

    transposed = [(item, user, rating) for user, item, rating, _ in shop.ratings]
    for ratings, fixed_factors in ((shop.ratings, items), (transposed, users)):
        refit_loss = brute_force.loss(
            ratings,
            brute_force.refit_users(ratings, fixed_factors, 0.1, 500),
            fixed_factors,
            0.1,
        )
        assert refit_loss > 0.95 * brute_force.loss(shop.ratings, users, items, 0.1)


def test_predictions_beat_mean_baseline_on_held_out_ratings(spark, shop):
    rows = factor_model.als_test_predictions(spark, shop.data_dir).collect()
    assert_rows_equal([row[:3] for row in rows], [rating[:3] for rating in shop.scored])
    assert (
        0.5
        < brute_force.rmse(row.prediction - row.rating for row in rows)
        / shop.error_of_the_mean
        < 0.95
    )


def test_tuning_grid(spark, shop):
    rows = factor_model.als_tuning_grid(spark, shop.data_dir).collect()
    assert [row[:3] for row in rows] == [
        (rank, reg, len(shop.scored)) for rank in (10, 50) for reg in (0.05, 0.1)
    ]
    assert all(
        0.5 < row.rmse / shop.error_of_the_mean < (0.95 if row.best else 1.05)
        for row in rows
    )
    assert [row.rmse for row in rows if row.best] == [min(row.rmse for row in rows)]


def test_wide_search_reports_test_rmse_only_for_best_validation_model(spark, shop):
    rows = factor_model.als_wide_search(spark, shop.data_dir).collect()
    train = shop.select("* FROM folds WHERE fold < 7")
    validation = shop.select("* FROM folds WHERE fold = 7")
    train_counts = brute_force.degrees(train)
    best_row = min(rows, key=lambda row: row.validation_rmse)
    assert [row.n_scored for row in rows] == [
        len(filter_ratings_by_ids(validation, train_counts))
    ] * 12
    assert all(
        row.best == (row.test_rmse is not None) == (row is best_row) for row in rows
    )
    assert (
        0.5
        < best_row.test_rmse
        / error_of_the_mean(train, filter_ratings_by_ids(shop.test, train_counts))
        < 0.95
    )


def test_error_breakdown(spark, shop):
    def get_activity_bucket(user):
        return max(
            lower_bound
            for lower_bound in (1, 5, 10, 20, 50)
            if lower_bound <= shop.train_counts["user", user]
        )

    rows = factor_model.als_error_breakdown(spark, shop.data_dir).collect()
    assert {row[:2]: row.n_scored for row in rows} == Counter(
        (get_activity_bucket(row[0]), floor(row[2])) for row in shop.scored
    )
    pooled_rmse = sqrt(
        sum(row.n_scored * row.rmse**2 for row in rows) / len(shop.scored)
    )
    assert 0.5 < pooled_rmse / shop.error_of_the_mean < 0.95
    assert all(row.mean_error < 0 for row in rows if row.stars == 5)


def test_single_pass_and_k_core_models_are_evaluated_on_same_ratings(spark, shop):
    core = set(brute_force.k_core(shop.ratings, 5))
    core_train = core & set(shop.train)
    scored = filter_ratings_by_ids(
        core & set(shop.test), brute_force.degrees(core_train)
    )
    rows = factor_model.als_single_pass_vs_core(spark, shop.data_dir).collect()
    train_sizes = {"single_pass": len(shop.train), "core": len(core_train)}
    assert_rows_equal(
        [row[:3] for row in rows],
        [(variant, size, len(scored)) for variant, size in train_sizes.items()],
    )
    assert all(
        0.5 < row.rmse / pstdev(rating[2] for rating in scored) < 0.95 for row in rows
    )


def test_each_split_is_evaluated_on_its_own_held_out_ratings(spark, shop):
    sql_by_split = {
        "random": model_inputs.PORTABLE_SPLIT_SQL,
        "leave_last_out": model_inputs.LEAVE_LAST_OUT_SQL,
        "by_time": model_inputs.TIME_SPLIT_SQL,
    }
    rows = factor_model.als_split_comparison(spark, shop.data_dir).collect()
    assert [row.split for row in rows] == list(sql_by_split)
    for row in rows:
        _, ratings = run_sql(shop.data_dir, sql_by_split[row.split])
        train, test = (
            [rating for rating in ratings if rating[-1] == split]
            for split in ("train", "test")
        )
        scored = filter_ratings_by_ids(test, brute_force.degrees(train))
        assert (row.n_test, row.n_scored) == (len(test), len(scored))
        assert row.baseline_rmse == pytest.approx(error_of_the_mean(train, scored))
        assert 0.5 < row.rmse / row.baseline_rmse < 1


def test_backtest_trains_only_on_prior_years(spark, shop):
    def build_year_filter_sql(comparison, year):
        return f"(SELECT * FROM {valid_ratings_sql('reviews')} WHERE year(epoch_ms(timestamp)) {comparison} {year})"

    rows = factor_model.als_backtest_job(spark, shop.data_dir).collect()
    assert [row.test_year for row in rows] == [2020, 2021, 2022, 2023]
    for year, n_train, n_test, n_scored, _, baseline_rmse in rows:
        history_sql = latest_sql(build_year_filter_sql("<", year))
        test_year_sql = latest_sql(build_year_filter_sql("=", year))
        train = shop.select(f"* FROM {single_pass_sql(history_sql)}")
        test = shop.select(
            f"* FROM {test_year_sql} ANTI JOIN {history_sql} USING (user_id, parent_asin)"
        )
        scored = filter_ratings_by_ids(test, brute_force.degrees(train))
        assert (n_train, n_test, n_scored) == (len(train), len(test), len(scored))
        assert baseline_rmse == pytest.approx(error_of_the_mean(train, scored))
    model_sse, baseline_sse = (
        sum(row.n_scored * row[name] ** 2 for row in rows)
        for name in ("rmse", "baseline_rmse")
    )
    assert 0.5 < sqrt(model_sse / baseline_sse) < 0.95


def test_too_few_iterations_or_training_rows_increase_rmse(spark, shop):
    rows = factor_model.als_training_options_job(spark, shop.data_dir).collect()
    n = len(shop.ratings)
    assert [row[:3] for row in rows] == [
        (10, 0.8, 42),
        (20, 0.8, 42),
        (10, 0.8, 43),
        (2, 0.8, 42),
        (10, 0.5, 42),
    ]
    assert all(
        row.n_train + row.n_test == n
        and abs(row.n_train - row.train_weight * n) < 2 * sqrt(n)
        for row in rows
    )
    assert rows[0][3:6] == rows[1][3:6] == rows[3][3:6]
    assert len({row.rmse for row in rows}) == 5
    assert all(
        0.5 < row.rmse / pstdev(rating[2] for rating in shop.ratings) < 0.95
        for row in rows[:3]
    )
    assert min(rows[3].rmse, rows[4].rmse) > rows[0].rmse


def test_als_models_have_higher_catalog_coverage_than_popularity_baseline(spark, shop):
    baseline, explicit, implicit = factor_model.compare_recommenders_job(
        spark, shop.data_dir
    ).collect()
    seen = brute_force.items_by_user(shop.train)
    popularity = Counter(rating[1] for rating in shop.train)
    baseline_items = {
        item
        for user in seen
        for item, _ in brute_force.best(popularity, 10, seen[user])
    }
    (ranking_metrics,) = run_sql(shop.data_dir, baselines.POPULARITY_RANKING_SQL)[1]
    assert_rows_equal(
        [baseline],
        [("popularity", *ranking_metrics, len(baseline_items) / len(popularity))],
    )
    assert [explicit[:2], implicit[:2]] == [
        ("explicit", baseline.n_users),
        ("implicit", baseline.n_users),
    ]
    assert (
        min(explicit.catalog_coverage, implicit.catalog_coverage)
        > 2 * baseline.catalog_coverage
    )
    assert 0.1 < explicit.mean_precision / baseline.mean_precision < 1
    assert implicit.mean_precision > baseline.mean_precision / 2


def test_excluding_rated_items_preserves_order_of_remaining_items(spark, awkward):
    rows = factor_model.recommend_from_saved_model_job(
        spark, awkward.data_dir
    ).collect()
    rated = brute_force.items_by_user(awkward.ratings)
    requesting_users = {user for (user,) in awkward.select("user_id FROM rec_requests")}
    unfiltered_recs = validate_ranked_lists(
        [row for row in rows if not row.exclude_rated]
    )
    filtered_recs = validate_ranked_lists(
        [row for row in rows if row.exclude_rated],
        lambda user: min(10, len(awkward.items) - len(rated[user])),
    )
    assert (
        unfiltered_recs.keys()
        == filtered_recs.keys()
        == requesting_users & awkward.users
    )
    for user, recs in unfiltered_recs.items():
        unrated = [rec[3:] for rec in recs if rec.parent_asin not in rated[user]]
        assert [rec[3:] for rec in filtered_recs[user][: len(unrated)]] == unrated
        assert not any(rec.parent_asin in rated[user] for rec in filtered_recs[user])
    assert all(row.title == awkward.titles.get(row.parent_asin) for row in rows)


def test_implicit_als_recalls_held_out_items_with_higher_coverage_than_popularity_baseline(
    spark, shop
):
    rows = factor_model.als_implicit_top_n(spark, shop.data_dir).collect()
    seen = brute_force.items_by_user(shop.train)
    popularity = Counter(rating[1] for rating in shop.train)
    model_pairs = {(row.user_id, row.parent_asin) for row in rows}
    test_pairs = {rating[:2] for rating in shop.test}
    baseline_pairs = {
        (user, item)
        for user in seen
        for item, _ in brute_force.best(popularity, 10, seen[user])
    }
    assert validate_ranked_lists(rows).keys() == seen.keys()
    assert not any(item in seen[user] for user, item in model_pairs)
    assert len(model_pairs & test_pairs) >= 0.6 * len(baseline_pairs & test_pairs)
    assert len({item for _, item in model_pairs}) >= 3 * len(
        {item for _, item in baseline_pairs}
    )


def test_fold_in_computes_optimal_factors_for_new_users(spark, either_shop):
    rows = factor_model.als_fold_in_users(spark, either_shop.data_dir).collect()
    users = get_vectors_by_id(rows, "user")
    items = get_vectors_by_id(rows, "item")
    feed_ratings = either_shop.select(
        f"* FROM {latest_sql(valid_ratings_sql('review_feed'))}"
    )
    expected = brute_force.refit_users(
        [row for row in feed_ratings if row[0] not in either_shop.users], items, 0.1
    )
    assert items.keys() == either_shop.items
    assert {user: list(vector) for user, vector in users.items()} == {
        user: pytest.approx(list(vector), abs=1e-4) for user, vector in expected.items()
    }


def test_model_with_lower_rmse_is_served(spark, shop):
    champion, challenger = factor_model.als_retrain_and_promote(
        spark, shop.data_dir
    ).collect()
    assert (
        champion.n_test == challenger.n_test >= challenger.n_scored > champion.n_scored
    )
    assert (
        challenger.served == (not champion.served) == (challenger.rmse < champion.rmse)
    )
    assert challenger.rmse < shop.error_of_the_mean


def test_all_users_get_exact_top_ten(spark, either_shop):
    rows = factor_model.als_top_n_all_users(spark, either_shop.data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(either_shop.counts)
    assert precision_at_10(rows) == 1


def test_approximate_top_ten_has_high_precision(spark, shop):
    rows = factor_model.approx_als_top_n(spark, shop.data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(shop.counts)
    assert precision_at_10(rows) >= 0.9


def test_exported_recommendations_cover_all_users_and_preserve_edge_case_text(
    spark, awkward
):
    rows = factor_model.recs_titled_als(spark, awkward.data_dir).collect()
    assert validate_ranked_lists(rows).keys() == awkward.users
    assert all(row.parent_asin in awkward.items for row in rows)
    assert all(
        row.title == (awkward.titles.get(row.parent_asin) or None) for row in rows
    )


def test_top_n_unseen_excludes_reviewed_items_and_uses_popularity_for_cold_start(
    spark, either_shop
):
    rows = factor_model.als_top_n_unseen(spark, either_shop.data_dir).collect()
    reviewed = brute_force.items_by_user(
        either_shop.select("user_id, parent_asin FROM reviews")
    )
    popularity = Counter(rating[1] for rating in either_shop.ratings)
    recs_by_user = validate_ranked_lists(
        rows, lambda user: min(10, len(either_shop.items - reviewed[user].keys()))
    )
    assert_rows_equal(
        list(zip(recs_by_user)),
        either_shop.select(
            "DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL"
        ),
    )
    for user, recs in recs_by_user.items():
        assert all(
            rec.source == ("model" if user in either_shop.users else "popular")
            for rec in recs
        )
        assert not any(rec.parent_asin in reviewed[user] for rec in recs)
        if user not in either_shop.users:
            assert [rec[-2:] for rec in recs] == brute_force.best(
                popularity, 10, reviewed[user]
            )
    assert (
        mean_rating_lift(
            [row.parent_asin for row in rows if row.source == "model"],
            either_shop.ratings,
        )
        >= 0.15
    )


def test_known_candidates_are_scored_once_and_ranked(spark, either_shop):
    rows = factor_model.als_score_candidates(spark, either_shop.data_dir).collect()
    candidates = either_shop.select(
        "DISTINCT user_id, unnest(candidates), request_id FROM rec_requests"
    )
    rated = brute_force.items_by_user(either_shop.ratings)
    expected = [
        (request, item, user, rated[user].get(item))
        for user, item, request in filter_ratings_by_ids(candidates, either_shop.counts)
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    ranks = Counter()
    for row in sorted(rows, key=lambda row: (-row.score, row.parent_asin)):
        ranks[row.request_id] += 1
        assert row.rank == ranks[row.request_id]
    assert (
        brute_force.rmse(
            row.score - row.known_rating for row in rows if row.known_rating
        )
        < 0.7
    )


def test_similar_items_have_highest_cosine_similarity(spark, shop):
    rows = factor_model.als_similar_items(spark, shop.data_dir).collect()
    unit_vectors = {
        row.parent_asin: np.array(row.features) / np.linalg.norm(row.features)
        for row in rows
    }
    assert sorted(row.parent_asin for row in rows) == sorted(shop.items)
    item_matrix = np.array(list(unit_vectors.values()))
    for item, _, neighbours in rows:
        top_similarities = np.sort(item_matrix @ unit_vectors[item])[::-1][1:11]
        assert item not in dict(neighbours)
        assert [cosine for _, cosine in neighbours] == pytest.approx(
            top_similarities, abs=1e-5
        )
        assert [
            unit_vectors[item] @ unit_vectors[other] for other in dict(neighbours)
        ] == pytest.approx(top_similarities, abs=1e-5)


def test_debiased_recommendations_reduce_popularity_bias(spark, shop):
    rows = factor_model.als_popularity_bias(spark, shop.data_dir).collect()
    expected_items = [
        (item, shop.titles.get(item), shop.counts["item", item]) for item in shop.items
    ]
    baseline_counts = +Counter({row.parent_asin: row.n_lists for row in rows})
    assert_rows_equal([row[:3] for row in rows], expected_items)
    assert baseline_counts.total() == 10 * len(shop.users)
    assert all(row.user_share == row.n_lists / len(shop.users) for row in rows)
    assert mean_rating_lift(baseline_counts.elements(), shop.ratings) >= 0.15

    rows = factor_model.als_distinctive_top_n(spark, shop.data_dir).collect()
    debiased_counts = Counter(row.parent_asin for row in rows)
    assert validate_ranked_lists(rows).keys() == shop.users
    assert {(row.user_id, row.parent_asin) for row in rows}.isdisjoint(
        rating[:2] for rating in shop.ratings
    )
    assert len(debiased_counts) > len(baseline_counts)
    assert max(debiased_counts.values()) < 0.75 * max(baseline_counts.values())


def test_score_range(spark, shop):
    rows = sorted(factor_model.als_score_range(spark, shop.data_dir).collect())
    assert [row[:2] for row in rows] == [
        (rank, len(shop.users)) for rank in range(1, 11)
    ]
    for column in ("n_above", "min_score", "mean_score", "max_score"):
        assert rows == sorted(rows, key=lambda row: -row[column])
    assert 4.3 < rows[0].mean_score < 10
    assert rows[0].n_above > 0
    assert all((row.n_below > 0) == (row.min_score < 1) for row in rows)


def test_ranking_metrics_match_recommended_items(spark, either_shop):
    rows = factor_model.als_ranking_metrics(spark, either_shop.data_dir).collect()
    seen = brute_force.items_by_user(either_shop.train)
    relevant = brute_force.items_by_user(
        rating for rating in either_shop.test if rating[2] >= 4 and rating[0] in seen
    )
    assert sorted(row.user_id for row in rows) == sorted(relevant)
    for user, n_relevant, recommended, n_hits, ndcg in rows:
        gains = [
            1 / log2(rank + 1)
            for rank, item in enumerate(recommended, 1)
            if item in relevant[user]
        ]
        ideal_dcg = sum(
            1 / log2(rank + 1) for rank in range(1, min(10, n_relevant) + 1)
        )
        assert len(set(recommended) - seen[user].keys()) == len(recommended) == 10
        assert (n_relevant, n_hits, ndcg) == (
            len(relevant[user]),
            len(gains),
            pytest.approx(sum(gains) / ideal_dcg),
        )
    assert (
        mean_rating_lift(
            [item for row in rows for item in row.listed], either_shop.train
        )
        >= 0.15
    )
