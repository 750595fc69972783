"""Baseline models and recommenders without latent factors, for comparison with the factor model."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import baselines, evaluation, item_similarity
from starloom.operators.biases import fit_biases
from starloom.operators.chart_lists import recommend_top_unseen
from starloom.operators.user_similarity import find_similar_users
from starloom.plans.export import export_recommendations
from starloom.queries.inputs import load_pairs, load_ratings, load_train_and_test
from starloom.queries.sql_steps import CLEANING_CTES, SCORES_CTE, SPLIT_CTES, TITLES_CTE
from starloom.schema import USER
from starloom.sources.scratch import materialize, new_scratch_path
from starloom.sources.shop import read_table


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the global-mean, user-mean and item-mean predictors."""
    return baselines.mean_predictor_errors(*load_train_and_test(spark, data_dir))


MEAN_PREDICTOR_ERRORS_SQL = f"""
    WITH {SPLIT_CTES},
        scored AS (
            SELECT *, (SELECT avg(rating) FROM train) AS global_mean FROM test
            JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL) USING (user_id)
            JOIN (SELECT parent_asin, avg(rating) AS item_mean FROM train GROUP BY ALL) USING (parent_asin))
    SELECT unnest(['global_mean', 'user_mean', 'item_mean']) AS predictor,
        (SELECT count(*) FROM test) AS n_test, count(*) AS n_scored,
        sqrt(unnest([
            avg((rating - global_mean) ** 2), avg((rating - user_mean) ** 2), avg((rating - item_mean) ** 2)
        ])) AS rmse
    FROM scored"""


def user_item_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and item rating biases, each controlling for the other."""
    return fit_biases(load_ratings(spark, data_dir))


def _recommend_top_rated(ratings: DataFrame) -> DataFrame:
    return recommend_top_unseen(
        baselines.smoothed_means(ratings), ratings.select(USER).distinct(), ratings
    )


_TOP_RATED_CTES = f"""{CLEANING_CTES}, {SCORES_CTE},
    lists AS (
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, parent_asin)::INT AS rank,
            parent_asin, score
        FROM (SELECT user_id, list(parent_asin) AS rated FROM ratings GROUP BY user_id)
        JOIN scores ON NOT list_contains(rated, parent_asin)
        QUALIFY rank <= 10)"""


def top_rated_unseen_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's ten top-rated unseen items with titles as CSV, and read the export back.

    An item's score is its mean rating smoothed with a prior of five three-star ratings, so that a single high rating
    does not rank it first.
    """
    recs = _recommend_top_rated(load_ratings(spark, data_dir))
    return export_recommendations(
        recs,
        read_table(spark, data_dir, "products"),
        new_scratch_path(spark, "top_rated"),
    )


TOP_RATED_RECOMMENDATIONS_SQL = f"""
    WITH {_TOP_RATED_CTES}, {TITLES_CTE}
    SELECT user_id, rank, parent_asin, nullif(title, '') AS title, round(score::DECIMAL(18, 12), 3)::DOUBLE AS score
    FROM lists LEFT JOIN titles USING (parent_asin)"""


def top_rated_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure item concentration in the top-rated recommendations, as a baseline for the model's popularity bias."""
    ratings = load_ratings(spark, data_dir)
    return evaluation.concentration(
        materialize(evaluation.item_exposure(_recommend_top_rated(ratings), ratings))
    )


TOP_RATED_CONCENTRATION_SQL = f"""
    WITH {_TOP_RATED_CTES}
    SELECT parent_asin, n_ratings, count(*) AS n_lists,
        count(*) / (SELECT count(DISTINCT user_id) FROM ratings) AS user_share, avg(rank) AS mean_rank,
        count(*) OVER () / (SELECT count(*) FROM scores) AS catalog_coverage
    FROM lists JOIN (SELECT parent_asin, count(*) AS n_ratings FROM ratings GROUP BY ALL) USING (parent_asin)
    GROUP BY parent_asin, n_ratings"""


def popularity_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG of the popularity baseline on the holdout set."""
    train_df, test_df = load_train_and_test(spark, data_dir)
    users = materialize(evaluation.get_evaluable_users(train_df, test_df))
    recs = recommend_top_unseen(baselines.popularity(train_df), users, train_df)
    return evaluation.mean_ranking_quality(
        evaluation.ranking_quality(recs, users, test_df)
    )


POPULARITY_RANKING_SQL = f"""
    WITH {SPLIT_CTES},
        relevant AS (SELECT * FROM test WHERE rating >= 4 AND user_id IN (SELECT user_id FROM train)),
        lists AS (
            SELECT user_id, parent_asin, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, parent_asin) AS rank
            FROM (SELECT user_id, list(parent_asin) AS rated FROM train GROUP BY user_id)
            JOIN (SELECT parent_asin, count(*) AS n FROM train GROUP BY ALL) ON NOT list_contains(rated, parent_asin)
            QUALIFY rank <= 10),
        judged AS (
            SELECT count(*) AS n_relevant, count(rank) AS n_hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain,
                sum(1 / log2(ideal_rank + 1)) FILTER (ideal_rank <= 10) AS ideal_gain
            FROM (SELECT *, row_number() OVER (PARTITION BY user_id) AS ideal_rank FROM relevant)
            LEFT JOIN lists USING (user_id, parent_asin) GROUP BY user_id)
    SELECT count(*) AS n_users, avg(n_hits / 10) AS mean_precision, avg(n_hits / n_relevant) AS mean_recall,
        avg(gain / ideal_gain) AS mean_ndcg
    FROM judged"""


_NEIGHBOUR_CTES = f"""{CLEANING_CTES},
    normed AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY parent_asin)) AS norm FROM ratings),
    cosines AS (
        SELECT a.parent_asin, b.parent_asin AS neighbour, count(*) AS n_common,
            sum(a.rating * b.rating) / (min(a.norm) * min(b.norm)) AS cosine
        FROM normed AS a JOIN normed AS b ON a.user_id = b.user_id AND a.parent_asin <> b.parent_asin GROUP BY ALL),
    neighbours AS (
        SELECT parent_asin,
            row_number() OVER (PARTITION BY parent_asin ORDER BY round(cosine, 9) DESC, neighbour)::INT AS rank,
            neighbour, n_common, cosine
        FROM cosines QUALIFY rank <= 10)"""


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ten nearest neighbours by cosine similarity of their rating vectors."""
    return item_similarity.compute_item_neighbours(load_ratings(spark, data_dir))


ITEM_NEIGHBOURS_SQL = f"WITH {_NEIGHBOUR_CTES} SELECT * FROM neighbours"


def item_based_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user with item-based collaborative filtering."""
    ratings = load_ratings(spark, data_dir)
    return item_similarity.recommend_item_based(
        ratings, materialize(item_similarity.compute_item_neighbours(ratings))
    )


ITEM_BASED_RECOMMENDATIONS_SQL = f"""
    WITH {_NEIGHBOUR_CTES},
        votes AS (
            SELECT user_id, neighbour AS parent_asin, sum(rating * cosine) AS score
            FROM ratings JOIN neighbours USING (parent_asin) GROUP BY user_id, neighbour)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, parent_asin)::INT AS rank,
        parent_asin, score
    FROM votes ANTI JOIN ratings USING (user_id, parent_asin) QUALIFY rank <= 10"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose item sets have Jaccard similarity of at least 0.5: similar tastes or review rings."""
    return find_similar_users(materialize(load_pairs(spark, data_dir)))


SIMILAR_USERS_SQL = f"""
    WITH {CLEANING_CTES},
        sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM latest QUALIFY size >= 5)
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
        count(*) / (min(a.size) + min(b.size) - count(*)) AS jaccard
    FROM sized AS a JOIN sized AS b ON a.parent_asin = b.parent_asin AND a.user_id < b.user_id
    GROUP BY user_a, user_b HAVING jaccard >= 0.5"""
