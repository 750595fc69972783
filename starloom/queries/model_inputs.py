"""Queries that index, split and sample the cleaned ratings for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from starloom.operators import evaluation, splits
from starloom.operators.cleaning import clean_ratings
from starloom.operators.indexing import build_index, with_index
from starloom.operators.titles import add_titles
from starloom.queries.inputs import load_ratings, load_train_and_test
from starloom.queries.sql_steps import CLEANING_CTES, SPLIT_CTES, TITLES_CTE, counts_sql
from starloom.schema import RATING_COLUMNS, USER
from starloom.sources.shop import read_table

_INDEX_CTES = f"""{CLEANING_CTES},
    numbered AS (
        SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY n_ratings DESC, id) - 1)::INT AS idx, n_ratings
        FROM {counts_sql("ratings")})"""


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user and item IDs to contiguous integer indices, most frequent first."""
    return build_index(clean_ratings(read_table(spark, data_dir, "reviews")))


ID_INDEX_SQL = f"WITH {_INDEX_CTES} SELECT * FROM numbered"


def indexed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add user and item indices to the cleaned ratings."""
    ratings = load_ratings(spark, data_dir)
    return with_index(ratings, build_index(ratings))


INDEXED_RATINGS_SQL = f"""
    WITH {_INDEX_CTES}
    SELECT ratings.*, users.idx AS user_id_idx, items.idx AS parent_asin_idx FROM ratings
    JOIN numbered AS users ON users.side = 'user' AND users.id = user_id
    JOIN numbered AS items ON items.side = 'item' AND items.id = parent_asin"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 split of the cleaned ratings."""
    return splits.random_split(clean_ratings(read_table(spark, data_dir, "reviews")))


def split_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 80/20 MD5 hash split that the evaluation queries use and other engines can reproduce."""
    return splits.portable_split(clean_ratings(read_table(spark, data_dir, "reviews")))


PORTABLE_SPLIT_SQL = f"WITH {SPLIT_CTES} SELECT *, 'train' AS split FROM train UNION ALL SELECT *, 'test' FROM test"


def leave_last_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned ratings by holding out each user's most recent rating."""
    return splits.leave_last_out(load_ratings(spark, data_dir))


LEAVE_LAST_OUT_SQL = f"""
    WITH {CLEANING_CTES}
    SELECT *,
        CASE WHEN count(*) OVER (PARTITION BY user_id) > 1
            AND row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, parent_asin DESC) = 1
            THEN 'test' ELSE 'train' END AS split
    FROM ratings"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the most recent 20% of the cleaned ratings, so future data cannot leak into training."""
    return splits.split_by_time(load_ratings(spark, data_dir))


TIME_SPLIT_SQL = f"""
    WITH {CLEANING_CTES}
    SELECT *,
        CASE WHEN count(*) OVER (ORDER BY floor(timestamp / 86400000) DESC) / count(*) OVER () <= 0.2
            THEN 'test' ELSE 'train' END AS split
    FROM ratings"""


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test ratings dropped from evaluation because their user or item is not in the training set."""
    return evaluation.cold_start_coverage(*load_train_and_test(spark, data_dir))


COLD_START_COVERAGE_SQL = f"""
    WITH {SPLIT_CTES},
        marked AS (
            SELECT rating, user_id IN (SELECT user_id FROM train) AS has_user,
                parent_asin IN (SELECT parent_asin FROM train) AS has_item
            FROM test),
        statuses(status, has_user, has_item) AS (
            VALUES ('scored', true, true), ('unknown_user', false, true),
                ('unknown_item', true, false), ('unknown_both', false, false))
    SELECT status, count(rating) AS n_ratings, count(rating) / (SELECT nullif(count(*), 0) FROM test) AS share
    FROM statuses LEFT JOIN marked USING (has_user, has_item) GROUP BY status"""


def sample_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating histories of ten sampled users, with item titles."""
    ratings = load_ratings(spark, data_dir)
    histories = ratings.join(broadcast(splits.sample_users(ratings)), USER)
    return add_titles(histories, read_table(spark, data_dir, "products")).select(
        *RATING_COLUMNS, "title"
    )


SAMPLED_HISTORIES_SQL = f"""
    WITH {CLEANING_CTES}, {TITLES_CTE}
    SELECT ratings.*, title FROM ratings LEFT JOIN titles USING (parent_asin)
    QUALIFY dense_rank() OVER (ORDER BY md5('42|' || user_id)) <= 10"""
