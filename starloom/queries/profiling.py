"""Queries that profile the size, skew and long-tail distribution of the raw data."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import profiling, schema_audit, sketches
from starloom.operators.titles import add_titles
from starloom.queries.inputs import load_latest, load_lines, load_pairs
from starloom.queries.sql_steps import (
    CLEANING_CTES,
    TITLES_CTE,
    counts_sql,
    json_objects_sql,
    shape_sql,
    single_pass_sql,
)
from starloom.schema import ITEM, USER
from starloom.sources.scratch import materialize
from starloom.sources.shop import read_table

THRESHOLDS = (1, 2, 3, 5, 10, 20)


def review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and sparsity of the raw user-item matrix."""
    return profiling.compute_matrix_profile(read_table(spark, data_dir, "reviews"))


REVIEW_PROFILE_SQL = f"""
    SELECT n_ratings AS n_reviews, n_users, n_items, density, 1 - density AS sparsity FROM {shape_sql("reviews")}"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reviews per rating value to show the skew toward five stars."""
    return profiling.compute_rating_distribution(read_table(spark, data_dir, "reviews"))


RATING_DISTRIBUTION_SQL = """
    SELECT rating, count(*) AS n_reviews, count(*) / sum(count(*)) OVER () AS share
    FROM reviews GROUP BY rating ORDER BY rating NULLS FIRST"""


def reduction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, users and items remaining after each cleaning step."""
    return profiling.compute_reduction_funnel(read_table(spark, data_dir, "reviews"))


REDUCTION_FUNNEL_SQL = f"""
    WITH {CLEANING_CTES}
    SELECT stage, n_ratings AS n_rows, n_users, n_items,
        n_ratings / (SELECT nullif(count(*), 0) FROM reviews) AS share_of_raw
    FROM (
        SELECT 'raw' AS stage, * FROM {shape_sql("reviews")}
        UNION ALL SELECT 'complete', * FROM {shape_sql("complete")}
        UNION ALL SELECT 'distinct', * FROM {shape_sql("latest")}
        UNION ALL SELECT 'reduced', * FROM {shape_sql("reduced")})"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of each user's latest ratings, and whether the user meets the minimum count."""
    return profiling.compute_activity_stats(load_latest(spark, data_dir), USER).drop(
        "five_star_share"
    )


USER_ACTIVITY_SQL = f"""
    WITH {CLEANING_CTES}
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, count(*) >= 5 AS active
    FROM latest GROUP BY user_id"""


def item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated item's title and rating statistics, and whether it meets the minimum count."""
    item_stats = profiling.compute_activity_stats(load_latest(spark, data_dir), ITEM)
    return add_titles(item_stats, read_table(spark, data_dir, "products")).select(
        ITEM, "title", *item_stats.columns[1:]
    )


ITEM_ACTIVITY_SQL = f"""
    WITH {CLEANING_CTES}, {TITLES_CTE}
    SELECT parent_asin, title, count(*) AS n_ratings, avg(rating) AS mean_rating,
        avg((rating = 5)::INT) AS five_star_share, count(*) >= 5 AS active
    FROM latest LEFT JOIN titles USING (parent_asin) GROUP BY parent_asin, title"""


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rating counts per user and per item to show the long tail."""
    return profiling.compute_activity_histogram(load_pairs(spark, data_dir))


ACTIVITY_HISTOGRAM_SQL = f"""
    WITH {CLEANING_CTES}
    SELECT side, n_ratings, n_ids,
        sum(n_ids) OVER so_far / sum(n_ids) OVER whole AS cumulative_id_share,
        sum(n_ids * n_ratings) OVER so_far / sum(n_ids * n_ratings) OVER whole AS cumulative_rating_share
    FROM (SELECT side, n_ratings, count(*) AS n_ids FROM {counts_sql("latest")} GROUP BY side, n_ratings)
    WINDOW whole AS (PARTITION BY side), so_far AS (PARTITION BY side ORDER BY n_ratings)"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data the single-pass filter retains at several minimum counts."""
    return profiling.sweep_thresholds(
        materialize(load_pairs(spark, data_dir)), THRESHOLDS
    )


THRESHOLD_SWEEP_SQL = f"WITH {CLEANING_CTES} " + " UNION ALL ".join(
    f"SELECT {k} AS k, * FROM {shape_sql(single_pass_sql('latest', k))}"
    for k in THRESHOLDS
)


def popularity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of ratings across item popularity percentiles, most popular first."""
    return profiling.compute_popularity_percentiles(load_pairs(spark, data_dir))


POPULARITY_PERCENTILES_SQL = f"""
    WITH {CLEANING_CTES},
        items AS (
            SELECT count(*) AS n,
                (100 * (row_number() OVER (ORDER BY count(*) DESC) - 1) // count(*) OVER () + 1)::INT AS percentile
            FROM latest GROUP BY parent_asin)
    SELECT percentile, count(*) AS n_items, sum(n)::BIGINT AS n_ratings,
        sum(sum(n)) OVER (ORDER BY percentile) / sum(sum(n)) OVER () AS cumulative_share
    FROM items GROUP BY percentile"""


def infer_review_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count JSON types per field in the raw review lines, showing where mixed types would coerce numbers to strings."""
    return schema_audit.count_field_types(load_lines(spark, data_dir, "review_lines"))


FIELD_TYPES_SQL = f"""
    WITH fields AS (SELECT record, unnest(json_keys(record)) AS field FROM {json_objects_sql("review_lines")}),
        kinds AS (
            SELECT field,
                CASE json_type(record, '/' || field)
                    WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
                    WHEN 'VARCHAR' THEN 'string' ELSE lower(json_type(record, '/' || field)) END AS kind,
                count(*) AS n_lines
            FROM fields GROUP BY ALL),
        mixes AS (SELECT field, list(kind ORDER BY kind) AS mix FROM kinds WHERE kind <> 'null' GROUP BY field)
    SELECT field, kind, n_lines,
        CASE WHEN len(mix) = 1 THEN mix[1] WHEN mix = ['float', 'integer'] THEN 'float' ELSE 'string' END AS inferred
    FROM kinds LEFT JOIN mixes USING (field)"""


def detail_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product attribute names that differ only in case and therefore break schema inference."""
    return schema_audit.find_key_collisions(
        load_lines(spark, data_dir, "product_lines")
    )


KEY_COLLISIONS_SQL = f"""
    WITH details AS (
            SELECT row_number() OVER () AS line_no, json_keys(record, '$.details') AS spellings
            FROM {json_objects_sql("product_lines")}),
        spelled AS (
            SELECT DISTINCT line_no, spelling,
                translate(spelling, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_key
            FROM (SELECT line_no, unnest(spellings) AS spelling FROM details))
    SELECT spelling, folded_key, count(*) AS n_lines, count(*) FILTER (n_alike > 1) AS n_lines_clashing
    FROM (SELECT *, count(*) OVER (PARTITION BY line_no, folded_key) AS n_alike FROM spelled)
    GROUP BY spelling, folded_key QUALIFY count(*) OVER (PARTITION BY folded_key) > 1"""


def approx_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users, items and pairs in the raw reviews in a single scan."""
    return sketches.estimate_profile(read_table(spark, data_dir, "reviews"))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct users and items."""
    return sketches.estimate_monthly_reach(read_table(spark, data_dir, "reviews"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating counts per user and per item."""
    return sketches.estimate_activity_quantiles(load_pairs(spark, data_dir))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters (items with at least 0.2% of the raw reviews) without counting every item."""
    return sketches.estimate_heavy_items(read_table(spark, data_dir, "reviews"))
