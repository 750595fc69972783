"""Queries for the individual cleaning steps, the rows they drop, and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.defaults import MIN_RATINGS
from starloom.operators import cleaning, cores, quality, titles
from starloom.queries.inputs import load_latest, load_pairs
from starloom.queries.sql_steps import CLEANING_CTES, core_sql, counts_sql, shape_sql
from starloom.sources.outputs import write_parquet
from starloom.sources.scratch import materialize, new_scratch_path
from starloom.sources.shop import read_table

_HAS_NULL = (
    "(user_id IS NULL OR parent_asin IS NULL OR rating IS NULL OR timestamp IS NULL)"
)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four rating columns and drop reviews missing any of them. Duplicates are kept."""
    return cleaning.filter_complete_rows(read_table(spark, data_dir, "reviews"))


COMPLETE_REVIEWS_SQL = f"WITH {CLEANING_CTES} SELECT * FROM complete"


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user-item pair, before any minimum-count filter."""
    return load_latest(spark, data_dir)


LATEST_RATINGS_SQL = f"WITH {CLEANING_CTES} SELECT * FROM latest"


def threshold_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the latest ratings in a single pass to users and items with at least five ratings."""
    return cleaning.reduce_reviews(read_table(spark, data_dir, "reviews"))


REDUCED_RATINGS_SQL = f"WITH {CLEANING_CTES} SELECT * FROM reduced"


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user-item pairs and report whether their ratings conflict."""
    return cleaning.find_duplicate_pairs(
        cleaning.filter_complete_rows(read_table(spark, data_dir, "reviews"))
    )


DUPLICATE_PAIRS_SQL = f"""
    WITH {CLEANING_CTES}
    SELECT user_id, parent_asin, count(*) AS n_rows, count(DISTINCT (rating, timestamp)) AS n_versions,
        min(rating) AS min_rating, max(rating) AS max_rating, count(DISTINCT rating) FILTER (is_last) > 1 AS tied
    FROM (SELECT *, timestamp = max(timestamp) OVER (PARTITION BY user_id, parent_asin) AS is_last FROM complete)
    GROUP BY user_id, parent_asin HAVING count(*) > 1"""


def dropped_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw review dropped during cleaning, with the reason."""
    return cleaning.explain_drops(read_table(spark, data_dir, "reviews"))


DROPPED_REVIEWS_SQL = f"""
    WITH {CLEANING_CTES}
    SELECT user_id, parent_asin, rating, timestamp, 'incomplete' AS reason
    FROM reviews WHERE {_HAS_NULL} OR isnan(rating)
    UNION ALL
    SELECT *, 'superseded' FROM (SELECT * FROM complete EXCEPT ALL SELECT * FROM latest)
    UNION ALL
    SELECT user_id, parent_asin, rating, timestamp,
        CASE WHEN thin_user AND thin_item THEN 'thin_both' WHEN thin_user THEN 'thin_user' ELSE 'thin_item' END
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) < 5 AS thin_user,
            count(*) OVER (PARTITION BY parent_asin) < 5 AS thin_item
        FROM latest)
    WHERE thin_user OR thin_item"""


def thin_after_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and items that pass the single-pass filter but are left with fewer than five ratings."""
    return cleaning.find_remaining_below_minimum(
        materialize(load_pairs(spark, data_dir))
    )


BELOW_THRESHOLD_IDS_SQL = f"""
    WITH {CLEANING_CTES}
    SELECT side, id, earlier.n_ratings AS n_before, later.n_ratings AS n_after
    FROM {counts_sql("latest")} AS earlier JOIN {counts_sql("reduced")} AS later USING (side, id)
    WHERE later.n_ratings < 5"""


def _rules_sql(source: str, min_ratings: str) -> str:
    return f"""
        SELECT 'rating_range' AS rule, true AS hard, count(*) AS value, count(*) = 0 AS passed
        FROM {source} WHERE rating NOT BETWEEN 1 AND 5 OR isnan(rating)
        UNION ALL SELECT 'no_nulls', true, count(*), count(*) = 0 FROM {source} WHERE {_HAS_NULL}
        UNION ALL SELECT 'no_repeats', true, count(*) - count(DISTINCT (user_id, parent_asin)) AS n, n = 0
            FROM {source}
        UNION ALL SELECT 'non_empty', true, count(*), count(*) > 0 FROM {source}
        UNION ALL SELECT rule, {min_ratings} IS NOT NULL, value, coalesce(value, {min_ratings}) >= {min_ratings}
            FROM {shape_sql(source)} UNPIVOT INCLUDE NULLS (value FOR rule IN (min_per_user, min_per_item))"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all data quality rules on the 'raw' reviews and the 'cleaned' ratings."""
    reviews = read_table(spark, data_dir, "reviews")
    raw_report, cleaned_report = (
        quality.build_quality_report(df).select(lit(stage).alias("stage"), "*")
        for stage, df in (
            ("raw", reviews),
            ("cleaned", cleaning.reduce_reviews(reviews)),
        )
    )
    return raw_report.union(cleaned_report)


QUALITY_REPORT_SQL = f"""
    WITH {CLEANING_CTES}
    SELECT 'raw' AS stage, * FROM ({_rules_sql("reviews", "NULL")})
    UNION ALL SELECT 'cleaned', * FROM ({_rules_sql("reduced", "NULL")})"""


def quality_report_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all data quality rules on the 5-core, with the per-user and per-item minimums also as hard rules."""
    return quality.build_quality_report(
        cores.k_core(load_latest(spark, data_dir)), MIN_RATINGS
    )


CORE_QUALITY_REPORT_SQL = (
    f"WITH {CLEANING_CTES}, core AS {core_sql('latest')} {_rules_sql('core', '5')}"
)


def invalid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw reviews that fail the null or range check to a quarantine table and return it."""
    invalid_rows = quality.find_invalid_rows(read_table(spark, data_dir, "reviews"))
    return write_parquet(invalid_rows, new_scratch_path(spark, "quarantine"))


INVALID_REVIEWS_SQL = f"""
    SELECT user_id, parent_asin, rating, timestamp, {_HAS_NULL} AS has_null,
        coalesce(rating NOT BETWEEN 1 AND 5, false) AS out_of_range
    FROM reviews WHERE has_null OR out_of_range"""


def title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed items for which the title join would return no title or duplicate rows."""
    return titles.find_title_issues(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products")
    )


TITLE_ISSUES_SQL = """
    WITH reviewed AS (SELECT parent_asin, count(*) AS n_reviews FROM reviews WHERE parent_asin IS NOT NULL GROUP BY 1),
        counts AS (
            SELECT parent_asin, n_reviews, count(products.parent_asin) AS n_product_rows,
                count(DISTINCT title) AS n_titles
            FROM reviewed LEFT JOIN products USING (parent_asin) GROUP BY ALL)
    SELECT parent_asin,
        CASE WHEN n_product_rows = 0 THEN 'missing' WHEN n_titles = 0 THEN 'untitled'
            WHEN n_titles > 1 THEN 'conflicting' WHEN n_product_rows > 1 THEN 'repeated' END AS problem,
        n_reviews, n_product_rows, n_titles
    FROM counts WHERE problem IS NOT NULL"""
