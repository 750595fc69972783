"""Queries that build stored tables from the reviews and incrementally refresh them from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starloom import schema
from starloom.operators.cleaning import (
    distinct_pairs,
    filter_min_ratings,
    filter_valid_rows,
)
from starloom.plans.daily_loads import load_daily_partitions
from starloom.plans.refresh import (
    LatestRatings,
    ReducedRatings,
    StoredCore,
    StoredIndex,
)
from starloom.queries.inputs import run_or_empty_if_invalid
from starloom.queries.sql_steps import (
    core_sql,
    counts_sql,
    latest_sql,
    single_pass_sql,
    valid_ratings_sql,
)
from starloom.schema import PAIR, SIDE_ID
from starloom.sources.scratch import materialize, new_scratch_path
from starloom.sources.shop import read_table

_MERGE_CTES = f"""
    stored AS {latest_sql(valid_ratings_sql("reviews"))},
    offered AS (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM {valid_ratings_sql("review_feed")}),
    merged AS {latest_sql("offered")}"""


def _load_existing_and_new_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    existing_pairs = materialize(
        distinct_pairs(filter_valid_rows(read_table(spark, data_dir, "reviews")))
    )
    feed_pairs = distinct_pairs(
        filter_valid_rows(read_table(spark, data_dir, "review_feed"))
    )
    return existing_pairs, materialize(
        feed_pairs.join(existing_pairs, PAIR, "left_anti")
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored latest ratings and label each row 'inserted', 'updated' or 'unchanged'."""
    ratings = LatestRatings(spark, new_scratch_path(spark, "latest"))
    ratings.rebuild(read_table(spark, data_dir, "reviews"))
    changes = ratings.refresh(read_table(spark, data_dir, "review_feed"))
    change_type = (
        when(col("replaced_rating").isNull(), "inserted")
        .otherwise("updated")
        .alias("change")
    )
    return (
        ratings.table.read()
        .join(changes.select(*PAIR, change_type), PAIR, "left")
        .fillna("unchanged", ["change"])
    )


MERGED_RATINGS_SQL = f"""
    WITH {_MERGE_CTES}
    SELECT merged.*,
        CASE WHEN stored.rating IS NULL THEN 'inserted'
            WHEN stored.rating = merged.rating AND stored.timestamp = merged.timestamp THEN 'unchanged'
            ELSE 'updated' END AS change
    FROM merged LEFT JOIN stored USING (user_id, parent_asin)"""


def refresh_reduced_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the reduced ratings from the feed and return the 'added', 'updated' and 'promoted' rows."""
    ratings = ReducedRatings(spark, new_scratch_path(spark, "reduced"))
    ratings.rebuild(read_table(spark, data_dir, "reviews"))
    feed = read_table(spark, data_dir, "review_feed")
    return run_or_empty_if_invalid(
        spark, lambda: ratings.refresh(feed), f"{schema.RATINGS_SCHEMA}, change string"
    )


REDUCED_CHANGES_SQL = f"""
    WITH {_MERGE_CTES},
        earlier AS {single_pass_sql("stored")},
        changed AS (SELECT * FROM {single_pass_sql("merged")} EXCEPT SELECT * FROM earlier)
    SELECT changed.*,
        CASE WHEN earlier.rating IS NOT NULL THEN 'updated' WHEN stored.rating IS NOT NULL THEN 'promoted'
            ELSE 'added' END AS change
    FROM changed LEFT JOIN earlier USING (user_id, parent_asin) LEFT JOIN stored USING (user_id, parent_asin)"""


def core_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs the feed adds to the stored 5-core. ``is_new`` is false for previously excluded pairs."""
    existing_pairs, new_pairs = _load_existing_and_new_pairs(spark, data_dir)
    core = StoredCore(spark, new_scratch_path(spark, "core"))
    core.rebuild(existing_pairs)
    additions = core.refresh(existing_pairs.union(new_pairs))
    return additions.join(
        new_pairs.withColumn("is_new", lit(True)), PAIR, "left"
    ).fillna(False, ["is_new"])


CORE_ADDITIONS_SQL = f"""
    WITH {_MERGE_CTES}, earlier AS {core_sql("stored")}, later AS {core_sql("merged")}
    SELECT user_id, parent_asin, stored.rating IS NULL AS is_new
    FROM later ANTI JOIN earlier USING (user_id, parent_asin) LEFT JOIN stored USING (user_id, parent_asin)"""


def extend_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ID index, extended with users and items that meet the minimum count once the feed is added."""
    existing_pairs, new_pairs = _load_existing_and_new_pairs(spark, data_dir)
    index = StoredIndex(spark, new_scratch_path(spark, "index"))
    index.rebuild(filter_min_ratings(existing_pairs))
    additions = index.refresh(
        filter_min_ratings(existing_pairs.union(new_pairs))
    ).select(*SIDE_ID, lit(True).alias("is_new"))
    return index.table.read().join(additions, SIDE_ID, "left").fillna(False, ["is_new"])


EXTENDED_INDEX_SQL = f"""
    WITH {_MERGE_CTES},
        earlier AS {counts_sql(single_pass_sql("stored"))},
        later AS {counts_sql(single_pass_sql("merged"))}
    SELECT side, id, (row_number() OVER numbering - 1)::INT AS idx, earlier.n_ratings IS NULL AS is_new
    FROM later LEFT JOIN earlier USING (side, id)
    WINDOW numbering AS (
        PARTITION BY side ORDER BY earlier.n_ratings IS NULL, coalesce(earlier.n_ratings, later.n_ratings) DESC, id)"""


def gated_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into daily partitions and report each day's publish status and raw, clean and stored row counts."""
    return load_daily_partitions(
        read_table(spark, data_dir, "review_feed"), new_scratch_path(spark, "loads")
    ).drop("broken_rules")


DAILY_LOADS_SQL = """
    WITH loads AS (SELECT *, arrived_at::DATE AS load_day FROM review_feed),
        cleaned AS (
            SELECT load_day, rating FROM loads
            WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(rating)
            QUALIFY row_number() OVER (
                PARTITION BY load_day, user_id, parent_asin ORDER BY timestamp DESC, rating DESC) = 1)
    SELECT load_day, n_raw, count(rating) AS n_clean, count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS n_out_of_range,
        n_clean > 0 AND n_out_of_range = 0 AS published, CASE WHEN published THEN n_clean ELSE 0 END AS n_stored
    FROM (SELECT load_day, count(*) AS n_raw FROM loads GROUP BY load_day) LEFT JOIN cleaned USING (load_day)
    GROUP BY load_day, n_raw"""
