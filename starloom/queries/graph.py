"""Queries for the k-cores and connected components of the user-item graph."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import core_decomposition, cores
from starloom.operators.cleaning import filter_min_ratings
from starloom.operators.components import connected_components
from starloom.queries.inputs import load_latest, load_pairs
from starloom.queries.sql_steps import (
    CLEANING_CTES,
    explode_sides_sql,
    core_sql,
    shape_sql,
    single_pass_sql,
)
from starloom.sources.scratch import materialize

CORE_THRESHOLDS = (2, 3, 5, 10, 20)


def k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest subset of the latest ratings in which every user and item has at least five ratings."""
    return cores.k_core(load_latest(spark, data_dir))


CORE_RATINGS_SQL = f"WITH {CLEANING_CTES} SELECT * FROM {core_sql('latest')}"


def k_core_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dataset size at each iteration of the minimum-count filter until it converges to the 5-core."""
    return cores.peel(materialize(load_pairs(spark, data_dir))).trace_table()


CORE_TRACE_SQL = f"""
    WITH RECURSIVE {CLEANING_CTES},
        remaining AS (
            SELECT 0 AS round_no, user_id, parent_asin, false AS settled FROM latest
            UNION ALL
            SELECT round_no + 1, user_id, parent_asin, count(*) OVER () = n_given FROM (
                SELECT * FROM (
                    SELECT *, count(*) OVER () AS n_given FROM remaining WHERE NOT settled
                    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5)
                QUALIFY count(*) OVER (PARTITION BY parent_asin) >= 5)),
        ending AS (SELECT coalesce(max(round_no), -1) AS last_no, count(*) FILTER (settled) AS n_core FROM remaining),
        sizes AS (
            SELECT round_no, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
                count(DISTINCT parent_asin) AS n_items
            FROM remaining GROUP BY round_no
            UNION ALL SELECT last_no + unnest([1, 2]), 0, 0, 0 FROM ending WHERE n_core = 0)
    SELECT *, coalesce(lag(n_ratings) OVER (ORDER BY round_no) - n_ratings, 0) AS n_removed FROM sizes"""


def k_core_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report k-core size and density for several values of k, along with the size of the single-pass result."""
    return cores.core_sweep(materialize(load_pairs(spark, data_dir)), CORE_THRESHOLDS)


CORE_SWEEP_SQL = f"WITH {CLEANING_CTES} " + " UNION ALL ".join(f"""
    SELECT {k} AS k, n_ratings, n_users, n_items, density,
        (SELECT count(*) FROM {single_pass_sql("latest", k)}) AS n_single_pass
    FROM {shape_sql(core_sql("latest", k))}""" for k in CORE_THRESHOLDS)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core number of every user and item, so any k-core can be selected with a simple filter."""
    return core_decomposition.core_numbers(materialize(load_pairs(spark, data_dir)))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the reduced ratings. Collaborative filtering has no signal across them."""
    return connected_components(
        materialize(filter_min_ratings(load_pairs(spark, data_dir)))
    )


COMPONENTS_SQL = f"""
    WITH RECURSIVE {CLEANING_CTES},
        labelled AS (
            SELECT user_id, parent_asin, parent_asin AS component, false AS settled FROM reduced
            UNION ALL
            SELECT user_id, parent_asin, via_item, bool_and(via_item = component) OVER () FROM (
                SELECT *, min(via_user) OVER (PARTITION BY parent_asin) AS via_item FROM (
                    SELECT *, min(component) OVER (PARTITION BY user_id) AS via_user
                    FROM labelled WHERE NOT settled))),
        sized AS (SELECT *, count(*) OVER (PARTITION BY component) AS component_ratings FROM labelled WHERE settled)
    SELECT DISTINCT side, id, component, component_ratings FROM {explode_sides_sql("sized")}"""
