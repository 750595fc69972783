"""K-core decomposition: compute each id's core number, the largest k whose k-core contains it.

An id's core number is the largest h such that h of its neighbours have a core number of at least h. Applying that
rule iteratively to upper bounds converges for all k in the same passes (Montresor, De Pellegrini and Miorandi, 2013).
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_if,
    create_map,
    expr,
    greatest,
    least,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    when,
)

from starloom.operators.graph import RatingGraph
from starloom.operators.sides import is_side, count_ratings_per_id
from starloom.schema import SIDE_ID
from starloom.sources.scratch import StagedTable, materialize, stage


def core_numbers(pairs: DataFrame) -> DataFrame:
    """Return ``n_ratings`` and ``core_number`` for every id in a materialized table of distinct pairs."""
    counts = materialize(count_ratings_per_id(pairs))
    # Every id is in the 1-core, so the many ids with a single rating can be excluded from the graph.
    graph = RatingGraph.of(pairs, counts.filter(col("n_ratings") > 1))
    converged = graph.nodes.join(_converge_core_bounds(graph), "node").select(
        *SIDE_ID, "value"
    )
    core_number = coalesce("value", lit(1)).cast("int").alias("core_number")
    return counts.join(converged, SIDE_ID, "left").select(
        *SIDE_ID, "n_ratings", core_number
    )


def _converge_core_bounds(graph: RatingGraph) -> DataFrame:
    """Lower each connected node's upper bound (``value``) until convergence, alternating between users and items.

    Bounds start at the rating count. Each node keeps a histogram of its neighbours' bounds in ``heard``. After its
    first message, a node sends only when its bound drops below the last one sent (``announced``), and only the
    receivers recompute their bounds.
    """
    nodes = graph.nodes.withColumns(
        {"value": col("n_ratings"), "heard": create_map().cast("map<bigint,bigint>")}
    )
    initial_state = nodes.withColumn("announced", lit(None).cast("bigint"))
    states = {
        side: _stage_state(initial_state.filter(is_side(side)))
        for side in ("user", "item")
    }
    sent_sides = set()
    for src_side, dst_side in cycle([("item", "user"), ("user", "item")]):
        src_state = states[src_side]
        dst_state = states[dst_side]
        if not src_state.figures["n_fallen"]:
            break
        updates = src_state.df.filter(_has_decreased()).select(
            "node", struct("announced", "value").alias("value")
        )
        receivers = dst_state.df
        if dst_side in sent_sides:
            receivers = receivers.withColumn("announced", col("value"))
        states[dst_side] = _stage_state(
            _update_bounds(
                receivers, graph.send(updates, src_side, src_state.figures["n_fallen"])
            )
        )
        sent_sides.add(src_side)
        dst_state.discard()
    return states["user"].df.union(states["item"].df).filter(size("heard") > 0)


def _has_decreased() -> Column:
    return ~col("value").eqNullSafe(col("announced"))


def _stage_state(nodes: DataFrame) -> StagedTable:
    return stage(
        nodes.select("node", "value", "announced", "heard"),
        n_fallen=count_if(_has_decreased()),
    )


def _update_bounds(nodes: DataFrame, messages: DataFrame) -> DataFrame:
    """Replace the senders' old bounds with their new ones in each receiver's histogram, then recompute its bound."""
    deltas = messages.selectExpr(
        "node", "stack(2, value.announced, -1, value.value, 1) AS (bound, change)"
    ).dropna()
    # N pairs yield fewer than sqrt(2N) distinct bounds, so the histogram is small even for the highest-degree node.
    per_bound = deltas.groupBy("node", "bound").agg(F.sum("change").alias("change"))
    changes = per_bound.groupBy("node").agg(
        expr("map_from_entries(collect_list((bound, change))) AS changes")
    )
    histogram = expr(
        "map_filter(map_zip_with(heard, changes, (_, a, b) -> nvl(a, 0) + nvl(b, 0)), (_, n) -> n > 0)"
    )
    updated = nodes.join(changes, "node", "left").withColumn(
        "heard", coalesce(histogram, "heard")
    )
    new_bound = _h_index(sort_array(map_entries("heard"), asc=False))
    return updated.withColumn(
        "value", when(col("changes").isNull(), col("value")).otherwise(new_bound)
    )


def _h_index(histogram: Column) -> Column:
    """Return the largest h such that h values are at least h, given histogram entries in descending key order."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        n_seen = acc["n_seen"] + entry["value"]
        return struct(
            n_seen.alias("n_seen"),
            greatest(acc["h"], least(entry["key"], n_seen)).alias("h"),
        )

    return aggregate(histogram, expr("struct(0L AS n_seen, 0L AS h)"), merge_entry)["h"]
