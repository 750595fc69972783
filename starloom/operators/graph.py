"""Adjacency-list representation of the user-item graph for iterative algorithms."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from starloom.operators.sides import join_to_pairs, is_side
from starloom.operators.skew import lookup, lookup_bounded, salt_bucket_count, hash_salt
from starloom.sources.scratch import materialize

NEIGHBOURS_PER_ROW = 4_096


@dataclass(frozen=True)
class RatingGraph:
    """Bipartite user-item graph with numeric node ids and materialized adjacency lists.

    ``nodes`` has ``side``, ``id``, ``n_ratings`` and the numeric id ``node``. ``links`` has ``side``, ``node`` and
    ``neighbours``; a high-degree node's list is split across several rows. Each iteration joins one value per node
    to these rows instead of to every edge, and shuffles integers instead of strings.
    """

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        counts: DataFrame,
        neighbours_per_row: int = NEIGHBOURS_PER_ROW,
    ) -> Self:
        """Build the graph of distinct ``pairs`` among the ids in ``counts``. Nodes keep the columns of ``counts``."""
        nodes = materialize(counts.withColumn("node", monotonically_increasing_id()))
        with_buckets = nodes.withColumn(
            "pieces", salt_bucket_count(col("n_ratings"), neighbours_per_row)
        )
        directions = [
            struct(
                lit(side).alias("side"),
                col(f"{side}_node").alias("node"),
                hash_salt(f"{other_side}_node", col(f"{side}_pieces")).alias("piece"),
                col(f"{other_side}_node").alias("neighbour"),
            )
            for side, other_side in (("user", "item"), ("item", "user"))
        ]
        edges = join_to_pairs(pairs, with_buckets, "node", "pieces").select(
            inline(array(*directions))
        )
        adjacency_lists = edges.groupBy("side", "node", "piece").agg(
            collect_list("neighbour").alias("neighbours")
        )
        return cls(nodes, materialize(adjacency_lists.drop("piece")))

    def send(
        self, values: DataFrame, side: str, max_senders: int | None = None
    ) -> DataFrame:
        """Send the ``value`` of each ``node`` on ``side`` to its neighbours, returning one row per receiver and edge.

        If the upper bound ``max_senders`` is small enough, the adjacency lists are not shuffled.
        """
        links = self.links.filter(is_side(side))
        values = values.select("node", "value")
        messages = (
            lookup(links, values, "node")
            if max_senders is None
            else lookup_bounded(links, values, "node", max_senders)
        )
        return messages.selectExpr("explode(neighbours) AS node", "value")
