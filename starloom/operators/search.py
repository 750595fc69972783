"""For every query vector, the catalog vectors with the largest dot product.

Queries and catalogs are tables of ``id`` and ``features``. Results add ``matches``, an array of (id, score), best
first, with the smaller id winning a tie. No query-candidate pair ever becomes a row: tasks multiply bounded blocks
and hand back only the winners.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from starloom.functions.aggregates import collect_in_order
from starloom.functions.vectors import norm
from starloom.kernels.top_scores import ROUNDING_MARGIN, TopNScanner, attach_exclusions
from starloom.operators.ranking import top_per_group, add_position
from starloom.operators.sides import count_by
from starloom.operators.skew import (
    explode_salts,
    lookup,
    lookup_bounded,
    salt_bucket_count,
    hash_salt,
    repartition_by_keys,
)
from starloom.sources.scratch import materialize

# A shelf is the part of a catalog that one task holds: at most this many vectors and this many numbers.
MAX_VECTORS_PER_SHARD = 200_000
MAX_ELEMENTS_PER_SHARD = 10_000_000

QUERIES_PER_TASK = 50_000


class VectorIndex:
    """Search in a stored catalog of any size.

    The catalog is sorted by vector length and cut into shelves. Only the first shelf is broadcast, and every query
    is scored against it. No dot product exceeds the product of the two lengths, so a query then travels only to the
    shelves whose longest vector could still improve its list (after Teflioudi, Gemulla and Mykytiuk, 2015).
    """

    def __init__(
        self,
        catalog: DataFrame,
        shelf_vectors: int = MAX_VECTORS_PER_SHARD,
        queries_per_task: int = QUERIES_PER_TASK,
    ):
        catalog = catalog.select("id", "features")
        size, width = catalog.agg(count("*"), F.max(F.size("features"))).first()
        shelf_size = min(shelf_vectors, MAX_ELEMENTS_PER_SHARD // (width or 1))
        self._size = size
        self._has_more_shelves = size > shelf_size
        # Each task needs a copy of a shelf. The more shelves there are to keep the cores busy, the more queries a task
        # takes, up to as many as its shelf has vectors.
        n_later_shelves = (size - 1) // shelf_size
        self._queries_per_task = max(
            queries_per_task, min(queries_per_task * n_later_shelves, shelf_size)
        )
        self._id_type = catalog.schema["id"].dataType
        self._shelved = self._places = catalog.withColumn("shelf", lit(0))
        if self._has_more_shelves:
            # Only ids and lengths are sorted. A vector finds its shelf by comparing itself with the first of each.
            measured = catalog.withColumn("length", norm("features"))
            ordered = add_position(measured.drop("features"), [desc("length"), "id"])
            self._places = ordered.withColumn(
                "shelf", expr(f"int(position div {shelf_size})")
            )
            self._heads = materialize(
                self._places.filter(f"shelf > 0 AND position % {shelf_size} = 0")
            )
            self._shelved = _assign_shards(measured, self._heads)
        first_shelf = self._shelved.filter("shelf = 0").select("id", "features")
        self._first_shelf = catalog.sparkSession.sparkContext.broadcast(
            first_shelf.toArrow()
        )

    def search(
        self,
        queries: DataFrame,
        n: int,
        exclude: DataFrame | None = None,
        decimals: int | None = None,
        max_cosine: float = 1.0,
    ) -> DataFrame:
        """``id``, ``features`` and the ``n`` best ``matches`` of each query.

        ``exclude`` lists a query's ``id`` beside a catalog id, ``partner``, that it must not get. With ``decimals``
        scores are rounded before they are compared. The search is exact unless ``max_cosine`` is below 1, which
        lets it skip the vectors that could only enter a list at a higher cosine.
        """
        if exclude is not None:
            exclude = self._per_shelf(exclude)
        scanner_for = partial(
            TopNScanner, n=n, decimals=decimals, max_cosine=max_cosine
        )
        found = self._search_first_shelf(
            queries.select("id", "features"), exclude, scanner_for
        )
        if not self._has_more_shelves:
            return found

        found = materialize(
            found.withColumn("reach", norm("features") * max_cosine * ROUNDING_MARGIN)
        )
        routed = self._with_promising_shelves(found, n, decimals)
        settled = routed.filter(F.size("shelves") == 0)
        unsettled = routed.filter(F.size("shelves") > 0)
        onward = routed.select(
            "id", explode("shelves").alias("shelf"), "features", "to_beat"
        )
        lists = unsettled.select("id", "matches").union(
            self._search_later_shelves(onward, exclude, scanner_for)
        )
        merged = unsettled.select("id", "features").join(
            _merge_top_matches(lists, n), "id", "left"
        )
        return merged.withColumn("matches", coalesce("matches", array())).union(
            settled.select(merged.columns)
        )

    def release(self) -> None:
        """Free the broadcast shelf, once no search result is needed any more."""
        self._first_shelf.destroy()

    def _per_shelf(self, exclude: DataFrame) -> DataFrame:
        """The ids ``excluded`` per query and ``shelf``, of which there are no more than the shelf holds."""
        shelves = self._places.select(col("id").alias("partner"), "shelf")
        shelved = lookup_bounded(exclude, shelves, "partner", self._size)
        grouped = shelved.groupBy("id", "shelf").agg(
            collect_set("partner").alias("excluded")
        )
        return materialize(grouped) if self._has_more_shelves else grouped

    def _nothing_excluded(self, visits: DataFrame) -> DataFrame:
        return visits.withColumn("excluded", lit(None).cast(ArrayType(self._id_type)))

    def _search_first_shelf(
        self,
        queries: DataFrame,
        exclude: DataFrame | None,
        scanner_for: Callable[[pa.Table], TopNScanner],
    ) -> DataFrame:
        first_shelf = self._first_shelf

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scanner = scanner_for(first_shelf.value)
            for batch in batches:
                yield from scanner.add_matches(pa.table(batch)).to_batches()

        # Spreading by the id alone would be skipped after a join on it, which may have left few partitions. The
        # exclusions are joined on the very keys of the spread, so the vectors are shuffled only once.
        route = xxhash64("id").alias("route")
        keys = ["route", "id"]
        visits = repartition_by_keys(queries.select(route, "*"), *keys)
        if exclude is None:
            visits = self._nothing_excluded(visits)
        else:
            visits = visits.join(
                exclude.filter("shelf = 0").select(route, "id", "excluded"),
                keys,
                "left",
            )
        return visits.drop("route").mapInArrow(match, self._with_matches(queries))

    def _with_promising_shelves(
        self, found: DataFrame, n: int, decimals: int | None
    ) -> DataFrame:
        """Add the later ``shelves`` within each query's ``reach``, and the score ``to_beat`` from the first."""
        shelves = self._heads.agg(collect_list(struct("shelf", "length"))).scalar()
        to_beat = coalesce(get("matches", n - 1)["score"], lit(float("-inf")))
        margin = 0.0 if decimals is None else 10.0**-decimals
        promising = F.filter(
            "shelves", lambda shelf: col("reach") * shelf["length"] + margin >= to_beat
        )
        return found.withColumn("shelves", shelves).withColumns(
            {"shelves": promising["shelf"], "to_beat": to_beat}
        )

    def _search_later_shelves(
        self,
        visits: DataFrame,
        exclude: DataFrame | None,
        scanner_for: Callable[[pa.Table], TopNScanner],
    ) -> DataFrame:
        """Per visit, its ``id`` and those ``matches`` that can still enter the query's list.

        A shelf with many visitors is copied, and they are dealt to the copies. Exclusions go there as rows of their
        own, since a join would shuffle every visit's vector once more.
        """
        copies = salt_bucket_count(col("n_visits"), self._queries_per_task).alias(
            "copies"
        )
        demand = materialize(
            count_by(visits, "shelf", "n_visits").select("shelf", copies)
        )

        def by_copy(rows: DataFrame, copy: Column) -> GroupedData:
            salted = (
                lookup(rows, demand, "shelf").withColumn("copy", copy).drop("copies")
            )
            # Both sides of the cogroup stem from the same tables, so each needs columns of its own.
            return repartition_by_keys(
                salted.toDF(*salted.columns), "shelf", "copy"
            ).groupBy("shelf", "copy")

        def match(arrivals: pa.Table, shelf: pa.Table) -> pa.Table:
            queries = attach_exclusions(arrivals)
            if not queries.num_rows:
                return pa.table({})
            return (
                scanner_for(shelf)
                .add_matches(queries)
                .select(["id", "to_beat", "matches"])
            )

        sent = self._nothing_excluded(visits)
        if exclude is not None:
            sent = sent.unionByName(
                exclude.filter("shelf > 0"), allowMissingColumns=True
            )
        dealt = by_copy(sent, hash_salt("id", col("copies")))
        copied = by_copy(
            self._shelved.select("shelf", "id", "features"),
            explode_salts(col("copies")),
        )
        found = dealt.cogroup(copied).applyInArrow(
            match, self._with_matches(visits.select("id", "to_beat"))
        )
        return found.select(
            "id",
            F.filter("matches", lambda one: one["score"] >= col("to_beat")).alias(
                "matches"
            ),
        )

    def _with_matches(self, columns: DataFrame) -> StructType:
        match = StructType().add("id", self._id_type).add("score", DoubleType())
        return StructType(list(columns.schema)).add("matches", ArrayType(match))


def find_nearest_neighbours(
    vectors: DataFrame, n: int, decimals: int | None = None
) -> DataFrame:
    """``id`` and the ``n`` best ``matches`` of each vector of a stored table among the others.

    Of many equal vectors only those with the smallest ids can win, so the rest are left out of the catalog.
    """
    catalog = materialize(
        top_per_group(vectors.select("id", "features"), ["features"], ["id"], n + 1)
    )
    found = VectorIndex(catalog).search(vectors, n + 1, decimals=decimals)
    others = F.filter("matches", lambda match: match["id"] != col("id"))
    return found.select("id", F.slice(others, 1, n).alias("matches"))


def _assign_shards(measured: DataFrame, heads: DataFrame) -> DataFrame:
    """Add each vector's ``shelf``: how many of the later shelves' ``heads`` do not come after it."""
    place = struct((-col("length")).alias("shortness"), "id")
    # Inside the lambda, the length would be worked out anew for each head.
    passed = zip_with(
        "heads", array_repeat(place, F.size("heads")), lambda head, own: head <= own
    )
    compared = measured.withColumn("heads", heads.agg(collect_list(place)).scalar())
    return compared.select(
        "id", "features", F.size(array_remove(passed, False)).alias("shelf")
    )


def _merge_top_matches(lists: DataFrame, n: int) -> DataFrame:
    """Merge the ``matches`` that each ``id`` found on different shelves."""
    matches = lists.select("id", explode("matches").alias("match"))
    best = top_per_group(matches, ["id"], [desc("match.score"), "match.id"], n)
    return best.groupBy("id").agg(
        collect_in_order(col("match"), "rank").alias("matches")
    )
