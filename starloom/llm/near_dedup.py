"""Near-duplicate clustering using ProbMinHash, LSH banding and exact verification.

Two texts share an edge if the probability Jaccard similarity of their weighted shingles meets the threshold; without
repeated shingles, this equals ordinary Jaccard similarity. Clusters are the connected components of that graph. LSH
banding puts candidate duplicates in the same bucket. The result is equivalent to verifying every pair in every bucket,
but no bucket is ever exploded into all of its pairs:

1. Each member is verified against one representative, the bucket's hub. This resolves nearly all buckets of any size.
2. If a bucket still spans several clusters, members outside the largest cluster are compared with all others in tiles
   of bounded size. Each tile emits only the edges that merge clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    unhex,
    when,
    xxhash64,
)

from starloom.kernels.arrays import to_lists
from starloom.llm.batches import block_udf, split_batches
from starloom.llm.corpus import (
    KEY,
    doc_id,
    freeing_shuffles,
    key_columns,
    select_rows_by_key,
    to_valid_utf8,
)
from starloom.llm.kernels.prob_minhash import (
    band_keys,
    find_spanning_edges,
    build_shingle_bags,
    compute_signatures,
)
from starloom.llm.kernels.ragged import list_indices
from starloom.operators.components import contract_to_stars
from starloom.operators.skew import (
    explode_salts,
    lookup,
    salt_bucket_count,
    hash_salt,
    semi_join_ids,
    repartition_by_keys,
)
from starloom.sources.scratch import StagedTable, materialize, stage

# Fixed cost added to each text's byte size, which bounds the number of texts per tile.
_TEXT_OVERHEAD = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. By default, a pair exactly at the threshold shares a bucket with 99.995% probability."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_slots: int = 5
    tile_bytes: int = 2 * 2**20


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest ID in its cluster), ``class_size`` and ``kept`` flag.

    Texts are split on ASCII whitespace and lowercased, without truncation. A text shorter than a shingle matches only
    texts with the same words, so null, empty and blank texts form one cluster. Exactly one row per cluster is kept,
    even with ties or duplicate rows: the one with the smallest ID, nulls last. Other columns are ignored, and empty
    input gives an empty result.
    """
    return _assign_clusters(docs, config).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_clusters` marks as ``kept``, with all their columns."""
    return select_rows_by_key(docs, _assign_clusters(docs, config).filter("kept"))


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_buckets(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        return to_lists(
            band_keys(
                compute_signatures(bags, config.n_bands * config.band_slots),
                config.n_bands,
            )
        )

    text = to_valid_utf8()
    digest = unhex(md5(text))
    buckets = block_udf(lambda: compute_buckets, "array<bigint>")(text)
    hashed = docs.select(
        *key_columns(), doc_id(), digest.alias("digest"), buckets.alias("buckets")
    )
    with freeing_shuffles(docs.sparkSession):
        indexed = materialize(hashed.withColumn("row", monotonically_increasing_id()))
        # Collapse exact duplicates into one node, identified by their smallest row ID.
        nodes = indexed.groupBy("digest").agg(F.min("row").alias("node"))
        with_nodes = materialize(lookup(indexed, nodes, "digest").drop("digest"))
        deduplicated = with_nodes.filter(col("row") == col("node"))
        members = _bucket_members(deduplicated)
        texts = _stage_member_texts(
            docs.select(*key_columns(), text.alias("text")), deduplicated, members.df
        )
        clusters = contract_to_stars(_find_hub_edges(members.df, texts.df, config))
        tile_edges = stage(
            _find_tile_edges(_with_cluster(members.df, clusters), texts.df, config)
        )
        if tile_edges.n_rows:
            clusters = contract_to_stars(clusters.union(tile_edges.df))
        texts.discard()
        members.discard()

    clustered = materialize(_with_cluster(with_nodes.drop("buckets"), clusters))
    first_row = F.min(struct(*KEY, "row", "doc_id")).alias("first")
    cluster_stats = clustered.groupBy("class").agg(
        first_row, count("*").alias("class_size")
    )
    return lookup(clustered, cluster_stats, "class").withColumns(
        {"class_id": col("first.doc_id"), "kept": col("row") == col("first.row")}
    )


def _bucket_members(nodes: DataFrame) -> StagedTable:
    """Stage the ``bucket``, ``node`` and ``hub`` for each member of a bucket with more than one node."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("n_members")
    )
    return stage(lookup(entries, buckets.filter(col("n_members") > 1), "bucket"))


def _stage_member_texts(
    texts: DataFrame, nodes: DataFrame, members: DataFrame
) -> StagedTable:
    """Stage the ``node``, ``text`` and ``load`` (byte size plus overhead) of each bucket member."""
    keys = stage(
        nodes.select("node", *KEY).join(members.select("node").distinct(), "node")
    )
    matched = (
        semi_join_ids(texts, keys.df.select(KEY), keys.n_rows)
        .dropDuplicates(KEY)
        .join(keys.df, KEY)
    )
    return stage(
        matched.select(
            "node", "text", (octet_length("text") + _TEXT_OVERHEAD).alias("load")
        )
    )


def _with_cluster(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = lookup(df, clusters.toDF("node", "class"), "node", "left")
    return joined.withColumn("class", coalesce("class", "node"))


def _find_hub_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(split_batches(batches), column="hub_text"):
            bags = build_shingle_bags(
                pa.concat_arrays([block["text"], block["hub_text"]]),
                config.shingle_words,
            )
            is_similar = [
                bags.are_similar(i, len(block) + i, config.threshold)
                for i in range(len(block))
            ]
            yield pa.record_batch({"high": block["node"], "low": block["hub"]}).filter(
                pa.array(is_similar)
            )

    pairs = members.filter(col("node") != col("hub")).select("node", "hub").distinct()
    with_node_text = lookup(pairs, texts.select("node", "text"), "node")
    text_pairs = lookup(
        with_node_text, texts.select("node", "text").toDF("hub", "hub_text"), "hub"
    )
    return text_pairs.mapInArrow(verify_pairs, "high bigint, low bigint")


def _find_tile_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between a bucket's remaining clusters. Skips the hub, which was already compared with every member."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        bags = build_shingle_bags(tile["text"].combine_chunks(), config.shingle_words)
        edges = np.array(
            find_spanning_edges(bags, tile["class"].to_numpy(), config.threshold),
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"high": edges[:, 0], "low": edges[:, 1]})

    non_hubs = members.filter((col("node") != col("hub")) & (col("n_members") > 2))
    unresolved = materialize(
        lookup(
            _filter_multi_cluster_buckets(non_hubs),
            texts.select("node", "load"),
            "node",
        )
    )
    assignments = _assign_tiles(
        _prune_large_buckets(unresolved, texts, config), config.tile_bytes
    )
    tiles = repartition_by_keys(
        lookup(assignments, texts.select("node", "text"), "node"), "tile"
    ).groupBy("tile")
    return tiles.applyInArrow(compare_tile, "high bigint, low bigint").distinct()


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-cluster buckets, flagging those outside the largest cluster as ``is_outsider``."""
    members = materialize(members.select("bucket", "node", "class"))
    sizes = members.groupBy("bucket", "class").count()
    buckets = sizes.groupBy("bucket").agg(
        F.max(struct("count", "class")).alias("largest"), count("*").alias("n")
    )
    multi_cluster = lookup(members, buckets.filter(col("n") > 1), "bucket")
    return multi_cluster.select(
        *members.columns, (col("class") != col("largest.class")).alias("is_outsider")
    )


def _prune_large_buckets(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Thin out crowded buckets, which mostly come from boilerplate that unrelated texts share.

    Similarity is at most the weight that a text has on shingles of its partner. A text with too much weight on
    shingles that no other member of a crowded bucket has can therefore leave those buckets, and no link is lost.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            bags = build_shingle_bags(block["text"], config.shingle_words)
            nodes = block["node"].take(list_indices(bags.offsets))
            yield pa.record_batch(
                {
                    "node": nodes,
                    "shingle": bags.shingles.view(np.int64),
                    "weight": bags.weights,
                }
            )

    bucket_sizes = members.groupBy("bucket").agg(F.sum("load").alias("load"))
    oversized = stage(
        lookup(
            members,
            bucket_sizes.filter(col("load") > config.tile_bytes),
            "bucket",
            "left_semi",
        )
    )
    if not oversized.n_rows:
        return members
    member_texts = texts.join(oversized.df.select("node").distinct(), "node")
    shingles = member_texts.mapInArrow(
        explode_shingles, "node bigint, shingle bigint, weight double"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("n_holders"),
        F.min("node").alias("node"),
        F.min("weight").alias("weight"),
    )
    unshared_weights = (
        shingle_stats.filter(col("n_holders") == 1)
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"))
    )
    prunable_nodes = unshared_weights.filter(
        F.round(1 - col("weight"), 6) < config.threshold
    )
    members_to_drop = lookup(oversized.df, prunable_nodes, "node", "left_semi")
    return materialize(members.join(members_to_drop, ["bucket", "node"], "left_anti"))


def _assign_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return ``node``, ``class`` and ``tile`` so each outsider shares a tile with every other member of its bucket.

    Outsiders (members not in the largest cluster) are hashed into the first blocks and the remaining members into
    separate blocks after them. A tile is a pair of blocks.
    """
    is_outsider = col("is_outsider")

    def count_blocks(mask: Column) -> Column:
        return least(
            salt_bucket_count(F.sum(when(mask, col("load"))), tile_bytes),
            count_if(mask),
        ).cast("int")

    block_counts = members.groupBy("bucket").agg(
        count_blocks(is_outsider).alias("n_outer"),
        count_blocks(~is_outsider).alias("n_inner"),
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    block = when(is_outsider, hash_salt("node", n_outer)).otherwise(
        n_outer + hash_salt("node", n_inner)
    )
    n_partners = when(is_outsider, n_outer + n_inner).otherwise(n_outer)
    with_blocks = lookup(
        members, block_counts.filter(n_outer > 0), "bucket"
    ).withColumn("block", block)
    block_pairs = with_blocks.withColumn("partner", explode_salts(n_partners))
    # Every tile also compares the pairs within each block, so a block is paired with itself only if it is the only one.
    required_pairs = block_pairs.filter(
        (col("partner") != col("block")) | (n_outer + n_inner == 1)
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    return required_pairs.select("node", "class", tile.alias("tile"))
