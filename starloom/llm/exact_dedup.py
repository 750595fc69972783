"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is keyed by its 64-bit hash, and the directory maps the key's leading bits to a bucket. An oversized bucket is
split on the next bit, doubling the directory if needed. Each bucket is a key range processed by a single task, which
resolves hash collisions by chaining, compares every row with its chain byte for byte, and writes the bucket's file.

Splitting a bucket cannot separate duplicates of the same text. Hot keys with more than one page of data are therefore
salted across overflow pages. Each page is deduplicated independently, and only its distinct texts are sent to the
bucket.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log2
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    least,
    lit,
    octet_length,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starloom.functions.aggregates import total
from starloom.llm.batches import block_slices
from starloom.llm.corpus import doc_id, freeing_shuffles, text_or_empty
from starloom.llm.kernels.ragged import changes, offsets_of
from starloom.operators.skew import (
    lookup,
    lookup_bounded,
    salt_bucket_count,
    hash_salt,
    repartition_by_keys,
)
from starloom.sources.files import Folder
from starloom.sources.scratch import materialize, new_scratch_path, stage

BUCKET_BYTES = 32 * 2**20
PAGE_BYTES = 2**20

# Limits the size of the broadcast directory. Buckets still oversized at this depth just take longer to process.
MAX_DEPTH = 22

# A shuffle cannot have millions of partitions, so above this limit consecutive buckets share a partition.
MAX_PARTITIONS = 2**17

_ROW_OVERHEAD_BYTES = 64
_SPARE_BITS = 4
_ENTRY_KEY = ["key", "link"]
_PAGE_ENTRY_KEY = ["key", "page", "page_link"]

HashFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class TextIndex:
    """A hash index stored in ``folder``, with ``2 ** depth`` directory slots and one Parquet file per partition."""

    spark: SparkSession
    folder: str
    depth: int
    hash_of: HashFunction = xxhash64

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        page_bytes: int = PAGE_BYTES,
        hash_of: HashFunction = xxhash64,
    ) -> Self:
        """Index every row of ``docs`` in a new ``folder``, which defaults to a scratch path.

        Texts of any length are compared byte for byte, and null is treated as empty. Among duplicates, the row with
        the largest id is kept, with null ids ranked lowest. On ties, such as identical rows, exactly one row is
        kept. All other columns are stored with the kept rows, regardless of their names. Empty input produces an
        empty index.
        """
        spark = docs.sparkSession
        folder = folder or new_scratch_path(spark, "text-index")
        size = octet_length(text_or_empty()).cast("bigint") + _ROW_OVERHEAD_BYTES
        keyed_df = docs.select(
            hash_of(text_or_empty()).alias("key"),
            doc_id(),
            size.alias("size"),
            struct("*").alias("row"),
        )
        with freeing_shuffles(spark):
            key_sizes = stage(
                _compute_key_sizes(keyed_df, page_bytes),
                load=total("load"),
                n_hot=count_if(col("pages") > 1),
            )
            directory = _grow_directory(
                key_sizes.df, key_sizes.figures["load"], bucket_bytes
            )
            index = cls(spark, folder, int(log2(len(directory))), hash_of)
            slots = pa.table(
                {
                    "slot": np.arange(len(directory)),
                    "bucket": directory.astype(np.int32),
                }
            )
            spark.createDataFrame(slots).write.parquet(f"{folder}/directory")

            entries_df, duplicates_df = _deduplicate_overflow_pages(
                keyed_df, key_sizes.df, key_sizes.figures["n_hot"]
            )
            partitioned_df = _repartition_by_bucket(
                index._with_bucket(entries_df), n_buckets=int(directory[-1]) + 1
            )
            _mark_duplicates(partitioned_df, ["key"]).write.parquet(f"{folder}/buckets")
            page_entries_df = (
                index._buckets()
                .dropna(subset="page")
                .select(*_PAGE_ENTRY_KEY, "link", "keep_id")
            )
            overflow_df = lookup(
                duplicates_df, page_entries_df, _PAGE_ENTRY_KEY
            ).select(*_ENTRY_KEY, "doc_id", "keep_id", "kept")
            overflow_df.write.parquet(f"{folder}/overflow")
            key_sizes.discard()
        Folder(spark, folder).write_manifest("index.json", {"depth": index.depth})
        return index

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, hash_of: HashFunction = xxhash64
    ) -> Self:
        """Open an existing index. ``hash_of`` must be the hash function it was built with."""
        manifest = Folder(spark, folder).read_manifest("index.json")
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished index")
        return cls(spark, folder, manifest["depth"], hash_of)

    def kept_rows(self) -> DataFrame:
        """Return the row kept for each distinct text, with its original columns."""
        return self._buckets().filter("kept").select("row.*")

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every indexed row."""
        overflow_df = self.spark.read.parquet(f"{self.folder}/overflow")
        members_df = self._buckets().unionByName(overflow_df, allowMissingColumns=True)
        digest = when(col("kept"), sha2(_stored_text(), 256))
        digests_df = members_df.select(*_ENTRY_KEY, digest.alias("digest"))
        groups_df = digests_df.groupBy(_ENTRY_KEY).agg(
            count("*").alias("group_size"), F.max("digest").alias("text_sha256")
        )
        return lookup(members_df, groups_df, _ENTRY_KEY).select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and matching ``keep_id`` for each row of ``docs`` whose text is already indexed."""
        probes_df = self._with_bucket(
            docs.select(
                self.hash_of(text_or_empty()).alias("key"), doc_id(), text_or_empty()
            )
        )
        indexed_df = (
            self._buckets()
            .filter("kept")
            .select("bucket", "key", _stored_text().alias("text"), "keep_id")
        )
        return lookup(probes_df, indexed_df, ["bucket", "key", "text"]).select(
            "doc_id", "keep_id"
        )

    def _buckets(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/buckets")

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        directory_df = broadcast(self.spark.read.parquet(f"{self.folder}/directory"))
        return (
            df.withColumn("slot", _slot(self.depth))
            .join(directory_df, "slot")
            .drop("slot")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one full row per distinct text. See :meth:`TextIndex.build` for tie-breaking and edge cases."""
    return TextIndex.build(docs).kept_rows()


def _stored_text() -> Column:
    return coalesce(col("row.text"), lit(""))


def _slot(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth) if depth else lit(0).cast("bigint")


def _compute_key_sizes(df: DataFrame, page_bytes: int) -> DataFrame:
    """Compute each key's page count (``pages``) and the estimated bytes sent to its bucket (``load``)."""
    n_pages = least(
        salt_bucket_count(F.sum("size"), page_bytes), count("*").cast("int")
    )
    load_bytes = when(n_pages > 1, n_pages * F.max("size")).otherwise(F.sum("size"))
    return df.groupBy("key").agg(n_pages.alias("pages"), load_bytes.alias("load"))


def _grow_directory(
    key_sizes_df: DataFrame, total_bytes: int, bucket_bytes: int
) -> np.ndarray:
    """Return each slot's bucket id, splitting buckets until they fit ``bucket_bytes`` or reach the depth limit."""
    depth_limit = min(
        ceil(log2(max(total_bytes / bucket_bytes, 1))) + _SPARE_BITS, MAX_DEPTH
    )
    slot_sizes = (
        key_sizes_df.groupBy(_slot(depth_limit).alias("slot"))
        .agg(F.sum("load").alias("load"))
        .toArrow()
    )
    histogram = np.zeros(2**depth_limit, np.int64)
    histogram[slot_sizes["slot"].to_numpy()] = slot_sizes["load"].to_numpy()
    cumulative_bytes = offsets_of(histogram)

    directory = np.zeros(1, np.int64)
    while True:
        bounds = np.append(np.flatnonzero(changes(directory)), len(directory))
        bins_per_slot = len(histogram) // len(directory)
        is_oversized = (
            np.diff(cumulative_bytes[bounds * bins_per_slot]) > bucket_bytes
        ) & (np.diff(bounds) * bins_per_slot > 1)
        if not is_oversized.any():
            return directory
        if (np.diff(bounds)[is_oversized] == 1).any():
            directory = np.repeat(directory, 2)
            bounds = bounds * 2
        is_bucket_start = changes(directory)
        is_bucket_start[(bounds[:-1] + bounds[1:])[is_oversized] // 2] = True
        directory = np.cumsum(is_bucket_start) - 1


def _deduplicate_overflow_pages(
    df: DataFrame, key_sizes_df: DataFrame, n_hot_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate hot keys within salted pages. Return the rows to send to buckets and the duplicates removed."""
    hot_keys_df = key_sizes_df.filter(col("pages") > 1).select("key", "pages")
    joined_df = lookup_bounded(df, hot_keys_df, "key", n_hot_keys, "left")
    overflow_df = joined_df.filter(col("pages").isNotNull() & lit(n_hot_keys > 0))
    salted_df = overflow_df.select(
        "key", "doc_id", "row", hash_salt("doc_id", col("pages")).alias("page")
    )
    marked_df = materialize(
        _mark_duplicates(
            repartition_by_keys(salted_df, "key", "page"), ["key", "page"]
        ).withColumnRenamed("link", "page_link")
    )
    unsalted_df = joined_df.filter(col("pages").isNull()).select("key", "doc_id", "row")
    entries_df = unsalted_df.unionByName(
        marked_df.filter("kept").drop("keep_id", "kept"), allowMissingColumns=True
    )
    return entries_df, marked_df.filter(~col("kept")).select(
        *_PAGE_ENTRY_KEY, "doc_id", "kept"
    )


def _repartition_by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    buckets_per_partition = ceil(n_buckets / MAX_PARTITIONS)
    return df.repartitionById(
        ceil(n_buckets / buckets_per_partition),
        expr(f"int(bucket div {buckets_per_partition})"),
    )


def _mark_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``link`` (the text's collision chain index), ``keep_id`` and ``kept``, and null out ``row`` in duplicates."""
    sorted_df = df.sortWithinPartitions(*key_columns, desc_nulls_last("doc_id"))
    schema = (
        sorted_df.schema.toNullable()
        .add("link", "integer")
        .add("keep_id", "long")
        .add("kept", "boolean")
    )
    return sorted_df.mapInArrow(
        lambda batches: _mark_duplicates_in_batches(batches, key_columns), schema
    )


def _mark_duplicates_in_batches(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Mark all but the first row of each text as duplicates, holding one collision chain in memory at a time.

    Rows must be sorted by key and then by descending id.
    """
    current_key, chain = None, []
    for batch in batches:
        texts = batch["row"].field("text").cast(pa.large_binary())
        for row_slice in block_slices(texts):
            block, chain_indices, keep_ids, keep_mask = batch[row_slice], [], [], []
            keys = zip(*[block[name].to_pylist() for name in key_columns], strict=True)
            block_texts = texts[row_slice].fill_null(b"").to_pylist()
            for key, row_id, text in zip(
                keys, block["doc_id"].to_pylist(), block_texts, strict=True
            ):
                if key != current_key:
                    current_key, chain = key, []
                chain_index = next(
                    (i for i, (seen_text, _) in enumerate(chain) if seen_text == text),
                    len(chain),
                )
                keep_mask.append(chain_index == len(chain))
                if keep_mask[-1]:
                    chain.append((text, row_id))
                chain_indices.append(chain_index)
                keep_ids.append(chain[chain_index][1])
            yield pa.record_batch(
                {name: block[name] for name in block.column_names}
                | {
                    "row": block["row"].take(
                        pa.array(np.arange(len(keep_mask)), mask=~np.array(keep_mask))
                    ),
                    "link": pa.array(chain_indices, pa.int32()),
                    "keep_id": pa.array(keep_ids, pa.int64()),
                    "kept": keep_mask,
                }
            )
