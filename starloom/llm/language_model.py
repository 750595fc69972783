"""N-gram language model scoring, with counts stored in a log-frequency Bloom filter.

All training n-grams are counted without pruning, at under two bytes per n-gram. The filter is built in shards and
broadcast, so scoring is a map-side scan. If it is too large to broadcast, lookups are shuffled to the shards instead,
which gives the same scores. An exact unigram model provides a baseline.
"""

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)

from starloom.functions.aggregates import total
from starloom.llm.batches import block_udf, split_batches
from starloom.llm.corpus import (
    KEY,
    doc_id,
    freeing_shuffles,
    key_columns,
    text_or_empty,
)
from starloom.llm.kernels.bloom import (
    build_shard,
    expected_counts,
    read_levels,
    shard_of,
)
from starloom.llm.kernels.hashing import word_counts
from starloom.llm.kernels.ngrams import (
    AdditiveSmoothing,
    count_ngrams,
    log_probabilities,
    ngram_keys,
    split_words,
)
from starloom.llm.kernels.ragged import changes, offsets_of, sum_by_key
from starloom.operators.skew import (
    explode_salts,
    lookup,
    hash_salt,
    repartition_by_keys,
)
from starloom.sources.scratch import StagedTable, materialize, stage

BROADCAST_BYTES = 256 * 2**20
KEYS_PER_SHARD = 2**21

# Short words with a relative frequency of at least 1 / MAX_FREQUENT_WORDS are broadcast, so this also caps their number.
MAX_FREQUENT_WORDS = 2**22
_SHORT_WORD_BYTES = 32

_WORD_BLOCK_BYTES = 2**22
_BLOCKS_PER_SUBTOTAL = 8
_LOOKUP_RESULT_SCHEMA = "struct<n_tokens:bigint,subtotal:double,rare:array<string>>"


class LanguageModel:
    """An n-gram language model trained on ``training_df``, with n-grams of up to ``order`` tokens.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. A null text is
    treated as empty, so it has only that token. Texts are not truncated and duplicate rows are all counted. With no
    training rows, every token maps to the unknown token, which has probability 1. Other columns are ignored.
    """

    def __init__(
        self,
        training_df: DataFrame,
        order: int = 2,
        pseudo_count: float = 0.1,
        broadcast_bytes: int = BROADCAST_BYTES,
        keys_per_shard: int = KEYS_PER_SHARD,
        frequent_words: int = MAX_FREQUENT_WORDS,
    ):
        self._order = order
        self._broadcast_bytes = broadcast_bytes
        self._keys_per_shard = keys_per_shard
        texts = training_df.select(text_or_empty())
        with freeing_shuffles(training_df.sparkSession):
            self._words = stage(_count_words(texts), n_tokens=total("count"))
            self.unigrams = AdditiveSmoothing(
                self._words.figures["n_tokens"], self._words.n_rows, pseudo_count
            )
            self._n_shards = max(
                ceil(order * self.unigrams.n_tokens / keys_per_shard), 1
            )
            self._filter = _build_bloom_filter(texts, order, self._n_shards)
        is_short = octet_length("word") <= _SHORT_WORD_BYTES
        self._is_frequent = is_short & (
            col("count") >= self.unigrams.n_tokens / frequent_words
        )

    @property
    def filter_bytes(self) -> int:
        """Total size of the Bloom filter in bytes."""
        return self._filter.figures["n_bytes"]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities.

        ``score`` uses the n-gram model and ``base_score`` uses exact unigram counts. IDs may be null or duplicated.
        """
        texts = docs.select(*key_columns(), doc_id(), text_or_empty())
        score_fn = (
            self._score_in_place
            if self.filter_bytes <= self._broadcast_bytes
            else self._score_at_shards
        )
        with freeing_shuffles(docs.sparkSession):
            scores = score_fn(texts)
        return lookup(self._base_scores(texts), scores, KEY).drop(*KEY)

    def _whole_filter(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect all shards into one bit array plus shard offsets. The filter must be small enough to broadcast."""
        shard_sizes = dict(self._filter.df.select("shard", length("bits")).collect())
        offsets = offsets_of(
            np.array(
                [shard_sizes.get(shard, 0) // 8 for shard in range(self._n_shards)]
            )
        )
        bit_array = np.empty(offsets[-1], np.uint64)
        for shard, bits in self._filter.df.toLocalIterator():
            bit_array[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
                bits, np.uint64
            )
        return bit_array, offsets

    def _score_in_place(self, texts: DataFrame) -> DataFrame:
        filter_bc = texts.sparkSession.sparkContext.broadcast(self._whole_filter())
        order, unigrams = self._order, self.unigrams

        def score_block(block: pa.Array) -> pa.Array:
            keys, offsets = ngram_keys(block, order)
            levels = np.stack(
                [read_levels(*filter_bc.value, order_keys) for order_keys in keys]
            )
            return pa.array(
                log_probabilities(expected_counts(levels), offsets, unigrams)
            )

        scores = texts.select(
            *KEY, block_udf(lambda: score_block, "double")("text").alias("score")
        )
        materialized = materialize(scores.dropDuplicates(KEY))
        filter_bc.destroy()
        return materialized

    def _score_at_shards(self, texts: DataFrame) -> DataFrame:
        """Hash-partition texts into bundles and score each bundle by looking up its distinct keys in the shards."""
        order = self._order
        unigrams = self.unigrams
        n_shards = self._n_shards

        def build_requests(bundle: pa.Table) -> pa.Table:
            keys, _ = count_ngrams(bundle["text"].combine_chunks(), order)
            requests = pa.table(_split_by_shard(keys, n_shards))
            return requests.append_column(
                "bundle", pa.repeat(bundle["bundle"][0], len(requests))
            )

        def score(bundle: pa.Table, responses: pa.Table) -> pa.Table:
            keys, offsets = ngram_keys(bundle["text"].combine_chunks(), order)
            ordered_levels = pc.list_flatten(
                responses.sort_by("shard")["levels"]
            ).to_numpy()
            counts = expected_counts(ordered_levels)[
                np.unique(keys, return_inverse=True)[1]
            ]
            return bundle.select(KEY).append_column(
                "score", [log_probabilities(counts, offsets, unigrams)]
            )

        n_tokens = texts.agg(
            total(block_udf(lambda: word_counts, "bigint")("text") + 1)
        ).first()[0]
        n_bundles = max(ceil(order * n_tokens / self._keys_per_shard), 1)
        bundled = texts.select(
            *KEY, "text", hash_salt(struct(*KEY), lit(n_bundles)).alias("bundle")
        )
        bundles = bundled.dropDuplicates(KEY).groupBy("bundle")
        requests = bundles.applyInArrow(
            build_requests, "shard bigint, keys array<bigint>, bundle int"
        )
        responses = materialize(
            self._answers(requests, n_copies=ceil(n_bundles / n_shards))
        ).groupBy("bundle")
        return materialize(
            bundles.cogroup(responses).applyInArrow(
                score, "id bigint, version bigint, score double"
            )
        )

    def _answers(self, requests: DataFrame, n_copies: int) -> DataFrame:
        """Look up ``levels`` for each request's keys. Bundles are salted across shard replicas to bound task size."""

        def probe_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
            bits = np.frombuffer(b"".join(shard["bits"].to_pylist()), np.uint64)
            keys = shard_requests["keys"].combine_chunks()
            levels = read_levels(
                bits,
                np.array([0, len(bits)]),
                keys.flatten().to_numpy().view(np.uint64),
            )
            level_lists = pa.ListArray.from_arrays(
                offsets_of(keys.value_lengths().to_numpy()), levels
            )
            return shard_requests.select(["bundle", "shard"]).append_column(
                "levels", level_lists
            )

        salted = requests.withColumn("copy", col("bundle") % n_copies).groupBy(
            "shard", "copy"
        )
        replicas = self._filter.df.withColumn(
            "copy", explode_salts(lit(n_copies))
        ).groupBy("shard", "copy")
        return salted.cogroup(replicas).applyInArrow(
            probe_shard, "bundle int, shard bigint, levels array<tinyint>"
        )

    def _base_scores(self, texts: DataFrame) -> DataFrame:
        """Compute unigram baseline scores, using a broadcast lookup for frequent words and a join for the rest."""
        unigrams = self.unigrams
        frequent_bc = texts.sparkSession.sparkContext.broadcast(
            self._words.df.filter(self._is_frequent).toArrow()
        )

        def score_frequent(block: pa.Array) -> pa.Array:
            words, rows = _tokenize(block)
            indices = (
                pc.index_in(words, frequent_bc.value["word"]).fill_null(-1).to_numpy()
            )
            log_probs = np.append(
                np.log10(unigrams.probability(frequent_bc.value["count"].to_numpy())), 0
            )
            rare_indices = np.flatnonzero(indices < 0)
            rare_indices = rare_indices[np.argsort(rows[rare_indices], kind="stable")]
            offsets = np.searchsorted(rows[rare_indices], np.arange(len(block) + 1))
            rare_words = pa.ListArray.from_arrays(offsets, words.take(rare_indices))
            columns = {
                "n_tokens": np.bincount(rows),
                "subtotal": np.bincount(rows, log_probs[indices]),
                "rare": rare_words,
            }
            return pa.record_batch(columns).to_struct_array()

        result = block_udf(
            lambda: score_frequent, _LOOKUP_RESULT_SCHEMA, _WORD_BLOCK_BYTES
        )("text").alias("found")
        indexed = texts.select(*KEY, "doc_id", result).withColumn(
            "row", monotonically_increasing_id()
        )
        partials = materialize(
            indexed.select(
                *KEY, "doc_id", "row", "found.*", size("found.rare").alias("n_rare")
            )
        )
        frequent_bc.destroy()

        oov_score = log10(lit(unigrams.probability(0)))
        rare_tokens = partials.select("row", explode("rare").alias("word"))
        matches_by_row = lookup(
            rare_tokens, self._words.df.filter(~self._is_frequent), "word"
        ).groupBy("row")
        gains = matches_by_row.agg(
            count("*").alias("n_found"),
            F.sum(log10(unigrams.probability(col("count"))) - oov_score).alias("gain"),
        )
        joined = partials.join(gains, "row", "left").fillna(0, ["n_found", "gain"])
        n_known = col("n_tokens") - col("n_rare") + col("n_found")
        base_score = col("subtotal") + col("n_rare") * oov_score + col("gain")
        return joined.select(
            *KEY,
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            base_score.alias("base_score"),
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by the end-of-text tokens (empty strings), and the row index of each token."""
    words, row_indices = split_words(texts)
    end_tokens = pa.repeat(pa.scalar("", words.type), len(texts))
    return pa.concat_arrays([words, end_tokens]), np.append(
        row_indices, np.arange(len(texts))
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, _WORD_BLOCK_BYTES):
            yield pa.record_batch(
                _tokenize(block["text"])[0].value_counts().flatten(), ["word", "count"]
            )

    return (
        texts.mapInArrow(pre_aggregate, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _build_bloom_filter(texts: DataFrame, order: int, n_shards: int) -> StagedTable:
    """Build the ``bits`` of each ``shard``. Counts are pre-aggregated and shuffled as one pair of arrays per shard."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_counts = (
            count_ngrams(block["text"], order) for block in split_batches(batches)
        )
        while chunk := list(islice(block_counts, _BLOCKS_PER_SUBTOTAL)):
            keys, counts = sum_by_key(*map(np.concatenate, zip(*chunk, strict=True)))
            yield _split_by_shard(keys, n_shards, counts=counts.astype(np.int32))

    def build_filter_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.int64)
        for batch in batches:
            batch_keys, batch_counts = (
                pc.list_flatten(batch[name]).to_numpy() for name in ("keys", "counts")
            )
            keys, counts = sum_by_key(
                np.append(keys, batch_keys.view(np.uint64)),
                np.append(counts, batch_counts),
            )
        yield pa.record_batch(
            {"shard": batch["shard"][:1], "bits": [build_shard(keys, counts).tobytes()]}
        )

    partitioned = repartition_by_keys(
        texts.mapInArrow(
            pre_aggregate, "shard bigint, keys array<bigint>, counts array<int>"
        ),
        "shard",
    )
    shards = partitioned.groupBy("shard").applyInArrow(
        build_filter_shard, "shard bigint, bits binary"
    )
    return stage(shards, n_bytes=total(length("bits")))


def _split_by_shard(
    keys: np.ndarray, n_shards: int, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Split ``keys`` (sorted ascending) and the aligned ``extra_columns`` into one row per ``shard``."""
    shards = shard_of(keys, n_shards)
    offsets = np.append(np.flatnonzero(changes(shards)), len(keys))
    columns = {"keys": keys.view(np.int64)} | extra_columns
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shards[offsets[:-1]]} | list_columns)
