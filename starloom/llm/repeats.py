"""Exact substring deduplication: remove long passages that repeat earlier text, using run-length indexes.

A corpus does not fit in one index, so it is partitioned across many. Each window of ``min_bytes`` has an anchor that
depends only on its bytes. Text with a unique anchor cannot be a duplicate and is never shuffled. The rest is split into
short pieces and grouped by anchor, and later pieces are streamed through an index of earlier ones. Hashes are only used
for partitioning; matches are determined by comparing bytes.

Skewed anchors are salted. Each salt bucket is deduplicated separately, then the remaining windows are reprocessed with
the whole window as the anchor until no anchor needs salting.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    inline,
    length,
    lit,
    log2,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from starloom.llm.batches import split_batches
from starloom.llm.corpus import (
    KEY,
    doc_id,
    freeing_shuffles,
    key_columns,
    text_or_empty,
)
from starloom.llm.kernels.anchors import find_window_runs
from starloom.llm.kernels.ragged import (
    changes,
    flat_bytes,
    offsets_of,
    concat_ranges,
    to_binary,
)
from starloom.llm.kernels.run_index import find_repeated_windows
from starloom.operators.skew import salt_bucket_count, hash_salt, repartition_by_keys
from starloom.sources.scratch import StagedTable, materialize, stage

MIN_BYTES = 100

# An anchor is salted when its piece count times the window size exceeds this many bytes.
GROUP_BYTES = 200_000

_SCAN_BYTES = 2**17
_INDEX_BYTES = 2**21

# A fragment is a whole document, or an unresolved part of one starting at byte ``offset``.
_FRAGMENT_KEY = [*KEY, "offset"]
_WINDOW_RUNS_SCHEMA = (
    "id bigint, version bigint, offset int, start int, n_windows int, anchor bigint"
)
_MATCHES_SCHEMA = "id bigint, version bigint, offset int, n_windows int, text binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Occurrences may overlap,
    never span documents, and are matched against the original input. Returns each row's ``doc_id``, ``n_bytes``, the
    maximal ``removed`` spans (``start``, exclusive ``end``) and the ``kept`` bytes, which may be invalid UTF-8.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document and get
    the same result; other ties on id are broken by a hash of the text. There is no limit on text length. Other columns
    are ignored, and an empty input produces an empty result.
    """
    if not 0 < 2 * min_bytes <= group_bytes <= _INDEX_BYTES // 4:
        raise ValueError(
            f"group_bytes must be at least twice a positive min_bytes, and at most {_INDEX_BYTES // 4}"
        )
    texts = docs.select(
        *key_columns(), doc_id(), text_or_empty().cast("binary").alias("text")
    )
    fragments = texts.select(*KEY, lit(0).alias("offset"), "text")
    anchor_bytes = max(min_bytes // 3, 1)
    matches = []
    with freeing_shuffles(docs.sparkSession):
        while True:
            runs = stage(_extract_window_runs(fragments, min_bytes, anchor_bytes))
            known_repeats = runs.df.filter(col("anchor").isNull())
            matches.append(
                materialize(
                    known_repeats.select(
                        *KEY, expr("offset + start AS offset"), "n_windows"
                    )
                )
            )
            candidate_runs = _filter_shared_anchors(runs.df, group_bytes // min_bytes)
            runs.discard()
            pieces = stage(_extract_run_texts(fragments, candidate_runs.df, min_bytes))
            candidate_runs.discard()
            results = stage(
                _find_matches(pieces.df, min_bytes), n_unsettled=count("text")
            )
            pieces.discard()
            matches.append(results.df.filter(col("text").isNull()).drop("text"))
            if not results.figures["n_unsettled"]:
                return _remove_matched_spans(
                    texts, reduce(DataFrame.union, matches), min_bytes
                )
            fragments, anchor_bytes = (
                results.df.dropna(subset="text").drop("n_windows"),
                min_bytes,
            )


def _extract_window_runs(
    fragments: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Extract runs of consecutive windows with the same anchor. The anchor is null for runs already known to repeat."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, _SCAN_BYTES):
            runs = find_window_runs(block["text"], window, anchor_bytes)
            yield pa.record_batch(
                {name: block[name].take(runs.row) for name in _FRAGMENT_KEY}
                | {
                    "start": runs.start.astype(np.int32),
                    "n_windows": runs.n_windows.astype(np.int32),
                    "anchor": pa.array(runs.anchor, mask=runs.is_echo),
                }
            )

    return fragments.filter(length("text") >= window).mapInArrow(
        scan_partition, _WINDOW_RUNS_SCHEMA
    )


def _filter_shared_anchors(runs: DataFrame, pieces_per_group: int) -> StagedTable:
    """Keep runs whose anchor occurs more than once, adding ``salts`` (bucket count) and ``magnitude`` (log2 count)."""
    anchored_runs = runs.filter(col("anchor").isNotNull())
    counts = anchored_runs.groupBy("anchor").count().filter(col("count") > 1)
    n_salts = salt_bucket_count(col("count"), pieces_per_group)
    log_count = log2("count").cast("tinyint")
    anchors = stage(
        counts.select("anchor", n_salts.alias("salts"), log_count.alias("magnitude"))
    )
    candidate_runs = stage(anchored_runs.join(anchors.df, "anchor"))
    anchors.discard()
    return candidate_runs


def _extract_run_texts(fragments: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Extract each run's ``text``, with its document offset and a ``group`` key hashed from its anchor and salt."""
    run_struct = struct("start", "n_windows", "anchor", "salts", "magnitude")
    # A single join key with exactly the same type on both sides avoids any shuffles beyond those of the inputs.
    join_key = (
        struct(*_FRAGMENT_KEY)
        .cast("struct<id:bigint,version:bigint,offset:int>")
        .alias("fragment")
    )
    runs_by_fragment = runs.groupBy(join_key).agg(
        sort_array(collect_set(run_struct)).alias("stretches")
    )
    joined = (
        fragments.select(join_key, "text")
        .dropDuplicates(["fragment"])
        .join(runs_by_fragment, "fragment")
    )
    exploded = joined.select("fragment.*", "text", inline("stretches"))
    offset = (col("offset") + col("start")).alias("offset")
    return exploded.select(
        xxhash64(
            "anchor", hash_salt(struct(*KEY, offset, "salts"), col("salts"))
        ).alias("group"),
        "magnitude",
        *KEY,
        offset,
        (col("salts") > 1).alias("is_split"),
        substring("text", col("start") + 1, col("n_windows") + window - 1).alias(
            "text"
        ),
    )


def _find_matches(pieces: DataFrame, window: int) -> DataFrame:
    """Return runs of repeated windows, plus unresolved runs (with ``text``) to compare across salt buckets."""
    # The largest group in a block determines its number of passes, so sort similarly sized groups together.
    ordered = repartition_by_keys(pieces, "group").sortWithinPartitions(
        "magnitude", "group", *_FRAGMENT_KEY
    )
    return ordered.mapInArrow(
        lambda batches: map(
            partial(_find_batch_matches, window), _rebatch_by_group(batches)
        ),
        _MATCHES_SCHEMA,
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about :data:`_INDEX_BYTES` without splitting a group across blocks."""
    buffer: list[pa.RecordBatch] = []
    for block in split_batches(batches, _SCAN_BYTES):
        last_group_start = np.flatnonzero(changes(block["group"].to_numpy()))[-1]
        if (
            last_group_start
            and sum(batch["text"].nbytes for batch in buffer) >= _INDEX_BYTES
        ):
            yield pa.concat_batches([*buffer, block[:last_group_start]])
            buffer, block = [], block[last_group_start:]
        buffer.append(block)
    if buffer:
        yield pa.concat_batches(buffer)


def _find_batch_matches(window: int, pieces: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = flat_bytes(pieces["text"])
    n_windows = np.diff(offsets) - window + 1
    is_repeat = find_repeated_windows(
        pieces["text"], pieces["group"].to_numpy(), window
    )

    is_run_start = np.diff(is_repeat, prepend=~is_repeat[:, :1]) & (
        np.arange(is_repeat.shape[1]) < n_windows[:, None]
    )
    rows, starts = np.nonzero(is_run_start)
    next_starts = np.append(starts[1:], 0)
    lengths = np.where(next_starts > 0, next_starts, n_windows[rows]) - starts
    should_emit = is_repeat[rows, starts] | np.asarray(pieces["is_split"])[rows]
    rows, starts, lengths = rows[should_emit], starts[should_emit], lengths[should_emit]

    sizes = np.where(is_repeat[rows, starts], 0, lengths + window - 1)
    unresolved = to_binary(
        data[concat_ranges(offsets[rows] + starts, sizes)], offsets_of(sizes)
    ).cast(pa.binary())
    return pa.record_batch(
        {name: pieces[name].take(rows) for name in KEY}
        | {
            "offset": (pieces["offset"].to_numpy()[rows] + starts).astype(np.int32),
            "n_windows": lengths.astype(np.int32),
            "text": unresolved.take(pa.array(np.arange(len(rows)), mask=sizes == 0)),
        }
    )


def _remove_matched_spans(
    texts: DataFrame, matches: DataFrame, window: int
) -> DataFrame:
    span = struct(
        col("offset").alias("start"),
        (col("offset") + col("n_windows") + window - 1).alias("end"),
    )
    spans_by_doc = matches.groupBy(KEY).agg(
        sort_array(collect_set(span)).alias("covered")
    )
    joined = texts.join(
        spans_by_doc.select(*KEY, _merge_spans(col("covered")).alias("removed")),
        KEY,
        "left",
    )

    removed_spans = col("removed")
    n_bytes = length("text")
    retained_segments = zip_with(
        array_prepend(removed_spans["end"], 0),
        array_append(removed_spans["start"], n_bytes),
        lambda start, end: substring("text", start + 1, end - start).cast("string"),
    )
    return joined.select(
        "doc_id",
        n_bytes.cast("bigint").alias("n_bytes"),
        coalesce(removed_spans, array()).alias("removed"),
        coalesce(array_join(retained_segments, "").cast("binary"), "text").alias(
            "kept"
        ),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["start"] > get(spans, i - 1)["end"], lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )
