from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from starloom.llm.mixing import WeightedMix
from starloom.llm.queries import build_default_mix
from starloom.llm.running import with_running_total_per_group
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    to_document_rows,
    split_words,
)
from tests.support import assert_rows_equal


def redistributed_targets(sizes, weights, budget, epochs):
    targets = {}
    while weights:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: epochs * sizes[source]
            for source in shares
            if shares[source] > epochs * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    return targets


def assert_matches_standard_mix(rows, allocations):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = redistributed_targets(sizes, weights, 1.5 * sizes.total(), 2)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_rows_equal([row[:4] for row in allocations], expected)
    for row in allocations:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert sampled_words.total() <= 1.5 * sizes.total()
    assert sampled_words == pytest.approx(
        targets, abs=max(row.size for row in allocations)
    )


@pytest.fixture(scope="module")
def rows():
    sources = ["hot"] * 5 + ["B", "a", "a", "é", "z", "z", "", None]
    return [
        (i, generate_text(i, 1 + i % 19), sources[i % len(sources)])
        for i in range(1_300)
    ]


def test_sources_meet_targets_regardless_of_partitioning(spark, rows, as_if_large):
    allocations = build_default_mix(documents(spark, rows)).allotments().collect()
    assert_matches_standard_mix(rows, allocations)
    assert_rows_equal(
        build_default_mix(documents(spark, rows[::-1]).repartition(5)).allotments(),
        allocations,
    )


def test_every_schedule_prefix_matches_source_weights(spark, rows):
    schedule = (
        WeightedMix(documents(spark, rows), {"hot": 3, None: 1}, budget=0.25)
        .schedule()
        .collect()
    )
    words_by_source = Counter()
    samples = sorted(schedule, key=lambda sample: sample.words_served)
    for sample in samples:
        _, text, source = rows[sample.doc_id]
        words_by_source[source] += len(split_words(text))
        assert sample.words_served == words_by_source["hot"] + words_by_source[None]
        assert abs(words_by_source["hot"] / 3 - words_by_source[None]) <= 19
    assert len({sample.doc_id for sample in samples}) == len(samples) > 300
    assert (
        sum(
            first.doc_id > second.doc_id
            for first, second in zip(samples, samples[1:], strict=False)
        )
        > 100
    )


def test_shard_files_are_balanced_and_preserve_schedule_order(spark, rows, tmp_path):
    mix = build_default_mix(documents(spark, rows))
    mix.shards(4).write.parquet(str(tmp_path / "mix"))
    files = [
        pq.read_table(path).to_pylist()
        for path in sorted((tmp_path / "mix").glob("part-*"))
    ]
    expected_ids = [
        sample.doc_id for sample in mix.schedule().orderBy("words_served").collect()
    ]
    assert [row["doc_id"] for file in files for row in file] == expected_ids
    sizes = [sum(len(split_words(row["text"])) for row in file) for file in files]
    assert sizes == pytest.approx([sum(sizes) / 4] * 4, abs=19)


def test_edge_case_rows(odd_docs):
    mix = build_default_mix(odd_docs)
    assert_matches_standard_mix(EDGE_CASE_ROWS, mix.allotments().collect())
    assert_rows_equal(mix.shards(3), mix.documents().collect())


def test_oversized_budget_samples_every_non_blank_row_in_every_epoch(odd_docs):
    sampled_df = WeightedMix(odd_docs, [1], budget=5, epochs=2).documents()
    assert_rows_equal(
        sampled_df,
        2 * to_document_rows(row for row in EDGE_CASE_ROWS if split_words(row[1])),
    )


def test_empty_input(no_docs):
    mix = build_default_mix(no_docs)
    assert (
        mix.allotments().collect()
        == mix.documents().collect()
        == mix.shards(2).collect()
        == []
    )
    with pytest.raises(ValueError, match="weights"):
        WeightedMix(no_docs, [1, -1])


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    amounts_df = spark.range(900).selectExpr(
        "least(id div 100, 2) AS group", "id", "id % 7 AS amount"
    )
    expected = [
        total
        for ids in (range(100), range(100, 200), range(200, 900))
        for total in accumulate(i % 7 for i in ids)
    ]
    totals_df = with_running_total_per_group(
        amounts_df, "group", ["id"], "amount", "total"
    )
    assert [row.total for row in sorted(totals_df.collect())] == expected
