from statistics import fmean

import pytest
from pyspark.sql.functions import size

from starloom.llm.fingerprints import Fingerprinter, as_hex
from starloom.sources.outputs import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_text,
    count_shingles,
    to_document_rows,
    split_words,
)
from tests.support import assert_rows_equal, get_executed_plan


def similarity_estimate_errors(spark, fingerprinter, pairs):
    pairs_df = create_small_df(spark, pairs, "first string, second string")
    hashed_df = fingerprinter.with_fingerprint(
        fingerprinter.with_fingerprint(pairs_df, "first", "a"), "second", "b"
    )
    for first, second, estimate in hashed_df.select(
        "first", "second", fingerprinter.similarity("a", "b")
    ).collect():
        x = count_shingles(first).keys()
        y = count_shingles(second).keys()
        yield estimate - len(x & y) / len(x | y)


@pytest.mark.parametrize(
    ("fingerprinter", "n_words"),
    [
        (Fingerprinter(), 8),
        (Fingerprinter(), 60),
        (Fingerprinter(), 1_000),
        (Fingerprinter(512, bits=1), 60),
    ],
    ids=[
        "nearly all bins empty",
        "many bins empty",
        "all bins filled",
        "one bit per bin",
    ],
)
def test_similarity_estimates_are_unbiased_and_accurate(spark, fingerprinter, n_words):
    pairs = [
        (generate_text(seed, n_words), generate_text(seed, n_words * 3 // 4))
        for seed in range(60)
    ]
    errors = list(similarity_estimate_errors(spark, fingerprinter, pairs))
    assert abs(fmean(errors)) < 0.02
    assert fmean(map(abs, errors)) < 0.06


def test_similarity_is_low_for_unrelated_texts_and_ignores_whitespace_differences(
    spark,
):
    pairs = [
        (generate_text(seed, 1 + seed**2), generate_text(seed + 100, 40))
        for seed in range(30)
    ] + [("a  b\nc", " a b c")]
    assert (
        max(map(abs, similarity_estimate_errors(spark, Fingerprinter(), pairs))) < 0.04
    )


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffles(odd_docs):
    hashed_df = (
        Fingerprinter()
        .with_fingerprint(odd_docs, output="mark")
        .withColumn("mark", as_hex("mark"))
    )
    rows = hashed_df.collect()
    plan = get_executed_plan(hashed_df)
    assert_rows_equal([row[:-1] for row in rows], to_document_rows(EDGE_CASE_ROWS))
    assert {len(row.mark) for row in rows} == {256}
    for first in rows:
        assert all(
            (first.mark == row.mark)
            == (split_words(first.text) == split_words(row.text))
            for row in rows
        )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert plan.count("split(") == 1


def test_replaces_existing_column_and_handles_empty_input(no_docs):
    hashed_df = Fingerprinter().with_fingerprint(no_docs)
    assert sorted(hashed_df.columns) == sorted(no_docs.columns)
    assert_rows_equal(hashed_df.select(size("fingerprint")), [])


@pytest.mark.parametrize(
    "settings",
    [{"n_bins": 100}, {"bits": 3}, {"n_bins": 4}, {"shingle_words": 0}],
    ids=str,
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="power of two"):
        Fingerprinter(**settings)
