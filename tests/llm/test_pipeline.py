"""End-to-end corpus pipeline tests. The insults and their obfuscated spellings are synthetic test data."""

from collections import Counter

import corpus_pipeline
from starloom.sources.outputs import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sha256,
    to_document_rows,
    replace_words,
    split_words,
)
from tests.support import assert_rows_equal


def run_pipeline_capturing_stages(spark, data_dir, monkeypatch, rows, labels):
    """Run the pipeline and return each stage's input rows, followed by the final output."""
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    stage_inputs = []

    def spy_on(stage):
        def capture_and_run(spark, docs, sf_dir):
            stage_inputs.append(docs.collect())
            return stage(spark, docs, sf_dir)

        return capture_and_run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, str(data_dir)).collect()
    return *stage_inputs, result


def test_each_stage_filters_expected_rows_and_handles_edge_cases(
    spark, tmp_path, monkeypatch
):
    clean = [(i, generate_text(i, 120), f"source {i % 3}") for i in range(100, 190)]
    toxic = [
        (i, f"{generate_text(i, 50)} {'idiot' if i < 220 else '1d10t'}")
        for i in range(200, 222)
    ]
    exact_dups = [(99, clean[0][1]), *(EDGE_CASE_ROWS[i] for i in (1, 4, 8))]
    near_dups = [
        (300, replace_words(clean[1][1], {60}, "edited")),
        EDGE_CASE_ROWS[6],
        EDGE_CASE_ROWS[10],
    ]
    distinct = [*clean, *(EDGE_CASE_ROWS[i] for i in (0, 2, 3, 5, 7, 9, 11))]
    labels = [(i, int(i >= 200)) for i in range(100, 220)]

    tables = run_pipeline_capturing_stages(
        spark, tmp_path, monkeypatch, distinct + near_dups + exact_dups + toxic, labels
    )
    _, non_toxic, exact_deduped, near_deduped, mixed, encoded = tables

    assert_rows_equal(non_toxic, to_document_rows(distinct + near_dups + exact_dups))
    assert_rows_equal(exact_deduped, to_document_rows(distinct + near_dups))
    assert_rows_equal(near_deduped, to_document_rows(distinct))
    assert set(mixed) <= set(near_deduped)
    assert set(Counter(mixed).values()) == {1, 2}
    n_before, n_after = (
        sum(len(split_words(row.text)) for row in table)
        for table in (near_deduped, mixed)
    )
    assert n_before < n_after <= 1.5 * n_before
    assert_rows_equal(
        [(row.doc_id, row.decoded_sha256) for row in encoded],
        [(row[0], sha256(row.text)) for row in mixed],
    )


def test_empty_input(spark, tmp_path, monkeypatch):
    assert (
        run_pipeline_capturing_stages(spark, tmp_path, monkeypatch, [], []) == ([],) * 6
    )
