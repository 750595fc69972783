"""Validate the report queries on the sample tables against SQL, brute-force references or held-out labels."""

import os
from pathlib import Path
from zlib import crc32

import duckdb
import pytest

from starloom.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import sha256
from tests.support import assert_rows_equal


def get_data_dir(scale):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def corpus():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def rows(corpus):
    return run_sql(corpus, "SELECT doc_id, text, source FROM documents")


def test_exact_duplicates_match_reference_sql(spark, corpus):
    assert_rows_equal(
        queries.exact_duplicates(spark, corpus),
        run_sql(corpus, queries.EXACT_DUPLICATES_SQL),
    )


def test_repeated_passages_match_brute_force(spark, corpus, rows):
    expected = [
        (doc_id, n_bytes, n_bytes - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, n_bytes, spans, deduplicated in brute_force.remove_duplicate_spans(
            rows, 100
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, corpus), expected)


def test_personal_data_spans_add_only_secrets_to_base_spans(spark):
    data_dir = get_data_dir("sf0.01")
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    added_kinds = set()
    for doc_id, text in run_sql(data_dir, "SELECT doc_id, text FROM documents"):
        spans = brute_force.reference_spans(text)
        base_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert rows_by_id[doc_id][1:6] == (*counts, sha256(",".join(base_spans)))
        actual_spans = [span for span in rows_by_id[doc_id].spans.split(",") if span]
        assert [span for span in actual_spans if span in base_spans] == base_spans
        added_kinds |= {
            span.partition(":")[0] for span in actual_spans if span not in base_spans
        }
    assert added_kinds == {"secret"}


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, corpus, rows
):
    train_rows = [row for row in rows if crc32(str(row[0]).encode()) % 10]
    n_tokens = sum(len(brute_force.tokenize(text)) for _, text, _ in train_rows)
    expected = [
        (doc_id, row not in train_rows, length, n_known, n_tokens, score)
        for row, (doc_id, length, n_known, score) in zip(
            rows, brute_force.reference_scores(train_rows, rows), strict=True
        )
    ]
    scored = queries.language_model_scores(spark, corpus).collect()
    assert_rows_equal([row[:-1] for row in scored], expected)
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_toxicity_classifier_has_high_precision_and_recall_on_held_out_documents(spark):
    labels = dict(run_sql(get_data_dir("sf0.1"), "SELECT doc_id, toxic FROM labels"))
    scored = queries.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives > 9 * max(false_negatives, false_positives)


def test_loss_spans_cover_each_non_system_turn_exactly_once(spark, corpus):
    rendered = queries.chat_perspectives(spark, corpus).collect()
    actual = [
        (*row[:2], row.text[start:end])
        for row in rendered
        for start, end in row.loss_spans
    ]
    expected = run_sql(
        corpus,
        "SELECT conv_id, role, text || '<|im_end|>' FROM conversations WHERE role <> 'system'",
    )
    assert_rows_equal(actual, expected)
