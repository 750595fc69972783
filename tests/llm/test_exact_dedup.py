from collections import defaultdict

import pytest
from pyspark.sql.functions import count, count_distinct, length, xxhash64

from starloom.llm.exact_dedup import TextIndex, drop_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sha256,
    to_document_rows,
)
from tests.support import assert_rows_equal


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0))
    ):
        ids_by_text[text or ""].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text))
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_edge_case_rows(odd_docs):
    index = TextIndex.build(odd_docs)
    assert_rows_equal(index.members(), brute_force_exact_dedup(EDGE_CASE_ROWS))
    assert_rows_equal(
        index.kept_rows(),
        to_document_rows({row for row in EDGE_CASE_ROWS if row[1] is not None}),
    )


def test_resolves_hash_collisions_by_byte_comparison_across_overflow_pages(spark):
    rows = [
        (i, ["copy", "Copy", "copÿ", f"{i:04d}", "copy "][i % 5]) for i in range(300)
    ]
    index = TextIndex.build(
        documents(spark, rows),
        page_bytes=1_000,
        hash_of=lambda text: xxhash64(length(text)),
    )
    assert_rows_equal(index.members(), brute_force_exact_dedup(rows))


def test_index_splits_oversized_buckets_and_supports_incremental_lookups(
    spark, tmp_path, as_if_large
):
    rows = [(i, generate_text(i if i % 3 else 0, 20)) for i in range(300)]
    index = TextIndex.build(
        documents(spark, rows),
        str(tmp_path / "index"),
        bucket_bytes=5_500,
        page_bytes=4_000,
    )
    assert_rows_equal(index.members(), brute_force_exact_dedup(rows))

    directory = [
        bucket
        for _, bucket in sorted(
            spark.read.parquet(f"{index.folder}/directory").collect()
        )
    ]
    assert len(directory) == 2**index.depth > len(set(directory)) > 4
    for bucket in set(directory):
        assert directory.count(bucket).bit_count() == 1
        assert directory.index(bucket) % directory.count(bucket) == 0
    per_file = spark.read.parquet(f"{index.folder}/buckets").groupBy(
        "_metadata.file_name"
    )
    for _, n_buckets, n_rows in per_file.agg(
        count_distinct("bucket"), count("*")
    ).collect():
        assert (n_buckets, n_rows < 40) == (1, True)

    batch_df = documents(
        spark,
        [
            (900, generate_text(0, 20)),
            (901, generate_text(7, 20)),
            (902, "new"),
            (903, None),
        ],
    )
    assert_rows_equal(
        TextIndex.open(spark, index.folder).find(batch_df), [(900, 297), (901, 7)]
    )
    with pytest.raises(FileNotFoundError):
        TextIndex.open(spark, str(tmp_path))


def test_empty_input(no_docs):
    assert_rows_equal(TextIndex.build(no_docs).members(), [])
    assert drop_exact_duplicates(no_docs).schema == no_docs.schema
