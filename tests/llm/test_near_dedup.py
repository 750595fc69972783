from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.kernels.prob_minhash import build_shingle_bags, compute_signatures
from starloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_shingles,
    to_document_rows,
    replace_words,
)
from tests.support import assert_rows_equal

short_texts = st.lists(st.sampled_from(["a", "A", "b", "é", "\n"]), max_size=25).map(
    " ".join
)


def probability_jaccard(first, second, width=5):
    x, y = (
        {key: 1 + log(n) for key, n in count_shingles(text.lower(), width).items()}
        for text in (first, second)
    )
    union = x.keys() | y.keys()
    return sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in union)
        for i in x.keys() & y.keys()
    )


def brute_force_equivalence_classes(rows):
    """Cluster documents by pairwise Jaccard similarity. Assumes no shingle repeats within a text."""
    shingles = {doc_id: set(count_shingles(text)) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for first, second in combinations(shingles, 2):
        if 5 * len(shingles[first] & shingles[second]) >= 4 * len(
            shingles[first] | shingles[second]
        ):
            merged = clusters[first] | clusters[second]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


@settings(max_examples=200, deadline=None)
@given(short_texts, short_texts)
def test_exact_similarity_matches_probability_jaccard(first, second):
    bags = build_shingle_bags(pa.array([first, second]), 2)
    assert bags.similarity(0, 1) == pytest.approx(probability_jaccard(first, second, 2))


def test_signatures_estimate_weighted_similarity_and_are_batch_independent():
    texts = [
        "a " * 400 + "b c",
        "a b " + "c " * 400,
        generate_text(0, 900),
        generate_text(0, 500),
    ]
    signatures = compute_signatures(build_shingle_bags(pa.array(texts), 1), 4_000)
    for first, second in ((0, 1), (2, 3), (0, 2)):
        expected = probability_jaccard(texts[first], texts[second], 1)
        assert np.mean(signatures[first] == signatures[second]) == pytest.approx(
            expected, abs=0.025
        )
    assert (
        compute_signatures(build_shingle_bags(pa.array(texts[3:]), 1), 4_000)
        == signatures[3]
    ).all()


@pytest.mark.parametrize(
    "tile_bytes", [2**21, 20_000], ids=["whole buckets", "crowded buckets"]
)
def test_clusters_match_brute_force_with_chains_hot_buckets_and_boilerplate(
    spark, as_if_large, tile_bytes
):
    chain_words = generate_text(0, 300).split()
    footer = generate_text(1, 100)
    threshold_words = generate_text(2, 104).split()
    texts = [
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 100, 10)),
        *(
            replace_words(generate_text(3, 120), {i % 120, i * 7 % 120}, f"edit{i}")
            for i in range(60)
        ),
        *(f"{generate_text(100 + i, 8 + i)} {footer}" for i in range(50)),
        *(
            " ".join(words)
            for words in (threshold_words, threshold_words[:84], threshold_words[21:])
        ),
        *[generate_text(4, 30)] * 40,
    ]
    rows = [(i * 37 % 1_000, text) for i, text in enumerate(texts)]
    clusters_df = find_near_duplicate_clusters(
        documents(spark, rows), SimilarityConfig(tile_bytes=tile_bytes)
    )
    assert_rows_equal(clusters_df, brute_force_equivalence_classes(rows))


def test_edge_case_rows(odd_docs):
    assert_rows_equal(
        drop_near_duplicates(odd_docs),
        to_document_rows(EDGE_CASE_ROWS[i] for i in (0, 2, 3, 4, 7, 9, 11)),
    )


def test_empty_input(no_docs):
    assert_rows_equal(find_near_duplicate_clusters(no_docs), [])
