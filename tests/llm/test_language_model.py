import random
from collections import Counter
from math import log10, sqrt

import numpy as np
import pytest

from starloom.llm.kernels.bloom import build_shard, read_levels
from starloom.llm.kernels.hashing import mix64
from starloom.llm.language_model import LanguageModel
from tests.llm.brute_force import reference_scores, tokenize
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal


def scores_without_a_filter(train_rows, rows, order):
    def ngrams(text):
        tokens = ["begin"] * order + tokenize(text)
        return [
            tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)
        ]

    counts = Counter(
        ngram[-size:]
        for _, text in train_rows
        for ngram in ngrams(text)
        for size in range(1, order + 1)
    )
    word_counts = Counter(token for _, text in train_rows for token in tokenize(text))

    def quantised_count(ngram):
        level = counts[ngram].bit_length()
        return sqrt(2 ** (level - 1) * (2**level - 1))

    def probability(ngram):
        if len(ngram) == 1:
            return (quantised_count(ngram) + 0.1) / (
                word_counts.total() + 0.1 * (len(word_counts) + 1)
            )
        backoff = 10 * max(quantised_count(ngram[:-1]), 1) ** 0.75
        return (quantised_count(ngram) + backoff * probability(ngram[1:])) / (
            quantised_count(ngram[:-1]) + backoff
        )

    return {
        doc_id: sum(log10(probability(ngram)) for ngram in ngrams(text)[1:])
        for doc_id, text in rows
    }


def generate_markov_text(seed):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, words = random.Random(seed), [seed % 200]
    while len(words) < 150:
        words.append((words[-1] * 7 + rng.randrange(3)) % 200)
    return " ".join(f"w{word}" for word in words)


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = mix64(np.arange(40_000, dtype=np.uint64))
    counts = np.random.default_rng(0).zipf(1.8, 20_000)
    shard = build_shard(keys[:20_000], counts)
    levels = np.array([int(count).bit_length() for count in counts] + [0] * 20_000)
    errors = read_levels(shard, np.array([0, len(shard)]), keys) - levels
    assert errors.min() == 0
    assert np.mean(errors > 0) < 0.03
    assert shard.nbytes < 1.3 * levels.sum()


@pytest.mark.parametrize("order", [2, 3])
def test_held_out_scores_exceed_shuffled_scores_and_approximate_exact_model(
    spark, order
):
    train_rows = [(i, generate_markov_text(i)) for i in range(100)]
    held_out = [(i, generate_markov_text(i)) for i in range(100, 110)]
    shuffled = [
        (-i, " ".join(random.Random(i).sample(text.split(), 150)))
        for i, text in held_out
    ]
    scored_df = LanguageModel(documents(spark, train_rows), order).score(
        documents(spark, held_out + shuffled)
    )
    rows = {row.doc_id: row for row in scored_df.collect()}
    for i, _ in held_out:
        assert rows[i].score > rows[i].base_score + 100 > rows[-i].score + 100
        assert rows[i].base_score == pytest.approx(rows[-i].base_score)
    expected = scores_without_a_filter(train_rows, held_out + shuffled, order)
    assert {doc_id: row.score for doc_id, row in rows.items()} == pytest.approx(
        expected, rel=0.02
    )


def test_edge_case_scores_match_with_and_without_broadcast(spark, odd_docs):
    train_rows = [*EDGE_CASE_ROWS[:3], *EDGE_CASE_ROWS[4:9], (8, "ONE One É é")]
    models = [
        LanguageModel(documents(spark, train_rows), keys_per_shard=64, **limits)
        for limits in ({}, {"broadcast_bytes": 0, "frequent_words": 60})
    ]
    broadcast_scores, sharded_scores = (
        model.score(odd_docs).collect() for model in models
    )
    assert_rows_equal(
        [row[:4] for row in broadcast_scores],
        reference_scores(train_rows, EDGE_CASE_ROWS),
    )
    assert all(-float("inf") < row.score < 0 for row in broadcast_scores)
    assert_rows_equal(sharded_scores, broadcast_scores)


def test_empty_input(spark, no_docs):
    model = LanguageModel(no_docs)
    assert_rows_equal(model.score(no_docs), [])
    assert_rows_equal(
        model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0)]
    )
