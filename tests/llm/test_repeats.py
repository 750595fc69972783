import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.kernels.anchors import find_window_runs
from starloom.llm.kernels.run_index import RunIndex, find_repeated_windows
from starloom.llm.repeats import remove_repeats
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, replace_words
from tests.support import assert_rows_equal


def byte_strings(min_size):
    return st.lists(st.sampled_from(b"\x00a\xff"), min_size=min_size, max_size=30).map(
        bytes
    )


def by_tag(pairs):
    return sorted(pairs, key=lambda pair: pair[0])


def tagged_byte_strings(min_size):
    return st.lists(
        st.tuples(st.integers(0, 2), byte_strings(min_size)), min_size=1, max_size=12
    ).map(by_tag)


def columns(pairs):
    return pa.array([text for _, text in pairs]), np.array([tag for tag, _ in pairs])


@settings(max_examples=150, deadline=None)
@given(tagged_byte_strings(1), tagged_byte_strings(1))
def test_matching_statistics_return_longest_match_within_tag(texts, patterns):
    lengths = RunIndex(*columns(texts)).matching_statistics(*columns(patterns))
    for (tag, pattern), match_lengths in zip(patterns, lengths, strict=True):
        candidates = [text for text_tag, text in texts if text_tag == tag]
        for start in range(len(pattern)):
            ends = range(start + 1, len(pattern) + 1)
            assert match_lengths[start] == sum(
                any(pattern[start:end] in text for text in candidates) for end in ends
            )


def test_duplicate_texts_add_no_runs_to_index():
    text = generate_text(0, 25).encode()
    single_index, duplicated_index = (
        RunIndex(*columns([(0, text)] * n_copies)) for n_copies in (1, 200)
    )
    assert duplicated_index.n_runs == single_index.n_runs


@settings(max_examples=100, deadline=None)
@given(tagged_byte_strings(3))
def test_finds_windows_repeated_from_earlier_chunks_in_same_group(chunks):
    for i, repeat_mask in enumerate(find_repeated_windows(*columns(chunks), 3)):
        group, chunk = chunks[i]
        earlier = [text for text_group, text in chunks[:i] if text_group == group]
        starts = [
            start
            for start in range(len(chunk) - 2)
            if any(chunk[start : start + 3] in text for text in earlier)
        ]
        assert np.flatnonzero(repeat_mask).tolist() == starts


@settings(max_examples=150, deadline=None)
@given(st.lists(byte_strings(6), min_size=1, max_size=6), st.integers(1, 6))
def test_equal_windows_share_anchors_and_flagged_repeats_occur_earlier_in_text(
    texts, anchor_bytes
):
    anchors, positions = {}, []
    for row, first, n_windows, anchor, is_repeat in zip(
        *find_window_runs(pa.array(texts), 6, anchor_bytes), strict=True
    ):
        for start in range(first, first + n_windows):
            window = texts[row][start : start + 6]
            assert (
                texts[row].find(window) < start
                if is_repeat
                else anchors.setdefault(window, anchor) == anchor
            )
            positions.append((row, start))
    assert positions == [
        (row, start) for row, text in enumerate(texts) for start in range(len(text) - 5)
    ]


def test_long_periodic_text_produces_few_window_runs():
    assert (
        len(find_window_runs(pa.array(["a" * 50_000, "-=" * 50_000]), 100, 33).row) < 10
    )


def test_matches_brute_force_on_edge_case_rows_and_varied_repeats(spark):
    line = generate_text(10, 80).encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_ROWS,
        (10, line),
        (11, f"<{line[:99]}>"),
        (12, f"<{line[50:150]}>"),
        (13, line[:100] + line[200:300]),
        (14, replace_words(line, {40}, "new")),
        (15, generate_text(11, 30) * 3),
        (16, "a" * 5_000 + "é" * 300),
        (17, "a" * 100),
        (18, "x" * 30 + "y" * 30),
        (19, "z" * 30 + "w" * 30),
        (20, "x" * 30 + "y" * 30 + "z" * 30 + "w" * 30),
        (None, line),
    ]
    assert_rows_equal(
        remove_repeats(documents(spark, rows)), remove_duplicate_spans(rows, 100)
    )


def test_splitting_hot_anchors_does_not_change_results(spark, as_if_large):
    passage = generate_text(0, 10)
    rows = [
        (i, f"{generate_text(i % 17, 4)} {passage} {generate_text(i % 23, 4)}")
        for i in range(60, 0, -1)
    ]
    assert_rows_equal(
        remove_repeats(documents(spark, rows), 30, group_bytes=300),
        remove_duplicate_spans(rows, 30),
    )


def test_empty_input(no_docs):
    assert_rows_equal(remove_repeats(no_docs), [])


def test_rejects_group_bytes_below_minimum(no_docs):
    with pytest.raises(ValueError, match="group_bytes"):
        remove_repeats(no_docs, group_bytes=199)
