"""Tests for rendering conversations from each participant's perspective. All chat turns are synthetic."""

from pyspark.sql.functions import lit

from starloom.llm.perspectives import ChatTemplate, render_perspectives
from starloom.sources.outputs import create_small_df
from tests.llm.corpora import generate_text
from tests.support import assert_rows_equal, get_executed_plan

PLAIN_TEMPLATE = ChatTemplate(
    system="! ", assistant="me: ", user="%s: ", end="$", separator="|"
)


def create_turns_df(spark, rows):
    df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns(
        {
            name: lit(0)
            for name in ("participant", "part", "size", "speaker", "turns", "row")
        }
    )


def get_loss_span_texts(row):
    return [row.text[start:end] for start, end in row.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        (1, 2, "Bo Li", "Hi 🧿"),
        (1, 0, "system", "Be kind."),
        (1, 1, "ann", "Hello"),
        (1, 3, "ann", "100%s"),
    ]
    rendered_df = render_perspectives(create_turns_df(spark, turns))
    bo, ann = sorted(rendered_df.collect())
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHi 🧿<|im_end|>\n"
        "<|im_start|>assistant\n100%s<|im_end|>\n"
    )
    assert (ann[:4], get_loss_span_texts(ann)) == (
        (1, "ann", 0, 4),
        ["Hello<|im_end|>", "100%s<|im_end|>"],
    )
    assert (bo.text.count("user name=ann\n"), get_loss_span_texts(bo)) == (
        2,
        ["Hi 🧿<|im_end|>"],
    )
    assert "Python" not in get_executed_plan(rendered_df)


def test_edge_case_rows(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        *[
            (1, 0, "b", "tie"),
            (1, 0, "a", "again"),
            (1, 0, "a", "again"),
            (1, None, "a", "late"),
            (1, 1, "b", None),
        ],
        *[
            (None, 0, None, "who"),
            (None, 1, None, ""),
            (2, 0, "system", "alone"),
            (3, 0, "a", long_text),
        ],
    ]
    rendered = render_perspectives(
        create_turns_df(spark, rows), template=PLAIN_TEMPLATE
    ).collect()
    assert_rows_equal(
        [
            (row.conv_id, row.participant, row.text, get_loss_span_texts(row))
            for row in rendered
        ],
        [
            (
                1,
                "a",
                "me: again$|me: again$|b: tie$|b: $|me: late$|",
                ["again$", "again$", "late$"],
            ),
            (1, "b", "a: again$|a: again$|me: tie$|me: $|a: late$|", ["tie$", "$"]),
            (None, "unknown", "me: who$|me: $|", ["who$", "$"]),
            (2, None, "! alone$|", []),
            (3, "a", f"me: {long_text}$|", [f"{long_text}$"]),
        ],
    )


def test_concatenated_parts_match_unsplit_conversation(spark, as_if_large):
    speakers = ["a", "b", "system", "c"]
    rows = [
        (None, i // 3, speakers[i % 4], generate_text(i % 50, 5)) for i in range(400)
    ]
    df = create_turns_df(
        spark,
        [
            *rows,
            (None, 999, "latecomer", "bye"),
            *[(2, 0, "a", "same")] * 90,
            (3, 0, "a", "short"),
        ],
    )
    parts = sorted(
        render_perspectives(df, part_chars=1_000).collect(), key=lambda row: row.part
    )
    unsplit_rows = render_perspectives(df).collect()
    assert max(part.n_turns for part in parts) < 30
    assert {part[:2] for part in parts} == {unsplit[:2] for unsplit in unsplit_rows}
    for unsplit in unsplit_rows:
        matching_parts = [part for part in parts if part[:2] == unsplit[:2]]
        assert "".join(part.text for part in matching_parts) == unsplit.text
        assert [
            span for part in matching_parts for span in get_loss_span_texts(part)
        ] == get_loss_span_texts(unsplit)


def test_empty_input(spark):
    assert_rows_equal(render_perspectives(create_turns_df(spark, [])), [])
