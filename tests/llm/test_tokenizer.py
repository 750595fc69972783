import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.kernels.pieces import PieceCodec
from starloom.llm.queries import round_trip
from starloom.llm.tokenizer import DEFAULT_MODEL, PieceTokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, sha256
from tests.support import assert_rows_equal

# Whitespace variants, ligatures, combining marks, half-width kana, control characters and special-token lookalikes.
FRAGMENTS = [
    *"  ab\n\t\r\x00\x01▁ 　​ﬁ㍿①Ａé́̈ｶﾞ¨箱🧿�",
    "the",
    "e",
    "<s>",
    "<0x41>",
    "12",
    "    ",
]

texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
    | st.text(max_size=8),
    min_size=1,
)


def model_with_normalizer(rule=None, **whitespace_options):
    """Return the serialized default model, optionally with a different SentencePiece normalization rule."""
    model = (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()
    if rule is None:
        return model
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, escape_whitespaces=True, **whitespace_options
    )
    return model + normalizer.serialized_model_proto()


@pytest.fixture(
    scope="module",
    params=[
        (None, True, False),
        ("nmt_nfkc", True, True),
        ("nfkc_cf", False, False),
        ("nmt_nfkc", True, False),
    ],
    ids=str,
)
def both(request):
    rule, add_prefix, trim_whitespace = request.param
    model = model_with_normalizer(
        rule, add_dummy_prefix=add_prefix, remove_extra_whitespaces=trim_whitespace
    )
    return PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)


@settings(max_examples=200, deadline=None)
@given(texts)
def test_ids_offsets_and_decoded_text_match_sentencepiece(both, batch):
    codec, reference = both
    for text, actual in zip(
        batch, codec.round_trip(pa.array(batch)).to_pylist(), strict=True
    ):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert actual["ids"] == expected["ids"]
        assert (
            list(zip(actual["offsets"], actual["offsets"][1:], strict=False))
            == expected["offsets"]
        )
        assert actual["decoded"] == reference.decode(expected["ids"])


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=6),
        min_size=1,
        max_size=3,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(both, id_lists):
    codec, reference = both
    assert codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]


def test_offsets_refer_to_bytes_before_normalization(spark, tmp_path):
    (tmp_path / "model").write_bytes(
        model_with_normalizer(
            "nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True
        )
    )
    text = "  ｔｈｅ   ﬁrst café "
    encoded = PieceTokenizer(spark, str(tmp_path / "model")).encode("text")
    offsets = (
        spark.sql("SELECT :text AS text", {"text": text})
        .select(encoded)
        .first()[0]
        .offsets
    )
    spans = [
        text.encode()[start:end].decode()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert spans == ["ｔｈｅ", "   ﬁrst", " café"]


def test_handles_edge_case_rows(spark, odd_docs):
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=model_with_normalizer()
    )
    encoded = [
        (doc_id, reference.encode(text or "")) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    digests = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(reference.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_rows_equal(round_trip(odd_docs).drop("ids", "offsets"), digests)

    ids_df = spark.sql(
        "SELECT * FROM VALUES (array(1, 272, 2)), (array()), (NULL) AS lists(ids)"
    )
    assert_rows_equal(
        ids_df.select(PieceTokenizer(spark).decode("ids")), [("the",), ("",), ("",)]
    )


def test_decode_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="between 0 and 31999"):
        PieceCodec(model_with_normalizer()).decode(pa.array([[5, -1]]))


def test_handles_empty_input(no_docs):
    assert_rows_equal(round_trip(no_docs), [])
