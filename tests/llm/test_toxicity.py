"""The insults in this module and their obfuscated spellings are synthetic test data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.kernels.lattice import LEETSPEAK, N_SYMBOLS, ORDER, Deobfuscator
from starloom.llm.toxicity import ToxicityModel
from starloom.sources.outputs import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, to_document_rows
from tests.support import assert_rows_equal

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]
OBFUSCATED_TEXTS = {
    "1d10t": "idiot",
    "you 5TUP1D l0$er": "you stupid loser",
    "w0rthl3ss": "worthless",
    "|d!ot!!": "idiot!!",
    "st*pid": "stupid",
    "f00l": "fool",
    "i d i o t": "idiot",
    "baba s.t.u.p.i.d, koko": "baba stupid, koko",
    "l - o": "l - o",
    "1 0 s 3 r": "loser",
    "looooser": "loser",
    "fooooool": "fool",
    "iiddiioott": "idiot",
    "“idiot”": " idiot ",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 30)} {INSULTS[i % 5] * (i % 4 == 0)} {generate_text(-i, 9)}",
        )
        for i in range(100, 500)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(100, 500)] + [
        (None, 1),
        (101, None),
        (100, 0),
        (1, 0),
        (3, 0),
    ]
    return ToxicityModel(
        documents(spark, rows + EDGE_CASE_ROWS),
        create_small_df(spark, labels, LABELS_SCHEMA),
        max_labelled=300,
    )


def test_restore_deobfuscates_insults_and_only_lowercases_plain_text(spark, model):
    plain_texts = [
        "Room 101 costs $45, or 3.50 a day!",
        "Ruß déjà",
        "",
        "a b",
        "x",
        "y",
        "Baba" + "*" * 9_000,
    ]
    expected = OBFUSCATED_TEXTS | {text: text.lower() for text in plain_texts}
    texts = create_small_df(spark, zip(expected), "text string").coalesce(1)
    assert dict(texts.select("text", model.restore("text")).collect()) == expected


@pytest.mark.parametrize("seed", range(5))
def test_deobfuscator_returns_lowest_cost_candidate(seed):
    costs = (
        np.random.default_rng(seed).exponential(9, N_SYMBOLS**ORDER).astype(np.float32)
    )
    obfuscated = "m1013141517k"

    def compute_cost(candidate):
        symbols = (
            [0] * (ORDER - 1)
            + [27 if char.isdigit() else ord(char) - ord("a") + 1 for char in candidate]
            + [0]
        )
        ngrams = (
            np.lib.stride_tricks.sliding_window_view(symbols, ORDER)
            @ N_SYMBOLS ** np.arange(ORDER)[::-1]
        )
        return costs[ngrams].sum() + 2 * sum(map(str.__ne__, candidate, obfuscated))

    best_candidate = min(
        product(*[char + LEETSPEAK.get(char, "") for char in obfuscated]),
        key=compute_cost,
    )
    assert Deobfuscator(costs)(pa.array([obfuscated])).to_pylist() == [
        "".join(best_candidate)
    ]


def test_detects_insults_in_unseen_text_regardless_of_obfuscation_or_position(
    spark, model
):
    obfuscated_insults = [
        text
        for text, restored in OBFUSCATED_TEXTS.items()
        if any(word in restored for word in INSULTS)
    ]
    toxic = [
        f"{generate_text(i, 30)} {insult} {generate_text(i + 1, 9)}"
        for i, insult in enumerate(obfuscated_insults + INSULTS)
    ]
    clean = [generate_text(i, 40) for i in range(30)]
    texts = create_small_df(
        spark, zip([*toxic, f"{generate_text(0, 50_000)} 1d10t", *clean]), "text string"
    )
    predictions = [
        score >= 0.5 for (score,) in texts.select(model.score("text")).collect()
    ]
    assert predictions == [True] * (len(toxic) + 1) + [False] * len(clean)


def test_handles_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, "idiot", None),
            (1, "stupid fool"),
            (1, "stupid fool"),
        ],
    )
    assert_rows_equal(model.drop_toxic(docs), to_document_rows(EDGE_CASE_ROWS))


def test_model_without_training_data_drops_nothing(spark, no_docs):
    model = ToxicityModel(no_docs, create_small_df(spark, [], LABELS_SCHEMA))
    assert_rows_equal(model.drop_toxic(no_docs), [])
    assert_rows_equal(
        model.drop_toxic(documents(spark, [(1, "1d10t")])),
        to_document_rows([(1, "1d10t")]),
    )
