"""Hand-computed expected results for three small datasets. All IDs, reviews and malformed lines are synthetic."""

from datetime import date, datetime, timedelta
from itertools import product
from math import log2, sqrt

import pytest
from starloom.operators.evaluation import score_range
from starloom.sources.outputs import create_small_df
from tests.shops import DAY_MS, NAN, write_dataset
from tests.support import assert_rows_equal

DENSE_PAIRS = list(product("abcde", "pqrst"))
MORNING = datetime(1970, 1, 2, 10)
LATER = MORNING + timedelta(hours=1)
TOO_LATE = MORNING + timedelta(days=9)

SUPERSEDED_REVIEWS = [("a", "p", 4.0, 1), ("a", "p", 2.0, 2), ("b", "q", 4.0, 1)]
CLEANED_REVIEWS = [("a", "p", 5.0, 2), *((*pair, 4.0, 1) for pair in DENSE_PAIRS[1:])]
SPARSE_REVIEWS = {
    "thin_user": ("f", "p", 9.0, 1),
    "thin_item": ("a", "z", 1.0, 2),
    "thin_both": ("g", "y", 3.0, 1),
}
REVIEWS_WITH_NULLS = [(None, "p", 4.0, 1), ("h", None, 4.0, 1), ("h", "p", None, None)]
NAN_REVIEW = ("h", "x", NAN, 1)
DETAILS = [
    '{"Brand":"x","brand":null,"Size":1}',
    '{"Brand":{"size":2}}',
    '{"BRAND":',
    "null",
    '{"É":1,"é":2}',
]

DIRTY_DATASET = {
    "reviews": [
        *CLEANED_REVIEWS,
        *SUPERSEDED_REVIEWS,
        *SPARSE_REVIEWS.values(),
        *REVIEWS_WITH_NULLS,
        NAN_REVIEW,
    ],
    "products": [
        ("p", "B"),
        ("p", "A"),
        ("q", "Q"),
        ("q", "Q"),
        ("r", None),
        ("s", ""),
        ("t", "T"),
        (None, "N"),
    ],
    "product_lines": [("a.gz", f'{{"details":{details}}}') for details in DETAILS],
    "review_feed": [
        *((MORNING, *pair, 3.0, DAY_MS) for pair in DENSE_PAIRS),
        *[(LATER, "a", "p", 5.0, DAY_MS)] * 2,
        (LATER, "b", "p", 1.0, DAY_MS - 1),
        (LATER, "c", "p", 8.0, DAY_MS + 1),
        (LATER, None, "p", 4.0, DAY_MS),
        *(
            (TOO_LATE + timedelta(minutes=i), "g", item, 2.0, DAY_MS)
            for i, item in enumerate("qrst")
        ),
    ],
    "rec_requests": [
        *[(1, MORNING, None, ["t", "q", "p", "z", None, "q"])] * 2,
        (2, MORNING, "a", ["p", "q"]),
        (3, MORNING, "f", None),
    ],
}
DENSE_FEED_RATINGS = [
    ("a", "p", 5.0, DAY_MS),
    *((*pair, 3.0, DAY_MS) for pair in DENSE_PAIRS[1:]),
]
OTHER_TITLES = [("q", "Q"), ("r", None), ("s", ""), ("t", "T")]

# Six users each rate five of the six items. A seventh user passes the filter but retains only one rating.
PAIRS = "aq ar as at av bp br bs bt bv cp cq cs ct cv dp dq dr dt dv ep eq er es ev fp fq fr fs ft gv".split()
HELD_OUT_PAIRS = "aq at av bt cs ct eq gv".split()
RATING_OVERRIDES = {"aq": 2.0, "cs": 5.0, "dt": 1.0}
TIMESTAMP_OVERRIDES = {"ar": 9 * DAY_MS - 1, "gv": 9 * DAY_MS - 1} | {
    pair: 9 * DAY_MS for pair in PAIRS if pair[0] == "f"
}
RATINGS = [
    (*pair, RATING_OVERRIDES.get(pair, 4.0), TIMESTAMP_OVERRIDES.get(pair, 1))
    for pair in PAIRS
]
FILTERED_OUT = [*(("g", item, 4.0, 1) for item in "wxyz"), ("a", "p", None, 1)]

GLOBAL_MEAN = 89 / 23
SECOND = 1 / log2(3)
THIRD = 1 / 2
FOURTH = 1 / log2(5)

VARIED_RATING_RESULTS = {
    "split_hash": [
        (*row, "test" if row[0] + row[1] in HELD_OUT_PAIRS else "train")
        for row in RATINGS
    ],
    "time_split": [(*row, "test" if row[0] == "f" else "train") for row in RATINGS],
    "k_core_sweep": [
        *((k, 30, 6, 6, 30 / 36, 31) for k in (2, 3, 5)),
        *((k, 0, 0, 0, None, 0) for k in (10, 20)),
    ],
    "cold_start_coverage": [
        ("scored", 7, 7 / 8),
        ("unknown_user", 1, 1 / 8),
        ("unknown_item", 0, 0.0),
        ("unknown_both", 0, 0.0),
    ],
    "baseline_rmse": [
        (
            "global_mean",
            8,
            7,
            sqrt(
                (
                    (2 - GLOBAL_MEAN) ** 2
                    + (5 - GLOBAL_MEAN) ** 2
                    + 5 * (4 - GLOBAL_MEAN) ** 2
                )
                / 7
            ),
        ),
        ("user_mean", 8, 7, sqrt((4 + 1) / 7)),
        ("item_mean", 8, 7, sqrt((4 + 1 + 3 * 1.5**2) / 7)),
    ],
    "popularity_ranking_metrics": [
        (
            4,
            6 / 40,
            1.0,
            (
                (SECOND + FOURTH) / (1 + SECOND)
                + SECOND
                + (SECOND + THIRD) / (1 + SECOND)
                + 1
            )
            / 4,
        )
    ],
    "top_rated_concentration": [
        ("v", 6, 1, 1 / 7, 1.0, 1.0),
        ("s", 5, 2, 2 / 7, 1.0, 1.0),
        ("p", 5, 2, 2 / 7, 1.5, 1.0),
        ("r", 5, 2, 2 / 7, 2.0, 1.0),
        ("q", 5, 2, 2 / 7, 2.5, 1.0),
        ("t", 5, 2, 2 / 7, 3.0, 1.0),
    ],
}

# When every rating is 4, the cosine similarity of two items is 4 / 5, or 4 / sqrt(30) if one of them is v.
UNIFORM_RATING_RESULTS = {
    "item_based_top_n": [
        *(
            (user, 1, item, 4 * (4 * 4 / 5 + 4 / sqrt(30)))
            for user, item in ("ap", "bq", "cr", "ds", "et")
        ),
        ("f", 1, "v", 5 * 4 * 4 / sqrt(30)),
        *(("g", rank, item, 4 * 4 / sqrt(30)) for rank, item in enumerate("pqrst", 1)),
    ]
}


def test_score_range_treats_rating_scale_bounds_as_inclusive(spark):
    scores = [(1, 5.5), (1, 5.0), (1, 1.0), (1, 0.5), (2, 0.25), (2, 0.25)]
    expected = [(1, 4, 1, 1, 0.5, 3.0, 5.5), (2, 2, 2, 0, 0.25, 0.25, 0.25)]
    assert_rows_equal(
        score_range(create_small_df(spark, scores, "rank int, score double")), expected
    )
