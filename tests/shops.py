"""Small shop datasets for tests. All ids, reviews and malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
DAY_MS = 86_400_000

_RATING_COLUMNS = {
    "user_id": pa.string(),
    "parent_asin": pa.string(),
    "rating": pa.float64(),
    "timestamp": pa.int64(),
}
_LINE_COLUMNS = {"file_name": pa.string(), "line": pa.string()}
TABLE_COLUMNS = {
    "reviews": _RATING_COLUMNS,
    "products": {"parent_asin": pa.string(), "title": pa.string()},
    "review_lines": _LINE_COLUMNS,
    "product_lines": _LINE_COLUMNS,
    "review_feed": {"arrived_at": pa.timestamp("us"), **_RATING_COLUMNS},
    "rec_requests": {
        "request_id": pa.int64(),
        "requested_at": pa.timestamp("us"),
        "user_id": pa.string(),
        "candidates": pa.list_(pa.string()),
    },
}

# The last two ids sort in opposite order by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "7",
    "null",
    'q"uote',
    "com,ma",
    "two\nlines",
    "#hash",
    "￮",
    "\U0001f3ae",
]
EDGE_CASE_TITLES = [
    None,
    "",
    " ",
    "  padded  ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nkinds\n",
    "tab\t",
    "Café 箱 \U0001f3b2",
    "long " * 1_000,
]


def write_table(path, name, rows):
    columns = TABLE_COLUMNS[name]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_dataset(data_dir, tables):
    for name in TABLE_COLUMNS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def dense_pairs(prefix, n_users=5, n_items=5):
    """Return (user, item) pairs in which every user rates every item."""
    return [
        (f"{prefix}-user{user}", f"{prefix}-item{item}")
        for user, item in product(range(n_users), range(n_items))
    ]


def chained_pairs(prefix, length, width=5):
    """Return pairs in which consecutive users share items, so k-core peeling cascades inward from both ends."""
    return [
        (f"{prefix}-user{i}", f"{prefix}-item{i + offset}")
        for i in range(length)
        for offset in range(width)
    ]


def skewed_pairs(seed, n_users=60, n_items=40, n_draws=700):
    """Return distinct (user, item) pairs with a few hot users and items and a long tail."""
    rng = random.Random(seed)
    users = rng.choices(
        range(n_users), [1 / (i + 2) for i in range(n_users)], k=n_draws
    )
    items = rng.choices(
        range(n_items), [1 / (i + 1) for i in range(n_items)], k=n_draws
    )
    return sorted(
        {(f"u{user}", f"i{item}") for user, item in zip(users, items, strict=True)}
    )


def with_random_ratings(pairs, seed=0):
    rng = random.Random(seed)
    return [
        (*pair, rng.choice([1.0, 2.0, 3.0, 3.5, 4.0, 5.0, 5.0, 5.0])) for pair in pairs
    ]


def low_rank_ratings(seed=0, n_users=50, n_items=40):
    """Sample about half the entries of a rank-2 matrix of ratings between 1 and 5."""
    rng = np.random.default_rng(seed)
    matrix = rng.uniform(0.75, 1.55, (n_users, 2)) @ rng.uniform(
        0.75, 1.55, (2, n_items)
    )
    observed = np.argwhere(rng.random(matrix.shape) < 0.5)
    return [
        (f"u{user}", f"i{item}", float(matrix[user, item]), 1)
        for user, item in observed
    ]


def review_line(user, item, rating=4.0, timestamp=1, **extra_fields):
    return json.dumps(
        {
            "rating": rating,
            "user_id": user,
            **extra_fields,
            "parent_asin": item,
            "timestamp": timestamp,
        }
    )


def make_dirty_tables():
    """Build all six tables, covering every data quality issue the jobs are expected to handle."""
    rng = random.Random(7)
    reviews = _make_dirty_reviews(rng)
    users, items = (
        [None, "stranger", *sorted({row[i] for row in reviews} - {None})]
        for i in (0, 1)
    )
    products = [
        (item, EDGE_CASE_TITLES[i % len(EDGE_CASE_TITLES)])
        for i, item in enumerate(items)
        if i % 9 != 5
    ]
    products += [
        (item, rng.choice([title, None, "another"])) for item, title in products[::6]
    ]
    return {
        "reviews": reviews,
        "products": products,
        "review_lines": _assign_file_names(rng, _make_dirty_review_lines(reviews)),
        "product_lines": _assign_file_names(
            rng, _make_dirty_product_lines(rng, products)
        ),
        "review_feed": _make_dirty_feed(rng, reviews, users, items),
        "rec_requests": _make_dirty_requests(rng, users, items),
    }


def _make_dirty_reviews(rng):
    def to_edge_case_id(original_id):
        index = int(original_id[1:])
        return EDGE_CASE_IDS[index] if index < len(EDGE_CASE_IDS) else original_id

    pairs = [
        tuple(map(to_edge_case_id, pair))
        for pair in skewed_pairs(1, n_users=90, n_items=70, n_draws=1_000)
    ]
    pairs += dense_pairs("ring", 6, 5) + chained_pairs("collector", 16)
    rows = [
        (*row, rng.randrange(10) * 100 * DAY_MS) for row in with_random_ratings(pairs)
    ]
    updates = [
        (user, item, 2.0, timestamp + rng.choice([-1, 0, 1]))
        for user, item, _, timestamp in rng.sample(rows, 60)
    ]
    incomplete = [
        (user, item, rng.choice([None, NAN]), 2**62)
        for user, item, *_ in rng.sample(rows, 10)
    ]
    edge_cases = [
        (None, "a", 5.0, 1),
        (None, "a", 5.0, 1),
        ("a", None, 5.5, 1),
        (None, None, None, None),
        ("a", "a", 3.0, None),
        ("a", "7", 1.0, 2**63 - 1),
        ("once", "a", 0.0, -1),
        ("once too", "a", -1.0, -(2**63)),
        ("once more", "rare", float("inf"), 0),
    ]
    rows += updates + incomplete + edge_cases + rng.sample(rows, 30) + rows[:1] * 400
    rng.shuffle(rows)
    return rows


def _make_dirty_review_lines(reviews):
    finite = [row for row in reviews if row[2] is None or np.isfinite(row[2])]
    lines = [
        review_line(*row, text=EDGE_CASE_TITLES[i % 13], images=[])
        for i, row in enumerate(finite)
    ]
    type_mismatches = [
        review_line(7, "a"),
        review_line("a", ["a"]),
        review_line("a", "a", "five"),
        review_line("a", "a", 5, "2020-01-01"),
        review_line("a", "a", 5, 1.0, text=3),
        review_line(
            "a", "A", 5, 2**64 - 1, reply={"user_id": "someone else"}, Rating=True
        ),
    ]
    return [
        *lines,
        *type_mismatches,
        "{}",
        "",
        "  ",
        "not json",
        "[1]",
        "null",
        lines[0][:-1],
        lines[1] + "}",
        lines[2] * 2,
    ]


def _make_dirty_product_lines(rng, products):
    keys = [
        "Brand",
        "brand",
        "BRAND",
        "brand ",
        "Color",
        "Émail",
        "émail",
        "size",
        "Size",
    ]

    def make_details():
        return {
            key: rng.choice(["x", 1, None, {"color": "deep"}])
            for key in rng.sample(keys, rng.randrange(5))
        }

    lines = [
        json.dumps({"title": title, "details": make_details(), "parent_asin": item})
        for item, title in products
    ]
    edge_cases = [
        {"parent_asin": 7, "title": True, "details": "none"},
        {"parent_asin": "a", "Title": "no", "details": [1]},
    ]
    return [
        *lines,
        *map(json.dumps, edge_cases),
        "",
        "{}",
        "oops",
        lines[3][:-2],
        lines[4] + " trailing",
    ]


def _assign_file_names(rng, lines):
    return [
        (
            rng.choice(["a.jsonl.gz", "a.jsonl.gz", "b c+d%20.jsonl.gz", "_e=f:g.gz"]),
            line,
        )
        for line in lines
    ]


def _make_dirty_feed(rng, reviews, users, items):
    users = [*users, *(f"new{i}" for i in range(12))]
    items = [*items, *(f"novelty{i}" for i in range(8))]
    rows = []
    for _ in range(700):
        # This date range spans the start of daylight saving time in the test time zone.
        arrival = datetime(2023, 9, 22) + timedelta(
            minutes=rng.randrange(0, 4 * 24 * 60, 20)
        )
        delay_ms = rng.choice(
            [
                0,
                60_000,
                60_000,
                60_000,
                7 * DAY_MS,
                7 * DAY_MS + 1,
                40 * DAY_MS,
                -DAY_MS,
                -DAY_MS - 1,
            ]
        )
        rating_values = [1.0, 3.5, 4.0, 5.0, 5.0, None, NAN] + [8.0] * (
            arrival.day == 23
        )
        event_time = int(arrival.replace(tzinfo=UTC).timestamp()) * 1_000 - delay_ms
        rows.append(
            (
                arrival,
                rng.choice(users),
                rng.choice(items),
                rng.choice(rating_values),
                event_time,
            )
        )
    redelivered = [
        (arrival + timedelta(minutes=rng.choice([0, 1, 900])), *review)
        for arrival, *review in rows[:80]
    ]
    conflicting = [
        (arrival, user, item, 2.0, event_time)
        for arrival, user, item, _, event_time in rows[80:140]
    ]
    historical = [(datetime(2023, 9, 25), *review) for review in reviews[:60]]
    return [
        *rows,
        *redelivered,
        *conflicting,
        *historical,
        (datetime(2023, 9, 30, 23, 59, 59, 999_999), "a", "a", 5.0, None),
    ]


def _make_dirty_requests(rng, users, items):
    candidate_lists = [
        None,
        [],
        [None],
        items,
        *(rng.choices(items, k=rng.randrange(1, 30)) for _ in range(80)),
    ]
    rows = [
        (i, datetime(2023, 9, 1) + timedelta(hours=i), rng.choice(users), candidates)
        for i, candidates in enumerate(candidate_lists)
    ]
    return [
        *rows,
        *rows[::5],
        (100, datetime(2023, 9, 9), None, items),
        (101, datetime(2023, 9, 9), "once", items),
    ]
