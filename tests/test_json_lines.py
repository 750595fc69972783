"""Tests for reading raw JSON Lines files. All lines, including the malformed ones, are synthetic."""

import json
import random

from pyspark.sql.functions import spark_partition_id

from starloom import schema
from starloom.operators.schema_audit import count_field_types
from starloom.sources.json_lines import (
    parse_reviews,
    read_lines,
    read_products,
    write_lines,
)
from starloom.sources.outputs import create_small_df
from tests.shops import review_line
from tests.support import assert_rows_equal, write_gzip

VALID_LINE = review_line(
    "u\\1",
    "Café",
    4.5,
    1_600_000_000_000,
    text='a "b"\n',
    images=[{"url": None}],
    verified=True,
)

EDGE_CASE_LINES = [
    VALID_LINE,
    f"  {VALID_LINE}\t\r",
    *(
        VALID_LINE + suffix
        for suffix in (
            "}",
            "]}",
            ",",
            " x",
            VALID_LINE,
            f",{VALID_LINE}",
            '],"digest":1}',
        )
    ),
    *(f"{prefix}{VALID_LINE}" for prefix in ("[", "x", ",", "1 ")),
    VALID_LINE.replace('"', "'"),
    *("null", "5", '"text"', "[]", f"[{VALID_LINE}]", "{}", "{,}", '{"rating":5,}'),
    *(
        f'{{"user_id":"u","parent_asin":"i","timestamp":1,"rating":{value}}}'
        for value in ("5", "5.0", "5e0", "-1E-2")
    ),
    *(
        f'{{"rating":{value},"user_id":"u"}}'
        for value in ("NaN", '"NaN"', '"5"', "05", "+5", "5.", "true", "[5]")
    ),
    *(
        f'{{"timestamp":{value},"user_id":"u"}}'
        for value in (2**63 - 1, 2**63, -(2**63), "1.0", "1e3", '"1"', "null")
    ),
    *(
        f'{{"user_id":{value},"rating":1}}'
        for value in ("5", '"5"', "true", '"true"', '{"a":1}', '""', '"\\u00e9"')
    ),
    '{"User_Id":"u","reply":{"user_id":"other"}}',
    '{"user_id":"first","user_id":"last"}',
    '{"user_id":"u","parent_asin":"i","timestamp":1,"rating":5,"text":{"a":1,"a":2}}',
    '{"user_id":{"a":1,"a":1},"rating":5}',
    '{"user_id":"a\\x, "rating":4}',
    '{"user_id":"raw\ttab"}',
]


def parsed_by_python(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return line, None, None, None, None, None, "malformed"

    def get_field(name, *types):
        return record.get(name) if type(record.get(name)) in types else None

    rating = get_field("rating", int, float)
    timestamp = get_field("timestamp", int)
    values = (
        get_field("user_id", str),
        get_field("parent_asin", str),
        None if rating is None else float(rating),
        timestamp if timestamp is not None and -(2**63) <= timestamp < 2**63 else None,
    )
    return (
        line,
        *values,
        get_field("text", str),
        "incomplete" if None in values else "ok",
    )


def generate_corrupted_lines(count):
    rng = random.Random(0)
    for _ in range(count):
        line = VALID_LINE
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(line))
            line = (
                line[:pos]
                + rng.choice(["", *'{}[]",:\\ 0e.-x'])
                + line[pos + rng.randrange(2) :]
            )
        yield line


def test_parse_reviews_matches_strict_json_parser(spark):
    lines = [
        *EDGE_CASE_LINES,
        *(VALID_LINE[:end] for end in range(1, len(VALID_LINE))),
        *generate_corrupted_lines(5_000),
    ]
    parsed = parse_reviews(
        create_small_df(spark, zip(lines), "line string"), with_text=True
    )
    assert_rows_equal(parsed, map(parsed_by_python, lines))


def test_filtering_does_not_duplicate_json_parsing(spark, tmp_path):
    parsed = parse_reviews(
        spark.read.text(write_gzip(tmp_path / "a.gz", [VALID_LINE])).toDF("line")
    ).filter("status = 'ok'")
    assert (
        parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    )


def test_read_lines_adds_file_name_and_skips_blank_lines(spark, tmp_path):
    write_gzip(tmp_path / "a b+c.jsonl.gz", ["one", "", "   ", "carriage\rreturn"])
    write_gzip(tmp_path / "deeper" / "d.jsonl.gz", ["two", "two"])
    (tmp_path / "plain.jsonl").write_text("no line end")
    expected = [
        ("a b+c.jsonl.gz", "one"),
        ("a b+c.jsonl.gz", "carriage\rreturn"),
        ("plain.jsonl", "no line end"),
    ]
    assert_rows_equal(
        read_lines(spark, str(tmp_path)), expected + [("d.jsonl.gz", "two")] * 2
    )


def test_write_read_round_trip_preserves_file_names(spark, tmp_path):
    names = [
        "plain.gz",
        "",
        "_hidden",
        ".dot",
        "a/b",
        "50%",
        "%41",
        "a=b",
        "x y+z",
        "*?[{",
        "007",
        "café 箱.gz",
    ]
    rows = [(name, f"line of {name}") for name in names]
    assert_rows_equal(
        read_lines(
            spark,
            write_lines(
                create_small_df(spark, rows, schema.LINES_SCHEMA),
                str(tmp_path / "files"),
            ),
        ),
        rows,
    )


def test_large_gzip_file_is_repartitioned(spark, tmp_path):
    write_gzip(tmp_path / "large.gz", [VALID_LINE] * 4_000)
    write_gzip(tmp_path / "small.gz", ["{}"])
    lines = read_lines(spark, str(tmp_path), large_gzip_bytes=100)
    partition_sizes = [
        row["count"] for row in lines.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_001
    assert max(partition_sizes) < 1_000


def test_read_products_handles_detail_keys_differing_only_by_case(spark, tmp_path):
    lines = [
        '{"parent_asin": "a", "title": " A ", "details": {"Brand": "x", "brand": {"Brand": 1}}}',
        '{"parent_asin": 7, "title": false, "Title": "no"}',
        '{"parent_asin": "b"}',
        '{"parent_asin": "cut", "title": "off", "details": {',
    ]
    assert_rows_equal(
        read_products(spark, write_gzip(tmp_path / "p.gz", lines)),
        [("a", " A "), ("7", "false"), ("b", None)],
    )


def test_read_products_preserves_numeric_literals_verbatim(spark, tmp_path):
    numbers = ["12345678.9", "0.0001", "1.50", "-0", "1E+3", "9" * 30]
    lines = [
        f'{{"parent_asin":{number}, "tit\\u006Ce" : {number} }}' for number in numbers
    ]
    lines += [
        '{"parent_asin": "a", "title": "\\"title\\": 1.50, so to say"}',
        '{"parent_asin": "b", "title": 01}',
    ]
    expected = [*zip(numbers, numbers, strict=True), ("a", '"title": 1.50, so to say')]
    assert_rows_equal(
        read_products(spark, write_gzip(tmp_path / "p.gz", lines)), expected
    )


def test_count_field_types_handles_nested_duplicate_keys(spark, configure):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    lines = create_small_df(spark, [('{"images":[{"a":1,"a":2}]}',)], "line string")
    assert_rows_equal(count_field_types(lines), [("images", "array", 1, "array")])


def test_numeric_field_types_are_inferred_from_literal_syntax(spark):
    lines = [
        f'{{"n": {10**50}, "N": 5.0, "twice": 1, "twice": "last"}}',
        f'{{"n" : -{10**20}.5, "N": 5e0, "z": null}}',
    ]
    assert_rows_equal(
        count_field_types(create_small_df(spark, zip(lines), "line string")),
        [
            ("n", "integer", 1, "float"),
            ("n", "float", 1, "float"),
            ("N", "float", 2, "float"),
            ("twice", "string", 1, "string"),
            ("z", "null", 1, "string"),
        ],
    )
