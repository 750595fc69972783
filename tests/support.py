"""Test helpers for building small DataFrames and comparing results."""

import csv
import gzip
import math
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pytest

from starloom import schema
from starloom.sources.outputs import create_small_df
from starloom.sources.shop import TABLE_SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a chosen point."""


def stop(*_, **__):
    raise SimulatedCrash


def create_ratings_df(spark, rows):
    """Create a DataFrame from (user, item[, rating[, timestamp]]) rows. Rating defaults to 4.0 and timestamp to 1."""
    return create_small_df(
        spark,
        [(*row, *(4.0, 1)[len(row) - 2 :]) for row in rows],
        schema.RATINGS_SCHEMA,
    )


def create_vectors_df(spark, vectors):
    rows = [
        (vector_id, [float(value) for value in vector])
        for vector_id, vector in vectors.items()
    ]
    return create_small_df(spark, rows, "id string, features array<float>")


def get_vectors_by_id(rows, side):
    return {row.id: np.array(row.features) for row in rows if row.side == side}


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert rows match in any order, counting duplicates. Floats may differ by ``tolerance``, and NaN equals NaN."""
    actual = actual if isinstance(actual, list) else actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert actual == [
        tuple(_approx_if_float(value, tolerance) for value in row) for row in expected
    ]


def run_sql(data_dir, statement):
    """Run ``statement`` in DuckDB against the shop tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def write_gzip(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return str(path)


def read_csv_files(directory):
    """Return the rows of each CSV file in ``directory``, including the header, parsed independently of Spark."""
    rows_per_file = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows_per_file.append(list(csv.reader(csv_file)))
    return rows_per_file


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _approx_if_float(value, tolerance):
    return (
        pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row):
    def to_sortable(value):
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (1, value)

    return [to_sortable(value) for value in row]
