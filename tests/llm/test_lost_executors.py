"""Check that results are unchanged when all shuffle output is repeatedly lost mid-query."""

import pytest

from starloom.llm import queries
from tests.support import assert_rows_equal
from tests.test_lost_executors import losing_executors


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.source_mix],
    ids=lambda query: query.__name__,
)
def test_executor_loss_does_not_change_results(spark, sample_shop, query):
    expected = query(spark, sample_shop).collect()
    with losing_executors(spark):
        actual = query(spark, sample_shop).collect()
    assert_rows_equal(actual, expected)
