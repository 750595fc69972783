"""Row-level validation predicates for ratings. These never evaluate to null."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan

from starloom.defaults import MAX_RATING_VALUE, MIN_RATING_VALUE
from starloom.schema import RATING_COLUMNS


def has_null() -> Column:
    """Check whether the user, item, rating or timestamp is null. NaN and empty strings do not count as null."""
    return reduce(or_, [col(name).isNull() for name in RATING_COLUMNS])


def in_range() -> Column:
    """Check whether the rating is within the valid range."""
    rating = col("rating")
    return rating.isNotNull() & rating.between(MIN_RATING_VALUE, MAX_RATING_VALUE)


def out_of_range() -> Column:
    """Check whether the rating is non-null but NaN or outside the valid range."""
    return col("rating").isNotNull() & ~in_range()


def is_complete() -> Column:
    """Check that no required column is null and the rating is not NaN. The rating may still be out of range."""
    return ~has_null() & ~isnan("rating")


def is_valid() -> Column:
    """Check that no required column is null and the rating is within the valid range."""
    return ~has_null() & in_range()
