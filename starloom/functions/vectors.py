"""Double-precision vector operations on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_repeat, expr, lit, sqrt, zip_with


def dot(left: str, right: str, size: int) -> Column:
    """Compute the dot product of two array columns of length ``size``. Return null if either vector is null.

    The sum is unrolled because Spark does not support codegen for higher-order array functions.
    """
    return expr(
        " + ".join(f"double(get({left}, {i})) * get({right}, {i})" for i in range(size))
    )


def norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def divide(vector: Column | str, divisor: Column) -> Column:
    """Divide each element by ``divisor``."""
    # Referencing the divisor inside the lambda would re-evaluate it for every element.
    return zip_with(vector, array_repeat(divisor, F.size(vector)), lambda x, y: x / y)
