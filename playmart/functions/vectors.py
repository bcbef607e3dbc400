"""Vector arithmetic on `array<double>` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def l2_normalize(vector: Column | str) -> Column:
    """Scale `vector` to unit length. Zero vectors are returned unchanged."""
    norms = F.array_repeat(F.sqrt(dot(vector, vector)), F.size(vector))
    return F.zip_with(
        vector, norms, lambda x, norm: F.when(norm > 0, x / norm).otherwise(x)
    )


def mean_vector(vector: str, dimensions: int) -> Column:
    """Return an aggregate expression for the element-wise mean of a group's vectors."""
    return F.array(*(F.avg(F.col(vector)[i]) for i in range(dimensions)))
