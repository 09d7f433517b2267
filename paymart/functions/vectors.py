"""Column expressions for embedding vectors stored as float arrays."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector_col: str, dimension: int) -> Column:
    """Check that a vector is nonzero and has exactly `dimension` elements, all finite and non-null."""
    min_value = F.array_min(vector_col)
    max_value = F.array_max(vector_col)
    # array_contains returns null if there is no match and the array has a null, so this rejects both nulls and NaN.
    has_no_null_or_nan = F.array_contains(
        vector_col, F.lit(math.nan).cast("float")
    ).eqNullSafe(False)
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    return (
        has_no_null_or_nan
        & (F.size(vector_col) == dimension)
        & is_finite
        & ((min_value < 0) | (max_value > 0))
    )


def cosine_similarity(vector_col: str, query: Sequence[float]) -> Column:
    """Compute the cosine similarity between a valid vector and a constant query vector, in double precision."""
    query_norm = math.hypot(*query)
    if not 0 < query_norm < math.inf:
        raise ValueError("the query vector must be finite and not all zero")
    unit_query = F.lit([float(value) / query_norm for value in query])
    dot = F.aggregate(
        F.zip_with(vector_col, unit_query, lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    squared_norm = F.aggregate(
        F.col(vector_col).cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    return dot / F.sqrt(squared_norm)


def vector_sum(vector_col: str) -> Column:
    """Aggregate equal-length arrays into their element-wise sum."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(vector_col))))
