"""Arithmetic on ``array<double>`` columns of a known length.

The sums are written out term by term. Unlike ``aggregate(zip_with(...))`` they stay inside
whole-stage code generation, and they add left to right, exactly as the NumPy kernels do.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size, transform

# Longer sums fall back to ``aggregate``, since very deep expression trees overwhelm the planner.
MAX_UNROLLED_RANK = 64


class VectorShape(NamedTuple):
    """The row count and vector length of a DataFrame of vectors."""

    n_rows: int
    rank: int

    @property
    def n_bytes(self) -> int:
        """Estimated memory size: 8 bytes per element plus 32 bytes per row for its id."""
        return 8 * self.n_rows * (self.rank + 4)


def get_shape(df: DataFrame, vector_col: str = "features") -> VectorShape:
    """Return the number of vectors in a DataFrame and their maximum length."""
    n_rows, rank = df.agg(count("*"), F.max(size(vector_col))).first()
    return VectorShape(n_rows, rank or 0)


def get_rank(df: DataFrame, vector_col: str = "features") -> int:
    """Return the first row's vector length, or 0 if there are no rows. Assumes equal-length vectors."""
    row = df.select(size(vector_col)).first()
    return row[0] if row else 0


def _sum_over_dimensions(term_template: str, rank: int) -> Column:
    """Sum a SQL expression template over ``{i}`` from 0 to ``rank - 1``."""
    if rank > MAX_UNROLLED_RANK:
        term = term_template.format(i="i")
        return expr(
            f"aggregate(sequence(0, {rank - 1}), 0D, (total, i) -> total + {term})"
        )
    return expr(" + ".join(["0D", *(term_template.format(i=i) for i in range(rank))]))


def dot(left_col: str, right_col: str, rank: int) -> Column:
    """Return the dot product of two vector columns."""
    return _sum_over_dimensions(f"{left_col}[{{i}}] * {right_col}[{{i}}]", rank)


def squared_distance(left_col: str, right_col: str, rank: int) -> Column:
    """Return the squared Euclidean distance between two vector columns."""
    difference = f"({left_col}[{{i}}] - {right_col}[{{i}}])"
    return _sum_over_dimensions(f"{difference} * {difference}", rank)


def scale_vector(vector_col: str, factor: Column) -> Column:
    """Multiply a vector column by a scalar."""
    return transform(vector_col, lambda x: x * factor)


def mean_vector(vector_col: str, rank: int) -> Column:
    """Return the element-wise mean of a group's vectors, using map-side partial aggregation."""
    means = ", ".join(f"avg({vector_col}[{i}])" for i in range(rank))
    return expr(f"array({means})").cast("array<double>")
