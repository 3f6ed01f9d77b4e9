"""Ordinary least squares regression on a small number of terms, computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    covar_pop,
    explode,
    lit,
    map_from_arrays,
    try_divide,
    var_pop,
    when,
)

# A term is collinear if its residual variance, given the earlier terms, is below this fraction of its mean square.
_COLLINEARITY_TOLERANCE = 1e-13


def least_squares(df: DataFrame, target: str, terms: Sequence[str]) -> DataFrame:
    """Fit a linear regression and return one row for ``intercept`` and each of ``terms``.

    The columns are ``term``, ``coefficient``, ``n_observations`` and ``r2``. The result is empty if there is no unique
    solution, and ``r2`` is null for a constant target. The data is aggregated to one row of means and covariances,
    from which the normal equations are solved by Gauss-Jordan elimination.
    """
    columns = [*terms, target]
    # The covariance matrix is symmetric, so sorting the arguments lets Spark compute each pair only once.
    matrix = {
        row: {col: covar_pop(*sorted([row, col])) for col in columns} for row in columns
    }
    is_full_rank = lit(True)
    for term in terms:
        pivot = matrix[term][term]
        is_full_rank &= pivot > _COLLINEARITY_TOLERANCE * avg(F.col(term) ** 2)
        pivot_row = {
            col: try_divide(entry, pivot) for col, entry in matrix[term].items()
        }
        matrix = {
            row: (
                pivot_row
                if row == term
                else {
                    col: entries[col] - entries[term] * pivot_row[col]
                    for col in columns
                }
            )
            for row, entries in matrix.items()
        }

    slopes = {term: matrix[term][target] for term in terms}
    coefficients = {
        "intercept": avg(target)
        - sum(slope * avg(term) for term, slope in slopes.items()),
        **slopes,
    }
    r2 = when(
        F.min(target) < F.max(target),
        1 - try_divide(matrix[target][target], var_pop(target)),
    )
    fit = df.dropna(subset=columns).agg(
        map_from_arrays(lit(list(coefficients)), array(*coefficients.values())).alias(
            "coefficients"
        ),
        is_full_rank.alias("is_unique"),
        count("*").alias("n_observations"),
        r2.alias("r2"),
    )
    solution = when(F.col("is_unique"), F.col("coefficients"))
    return fit.select(
        explode(solution).alias("term", "coefficient"), "n_observations", "r2"
    )
