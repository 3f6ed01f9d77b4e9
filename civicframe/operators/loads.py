"""Splitting a backlog into batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, percentile_approx


def split_into_batches(
    df: DataFrame, arrival_col: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` consecutive time ranges of ``arrival_col`` with roughly equal row counts.

    A backfill that merges one batch at a time loses only the current batch if interrupted. Rows with a null arrival
    time go in the first batch.
    """
    if n_batches == 1:
        return [df]
    quantiles = [i / n_batches for i in range(1, n_batches)]
    cutoffs = (
        df.agg(
            percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    after_cutoff = [
        coalesce(
            col(arrival_col) > lit(cutoff).cast(df.schema[arrival_col].dataType),
            lit(False),
        )
        for cutoff in cutoffs
    ]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in zip(
            [lit(True), *after_cutoff], [*after_cutoff, lit(False)]
        )
    ]
