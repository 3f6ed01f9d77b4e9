"""Mix sources to target weights by capped water-filling, using full epochs plus a seeded sample for the remainder."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from civicframe.llm.rows import (
    left_join_results,
    number_duplicates,
    unique_column_name,
    word_count,
)
from civicframe.operators.ordering import number_rows, add_row_number_across_slices
from civicframe.workspace import materialize, temporary_tables

WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. The key ``None`` matches the null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default_weight)))
    )


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            sources.withColumn("all", lit(0)),
            ["all"],
            [asc_nulls_last("source")],
            "rank",
        )
        weight = get(
            lit([float(weight) for weight in cycle]),
            ((col("rank") - 1) % len(cycle)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add ``size`` (word count by default), the source's ``source_size`` and ``target``, and the row's ``repeats``.

    A budget of ``total_share`` times the corpus size is split among the sources by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed by weight until no source exceeds its cap.
    If all sources are capped, the mix falls short of the budget. Every document is repeated once per full epoch of
    its source. For the remaining fraction, documents are sampled in a seeded order up to the cutoff nearest the
    target, so the error is at most half a document.

    Null is treated as a separate source. A source with no weight or no words has a target of 0 and contributes no rows.
    Among rows with the same id, size and text (nulls included), only as many as fit are sampled. Results are
    deterministic regardless of partitioning.
    Empty input produces empty output. Added columns overwrite existing columns of the same name.
    """
    if total_share < 0 or max_epochs < 1:
        raise ValueError(
            "The share must not be negative, and there must be an epoch at least."
        )
    with_size = docs.withColumn(
        "size", word_count() if size is None else coalesce(size, lit(0)).cast("bigint")
    )
    sample_key = xxhash64(
        lit(seed), "doc_id", "size", *{"text"}.intersection(docs.columns)
    )
    with temporary_tables() as keep:
        by_sample_key = with_size.groupBy("source", sample_key.alias("draw"))
        sample_groups = keep(
            by_sample_key.agg(F.sum("size").alias("size"), count("*").alias("n_rows"))
        )
        sources = keep(
            weights(
                keep(
                    sample_groups.groupBy("source").agg(
                        F.sum("size").alias("source_size")
                    )
                )
            )
        )
        targets = _allocate_targets(sources, total_share, max_epochs)
        plan = materialize(
            left_join_results(
                targets,
                _sampling_cutoffs(sample_groups, targets),
                {"source": col("source")},
            )
        )
    cutoff_col = unique_column_name(docs, "_last")
    row_num_col = unique_column_name(docs, "_number")
    planned = left_join_results(
        with_size, plan.withColumnRenamed("last", cutoff_col), {"source": col("source")}
    )
    cutoff_key = col(cutoff_col).draw
    n_surplus = col(cutoff_col).n_surplus
    is_sampled = sample_key <= cutoff_key
    if not plan.filter(col("last.n_surplus") > 0).isEmpty():
        planned = number_duplicates(
            planned, (sample_key == cutoff_key) & (n_surplus > 0), "source", row_num_col
        )
        is_sampled &= ~col(row_num_col).between(1, n_surplus)
    return planned.withColumn(
        "repeats", col("repeats") + when(is_sampled, 1).otherwise(0)
    ).drop(cutoff_col, row_num_col)


def mix_corpus(docs: DataFrame, weights: WeightFunction, **plan_options) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated the number of times computed by :func:`plan_mix`."""
    planned = plan_mix(
        docs.withColumn(row_col := unique_column_name(docs, "_row"), struct("*")),
        weights,
        **plan_options,
    )
    return planned.select(inline(array_repeat(row_col, "repeats")))


def _allocate_targets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` and full epochs (``repeats``). Each pass caps at least one more source."""
    cap = col("source_size") * max_epochs
    weight = greatest("weight", lit(0.0))
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = least(weight * scale, cap)
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast("int")
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("repeats")
    )


def _sampling_cutoffs(sample_groups: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the ``last`` sample key in each source's fractional epoch, and how many rows with that key to exclude.

    The running total of a large source is computed in slices.
    """
    running_totals = left_join_results(
        add_row_number_across_slices(sample_groups, ["source"], ["draw"], "size"),
        targets,
        {"source": col("source")},
    )
    remaining_budget = (
        col("target") - col("repeats") * col("source_size") - col("sum_before")
    )
    row_size = col("size") / col("n_rows")
    n_surplus = greatest(
        col("n_rows") - ceil(try_divide(remaining_budget, row_size) - 0.5), lit(0)
    )
    cutoff = F.max(struct("draw", n_surplus.alias("n_surplus")))
    return (
        running_totals.filter(row_size / 2 < remaining_budget)
        .groupBy("source")
        .agg(cutoff.alias("last"))
    )
