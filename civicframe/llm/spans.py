"""Helpers for document spans, where ``start`` is 0-based and ``end`` is exclusive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    zip_with,
)

from civicframe.llm.rows import DOCUMENT_KEY


def merge_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per document with a sorted array in ``output_col``."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    is_run_start = col("start") > F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens_run", is_run_start)
        .withColumn("run", count_if("opens_run").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("span")).alias(output_col))
    )


def extract_gaps(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Extract the segments before, between and after merged spans. ``slice_fn`` takes a 1-based start and a length."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))


def total_length(spans: Column) -> Column:
    """Return the total length of an array of spans, or 0 for null."""
    total = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return coalesce(total, lit(0))
