"""Event-time helpers for streams whose timestamps have no time zone.

Watermarks require timezone-aware timestamps. Interpreting the values as UTC, regardless of the session time zone,
prevents daylight saving transitions from moving a row into another window.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    make_dt_interval,
    timestamp_seconds,
    unix_seconds,
)


def deduplicate_events(
    df: DataFrame, id_column: str, time_column: str, max_lateness: str | None
) -> DataFrame:
    """Add ``event_time`` and deduplicate by ID and event time.

    Without ``max_lateness``, late rows are always accepted and the state retains all IDs. A duration such as
    ``"90 days"`` sets a watermark: older state is evicted, here and in downstream window aggregations, and rows that
    arrive behind the watermark are dropped.
    """
    epoch_seconds = (col(time_column) - _epoch()).cast("decimal(20, 6)")
    events_df = _deduplicate_within_partitions(df).withColumn(
        "event_time", timestamp_seconds(epoch_seconds)
    )
    watermarked_df = (
        events_df.withWatermark("event_time", max_lateness)
        if max_lateness
        else events_df
    )
    return watermarked_df.dropDuplicates([id_column, "event_time"])


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate map-side. Spark does this only in batch jobs; a stream would shuffle all duplicates to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def window_start() -> Column:
    """Return the start of a ``window`` over ``event_time``, converted back to ``timestamp_ntz``."""
    return _epoch() + make_dt_interval(secs=unix_seconds("window.start"))


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
