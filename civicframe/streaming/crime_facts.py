"""Incrementally update crime facts from a stream of responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, struct
from pyspark.sql.streaming import DataStreamWriter

from civicframe.operators.latest import latest_per_key
from civicframe.plans.crime.reports import (
    FETCH_ORDER,
    REPORT_KEY,
    get_latest_responses,
    explode_monthly_counts,
    repartition_responses,
)
from civicframe.sources.stored import CompactedLog, LogPart
from civicframe.streaming.inbox import replay
from civicframe.workspace import new_folder_path, temporary_copy

_REPORTS = LogPart(
    "cut_comuna bigint, anio int, fetch_id bigint, fetched_at timestamp_ntz, "
    "facts array<struct<fecha: date, delito: string, delito_n: double>>",
    # A load has one row per key, so there are no hot keys. Repartitioning first avoids a map-side sort of all facts.
    lambda reports_df: latest_per_key(
        reports_df.repartition(*REPORT_KEY), REPORT_KEY, FETCH_ORDER
    ),
    sorted_by="cut_comuna",
)


class CrimeFactStream:
    """Maintains the facts from the latest usable response for each commune and year.

    Each micro-batch appends one row per commune-year, containing the response's facts, without reading stored data.
    The latest row takes precedence, so even a response with no facts supersedes older ones, including late arrivals.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = CompactedLog(spark, path, reports=_REPORTS)
        self._checkpoint = f"{path}/checkpoint"

    def writer(self, reports_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of stored responses. Reprocessing a batch after a restart is idempotent."""
        return reports_df.writeStream.option(
            "checkpointLocation", self._checkpoint
        ).foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_copy(get_latest_responses(batch_df)) as latest_df:
            responses_df = repartition_responses(latest_df)
            facts_df = explode_monthly_counts(responses_df).withColumn(
                "fact", struct("fecha", "delito", "delito_n")
            )
            grouped_by_response = facts_df.unionByName(
                responses_df, allowMissingColumns=True
            ).groupBy(*REPORT_KEY, *FETCH_ORDER)
            self._log.append(
                reports=grouped_by_response.agg(collect_list("fact").alias("facts"))
            )

    def read(self) -> DataFrame:
        """Return the current facts, with the ``fetch_id`` of their source response."""
        return self._log.read("reports").select(
            *REPORT_KEY, "fetch_id", inline("facts")
        )


def stream_crime_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored responses as a stream and return the facts from the latest report per commune-year."""
    job = CrimeFactStream(spark, new_folder_path(spark))
    replay(spark, data_dir, "crime_reports", job.writer)
    return job.read()
