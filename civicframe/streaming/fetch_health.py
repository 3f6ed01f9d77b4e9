"""Monitor a running scrape for spikes in fetch failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, month, window, year
from pyspark.sql.streaming import DataStreamWriter

from civicframe.operators.documents import has_crosstab
from civicframe.sources.stored import VersionedTable
from civicframe.streaming.event_time import deduplicate_events, window_start
from civicframe.streaming.inbox import replay
from civicframe.workspace import new_folder_path

_SCHEMA = "window_start timestamp_ntz, n_fetches bigint, n_failed bigint, n_unusable bigint, alert boolean"


def compute_window_health(
    reports_df: DataFrame,
    window_duration: str = "1 hour",
    slide: str = "15 minutes",
    max_lateness: str | None = None,
) -> DataFrame:
    """Count total, failed (no response) and unusable fetches per sliding window, and add an ``alert`` flag.

    The flag is set when more than half of the fetches are failed or unusable. Responses are validated before
    deduplication to keep the HTML out of both the shuffle and the state store.
    """
    html = col("html")
    outcomes_df = reports_df.select(
        "fetch_id",
        "fetched_at",
        html.isNull().alias("failed"),
        has_crosstab(html).alias("usable"),
    )
    return (
        deduplicate_events(outcomes_df, "fetch_id", "fetched_at", max_lateness)
        .groupBy(window("event_time", window_duration, slide))
        .agg(
            count("*").alias("n_fetches"),
            count_if("failed").alias("n_failed"),
            count_if(~col("failed") & ~col("usable")).alias("n_unusable"),
        )
        .select(
            window_start().alias("window_start"),
            "n_fetches",
            "n_failed",
            "n_unusable",
            (2 * (col("n_failed") + col("n_unusable")) > col("n_fetches")).alias(
                "alert"
            ),
        )
    )


class FetchHealthStream:
    """Upserts :func:`compute_window_health` results into a table, rewriting only the affected monthly partitions."""

    def __init__(self, spark: SparkSession, path: str):
        month_index = year("window_start") * 12 + month("window_start")
        self._table = VersionedTable(
            spark, f"{path}/windows", _SCHEMA, partition=month_index
        )
        self._checkpoint = f"{path}/checkpoint"

    def writer(
        self, reports_df: DataFrame, max_lateness: str | None = None
    ) -> DataStreamWriter:
        """Build the writer for a stream of stored responses. ``max_lateness``, if given, bounds the state size."""
        return (
            compute_window_health(reports_df, max_lateness=max_lateness)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, _batch_id: self._table.upsert(
                    batch_df, ["window_start"]
                )
            )
            .option("checkpointLocation", self._checkpoint)
        )

    def read(self) -> DataFrame:
        """Return the metrics for every window with at least one fetch."""
        return self._table.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored responses as a stream and return sliding-window metrics, flagged where most fetches fail."""
    job = FetchHealthStream(spark, new_folder_path(spark))
    replay(spark, data_dir, "crime_reports", job.writer)
    return job.read()
