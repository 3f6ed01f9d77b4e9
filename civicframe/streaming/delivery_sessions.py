"""Sessionize streaming declarations into delivery sessions per commune."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, window
from pyspark.sql.streaming import DataStreamWriter

from civicframe.functions.numbers import comma_number, whole_number
from civicframe.operators.latest import latest_per_key
from civicframe.plans.waste.declarations import VERSION_KEY
from civicframe.sources.stored import CompactedLog, LogPart
from civicframe.streaming.event_time import deduplicate_events, window_start
from civicframe.streaming.inbox import replay
from civicframe.workspace import new_folder_path

# A slot's row count only increases, so the entry with the highest count is the latest.
_SLOTS = LogPart(
    "cut_comuna bigint, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz, "
    "n_rows bigint, n_no_amount bigint",
    lambda slots_df: latest_per_key(slots_df, ["cut_comuna", "slot"], ["n_rows"]),
    sorted_by="cut_comuna",
)


class DeliverySessionStream:
    """Maintains each commune's sessions: sequences of declarations with no gap longer than ``session_gap``.

    The stream aggregates rows into tumbling windows (slots) of that duration, so a slot never spans two sessions and
    each session is a sequence of slots. This distributes a high-volume commune over many tasks, lets a micro-batch
    write only the slots it updates, and makes a late row that merges two sessions just one more slot. Spark's session
    windows would send a whole commune to one task and, unless late rows are dropped, rewrite all sessions every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        session_gap: timedelta = timedelta(minutes=30),
    ):
        self._log = CompactedLog(spark, path, slots=_SLOTS)
        self._checkpoint = f"{path}/checkpoint"
        self._max_pause = session_gap

    def writer(
        self, declarations_df: DataFrame, max_lateness: str | None = None
    ) -> DataStreamWriter:
        """Build the writer for a stream of raw declarations. ``max_lateness``, if given, bounds the state size."""
        events_df = declarations_df.select(
            *VERSION_KEY,
            whole_number(col("id_comuna")).alias("cut_comuna"),
            comma_number(col("cantidad_toneladas")).isNull().alias("no_amount"),
        )
        slots_df = (
            deduplicate_events(
                events_df.filter(col("cut_comuna").isNotNull()),
                "record_id",
                "received_at",
                max_lateness,
            )
            .groupBy(
                "cut_comuna",
                window("event_time", f"{self._max_pause.total_seconds()} seconds"),
            )
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                count("*").alias("n_rows"),
                count_if("no_amount").alias("n_no_amount"),
            )
            .withColumn("slot", window_start())
            .drop("window")
        )
        return (
            slots_df.writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _batch_id: self._log.append(slots=batch_df))
            .option("checkpointLocation", self._checkpoint)
        )

    def read(self) -> DataFrame:
        """Return one row per session, including open ones. The time range bounds the number of slots per commune."""
        commune_window = Window.partitionBy("cut_comuna").orderBy("slot")
        is_new_session = col("first_at") - lag("last_at").over(commune_window) > lit(
            self._max_pause
        )
        return (
            self._log.read("slots")
            .withColumn("after_pause", is_new_session)
            .withColumn("session_no", count_if("after_pause").over(commune_window))
            .groupBy("cut_comuna", "session_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_no_amount").alias("n_no_amount"),
            )
            .drop("session_no")
        )


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored declarations as a stream and return each commune's sessions, split at gaps over 30 minutes."""
    job = DeliverySessionStream(spark, new_folder_path(spark))
    replay(spark, data_dir, "waste_records", job.writer)
    return job.read()
