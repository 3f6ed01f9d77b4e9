"""The streaming file source: a landing folder into which deliveries of Parquet files are moved, one subfolder each."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter

from civicframe.sources.filesystem import Folder
from civicframe.sources.formats import write_parquet
from civicframe.sources.tables import SCHEMAS, read_table
from civicframe.workspace import new_folder_path


def read_inbox(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_bytes_per_trigger: int = 16 * 2**30,
) -> DataFrame:
    """Stream the files that arrive anywhere under ``path``, using the declared schema of an input table.

    A backlog is processed in micro-batches limited by ``max_bytes_per_trigger``.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_trigger
    )
    return reader.parquet(path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    writer_factory: Callable[[DataFrame], DataStreamWriter],
    n_deliveries: int = 3,
) -> None:
    """Replay all rows of a stored table through a streaming job, restarting the job for each delivery.

    Rows are randomly assigned to deliveries, so most of them arrive out of order.
    """
    staging_folder = Folder(spark, new_folder_path(spark, "replay"))
    deliveries_df = read_table(spark, data_dir, table_name).withColumn(
        "delivery", floor(rand(seed=0) * n_deliveries)
    )
    write_parquet(deliveries_df, staging_folder.path, ["delivery"])
    for index, name in enumerate(
        name for name in staging_folder.names() if name.startswith("delivery=")
    ):
        staging_folder.move(name, f"inbox/{index}")
        run_available_now(
            writer_factory(
                read_inbox(spark, f"{staging_folder.path}/inbox", table_name)
            )
        )
