"""Upsert new counts into the stored crime history, and export the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    year,
)

from civicframe.functions.numbers import finite
from civicframe.functions.text import MISSING
from civicframe.operators.ordering import add_row_number
from civicframe.operators.sizes import fits_broadcast
from civicframe.plans.crime.reports import (
    get_latest_responses,
    deduplicate_counts,
    explode_monthly_counts,
    repartition_responses,
)
from civicframe.sources.formats import SEMICOLON_CSV
from civicframe.sources.stored import VersionedTable
from civicframe.sources.tables import SCHEMAS, read_table
from civicframe.workspace import (
    Materializer,
    materialize,
    resolve_output_path,
    temporary_tables,
)

_KEY = ["cut_comuna", "fecha", "delito"]
_COLUMNS = [*_KEY, "delito_n"]
# Spark pads part numbers to five digits. Beyond that, file names no longer sort in numeric order.
_MAX_SORTED_FILES = 100_000


class HistoryTable:
    """A versioned crime history table that is partitioned by year and supports upserts."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['crime_history']}, action string, changed_in int"
        self._table = VersionedTable(spark, path, schema, partition=year("fecha"))

    def create_if_absent(self, history: DataFrame) -> None:
        """Initialize the table from ``history`` if it has no commits yet."""
        if not self._table.n_commits():
            self._table.overwrite(
                history.withColumns({"action": lit("kept"), "changed_in": lit(1)})
            )

    def merge(self, counts: DataFrame) -> None:
        """Upsert ``counts`` by commune, month and offence, replacing all matching rows. Input keys must be unique."""
        version = self._table.n_commits() + 1
        with temporary_tables() as materializer:
            self._table.merge(
                counts.select(*_COLUMNS),
                lambda target, source: _upsert_counts(
                    target, source, version, materializer
                ),
            )

    def read(self) -> DataFrame:
        """Return all rows with their ``action`` in the latest merge: ``inserted``, ``updated`` or ``kept``."""
        action = when(
            col("changed_in") == self._table.n_commits(), col("action")
        ).otherwise("kept")
        return self._table.read().select(*_COLUMNS, action.alias("action"))


def _upsert_counts(
    target: DataFrame, source: DataFrame, version: int, materializer: Materializer
) -> DataFrame:
    """Upsert ``source`` into ``target``. The key lookup shuffles each source row once, unless its month is new."""
    # Safe to broadcast: the number of distinct dates is bounded.
    target_months = broadcast(materializer(target.select("fecha").distinct()))
    target_keys = target.select(*_KEY, lit("updated").alias("action")).distinct()
    existing_month_rows = materializer(
        source.join(target_months, "fecha", "left_semi").join(
            _prevent_broadcast(target_keys), _KEY, "left"
        )
    )
    new_month_rows = source.join(target_months, "fecha", "left_anti")
    changed = existing_month_rows.unionByName(
        new_month_rows, allowMissingColumns=True
    ).fillna({"action": "inserted"})
    unchanged = target.join(
        _prevent_broadcast(existing_month_rows.filter(col("action") == "updated")),
        _KEY,
        "left_anti",
    )
    return unchanged.unionByName(changed.withColumn("changed_in", lit(version)))


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if ``df`` is too large to broadcast.

    Counts compress so well that Spark, estimating from file size, would otherwise broadcast millions of rows.
    """
    return df if fits_broadcast(df) else df.hint("merge")


def export_sorted(history: DataFrame, path: str) -> None:
    """Write semicolon-delimited CSV sorted by commune, date, offence and count, with nulls last.

    Reading the files in name order gives the global sort order.
    """
    df = history.select(
        *_KEY,
        finite(col("delito_n")).alias("delito_n"),
        spark_partition_id().alias("origin"),
    )
    # The last sort key is a salt that spreads long runs of duplicate rows across tasks. These runs compress to almost
    # nothing, so set the partition count explicitly to stop Spark from coalescing the partitions again.
    sort_keys = [*map(asc_nulls_last, _COLUMNS), "origin"]
    n_files = min(
        int(history.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SORTED_FILES,
    )
    SEMICOLON_CSV.write(
        df.repartitionByRange(n_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin"),
        path,
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`export_sorted`, adding ``row_no``, the row number across all files."""
    records = SEMICOLON_CSV.read(spark, path, SCHEMAS["crime_history"])
    # Each file is read by a single task, so its records get consecutive IDs. Materialize them to keep the IDs stable.
    with_ids = records.select(
        "*", "_metadata.file_name", monotonically_increasing_id().alias("id")
    )
    numbered = add_row_number(materialize(with_ids), [], "file_name", "id", "row_no")
    # The offence is never null, so NA in that column is a literal label.
    return numbered.select("row_no", *_COLUMNS).fillna({"delito": MISSING})


def crime_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert counts from the latest reports into a stored copy of the crime history, and return that table."""
    table = HistoryTable(spark, resolve_output_path(spark, output_dir, "crime/history"))
    table.create_if_absent(read_table(spark, data_dir, "crime_history"))
    responses = get_latest_responses(read_table(spark, data_dir, "crime_reports"))
    table.merge(
        deduplicate_counts(explode_monthly_counts(repartition_responses(responses)))
    )
    return table.read()


def crime_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the crime history as sorted, semicolon-delimited CSV with decimal commas, and read it back."""
    path = resolve_output_path(spark, output_dir, "crime/export")
    export_sorted(read_table(spark, data_dir, "crime_history"), path)
    return read_export(spark, path)
