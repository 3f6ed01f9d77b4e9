"""Build and publish the waste fact table: file records that are typed, classified and joined to their communes."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StringType, StructType

from civicframe.functions.rules import LabelRule
from civicframe.operators.columns import rename_columns
from civicframe.operators.lookup import join_dimension
from civicframe.plans.communes.directory import filter_named_communes
from civicframe.plans.waste.cleaning import RAW_FIELDS, clean_records
from civicframe.plans.waste.files import select_data_files, read_file_records
from civicframe.plans.waste.treatments import RECOVERY_RULE
from civicframe.sources.formats import COMMA_CSV
from civicframe.sources.stored import LedgeredTable
from civicframe.sources.tables import read_files, read_table
from civicframe.workspace import (
    materialize,
    new_folder_path,
    resolve_output_path,
    temporary_copy,
)

_FACTS_DATASET = "waste/facts"
_SCHEMA = (
    "anio int, cut_comuna bigint, tratamiento string, toneladas double, "
    "comuna string, cut_region bigint, region string, tipo_tratamiento string"
)
_WRITTEN_SCHEMA = _SCHEMA.replace("anio", "`año`")


def facts(
    files: DataFrame, communes: DataFrame, rule: LabelRule = RECOVERY_RULE
) -> DataFrame:
    """Build the fact table by inner joining waste file records to named communes on code, without aggregation."""
    records = clean_records(read_file_records(select_data_files(files)), rule)
    return _join_communes(records, communes).select(*StructType.fromDDL(_SCHEMA).names)


def _join_communes(records: DataFrame, communes: DataFrame) -> DataFrame:
    return join_dimension(
        records, filter_named_communes(communes), "cut_comuna", how="inner", hashed=True
    )


def publish(fact_table: DataFrame, output_dir: str) -> None:
    """Overwrite the waste table in ``output_dir`` with :func:`facts` as comma-delimited CSV, with year column ``año``."""
    COMMA_CSV.write(
        rename_columns(fact_table, {"anio": "año"}), f"{output_dir}/{_FACTS_DATASET}"
    )


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the waste table from ``output_dir`` with an explicit schema."""
    return rename_columns(
        COMMA_CSV.read(spark, f"{output_dir}/{_FACTS_DATASET}", _WRITTEN_SCHEMA),
        {"año": "anio"},
    )


def read_published_inferred(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the waste table with schema inference, then widen the inferred types to the expected schema."""
    schema = StructType.fromDDL(_SCHEMA)
    string_columns = tuple(
        field.name for field in schema if field.dataType == StringType()
    )
    inferred = rename_columns(
        COMMA_CSV.read_inferred(
            spark, f"{output_dir}/{_FACTS_DATASET}", string_columns
        ),
        {"año": "anio"},
    )
    return inferred.select(*[col(field.name).cast(field.dataType) for field in schema])


def open_incremental_table(spark: SparkSession, path: str) -> LedgeredTable:
    """Open the table maintained by :func:`load_new_files`: facts with their source file name, plus a file ledger."""
    ledger_schema = "file_name string, run_no int, n_records bigint, n_facts bigint, toneladas double"
    return LedgeredTable(spark, path, f"{_SCHEMA}, file_name string", ledger_schema)


def load_new_files(
    files: DataFrame, communes: DataFrame, path: str, run_no: int
) -> None:
    """Append facts from data files not yet in the ledger, recording them under ``run_no``. No-op if there are none."""
    table = open_incremental_table(files.sparkSession, path)
    new_files = select_data_files(files).join(table.ledger(), "file_name", "left_anti")
    n_new_files, min_modified_at = new_files.agg(
        count("*"), F.min("modified_at")
    ).first()
    if not n_new_files:
        return
    # Unlike the anti join, this filter is pushed down to the scan, which can then skip the content of older files.
    recent_files = new_files.filter(
        col("modified_at") >= _timestamp_literal(min_modified_at or datetime.max)
    )
    loaded_files = new_files.select("file_name", lit(run_no).alias("run_no"))
    with temporary_copy(
        clean_records(read_file_records(recent_files).select("file_name", *RAW_FIELDS))
    ) as records:
        table.append(
            _join_communes(records, communes),
            partial(_build_ledger_entries, loaded_files, records),
        )


def _build_ledger_entries(
    files: DataFrame, records: DataFrame, stored: DataFrame
) -> DataFrame:
    record_counts = records.groupBy("file_name").agg(count("*").alias("n_records"))
    fact_counts = stored.groupBy("file_name").agg(
        count("*").alias("n_facts"), F.sum("toneladas").alias("toneladas")
    )
    entries = files.join(record_counts, "file_name", "left").join(
        fact_counts, "file_name", "left"
    )
    return entries.fillna(0, ["n_records", "n_facts"])


def _timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_files(spark, data_dir, "waste_files"), read_table(
        spark, data_dir, "communes"
    )


def waste_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table of classified tonnage records from the downloaded waste files, and return it."""
    fact_table = materialize(facts(*_read_inputs(spark, data_dir)))
    publish(fact_table, output_dir or new_folder_path(spark))
    return fact_table


def waste_lookup(
    spark: SparkSession,
    data_dir: str,
    commune: str = "Buin",
    year: int = 2015,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the waste table, reload it with schema inference, and filter it to one commune and year."""
    output_dir = output_dir or new_folder_path(spark)
    publish(facts(*_read_inputs(spark, data_dir)), output_dir)
    return read_published_inferred(spark, output_dir).filter(
        (col("comuna") == commune) & (col("anio") == year)
    )


def waste_files_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 5, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Load files downloaded before ``first_run_at``, load the rest in a second run, and return the file ledger."""
    path = resolve_output_path(spark, output_dir, "waste/by_file")
    files, communes = _read_inputs(spark, data_dir)
    load_new_files(
        files.filter(col("modified_at") < _timestamp_literal(first_run_at)),
        communes,
        path,
        run_no=1,
    )
    load_new_files(files, communes, path, run_no=2)
    return open_incremental_table(spark, path).ledger()
