"""The input tables: one Parquet file or folder per table, named ``<table>.parquet`` inside a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from pyspark.sql.types import StructType

from civicframe.operators.columns import require_columns
from civicframe.sources.commune_lists import read_commune_list
from civicframe.sources.filesystem import Folder
from civicframe.sources.raw_files import read_folder
from civicframe.workspace import materialize

_STORED_MARKUP_PER_TASK = 256 * 2**10
_OFFENCE_LIST = "array<struct<code: int, label: string>>"

SCHEMAS = {
    "communes": "cut_comuna bigint, comuna string, cut_region bigint, region string",
    "commune_files": "file_name string, issued_on date, content string",
    "request_presets": f"preset string, fragment int, grupos {_OFFENCE_LIST}, delitos {_OFFENCE_LIST}",
    "crime_reports": "fetch_id bigint, cut_comuna bigint, anio int, fetched_at timestamp_ntz, html string",
    "named_reports": "comuna string, anio int, html string",
    "crime_history": "cut_comuna bigint, fecha date, delito string, delito_n double",
    "portal_pages": "url string, fetched_at timestamp_ntz, html string",
    "waste_files": "file_name string, modified_at timestamp_ntz, content binary",
    "waste_records": (
        "record_id bigint, received_at timestamp_ntz, anio string, id_comuna string, comuna string, "
        "id_establecimiento bigint, residuo string, cantidad_toneladas string, tratamiento_nivel_1 string, "
        "tratamiento_nivel_3 string, observacion string"
    ),
    "indicator_values": (
        "variable_id bigint, code bigint, municipality string, year int, value double, extracted_at timestamp_ntz"
    ),
    "indicator_catalogue": "variable_id bigint, category_id bigint, variable_name string, unit string",
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in the data folder."""
    return Folder(spark, data_dir).has(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema, failing fast if a declared column is missing.

    The commune list may also be provided as ``communes.csv``.
    """
    if (
        name == "communes"
        and not has_table(spark, data_dir, name)
        and Folder(spark, data_dir).has("communes.csv")
    ):
        return materialize(read_commune_list(spark, f"{data_dir}/communes.csv"))
    path = f"{data_dir}/{name}.parquet"
    df = require_columns(
        spark.read.parquet(path),
        StructType.fromDDL(SCHEMAS[name]).names,
        f"Table {name}",
    )
    return _repartition_documents(df, path) if "html" in df.columns else df


def _repartition_documents(df: DataFrame, path: str) -> DataFrame:
    """Repartition HTML tables that are too small for Spark to split but slow to parse. Large tables are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(df.rdd.getNumPartitions(), 1)
    if 2 * n_partitions > n_cores:
        return df
    n_tasks = min(
        Folder(df.sparkSession, path).n_bytes() // _STORED_MARKUP_PER_TASK, n_cores
    )
    return df.repartition(n_tasks) if n_tasks >= 2 * n_partitions else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return a file table with ``n_bytes`` from the subfolder ``<name>`` if it exists, otherwise from the table."""
    if name in Folder(spark, data_dir).names():
        return read_folder(spark, f"{data_dir}/{name}")
    return read_table(spark, data_dir, name).withColumn(
        "n_bytes", octet_length("content").cast("bigint")
    )
