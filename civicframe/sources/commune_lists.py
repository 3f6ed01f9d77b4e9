"""Read the commune list from semicolon-delimited CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from civicframe.functions.numbers import whole_number
from civicframe.operators.bounded import warn_with_values
from civicframe.sources.csv_files import find_missing_columns, scan_by_name
from civicframe.sources.raw_files import open_files, read_folder

logger = logging.getLogger(__name__)

COLUMNS = ["cut_comuna", "comuna", "cut_region", "region"]
_REQUIRED_COLUMNS = ["cut_comuna", "comuna"]


def parse_commune_records(files: DataFrame) -> DataFrame:
    """Parse files into typed rows, resolving columns by name. Unparseable codes become null and their rows are kept."""
    records = scan_by_name(files, {name: name for name in COLUMNS})
    return records.withColumns(
        {name: whole_number(col(name)) for name in ("cut_comuna", "cut_region")}
    )


def find_files_missing_columns(files: DataFrame) -> DataFrame:
    """Return each ``file_name`` missing the commune code or name column, with the missing columns in ``lacking``."""
    missing_columns = find_missing_columns(col("header"), _REQUIRED_COLUMNS)
    return (
        open_files(files)
        .select("file_name", missing_columns.alias("lacking"))
        .filter(array_size("lacking") > 0)
        .distinct()
    )


def read_commune_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the commune list from a CSV file or directory, in the schema expected by downstream jobs."""
    return check_and_parse_records(read_folder(spark, path)).select(*COLUMNS)


def check_and_parse_records(files: DataFrame) -> DataFrame:
    """Warn about files reported by :func:`find_files_missing_columns`, then run :func:`parse_commune_records`."""
    warn_with_values(
        find_files_missing_columns(files).select("file_name"),
        logger,
        "Commune files that lack cut_comuna or comuna",
    )
    return parse_commune_records(files)
