"""Select, read and validate the downloaded waste files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from civicframe.operators.bounded import warn_with_values
from civicframe.operators.lookup import join_dimension
from civicframe.plans.waste.cleaning import RAW_FIELDS
from civicframe.sources.csv_files import (
    build_column_mapping,
    find_missing_columns,
    scan_by_name,
    split_into_records,
)
from civicframe.sources.raw_files import mark_as_empty, open_files
from civicframe.sources.tables import read_files
from civicframe.workspace import materialize

logger = logging.getLogger(__name__)

# The file name substring that identifies municipal waste data, and the header names required by the waste table.
DATA_FILE_MARKER = "gm-sinader"
REQUIRED_COLUMNS = {
    "año": "anio",
    "id_comuna": "id_comuna",
    "cantidad_toneladas": "cantidad_toneladas",
    "tratamiento_nivel_3": "tratamiento_nivel_3",
}
_SCANNED_COLUMNS = {**REQUIRED_COLUMNS, "observación": "observacion"}


def _has_data_file_marker() -> Column:
    return col("file_name").contains(DATA_FILE_MARKER)


def _is_spreadsheet() -> Column:
    return col("file_name").endswith(".xls") | col("file_name").endswith(".xlsx")


def select_data_files(files: DataFrame) -> DataFrame:
    """Select the CSV files that contain waste data. Spreadsheets are skipped with a warning."""
    candidates = files.filter(_has_data_file_marker())
    spreadsheets = candidates.filter(_is_spreadsheet()).select("file_name")
    warn_with_values(
        spreadsheets, logger, "Spreadsheets are not loaded; save them as semicolon CSV"
    )
    return candidates.filter(~_is_spreadsheet())


def read_file_records(
    data_files: DataFrame, with_other_columns: bool = False
) -> DataFrame:
    """Read all data records as strings, optionally including the other source columns under their original names."""
    return scan_by_name(
        data_files,
        (
            build_column_mapping(data_files, _SCANNED_COLUMNS)
            if with_other_columns
            else _SCANNED_COLUMNS
        ),
    )


def profile_files(files: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, if it has a header, its encoding, header, and total and ragged row counts."""
    skip_reason = when(~_has_data_file_marker(), "ignored").when(
        _is_spreadsheet(), "spreadsheet"
    )
    is_data = col("record_no") > 0
    counts = (
        split_into_records(open_files(mark_as_empty(files, skip_reason.isNotNull())))
        .groupBy("file_name", "n_bytes", "encoding", "header")
        .agg(
            count_if(is_data).alias("n_records"),
            count_if(is_data & (array_size("fields") != array_size("header"))).alias(
                "n_ragged"
            ),
        )
    )
    has_header = col("header").isNotNull()
    is_incomplete = (
        array_size(find_missing_columns(col("header"), list(REQUIRED_COLUMNS))) > 0
    )
    return counts.select(
        "file_name",
        "n_bytes",
        skip_reason.when(~has_header, "empty")
        .when(is_incomplete, "incomplete")
        .otherwise("ok")
        .alias("status"),
        *[
            when(has_header, col(name)).alias(name)
            for name in ("encoding", "header", "n_records", "n_ragged")
        ],
    )


def find_duplicate_files(data_files: DataFrame) -> DataFrame:
    """Find files that contain the same records in any order, reporting the earliest in each group as ``original``.

    A file's fingerprint is the sum of its records' SHA-256 digests (truncated to 180 bits). It is order-independent,
    sensitive to duplicate records, and aggregated in parallel without collecting a file's records in one place.
    """
    digest = sha2(to_json(array(*RAW_FIELDS)), 256)
    sums = [
        F.sum(conv(substring("digest", start, 15), 16, 10).cast("decimal(20)"))
        for start in (1, 16, 31)
    ]
    fingerprints = materialize(
        read_file_records(data_files)
        .withColumn("digest", digest)
        .groupBy("file_name", "modified_at")
        .agg(count("*").alias("n_records"), concat_ws(" ", *sums).alias("fingerprint"))
    )
    groups = fingerprints.groupBy("fingerprint", "n_records").agg(
        F.min(struct("modified_at", "file_name"))["file_name"].alias("original"),
        count("*").alias("n_files"),
    )
    duplicates = join_dimension(
        fingerprints,
        groups.filter(col("n_files") > 1),
        "fingerprint",
        "n_records",
        how="inner",
    )
    return duplicates.select("file_name", "original", "n_files", "n_records")


def waste_union_scan(
    spark: SparkSession, data_dir: str, with_other_columns: bool = False
) -> DataFrame:
    """Union all waste files by column name into one table of strings, handling differing encodings and headers."""
    data_files = select_data_files(read_files(spark, data_dir, "waste_files"))
    return read_file_records(data_files, with_other_columns).drop(
        "modified_at", "n_bytes"
    )


def waste_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every downloaded file before loading: selection status, encoding, header and ragged records."""
    return profile_files(read_files(spark, data_dir, "waste_files"))


def waste_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waste files downloaded again under a different name or encoding, which would double-count the tonnage."""
    return find_duplicate_files(
        select_data_files(read_files(spark, data_dir, "waste_files"))
    )
