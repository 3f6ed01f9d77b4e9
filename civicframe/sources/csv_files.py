"""Read semicolon-delimited CSV files with different encodings and headers as one table.

Spark's CSV reader takes one encoding per scan and binds columns by position, so it would silently swap the columns
of a reordered file. Here each file is a row of a file table, and its encoding and header are column values.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    posexplode_outer,
    transform,
)

from civicframe.functions import delimited
from civicframe.functions.text import field_value
from civicframe.operators.bounded import collect_bounded
from civicframe.operators.columns import columns_except
from civicframe.operators.sizes import estimated_bytes
from civicframe.sources.raw_files import get_metadata_columns, is_split, open_files

RECORDS_PER_BLOCK = 2000
_MAX_COLUMNS = 5000
# Spark's size limit for a single value.
_MAX_TEXT_BYTES = 2**31


def split_into_records(
    decoded_df: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Explode the ``text`` of decoded files into one row per record, with ``record_no`` and ``fields``.

    The header is record 0, and an empty file yields one row with a null ``record_no``. File sizes are heavily skewed,
    so the task that reads a file only splits it into blocks, which are repartitioned for parsing. The shuffle is
    skipped when no file can cause a straggler: if the files were read in splits, or if the input per core exceeds
    the maximum text size.
    """
    passthrough_cols = columns_except(decoded_df, "text", "n_earlier")
    exploded_blocks = posexplode_outer(
        delimited.split_blocks(col("text"), records_per_block)
    )
    blocks_df = decoded_df.select(
        *passthrough_cols, "n_earlier", exploded_blocks.alias("block_no", "block")
    ).withColumn("n_earlier", col("n_earlier") + col("block_no") * records_per_block)
    n_cores = decoded_df.sparkSession.sparkContext.defaultParallelism
    if (
        not is_split(decoded_df)
        and estimated_bytes(decoded_df) < n_cores * _MAX_TEXT_BYTES
    ):
        blocks_df = blocks_df.repartition("file_name", "n_earlier")
    exploded_records = posexplode_outer(
        transform(delimited.split_records(col("block")), delimited.split_fields)
    )
    records_df = blocks_df.select(
        *passthrough_cols, "n_earlier", exploded_records.alias("place", "fields")
    )
    return records_df.select(
        *passthrough_cols,
        (col("n_earlier") + col("place")).alias("record_no"),
        "fields"
    )


def scan_by_name(
    files_df: DataFrame,
    column_mapping: Mapping[str, str],
    records_per_block: int = RECORDS_PER_BLOCK,
) -> DataFrame:
    """Return one row of string columns per data record, unioning the files by column name.

    ``column_mapping`` maps header names to output names. Missing columns, missing trailing fields, empty fields and
    ``NA`` become null. If a header has duplicate names, the first occurrence is used.
    """
    positions = array(
        *[array_position("header", name).cast("int") for name in column_mapping]
    )
    records_df = split_into_records(
        open_files(files_df).withColumn("positions", positions), records_per_block
    )
    return select_fields(
        records_df, get_metadata_columns(files_df), list(column_mapping.values())
    )


def select_fields(
    records_df: DataFrame, passthrough_cols: list[str], output_cols: list[str]
) -> DataFrame:
    """Select each data record's fields at ``positions`` (1-based; 0 or null if missing) as ``output_cols``."""
    values = [
        field_value(get("fields", get("positions", index) - 1))
        for index in range(len(output_cols))
    ]
    return (
        records_df.filter(col("record_no") > 0)
        .select(*passthrough_cols, "record_no", *values)
        .toDF(*passthrough_cols, "record_no", *output_cols)
    )


def build_column_mapping(
    files_df: DataFrame, renames: Mapping[str, str]
) -> dict[str, str]:
    """Build the mapping for :func:`scan_by_name`: ``renames``, followed by every other name in any file's header.

    Spark column names are case-insensitive, so name collisions are resolved by appending underscores.
    """
    names_df = (
        open_files(files_df)
        .select(explode_outer("header").alias("name"))
        .filter(col("name") != "")
        .distinct()
    )
    header_names = sorted(
        row.name
        for row in collect_bounded(names_df, _MAX_COLUMNS, "distinct column names")
    )
    column_mapping = dict(renames)
    used_names = {
        name.lower()
        for name in (*get_metadata_columns(files_df), "record_no", *renames.values())
    }
    for name in (name for name in header_names if name not in renames):
        column_mapping[name] = name
        while column_mapping[name].lower() in used_names:
            column_mapping[name] += "_"
        used_names.add(column_mapping[name].lower())
    return column_mapping


def find_missing_columns(header: Column, required_cols: list[str]) -> Column:
    """Return the ``required_cols`` that are missing from the header, or all of them for an empty file."""
    return coalesce(array_except(lit(required_cols), header), lit(required_cols))
