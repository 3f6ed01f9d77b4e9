"""Schema validation and column renames that raise clear errors where Spark would silently do nothing."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *names: str) -> list[str]:
    """Return the column names of ``df`` in order, excluding ``names``."""
    return [name for name in df.columns if name not in names]


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "The input"
) -> DataFrame:
    """Return ``df``, or raise :class:`MissingColumnsError` listing every missing column."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{description} lacks the columns {missing}; it has {df.columns}."
        )
    return df


def column_name(df: DataFrame, name_or_position: str | int) -> str:
    """Resolve a name or 1-based position to a column name. Raises if the column does not exist."""
    if name_or_position in df.columns:
        return name_or_position
    if name_or_position in range(1, len(df.columns) + 1):
        return df.columns[name_or_position - 1]
    raise MissingColumnsError(
        f"The input has no column {name_or_position!r}; it has {df.columns}."
    )


def rename_columns(df: DataFrame, mapping: Mapping[str | int, str]) -> DataFrame:
    """Rename columns by name or 1-based position, preserving the other columns and the column order."""
    new_names = {column_name(df, old): new for old, new in mapping.items()}
    return df.toDF(*[new_names.get(name, name) for name in df.columns])
