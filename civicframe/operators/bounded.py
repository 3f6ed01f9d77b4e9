"""The two supported ways to collect rows to the driver, both with an enforced row limit."""

import logging

from pyspark.sql import DataFrame, Row

from civicframe.workspace import new_folder_path

_NAMES_PER_WARNING = 20


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect an inherently small table, such as a vocabulary. Raises above ``max_rows`` instead of truncating."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but the input has more."
        )
    return rows


def warn_with_values(df: DataFrame, logger: logging.Logger, message: str) -> None:
    """Log ``message`` with the values of a single-column DataFrame, if it has any.

    Long lists are truncated in the warning and written in full to Parquet, with the path included in the log.
    """
    values = [
        str(row[0])
        for row in df.orderBy(*df.columns).limit(_NAMES_PER_WARNING + 1).collect()
    ]
    if len(values) > _NAMES_PER_WARNING:
        df.write.parquet(folder := new_folder_path(df.sparkSession, "report"))
        logger.warning(
            "%s: %s and more, all listed in %s", message, ", ".join(values[:-1]), folder
        )
    elif values:
        logger.warning("%s: %s", message, ", ".join(values))
