"""Output formats: Parquet, and two CSV dialects with a header, ISO dates, doubled quotes and ``NA`` for null."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, replace
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from civicframe.functions.numbers import decimal_text
from civicframe.functions.text import MISSING, field_value
from civicframe.operators.columns import column
from civicframe.workspace import session_setting

MAX_OPEN_FILES = 32


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write ``df`` as Parquet, using concurrent file writers to avoid sorting by partition.

    By default a task would first sort all of its rows by partition, holding them in memory or spilling them. Here it
    falls back to sorting only once it has ``MAX_OPEN_FILES`` files open.
    """
    with session_setting(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    ):
        df.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        ).parquet(path, mode=mode)


def replace_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite all of ``path`` with ``df``, regardless of the session's partition overwrite mode, and read it back."""
    write_parquet(df, path, partition_by, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect. ``decimals`` rounds floating-point columns on write; if unset, they round-trip exactly."""

    separator: str
    decimal_mark: str
    decimals: int | None = None

    @property
    def _options(self) -> dict:
        return {
            "sep": self.separator,
            "header": True,
            "escape": '"',
            "nullValue": MISSING,
        }

    def number_text(self, number: Column) -> Column:
        """Format a floating-point number as a CSV field."""
        return coalesce(
            decimal_text(number, self.decimal_mark, self.decimals), lit(MISSING)
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite ``path`` with UTF-8 part files that preserve the row order of ``df``. Strings are not trimmed."""

        def format_column(field: StructField) -> Column:
            value = column(field.name)
            if isinstance(field.dataType, DecimalType):
                return replace(value.cast("string"), lit("."), lit(self.decimal_mark))
            return (
                self.number_text(value)
                if isinstance(field.dataType, (DoubleType, FloatType))
                else value
            )

        writer = df.select(
            *[format_column(field).alias(field.name) for field in df.schema]
        ).write.options(**self._options)
        writer.csv(
            path,
            mode="overwrite",
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Read files written in this dialect with an explicit schema, leaving strings unchanged."""
        target_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        string_schema = StructType(
            [StructField(field.name, StringType()) for field in target_schema]
        )

        def parse_column(field: StructField) -> Column:
            text = column(field.name)
            if isinstance(field.dataType, (DecimalType, DoubleType, FloatType)):
                text = replace(text, lit(self.decimal_mark), lit("."))
            return text.cast(field.dataType)

        raw_df = spark.read.options(**self._options).csv(
            path, schema=string_schema, multiLine=True, enforceSchema=False
        )
        return raw_df.select(
            *[parse_column(field).alias(field.name) for field in target_schema]
        )

    def read_inferred(
        self, spark: SparkSession, path: str, text_columns: tuple[str, ...] = ()
    ) -> DataFrame:
        """Read files with an inferred schema. Strings are trimmed, and become null if the result is empty or ``NA``.

        ``text_columns`` remain strings even if every value looks numeric, so that ``007`` keeps its leading zeros.
        """
        inferred_schema = (
            spark.read.options(**self._options)
            .csv(path, inferSchema=True, multiLine=True)
            .schema
        )
        fields = [
            (
                StructField(field.name, StringType())
                if field.name in text_columns
                else field
            )
            for field in inferred_schema
        ]
        trimmed_cols = {
            field.name: field_value(column(field.name))
            for field in fields
            if field.dataType == StringType()
        }
        return self.read(spark, path, StructType(fields)).withColumns(trimmed_cols)


COMMA_CSV = CsvFormat(separator=",", decimal_mark=".")
SEMICOLON_CSV = CsvFormat(separator=";", decimal_mark=",")
