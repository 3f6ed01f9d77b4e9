"""Parsing and classification shared by waste files and waste declarations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct, when

from civicframe.functions.numbers import comma_number, whole_number, year_number
from civicframe.functions.rules import LabelRule
from civicframe.functions.text import field_value
from civicframe.operators.columns import columns_except
from civicframe.plans.waste.treatments import RECOVERY, RECOVERY_RULE

COMMUNE_YEAR_KEY = ["cut_comuna", "anio"]
RAW_FIELDS = ["anio", "id_comuna", "cantidad_toneladas", "tratamiento_nivel_3"]


def clean_records(records: DataFrame, rule: LabelRule = RECOVERY_RULE) -> DataFrame:
    """Replace the raw fields with ``anio``, ``cut_comuna``, ``tratamiento``, ``toneladas`` and ``tipo_tratamiento``.

    Unparseable values become null; no record is dropped.
    """
    parsed_fields = struct(
        year_number(col("anio")).alias("anio"),
        whole_number(col("id_comuna")).alias("cut_comuna"),
        field_value(col("tratamiento_nivel_3")).alias("tratamiento"),
        comma_number(col("cantidad_toneladas")).alias("toneladas"),
    )
    # Emit the fields from a generator so that predicate pushdown does not repeat the parsing for every filter.
    parsed = records.select(
        *columns_except(records, *RAW_FIELDS), inline(array(parsed_fields))
    )
    return parsed.withColumn("tipo_tratamiento", rule.classify(col("tratamiento")))


def is_countable() -> Column:
    """Return whether a cleaned record is valid for aggregation: it has a commune, a year and a non-negative amount."""
    return (
        col("cut_comuna").isNotNull()
        & col("anio").isNotNull()
        & (col("toneladas") >= 0)
    )


def compute_yearly_totals(records: DataFrame) -> DataFrame:
    """Aggregate valid records into ``n_records``, ``toneladas`` and ``recovered`` tonnage per commune and year."""
    recovered = when(col("tipo_tratamiento") == RECOVERY, col("toneladas")).otherwise(
        0.0
    )
    return (
        records.filter(is_countable())
        .groupBy(*COMMUNE_YEAR_KEY)
        .agg(
            count("*").alias("n_records"),
            F.sum("toneladas").alias("toneladas"),
            F.sum(recovered).alias("recovered"),
        )
    )
