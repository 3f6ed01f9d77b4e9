"""Request presets: named selections of offence groups and offences to include in a report.

A preset table has one row per ``preset`` and ``fragment``. ``grupos`` and ``delitos`` are arrays of (code, label).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, posexplode

from civicframe.sources.tables import SCHEMAS, has_table, read_table

HARVESTED_PRESET = "incivilidades y robos"

# The statistics service's codes for offence groups and offences.
GROUPS = {
    2: "Abusos sexuales y otros delitos sexuales",
    3: "Delitos de mayor connotación social",
    4: "Incivilidades",
    7: "Robo frustrado",
    8: "Violencia intrafamiliar",
}
OFFENCES = {
    4: "Hurtos",
    5: "Lesiones leves",
    6: "Lesiones menos graves, graves o gravísimas",
    7: "Otros robos con fuerza",
    8: "Robo con violencia o intimidación",
    9: "Robo de objetos de o desde vehículo",
    10: "Robo de vehículo motorizado",
    11: "Robo en lugar habitado",
    12: "Robo en lugar no habitado",
    13: "Robo por sorpresa",
    16: "Comercio ambulante o clandestino",
    17: "Consumo alcohol vía pública",
    19: "Desórdenes",
    20: "Ebriedad",
    21: "Otras incivilidades",
    22: "Riña pública",
    23: "Ruidos molestos",
    30: "Robo frustrado",
}

# Default preset fragments as (group codes, offence codes), in request order.
_INCIVILITIES = ((3, 4, 7), (16, 17, 20, 22, 23, 21, 5, 6, 19, 13, 30, 8))
_SEXUAL_OFFENCES = ((2, 8), ())
_ROBBERIES = ((3, 7), (8, 10, 9, 11, 12, 30, 13, 7, 4))
DEFAULT_PRESETS = {
    "incivilidades": [_INCIVILITIES],
    "delitos sexuales": [_SEXUAL_OFFENCES],
    "robos": [_ROBBERIES],
    HARVESTED_PRESET: [_INCIVILITIES, _ROBBERIES],
}


def default_presets(spark: SparkSession) -> DataFrame:
    """Return :data:`DEFAULT_PRESETS` as a preset table."""
    rows = [
        (
            name,
            fragment_no,
            [(code, GROUPS[code]) for code in groups],
            [(code, OFFENCES[code]) for code in offences],
        )
        for name, fragments in DEFAULT_PRESETS.items()
        for fragment_no, (groups, offences) in enumerate(fragments, 1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["request_presets"])


def read_presets(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None
) -> DataFrame:
    """Read the named presets (all if ``None``), falling back to the defaults if ``data_dir`` has no preset table."""
    table_name = "request_presets"
    presets = (
        read_table(spark, data_dir, table_name)
        if has_table(spark, data_dir, table_name)
        else default_presets(spark)
    )
    return presets if names is None else filter_presets(presets, names)


def filter_presets(presets: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the fragments of the named presets. Raise ``ValueError`` if any name is unknown."""
    selected = presets.filter(col("preset").isin(*names))
    if unknown := sorted(
        set(names) - set(selected.agg(collect_set("preset")).first()[0])
    ):
        examples = [
            row.preset
            for row in presets.select("preset").distinct().orderBy("preset").take(10)
        ]
        raise ValueError(f"Unknown presets {unknown}; known ones include {examples}.")
    return selected


def expand_presets(presets: DataFrame) -> DataFrame:
    """Explode presets into one row per listed group or offence.

    The output columns are ``preset``, ``fragment``, ``kind``, ``position``, ``code`` and ``label``.
    """
    unpivoted = presets.unpivot(
        ["preset", "fragment"], ["grupos", "delitos"], "kind", "entries"
    )
    entries = unpivoted.select(
        "preset", "fragment", "kind", posexplode("entries").alias("index", "entry")
    )
    return entries.select(
        "preset", "fragment", "kind", (col("index") + 1).alias("position"), "entry.*"
    )
