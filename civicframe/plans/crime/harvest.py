"""Build crime report request manifests and find missing reports. This module does not send any requests."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    flatten,
    lit,
    nullif,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
)

from civicframe.functions.arrays import int_array
from civicframe.functions.forms import build_form_body, encode_form_pairs
from civicframe.functions.months import MONTH_NAMES, MONTH_NUMBERS
from civicframe.operators.documents import has_crosstab
from civicframe.operators.lookup import join_dimension
from civicframe.plans.crime.presets import (
    HARVESTED_PRESET,
    filter_presets,
    default_presets,
    read_presets,
)
from civicframe.plans.crime.reports import REPORT_KEY
from civicframe.sources.tables import read_table

REPORT_YEARS = range(2010, 2024)
_PRESET_BUCKETS = 8


def build_expected_keys(
    communes: DataFrame, years: Iterable[int] = REPORT_YEARS
) -> DataFrame:
    """Return every combination of distinct non-null commune code and year."""
    codes = (
        communes.select("cut_comuna").filter(col("cut_comuna").isNotNull()).distinct()
    )
    return codes.withColumn("anio", explode(int_array(years)))


def build_requests(
    keys: DataFrame,
    presets: DataFrame | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Build one request per key and preset, adding ``preset``, the form-encoded ``body`` and its ``content_length``.

    ``presets`` defaults to the built-in preset table. ``names`` filters it; an unknown name raises ``ValueError``.
    """
    presets = default_presets(keys.sparkSession) if presets is None else presets
    encoded_presets = _encode_presets(
        presets if names is None else filter_presets(presets, names)
    )

    # The statistics service expects the form fields in this order.
    body = build_form_body(
        encode_form_pairs("medida", [1]),
        encode_form_pairs("tipoVal", [2]),
        encode_form_pairs("anio[]", [col("anio")]),
        encode_form_pairs("trimestre[]", [1, 2, 3, 4]),
        encode_form_pairs("mes[]", MONTH_NUMBERS),
        encode_form_pairs("mes_nombres[]", MONTH_NAMES),
        nullif("selection", lit("")),
        encode_form_pairs("comuna[]", [col("cut_comuna")]),
        encode_form_pairs("seleccion", [2]),
        encode_form_pairs("descarga", ["false"]),
    )
    return (
        join_dimension(
            keys.withColumn("group", explode(int_array(range(_PRESET_BUCKETS)))),
            encoded_presets,
            "group",
            how="inner",
        )
        .select(*keys.columns, "preset", body.alias("body"))
        .withColumn("content_length", octet_length("body"))
    )


def _encode_presets(presets: DataFrame) -> DataFrame:
    """Form-encode each preset once rather than per request, and add the hash bucket ``group`` as a join key."""
    pairs = concat(
        encode_form_pairs("delitos_agrupados[]", col("grupos.code")),
        encode_form_pairs("delitos_agrupados_nombres[]", col("grupos.label")),
        encode_form_pairs("delitos[]", col("delitos.code")),
        encode_form_pairs("delitos_nombres[]", col("delitos.label")),
    )
    sorted_fragments = sort_array(collect_set(struct("fragment", pairs.alias("pairs"))))
    encoded = presets.groupBy("preset").agg(
        build_form_body(flatten(sorted_fragments["pairs"])).alias("selection")
    )
    return encoded.withColumn("group", pmod(F.hash("preset"), lit(_PRESET_BUCKETS)))


def missing(keys: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the ``keys`` that have no usable response, with ``reason``, ``n_attempts`` and ``last_attempt``.

    The reason is ``never_fetched`` if there were no attempts, ``failed`` if none returned HTML, or else ``unusable``.
    """
    outcomes = reports.select(
        *REPORT_KEY,
        "fetch_id",
        "fetched_at",
        col("html").isNotNull().alias("answered"),
        has_crosstab(col("html")).alias("usable"),
    )
    attempts = outcomes.groupBy(*REPORT_KEY).agg(
        count_distinct("fetch_id").alias("n_attempts"),
        F.max("fetched_at").alias("last_attempt"),
        bool_or("answered").alias("answered"),
        bool_or("usable").alias("usable"),
    )
    reason = (
        when(col("answered"), "unusable")
        .when(~col("answered"), "failed")
        .otherwise("never_fetched")
    )
    return (
        keys.join(attempts, REPORT_KEY, "left")
        .fillna({"usable": False, "n_attempts": 0})
        .filter(~col("usable"))
        .select(*REPORT_KEY, reason.alias("reason"), "n_attempts", "last_attempt")
    )


def request_manifest(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = REPORT_YEARS,
    presets: Sequence[str] | None = None,
) -> DataFrame:
    """Return one crime report request, including its body, per commune, year and preset."""
    keys = build_expected_keys(read_table(spark, data_dir, "communes"), years)
    return build_requests(keys, read_presets(spark, data_dir, presets))


def missing_reports(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Return the commune-years still to be fetched after an interrupted or partially failed harvest."""
    keys = build_expected_keys(read_table(spark, data_dir, "communes"), years)
    return missing(keys, read_table(spark, data_dir, "crime_reports"))


def refetch_manifest(
    spark: SparkSession,
    data_dir: str,
    preset: str = HARVESTED_PRESET,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """Return a request, including its body, for each missing commune-year."""
    return build_requests(
        missing_reports(spark, data_dir, years), read_presets(spark, data_dir, [preset])
    )
