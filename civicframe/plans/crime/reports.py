"""Parse stored HTML crime reports into crosstabs, and unpivot the crosstabs into monthly counts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    shiftleft,
    spark_partition_id,
    transform,
    try_element_at,
    when,
)

from civicframe.functions.months import month_number, month_start
from civicframe.functions.numbers import plain_number
from civicframe.operators.columns import columns_except
from civicframe.operators.documents import (
    crosstab_header,
    crosstab_rows,
    read_crosstabs,
    table_cells,
    unpivot_rows,
)
from civicframe.operators.latest import latest_per_key
from civicframe.operators.lookup import join_dimension
from civicframe.operators.sizes import estimate_task_count
from civicframe.sources.tables import read_table, read_tables
from civicframe.workspace import materialize

REPORT_KEY = ["cut_comuna", "anio"]
FETCH_ORDER = ["fetched_at", "fetch_id"]
# Labels of report rows that are subtotals of other rows.
SUBTOTAL_LABELS = ("Delitos de mayor connotación social", "Incivilidades")
# Approximate ratio of a report's in-memory size as fact rows to its size on disk.
FACT_EXPANSION_FACTOR = 50
# The same ratio for a report held as HTML or as a crosstab.
_RESPONSE_EXPANSION_FACTOR = 12
# Skew threshold: the maximum responses per commune-year to shuffle to one task without deduplicating first.
_MAX_FETCHES = 500


@dataclass(frozen=True)
class ReportLayout:
    """Location and parsing options for a report's offence-by-month table."""

    table_no: int = 1
    header_row: int = 2
    subtotal_labels: tuple[str, ...] = SUBTOTAL_LABELS
    read_figure: Callable[[Column], Column] = plain_number


DEFAULT_LAYOUT = ReportLayout()


def parse_usable_responses(
    reports: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Replace ``html`` with the parsed ``crosstab``. Responses that have none are dropped without raising an error."""
    return read_crosstabs(reports, layout.table_no, layout.header_row).filter(
        col("crosstab").isNotNull()
    )


def get_latest_responses(
    reports: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the latest usable response for each commune and year.

    This requires a sort. Large tables are repartitioned first, because their scan tasks decompress more data than
    one task can sort.
    """
    n_partitions = estimate_task_count(reports, _RESPONSE_EXPANSION_FACTOR)
    if not n_partitions:
        return _keep_latest_fetch(parse_usable_responses(reports, layout))
    return _keep_latest_fetch(
        _get_candidate_responses(reports, layout).repartition(n_partitions, *REPORT_KEY)
    )


def _keep_latest_fetch(responses: DataFrame) -> DataFrame:
    return latest_per_key(responses, REPORT_KEY, FETCH_ORDER)


def _get_candidate_responses(reports: DataFrame, layout: ReportLayout) -> DataFrame:
    """Return the usable responses, keeping only the latest for skewed keys that have too many for one task."""
    skew_flags = reports.groupBy(*REPORT_KEY).agg(
        (count("*") > _MAX_FETCHES).alias("is_crowded")
    )
    skewed_keys = materialize(skew_flags.filter("is_crowded"))
    if skewed_keys.isEmpty():
        return parse_usable_responses(reports, layout)
    flagged = join_dimension(
        reports, skewed_keys, *REPORT_KEY, null_safe=True, hashed=True
    )
    non_skewed = parse_usable_responses(
        flagged.filter(col("is_crowded").isNull()), layout
    )
    skewed = parse_usable_responses(
        repartition_fetches(flagged.filter("is_crowded")), layout
    )
    return non_skewed.unionByName(_keep_latest_fetch(skewed)).drop("is_crowded")


def repartition_fetches(reports: DataFrame) -> DataFrame:
    """Range-partition raw responses by commune and year so that each partition fits in memory.

    One commune-year may span several partitions, as may duplicates of one fetch. Small tables are returned unchanged.
    """
    n_partitions = estimate_task_count(reports, _RESPONSE_EXPANSION_FACTOR)
    range_keys = [*REPORT_KEY, *FETCH_ORDER, spark_partition_id()]
    return (
        reports.repartitionByRange(n_partitions, *range_keys)
        if n_partitions
        else reports
    )


def repartition_responses(
    responses: DataFrame, key: Sequence[str] = tuple(REPORT_KEY)
) -> DataFrame:
    """Hash-partition responses by their unique ``key`` so that each partition's facts fit in memory.

    Grouping the facts within ``key`` then needs no further shuffle. Small tables are returned unchanged.
    """
    n_partitions = estimate_task_count(responses, FACT_EXPANSION_FACTOR)
    return responses.repartition(n_partitions, *key) if n_partitions else responses


def parse_column_dates() -> Column:
    """Return the date of each value column in ``crosstab``, or null where the header is not a month name."""
    header = crosstab_header(col("crosstab"))
    return transform(
        header, lambda label: month_start(col("anio"), month_number(label))
    )


def explode_monthly_counts(
    responses: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Explode ``crosstab`` into one fact per offence row and column, excluding subtotals.

    Each fact has ``row_pos``, ``col_pos``, ``fecha``, ``delito`` and ``delito_n``. Non-month columns give null dates
    and unparseable values give null counts. These facts are kept, as are duplicate labels.
    """
    rows = crosstab_rows(responses.withColumn("dates", parse_column_dates()))
    offences = rows.filter(
        col("label").isNotNull() & ~col("label").isin(*layout.subtotal_labels)
    )
    return unpivot_rows(offences).select(
        *columns_except(responses, "crosstab"),
        "row_pos",
        "col_pos",
        try_element_at("dates", "col_pos").alias("fecha"),
        col("label").alias("delito"),
        layout.read_figure(col("value")).alias("delito_n"),
    )


def report_sort_key() -> Column:
    """Return a bigint sort key that orders a response's facts by row, then column."""
    return shiftleft(col("row_pos").cast("bigint"), 32) + col("col_pos")


def deduplicate_counts(facts: DataFrame) -> DataFrame:
    """Keep the first non-null count in report order for each commune, month and offence, dropping undated facts.

    A label can appear as both a group and an offence, and must not be double-counted.
    """
    dated_facts = facts.filter(col("fecha").isNotNull())
    first_count = min_by(
        "delito_n", when(col("delito_n").isNotNull(), report_sort_key())
    )
    return (
        dated_facts.groupBy(*REPORT_KEY, "fecha", "delito")
        .agg(first_count.alias("delito_n"))
        .dropna(subset="delito_n")
    )


def unpivot_reports_by_name(reports: DataFrame, communes: DataFrame) -> DataFrame:
    """Unpivot reports into one string value per cell, joining commune code and region on the exact commune name."""
    enriched = join_dimension(
        parse_usable_responses(reports),
        communes.select("comuna", "cut_comuna", "region", "cut_region"),
        "comuna",
    )
    return unpivot_rows(crosstab_rows(enriched)).select(
        col("label").alias("delitos"),
        col("heading").alias("mes"),
        col("value").alias("cifra"),
        "anio",
        "comuna",
        "cut_comuna",
        "region",
        "cut_region",
    )


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every HTML table in the stored responses into a rectangular grid, returning one row per cell."""
    return table_cells(
        read_table(spark, data_dir, "crime_reports").select("fetch_id", "html")
    )


def report_crosstab(
    spark: SparkSession, data_dir: str, table_no: int = 1, header_row: int = 2
) -> DataFrame:
    """Parse each stored response into an offence-by-month crosstab, using its month row as the header."""
    reports = read_table(spark, data_dir, "crime_reports").select(
        "fetch_id", *REPORT_KEY, "html"
    )
    rows = crosstab_rows(read_crosstabs(reports, table_no, header_row))
    return rows.withColumnsRenamed(
        {"label": "delitos", "header": "meses", "values": "cifras"}
    )


def report_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports fetched by commune name as long-format text, enriched with commune code and region."""
    return unpivot_reports_by_name(
        *read_tables(spark, data_dir, "named_reports", "communes")
    )
