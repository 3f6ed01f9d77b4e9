"""Publish the crime fact table: monthly offence counts with commune name and region."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    transform,
)

from civicframe.operators.bounded import collect_bounded, warn_with_values
from civicframe.operators.columns import columns_except
from civicframe.operators.levels import string_levels
from civicframe.operators.lookup import join_dimension
from civicframe.operators.sizes import estimate_task_count
from civicframe.plans.crime.reports import (
    FACT_EXPANSION_FACTOR,
    REPORT_KEY,
    DEFAULT_LAYOUT,
    ReportLayout,
    parse_column_dates,
    get_latest_responses,
    explode_monthly_counts,
)
from civicframe.plans.crime.snapshot import write_snapshot
from civicframe.sources.formats import replace_parquet
from civicframe.sources.stored import LedgeredTable
from civicframe.sources.tables import read_tables
from civicframe.workspace import new_folder_path, resolve_output_path, temporary_copy

logger = logging.getLogger(__name__)

_FACTS_DATASET = "crime/facts"
_FACT_COLUMNS = ["fecha", "cut_comuna", "delito", "delito_n"]
_MAX_YEARS = 100_000


def build_sorted_facts(
    responses: DataFrame, communes: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build the fact table from the given latest responses, sorted by commune, date (nulls last) and report row.

    Facts with unmatched commune codes are kept, with null names. The join and range shuffle run before each report
    is exploded into about 200 facts. Undated facts sort after all years of their commune, so a report that has any
    is duplicated into that range. The partition count is chosen so that each partition's facts sort in memory.
    """
    is_undated = explode(array_distinct(transform(parse_column_dates(), isnull)))
    enriched = join_dimension(
        responses.withColumn("undated", is_undated), communes, "cut_comuna", hashed=True
    )
    range_keys = ["cut_comuna", "undated", "anio"]
    n_partitions = estimate_task_count(responses, FACT_EXPANSION_FACTOR)
    partitioned = (
        enriched.repartitionByRange(n_partitions, *range_keys)
        if n_partitions
        else enriched.repartitionByRange(*range_keys)
    )
    return (
        explode_monthly_counts(partitioned, layout)
        .filter(col("fecha").isNull() == col("undated"))
        .sortWithinPartitions(
            "cut_comuna", asc_nulls_last("fecha"), "anio", "row_pos", "col_pos"
        )
        .select(*_FACT_COLUMNS, *columns_except(communes, "cut_comuna"))
    )


def publish(
    reports: DataFrame,
    communes: DataFrame,
    output_dir: str,
    layout: ReportLayout = DEFAULT_LAYOUT,
) -> None:
    """Overwrite the four Parquet tables in the ``crime`` subdirectory of ``output_dir``.

    ``raw`` archives the responses, ``facts`` is the crime fact table, ``levels`` indexes the values of its string
    columns, and ``unusable`` lists the commune-years that were fetched but have no usable response.
    """
    write_snapshot(reports, f"{output_dir}/crime/raw")
    fetched_keys = reports.select(*REPORT_KEY).distinct()
    with temporary_copy(get_latest_responses(reports, layout)) as responses:
        facts = replace_parquet(
            build_sorted_facts(responses, communes, layout),
            f"{output_dir}/{_FACTS_DATASET}",
        )
        unusable = replace_parquet(
            fetched_keys.join(responses, REPORT_KEY, "left_anti"),
            f"{output_dir}/crime/unusable",
        )
    replace_parquet(string_levels(facts), f"{output_dir}/crime/levels")
    unusable_keys = unusable.select(concat_ws("/", *REPORT_KEY).alias("key"))
    warn_with_values(unusable_keys, logger, "Commune-years without a usable response")


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the crime fact table from ``output_dir`` using its stored schema."""
    return spark.read.parquet(f"{output_dir}/{_FACTS_DATASET}")


def open_yearly_table(spark: SparkSession, path: str) -> LedgeredTable:
    """Open the table written by :func:`build_by_year`: facts with their report year, and a ledger of loaded years."""
    return LedgeredTable(
        spark,
        path,
        schema="fecha date, cut_comuna bigint, delito string, delito_n double, "
        "comuna string, cut_region bigint, region string, anio int",
        ledger_schema="anio int, run_no int, n_reports bigint, n_facts bigint, total double",
    )


def build_by_year(
    reports: DataFrame,
    communes: DataFrame,
    path: str,
    run_no: int,
    last_year: int | None = None,
) -> None:
    """Append report years up to ``last_year`` that are not yet in the ledger. Committed years are never modified.

    Pending reports are parsed once into a temporary table partitioned by year. Each year is then committed
    separately, with ``run_no`` in the ledger, so an interrupted run loses at most one year.
    """
    table = open_yearly_table(reports.sparkSession, path)
    uncommitted = (
        reports.select("anio").distinct().join(table.ledger(), "anio", "left_anti")
    )
    pending = collect_bounded(uncommitted, _MAX_YEARS, "report years")
    years_to_load = sorted(
        row.anio for row in pending if last_year is None or row.anio <= last_year
    )
    responses = join_dimension(
        get_latest_responses(reports.filter(col("anio").isin(years_to_load))),
        communes,
        "cut_comuna",
    )
    with temporary_copy(responses, "anio") as by_year:
        n_reports = dict(
            by_year.select(*REPORT_KEY).distinct().groupBy("anio").count().collect()
        )
        for year in years_to_load:
            build_entry = partial(
                _build_ledger_entry,
                anio=year,
                run_no=run_no,
                n_reports=n_reports.get(year, 0),
            )
            table.append(
                explode_monthly_counts(by_year.filter(col("anio") == year)), build_entry
            )


def _build_ledger_entry(facts: DataFrame, **known: int) -> DataFrame:
    totals = facts.agg(count("*").alias("n_facts"), F.sum("delito_n").alias("total"))
    return totals.withColumns({name: lit(value) for name, value in known.items()})


def crime_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table of monthly offence counts per commune from the stored HTML reports, and return it."""
    output_dir = output_dir or new_folder_path(spark)
    publish(*read_tables(spark, data_dir, "crime_reports", "communes"), output_dir)
    return read_published(spark, output_dir)


def crime_lookup(
    spark: SparkSession,
    data_dir: str,
    commune: str = "Estación Central",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the crime fact table, reload it and return the monthly counts for ``commune``, matched by exact name."""
    output_dir = output_dir or new_folder_path(spark)
    reports, communes = read_tables(spark, data_dir, "crime_reports", "communes")
    replace_parquet(
        build_sorted_facts(get_latest_responses(reports), communes),
        f"{output_dir}/{_FACTS_DATASET}",
    )
    return read_published(spark, output_dir).filter(col("comuna") == commune)


def crime_facts_resume(
    spark: SparkSession,
    data_dir: str,
    stop_after: int = 2016,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the crime fact table up to year ``stop_after``, resume in a second run, and return the year ledger."""
    path = resolve_output_path(spark, output_dir, "crime/by_year")
    reports, communes = read_tables(spark, data_dir, "crime_reports", "communes")
    build_by_year(reports, communes, path, run_no=1, last_year=stop_after)
    build_by_year(reports, communes, path, run_no=2)
    return open_yearly_table(spark, path).ledger()
