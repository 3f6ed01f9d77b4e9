"""Data quality checks on the stored reports, for issues that the crime job would silently accept."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnull,
    last,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from civicframe.functions.arrays import int_array, skip
from civicframe.functions.months import MONTH_NUMBERS, month_number
from civicframe.functions.numbers import plain_number
from civicframe.operators.documents import crosstab_header, crosstab_rows, unpivot_rows
from civicframe.operators.lookup import join_dimension
from civicframe.operators.ordering import number_rows
from civicframe.plans.crime.presets import (
    HARVESTED_PRESET,
    expand_presets,
    read_presets,
)
from civicframe.plans.crime.reports import (
    FETCH_ORDER,
    REPORT_KEY,
    SUBTOTAL_LABELS,
    get_latest_responses,
    explode_monthly_counts,
    report_sort_key,
    repartition_responses,
    parse_usable_responses,
)
from civicframe.sources.tables import read_table
from civicframe.workspace import materialize

_SUBTOTAL_TOLERANCE = 0.0001


def summarise_layouts(responses: DataFrame) -> DataFrame:
    """Return one row per year and distinct header, with its response count and missing months."""
    layouts = responses.select(
        "fetch_id",
        *REPORT_KEY,
        crosstab_header(col("crosstab")).alias("meses"),
        (array_size("crosstab") - 1).alias("n_rows"),
    )
    months = transform("meses", month_number)
    return (
        layouts.distinct()
        .groupBy("anio", "meses")
        .agg(
            count("*").alias("n_responses"),
            count_distinct("cut_comuna").alias("n_communes"),
            F.min("fetch_id").alias("first_fetch_id"),
            F.min("n_rows").alias("min_rows"),
            F.max("n_rows").alias("max_rows"),
        )
        .withColumn("n_unknown", array_size(F.filter(months, isnull)))
        .withColumn("missing_months", array_except(int_array(MONTH_NUMBERS), months))
    )


def find_label_mismatches(
    responses: DataFrame, expanded_presets: DataFrame
) -> DataFrame:
    """Find labels whose count in a response differs from the count expected for its ``preset``.

    A label is expected once if it is requested as a group, and once more if it is requested as an offence.
    """
    distinct_labels = expanded_presets.select("preset", "label", "kind").distinct()
    expected_labels = materialize(
        distinct_labels.groupBy("preset").agg(collect_list("label").alias("expected"))
    )
    actual_labels = transform(skip(col("crosstab"), 1), lambda cells: get(cells, 0))
    labels_by_side = posexplode(array("expected", actual_labels)).alias(
        "side", "labels"
    )
    is_expected = col("side") == 0
    return (
        join_dimension(responses, expected_labels, "preset")
        .select(*REPORT_KEY, labels_by_side)
        .withColumn("label", explode("labels"))
        .filter(col("label").isNotNull())
        .groupBy(*REPORT_KEY, "label")
        .agg(
            count_if(is_expected).cast("int").alias("n_expected"),
            count_if(~is_expected).cast("int").alias("n_found"),
        )
        .filter(col("n_expected") != col("n_found"))
    )


def find_subtotal_mismatches(responses: DataFrame, groups: DataFrame) -> DataFrame:
    """Find subtotals that differ from the sum of their detail rows. Expects one response per commune and year.

    Detail rows follow their subtotal and end before the next subtotal or row whose ``label`` is in ``groups``.
    """
    group_labels = materialize(
        groups.select("label", lit(True).alias("is_group")).distinct()
    )
    is_section_start = col("label").isin(*SUBTOTAL_LABELS) | col("is_group")
    report_window = Window.partitionBy(*REPORT_KEY).orderBy("row_pos")
    section = last(
        when(is_section_start, struct("row_pos", "label")), ignorenulls=True
    ).over(report_window)
    rows = join_dimension(
        crosstab_rows(repartition_responses(responses)), group_labels, "label"
    ).withColumn("section", section)
    cells = unpivot_rows(
        rows.filter(col("section.label").isin(*SUBTOTAL_LABELS))
    ).select(
        *REPORT_KEY,
        col("section.row_pos").alias("row_pos"),
        "col_pos",
        col("section.label").alias("grupo"),
        col("heading").alias("mes"),
        (col("row_pos") > col("section.row_pos")).alias("is_member"),
        plain_number(col("value")).alias("figure"),
    )
    is_detail = col("is_member")
    cell_value = col("figure")
    return (
        cells.groupBy(*REPORT_KEY, "row_pos", "col_pos", "grupo", "mes")
        .agg(
            F.max(when(~is_detail, cell_value)).alias("stated"),
            coalesce(F.sum(when(is_detail, cell_value)), lit(0.0)).alias("summed"),
            count_if(is_detail & cell_value.isNull()).cast("int").alias("n_unread"),
        )
        .filter(F.abs(col("stated") - col("summed")) > _SUBTOTAL_TOLERANCE)
    )


def find_revisions(reports: DataFrame) -> DataFrame:
    """Find counts that changed between consecutive usable responses for the same commune and year.

    The data can be heavily skewed towards one commune-year, so the previous response is found with distributed row
    numbering and a self-join rather than a window partitioned by commune-year.
    """
    refetch_flags = reports.groupBy(*REPORT_KEY).agg(
        (F.min("fetch_id") < F.max("fetch_id")).alias("again")
    )
    candidates = join_dimension(
        reports, refetch_flags.filter("again").drop("again"), *REPORT_KEY, how="inner"
    )
    numbered = number_rows(
        parse_usable_responses(candidates).dropDuplicates(["fetch_id"]),
        REPORT_KEY,
        FETCH_ORDER,
        "place",
    )
    previous_responses = numbered.select(
        *REPORT_KEY,
        (col("place") + 1).alias("place"),
        col("fetch_id").alias("previous_fetch_id"),
        col("crosstab").alias("previous"),
    )
    changed = numbered.join(
        previous_responses.hint("merge"), [*REPORT_KEY, "place"]
    ).filter(col("crosstab") != col("previous"))

    revision_key = [*REPORT_KEY, "place", "fetch_id", "previous_fetch_id"]
    crosstab_by_side = posexplode(array("previous", "crosstab")).alias(
        "side", "crosstab"
    )
    versions = repartition_responses(changed, revision_key).select(
        *revision_key, crosstab_by_side
    )
    old_n, new_n = (
        min_by(
            "delito_n",
            when(
                (col("side") == side) & col("delito_n").isNotNull(), report_sort_key()
            ),
        )
        for side in (0, 1)
    )
    return (
        explode_monthly_counts(versions)
        .filter(col("fecha").isNotNull())
        .groupBy(*revision_key, "fecha", "delito")
        .agg(old_n.alias("old_n"), new_n.alias("new_n"))
        .filter(col("old_n") != col("new_n"))
        .select(
            "fetch_id",
            "fecha",
            "delito",
            "cut_comuna",
            "previous_fetch_id",
            "old_n",
            "new_n",
        )
    )


def report_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise layout drift in the crime reports: each year's distinct headers and their missing months."""
    return summarise_layouts(
        parse_usable_responses(read_table(spark, data_dir, "crime_reports"))
    )


def report_label_check(
    spark: SparkSession, data_dir: str, preset: str = HARVESTED_PRESET
) -> DataFrame:
    """Find missing, duplicate or unexpected offence rows in each current report, given the requested preset."""
    expanded_presets = expand_presets(read_presets(spark, data_dir, [preset]))
    responses = get_latest_responses(read_table(spark, data_dir, "crime_reports"))
    # Use explode so the preset name stays a join key; constant folding would remove a plain literal.
    return find_label_mismatches(
        responses.withColumn("preset", explode(lit([preset]))), expanded_presets
    )


def report_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subtotals in the current reports that do not match the sum of their offence rows."""
    groups = expand_presets(read_presets(spark, data_dir, names=None)).filter(
        col("kind") == "grupos"
    )
    return find_subtotal_mismatches(
        get_latest_responses(read_table(spark, data_dir, "crime_reports")), groups
    )


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly counts that the source revised between consecutive fetches of the same report."""
    return find_revisions(read_table(spark, data_dir, "crime_reports"))
