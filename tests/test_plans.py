"""Tests for the physical plan properties that keep the jobs fast and robust to data skew."""

import random
import re

import pytest

from civicframe.cli import discover_entry_points
from civicframe.plans.crime.publish import build_sorted_facts
from civicframe.plans.crime.reports import get_latest_responses
from civicframe.plans.waste.files import waste_union_scan
from civicframe.sources.tables import read_tables
from tests.support.compare import assert_rows_equal, collect_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan_text):
    return len(re.findall(r"- Exchange ", plan_text))


@pytest.fixture
def plan(spark, data):
    return lambda name: get_physical_plan(
        discover_entry_points()[name](spark, data.path)
    )


@pytest.mark.parametrize(
    "name", ["html_table_cells", "report_crosstab", "report_by_name", "page_links"]
)
def test_extraction_uses_no_shuffle_or_python_udf(plan, name):
    plan_text = plan(name)
    assert count_shuffles(plan_text) == 0 and not re.search(
        "EvalPython|MapInArrow|MapInPandas", plan_text
    )


@pytest.mark.parametrize(
    "name",
    ["report_layouts", "report_label_check", "crime_top_offences", "missing_reports"],
)
def test_each_response_is_parsed_once(plan, name):
    assert plan(name).count("$1$2$3$4") == 1


@pytest.mark.parametrize(
    "name", ["crime_top_offences", "report_subtotal_check", "report_label_check"]
)
def test_per_report_operations_reuse_deduplication_shuffle(plan, name):
    assert count_shuffles(plan(name)) == 1


@pytest.mark.parametrize(
    "name",
    ["crime_top_offences", "recycling_rate", "indicator_gap_fill", "commune_versions"],
)
def test_deduplication_applies_partial_window_group_limit_before_shuffle(plan, name):
    modes = re.findall(r"WindowGroupLimit .*, (Partial|Final)", plan(name))
    assert modes and modes.count("Partial") == modes.count("Final")


def test_facts_are_unpivoted_after_join_and_last_shuffle(spark, data):
    reports_df, communes_df = read_tables(spark, data.path, "crime_reports", "communes")
    plan_text = get_physical_plan(
        build_sorted_facts(get_latest_responses(reports_df), communes_df)
    )
    assert (
        plan_text.rindex("Generate posexplode")
        < plan_text.index("- Exchange ")
        < plan_text.index("Join")
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "recycling_rate",
            "record_id received_at anio id_comuna cantidad_toneladas tratamiento_nivel_3",
        ),
        ("approx_tonnage_quantiles", "residuo cantidad_toneladas"),
        ("unmatched_codes", "id_comuna"),
    ],
)
def test_waste_records_scan_prunes_unused_columns(plan, name, columns):
    [schema] = re.findall(
        r"waste_records\.parquet.*ReadSchema: struct<(.*)>", plan(name)
    )
    assert re.findall(r"(\w+):", schema) == columns.split()


def test_filters_are_pushed_down_to_scan(plan):
    assert "GreaterThanOrEqual(delito_n,0.0)" in plan("crime_trends")
    assert "StringContains(file_name,gm-sinader)" in plan("waste_union_scan")
    assert "StringStartsWith(url," in plan("file_manifest")


def test_html_is_repartitioned_only_when_scan_parallelism_is_low(
    spark, tables, configure
):
    folder = tables.put(
        named_reports=[("Buin", 2020, random.Random(0).randbytes(2**20).hex())]
    )
    assert (
        count_shuffles(get_physical_plan(*read_tables(spark, folder, "named_reports")))
        == 0
    )
    configure({"spark.sql.files.openCostInBytes": "4m"})
    assert (
        count_shuffles(get_physical_plan(*read_tables(spark, folder, "named_reports")))
        == 1
    )


def test_csv_scan_skips_shuffle_when_no_file_can_cause_skew(spark, data, configure):
    shuffled_df = waste_union_scan(spark, data.path)
    assert count_shuffles(get_physical_plan(shuffled_df)) == 1
    # Inflate Spark's size estimate for the table to many terabytes.
    configure({"spark.sql.sources.fileCompressionFactor": "1e10"})
    unshuffled_df = waste_union_scan(spark, data.path)
    assert count_shuffles(get_physical_plan(unshuffled_df)) == 0
    assert_rows_equal(unshuffled_df, collect_rows(shuffled_df))
