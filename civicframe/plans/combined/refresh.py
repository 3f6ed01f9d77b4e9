"""Publish the crime, waste and green-area datasets to a single output directory."""

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from civicframe.plans.crime import publish as crime
from civicframe.plans.indicators import green_areas
from civicframe.plans.waste import publish as waste
from civicframe.sources.tables import read_files, read_table, read_tables
from civicframe.workspace import new_folder_path

logger = logging.getLogger(__name__)


def _publish_crime(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    crime.publish(
        *read_tables(spark, data_dir, "crime_reports", "communes"), output_dir
    )
    return {
        "crime": crime.read_published(spark, output_dir).select(
            "cut_comuna", "delito_n"
        )
    }


def _publish_waste(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    files = read_files(spark, data_dir, "waste_files")
    communes = read_table(spark, data_dir, "communes")
    waste.publish(waste.facts(files, communes), output_dir)
    return {
        "waste": waste.read_published(spark, output_dir).select(
            "cut_comuna", "toneladas"
        )
    }


def _publish_green_areas(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    green_areas.publish(read_table(spark, data_dir, "indicator_values"), output_dir)
    panels = {
        name: green_areas.read_panel(spark, output_dir, name)
        for name in green_areas.PANELS
    }
    return {name: panel.select("cut_comuna", "valor") for name, panel in panels.items()}


# Each job publishes its datasets and returns their commune code and measure columns, read back from the output files.
JOBS = {
    "crime": _publish_crime,
    "waste": _publish_waste,
    "green_areas": _publish_green_areas,
}


def refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    jobs: Iterable[str] = tuple(JOBS),
) -> tuple[dict[str, DataFrame], dict[str, Exception]]:
    """Run the jobs concurrently and return the datasets of successful jobs and the exceptions of failed ones.

    A failure does not stop other jobs. A job with a missing input column fails before writing any output.
    """
    wrap = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(wrap(JOBS[name]), spark, data_dir, output_dir)
            for name in dict.fromkeys(jobs)
        }
    datasets, failures = {}, {}
    for name, future in futures.items():
        if error := future.exception():
            logger.error("The %s job failed: %s", name, error)
            failures[name] = error
        else:
            datasets |= future.result()
    return datasets, failures


def summarise_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """Return the row, commune and null-measure counts and the measure total for each dataset from :func:`refresh`."""
    summaries = [
        dataset.toDF("cut_comuna", "measure").agg(
            lit(name).alias("dataset"),
            count("*").alias("n_rows"),
            count_distinct("cut_comuna").alias("n_communes"),
            count_if(col("measure").isNull()).alias("n_null"),
            F.sum("measure").alias("total"),
        )
        for name, dataset in datasets.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def refresh_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the crime, waste and green-area jobs, and summarise the published datasets."""
    datasets, failures = refresh(spark, data_dir, output_dir or new_folder_path(spark))
    if failures:
        raise ExceptionGroup(
            f"These jobs failed: {', '.join(failures)}", list(failures.values())
        )
    return summarise_datasets(datasets)
