"""Version history (SCD Type 2) of the commune list, built from dated amendments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, struct, to_date

from civicframe.operators.latest import latest_per_key
from civicframe.plans.communes.directory import ATTRIBUTE_COLUMNS
from civicframe.sources.commune_lists import COLUMNS, check_and_parse_records
from civicframe.sources.tables import read_files


def versions(records: DataFrame) -> DataFrame:
    """Return one row per version of each code's name and region. ``valid_to`` is exclusive, and null for the latest."""
    with_code = records.filter(col("cut_comuna").isNotNull())
    # Deduplicate to one row per code and day, which bounds the window size however often a code is listed.
    daily = latest_per_key(
        with_code, ["cut_comuna", "issued_on"], ["file_name", "record_no"]
    )
    window = Window.partitionBy("cut_comuna").orderBy("issued_on")
    attributes = struct(*ATTRIBUTE_COLUMNS)
    changes = daily.withColumn(
        "changed", ~attributes.eqNullSafe(lag(attributes).over(window))
    ).filter("changed")
    return changes.select(
        "cut_comuna",
        col("issued_on").alias("valid_from"),
        lead("issued_on").over(window).alias("valid_to"),
        *ATTRIBUTE_COLUMNS,
    )


def commune_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the commune amendment files into typed records. Files in a directory are dated by modification time."""
    files = read_files(spark, data_dir, "commune_files")
    dated_files = (
        files
        if "issued_on" in files.columns
        else files.withColumn("issued_on", to_date("modified_at"))
    )
    return check_and_parse_records(dated_files).select(
        "file_name", "record_no", "issued_on", *COLUMNS
    )


def commune_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and region history of each commune code, with validity periods."""
    return versions(commune_file_scan(spark, data_dir))
