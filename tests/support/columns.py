"""Helpers for evaluating a column expression on a list of values."""

from hypothesis import HealthCheck, settings
from pyspark.sql.functions import col

# Each example runs a Spark job over a whole list of generated values, so a few examples give enough coverage.
fast_hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def apply_column_function(spark, function, values, value_type="string"):
    """Apply ``function`` to each value and return the results in input order."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {value_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, cases, value_type="string"):
    """Assert that ``function`` maps each key of ``cases`` to its value."""
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, value_type)))
        == cases
    )
