"""Resolve manually entered commune names to codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from civicframe.functions.text import fold
from civicframe.operators.fuzzy import find_fuzzy_matches
from civicframe.operators.latest import first_per_key
from civicframe.operators.lookup import join_dimension
from civicframe.sources.tables import read_tables
from civicframe.workspace import materialize


def resolve_names(
    names: DataFrame, communes: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each distinct name in a one-column table to the closest commune name after normalising both.

    ``distance`` is the minimum edit distance and ``n_codes`` is the number of codes at that distance. ``cut_comuna``
    is set only if exactly one code matches, so ambiguous names stay unresolved.
    """
    distinct_names = names.toDF("typed_name").dropna().distinct()
    normalised = materialize(
        distinct_names.withColumn("folded", fold(col("typed_name")))
    )
    commune_names = communes.select("cut_comuna", "comuna").dropna().distinct()
    lookup = materialize(
        commune_names.select("cut_comuna", fold(col("comuna")).alias("known"))
    )

    input_names = normalised.select("folded").distinct()
    known_names = lookup.select("known").distinct()
    is_exact = col("folded") == col("known")
    exact_matches = input_names.join(known_names, is_exact, "left_semi").select(
        "folded", "folded", lit(0)
    )
    # Exact matches already have the minimum distance, so only the remaining names need fuzzy matching.
    fuzzy_matches = find_fuzzy_matches(
        input_names.join(known_names, is_exact, "left_anti"), known_names, max_distance
    )
    matches = exact_matches.union(fuzzy_matches).toDF("folded", "known", "distance")

    by_distance = (
        join_dimension(matches, lookup, "known", how="inner")
        .groupBy("folded", "distance")
        .agg(
            count_distinct("cut_comuna").alias("n_codes"),
            F.min("cut_comuna").alias("cut_comuna"),
        )
    )
    best_matches = first_per_key(by_distance, ["folded"], ["distance"])
    return join_dimension(normalised, best_matches, "folded").select(
        "typed_name",
        "distance",
        coalesce("n_codes", lit(0)).alias("n_codes"),
        when(col("n_codes") == 1, col("cut_comuna")).alias("cut_comuna"),
    )


def commune_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve commune names in declarations and reports to codes, ignoring case and accents and tolerating typos."""
    declarations, reports, communes = read_tables(
        spark, data_dir, "waste_records", "named_reports", "communes"
    )
    return resolve_names(
        declarations.select("comuna").union(reports.select("comuna")), communes
    )
