"""Classify treatment labels as recovery or disposal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from civicframe.functions.rules import LabelRule
from civicframe.functions.text import field_value, fold
from civicframe.operators.fuzzy import find_fuzzy_matches
from civicframe.operators.graph import connected_components
from civicframe.operators.lookup import join_dimension
from civicframe.sources.tables import read_table
from civicframe.workspace import materialize

RECOVERY = "Valorización"
DISPOSAL = "Eliminación"
# The treatments that count as recovery.
RECOVERY_RULE = LabelRule(
    labels=(
        "Compostaje",
        "Preparación para reutilización",
        "Reciclaje",
        "Valorización",
    ),
    pattern="(R|r)ecicl",
    matched_class=RECOVERY,
    default_class=DISPOSAL,
)


def classify_labels(
    declarations: DataFrame, rule: LabelRule = RECOVERY_RULE
) -> DataFrame:
    """Classify each distinct treatment, reporting the match type and the count of rows declaring the opposite class."""
    label = col("tratamiento")
    declared_class = col("tratamiento_nivel_1")
    counts = declarations.groupBy(
        field_value(col("tratamiento_nivel_3")).alias("tratamiento")
    ).agg(
        count("*").alias("n_rows"),
        count_if(declared_class == rule.matched_class).alias("n_as_matched"),
        count_if(declared_class == rule.default_class).alias("n_as_default"),
    )
    return counts.select(
        label,
        rule.classify(label).alias("tipo_tratamiento"),
        rule.matched_by(label).alias("matched_by"),
        "n_rows",
        when(rule.matches(label), col("n_as_default"))
        .otherwise(col("n_as_matched"))
        .alias("n_disputed"),
    )


def group_similar_labels(
    classified_labels: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Cluster labels from :func:`classify_labels` into connected components by edit distance on normalized text.

    ``canonical`` is the cluster's most frequent label, and ``class_differs`` flags typos that change the class.
    """
    labels = materialize(
        classified_labels.dropna(subset="tratamiento").withColumn(
            "node", fold(col("tratamiento"))
        )
    )
    nodes = labels.select("node")
    edges = find_fuzzy_matches(nodes, nodes, max_distance).withColumnsRenamed(
        {"left": "source", "right": "target"}
    )
    clustered_labels = materialize(
        join_dimension(labels, connected_components(edges), "node").withColumn(
            "component", coalesce("component", "node")
        )
    )
    most_frequent = F.min(struct(-col("n_rows"), "tratamiento", "tipo_tratamiento"))
    clusters = clustered_labels.groupBy("component").agg(
        most_frequent.alias("canonical"), count("*").alias("n_labels")
    )
    return join_dimension(clustered_labels, clusters, "component").select(
        "tratamiento",
        col("canonical.tratamiento").alias("canonical"),
        "n_labels",
        (col("tipo_tratamiento") != col("canonical.tipo_tratamiento")).alias(
            "class_differs"
        ),
    )


def treatment_classes(
    spark: SparkSession, data_dir: str, rule: LabelRule = RECOVERY_RULE
) -> DataFrame:
    """Classify each treatment label with the recovery rule and count mismatches with the declared class."""
    return classify_labels(read_table(spark, data_dir, "waste_records"), rule)


def treatment_label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of treatment labels and flag typos that change the treatment class."""
    return group_similar_labels(treatment_classes(spark, data_dir))
