"""Imputation models for declarations, trained on records received before a cutoff date and applied to all records."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    get,
    least,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    signum,
    to_date,
    when,
)

from civicframe.functions.text import field_value, fold
from civicframe.operators.latest import latest_per_key
from civicframe.operators.lookup import join_dimension
from civicframe.plans.waste.declarations import VERSION_KEY, get_current_records
from civicframe.plans.waste.treatments import DISPOSAL, RECOVERY, RECOVERY_RULE
from civicframe.sources.tables import read_table
from civicframe.workspace import materialize

TRAIN_BEFORE = date(2024, 1, 1)

# Log-tonnage factors in fitting order, each with the pseudo-count that shrinks its effect toward zero.
_TONNAGE_FACTORS = {"residuo": 1, "tratamiento": 20, "id_establecimiento": 1}
# Keeps exp() positive and finite.
_MAX_LOG = 700.0


def predict_classes(
    declarations: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each record's recovery ``probability``, using self-reported classes as training labels.

    The model is a logistic regression on waste type and character trigrams of the normalized treatment, so it
    generalizes to misspelled and unseen labels. Training and scoring run on distinct inputs only.
    """
    feature_columns = ["tratamiento", "residuo"]
    declared_class = col("tratamiento_nivel_1")
    versions = declarations.select(
        *VERSION_KEY,
        field_value(col("tratamiento_nivel_3")).alias("tratamiento"),
        "residuo",
        when(declared_class.isin(RECOVERY, DISPOSAL), declared_class).alias("declared"),
    )
    is_training = col("declared").isNotNull() & _is_received_before(train_before)
    latest = latest_per_key(versions, ["record_id"], ["received_at"])
    records = materialize(latest.withColumn("is_training", is_training))

    class_counts = array(
        *[
            count_if(col("is_training") & (col("declared") == name))
            for name in (DISPOSAL, RECOVERY)
        ]
    )
    distinct_inputs = (
        records.groupBy(*feature_columns)
        .agg(class_counts.alias("votes"))
        .withColumn("folded", fold(col("tratamiento")))
    )
    scored = _with_probability(materialize(distinct_inputs)).select(
        *feature_columns, "probability"
    )
    return join_dimension(records, scored, *feature_columns, null_safe=True).select(
        "record_id",
        "declared",
        "is_training",
        RECOVERY_RULE.classify(col("tratamiento")).alias("rule_class"),
        "probability",
        when(col("probability") > 0.5, RECOVERY).otherwise(DISPOSAL).alias("predicted"),
    )


def _with_probability(inputs: DataFrame) -> DataFrame:
    """Fit the model and score distinct inputs; ``votes`` holds their disposal and recovery training counts."""
    n_disposal, n_recovery = (
        n or 0
        for n in inputs.agg(*[F.sum(get("votes", index)) for index in (0, 1)]).first()
    )
    if not (n_disposal and n_recovery):
        return inputs.withColumn(
            "probability", lit((n_recovery + 1) / (n_disposal + n_recovery + 2))
        )

    trigrams = regexp_extract_all(
        concat_ws("", lit(" "), "folded", lit(" ")), lit("(?s)(?=(...))"), 1
    )
    terms = array_append(trigrams, concat_ws("=", lit("residuo"), "residuo"))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=2**14, binary=True
    )
    featurized = hashing_tf.transform(inputs.withColumn("terms", terms))
    training_data = featurized.select(
        "features", posexplode("votes").alias("label", "weight")
    ).filter(col("weight") > 0)
    model = LogisticRegression(
        weightCol="weight", regParam=1e-3, standardization=False, maxIter=20
    ).fit(training_data)
    return model.transform(featurized).withColumn(
        "probability", get(vector_to_array(col("probability")), 1)
    )


def impute_tonnage(records: DataFrame, train_before: date = TRAIN_BEFORE) -> DataFrame:
    """Return a ``predicted`` tonnage for each current record, and a ``filled`` column with missing amounts imputed.

    Log tonnage is modelled as a global mean plus additive effects for waste type, treatment and establishment. Each
    effect is the regularized mean of the residuals after the previous effects, or 0 for an unseen category.
    """
    is_training = coalesce(col("toneladas") > 0, lit(False)) & _is_received_before(
        train_before
    )
    inputs = materialize(
        records.select(
            "record_id",
            "toneladas",
            is_training.alias("is_training"),
            *_TONNAGE_FACTORS,
        )
    )
    group_stats = materialize(
        inputs.filter("is_training")
        .groupBy(*_TONNAGE_FACTORS)
        .agg(count("*").alias("n"), F.sum(log("toneladas")).alias("log_sum"))
    )
    global_mean = lit(group_stats.agg(F.sum("log_sum") / F.sum("n")).first()[0]).cast(
        "double"
    )
    inputs = inputs.withColumn("fit", global_mean)
    group_stats = group_stats.withColumn("fit", global_mean)
    for factor, pseudo_count in _TONNAGE_FACTORS.items():
        effect = F.sum(col("log_sum") - col("n") * col("fit")) / (
            F.sum("n") + pseudo_count
        )
        effects = materialize(group_stats.groupBy(factor).agg(effect.alias("effect")))
        inputs = _add_effect(inputs, effects, factor)
        group_stats = _add_effect(group_stats, effects, factor)

    predicted = exp(signum("fit") * least(F.abs("fit"), lit(_MAX_LOG)))
    return inputs.select(
        "record_id",
        "toneladas",
        "is_training",
        predicted.alias("predicted"),
        coalesce("toneladas", predicted).alias("filled"),
    )


def _add_effect(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    joined = join_dimension(df, effects, factor, null_safe=True)
    return joined.withColumn("fit", col("fit") + coalesce("effect", lit(0.0))).drop(
        "effect"
    )


def _is_received_before(cutoff_date: date) -> Column:
    return to_date("received_at") < lit(cutoff_date)


def treatment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict recovery or disposal for each record from self-reported labels, alongside the rule-based class."""
    return predict_classes(read_table(spark, data_dir, "waste_records"))


def tonnage_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute tonnage for declarations with a missing or unparseable amount, so they can be included in totals."""
    return impute_tonnage(
        get_current_records(read_table(spark, data_dir, "waste_records"))
    )
