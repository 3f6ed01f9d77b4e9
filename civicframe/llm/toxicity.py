"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

Abuse differs by language and community, so a short list of common insults is supplemented by a lexicon learned from
the labelled rows. Training features use an out-of-fold lexicon to prevent target leakage, which would make the trees
rely on the lexicon more than its performance on unseen text warrants.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from civicframe.llm.rows import unique_column_name, valid_utf8_text, word_count
from civicframe.llm.toxicity_features import (
    STRONG_STEM,
    STRONG_WORD,
    WEAK_STEM,
    WEAK_WORD,
    make_feature_extractor,
    extract_terms,
)
from civicframe.workspace import Materializer, temporary_tables

_N_FOLDS = 5
_SHORT_TEXT_WORDS = 100

# Maps each term to its flags: entry i is fitted with fold i held out, and the last entry is fitted on all folds.
Lexicon = Mapping[str, list[int]]


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by :func:`fit_toxicity`. If ``trees`` is None, every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole ``text`` is toxic, and ``predicted``, 1 if ``score >= 0.5``.

        The score depends only on the text, and null text is treated as an empty string.
        Empty input produces empty output. Existing columns with the same names are overwritten.
        """
        if self.trees is None:
            scored = docs.withColumn("score", lit(self.base_rate))
        else:
            raw_col = unique_column_name(docs, "_raw")
            calibrated_col = unique_column_name(docs, "_calibrated")
            predictions = _with_raw_score(
                docs,
                _features(valid_utf8_text(), lit(_N_FOLDS), self.lexicon),
                self.trees,
                raw_col,
            )
            predictions = (
                self.calibration.copy()
                .setFeaturesCol(raw_col)
                .setPredictionCol(calibrated_col)
                .transform(predictions)
            )
            # Blend in a small fraction of the raw score to preserve ranking where the calibration curve is flat.
            scored = predictions.withColumn(
                "score", (999 * col(calibrated_col) + col(raw_col)) / 1000
            ).drop(raw_col, calibrated_col)
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic and return the rest unchanged."""
        return (
            self.score(docs.select(struct("*").alias("row"), "text"))
            .filter("predicted = 0")
            .select("row.*")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_terms: int = 20_000,
    n_trees: int = 20,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that appear in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_examples`` documents are sampled by id hash, and the lexicon is limited to ``max_terms`` words and
    stems. Null labels and ids are ignored. Duplicate texts become one example, which is toxic if any of its labels
    is. Unless both classes are present, the model always predicts the base rate, or 0 if there are no examples.
    """
    with temporary_tables() as checkpoint:
        examples = _sample_training_examples(docs, labels, max_examples, checkpoint)
        base_rate = examples.agg(avg("label")).first()[0] or 0.0
        if base_rate in (0, 1):
            return ToxicityModel(base_rate)
        lexicon = _fit_lexicon(examples, max_terms)
        features = _features(col("text"), col("fold"), lexicon)
        featurized = checkpoint(
            examples.select("label", "number", features.alias("features"))
        )
        # The sample is small enough for one partition, and a fixed row order makes training deterministic.
        featurized = featurized.coalesce(1).sortWithinPartitions("label", "number")
        is_holdout = col("number") % 4 == 0
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=3,
            stepSize=0.2,
            maxBins=64,
            minInstancesPerNode=2,
            seed=0,
        )
        trees = classifier.fit(
            featurized.filter(~is_holdout).withColumn(
                "features", array_to_vector("features")
            )
        )
        predictions = _with_raw_score(
            featurized.filter(is_holdout), col("features"), trees, "raw"
        )
        return ToxicityModel(base_rate, lexicon, trees, _fit_calibration(predictions))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, checkpoint: Materializer
) -> DataFrame:
    """Sample distinct texts with their ``label``, a row ``number`` within that label, and a stratified ``fold``."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).cast("double").alias("label")
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = checkpoint(
        labelled.groupBy("text").agg(
            F.max("label").alias("label"), xxhash64("text").alias("hash")
        )
    )
    hashes = texts.select("label", "hash").orderBy("hash").limit(max_examples)
    numbered = hashes.withColumn(
        "number", row_number().over(Window.partitionBy("label").orderBy("hash"))
    )
    return texts.join(broadcast(checkpoint(numbered)), ["label", "hash"]).withColumn(
        "fold", col("number") % _N_FOLDS
    )


def _fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Find the words and stems that occur more often (weak) or far more often (strong) in toxic than in clean examples.

    A stem is counted once per distinct word with that stem in an example. A term also needs a minimum total
    ``blame``, a length-normalized weight: 1 for a word in a short toxic text, and less for one in a long text.
    """

    @arrow_udf("array<string>")
    def extract_terms_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (extract_terms(text.as_py()) for text in texts),
            pa.list_(pa.string()),
            size=len(texts),
        )

    def out_of_fold_flags(fold: int) -> Column:
        n_toxic, n_clean, toxic_weight = (
            F.sum(when(col("fold") != fold, col(name))) for name in sums
        )
        is_stem = col("term").endswith("-")
        return (
            when(
                (n_toxic >= 3 + 2 * n_clean) & (toxic_weight >= 1),
                when(is_stem, STRONG_STEM).otherwise(STRONG_WORD),
            )
            .when(
                (n_toxic >= 2 + n_clean) & (toxic_weight >= 0.5),
                when(is_stem, WEAK_STEM).otherwise(WEAK_WORD),
            )
            .otherwise(0)
        )

    length_weight = (
        _SHORT_TEXT_WORDS / greatest(word_count(), lit(_SHORT_TEXT_WORDS))
    ).cast("decimal(8, 6)")
    sums = {
        "n_toxic": F.sum("label"),
        "n_clean": F.sum(1 - col("label")),
        "blame": F.sum("blame"),
    }
    term_stats = (
        examples.withColumn("blame", when(col("label") == 1, length_weight))
        .withColumn("term", explode(extract_terms_udf("text")))
        .groupBy("term", "fold")
        .agg(*[total.alias(name) for name, total in sums.items()])
        .groupBy("term")
        .agg(
            array(*map(out_of_fold_flags, range(_N_FOLDS + 1))).alias("marks"),
            F.sum("blame").alias("blame"),
        )
    )
    top_terms = (
        term_stats.filter(array_max("marks") > 0)
        .orderBy(desc("blame"), "term")
        .limit(max_terms)
    )
    return {row.term: row.marks for row in top_terms.collect()}


def _features(text: Column, fold: Column, lexicon: Lexicon) -> Column:
    @arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array, folds: pa.Array) -> pa.Array:
        extractors = [
            make_feature_extractor(
                {term: flags[fold] for term, flags in lexicon.items()}
            )
            for fold in range(_N_FOLDS + 1)
        ]
        rows = (
            extractors[fold](text.as_py())
            for text, fold in zip(texts, folds.to_pylist())
        )
        return pa.array(rows, pa.list_(pa.float64()))

    return extract_features_udf(text, fold)


def _with_raw_score(
    df: DataFrame, features: Column, trees: GBTClassificationModel, output_col: str
) -> DataFrame:
    vector_col = unique_column_name(df, "_features")
    probability_col = unique_column_name(df, "_probability")
    model = (
        trees.copy()
        .setFeaturesCol(vector_col)
        .setProbabilityCol(probability_col)
        .setRawPredictionCol("")
    )
    predictions = model.setPredictionCol("").transform(
        df.withColumn(vector_col, array_to_vector(features))
    )
    return predictions.withColumn(output_col, vector_to_array(probability_col)[1]).drop(
        vector_col, probability_col
    )


def _fit_calibration(predictions: DataFrame) -> IsotonicRegressionModel:
    """Calibrate raw scores against labels. Low-weight anchors at 0 and 1 cover the full range when data is sparse."""
    anchors = predictions.sparkSession.range(0, 2, 1, 1).select(
        *[col("id").cast("double")] * 2, lit(0.1)
    )
    points = predictions.select("raw", "label", lit(1.0).alias("weight")).union(anchors)
    return IsotonicRegression(featuresCol="raw", weightCol="weight").fit(points)
