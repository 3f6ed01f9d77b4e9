"""All insults and placeholder slurs in this module are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import col, when

from civicframe.llm.queries import is_held_out, toxicity_scores
from civicframe.llm.toxicity import fit_toxicity
from civicframe.llm.toxicity_features import FEATURES, make_feature_extractor
from tests.llm.corpus import (
    make_invalid_utf8_document,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
SLURS = ["zuxwap", "zuxwapi", "quovvy", "plixet"]


def features(text):
    return dict(zip(FEATURES, make_feature_extractor({})(text), strict=True))


def abusive(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split() + rng.choices(SLURS, k=2 + n_words // 40)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    texts = [(abusive if i % 5 == 0 else prose)(i, 20 + i % 70) for i in range(400)]
    labels = [(i, int(i % 5 == 0)) for i in range(402)] + [
        (None, 1),
        (1, None),
        (5, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, "", None, (None, "x"), (1, texts[1])]),
        "label",
        "toxic",
    )
    return fit_toxicity(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=300
    )


def test_features_capture_obfuscation_and_second_person_proximity():
    direct = features("YOU 1d10t!!")
    indirect = features("you met an idiooot")
    assert (
        direct["insult_density"],
        direct["obfuscation_rate"],
        direct["second_person_proximity"],
    ) == (0.5, 0.5, 1)
    assert (
        direct["capital_rate"],
        direct["punctuation_rate"],
        direct["exclamation_rate"],
    ) == (3 / 11, 2 / 11, 2 / 11)
    assert (indirect["insult_density"], indirect["second_person_proximity"]) == (
        0.25,
        1 / 3,
    )
    assert features("in 2000")["obfuscation_rate"] == 0 and not any(
        features("").values()
    )


def test_classifies_unseen_texts_with_learned_lexicon(spark, model):
    texts = [(abusive if i % 2 else prose)(1000 + i, 20 + i) for i in range(100)]
    assert_rows_equal(
        model.score(documents(spark, texts)).select("doc_id", "predicted"),
        [(i, i % 2) for i in range(100)],
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    text_with_toxic_suffix = f"{prose(0, 50_000)} {' '.join(SLURS * 1000)}"
    rows = [
        (1, None),
        (2, ""),
        (None, ""),
        (3, text_with_toxic_suffix),
        (3, text_with_toxic_suffix),
        (4, prose(0, 50_000)),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "score", "features", "prediction", "probability", "_raw"
    )
    result = model.score(df)
    scores, predictions = zip(*collect_rows(result.select("score", "predicted")))
    assert (
        predictions[3:] == (1, 1, 0)
        and len(set(scores[:3])) == 1
        and all(0 <= score <= 1 for score in scores)
    )
    assert_columns_preserved(result)
    assert_rows_equal(
        model.drop_toxic(df),
        [row for row, is_toxic in zip(collect_rows(df), predictions) if not is_toxic],
    )
    assert collect_rows(model.score(documents(spark, []))) == []
    assert_rows_equal(
        model.score(make_invalid_utf8_document(spark, abusive(2000, 50))).select(
            "predicted"
        ),
        [(1,)],
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 0), (1, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ["one", "two"])
    assert_rows_equal(
        fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
        .score(docs)
        .select("score"),
        [(score,)] * 2,
    )


def test_fits_and_scores_with_one_example_per_class(spark):
    docs = documents(spark, ["one", "two"])
    scored_df = fit_toxicity(
        docs, spark.createDataFrame([(0, 0), (1, 1)], LABEL_SCHEMA)
    ).score(docs)
    assert scored_df.where("score BETWEEN 0 AND 1").count() == 2


def test_held_out_predictions_are_accurate_without_label_leakage(spark, data, tmp_path):
    result = toxicity_scores(spark, data.path)
    labels = spark.read.parquet(f"{data.path}/labels.parquet")
    held_out = (
        result.join(labels.dropna(subset="toxic"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.75

    (tmp_path / "documents.parquet").symlink_to(f"{data.path}/documents.parquet")
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_rows_equal(toxicity_scores(spark, str(tmp_path)), collect_rows(result))
