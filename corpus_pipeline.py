"""From raw documents to training shards: drop what is toxic, duplicated or in a benchmark, then mix and shard.

Each stage consumes the full output of the previous stage. See each stage's operator for how it handles null ids,
texts and sources, duplicate rows and empty tables. Extra columns pass through unchanged.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from civicframe.llm.decontamination import drop_contaminated
from civicframe.llm.jaccard import SimilarityConfig, drop_near_duplicates
from civicframe.llm.mixing import mix_corpus
from civicframe.llm.queries import (
    N_SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    train_toxicity_model,
)
from civicframe.llm.sharding import assign_shards, write_shards
from civicframe.session import build_session
from civicframe.workspace import materialize, temporary_copy


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored below 0.5 by a model trained on the labels in ``sf_dir``, or all if there are no labels."""
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (80% Jaccard on 5-word shingles) and any with no words."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights 5, 2, 1 in turn (null last). A document appears up to 3 times, keeping its id."""
    return mix_corpus(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a slot in one of eight byte-balanced shards. Add or replace ``size``, ``shard`` and ``slot``."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared folder and deleted once the next one is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in upstream_stages:
            with stack.pop_all():
                docs = stack.enter_context(temporary_copy(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on a data folder and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
