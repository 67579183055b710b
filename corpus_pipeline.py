"""Build a shuffled training mix from raw documents.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Intermediate results are materialized to shared storage, so
losing an executor recomputes at most part of one stage. All stages except the last preserve the
input schema, including extra columns, and every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tapewatch.llm.corpus import is_held_out, load
from tapewatch.llm.decontamination import drop_contaminated
from tapewatch.llm.frames import stored
from tapewatch.llm.jaccard import drop_near_duplicates
from tapewatch.llm.mixing import mix_sources
from tapewatch.llm.quality import drop_low_quality, fit_quality_model
from tapewatch.llm.toxicity import drop_toxic, fit_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null or empty texts and duplicate rows are kept."""
    train_labels = load(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity_model(docs, train_labels))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including those with null or empty text."""
    return drop_low_quality(docs, fit_quality_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Null or empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch with ``copy_no`` and ``shuffle_key``. Null counts as a source."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a corpus directory.

    The caller writes the final result, since materializing it here would lose the row order.
    """
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = load(spark, sf_dir, "documents")
    for stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="Parquet folder to create")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
