"""Preprocess raw documents into token ids: filter toxic text, deduplicate, mix sources, tokenize.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing the Parquet tables ``documents`` and ``labels``. Each stage
consumes the full output of the previous one, and all but the last preserve their input schema.
Every stage processes untruncated texts and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from coterie import llm
from coterie.llm.queries import TRAINING_MIX, read_documents, train_toxicity_model
from coterie.plans.scratch import discard_all, save, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Null and empty texts are treated as non-toxic. Duplicate rows are all kept or all dropped.
    """
    return llm.drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are equal."""
    return llm.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id and all rows without words."""
    return llm.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight.

    Upsampled documents keep their ids. Rows without words contribute nothing and are dropped.
    """
    return llm.mix_sources(docs, TRAINING_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return two sampled segmentations per row, keyed by ``doc_id, content, copy, sample``.

    Duplicate rows are numbered by ``copy`` and sampled independently. Each ``sample`` (0 or 1) is
    one epoch over the full mix, or 1.5 times the word count of the mixing stage's input. A null or
    empty text has a single segmentation with no token ids. Other columns are dropped.
    """
    return llm.sample_segmentations(
        llm.number_copies(docs), key=["doc_id", "content", "copy"]
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the directory ``sf_dir``.

    Each stage's output is written to the session's checkpoint directory as Parquet and read back,
    so losing an executor recomputes only part of one stage. Intermediate data is released after
    each stage.
    """
    docs = read_documents(spark, sf_dir)
    previous_checkpoint = None
    for name, stage in STAGES:
        with temporary_tables(spark) as keep:
            checkpoint = keep(save(stage(spark, docs, sf_dir), name))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    try:
        run(spark, args.tables).write.parquet(args.output)
    finally:
        discard_all(spark)


if __name__ == "__main__":
    main()
