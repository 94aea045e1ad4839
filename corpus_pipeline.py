"""From raw documents to a training mix: filter, deduplicate, decontaminate, sanitise and mix.

Every stage processes full texts, accepts nulls in any column, and returns empty output for empty
input. Extra columns pass through regardless of name, except that the last stage overwrites the
three it adds. Duplicate rows are processed identically, and the second stage keeps one of them.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starledger.llm import queries
from starledger.llm.decontamination import decontaminate
from starledger.llm.mixing import mix_sources
from starledger.llm.near_duplicates import drop_near_duplicates
from starledger.llm.sanitisation import Sanitiser
from starledger.scratch import materialize
from starledger.session import build_session
from starledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``; keep blank texts."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.DECISION_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; blank texts stay."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark in ``sf_dir``; drop fully contaminated documents."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and generalise or remove terms that reveal them; keep all rows."""
    return Sanitiser.fit(docs).sanitise(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix from non-blank texts; add ``domain``, ``n_tokens`` and ``epoch``."""
    return mix_sources(queries.with_domains(docs), queries.TRAINING_RECIPE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents`` in ``sf_dir``, materializing each stage's output.

    Nulls and extra columns pass through, and an empty table produces an empty mix.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for name, stage in STAGES:
        materialized = materialize(stage(spark, docs, sf_dir), name)
        if previous is not None:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new folder for the training mix")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
