"""From raw documents to token files for training: filter, deduplicate, decontaminate, mix, encode.

Each stage consumes the full output of the previous stage. All but the last preserve the input
schema, regardless of column names, and empty input produces empty output.
Documents are keyed by both id and text, so null and duplicate ids are safe.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR WORK_DIR TOKEN_DIR``
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgelens import build_session
from lodgelens.llm import decontamination, mixing, quality, queries, simhash
from lodgelens.llm.corpus import (
    drop_documents,
    new_shared_path,
    read_documents,
    read_table,
)
from lodgelens.sources.warehouse import Warehouse


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_documents(docs, quality.assess_quality(docs).filter("NOT kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the benchmark in ``sf_dir``. Null texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_documents(docs, decontamination.match_benchmark_items(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix: at most two copies per document, none if it has no words."""
    return mixing.apply_mix(docs, queries.plan_training_mix(docs))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to a token store and return a listing read from it."""
    return queries.export_tokens(docs, token_dir)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    token_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written to ``work_dir`` as a Parquet table named after the stage, and
    read back by the next stage. The token store is written to ``token_dir``, which must not
    already contain one. Each defaults to a new directory under ``spark.checkpoint.dir``.
    """
    warehouse = Warehouse(spark, work_dir or new_shared_path(spark, "pipeline"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        options = {"token_dir": token_dir} if stage is write_token_files else {}
        docs = warehouse.write(name, stage(spark, docs, sf_dir, **options))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("work_dir", help="folder for each stage's result")
    parser.add_argument("token_dir", help="new folder for the token files")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    run(spark, args.data_dir, args.work_dir, args.token_dir)
    for name, _ in STAGES:
        print(f"{name}: {Warehouse(spark, args.work_dir).read(name).count()} documents")


if __name__ == "__main__":
    main()
