"""Queries that run each operator with its production settings on a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source) and, for decontamination,
``benchmark.parquet`` (item_id, text). Each query returns results for every document; large
outputs such as texts and token ids are reported as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from lodgelens.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    mixing,
    quality,
    secret_scan,
    simhash,
    substrings,
    token_files,
)
from lodgelens.llm.corpus import new_shared_path, read_documents, read_table

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.json"


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    classifier = language_id.fit_language_classifier(docs.filter(~held_out))
    predictions_df = language_id.identify_languages(docs, classifier)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals, probability of being good prose, and ``kept`` flag."""
    scored_df = quality.assess_quality(read_documents(spark, data_dir))
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select("doc_id", *signals, "base_failed", "kept", "quality")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups_df.select("doc_id", fingerprint, "component_id")


def secret_scanning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with regex match counts and digest.

    An assignment span runs from the start of its name to the end of its value.
    """
    docs = read_documents(spark, data_dir)
    secrets_df = secret_scan.find_secrets(
        docs, secret_scan.train_tagger(docs), whole_matches=True
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    regex_kinds = list(secret_scan.PATTERNS)
    return secrets_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        sha2(format_spans(filter_spans(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    deduped_df = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    # Match only whitespace runs that are not already a single space, which is much faster.
    normalised = regexp_replace(
        "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )
    digest = sha2(trim(normalised), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def license_scanning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, as comma-separated lists."""
    licenses_df = licenses.scan_licenses(read_documents(spark, data_dir)).drop(
        "text_hash"
    )
    return licenses_df.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def language_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained without the ``held_out`` seventh."""
    docs = read_documents(spark, data_dir)
    return language_model.score_documents(docs, is_training=~_in_fold(2, of=7), order=3)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the most overlap."""
    docs = read_documents(spark, data_dir)
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark_df)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    allocations_df = mixing.allocate_copies_to_rows(
        plan_training_mix(read_documents(spark, data_dir))
    )
    return allocations_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus word count, with at most two epochs per source."""
    weighting = mixing.cyclic_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weighting, budget_share=1.5, max_epochs=2)


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids, then read it back and summarise each document."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read back each document's location, length and CRC-32.

    ``output_dir`` defaults to a new shared directory, and the store's path is logged.
    ``tokenizer_dir`` holds the vocabularies and defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_shared_path(spark, "tokens")
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    token_files.write_tokens(docs, output_dir, vocabulary_path, end_id=0)
    tokens_df = token_files.read_tokens(spark, output_dir)
    return tokens_df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _in_fold(fold: int, of: int) -> Column:
    """Return the predicate ``crc32(str(doc_id)) % of == fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
