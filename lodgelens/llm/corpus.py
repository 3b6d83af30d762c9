"""Helpers for reading, identifying, sampling and filtering corpus documents."""

from __future__ import annotations

import math
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lodgelens.llm.arrays import ROW_BYTES
from lodgelens.operators.joins import join_group_summary, fits_broadcast
from lodgelens.session import materialize, ensure_checkpoint_dir
from lodgelens.sources.files import FileStore

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Size below which a shuffle is not worthwhile, and the typical row group size (one task per group).
_TINY_BYTES, _ROW_GROUP_BYTES = 2**22, 2**27
_SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PLANNING_LOCK = threading.Lock()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it is only a few small files."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= cores:
        return docs
    n_bytes = FileStore(spark).size(f"{data_dir}/documents.parquet")
    return (
        docs.repartition(cores)
        if _TINY_BYTES < n_bytes < cores * _ROW_GROUP_BYTES
        else docs
    )


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, which all executors share."""
    return f"{ensure_checkpoint_dir(spark)}/lodgelens/{prefix}-{uuid.uuid4().hex[:12]}"


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_cols``.

    Null text becomes an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(doc_id, _sanitized_text().alias("text"), *extra_cols)


def text_hash() -> Column:
    """Hash text to distinguish documents with duplicate or null ids. Null text hashes as empty."""
    return xxhash64(_sanitized_text()).alias("text_hash")


def _sanitized_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key(hashed_text: Column | None = None) -> Column:
    """Build a null-safe composite join key from ``doc_id`` and ``text_hash``."""
    hashed_text = col("text_hash") if hashed_text is None else hashed_text
    return struct(col("doc_id").cast("bigint").alias("doc_id"), hashed_text).alias(
        "key"
    )


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns in a ``row`` struct to avoid collisions."""
    return docs.select(document_key(text_hash()), struct("*").alias("row"))


def drop_documents(docs: DataFrame, docs_to_drop: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``docs_to_drop`` on ``doc_id`` and ``text_hash``, keeping all columns.

    The texts are shuffled only if the measured size of the keys is too large to broadcast.
    """
    keys = broadcast_if_small(checkpoint(docs_to_drop.select(document_key())))
    return pack_keyed_rows(docs).join(keys, "key", "left_anti").select("row.*")


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark clean up its shuffle files.

    A pipeline then only needs enough scratch space for its largest step, not for all steps.
    """
    conf = df.sparkSession.conf
    with _PLANNING_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_OPTION)
        conf.set(_SHUFFLE_CLEANUP_OPTION, "true")
        try:
            # A DataFrame captures this setting when it is created.
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_OPTION, previous_value)
    return materialize(df_with_cleanup)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_shards(docs: DataFrame, shard_bytes: int) -> int:
    """Estimate the number of shards of ``shard_bytes`` in the corpus, at least one per core."""
    n_bytes = (
        select_texts(docs).agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    )
    return max(
        math.ceil(n_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def sample_documents(
    df: DataFrame, n: int, by: tuple[str, ...] = (), seed: int = 0
) -> DataFrame:
    """Sample up to ``n`` documents per ``by`` group, with a random 1-based rank in ``draw``.

    The sample is deterministic given the seed and the documents. Each group is pre-filtered to
    about twice the requested size before the shuffle, so large groups do not cause skew.
    """
    group_sizes = df.groupBy(*by).agg(count("*").alias("group_rows"))
    row_hash = xxhash64("doc_id", "text", lit(seed))
    fraction = lit(2 * n + 50) / col("group_rows")
    sampled = (
        join_group_summary(df, group_sizes, by)
        .filter(hash_to_unit_interval(row_hash) < fraction)
        .drop("group_rows")
    )
    # The literal is the partition key when ``by`` is empty; few rows remain after pre-filtering.
    window = Window.partitionBy(lit(0), *by).orderBy(row_hash)
    return (
        sampled.distinct()
        .withColumn("draw", row_number().over(window))
        .filter(f"draw <= {n}")
    )


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(2**53)


def passage(length: int) -> Column:
    """Extract ``length`` characters of ``text`` at a hash-based offset, or all of it if shorter."""
    n_positions = greatest(F.length("text") - length + 1, lit(1))
    start = pmod(xxhash64("text"), n_positions).cast("int") + 1
    return col("text").substr(start, lit(length)).alias("passage")
