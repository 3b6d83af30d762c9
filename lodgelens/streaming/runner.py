"""Read datasets as streams and run streaming queries until all available data is processed.

Offsets and state are checkpointed in the warehouse, so a job restarted on the same warehouse
resumes from its checkpoint and processes the rows that arrived since the last run.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit

from lodgelens.session import materialize, clone_session, create_small_dataframe
from lodgelens.sources.csv_files import read_csv
from lodgelens.sources.files import FileStore, list_files
from lodgelens.sources.schemas import LISTINGS, Dataset
from lodgelens.sources.snapshot import Snapshot, is_csv
from lodgelens.sources.warehouse import Warehouse

_BYTES_PER_TASK = 128 * 1024 * 1024
# Limits reprocessing after a restart, regardless of the backlog size.
_MAX_FILES_PER_BATCH = 10_000

# Options for small state, such as one row per date. Each partition writes one file per batch.
SMALL_STATE_OPTIONS = {"spark.sql.shuffle.partitions": "2"}


def get_large_state_options(snapshot: Snapshot, dataset: Dataset) -> dict[str, str]:
    """Return options for state that grows with a dataset: RocksDB with changelog checkpointing."""
    num_partitions = max(
        _estimate_task_count(snapshot, dataset),
        snapshot.spark.sparkContext.defaultParallelism,
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }


def read_stream(
    snapshot: Snapshot,
    warehouse: Warehouse,
    dataset: Dataset,
    columns: Sequence[str],
    min_batches: int,
    options: Mapping[str, str],
) -> DataFrame:
    """Stream columns of a dataset, reading its existing files in at least ``min_batches`` batches.

    A Parquet folder is streamed directly. Any other input may be overwritten or too large for one
    micro-batch, so its new rows are first staged in a backlog in the warehouse, which becomes the
    stream source. The stream runs in a separate session configured with ``options``.
    """
    spark = snapshot.spark
    backlog_path = warehouse.path(f"_streams/{dataset.table}_backlog")
    source_folder = _resolve_source_folder(snapshot, dataset, backlog_path)
    if source_folder == backlog_path:
        _extend_backlog(snapshot, dataset, columns, backlog_path, min_batches)
    source_df = spark.read.parquet(source_folder).select(*columns)
    files_per_batch = min(
        max(len(source_df.inputFiles()) // min_batches, 1), _MAX_FILES_PER_BATCH
    )
    reader = clone_session(spark, options).readStream.schema(source_df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_folder)


def _resolve_source_folder(
    snapshot: Snapshot, dataset: Dataset, backlog_path: str
) -> str:
    """Return the input or backlog folder. It cannot change later, as checkpoints are tied to it."""
    file_store = FileStore(snapshot.spark)
    marker_path = f"{backlog_path}.followed"
    read_directly = snapshot.is_parquet_folder(dataset) and not file_store.exists(
        backlog_path
    )
    source_folder = (
        file_store.qualified(snapshot.path(dataset.name))
        if read_directly
        else backlog_path
    )
    previous_folder = (
        file_store.read_text(marker_path) if file_store.exists(marker_path) else ""
    )
    if previous_folder and previous_folder != source_folder:
        raise ValueError(
            f"this warehouse follows the folder {previous_folder}; other input needs another"
        )
    if read_directly and not previous_folder:
        file_store.write_text(marker_path, source_folder)
    return source_folder


def _extend_backlog(
    snapshot: Snapshot,
    dataset: Dataset,
    columns: Sequence[str],
    backlog_path: str,
    min_batches: int,
) -> None:
    """Append the new rows from each changed CSV file, or from a changed table, to the backlog.

    Rows are compared against the backlog itself, so an interrupted run can be retried safely.
    """
    spark = snapshot.spark
    file_store = FileStore(snapshot.spark)
    source_path = snapshot.path(dataset.name)
    manifest_path = f"{backlog_path}.stamps"
    known_fingerprints = (
        set(file_store.read_text(manifest_path).splitlines())
        if file_store.exists(manifest_path)
        else set()
    )
    if is_csv(source_path):
        fingerprint = "concat_ws(' ', length, unix_millis(modificationTime), path)"
        paths_by_fingerprint = dict(
            list_files(spark, source_path).selectExpr(fingerprint, "path").collect()
        )
    else:
        paths_by_fingerprint = {
            f"{file_store.stamp(source_path)} {source_path}": source_path
        }
    changed_paths = [
        paths_by_fingerprint[fingerprint]
        for fingerprint in paths_by_fingerprint.keys() - known_fingerprints
    ]
    schema = ", ".join(
        [*(f"{name} {dataset.columns[name]}" for name in columns), "_source string"]
    )
    if not changed_paths:
        if not file_store.exists(backlog_path):
            create_small_dataframe(spark, [], schema).write.parquet(backlog_path)
        return
    if is_csv(source_path):
        df = read_csv(spark, changed_paths, dataset, file_column="_source")
    else:
        df = snapshot.table(dataset).withColumn("_source", lit(dataset.table))
    df = df.select(
        *(col(name).cast(dataset.columns[name]) for name in columns), "_source"
    )
    if file_store.exists(backlog_path):
        df = _find_new_rows(
            spark.read.schema(schema).parquet(backlog_path), df, dataset
        )
    n_files = min_batches * math.ceil(
        _estimate_task_count(snapshot, dataset) / min_batches
    )
    df.repartition(n_files).write.mode("append").parquet(backlog_path)
    file_store.write_text(manifest_path, "\n".join(paths_by_fingerprint))


def _find_new_rows(
    existing_df: DataFrame, incoming_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the incoming rows that have not been ingested yet.

    Listings are matched by key, so later edits are ignored. Calendar and review rows are compared
    on all columns, preserving duplicates.
    """
    if dataset is LISTINGS:
        return incoming_df.join(existing_df, list(dataset.key), "left_anti").select(
            incoming_df.columns
        )
    return incoming_df.exceptAll(
        existing_df.filter(
            col("_source").isin(incoming_df.select("_source").distinct())
        )
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns. Requires a sink in update mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    repeated row does not cause skew. A row is new if it has been seen in only one micro-batch.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        stream_df.columns
    )
    flagged_df = grouped.agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
    return flagged_df.filter("_is_new").drop("_is_new")


def upsert_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    key_columns: Sequence[str],
) -> DataFrame:
    """Upsert a streaming aggregate into a warehouse table, and return the table's rows.

    Each batch carries the full new values of the keys that it changed.
    """
    _write_batches(
        stream_df,
        warehouse,
        table_name,
        lambda df, batch_number: warehouse.upsert(
            table_name, df, key_columns, batch_number
        ),
    )
    return _read_sink_table(warehouse, table_name, stream_df)


def accumulate_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    key_columns: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Merge each micro-batch into a table with the same columns, using aggregates like sum or min."""

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        updates_df = batch_df.groupBy(*key_columns).agg(*agg_exprs)
        if warehouse.has_table(table_name):
            updates_df, existing_df = materialize(updates_df), warehouse.read(
                table_name
            )
            join_condition = [
                existing_df[column].eqNullSafe(updates_df[column])
                for column in key_columns
            ]
            matched_df = existing_df.join(updates_df, join_condition, "left_semi")
            updates_df = (
                matched_df.unionByName(updates_df).groupBy(*key_columns).agg(*agg_exprs)
            )
        warehouse.upsert(table_name, updates_df, key_columns, batch_number)

    _write_batches(stream_df, warehouse, table_name, merge_batch)
    return _read_sink_table(warehouse, table_name, stream_df)


def append_stream(
    stream_df: DataFrame, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Append a stream to a warehouse table, and return the table's rows."""
    _write_batches(
        stream_df,
        warehouse,
        table_name,
        lambda df, batch_number: warehouse.append(table_name, df, batch_number),
    )
    return _read_sink_table(warehouse, table_name, stream_df)


def _write_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Write each micro-batch exactly once, using the table's last batch number to detect replays."""

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id + 1 > warehouse.last_batch(table_name):
            write_batch(batch_df, batch_id + 1)
        elif batch_id + 1 == warehouse.last_batch(table_name):
            # A replayed batch must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise ValueError(
                f"the table {table_name} is ahead of its stream's checkpoint"
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_idempotently)
    checkpoint_path = warehouse.path(f"_streams/{table_name}")
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_sink_table(
    warehouse: Warehouse, table_name: str, stream_df: DataFrame
) -> DataFrame:
    if not warehouse.has_table(table_name):
        return create_small_dataframe(warehouse.spark, [], stream_df.schema.toDDL())
    return warehouse.read(table_name)


def _estimate_task_count(snapshot: Snapshot, dataset: Dataset) -> int:
    size_bytes = FileStore(snapshot.spark).size(snapshot.path(dataset.name))
    return max(math.ceil(size_bytes / _BYTES_PER_TASK), 1)
