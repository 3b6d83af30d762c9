"""Store a tokenised corpus in seekable files that support random access by document.

A token store is a directory. ``data`` contains the files, with one Zstandard frame of little-endian
token ids per document. ``manifest`` is a Parquet table that lists the files in order, with each
file's document id range and global token offset.

Each task attempt writes to unique file names, and Spark commits only the output of successful
attempts to the manifest. A lost executor therefore leaves at most some orphan files.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Collection, Iterator
from itertools import chain, islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, spark_partition_id
from tokenizers import Tokenizer

from lodgelens.llm import arrays
from lodgelens.llm.corpus import estimate_num_shards, text_hash, select_texts
from lodgelens.llm.encoding import Encoder
from lodgelens.llm.seekable import SeekableReader, SeekableWriter
from lodgelens.operators.ordering import with_running_totals
from lodgelens.sources.files import FileStore

logger = logging.getLogger(__name__)

_FILE_SCHEMA = (
    "slice int, part int, file string, first_doc_id bigint, last_doc_id bigint, "
    "n_docs bigint, n_tokens bigint"
)
_DOCUMENTS_PER_BATCH = 256

# A batch's document ids, concatenated token ids and per-document offsets.
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    slice_bytes: int = 2**26,
    tokens_per_file: int = 2**27,
    compression_level: int = 3,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, write a new token store and return its manifest.

    Documents are sorted by ascending id with nulls last, and ties are broken by text hash. Every
    row is written, including duplicates. Null or empty texts produce only ``end_id``, long texts
    are not truncated, and empty input produces a store with no data files. Token ids use two bytes
    if they all fit, otherwise four. Each task processes about ``slice_bytes`` of text and closes a
    file after the batch in which it reaches ``tokens_per_file``.
    """
    spark = docs.sparkSession
    file_store = FileStore(docs.sparkSession)
    store_dir = file_store.qualified(store_dir)
    if file_store.exists(f"{store_dir}/manifest"):
        raise FileExistsError(f"{store_dir} already holds a token store")
    with open(tokenizer_path, encoding="utf-8") as tokenizer_file:
        tokenizer_json = tokenizer_file.read()
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_token_id < 2**16 else "<u4"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        # Spark allocates one core per task, so the tokenizer must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = _encode_batches(
            chain([first_batch], batches), Encoder(tokenizer_json), end_id, id_type
        )
        partition_id = first_batch["slice"][0].as_py()
        for part, head in enumerate(encoded):
            name = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}.zst"
            path = f"{store_dir}/data/{name}"
            file_stats = _write_file(
                path, chain([head], encoded), tokens_per_file, compression_level
            )
            file_info = {
                "slice": np.int32([partition_id]),
                "part": np.int32([part]),
                "file": [name],
            }
            yield pa.record_batch(file_info | file_stats)

    sort_order = [asc_nulls_last("doc_id"), asc("text_hash")]
    written_files = (
        select_texts(docs)
        .select("*", text_hash())
        .repartitionByRange(estimate_num_shards(docs, slice_bytes), *sort_order)
        .sortWithinPartitions(*sort_order)
        .select("doc_id", "text", spark_partition_id().alias("slice"))
        .mapInArrow(write_partition, _FILE_SCHEMA)
    )
    totals = with_running_totals(written_files, ["slice", "part"], ["n_tokens"])
    manifest = totals.selectExpr(
        *written_files.columns, "n_tokens_so_far - n_tokens AS start"
    )
    manifest.write.parquet(f"{store_dir}/manifest")
    logger.info("Stored token ids in %s", store_dir)
    return spark.read.schema(manifest.schema).parquet(f"{store_dir}/manifest")


def read_tokens(
    spark: SparkSession, store_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read a store's documents, optionally filtered by ``doc_ids``, and verify their checksums.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``, which holds
    little-endian unsigned 32-bit integers. Files whose id range contains no requested document are
    skipped. In the remaining files, only the requested frames are fetched and decompressed.
    """
    store_dir = FileStore(spark).qualified(store_dir)
    manifest = spark.read.parquet(f"{store_dir}/manifest")
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain_ids(row, requested_ids):
                yield from _read_file(
                    f"{store_dir}/data/{row['file']}", row["start"], requested_ids
                )

    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, id_type: str
) -> Iterator[_EncodedBatch]:
    for batch in arrays.rebatch_by_bytes(batches):
        ids, bounds = encoder.encode(batch["text"])
        ids_with_eos = np.insert(ids.astype(id_type), bounds[1:], end_id)
        yield batch["doc_id"], ids_with_eos, bounds + np.arange(len(bounds))


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path. Hadoop paths are unescaped, so escape for Arrow."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_file(
    uri: str, encoded: Iterator[_EncodedBatch], max_tokens: int, compression_level: int
) -> dict[str, pa.Array]:
    """Write batches until ``max_tokens`` is reached, with doc ids and token dtype as metadata."""
    filesystem, path = _locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    doc_id_chunks, n_tokens = [], 0
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=2**20
    ) as stream:
        writer = SeekableWriter(stream, compression_level)
        for doc_ids, ids, bounds in encoded:
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                writer.append(ids[start:end].tobytes())
            # Copy the ids, because a slice would keep the whole batch's texts in memory.
            doc_id_chunks.append(pa.concat_arrays([doc_ids]))
            n_tokens += len(ids)
            if n_tokens >= max_tokens:
                break
        index = pa.table(
            {"doc_id": pa.concat_arrays(doc_id_chunks)},
            metadata={"id_type": ids.dtype.str},
        )
        metadata = pa.BufferOutputStream()
        with pa.ipc.new_stream(metadata, index.schema) as ipc_writer:
            ipc_writer.write_table(index)
        writer.finish(metadata.getvalue().to_pybytes())
    doc_id_range = pc.min_max(index["doc_id"]).as_py()
    file_stats = {
        "first_doc_id": doc_id_range["min"],
        "last_doc_id": doc_id_range["max"],
        "n_docs": len(index),
        "n_tokens": n_tokens,
    }
    return {name: pa.array([value], pa.int64()) for name, value in file_stats.items()}


def _may_contain_ids(manifest_entry: dict, requested_ids: np.ndarray) -> bool:
    first = manifest_entry["first_doc_id"]
    last = manifest_entry["last_doc_id"]
    return first is not None and requested_ids.searchsorted(
        first
    ) < requested_ids.searchsorted(last, "right")


def _read_file(
    uri: str, token_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _locate(uri)
    with filesystem.open_input_file(path) as stream:
        reader = SeekableReader(stream)
        index = pa.ipc.open_stream(reader.metadata).read_all()
        id_type = np.dtype(index.schema.metadata[b"id_type"].decode())
        doc_ids = arrays.combine_chunks(index["doc_id"])
        starts = token_offset + arrays.sizes_to_offsets(
            reader.record_sizes // id_type.itemsize
        )
        positions = np.arange(len(doc_ids))
        if requested_ids is not None:
            positions = np.flatnonzero(pc.is_in(doc_ids, pa.array(requested_ids)))
        records = reader.records(positions)
        for batch_start in range(0, len(positions), _DOCUMENTS_PER_BATCH):
            batch_positions = positions[
                batch_start : batch_start + _DOCUMENTS_PER_BATCH
            ]
            payloads = list(islice(records, len(batch_positions)))
            sizes = np.fromiter(map(len, payloads), np.int64) // id_type.itemsize
            ids = np.frombuffer(b"".join(payloads), id_type).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(batch_positions),
                    "start": starts[batch_positions],
                    "n_tokens": sizes,
                    "ids": arrays.to_binary_array(ids, arrays.sizes_to_offsets(sizes)),
                }
            )
