"""Near-duplicate detection using SimHash fingerprints (Charikar 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, to_json

from lodgelens.llm import arrays
from lodgelens.llm.components import connected_components
from lodgelens.llm.corpus import (
    broadcast_if_small,
    document_key,
    drop_documents,
    pack_keyed_rows,
    checkpoint,
    text_hash,
    select_texts,
)
from lodgelens.llm.gray_index import find_hamming_edges
from lodgelens.operators.joins import lookup_join


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, seed: int = 42
) -> DataFrame:
    """Return each document's ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first``.

    Documents share an edge if their fingerprints are within Hamming distance ``max_distance``.
    Each group is a connected component, and ``component_id`` is its smallest id. ``is_first``
    marks the canonical document, the one with that id; null ids sort last, and ``text_hash``
    breaks ties between equal ids.

    Fingerprints are deduplicated before the search, so exact duplicates cost a single entry.
    Returns one row per input row; duplicate rows get identical results, and empty input gives an
    empty result. Null and empty texts have fingerprint zero, which is matched like any other.
    Long texts are not truncated.
    """
    fingerprints_df = checkpoint(compute_fingerprints(docs, shingle_words, seed))
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash")
    codes_df = checkpoint(
        fingerprints_df.groupBy(col("fingerprint").alias("code")).agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )
    roots_df = connected_components(
        find_hamming_edges(codes_df.select("code"), max_distance)
    )
    members_df = codes_df.join(
        roots_df.withColumnRenamed("node", "code"), "code", "left"
    )
    members_df = checkpoint(members_df.withColumn("root", coalesce("root", "code")))
    groups_df = members_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n").alias("n")
    )
    # A singleton is its own canonical document, so only larger groups need a lookup.
    canonical_df = lookup_join(
        members_df.select("code", "root"),
        checkpoint(groups_df.filter("n > 1")),
        "root",
        "inner",
    )
    lookup_df = checkpoint(
        canonical_df.select(col("code").alias("fingerprint"), "first")
    )
    canonical_key = coalesce("first", sort_key)
    return lookup_join(fingerprints_df, lookup_df, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, seed: int = 42
) -> DataFrame:
    """Keep the canonical document of each near-duplicate group, with all its columns.

    If several rows share its id and text, the row whose JSON representation sorts first is kept.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance, seed)
    counts_df = groups_df.groupBy("doc_id", "text_hash", "is_first").count()
    duplicates_df = checkpoint(counts_df.filter("NOT is_first OR count > 1"))
    unique_df = drop_documents(docs, duplicates_df)
    tied_keys_df = duplicates_df.filter("is_first").select(document_key())
    if not tied_keys_df.count():
        return unique_df
    tied_rows_df = pack_keyed_rows(docs).join(
        broadcast_if_small(tied_keys_df), "key", "left_semi"
    )
    deduped_df = tied_rows_df.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_df.union(deduped_df.select("row.*"))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a 64-bit SimHash ``fingerprint`` for each text.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` consecutive words (or all the
    words of a shorter text) is joined with spaces and hashed with XXH64. A fingerprint bit is set
    if it is set in more than half of the shingle hashes.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, 2**19):
            bits = _majority_bits(*_shingle_hashes(batch["text"], shingle_words, seed))
            yield batch.select(["doc_id", "text_hash"]).append_column(
                "fingerprint", pa.array(bits)
            )

    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    return (
        select_texts(docs)
        .select("*", text_hash())
        .mapInArrow(fingerprint_batches, schema)
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.WordBatch.split(pc.ascii_lower(texts.cast(pa.string())))
    word_bytes, offsets = arrays.to_ragged_bytes(
        pc.binary_join_element_wise(words.strings, "", " ")
    )
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = arrays.concat_ranges(words.bounds[:-1], n_shingles)
    ends = starts + np.minimum(n_words, shingle_words).repeat(n_shingles)
    spans = map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist())
    shingles = map(word_bytes.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", len(starts)
    )
    return hashes, arrays.sizes_to_offsets(n_shingles)


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes.

    Bits are counted with per-byte histograms, which takes an eighth of the work of unpacking them.
    """
    n_texts = len(bounds) - 1
    bin_offsets = 256 * arrays.parent_indices(bounds)
    bit_table = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    counts = [
        np.bincount(bin_offsets + byte, minlength=256 * n_texts).reshape(n_texts, 256)
        @ bit_table
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(counts) > np.diff(bounds)[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
