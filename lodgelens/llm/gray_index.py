"""Exact Hamming-distance self-join of 64-bit codes using a hierarchical Gray-order index.

Neighbours in Gray order differ in few bits, so consecutive codes are grouped recursively into a
tree. Each node stores the bits common to all its codes, excluding those its ancestors store. A
search accumulates the Hamming distance to these masked patterns as it descends, and prunes a
subtree once the maximum distance is exceeded (Tang et al. 2015).

Codes within distance d match exactly in at least one of d + 1 bit blocks. One index is built per
block, with codes rotated to make that block the prefix, so any prefix mismatch prunes immediately.
This keeps the work per code from growing with the corpus.

Each index is range-partitioned into equal-sized partitions (slices), regardless of skew. A
partition's top-level nodes determine which codes from other partitions may have a neighbour in it
and are replicated to it as probes. Each partition is then searched by one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
)

from lodgelens.llm import arrays
from lodgelens.llm.components import EDGE_SCHEMA, contract_edges
from lodgelens.llm.corpus import broadcast_if_small, get_shuffle_partitions, checkpoint

_FAN_OUT = 4
# Maximum number of (query, node) pairs evaluated per search step.
_MAX_FRONTIER_SIZE = 2**16


class _TreeLevel(NamedTuple):
    """Bit masks and bit patterns of the nodes at one tree depth."""

    masks: np.ndarray
    patterns: np.ndarray


class GrayIndex:
    """Tree index over one partition of unsigned codes, already sorted in Gray order."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        ones, zeros = codes, ~codes
        self.levels: list[_TreeLevel] = []
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), _FAN_OUT)
            shared_ones = np.bitwise_and.reduceat(ones, group_starts)
            shared_zeros = np.bitwise_and.reduceat(zeros, group_starts)
            parent_masks = np.repeat(shared_ones | shared_zeros, _FAN_OUT)[: len(ones)]
            self.levels.insert(0, _TreeLevel((ones | zeros) & ~parent_masks, ones))
            ones, zeros = shared_ones, shared_zeros
        self.levels.insert(0, _TreeLevel(ones | zeros, ones))

    def search(
        self, queries: np.ndarray, max_distance: int, exact_match_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query-code pairs within ``max_distance`` whose masked bits are equal."""
        stack = [
            (
                0,
                queries,
                np.zeros(len(queries), np.int64),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > _MAX_FRONTIER_SIZE:
                stack.append(
                    (depth, *(column[_MAX_FRONTIER_SIZE:] for column in frontier))
                )
            query, node, distance = (column[:_MAX_FRONTIER_SIZE] for column in frontier)
            level = self.levels[depth]
            diff_bits = (query ^ level.patterns[node]) & level.masks[node]
            distance = distance + np.bitwise_count(diff_bits)
            is_match = (distance <= max_distance) & (
                diff_bits & np.uint64(exact_match_mask) == 0
            )
            query = query[is_match]
            node = node[is_match]
            distance = distance[is_match]
            if depth + 1 == len(self.levels):
                yield query, self.codes[node]
            elif len(query):
                first_child = node * _FAN_OUT
                n_children = np.minimum(
                    len(self.levels[depth + 1].masks) - first_child, _FAN_OUT
                )
                children = arrays.concat_ranges(first_child, n_children)
                next_frontier = (
                    query.repeat(n_children),
                    children,
                    distance.repeat(n_children),
                )
                stack.append((depth + 1, *next_frontier))


def find_hamming_edges(
    codes: DataFrame, max_distance: int, slice_rows: int = 2_000_000
) -> DataFrame:
    """Return ``(node, root)`` edges connecting all ``code`` pairs within ``max_distance``.

    ``codes`` must be distinct and cheap to re-read. Each task contracts the edges it finds, so
    a dense cluster produces about one edge per code rather than one per pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie from 0 to 63")
    n_blocks = max_distance + 1
    block_bits = 64 // n_blocks
    shifts = [block * block_bits for block in range(n_blocks)]
    rotations = array(*(_rotate_left(col("code"), shift) for shift in shifts))
    entries = codes.select(posexplode(rotations).alias("block", "code"))
    # A code's Gray-order rank is the prefix XOR of its bits, starting from the most significant.
    entries = entries.withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )

    n_partitions = max(
        math.ceil(codes.count() * n_blocks / slice_rows), get_shuffle_partitions(codes)
    )
    partitioned = entries.repartitionByRange(n_partitions, "block", "rank")
    local_codes = checkpoint(partitioned.withColumn("slice", spark_partition_id()))
    probe_codes = _replicate_probe_codes(
        local_codes, max_distance, block_bits
    ).withColumn("visits", lit(True))
    all_codes = local_codes.withColumn("visits", lit(False)).unionByName(probe_codes)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, runs in groupby(_iter_code_runs(batches), lambda run: run[0]):
            edges = _find_partition_edges(
                (run[1:] for run in runs), max_distance, block_bits
            )
            rotation = np.uint64(shifts[block])
            unrotated = [
                (endpoint >> rotation | endpoint << (64 - rotation) % 64).view(np.int64)
                for endpoint in edges
            ]
            yield pa.record_batch(list(contract_edges(*unrotated)), ["node", "root"])

    return (
        all_codes.repartitionById(n_partitions, col("slice"))
        .sortWithinPartitions("block", "visits", "rank")
        .select("block", "visits", "code")
        .mapInArrow(search_partition, EDGE_SCHEMA)
    )


def _rotate_left(code: Column, shift: int) -> Column:
    return shiftleft(code, shift).bitwiseOR(shiftrightunsigned(code, (64 - shift) % 64))


def _replicate_probe_codes(
    local_codes: DataFrame, max_distance: int, block_bits: int
) -> DataFrame:
    """Replicate each code to every later partition whose top-level nodes may contain a neighbour.

    A partition can share only its first block prefix with earlier partitions. Codes with that
    prefix form two top-level nodes, split at the first differing rank bit to keep patterns long.
    """

    def block_prefix(rank_col: str) -> Column:
        return shiftrightunsigned(rank_col, 64 - block_bits)

    entries = local_codes.withColumn("lead", block_prefix("rank"))
    rank_ranges = local_codes.groupBy("slice", "block").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    nodes = (
        entries.join(broadcast(rank_ranges), ["slice", "block"])
        .filter(col("lead") == block_prefix("first"))
        .groupBy(
            col("slice").alias("target"),
            "block",
            "lead",
            expr("rank ^ first < rank ^ last"),
        )
        .agg(
            bit_and("code").alias("pattern"),
            expr("bit_and(code) | ~bit_or(code) AS mask"),
        )
        .select("target", "block", "lead", "pattern", "mask")
    )
    probe_codes = entries.join(
        broadcast_if_small(checkpoint(nodes)), ["block", "lead"]
    ).filter(f"target > slice AND bit_count((code ^ pattern) & mask) <= {max_distance}")
    return probe_codes.select("block", "code", "rank", col("target").alias("slice"))


def _iter_code_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Yield runs of consecutive codes that share the same block and probe flag."""
    for batch in batches:
        block, is_probe, codes = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        starts = np.flatnonzero(arrays.run_start_mask(block, is_probe))
        for start, run in zip(starts, np.split(codes.view(np.uint64), starts[1:])):
            yield block[start], is_probe[start], run


def _find_partition_edges(
    runs: Iterator[tuple[bool, np.ndarray]], max_distance: int, block_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index the local codes, which must come first, then query with both local and probe codes."""
    prefix_mask = (2**block_bits - 1) << (64 - block_bits)
    edge_batches = [(np.zeros(0, np.uint64),) * 2]
    n_new_edges = 0
    for is_probe, group in groupby(runs, lambda run: run[0]):
        batches = (codes for _, codes in group)
        if not is_probe:
            index = GrayIndex(np.concatenate(list(batches)))
            batches = [index.codes]
        for queries in batches:
            for query, neighbour in index.search(queries, max_distance, prefix_mask):
                is_distinct = query != neighbour
                edge_batches.append((query[is_distinct], neighbour[is_distinct]))
                n_new_edges += is_distinct.sum()
                if n_new_edges > max(len(edge_batches[0][0]), 16 * _MAX_FRONTIER_SIZE):
                    edge_batches = [
                        contract_edges(*map(np.concatenate, zip(*edge_batches)))
                    ]
                    n_new_edges = 0
    return tuple(map(np.concatenate, zip(*edge_batches)))
