"""Exact substring deduplication: remove passages that already occur in earlier documents.

Documents are hash-partitioned into shards of a few megabytes, and duplicates are found in two steps:

1. Each window's anchor is the minimum hash of its shorter word n-grams, so identical windows have
   identical anchors (winnowing, Schleimer et al. 2003). Shards exchange only anchors, about one
   per 16 words, to find duplicate candidates.
2. Candidate windows are verified with 96-bit hashes of all their words and matched to the first
   document that contains them. Windows that always occur together are merged into passages.

Each shard then compiles its duplicate passages into an Aho-Corasick automaton and scans its
documents to locate every occurrence. A shard emits each anchor and window only once, regardless of
how many of its documents contain it, and automaton size does not grow with the corpus. The texts
are shuffled once.
"""

from __future__ import annotations

import math
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from lodgelens.llm import arrays
from lodgelens.llm.corpus import estimate_num_shards, select_texts
from lodgelens.llm.packets import PacketCodec, assign_buckets, group_by_receiver

# A shard's first occurrence of an anchor or window, and the match returned for each duplicate.
_OCCURRENCE_CODEC = PacketCodec(
    hash="<u8", check="<u4", doc_id="<i8", place="<u4", flags="u1"
)
_DUPLICATE_MATCH_CODEC = PacketCodec(first_id="<i8", place="<u4", flags="u1")
# Flags: also occurs in a later document of the shard; always co-occurs with the previous window.
_HELD_AGAIN, _CONTINUES = 1, 2

_SHARDS_PER_BUCKET = 3
# The automaton's trie is freed recursively, so longer passages are split into overlapping patterns.
_MAX_PATTERN_WINDOWS = 1000
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 2**22
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed`` and the
    ``removed`` spans as zero-based, end-exclusive word offsets. Each word is removed with its
    trailing whitespace. Duplicates are detected in the original input, not in the remaining text.

    The output has one row per input row, so empty input gives empty output. Null texts are treated
    as empty, and long texts are searched in full. Rows with the same id, including duplicate rows,
    are never deduplicated against each other. A null id is treated as the largest possible id.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    n_shards = estimate_num_shards(docs, shard_bytes)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(n_shards // _SHARDS_PER_BUCKET, cores)

    def find_duplicates(occurrences: DataFrame, include_first: bool) -> GroupedData:
        buckets = group_by_receiver(occurrences, n_buckets)
        matches = buckets.applyInArrow(
            lambda rows: _resolve_duplicates(rows, include_first),
            _DUPLICATE_MATCH_CODEC.schema,
        )
        return group_by_receiver(matches, n_shards)

    shard_id = pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int")
    shards = group_by_receiver(
        select_texts(docs).withColumn("receiver", shard_id), n_shards
    )
    anchors = shards.applyInArrow(
        lambda rows: _Shard(rows, window).report_anchors(n_buckets),
        _OCCURRENCE_CODEC.schema,
    )
    windows = shards.cogroup(find_duplicates(anchors, include_first=True)).applyInArrow(
        lambda rows, matches: _Shard(rows, window).report_windows(matches, n_buckets),
        _OCCURRENCE_CODEC.schema,
    )
    return shards.cogroup(find_duplicates(windows, include_first=False)).applyInArrow(
        lambda rows, matches: _Shard(rows, window).without_passages(matches),
        _RESULT_SCHEMA,
    )


def _group_by_hash(
    hashes: np.ndarray, checksums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices by hash and checksum, and the group boundaries in that order."""
    order = np.lexsort((checksums, hashes))
    return order, np.flatnonzero(
        np.append(arrays.run_start_mask(hashes[order], checksums[order]), True)
    )


def _resolve_duplicates(rows: pa.Table, include_first: bool) -> pa.Table:
    """Return each shard's duplicate occurrences with the id of the first document containing them.

    With ``include_first``, the shard of that first document also receives a match.
    """
    occurrences = _OCCURRENCE_CODEC.unpack(rows)
    order, bounds = _group_by_hash(occurrences["hash"], occurrences["check"])
    group_ids = np.empty_like(order)
    group_ids[order] = arrays.parent_indices(bounds)
    first_id = np.minimum.reduceat(occurrences["doc_id"][order], bounds[:-1])[group_ids]
    is_match = (occurrences["doc_id"] > first_id) | (
        occurrences["flags"] & _HELD_AGAIN > 0
    )
    if include_first:
        is_match = np.logical_or.reduceat(is_match[order], bounds[:-1])[group_ids]
    passthrough = {name: occurrences[name][is_match] for name in ("place", "flags")}
    bucket = rows["receiver"][0].as_py()
    return _DUPLICATE_MATCH_CODEC.pack(
        bucket,
        occurrences["sender"][is_match],
        first_id=first_id[is_match],
        **passthrough,
    )


class _Shard:
    """A shard's documents sorted by id. Positions (``place``) are shard-wide word offsets."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window = window
        self.doc_ids = self.rows["doc_id"].fill_null(2**63 - 1).to_numpy()
        self.words = arrays.WordBatch.split(self.rows["text"])

    @cached_property
    def hashes(self) -> np.ndarray:
        return arrays.hash_strings(self.words.strings)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.bounds, positions, "right") - 1

    def anchor_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start position and length of each run of windows sharing an anchor."""
        ngram_size = max(2 * self.window // 5, 1)
        min_hashes = arrays.hash_windows(self.hashes, ngram_size)
        span = 1
        while step := min(span, self.window - ngram_size + 1 - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        positions = arrays.window_starts(self.words.bounds, self.window)
        starts = np.flatnonzero(
            arrays.run_start_mask(
                min_hashes[positions], positions - np.arange(len(positions))
            )
        )
        sizes = np.diff(starts, append=len(positions))
        # Minimum hashes are skewed towards low values, so rehash them before bucketing.
        return arrays.mix64(min_hashes[positions[starts]]), positions[starts], sizes

    def report_anchors(self, n_buckets: int) -> pa.Table:
        anchors, positions, _ = self.anchor_runs()
        return self._report(
            anchors, np.zeros(len(anchors), np.uint32), positions, n_buckets
        )

    def report_windows(self, duplicate_anchors: pa.Table, n_buckets: int) -> pa.Table:
        anchors, positions, sizes = self.anchor_runs()
        match_positions = _DUPLICATE_MATCH_CODEC.unpack(duplicate_anchors)["place"]
        is_candidate = np.isin(
            anchors, anchors[np.searchsorted(positions, match_positions)]
        )
        positions = arrays.concat_ranges(positions[is_candidate], sizes[is_candidate])
        hashes = arrays.hash_windows(self.hashes, self.window)[positions]
        checksums = arrays.hash_windows(
            arrays.mix64(self.hashes), self.window, arrays.MIX_2
        )[positions]
        return self._report(hashes, checksums.astype(np.uint32), positions, n_buckets)

    def _report(
        self,
        hashes: np.ndarray,
        checksums: np.ndarray,
        positions: np.ndarray,
        n_buckets: int,
    ) -> pa.Table:
        order, bounds = _group_by_hash(hashes, checksums)
        first = order[bounds[:-1]]
        last = order[bounds[1:] - 1]
        counts = np.diff(bounds)
        group_ids = np.empty_like(order)
        group_ids[order] = arrays.parent_indices(bounds)
        prev_group = np.where(
            np.diff(positions, prepend=-2) == 1, np.roll(group_ids, 1), -1
        )
        same_predecessor = (
            arrays.sums((prev_group == prev_group[first][group_ids])[order], bounds)
            == counts
        )
        is_continuation = (
            same_predecessor
            & (prev_group[first] >= 0)
            & (counts[prev_group[first]] == counts)
        )
        doc_ids = self.doc_ids[self.document_at(positions)]
        return _OCCURRENCE_CODEC.pack(
            self.rows["receiver"][0].as_py(),
            assign_buckets(hashes[first], n_buckets),
            hash=hashes[first],
            check=checksums[first],
            doc_id=doc_ids[first],
            place=positions[first],
            flags=(doc_ids[last] > doc_ids[first]) * _HELD_AGAIN
            | is_continuation * _CONTINUES,
        )

    def without_passages(self, duplicate_windows: pa.Table) -> pa.Table:
        starts, ends, first_ids = self._locate(*self._passages(duplicate_windows))
        is_duplicate = self.doc_ids[self.document_at(starts)] > first_ids
        return self._cut(
            arrays.range_coverage_mask(
                starts[is_duplicate], ends[is_duplicate], len(self.words.strings)
            )
        )

    def _passages(
        self, duplicate_windows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's first position in the shard, length and first document id."""
        matches = _DUPLICATE_MATCH_CODEC.unpack(duplicate_windows)
        order = np.argsort(matches["place"])
        positions = matches["place"][order].astype(np.int64)
        first_ids = matches["first_id"][order]
        run_ids = positions - np.arange(len(positions))
        chunk_ids = positions // _MAX_PATTERN_WINDOWS
        is_start = arrays.run_start_mask(run_ids, chunk_ids, first_ids)
        starts = np.flatnonzero(is_start | (matches["flags"][order] & _CONTINUES == 0))
        lengths = np.diff(starts, append=len(positions)) + self.window - 1
        return positions[starts], lengths, first_ids[starts]

    def _locate(
        self, positions: np.ndarray, lengths: np.ndarray, first_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and first document id of every passage occurrence in the shard."""
        if not len(positions):
            return positions, positions, first_ids
        encoded, width = _encode_word_ids(*self.words.numbered())
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id, (position, length) in enumerate(
            zip(positions.tolist(), lengths.tolist())
        ):
            automaton.add_word(
                encoded[position * width : (position + length) * width], passage_id
            )
        automaton.make_automaton()
        bounds = self.words.bounds.tolist()
        matches = (
            (start + (last + 1) // width, passage_id)
            for start, end in zip(bounds, bounds[1:])
            for last, passage_id in automaton.iter(encoded[start * width : end * width])
        )
        ends, passage_ids = np.fromiter(matches, (np.int64, 2)).T
        return ends - lengths[passage_ids], ends, first_ids[passage_ids]

    def _cut(self, is_removed: np.ndarray) -> pa.Table:
        removed = np.flatnonzero(is_removed)
        is_start = arrays.run_start_mask(
            removed - np.arange(len(removed)), self.document_at(removed)
        )
        starts = removed[is_start]
        ends = removed[np.roll(is_start, -1)] + 1
        doc_indices = self.document_at(starts)
        bounds = self.words.bounds

        data, text_bounds = arrays.to_ragged_bytes(self.rows["text"])
        is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
        can_start_word = np.append(True, is_space)
        can_start_word[text_bounds] = True
        word_offsets = np.flatnonzero(can_start_word & np.append(~is_space, True))
        byte_ranges = [
            word_offsets[starts],
            np.minimum(word_offsets[ends], text_bounds[doc_indices + 1]),
        ]
        segment_sizes = np.diff(
            np.column_stack(byte_ranges).ravel(), prepend=0, append=len(data)
        )
        output_bytes = data[
            (np.arange(len(segment_sizes)) % 2 == 0).repeat(segment_sizes)
        ]
        span_bounds = np.searchsorted(doc_indices, np.arange(len(bounds)))
        output_bounds = (
            text_bounds
            - arrays.sizes_to_offsets(byte_ranges[1] - byte_ranges[0])[span_bounds]
        )

        doc_starts = bounds[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "text": arrays.to_binary_array(output_bytes, output_bounds).view(
                    pa.string()
                ),
                "n_words": np.diff(bounds),
                "n_removed": arrays.sums(is_removed, bounds),
                "removed": pa.ListArray.from_arrays(
                    span_bounds.astype(np.int32), spans
                ),
            }
        )


def _encode_word_ids(ids: np.ndarray, vocabulary: pa.Array) -> tuple[str, int]:
    """Encode word ids as base-64 digits, and return the string and the number of digits per word.

    The automaton scans a node's children linearly, so a small alphabet keeps it fast. Each word's
    first digit uses a separate alphabet, so matches can only start at word boundaries.
    """
    width = math.ceil(len(vocabulary).bit_length() / 6)
    digits = np.column_stack(
        [(ids >> 6 * digit & 63).astype(np.uint8) for digit in range(width)]
    )
    digits[:, 0] += 64
    return digits.tobytes().decode("ascii"), width
