"""Detect benchmark contamination in a corpus, even when numbers, names and units differ.

Benchmark items and documents are normalised to templates, and their token windows are joined on
hash. Slot values are then compared across each item's aligned matches in a document: a real
re-parameterisation replaces each value of the item consistently. Verbatim word windows are also
joined, to catch copies that differ only in case and items that are mostly numbers.

The texts are never shuffled. A size-bounded bitmap filter of the benchmark's windows discards
nearly all corpus windows before the join, with false positives but no false negatives.
Boilerplate that is too short to count as a match never generates document-item pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from lodgelens.llm import arrays
from lodgelens.llm.corpus import document_key, checkpoint, text_hash, select_texts
from lodgelens.llm.templates import LITERAL, PRONOUN, CanonicalTokens, canonicalise
from lodgelens.operators.joins import lookup_join

_WINDOW_SCHEMA = (
    "hash bigint, is_template boolean, width int, at int, first int, last int"
)
_BITS_PER_WINDOW, _MAX_BITMAP_BITS = 256, 2**27


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window.
        min_literals: Minimum number of non-slot tokens for a window to count as evidence.
        min_coverage: Minimum fraction of an item's words covered by matched windows.
        min_words: Number of matched words that is sufficient regardless of coverage.
        min_consistency: Minimum fraction of one-to-one replacements among the matched slots.
    """

    window: int = 8
    min_literals: int = 4
    min_coverage: float = 0.5
    min_words: int = 13
    min_consistency: float = 0.8

    def is_enough(self, matched_words: Column, item_words: Column) -> Column:
        return (matched_words / item_words >= self.min_coverage) | (
            matched_words >= self.min_words
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the highest-coverage match for each document.

    Ties go to the smallest ``item_id``. Returns one row per input row, including duplicates and
    null ids. Null and empty texts are never flagged, and an empty benchmark flags nothing.
    """
    match = struct("item_id", "matched_words", "coverage", "match_kind")
    best_match = min_by(match, struct(-col("coverage"), "item_id"))
    per_document = (
        match_benchmark_items(docs, benchmark, rules)
        .groupBy(document_key())
        .agg(count("*").alias("n_items"), best_match.alias("match"))
    )
    keys = docs.select(document_key(text_hash()))
    return lookup_join(checkpoint(keys), checkpoint(per_document), "key").select(
        "key.doc_id",
        col("match").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "match.*",
    )


def match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Match each document to the ``(item_id, text)`` benchmark items it contains.

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``matched_words``, ``coverage`` and
    ``match_kind``: template if template windows matched additional words, otherwise verbatim.
    Duplicate documents and items produce one row per pair. Texts are never truncated. Null
    texts and items with fewer than ``min_literals`` words never match.
    """
    item_windows = checkpoint(_build_item_windows(benchmark, rules))
    doc_windows = checkpoint(_build_document_windows(docs, item_windows))
    joined = _join_windows(
        doc_windows,
        checkpoint(_flag_boilerplate_windows(item_windows, doc_windows, rules)),
    )

    def collect_union(array_col: Column) -> Column:
        return array_distinct(flatten(collect_set(array_col)))

    # Matches with the same offset form one alignment, whose size is bounded by the item length.
    pair_cols = ("doc_id", "text_hash", "item_id", "item_hash", "item_words")
    offset = col("doc_at") - col("at")
    alignments = joined.groupBy(*pair_cols, "is_template", offset).agg(
        collect_union(sequence("first", "last")).alias("words"),
        collect_union(arrays_zip("slots", "doc_slots")).alias("bindings"),
    )
    distinct_counts = (
        size(array_distinct(f"bindings.{side}")) for side in ("slots", "doc_slots")
    )
    consistent = alignments.filter(
        least(*distinct_counts) >= rules.min_consistency * size("bindings")
    )
    pairs = consistent.groupBy(*pair_cols).agg(
        size(collect_union(col("words"))).alias("matched_words"),
        size(collect_union(when(~col("is_template"), col("words")))).alias(
            "verbatim_words"
        ),
    )
    matched_words = col("matched_words")
    coverage = matched_words / col("item_words")
    match_kind = when(matched_words > col("verbatim_words"), "template").otherwise(
        "verbatim"
    )
    return pairs.filter(rules.is_enough(matched_words, col("item_words"))).select(
        *pair_cols[:3],
        matched_words,
        coverage.alias("coverage"),
        match_kind.alias("match_kind"),
    )


def _flag_boilerplate_windows(
    item_windows: DataFrame, doc_windows: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the item windows found in the corpus, with an ``item`` key and ``is_stock`` flag.

    ``is_stock`` marks boilerplate: an item's most frequent windows, as long as together they cover
    too few words for a match. Every match therefore includes a non-boilerplate window. Items that
    cannot reach the match threshold even across the whole corpus are dropped.
    """
    hash_counts = doc_windows.groupBy("hash").agg(count("*").alias("uses"))
    hash_counts = checkpoint(
        hash_counts.join(item_windows.select("hash").distinct(), "hash", "left_semi")
    )
    matched_windows = lookup_join(
        item_windows, hash_counts, "hash", "inner"
    ).withColumn("item", struct("item_id", "item_hash"))
    word_frequencies = (
        matched_windows.withColumn("word", explode(sequence("first", "last")))
        .groupBy("item", "item_words", "word")
        .agg(F.max("uses").alias("uses"))
    )
    covered_words = row_number().over(Window.partitionBy("item").orderBy(desc("uses")))
    thresholds = (
        word_frequencies.withColumn("covered", covered_words)
        .filter(rules.is_enough(col("covered"), col("item_words")))
        .groupBy("item")
        .agg(F.max("uses").alias("max_uses"))
    )
    is_boilerplate = (col("uses") > col("max_uses")).alias("is_stock")
    return matched_windows.join(thresholds, "item").select(
        *item_windows.columns, "item", is_boilerplate
    )


def _join_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join windows on hash, including boilerplate only for pairs with a non-boilerplate match."""
    distinctive_matches = lookup_join(
        doc_windows, item_windows.filter("NOT is_stock"), "hash", "inner"
    )
    boilerplate = item_windows.filter("is_stock")
    if boilerplate.isEmpty():
        return distinctive_matches
    candidates = checkpoint(
        distinctive_matches.select(document_key(), "item").distinct()
    )
    candidate_boilerplate = lookup_join(candidates, boilerplate, "item", "inner")
    keyed_doc_windows = doc_windows.select("*", document_key()).distinct()
    return distinctive_matches.unionByName(
        candidate_boilerplate.join(keyed_doc_windows, ["key", "hash"]).drop("key")
    )


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches):
            views = canonicalise(batch["text"])
            word_counts = pa.array(np.diff(views[0].bounds))
            keys = batch.drop_columns("text").append_column("item_words", word_counts)
            for is_template, tokens in enumerate(views):
                widths = np.minimum(np.diff(tokens.bounds), rules.window)
                item_indices = arrays.parent_indices(tokens.bounds)
                literal_cumsum = arrays.sizes_to_offsets(tokens.kinds == LITERAL)
                for width in np.unique(widths[widths > 0]).tolist():
                    starts = arrays.window_starts(tokens.bounds, width)
                    has_min_literals = (
                        literal_cumsum[starts + width] - literal_cumsum[starts]
                        >= rules.min_literals
                    )
                    starts = starts[
                        has_min_literals & (widths[item_indices[starts]] == width)
                    ]
                    hashes = _window_hashes(tokens, is_template, width)[starts]
                    yield _build_window_batch(
                        keys, tokens, is_template, width, starts, hashes
                    )

    items = select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    keyed_items = items.select(
        col("doc_id").alias("item_id"), text_hash().alias("item_hash"), "text"
    )
    key_schema = "item_id bigint, item_hash bigint, item_words bigint"
    return keyed_items.mapInArrow(
        extract_windows, f"{key_schema}, {_WINDOW_SCHEMA}, slots array<bigint>"
    ).distinct()


def _build_document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass the bitmap filter and so may match an item window."""
    window_configs = [
        tuple(row)
        for row in item_windows.select("is_template", "width").distinct().collect()
    ]
    bitmap = _build_bitmap_filter(item_windows)
    hash_mask = np.uint64(64 * len(bitmap) - 1)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches):
            views = canonicalise(batch["text"])
            for is_template, width in window_configs:
                tokens = views[is_template]
                hashes = _window_hashes(tokens, is_template, width)
                bit_indices = (hashes & hash_mask).view(np.int64)
                starts = np.flatnonzero(
                    bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1
                )
                text_ends = tokens.bounds[
                    np.searchsorted(tokens.bounds, starts, "right")
                ]
                starts = starts[starts + width <= text_ends]
                keys = batch.drop_columns("text")
                yield _build_window_batch(
                    keys, tokens, is_template, width, starts, hashes[starts]
                )

    schema = f"doc_id bigint, text_hash bigint, {_WINDOW_SCHEMA}, slots array<bigint>"
    windows = (
        select_texts(docs).select("*", text_hash()).mapInArrow(extract_windows, schema)
    )
    return windows.selectExpr(
        "doc_id", "text_hash", "hash", "at AS doc_at", "slots AS doc_slots"
    )


def _build_bitmap_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a bitmap of at most 16 MB, indexed by the low bits of each item window's hash."""
    n_bits = min(
        2 ** (_BITS_PER_WINDOW * item_windows.count() + 63).bit_length(),
        _MAX_BITMAP_BITS,
    )
    bitmap_words = (
        item_windows.selectExpr(f"hash & {n_bits - 1} AS bit")
        .groupBy(expr("bit div 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _window_hashes(
    tokens: CanonicalTokens, is_template: bool, width: int
) -> np.ndarray:
    """Hash each window, adding ``is_template`` so verbatim and template windows do not join."""
    return arrays.hash_windows(tokens.symbols(), width) + np.uint64(is_template)


def _build_window_batch(
    keys: pa.RecordBatch,
    tokens: CanonicalTokens,
    is_template: bool,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per window with its text's keys, token and word positions, and slot values."""
    text_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
    first_word = tokens.positions[tokens.bounds[text_indices]]
    token_indices = starts[:, None] + np.arange(width)
    is_slot = ~np.isin(tokens.kinds[token_indices], (LITERAL, PRONOUN))
    slot_offsets = arrays.sizes_to_offsets(is_slot.sum(axis=1)).astype(np.int32)
    columns = {
        "hash": hashes.view(np.int64),
        "is_template": np.full(len(starts), bool(is_template)),
        "width": np.full(len(starts), width, np.int32),
        "at": (starts - tokens.bounds[text_indices]).astype(np.int32),
        "first": (tokens.positions[starts] - first_word).astype(np.int32),
        "last": (tokens.positions[starts + width] - 1 - first_word).astype(np.int32),
        "slots": pa.ListArray.from_arrays(
            slot_offsets, tokens.values[token_indices[is_slot]].view("i8")
        ),
    }
    return pa.record_batch(
        {name: keys[name].take(text_indices) for name in keys.schema.names} | columns
    )
