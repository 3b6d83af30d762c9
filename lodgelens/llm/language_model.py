"""N-gram language model scoring with deleted interpolation smoothing (Jelinek and Mercer 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimate of
each order. Interpolation weights are bucketed by the log2 frequency of the token's contexts and
fitted by expectation-maximisation (EM) on leave-one-out counts: each training document is held
out in turn by subtracting its own n-grams from the counts.

N-grams are not pruned, and count tables are never broadcast or collected. Texts are stored as
blocks of token ids. Each block shuffles its distinct n-gram hashes and local counts to reducers,
which return the global counts. This pre-aggregation avoids skew, as even the most frequent word
costs one record per block. Only the weights are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from lodgelens.llm import arrays
from lodgelens.llm.corpus import checkpoint, select_texts
from lodgelens.llm.packets import VARINT, PacketCodec, assign_buckets, group_by_receiver

MAX_ORDER = 5

_LOCAL_COUNT_CODEC = PacketCodec(hash="<u8", uses=VARINT)
_TOTAL_COUNT_CODEC = PacketCodec(uses=VARINT)
_TOKENS_PER_BUCKET = 2_000_000

# Weight buckets and held-out histogram cells are bit-packed keys. A bucket has one digit per
# context. A cell has one digit per estimate: its log2 distance below the largest estimate,
# quantised in steps of 0.5. The maximum digit value encodes an estimate of zero.
_DIGIT_BITS, _STEPS_PER_OCTAVE = 6, 2
_DIGIT_MASK = 2**_DIGIT_BITS - 1

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, vocabulary binary, "
    "tokens binary, n_tokens bigint, train_tokens bigint, train_docs bigint"
)
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class _TrainingStats:
    """Token count, document count and vocabulary size of the training data."""

    tokens: int
    documents: int
    vocabulary: int


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, block_bytes: int = 6 * 2**20
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Tokens are the ASCII-lowercased words plus one end-of-document token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score``
    (the text's log10 probability), ``perplexity`` and ``base_score`` (its log10 probability under
    an add-one smoothed unigram baseline). All out-of-vocabulary words share one vocabulary entry.

    The output has one row per input row, so empty input gives empty output. Duplicate rows are
    each counted, and ids do not affect the scores. A null or empty text has only the end token,
    and long texts are not truncated. Without training rows, every probability is 1. N-grams are
    identified by 64-bit hashes.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie from 1 to {MAX_ORDER}")
    flagged = docs.select(
        "doc_id", "text", coalesce(is_training, lit(False)).alias("trains")
    )
    blocks = _tokenise_blocks(select_texts(flagged, "trains"), block_bytes)
    sizes = blocks.groupBy().sum("n_tokens", "train_tokens", "train_docs").first()
    n_tokens, train_tokens, train_docs = (size or 0 for size in sizes)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(n_tokens / _TOKENS_PER_BUCKET), parallelism)

    # Count one order at a time, highest first, so only one order needs scratch space at once.
    counts = [
        checkpoint(_count_ngrams(blocks, n, n_buckets)) for n in range(order, 0, -1)
    ]
    stats = _TrainingStats(
        train_tokens, train_docs, counts[-1].agg(F.sum("n_distinct")).first()[0] or 0
    )

    # Fit and score in a single query so both reuse the same shuffle of blocks and counts.
    counts_by_block = (
        reduce(DataFrame.unionByName, counts)
        .repartition("receiver")
        .groupBy("receiver")
    )
    partitioned = blocks.repartition("block")

    def build_histogram(block: pa.Table, count_packets: pa.Table) -> pa.Table:
        return _TokenBlock(block).held_out_cells(count_packets, order, stats)

    def score_block(block: pa.Table, count_packets: pa.Table) -> pa.Table:
        return _TokenBlock(block).scores(
            count_packets, order, stats, dict(block["weights"][0].as_py())
        )

    cogrouped = partitioned.groupBy("block").cogroup(counts_by_block)
    cells = cogrouped.applyInArrow(
        build_histogram, "bucket bigint, cell bigint, events bigint"
    )
    histogram = cells.groupBy("bucket", "cell").agg(F.sum("events").alias("events"))
    bucket_weights = histogram.groupBy("bucket").applyInArrow(
        lambda rows: _fit_bucket_weights(rows, order),
        "bucket bigint, weights array<double>",
    )
    weights = bucket_weights.agg(
        map_from_entries(collect_list(struct("bucket", "weights")))
    )
    weighted = (
        partitioned.withColumn("weights", weights.scalar())
        .groupBy("block")
        .cogroup(counts_by_block)
    )
    scores = checkpoint(weighted.applyInArrow(score_block, _SCORE_SCHEMA))
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _tokenise_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenise texts into one checkpointed row per block, each with a unique ``block`` id."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, block_bytes):
            words = arrays.WordBatch.split(pc.ascii_lower(batch["text"]))
            word_ids, distinct_words = words.numbered()
            tokens = np.insert(word_ids, words.bounds[1:], len(distinct_words)).astype(
                "<i4"
            )
            vocabulary = np.append(
                arrays.hash_strings(distinct_words), np.uint64(0)
            ).astype("<u8")
            train_mask, lengths = (
                batch["trains"].to_numpy(False),
                np.diff(words.bounds) + 1,
            )
            block = {
                "doc_ids": batch["doc_id"],
                "trains": pa.array(train_mask),
                "lengths": pa.array(lengths),
            }
            # Byte-shuffle the token ids: grouping bytes by significance improves compression.
            byte_planes = tokens.view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(train_mask)], block[name])
                    for name in block
                }
                | {
                    "vocabulary": [vocabulary.tobytes()],
                    "tokens": [zstandard.compress(byte_planes, 1)],
                    "n_tokens": [len(tokens)],
                    "train_tokens": [lengths[train_mask].sum()],
                    "train_docs": [train_mask.sum()],
                }
            )

    # Derive block ids from positions in the checkpoint files so they are stable across retries.
    checkpointed = checkpoint(texts.mapInArrow(encode_blocks, _BLOCK_SCHEMA))
    row_idx = monotonically_increasing_id() % 2**33
    block_id = row_idx * checkpointed.rdd.getNumPartitions() + spark_partition_id()
    return checkpointed.withColumn("block", block_id.cast("int"))


def _count_ngrams(blocks: DataFrame, n: int, n_buckets: int) -> DataFrame:
    """Return the global training counts of each block's distinct n-grams, in hash order."""

    def count_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                block = _TokenBlock(batch.slice(row_idx, 1))
                ngrams = next(islice(block.grams(), n - 1, None))
                sort_idx = np.argsort(ngrams)
                offsets = np.flatnonzero(
                    np.append(arrays.run_start_mask(ngrams[sort_idx]), True)
                )
                hashes = ngrams[sort_idx[offsets[:-1]]]
                counts = arrays.sums(
                    block.trains.repeat(block.lengths)[sort_idx], offsets
                )
                buckets = assign_buckets(hashes, n_buckets)
                packets = _LOCAL_COUNT_CODEC.pack(
                    block.number, buckets, hash=hashes, uses=counts
                )
                yield from packets.to_batches()

    def merge_counts(packets: pa.Table) -> pa.Table:
        local = _LOCAL_COUNT_CODEC.unpack(packets)
        _, ngram_ids = np.unique(local["hash"], return_inverse=True)
        totals = np.bincount(ngram_ids, local["uses"]).astype(np.int64)
        count_packets = _TOTAL_COUNT_CODEC.pack(
            packets["receiver"][0].as_py(), local["sender"], uses=totals[ngram_ids]
        )
        n_distinct = np.count_nonzero(totals) * (np.arange(len(count_packets)) == 0)
        return count_packets.append_column("n_distinct", pa.array(n_distinct))

    return (
        group_by_receiver(
            blocks.mapInArrow(count_locally, _LOCAL_COUNT_CODEC.schema), n_buckets
        )
        .applyInArrow(merge_counts, f"{_TOTAL_COUNT_CODEC.schema}, n_distinct bigint")
        .withColumn("n", lit(n))
    )


class _TokenBlock:
    """Decoded tokens of the documents in one block row."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.bounds = arrays.sizes_to_offsets(self.lengths)
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"][0].as_py()), np.uint8
        )
        token_ids = np.column_stack(byte_planes.reshape(4, -1)).view("<i4").ravel()
        self.tokens = np.frombuffer(row["vocabulary"][0].as_py(), "<u8")[token_ids]

    def previous(self, values: np.ndarray, at_start: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``at_start`` for each document's first token."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = at_start
        return shifted

    def grams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2, and so on."""
        ngrams = self.tokens
        while True:
            yield ngrams
            context = self.previous(ngrams, at_start=arrays.MIX_1)
            ngrams = arrays.mix64(context * np.uint64(arrays.GOLDEN) + self.tokens)

    def counts(
        self, count_packets: pa.Table, order: int, without_own: bool
    ) -> Iterator[np.ndarray]:
        """Yield, for each order, the training count of the n-gram ending at each token.

        If ``without_own`` is set, subtract the occurrences in the token's own document.
        """
        for n, ngrams in zip(range(1, order + 1), self.grams()):
            _, ngram_ids = np.unique(ngrams, return_inverse=True)
            counts = _TOTAL_COUNT_CODEC.unpack(
                count_packets.filter(pc.field("n") == n)
            )["uses"][ngram_ids]
            if without_own:
                sorted_keys = np.sort(ngram_ids << 32 | np.arange(len(ngram_ids)))
                token_idx = sorted_keys & 0xFFFFFFFF
                is_start = arrays.run_start_mask(
                    sorted_keys >> 32, arrays.parent_indices(self.bounds)[token_idx]
                )
                in_doc_counts = np.diff(np.flatnonzero(is_start), append=len(ngram_ids))
                counts[token_idx] -= in_doc_counts.repeat(in_doc_counts)
            yield counts

    def events(
        self,
        counts: list[np.ndarray],
        token_idx: np.ndarray,
        stats: _TrainingStats,
        without_own: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the given tokens' buckets and probability estimates (uniform first) in chunks."""
        contexts = [(stats.tokens - without_own * self.lengths).repeat(self.lengths)]
        contexts += [
            self.previous(lower_order, stats.documents - without_own)
            for lower_order in counts[:-1]
        ]
        for chunk in np.array_split(token_idx, len(token_idx) // 2**16 + 1):
            buckets = np.zeros(len(chunk), np.int64)
            estimates = np.full(
                (len(counts) + 1, len(chunk)), 1 / (stats.vocabulary + 1)
            )
            for n, (count, context) in enumerate(zip(counts, contexts)):
                context_counts = context[chunk]
                estimates[n + 1] = count[chunk] / np.maximum(context_counts, 1)
                log2_bins = np.frexp(context_counts)[1] if n else context_counts > 0
                buckets |= log2_bins.astype(np.int64) << _DIGIT_BITS * n
            yield buckets, estimates

    def held_out_cells(
        self, count_packets: pa.Table, order: int, stats: _TrainingStats
    ) -> pa.Table:
        """Build a histogram of the training tokens' leave-one-out estimates.

        Tokens are binned by the ratios between their estimates, as the fit depends only on these.
        """
        counts = list(self.counts(count_packets, order, without_own=True))
        token_idx = np.flatnonzero(self.trains.repeat(self.lengths))
        chunks = []
        for buckets, estimates in self.events(
            counts, token_idx, stats, without_own=True
        ):
            ratios = np.maximum(estimates / estimates.max(axis=0), 2.0**-_DIGIT_MASK)
            digits = np.minimum(
                np.rint(-_STEPS_PER_OCTAVE * np.log2(ratios)), _DIGIT_MASK
            )
            cells = (
                digits.astype(np.int64) << _DIGIT_BITS * np.arange(order + 1)[:, None]
            ).sum(0)
            chunks.append(pa.table({"bucket": buckets, "cell": cells}))
        cells = pa.concat_tables(chunks).group_by(["bucket", "cell"], use_threads=False)
        return cells.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "events"}
        )

    def scores(
        self,
        count_packets: pa.Table,
        order: int,
        stats: _TrainingStats,
        weights: dict[int, list[float]],
    ) -> pa.Table:
        counts = list(self.counts(count_packets, order, without_own=False))
        log_probs = []
        for buckets, estimates in self.events(
            counts, np.arange(len(self.tokens)), stats, False
        ):
            encoded_buckets = pa.array(buckets).dictionary_encode()
            bucket_weights = [
                weights.get(bucket) or _uniform_weights(bucket, order)
                for bucket in encoded_buckets.dictionary.tolist()
            ]
            token_weights = np.array(bucket_weights)[encoded_buckets.indices.to_numpy()]
            log_probs.append(np.log10(np.einsum("tn,nt->t", token_weights, estimates)))
        baseline_log_probs = np.log10(
            (counts[0] + 1) / (stats.tokens + stats.vocabulary + 1)
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "held_out": ~self.trains,
                "n_tokens": self.lengths,
                "n_known": arrays.sums(counts[0] > 0, self.bounds),
                "train_tokens": np.full(len(self.lengths), stats.tokens),
                "base_score": np.add.reduceat(baseline_log_probs, self.bounds[:-1]),
                "score": np.add.reduceat(np.concatenate(log_probs), self.bounds[:-1]),
            }
        )


def _unpack_digits(packed: np.ndarray | int, n_digits: int) -> np.ndarray:
    return (
        np.asarray(packed)[..., None] >> _DIGIT_BITS * np.arange(n_digits) & _DIGIT_MASK
    )


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    """Return equal weights for the uniform estimate and each order with an observed context."""
    is_defined = np.append(True, _unpack_digits(bucket, order) > 0)
    return is_defined / is_defined.sum()


def _fit_bucket_weights(histogram: pa.Table, order: int) -> pa.Table:
    """Fit one bucket's weights by EM. A single pseudocount keeps every defined weight positive."""
    histogram = histogram.sort_by("cell")
    bucket = histogram["bucket"][0].as_py()
    event_counts = histogram["events"].to_numpy()
    digits = _unpack_digits(histogram["cell"].to_numpy(), order + 1)
    estimates = np.where(digits < _DIGIT_MASK, 2.0 ** (-digits / _STEPS_PER_OCTAVE), 0)
    weights = prior = _uniform_weights(bucket, order)
    for _ in range(500):
        expected_counts = (
            weights * ((event_counts / (estimates @ weights)) @ estimates) + prior
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < 1e-6:
            break
    return pa.table({"bucket": [bucket], "weights": [weights.tolist()]})
