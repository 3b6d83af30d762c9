"""Test deleted interpolation against reference n-gram counts and exact expectation-maximization."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lodgelens.llm import queries
from lodgelens.llm.language_model import score_documents
from lodgelens.session import materialize
from tests.llm.corpora import (
    make_corpus,
    lower_ascii,
    numbered,
    make_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows, stage_totals


def tokenize(text):
    return [*words_of(lower_ascii(text)), None]


def generate_markov_texts(n_texts):
    """Yield texts from a noisy second-order Markov chain."""
    rng = random.Random(0)
    for _ in range(n_texts):
        words = [0, 0]
        for _ in range(rng.randint(0, 60)):
            likely_word = (words[-1] + 3 * words[-2] + 1) % 20
            words.append(likely_word if rng.random() < 0.7 else rng.randrange(30))
        yield " ".join(f"w{word}" for word in words[2:])


def reference_scores(train_texts, texts, order):
    def extract_ngrams(text):
        padded = [""] * order + tokenize(text)
        ends = range(order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends
        ]

    def count_ngrams(corpus):
        ngrams = [
            ngram
            for text in corpus
            for token_ngrams in extract_ngrams(text)
            for ngram in token_ngrams
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    counts, context_counts = count_ngrams(train_texts)
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in counts) + 1)

    def iter_estimates(text, excluded_texts):
        excluded_counts, excluded_context_counts = count_ngrams(excluded_texts)
        for token_ngrams in extract_ngrams(text):
            context_totals = [
                context_counts[ngram[:-1]] - excluded_context_counts[ngram[:-1]]
                for ngram in token_ngrams
            ]
            estimates = [
                (counts[g] - excluded_counts[g]) / max(n, 1)
                for g, n in zip(token_ngrams, context_totals)
            ]
            yield (1, 1, *(n.bit_length() for n in context_totals[1:])), [
                uniform_prob,
                *estimates,
            ]

    held_out = defaultdict(list)
    for text in train_texts:
        for bucket, estimates in iter_estimates(text, [text]):
            held_out[bucket].append(estimates)
    weights = {}
    for bucket in {bucket for text in texts for bucket, _ in iter_estimates(text, [])}:
        estimates = np.reshape(held_out[bucket], (-1, order + 1))
        mixture = prior = np.sign(bucket) / np.count_nonzero(bucket)
        for _ in range(500):
            mixture = (
                mixture * (estimates / (estimates @ mixture)[:, None]).sum(axis=0)
                + prior
            )
            mixture /= mixture.sum()
        weights[bucket] = mixture
    return [
        sum(math.log10(weights[b] @ e) for b, e in iter_estimates(text, []))
        for text in texts
    ]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_regardless_of_partitioning_and_block_size(spark, order):
    texts = list(generate_markov_texts(300))
    is_train = col("doc_id") < 250
    large_block_rows, small_block_rows = (
        score_documents(
            make_corpus(spark, numbered(texts), num_partitions),
            is_train,
            order,
            block_bytes,
        ).collect()
        for num_partitions, block_bytes in ((1, 10**6), (5, 2000))
    )
    assert_same_rows(large_block_rows, small_block_rows)
    scores = [row.score for row in sorted(large_block_rows)]
    assert scores == pytest.approx(
        reference_scores(texts[:250], texts, order), rel=0.01
    )
    if order == 3:
        assert sum(scores[250:]) > 0.75 * sum(
            row.base_score for row in large_block_rows if row.held_out
        )


def test_tokens_are_shuffled_once_across_multiple_actions(spark, either_size):
    # Tokens sampled uniformly from 200 words take one byte each and dominate the shuffled counts.
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(200)]
    texts = [" ".join(rng.choices(vocabulary, k=10_000)) for _ in range(50)]
    docs_df = materialize(make_corpus(spark, numbered(texts), 2))
    with stage_totals(spark) as metrics:
        scored_df = score_documents(docs_df, lit(True), order=1)
        n_tokens = sum(row.n_tokens for row in scored_df.collect())
        assert scored_df.filter("score < 0").count() == len(texts)
    assert 0.9 * n_tokens < metrics["bytes_shuffled"] < 1.5 * n_tokens


def test_scores_rows_with_null_or_duplicate_ids_and_texts(spark):
    texts = [*generate_markov_texts(40), None, ""] * 2
    rows = [(n % 3 or None, text) for n, text in enumerate(texts)]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    result = score_documents(docs_df, lit(True), block_bytes=2000).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    expected = sorted(reference_scores(texts, texts, 3))
    assert sorted(row.score for row in result) == pytest.approx(expected, rel=0.02)


def test_text_probabilities_sum_to_one(spark):
    # With one known word plus the unknown token, short texts hold nearly all the probability mass.
    train_texts = ["", "", "", "a", "a", "a a"] * 5
    all_short_texts = [
        " ".join(f"{n:b}"[1:]).replace("1", "a") for n in range(1, 2**11)
    ]
    docs_df = make_corpus(spark, numbered(train_texts + all_short_texts))
    result = (
        score_documents(docs_df, col("doc_id") < len(train_texts))
        .filter("held_out")
        .collect()
    )
    assert sum(10**row.score for row in result) == pytest.approx(1, abs=1e-4)


def test_counts_match_reference_on_edge_case_rows(spark, as_folder):
    rows = make_edge_case_rows()
    held_out_mask = [
        row[0] is not None and zlib.crc32(b"%d" % row[0]) % 7 == 2 for row in rows
    ]
    counts = Counter(
        t
        for row, is_held_out in zip(rows, held_out_mask)
        if not is_held_out
        for t in tokenize(row[1])
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for row, is_held_out in zip(rows, held_out_mask):
        frequencies = [counts[token] for token in tokenize(row[1])]
        base_score = sum(math.log10((n + 1) / smoothed_total) for n in frequencies)
        expected.append(
            (
                row[0],
                is_held_out,
                len(frequencies),
                sum(map(bool, frequencies)),
                counts.total(),
                base_score,
            )
        )
    folder = as_folder(documents=make_corpus(spark, rows))
    result = queries.language_model_scoring(spark, folder).collect()
    assert_same_rows([row[:6] for row in result], expected)
    assert all(-math.inf < row.score < 0 for row in result)


def test_handles_empty_training_set_and_empty_corpus(spark):
    untrained_df = score_documents(
        make_corpus(spark, numbered(["a b"])), lit(None).cast("boolean")
    )
    assert untrained_df.collect() == [(0, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_documents(make_corpus(spark, []), lit(True)).collect() == []
