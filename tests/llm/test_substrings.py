"""Test substring deduplication against a Python reference that indexes every n-gram."""

import hashlib
import random

import pytest

from lodgelens.llm import queries
from lodgelens.llm.corpus import read_table
from lodgelens.llm.substrings import remove_repeated_passages
from lodgelens.llm.substrings_sql import SUBSTRING_DEDUP_SQL
from tests.llm.corpora import (
    make_corpus,
    numbered,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan


def reference_substring_dedup(rows, window):
    """Yield each document's id, words and removed word positions."""
    docs = [
        (row[0], 2**63 - 1 if row[0] is None else row[0], words_of(row[1]))
        for row in rows
    ]

    def enumerate_ngrams(words):
        return enumerate(
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    min_ranks = {}
    for _, rank, words in docs:
        for _, ngram in enumerate_ngrams(words):
            min_ranks[ngram] = min(min_ranks.get(ngram, rank), rank)
    for doc_id, rank, words in docs:
        starts = (i for i, ngram in enumerate_ngrams(words) if min_ranks[ngram] < rank)
        yield doc_id, words, {i + k for i in starts for k in range(window)}


def assert_query_matches_reference(spark, folder):
    expected = []
    for doc_id, words, removed in reference_substring_dedup(
        read_table(spark, folder, "documents").collect(), 50
    ):
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                hashlib.sha256(deduplicated_text.encode()).hexdigest(),
            )
        )
    assert any(0 < row[2] < row[1] for row in expected)
    assert_same_rows(queries.substring_dedup(spark, folder).collect(), expected)


def test_sample_corpus_matches_sql_and_reference(spark, sample_folder):
    result = queries.substring_dedup(spark, sample_folder)
    assert_matches_sql(result, sample_folder, SUBSTRING_DEDUP_SQL)
    assert_query_matches_reference(spark, sample_folder)


def test_handles_edge_cases_and_window_boundaries(spark, as_folder):
    words = words_of(generate_text(70, 200))
    passages = [
        words,
        words[10:59],
        words[10:60],
        ["x", *words[:50], "y", *words[150:]],
    ]
    texts = [
        *map("\t ".join, passages),
        generate_text(1, 60_000),
        "a " * 60,
        " " + generate_text(2, 80),
    ]
    docs = make_corpus(spark, make_edge_case_rows() + numbered(texts, 300))
    assert_query_matches_reference(spark, as_folder(documents=docs))


@pytest.mark.parametrize(
    ("window", "letters"), [(2, "abcdefghijklmnop"), (6, "abc"), (11, "ab")]
)
def test_removes_overlapping_duplicates_across_shards(spark, window, letters):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(200)]
    rows = numbered(texts + texts[:1] * 100)
    result = remove_repeated_passages(
        make_corpus(spark, rows), window, shard_bytes=2000
    )
    for row, (_, words, removed) in zip(
        sorted(result.collect()), reference_substring_dedup(rows, window)
    ):
        assert {i for span in row.removed for i in range(*span)} == removed
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]


def test_preserves_remaining_whitespace_and_shuffles_text_once(spark):
    docs = make_corpus(spark, numbered(["x a b c", "Title\n\na b\tc\nEnd  here.\n"]))
    result = remove_repeated_passages(docs, window=3)
    assert max(result.collect())[1:] == ("Title\n\nEnd  here.\n", 6, 3, [(1, 4)])
    assert (
        get_physical_plan(result).split("Initial Plan")[0].count("ReusedExchange [")
        == 2
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
