"""Test quality signals against a Python reference and the label model against known accuracies."""

import re
from collections import Counter

import numpy as np

from lodgelens.llm import quality, queries
from lodgelens.llm.corpus import read_table
from tests.llm.corpora import (
    make_corpus,
    numbered,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, create_df


def reference_signals(text):
    words = words_of(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_signals_match_reference(spark, as_folder):
    threshold_text = "a b c d e " * 2 + " ".join(f"w{n}" for n in range(40))
    rows = make_edge_case_rows() + numbered(
        [threshold_text, threshold_text[:-4], "<a> & #1 | 5$ " * 3], 500
    )
    result = queries.quality_rules(
        spark, as_folder(documents=make_corpus(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:7] for row in result], [(r[0], *reference_signals(r[1])) for r in rows]
    )
    assert all(
        0 <= row.quality <= 1 and not (row.kept and row.base_failed) for row in result
    )


def test_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    votes_df = create_df(spark, "votes array<int>", votes.tolist())
    model = quality.fit_label_model(votes_df, 5)
    assert abs(model.prior - 0.7) < 0.03
    assert np.abs(model.accuracy_on_good - accuracies).max() < 0.03
    assert np.abs(model.accuracy_on_bad - accuracies).max() < 0.03


def test_rejects_corrupted_text_but_tolerates_one_failed_rule(spark):
    # Synthetic text, deliberately corrupted for this test.
    corrupted_texts = [
        " | ".join(word for word in words_of(generate_text(1, 200)) if len(word) > 4),
        " ".join(word + "###" for word in words_of(generate_text(2, 200))),
        " ".join(word.upper() + "!!" for word in words_of(generate_text(3, 200))),
    ]
    unpunctuated = generate_text(4, 200).replace(".", "")
    texts = [
        *corrupted_texts,
        unpunctuated,
        *(generate_text(seed, 150) for seed in range(5, 45)),
    ]
    scored_rows = (
        quality.assess_quality(make_corpus(spark, numbered(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored_rows] == [False] * 3 + [True] * 41
    assert scored_rows[3].votes.count(quality.BAD) == 1


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_corpus(
        spark, numbered(generate_text(seed, 10 + 7 * seed) for seed in range(60))
    )
    assert quality.assess_quality(docs).filter("NOT kept").count() == 0


def test_predictions_agree_with_held_out_labels(spark, sample_folder):
    scored_df = (
        queries.quality_rules(spark, sample_folder)
        .filter("NOT base_failed")
        .drop("quality")
    )
    labelled_df = scored_df.join(read_table(spark, sample_folder, "labels"), "doc_id")
    by_label = labelled_df.selectExpr("quality", "int(kept)").groupBy("quality")
    pass_rates = dict(by_label.avg("kept").collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_empty_corpus_returns_no_rows(spark):
    assert quality.assess_quality(make_corpus(spark, [])).collect() == []
