"""Test the set-similarity join and phrase matching against brute-force searches."""

import random
import re
from fractions import Fraction

import pytest

from lodgelens.llm import licenses, queries
from lodgelens.llm.license_templates import PHRASES, TEMPLATES
from tests.llm.corpora import (
    make_corpus,
    lower_ascii,
    numbered,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, without_cross_joins_or_python


def tokenize_license(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_keep_all_matching_pairs(spark, threshold):
    rng = random.Random(0)

    def generate_skewed_text(n_words):
        return " ".join(f"w{int(rng.expovariate(0.12))}" for _ in range(n_words))

    templates = [(f"label{n}", generate_skewed_text(n % 14)) for n in range(40)]
    rows = numbered(generate_skewed_text(n % 70) for n in range(140))
    expected = []
    for doc_id, words in ((row[0], tokenize_license(row[1])) for row in rows):
        for start in range(0, max(len(words) - 10, 1), 10):
            for template_id, tokens in enumerate(
                set(tokenize_license(t)) for _, t in templates
            ):
                overlap = len(tokens & set(words[start : start + 20]))
                if tokens and overlap >= Fraction(str(threshold)) * len(tokens):
                    expected.append((doc_id, start, template_id, overlap / len(tokens)))
    matches_df = licenses.match_templates(
        make_corpus(spark, rows), templates, threshold, block_words=20
    )
    assert_same_rows(matches_df.drop("text_hash", "label").collect(), expected)


def test_phrase_search_matches_brute_force_without_python_udfs(
    spark, as_folder, either_size
):
    texts = [
        "MIT License; mit_license, the GNU General\n  Public-LICENSE",
        "CC BY cc cc by",
        "permit license, mit licenses, émit license, mit license, MİT license, cc",
        f"{generate_text(3, 60_000)} Apache License",
    ]
    rows = (
        make_edge_case_rows()
        + numbered(texts, 400)
        + [(None, texts[1], None, None)] * 2
    )
    expected = []
    for doc_id, words in ((row[0], tokenize_license(row[1])) for row in rows):
        matches = [
            (i, label)
            for phrase, label in (
                (phrase.split(), label) for phrase, label in PHRASES.items()
            )
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        ]
        starts = [i for i, _ in matches]
        labels = ",".join(sorted({name for _, name in matches}))
        start_bounds = min(starts, default=None), max(starts, default=None)
        score = 1.0 if matches else 0.0
        expected.append(
            (doc_id, len(words), len(matches), *start_bounds, labels, labels, score)
        )
    folder = as_folder(documents=make_corpus(spark, rows))
    with without_cross_joins_or_python(spark):
        assert_same_rows(queries.license_scanning(spark, folder).collect(), expected)


def test_detects_edited_notice_at_any_offset(spark):
    notice = next(text for label, text in TEMPLATES if label == "bsd")
    edited = notice.replace("permitted", "allowed").upper().replace(" ", "\n * ")
    texts = [
        f"{generate_text(n, n)} {edited} {generate_text(1, 99)}"
        for n in range(0, 150, 7)
    ]
    docs_df = make_corpus(spark, numbered(texts))
    result_df = (
        licenses.scan_licenses(docs_df)
        .select("base_labels", "labels", "score")
        .distinct()
    )
    assert result_df.collect() == [([], ["bsd"], 18 / 19)]


def test_handles_empty_corpus_templates_and_phrases(spark):
    assert licenses.scan_licenses(make_corpus(spark, [])).collect() == []
    (row,) = licenses.scan_licenses(
        make_corpus(spark, numbered(["MIT License"])), [], {}
    ).collect()
    assert (row.n_words, row.labels, row.score) == (2, [], 0)
