"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
from itertools import product

import numpy as np
import pytest

from lodgelens.llm import crf, queries, secret_scan
from lodgelens.llm.secret_examples import generate_synthetic_examples
from tests.llm.corpora import make_corpus, numbered, make_edge_case_rows, generate_text

HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def tagger(spark):
    return secret_scan.train_tagger(
        make_corpus(spark, numbered(generate_text(n, 200) for n in range(100)))
    )


def collect_spans(spark, tagger, texts):
    rows = secret_scan.find_secrets(
        make_corpus(spark, numbered(texts)), tagger
    ).collect()
    return [[tuple(span) for span in row.spans] for row in sorted(rows)]


@pytest.mark.parametrize("seed", range(20))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = crf.LinearChainCRF(np.zeros((1, 3)), rng.normal(size=(3, 3)))
    emissions = 3 * rng.normal(size=(12, 3)) + [2, 0, 0]
    is_start = np.isin(np.arange(12), [0, 1, 7])
    best_path = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence in np.split(emissions, [1, 7]):
        paths = np.array(list(product(range(3), repeat=len(sequence))))
        padded = np.pad(paths, ((0, 0), (1, 1)))
        transition_scores = model.transitions[padded[:, :-1], padded[:, 1:]].sum(axis=1)
        path_probs = np.exp(
            transition_scores + sequence[np.arange(len(sequence)), paths].sum(axis=1)
        )
        path_probs /= path_probs.sum()
        best_path.extend(paths[path_probs.argmax()])
        marginals.extend(np.tensordot(path_probs, np.eye(3)[paths], 1))
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])
    assert model.decode(emissions, is_start).tolist() == best_path
    for actual, expected in zip(
        model.expectations(emissions, is_start), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_regex_patterns_match_expected_spans():
    assert secret_scan.find_pattern_spans("é😀 API_KEY\" : 'abc.123' token=short") == [
        ("assign", 15, 22)
    ]
    assert secret_scan.find_pattern_spans("token=token: abcdefgh ſecret=abcdefgh") == []
    assert secret_scan.find_pattern_spans(f"xAKIA{'Z' * 16} AKIA{'Z' * 15}") == [
        ("access", 1, 21)
    ]
    assert secret_scan.find_pattern_spans(f"{HEX[:23]} g{HEX[:24]}") == [
        ("hex", 25, 49)
    ]


def test_report_handles_edge_cases(spark, as_folder):
    long_text = f"{generate_text(1, 60_000)} é secret={HEX}"
    rows = make_edge_case_rows() + [(900, long_text, None, None)]
    result = queries.secret_scanning(
        spark, as_folder(documents=make_corpus(spark, rows))
    ).collect()
    hex_span = f"{len(long_text) - 32}:{len(long_text)}"
    expected_spans = (
        f"assign:{long_text.index('secret=')}:{len(long_text)},hex:{hex_span}"
    )
    assert len(result) == len(rows)
    assert (
        900,
        1,
        0,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    ) in result
    assert {row[1:] for row in result if row.doc_id != 900} == {
        (0, 0, 0, hashlib.sha256().hexdigest(), "")
    }


def test_report_assignment_spans_start_at_key_name(spark, as_folder):
    expected = {
        "é😀 API_KEY\" : 'abc.123' token=short": (1, 0, 0, "assign:3:22"),
        f'token = "{HEX}"': (1, 0, 1, "assign:0:41,hex:9:41"),
        f"passwd:AKIA{'Z' * 16} Secret=abcdef": (
            2,
            1,
            0,
            "assign:0:27,access:7:27,assign:28:41",
        ),
        f"{HEX}apikey=abcdef": (1, 0, 1, "hex:0:33,assign:32:45"),
        "password = abcde": (0, 0, 0, ""),
    }
    folder = as_folder(documents=make_corpus(spark, numbered(expected)))
    result = sorted(queries.secret_scanning(spark, folder).collect())
    for row, (*expected_counts, expected_spans) in zip(
        result, expected.values(), strict=True
    ):
        assert [row.n_assign, row.n_access, row.n_hex] == expected_counts
        assert (
            ",".join(span for span in row.spans.split(",") if "crf" not in span)
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()


def test_assignment_span_covers_value_or_whole_match(spark, tagger):
    docs = make_corpus(spark, numbered(["log in with password: n4Kq7ZpL2xVw today"]))
    values = secret_scan.find_secrets(docs, tagger)
    assignments = secret_scan.find_secrets(docs, tagger, whole_matches=True)
    assert values.first().spans == [("assign", 22, 34)]
    assert assignments.first().spans == [("assign", 12, 34)]


def test_tagger_detects_secrets_missed_by_patterns(spark, tagger):
    secrets = {
        "café 😀 curl -H 'Authorization: Bearer {}' now": "q8Zr2LmX0vTn5KpW7dYb3Hs9",
        "and the password is {} for now": "Tr0ub4dorX9q",
        "mysql://root:{}@db.example.com/shop": "n4Kq7ZpL2xVw",
        "someone pasted {} in the chat": "zz_9fKq2LmZ8xW4vB7nR1tY6cH3jD5sG0aE",
    }
    lines = [template.format(secret) for template, secret in secrets.items()]
    texts = [f"{generate_text(7, 300)} {line} {generate_text(8, 50)}" for line in lines]
    detected_spans = collect_spans(spark, tagger, texts)
    assert [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, detected_spans)
    ] == [[("crf", secret)] for secret in secrets.values()]


def test_precision_and_recall_on_unseen_examples(spark, tagger):
    examples = list(
        generate_synthetic_examples(
            [generate_text(n, 150) for n in range(500, 550)], 400, seed=7
        )
    )
    detected_spans = collect_spans(
        spark, tagger, [example.text for example in examples]
    )
    actual = {
        (i, *span[1:]) for i, spans in enumerate(detected_spans) for span in spans
    }
    expected = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    assert len(actual & expected) > 0.93 * max(len(actual), len(expected))


def test_tagger_has_low_false_positive_rate(spark, sample_folder):
    result = queries.secret_scanning(spark, sample_folder).collect()
    assert sum(row.n_assign for row in result) > 0
    assert sum("crf" in row.spans for row in result) <= 0.003 * len(result)


def test_handles_blank_text_and_empty_corpus(spark, tagger):
    assert collect_spans(spark, tagger, [None, "", " \n"]) == [[], [], []]
    empty_df = make_corpus(spark, [])
    assert (
        secret_scan.find_secrets(empty_df, secret_scan.train_tagger(empty_df)).collect()
        == []
    )
