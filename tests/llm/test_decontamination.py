"""Tests for detecting verbatim and templated copies of benchmark items, using synthetic questions."""

import random
import re

from lodgelens.llm import decontamination, queries
from lodgelens.llm.corpus import read_table, checkpoint
from tests.llm.corpora import make_corpus, numbered, make_edge_case_rows, generate_text
from tests.support import create_df

QUESTION_TEMPLATE = (
    "{} buys {} {} of flour at the market and gives some of it to {}. Then {} bakes bread for "
    "{} with the rest of {} flour. How much flour does {} still have in the cupboard?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "12", "kg", "Bob", "Alice", "Bob", "her", "Alice"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "What is 17 + 25 * 3 - 4?"),
    (3, None),
    (4, "Yes."),
    (1, ORIGINAL_QUESTION),
]


def collect_contamination_results(spark, texts, items=BENCHMARK_ITEMS):
    padded_texts = [
        f"{generate_text(i, 40)} {text} {generate_text(-i - 99, 40)}"
        for i, text in enumerate(texts)
    ]
    benchmark_df = create_df(spark, "item_id bigint, text string", items)
    result_df = decontamination.find_contamination(
        make_corpus(spark, numbered(padded_texts)), benchmark_df
    )
    return result_df.orderBy("doc_id").collect()


def test_detects_verbatim_and_template_matches(spark, either_size):
    template_variant = QUESTION_TEMPLATE.format(
        "Mary Ann", "twenty five", "pounds", "Li", "Mary Ann", "Li", "his", "Mary Ann"
    )
    uppercase_variant = " ".join(
        word.upper() + "!!" for word in ORIGINAL_QUESTION.split()
    )
    texts = [
        ORIGINAL_QUESTION,
        template_variant,
        uppercase_variant,
        ORIGINAL_QUESTION.lower(),
        ORIGINAL_QUESTION.replace("12 kg", "3.5g"),
    ]
    result = collect_contamination_results(spark, [*texts, "what is 17+25*3-4"])
    assert [
        (row.item_id, row.n_items, row.coverage, row.match_kind) for row in result
    ] == [
        (1, 1, 1.0, "verbatim"),
        (1, 1, 1.0, "template"),
        (1, 1, 1.0, "verbatim"),
        (1, 1, 1.0, "verbatim"),
        (1, 1, 1.0, "template"),
        (2, 1, 1.0, "verbatim"),
    ]


def test_template_match_requires_consistent_substitutions(spark):
    template = "{} lends a book to {} and later asks {} whether the book that {} lent to {} was good"
    item = template.format("Ana", "Ben", "Ben", "Ana", "Ben")
    consistent = template.format("Kim", "Lee", "Lee", "Kim", "Lee")
    inconsistent = template.format("Kim", "Lee", "Max", "Ned", "Kim")
    result = collect_contamination_results(
        spark, [f"so {consistent}", f"so {inconsistent}"], [(7, item)]
    )
    assert [row.contaminated for row in result] == [True, False]


def test_detects_edited_items_and_overlaps_of_at_least_13_words(spark):
    words = ORIGINAL_QUESTION.split()
    edited = [*words[:12], "very", "kindly", *words[12:24], "fine", *words[25:]]
    fragments = [
        " ".join(fragment) + " zzz" for fragment in (words[5:18], words[5:17], edited)
    ]
    result = collect_contamination_results(
        spark, [*fragments, "What is 11 + 12 * 5 - 6?", "Yes."]
    )
    assert [row.contaminated for row in result] == [True, False, True, False, False]


def test_breaks_ties_by_lowest_item_id(spark):
    (row,) = collect_contamination_results(
        spark, [ORIGINAL_QUESTION], [(9, ORIGINAL_QUESTION), (5, ORIGINAL_QUESTION)]
    )
    assert (row.item_id, row.n_items) == (5, 2)


def test_shared_boilerplate_does_not_create_candidate_pairs(spark):
    boilerplate = "choose the best answer to the question that follows below"
    questions = [
        " ".join(f"q{'x' * i}{suffix}" for suffix in "abcdefghijklmno")
        for i in range(40)
    ]
    items = [(i, f"{boilerplate} {question}") for i, question in enumerate(questions)]
    benchmark_df = create_df(spark, "item_id bigint, text string", items)
    docs_df = make_corpus(spark, numbered([items[7][1], *[f"{boilerplate} zzz"] * 200]))

    rules = decontamination.MatchRules()
    item_windows_df = checkpoint(
        decontamination._build_item_windows(benchmark_df, rules)
    )
    doc_windows_df = checkpoint(
        decontamination._build_document_windows(docs_df, item_windows_df)
    )
    flagged_df = checkpoint(
        decontamination._flag_boilerplate_windows(
            item_windows_df, doc_windows_df, rules
        )
    )
    joined_rows = decontamination._join_windows(doc_windows_df, flagged_df).collect()
    # The only copied item has 18 windows, each matched both verbatim and as a template.
    assert [row.item_id for row in joined_rows] == [7] * 36


def test_matches_brute_force_search_on_common_and_rare_phrases(spark, either_size):
    rng = random.Random(5)
    phrases = [
        [f"w{prefix}{suffix}" for suffix in "abcdefgh"] for prefix in "abcdefghijklmn"
    ]

    def generate_words(n_phrases):
        sampled_phrases = rng.choices(
            phrases, [1 / rank for rank in range(1, 15)], k=n_phrases
        )
        return [word for phrase in sampled_phrases for word in phrase]

    items = {key: generate_words(rng.randint(1, 5)) for key in (None, *range(25))}
    docs = {key: generate_words(rng.randint(0, 4)) for key in (None, *range(60))}
    expected = {}
    for doc_id, doc in docs.items():
        doc_ngrams = {tuple(doc[i : i + 8]) for i in range(len(doc) - 7)}
        for item_id, item in items.items():
            starts = [
                i for i in range(len(item) - 7) if tuple(item[i : i + 8]) in doc_ngrams
            ]
            n_words = len({i + offset for i in starts for offset in range(8)})
            if n_words >= 13 or 2 * n_words >= len(item):
                expected[doc_id, item_id] = n_words

    matches = decontamination.match_benchmark_items(
        create_df(
            spark,
            "doc_id bigint, text string",
            [(k, " ".join(v)) for k, v in docs.items()],
        ),
        create_df(
            spark,
            "item_id bigint, text string",
            [(k, " ".join(v)) for k, v in items.items()],
        ),
    ).collect()
    assert 0 < len(matches) == len(expected) < len(docs) * len(items) / 2
    assert {(row.doc_id, row.item_id): row.matched_words for row in matches} == expected


def test_matches_substring_search_on_sample_corpus(spark, sample_folder):
    def normalize(text):
        return " " + " ".join(re.findall(r"\w+", text.casefold())) + " "

    items = [
        normalize(row.text)
        for row in read_table(spark, sample_folder, "benchmark").collect()
    ]
    docs = read_table(spark, sample_folder, "documents").collect()
    texts = {row.doc_id: normalize(row.text) for row in docs}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_decontamination(spark, sample_folder)
    assert any(expected.values())
    assert dict(result_df.select("doc_id", "contaminated").collect()) == expected


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = make_edge_case_rows() + [
        (None, ORIGINAL_QUESTION, None, None),
        *[(101, ORIGINAL_QUESTION, "en", "Z")] * 2,
    ]
    rows.append((7000, f"{generate_text(9, 50_000)} {ORIGINAL_QUESTION}", "en", "Z"))
    docs_df = make_corpus(spark, rows)
    benchmark_df = create_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    result = decontamination.find_contamination(docs_df, benchmark_df).collect()
    assert len(result) == len(rows)
    assert sorted(row.doc_id or 0 for row in result if row.contaminated) == [
        0,
        101,
        101,
        7000,
    ]
    assert (
        decontamination.match_benchmark_items(docs_df, benchmark_df.limit(0)).collect()
        == []
    )
    assert (
        decontamination.find_contamination(
            make_corpus(spark, []), benchmark_df
        ).collect()
        == []
    )
