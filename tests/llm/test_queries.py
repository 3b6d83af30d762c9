"""Test each report's schema and its output for empty and all-null input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from lodgelens.llm import queries
from tests.llm.corpora import make_corpus
from tests.support import create_df

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
TOKEN_COLUMNS = "start bigint, n_tokens bigint, ids_crc32 bigint"

# Maps each report to its schema after doc_id and the expected values for one all-null document.
REPORTS = {
    queries.language_identification: (
        "held_out boolean, lang_pred string, score double",
        (False, "und", 0),
    ),
    queries.quality_rules: (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, quality double",
        (0, 0, 0, 0, 0, True, False),
    ),
    queries.source_mixing: (
        "size bigint, source_size bigint, target double, taken bigint, source string, "
        "copies bigint",
        (0, 0, 0, 0, None, 0),
    ),
    queries.simhash_near_dedup: (
        "fingerprint string, component_id bigint",
        ("0" * 16, None),
    ),
    queries.secret_scanning: (
        "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
        (0, 0, 0, EMPTY_SHA256, ""),
    ),
    queries.substring_dedup: (
        "n_words bigint, n_removed bigint, kept_sha256 string",
        (0, 0, EMPTY_SHA256),
    ),
    queries.benchmark_decontamination: (
        "contaminated boolean, n_items bigint, item_id bigint, matched_words int, "
        "coverage double, match_kind string",
        (False, 0, None, None, None, None),
    ),
    queries.token_output: (TOKEN_COLUMNS, (0, 1, 0x2144DF1C)),
    queries.license_scanning: (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double",
        (0, 0, None, None, "", "", 0),
    ),
    queries.language_model_scoring: (
        "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double, perplexity double",
        (False, 1, 1, 1),
    ),
    corpus_pipeline.run: (TOKEN_COLUMNS, None),
}


@pytest.fixture(scope="module", params=[0, 1], ids=["no rows", "a row of nulls"])
def results(request, spark, tmp_path_factory):
    """Run reports concurrently; yield the document count and a (dtypes, rows) future per report."""
    folder = tmp_path_factory.mktemp("tables")
    n_rows = request.param
    make_corpus(spark, [(None,) * 4] * n_rows).write.parquet(
        str(folder / "documents.parquet")
    )
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(None, None), (1, "a b c d e")] * n_rows
    )
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))

    def run_report(report):
        result = report(spark, str(folder))
        return result.dtypes, result.collect()

    with ThreadPoolExecutor(6) as pool:
        yield n_rows, {report: pool.submit(run_report, report) for report in REPORTS}


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_returns_expected_schema_and_rows(results, report):
    (n_rows, futures), (expected_schema, expected_values) = results, REPORTS[report]
    dtypes, rows = futures[report].result()
    assert ", ".join(map(" ".join, dtypes)) == f"doc_id bigint, {expected_schema}"
    if n_rows and expected_values:
        assert [row[: len(expected_values) + 1] for row in rows] == [
            (None, *expected_values)
        ]
    else:
        assert rows == []
