"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from lodgelens.llm.token_files import read_tokens
from lodgelens.sources.warehouse import Warehouse
from tests.llm.corpora import (
    make_corpus,
    numbered,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import create_df

BENCHMARK_ITEM = generate_text(999, 30)


@pytest.fixture
def benchmark(spark):
    return create_df(spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)])


def test_pipeline_applies_every_stage(spark, as_folder, benchmark, tmp_path, capsys):
    clean_texts = [generate_text(seed, 300) for seed in range(30)]
    # Synthetic text, deliberately corrupted for this test.
    corrupted_text = " ".join(word + "$$$" for word in words_of(generate_text(50, 100)))
    bad_texts = [
        corrupted_text,
        None,
        clean_texts[0],
        clean_texts[1].replace(" ", "  "),
        f"{generate_text(51, 90)} {BENCHMARK_ITEM}",
    ]
    docs = make_corpus(spark, numbered(clean_texts + bad_texts))
    folder = as_folder(documents=docs, benchmark=benchmark)
    corpus_pipeline.main([folder, str(tmp_path / "work"), str(tmp_path / "tokens")])
    assert "benchmark_decontamination: 30 documents" in capsys.readouterr().out
    tokens = read_tokens(spark, str(tmp_path / "tokens"))

    warehouse = Warehouse(spark, str(tmp_path / "work"))
    results = [warehouse.read(name) for name, _ in corpus_pipeline.STAGES]
    filtered, deduplicated, decontaminated, mixed, encoded = (
        Counter(row.doc_id for row in result.collect()) for result in results
    )
    assert all(result.columns == docs.columns for result in results[:-1])
    assert filtered == Counter([*range(30), 32, 33, 34])
    assert deduplicated == Counter([*range(30), 34])
    assert decontaminated == Counter(range(30))
    assert (
        set(mixed) <= set(decontaminated)
        and max(mixed.values()) == 2
        and abs(mixed.total() - 45) <= 1
    )
    assert encoded == mixed and tokens.count() == mixed.total()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, as_folder, benchmark, as_if_large, name, stage
):
    folder = as_folder(benchmark=benchmark)
    docs = make_corpus(spark, make_edge_case_rows())
    result = stage(spark, docs, folder).collect()
    if name == "token_output":
        assert len(result) == docs.count()
    else:
        assert result and set(result) <= set(docs.collect())
    assert stage(spark, make_corpus(spark, []), folder).collect() == []
