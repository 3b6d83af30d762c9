"""Test source mixing targets against a reference, and verify the dependent rounding guarantees."""

from collections import Counter

import pytest

from lodgelens.llm import mixing, queries
from tests.llm.corpora import make_corpus, make_edge_case_rows, words_of
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    without_cross_joins_or_python,
)


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2.0 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def make_skewed_rows():
    """Build rows in which one source accounts for half of the documents."""
    sources = ["hot", "a", "hot", "b", "hot", "c", "hot", None]
    return [
        (n, "w " * (1 + n * n % 37), "en", sources[n % 8]) for n in range(1000, 4000)
    ]


def make_duplicate_rows():
    """Build rows that are almost all duplicates of one row with a null ID."""
    return [(None, "w " * 10, "en", "only")] * 9001 + [
        (n, "w w", "en", "only") for n in range(50)
    ]


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), make_skewed_rows()], ids=["odd", "skewed"]
)
def test_source_totals_are_within_half_a_document_of_target(
    spark, as_folder, either_size, rows
):
    result = queries.source_mixing(
        spark, as_folder(documents=make_corpus(spark, rows))
    ).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(words_of(text))
    targets = reference_targets(source_sizes)
    expected = [
        (doc_id, len(words_of(text)), source_sizes[s], targets[s])
        for doc_id, text, _, s in rows
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for row in result:
        sampled_sizes[row.source] += row.taken
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert row.size == 0 or abs(row.copies - row.target / row.source_size) < 1
    for source, target in targets.items():
        max_doc_size = max(len(words_of(text)) for _, text, _, s in rows if s == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2 + 1e-6


def test_deep_rounding_tree_preserves_totals_and_sampling_rate_across_document_sizes(
    spark,
):
    rows = [(n, "w " * (50 if n % 4 == 0 else 2), "en", "only") for n in range(8000)]
    weighting = mixing.named_weights({"only": 1})
    plan_rows = mixing.plan_mix(
        make_corpus(spark, rows), weighting, budget_share=0.3, fan_in=4
    ).collect()
    assert abs(sum(row.size * row.copies for row in plan_rows) - 0.3 * 112_000) <= 25
    for size in (2, 50):
        copy_counts = [row.copies for row in plan_rows if row.size == size]
        assert abs(sum(copy_counts) / len(copy_counts) - 0.3) < 0.025


def test_plan_depends_on_seed_but_not_partitioning_or_row_order(spark):
    def collect_copy_counts(rows, num_partitions, seed):
        docs_df = make_corpus(spark, rows, num_partitions)
        weighting = mixing.cyclic_weights([3, 1])
        return dict(
            mixing.plan_mix(docs_df, weighting, seed=seed)["doc_id", "copies"].collect()
        )

    rows = make_skewed_rows()
    assert (
        collect_copy_counts(rows, 1, seed=1)
        == collect_copy_counts(rows[::-1], 7, seed=1)
        != collect_copy_counts(rows, 1, seed=2)
    )


def test_apply_mix_replicates_full_rows_without_python_udfs(spark):
    docs_df = make_corpus(spark, make_edge_case_rows())
    with without_cross_joins_or_python(spark):
        plan_df = mixing.plan_mix(
            docs_df, mixing.named_weights({"source0": 1, None: 1}), budget_share=9
        )
        mixed_rows = mixing.apply_mix(docs_df, plan_df).collect()
    weighted_rows = [
        row for row in docs_df.collect() if row.source in ("source0", None)
    ]
    assert_same_rows(
        mixed_rows, 2 * [row for row in weighted_rows if words_of(row.text)]
    )


def test_heavily_duplicated_row_meets_target_without_partition_skew(spark, as_if_large):
    docs_df = make_corpus(spark, make_duplicate_rows())
    target = 1.5 * 90_110
    plan_df = queries.plan_training_mix(docs_df)
    allocations = mixing.allocate_copies_to_rows(plan_df).collect()
    mixed_df = mixing.apply_mix(docs_df, plan_df)
    sampled_size = sum(row.size * row.copies for row in allocations)
    assert abs(sampled_size - target) <= 5
    assert len(allocations) == 9051 and {row.copies for row in allocations} == {1, 2}
    assert (
        sum(len(words_of(row.text)) for row in mixed_df.select("text").collect())
        == sampled_size
    )
    assert (
        mixed_df.columns == docs_df.columns and largest_partition_share(mixed_df) < 0.25
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weight"):
        mixing.plan_mix(
            make_corpus(spark, make_edge_case_rows()), mixing.named_weights({"Z": -1})
        )


def test_empty_corpus_returns_empty_plan(spark):
    assert queries.plan_training_mix(make_corpus(spark, [])).collect() == []
