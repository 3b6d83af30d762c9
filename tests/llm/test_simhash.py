"""Test fingerprints, the Gray-order index and near-duplicate groups against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from lodgelens.llm import queries, simhash
from lodgelens.llm.components import connected_components
from lodgelens.llm.gray_index import find_hamming_edges
from tests.llm.corpora import (
    make_corpus,
    lower_ascii,
    numbered,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, create_df


def reference_fingerprint(text):
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(codes, max_distance):
    """Map each fingerprint to its connected component using pairwise Hamming distances."""
    components = {code: {code} for code in codes}
    for a, b in combinations(components, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def make_clustered_fingerprints():
    """Generate signed 64-bit fingerprints.

    Includes random values, a dense cluster, a long chain, and neighbours of zero and the sign bit.
    """
    rng = random.Random(0)

    def flip_bits(code, n_bits):
        return code ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    codes = [rng.getrandbits(64) for _ in range(300)] + [0, 2**63, 2**64 - 1]
    codes += [flip_bits(code, rng.randint(1, 4)) for code in codes]
    codes += [flip_bits(codes[0], rng.randint(2, 5)) for _ in range(700)]
    for _ in range(150):
        codes.append(flip_bits(codes[-1], 2))
    return sorted({code - 2**64 * (code >= 2**63) for code in codes})


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_index_connects_all_neighbours_across_slices(spark, max_distance):
    codes = make_clustered_fingerprints()
    edges = find_hamming_edges(
        create_df(spark, "code bigint", codes), max_distance, slice_rows=100
    )
    components = reference_connected_components(codes, max_distance)
    expected = [
        (code, min(component))
        for code, component in components.items()
        if code != min(component)
    ]
    assert_same_rows(connected_components(edges).collect(), expected)


def test_connected_components_on_path_and_star_graphs(spark, as_if_large):
    path = random.Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(node, 1000) for node in range(1001, 1500)]
    roots = connected_components(create_df(spark, "node bigint, root bigint", edges))
    assert_same_rows(
        roots.collect(), [(node, 0) for node in range(1, 200)] + edges[199:]
    )


def make_near_duplicates():
    base = generate_text(50, 1500)
    return numbered(
        [
            base,
            base.upper(),
            *(f"{base} {generate_text(seed, 2)}" for seed in range(20)),
        ],
        200,
    )


def test_near_duplicate_groups_match_brute_force(spark, as_folder, either_size):
    rows = make_edge_case_rows() + make_near_duplicates()
    codes = [reference_fingerprint(row[1]) for row in rows]
    components = reference_connected_components(codes, 2)
    assert any(len(component) > 2 for component in components.values())

    def get_min_doc_id(code):
        doc_ids = (
            row[0] for row, other in zip(rows, codes) if other in components[code]
        )
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    result = queries.simhash_near_dedup(
        spark, as_folder(documents=make_corpus(spark, rows))
    )
    expected = [
        (row[0], f"{code:016x}", get_min_doc_id(code)) for row, code in zip(rows, codes)
    ]
    assert_same_rows(result.collect(), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    docs = make_corpus(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    components = reference_connected_components(
        [reference_fingerprint(row[1]) for row in rows], 2
    )
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        min(components[reference_fingerprint(row.text)])
        for row in deduplicated_df.collect()
    ) == sorted({min(component) for component in components.values()})


def test_empty_corpus_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(make_corpus(spark, [])).collect() == []
