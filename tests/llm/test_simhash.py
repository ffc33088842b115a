import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from trackspark.llm.simhash import drop_near_duplicates, group_near_duplicates
from trackspark.llm.trie_join import find_hamming_edges
from trackspark.sources.scratch import materialize


def collect_links(spark, fingerprints, max_distance, **options):
    signed_rows = [(value - (value >> 63 << 64),) for value in set(fingerprints)]
    fingerprints_df = materialize(
        spark.createDataFrame(signed_rows, "fingerprint BIGINT")
    )
    edges = find_hamming_edges(fingerprints_df, max_distance, **options).collect()
    return [(a % 2**64, b % 2**64) for a, b in edges]


def make_fingerprint_chains(seed, max_distance):
    """Build fingerprint chains with steps of 1, ``max_distance`` or ``max_distance + 1`` bits."""
    rng = random.Random(seed)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(15):
            flipped_bits = rng.sample(
                range(64), rng.choice([1, max_distance, max_distance + 1])
            )
            value ^= sum(1 << bit for bit in flipped_bits)
            fingerprints.append(value)
    return fingerprints


@pytest.mark.parametrize(
    "max_distance, capacity", [(0, 100), (4, 1000), (4, 4), (7, 1000)]
)
def test_trie_join_components_match_brute_force(spark, max_distance, capacity):
    fingerprints = make_fingerprint_chains(1, max_distance)
    edges = collect_links(spark, fingerprints, max_distance, capacity=capacity)
    expected = brute_force.hamming_groups(fingerprints, max_distance)
    assert brute_force.find_connected_components(set(fingerprints), edges) == expected


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    cluster = [value << 20 for value in range(4096)]
    edges = collect_links(spark, cluster, 4)
    assert len(edges) < 5 * len(cluster)
    assert len(brute_force.find_connected_components(cluster, edges)[0]) == len(cluster)


def test_groups_match_brute_force_on_edge_cases(spark):
    article = random_text(1, 800)
    texts = [
        article,
        article.upper(),
        article + " more",
        "one",
        "One  two",
        "ONE TWO",
        "É",
        "é",
    ]
    rows = [*enumerate(texts), *edge_case_rows(), (-5, article), (None, article)]
    results = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(results) == len(rows) and preserves_conflicting_columns(results)
    fingerprints = {row.text: brute_force.fingerprint(row.text) for row in results}
    groups = brute_force.hamming_groups(fingerprints.values(), 4)
    for row in results:
        member_ids = {
            other.doc_id
            for other in results
            if fingerprints[other.text] in groups[fingerprints[row.text]]
        }
        assert row.fingerprint % 2**64 == fingerprints[row.text]
        assert row.component_id == min(member_ids - {None}, default=None)
    assert {row.component_id for row in results if row.doc_id in (0, 1, 2)} == {-5}


def test_deduplication_keeps_one_row_per_group(spark):
    article = random_text(1, 800)
    rows = [
        (3, article),
        (3, article),
        (3, article + " more"),
        (None, article),
        (7, article),
    ]
    rows += [(4, None), (5, ""), (None, "nameless"), (None, "nameless")]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted(str(row.doc_id) for row in deduplicated) == ["3", "4", "None"]
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
