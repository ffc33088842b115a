"""Decontamination tests using synthetic benchmark items and deliberately corrupted copies."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import best_substring_match
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    preserves_conflicting_columns,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from trackspark.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from trackspark.llm.edit_search import find_best_match

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match(pattern, text) == best_substring_match(pattern, text)


def test_finds_all_matches_within_max_edit_distance_across_shards(spark):
    rng = random.Random(1)
    vocabulary = random_text(1, 12).split()
    items = [rng.choices(vocabulary, k=size) for size in (3, 4, 5, 9, 10, 14, 25, 70)]

    def apply_random_edits(item):
        words = list(item)
        for _ in range(rng.randint(0, len(item) // 3)):
            index = rng.randrange(len(words))
            replacement = rng.choices(vocabulary, k=rng.randint(0, 1))
            words[index : index + rng.randint(0, 1)] = replacement
        return words + rng.choices([*vocabulary, "unknown"], k=rng.randint(0, 9))

    texts = [
        apply_random_edits(rng.choice(items)) + apply_random_edits(rng.choice(items))
        for _ in range(150)
    ]
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (match := best_substring_match(item, text))[0] <= len(item) // 5
    ]
    benchmark_df = spark.createDataFrame(
        enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    leaks_df = find_leaks(
        documents(spark, map(" ".join, texts)), benchmark_df, shard_bytes=400
    )
    assert to_sorted_tuples(leaks_df.drop("text_hash").collect()) == to_sorted_tuples(
        expected
    )
    assert any(distance == 5 for _, item_id, distance, _ in expected if item_id == 6)


def test_ignores_case_and_punctuation_and_does_not_flag_edge_case_rows(spark):
    item = "Which planet is closest to the Sun, and why?"
    items = [(1, item), (1, item), (None, "漢字を書く"), (3, None), (4, " ... ")]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    contaminated_rows = [
        (
            1,
            random_text(1, 60_000)
            + " WHICH### planet is\nnearest to the sun -- and why",
        ),
        (2, "彼は漢字を書く。"),
    ]
    partial_matches = [(3, "Which planet is closest"), (4, "to the Sun, and why?")]
    corpus_df = with_conflicting_columns(
        documents(
            spark,
            [*contaminated_rows, *partial_matches, *edge_case_rows()],
            partitions=1,
        )
    )
    marked_rows = mark_contaminated(corpus_df, benchmark_df).collect()
    assert {
        row.doc_id: row.leaks for row in marked_rows if row.contaminated or row.leaks
    } == {
        1: [(1, 1, 60_009)],
        2: [(0, None, 7)],
    }
    clean_rows = drop_contaminated(corpus_df, benchmark_df).collect()
    assert len(clean_rows) == len(
        marked_rows
    ) - 2 == 12 and preserves_conflicting_columns(clean_rows)


def test_handles_empty_tables(spark):
    empty_benchmark_df, benchmark_df = (
        spark.createDataFrame(rows, BENCHMARK_SCHEMA) for rows in ([], [(1, "a b")])
    )
    assert drop_contaminated(documents(spark, ["a b"]), empty_benchmark_df).count() == 1
    assert mark_contaminated(documents(spark, []), benchmark_df).collect() == []
