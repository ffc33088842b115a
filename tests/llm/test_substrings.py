import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from trackspark.llm import doubling
from trackspark.llm.substrings import remove_repeated_passages
from trackspark.llm.window_packs import WINDOW_DTYPE, WindowPartitioner, unpack_windows


def make_overlapping_texts(seed, count):
    """Build texts from overlapping slices of one source to produce repeats of varying length."""
    rng = random.Random(seed)
    source_words = random_text(seed, 400).split()

    def sample_passage():
        start = rng.randrange(len(source_words))
        return rng.choice([" ", "\n", "\t "]).join(
            source_words[start : start + rng.randint(1, 30)]
        )

    return [
        " ".join(sample_passage() for _ in range(rng.randint(0, 5)))
        for _ in range(count)
    ]


def test_removes_only_later_duplicates_meeting_min_length(spark):
    twelve_words = random_text(1, 12)
    thirteen_words = random_text(2, 13)
    page = random_text(3, 60)
    texts = [
        f"{twelve_words} a {thirteen_words} b {page}",
        f"  c {twelve_words}\n{thirteen_words}\n\nd ",
        page,
        f"{random_text(4, 13)} e {random_text(4, 13)}",
        thirteen_words.upper(),
    ]
    results = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, texts)).collect()
    }
    assert [results[n].text for n in range(5)] == [
        texts[0],
        f"  c {twelve_words}\nd ",
        "",
        *texts[3:],
    ]
    assert (results[1].removed_spans, results[1].n_removed) == ([(13, 26)], 13)
    assert [results[n].longest_repeat for n in range(5)] == [52, 13, 52, 13, 0]


@pytest.mark.parametrize("min_words, halvings", [(13, 1), (6, 3)])
def test_deduplication_matches_brute_force_on_edge_cases(spark, min_words, halvings):
    texts = make_overlapping_texts(min_words, 120)
    rows = [(index // 2 - 20, text) for index, text in enumerate(texts)]
    rows += [
        *rows[:9],
        *edge_case_rows(),
        (None, texts[1]),
        (2**62, "x " * 99),
        (-(2**62), "x " * 20),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "text AS original"
    )
    results = remove_repeated_passages(
        corpus_df, min_words, halvings, max_words=min_words
    ).collect()
    assert len(results) == len(rows) and preserves_conflicting_columns(results)
    expected = brute_force.remove_duplicate_ngrams(
        [(row.doc_id, row.original) for row in results], min_words
    )
    assert [brute_force.split_words(row.text) for row in results] == expected
    assert all(row.text == row.original for row in results if not row.n_removed)


def test_repeated_windows_match_brute_force_per_level_with_multi_hop_shuffle(spark):
    texts = make_overlapping_texts(5, 60)
    corpus_df = documents(spark, texts).selectExpr("doc_id", "text", "0 AS variant")
    level_lengths = []
    for level in doubling.find_repeated_windows(
        corpus_df, 0, [10, 20, 40, 80], fan_out=4
    ):
        windows = {
            (doc_id, start): window
            for doc_id, text in enumerate(texts)
            for start, window in enumerate(
                brute_force.word_ngrams(text.split(), level.length)
            )
        }
        window_counts = Counter(windows.values())
        actual = unpack_windows(level.packs.toArrow())[["doc_id", "start"]].tolist()
        assert sorted(actual) == [
            position
            for position, window in windows.items()
            if window_counts[window] > 1
        ]
        level_lengths.append(level.length)
    assert level_lengths == [10, 20]


@pytest.mark.parametrize("fan_out", [1024, 4])
def test_longest_repeats_match_brute_force(spark, fan_out):
    texts = [*make_overlapping_texts(7, 70), "x " * 30, "y z " * 13]
    expected = dict.fromkeys(range(len(texts)), 0)
    for length in (3, 6, 12, 24, 48, 96):
        windows = [brute_force.word_ngrams(text.split(), length) for text in texts]
        window_counts = Counter(
            window for doc_windows in windows for window in doc_windows
        )
        expected |= {
            n: length
            for n, doc_windows in enumerate(windows)
            if any(window_counts[w] > 1 for w in doc_windows)
        }
    result_df = remove_repeated_passages(
        documents(spark, texts), min_words=3, fan_out=fan_out
    )
    assert dict(result_df.select("doc_id", "longest_repeat").collect()) == expected


def test_lists_documents_with_repeats_without_extra_shuffle(spark):
    page = random_text(1, 9)
    texts = [page, None, "", f"a {page}", " ".join(page.split()[:3])]
    corpus_df = documents(spark, texts).selectExpr("doc_id", "text", "0 AS variant")
    results = []
    for level in doubling.find_repeated_windows(
        corpus_df, 0, [3, 6, 12], complete_length=6
    ):
        docs_with_repeats_df = level.holders()
        assert (
            "Exchange"
            not in docs_with_repeats_df._jdf.queryExecution().executedPlan().toString()
        )
        results += sorted(
            docs_with_repeats_df.select("length", "doc_id", "spans").collect()
        )
    assert results == [
        (3, 0, []),
        (3, 3, []),
        (3, 4, []),
        (6, 0, []),
        (6, 3, [(1, 10)]),
    ]


def test_duplicate_documents_emit_one_lookup_per_distinct_window():
    duplicates = pa.record_batch(
        {"doc_id": range(500), "variant": [0] * 500, "text": ["a b c"] * 500}
    )
    packs = doubling._partition_windows(
        doubling._hash_windows(duplicates, 2), WindowPartitioner(16)
    ).to_pandas()
    assert packs[~packs.by_document].windows.sum() == 2
    assert packs.windows.sum() == 1000 and packs.windows.max() < 120


def test_secondary_hash_resolves_window_hash_collisions():
    windows = np.zeros(3, WINDOW_DTYPE)
    windows["doc_id"], windows["check"] = [1, 2, 3], [7, 8, 7]
    assert doubling._flag_duplicates(windows).tolist() == [True, True, False]
    assert windows["later"].tolist() == [False, False, True]


def test_replaces_repeated_hashes_with_ids_unless_hash_is_still_needed():
    windows = np.zeros(11, WINDOW_DTYPE)
    windows["doc_id"], windows["name"] = range(11), [
        50,
        50,
        60,
        70,
        70,
        80,
        80,
        80,
        80,
        90,
        90,
    ]
    windows["check"] = [1, 1, 1, 1, 1, 1, 1, 2, 2, 1, 1]
    windows["repeated"][3] = True
    expected = [(3 << 32, 0), (70, 1), (80, 1), (80, 2), (3 << 32 | 3, 0)]
    for input_windows in (windows, windows[::-1]):
        actual = np.sort(
            doubling._select_repeated_in_group(input_windows.copy(), group=3),
            order="doc_id",
        )
        assert actual[["name", "check"]].tolist() == [
            key for key in expected for _ in range(2)
        ]
    assert len(doubling._select_repeated_in_group(windows[2:3], group=3)) == 0


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
