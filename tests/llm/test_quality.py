import random

import numpy as np
import pytest

from tests.llm.brute_force import quality_counts
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    preserves_conflicting_columns,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from trackspark.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality
from trackspark.llm.sketch import RELATIVE_ERROR, merge, estimate_quantiles, sketch


def test_counts_match_brute_force_on_edge_cases(spark):
    rng, fragments = random.Random(1), [
        "a",
        "a b c ",
        "é#",
        "<|>",
        " ",
        "\n",
        "\n",
        "\r",
        "\xa0",
    ]
    rows = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)
    ] + edge_case_rows()
    results = evaluate_quality(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(results) == len(rows) and preserves_conflicting_columns(results)
    for row in results:
        assert tuple(row[name] for name in COUNT_COLUMNS[:5]) == quality_counts(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and not row.broken_rules)


def test_thresholds_depend_on_language_and_source(spark):
    def make_symbol_text(seed):
        return random_text(seed, 50).replace(" ", "& ")

    rows = [(n, random_text(n, 50), "en", "news") for n in range(400)]
    rows += [(400 + n, make_symbol_text(n), "en", None) for n in range(40)]
    rows += [(500 + n, make_symbol_text(n), "xx", f"small{n}") for n in range(40)]
    groups = [
        ("en", "news"),
        ("en", None),
        ("en", "rare"),
        ("xx", "rare"),
        ("yy", "rare"),
    ]
    rows += [
        (1000 + n, make_symbol_text("probe"), *group) for n, group in enumerate(groups)
    ]
    rejected = evaluate_quality(documents(spark, rows)).filter("NOT kept").collect()
    assert {row.doc_id: row.broken_rules for row in rejected} == dict.fromkeys(
        [1000, 1002, 1004], ["symbols"]
    )


def test_base_rules_at_boundary_values(spark):
    repeated = f"{random_text('twice', 5)} x {random_text('twice', 5)} "
    texts = [
        random_text(0, 9),
        random_text(1, 10),
        repeated + random_text(2, 39),
        repeated + random_text(3, 38),
    ]
    assert {
        row.doc_id for row in drop_low_quality(documents(spark, texts)).collect()
    } == {1, 2}
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 2, 1700).tolist()
    rows = [("all", n % 3, value) for n, value in enumerate([*values, None])]
    df = spark.createDataFrame(rows, "key STRING, part INT, v DOUBLE")
    merged_df = merge(sketch(df, ["key", "part"], "v"), ["key"])
    assert to_sorted_tuples(merged_df.collect()) == to_sorted_tuples(
        sketch(df, ["key"], "v").collect()
    )
    [estimated] = estimate_quantiles(
        merged_df, ["key"], low=0.1, middle=0.5, top=1.0
    ).collect()
    exact = np.quantile(values, [0.1, 0.5, 1.0], method="inverted_cdf")
    assert estimated[1:] == pytest.approx((2000, *exact), rel=RELATIVE_ERROR * 1.001)
