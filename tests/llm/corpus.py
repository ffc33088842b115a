"""Helpers for building small test corpora. All text is synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    *("text_hash", "finding", "document", "shared", "_lookup_doc_id"),
    *("count", "label", "spans", "start", "a.b"),
)


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from texts (assigned ids from 0) or tuples of leading columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows):
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def random_text(seed, num_words, alphabet="abcdefghilmnoprstu"):
    """Generate a text of random words, each three to seven characters from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def edge_case_rows(first_id=9000):
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate ids."""
    duplicate_row = (first_id + 4, random_text("repeated", 40), "en", "web")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "en", "web"),
        (first_id + 2, " \t\r\n\x0b\x0c ", "en", None),
        (first_id + 3, random_text("long", 70_000), None, "web"),
        duplicate_row,
        duplicate_row,
        (first_id + 5, random_text("one", 30), "en", "web"),
        (first_id + 5, random_text("other", 30), "en", "web"),
        (None, random_text("nameless", 30), "en", "web"),
        (first_id + 6, "\ufeffÜber\xa0😀 \x00 \x01 İß 漢字", "en", "web"),
    ]


def to_sorted_tuples(rows):
    return sorted((tuple(row) for row in rows), key=repr)
