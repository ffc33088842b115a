"""Relational constraints as DataFrame checks: types, nullability, lengths and primary key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    when,
    xxhash64,
)

from trackspark.operators.joins import (
    null_safe_join,
    broadcast_if_small,
    semi_join_on_key,
    sieve,
)
from trackspark.operators.unions import union_all
from trackspark.schemas import TableSpec
from trackspark.sources.scratch import materialize

MISSING = "missing"
TOO_LONG = "too_long"
ID_STORED = "already_stored:id"
ID_REPEATED = "repeated:id"


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in spec.schema
        )
    )


def row_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """Return the row-level constraints as (rule, column name, violation condition) tuples."""
    # A content-derived id is null only when one of its inputs is, so report the inputs first.
    required = sorted(spec.required, key=lambda name: name == "id")
    null_rules = [(MISSING, name, col(name).isNull()) for name in required]
    length_rules = [
        (TOO_LONG, name, length(name) > limit)
        for name, limit in spec.text_limits.items()
    ]
    return null_rules + length_rules


def row_fault(spec: TableSpec) -> Column:
    """The first rule that a row breaks, such as ``missing:period``; null for a sound row."""
    return coalesce(
        *(when(failed, f"{rule}:{name}") for rule, name, failed in row_rules(spec))
    )


def flag_key_violations(
    offered: DataFrame,
    stored: DataFrame,
    unit: str = "match_id",
    offered_rows: int | None = None,
) -> DataFrame:
    """Add ``key_fault``: null unless ``id`` exists in ``stored`` or is duplicated in ``offered``.

    Ids are first compared by 8-byte hashes, which are counted without sorting. Full ids are
    shuffled only to confirm a hash collision, and are re-read only for the ``unit`` values in
    ``stored`` that had one, so a valid delivery shuffles no ids. ``offered`` should be
    materialized, and is counted unless ``offered_rows`` is given.

    Rows with colliding hashes are materialized with their flags, so filtering for violations reads
    only those rows, and the remaining rows are never joined on ``id``.
    """
    digest = xxhash64("id").alias("digest")
    new_ids = offered.filter("id IS NOT NULL").select("id", digest)
    stored_hashes = sieve(
        stored.select(digest, unit), new_ids, ["digest"], key_count=offered_rows
    )
    collisions = materialize(
        union_all([new_ids.selectExpr("digest", "true AS offered"), stored_hashes])
        .groupBy("digest")
        .agg(
            count("offered").alias("offers"),
            count(unit).alias("holders"),
            array(F.min(unit), F.max(unit)).alias("units"),
        )
        .filter("offers > 0 AND offers + holders > 1")
    )
    # The min and max cover every unit of a hash unless three or more stored ids share that hash.
    if collisions.filter("holders > 2").isEmpty():
        stored = semi_join_on_key(
            stored, collisions.select(explode("units").alias(unit)), unit
        )
    colliding_hashes = broadcast_if_small(collisions.selectExpr("digest AS _digest"))

    def join_on_hash(rows: DataFrame, how: str) -> DataFrame:
        hashed = rows.withColumn("_digest", when(col("id").isNotNull(), digest))
        return null_safe_join(hashed, colliding_hashes, ["_digest"], how).drop(
            "_digest"
        )

    matched = join_on_hash(
        union_all([offered, stored.selectExpr("id", "true AS _stored")]), "semi"
    )
    # Loads deduplicate first, except within a single roster, so this window holds few rows.
    id_window = Window.partitionBy("id")
    is_stored = F.max("_stored").over(id_window)
    is_duplicate = count("*").over(id_window) > 1
    violation = when(is_stored, ID_STORED).when(is_duplicate, ID_REPEATED)
    flagged = (
        matched.withColumn("key_fault", violation)
        .filter("_stored IS NULL")
        .drop("_stored")
    )
    return union_all([join_on_hash(offered, "anti"), materialize(flagged)])


def count_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the violating rows for each of the table's rules, including rules with none."""
    checks = {f"{rule}:{name}": failed for rule, name, failed in row_rules(spec)}
    per_id = rows.groupBy("id").agg(
        expr("if(count(id) > 1, count(id), 0)").alias(ID_REPEATED),
        *(count_if(failed).alias(label) for label, failed in checks.items()),
    )
    labels = [*checks, ID_REPEATED]
    totals = per_id.selectExpr(
        *(f"coalesce(sum(`{label}`), 0) AS `{label}`" for label in labels)
    )
    return totals.unpivot([], labels, "fault", "violations").selectExpr(
        f"'{spec.name}' AS table_name",
        "split_part(fault, ':', 2) AS column_name",
        "split_part(fault, ':', 1) AS rule",
        "violations",
    )
