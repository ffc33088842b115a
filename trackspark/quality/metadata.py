"""Data quality checks for match documents, including superseded deliveries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    when,
)

from trackspark.functions.clock import clock_seconds
from trackspark.functions.dates import calendar_day, wall_clock
from trackspark.model.documents import explode_rosters, extract_team_records
from trackspark.operators.constraints import MISSING, TOO_LONG
from trackspark.operators.unions import union_all
from trackspark.schemas import (
    MAX_ACRONYM_LENGTH,
    MATCH_DIM,
    MATCH_DOCUMENT_SCHEMA,
    PLAYER_DIM,
    TEAM_DIM,
    MAX_TEXT_LENGTH,
)

MALFORMED = "malformed"


@dataclass(frozen=True)
class FieldRule:
    """Field constraints: non-null (``required``), max length (``limit``), parseable (``reader``)."""

    required: bool = True
    limit: int | None = None
    reader: Callable[[Column], Column] | None = None

    def breach(self, value: Column) -> Column:
        """Return the name of the first constraint the value violates, or null if it is valid."""
        violation = when(value.isNull(), MISSING if self.required else None)
        if self.limit:
            violation = violation.when(length(value) > self.limit, TOO_LONG)
        if self.reader:
            violation = violation.when(self.reader(value).isNull(), MALFORMED)
        return violation


REQUIRED_RULE = FieldRule()
TEXT = FieldRule(limit=MAX_TEXT_LENGTH)

SIDE_RULES = {
    "team.id": REQUIRED_RULE,
    "team.name": TEXT,
    "team.short_name": TEXT,
    "team.acronym": FieldRule(required=False, limit=MAX_ACRONYM_LENGTH),
    "team_score": REQUIRED_RULE,
    "team_coach.first_name": TEXT,
    "team_coach.last_name": TEXT,
}
DOCUMENT_RULES = {
    "id": REQUIRED_RULE,
    "date_time": FieldRule(reader=wall_clock),
    "stadium.name": TEXT,
    "competition_edition.name": TEXT,
    "competition_round.name": TEXT,
    **{
        f"{side}_{path}": rule
        for side in ("home", "away")
        for path, rule in SIDE_RULES.items()
    },
}
PLAYER_RULES = {
    "players.id": REQUIRED_RULE,
    "players.first_name": TEXT,
    "players.last_name": TEXT,
    "players.short_name": FieldRule(required=False, limit=MAX_TEXT_LENGTH),
    "players.birthday": FieldRule(required=False, reader=calendar_day),
    "players.gender": TEXT,
    "players.trackable_object": REQUIRED_RULE,
    "players.team_id": REQUIRED_RULE,
    "players.start_time": FieldRule(required=False, reader=clock_seconds),
    "players.end_time": FieldRule(required=False, reader=clock_seconds),
    "players.player_role.name": TEXT,
    "players.goal": REQUIRED_RULE,
    "players.yellow_card": REQUIRED_RULE,
    "players.red_card": REQUIRED_RULE,
    "players.injured": REQUIRED_RULE,
    "players.own_goal": REQUIRED_RULE,
}


def find_rule_violations(deliveries: DataFrame) -> DataFrame:
    """Return one row per value that is missing, too long or malformed.

    ``player_index`` is -1 for document-level fields.
    """
    documents = deliveries.withColumn("player_index", lit(-1))
    players = deliveries.selectExpr(
        "delivery_id", "posexplode(players) AS (player_index, players)"
    )
    return _check_field_rules(documents, DOCUMENT_RULES).union(
        _check_field_rules(players, PLAYER_RULES)
    )


def _check_field_rules(df: DataFrame, rules: Mapping[str, FieldRule]) -> DataFrame:
    checks = array(*(rule.breach(col(path)) for path, rule in rules.items()))
    results = df.select(
        "delivery_id", "player_index", posexplode(checks).alias("at", "rule")
    )
    field = get(lit(list(rules)), "at").alias("field")
    return results.filter("rule IS NOT NULL").select(
        "delivery_id", "player_index", field, "rule"
    )


def find_key_conflicts(
    deliveries: DataFrame, teams: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Find dimension IDs that would violate the primary key on a plain append.

    ``versions = 1`` means the incoming records agree, so any duplicates among them are harmless.
    """
    match_result_columns = ["date_time", "home_team_score", "away_team_score"]
    conflicts = [
        _find_dimension_conflicts(
            TEAM_DIM.name, extract_team_records(deliveries), TEAM_DIM.columns, teams
        ),
        _find_dimension_conflicts(
            PLAYER_DIM.name, explode_rosters(deliveries), PLAYER_DIM.columns, players
        ),
        _find_dimension_conflicts(
            MATCH_DIM.name, deliveries, match_result_columns, matches
        ),
    ]
    return union_all(conflicts)


def _find_dimension_conflicts(
    table_name: str, source: DataFrame, columns: list[str], target: DataFrame
) -> DataFrame:
    return (
        source.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            count("*").alias("mentions"),
            count_distinct(struct(*columns)).alias("versions"),
        )
        .join(target.selectExpr("id", "true AS stored"), "id", "left")
        .filter("mentions > 1 OR stored")
        .select(
            lit(table_name).alias("table_name"),
            "id",
            "mentions",
            isnotnull("stored").alias("already_stored"),
            "versions",
        )
    )


def find_corrected_fields(deliveries: DataFrame) -> DataFrame:
    """Find top-level fields that differ across a match's deliveries and count their ``versions``."""
    fields = [name for name in MATCH_DOCUMENT_SCHEMA.names if name != "id"]
    digests = (sha2(to_json(struct(name)), 256).alias(name) for name in fields)
    return (
        deliveries.filter("id IS NOT NULL")
        .select(col("id").alias("match_id"), *digests)
        .unpivot("match_id", fields, "field", "digest")
        .groupBy("match_id", "field")
        .agg(count("*").alias("deliveries"), count_distinct("digest").alias("versions"))
        .filter("versions > 1")
    )
