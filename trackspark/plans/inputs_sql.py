"""SQL expressions and CTEs shared by the DuckDB versions of the named queries."""


def seconds(column: str) -> str:
    """Return SQL that converts an HH:MM:SS match clock to seconds, or null if malformed."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d\d:\d\d:\d\d(\.\d+)?') THEN
        (split_part({column}, ':', 1)::INT * 3600 + split_part({column}, ':', 2)::INT * 60)
        + split_part({column}, ':', 3)::DOUBLE END"""


def day(column: str) -> str:
    """Return SQL that parses a YYYY-MM-DD date, or null if malformed."""
    return rf"CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') THEN try({column}::DATE) END"


def kick_off(column: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp ignoring its offset, or null if malformed."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try({column}[:19]::TIMESTAMP) END"


def _class_label(bucket_minutes: int, end_seconds: int) -> str:
    bucket_start = (
        f"floor(timestamp / {bucket_minutes * 60})::BIGINT * {bucket_minutes}"
    )
    label = f"({bucket_start}) || '-' || ({bucket_start} + {bucket_minutes})"
    return f"CASE WHEN timestamp >= 0 AND timestamp < {end_seconds} THEN {label} END"


INTENSE_CLASS = _class_label(5, 9300)
SPREAD_CLASS = _class_label(2, 9120)
HAS_COORDINATES = "x IS NOT NULL AND y IS NOT NULL"
ON_PITCH = "abs(x) <= 52.5 AND abs(y) <= 34"
POSITION_ID = """sha256(trackable_object || '.0' || coalesce(period || '.0', 'nan')
    || coalesce(timestamp::TEXT, 'nan') || coalesce(x::TEXT, 'nan') || coalesce(y::TEXT, 'nan')
    || coalesce(z::TEXT, 'nan') || match_id || '.0')"""


def latest(deliveries_table: str) -> str:
    """Return SQL that selects the latest delivery for each match."""
    return f"""SELECT * FROM {deliveries_table} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC) = 1"""


def unnest_players_sql(documents_table: str) -> str:
    """Return SQL that unnests each roster into one row per entry ``p``, including null entries."""
    return f"""SELECT id AS match_id, delivery_id, unnest(players) AS p,
        (generate_subscripts(players, 1) - 1)::INT AS player_index FROM {documents_table}"""


DOCUMENTS = f"documents AS ({latest('match_metadata')})"
ROSTER = f"""roster AS (
    SELECT match_id, delivery_id, player_index, p.*
    FROM ({unnest_players_sql("documents")}) WHERE p IS NOT NULL)"""
FRAMES = f"frames AS (SELECT * REPLACE ({seconds('timestamp')} AS timestamp) FROM tracking_frames)"
DELIVERED_POSITIONS = f"""delivered AS (
    SELECT {POSITION_ID} AS id, * FROM (
        SELECT DISTINCT match_id, timestamp, s.trackable_object, period, s.x, s.y, s.z
        FROM (SELECT match_id, timestamp, period, unnest(data) AS s FROM frames)
        WHERE s.trackable_object IS NOT NULL)),
complete AS (SELECT * FROM delivered WHERE timestamp IS NOT NULL AND period IS NOT NULL)"""
DEDUPLICATE_BY_ID = """QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY
    match_id, trackable_object, period, timestamp, x NULLS FIRST, y NULLS FIRST, z NULLS FIRST)"""

POINTS = f"""points AS (
    SELECT match_id, period, timestamp, trackable_object, x, y FROM spatial_fact WHERE {HAS_COORDINATES}
    QUALIFY row_number() OVER (
        PARTITION BY match_id, period, timestamp, trackable_object ORDER BY x, y) = 1)"""
OBJECT_TEAMS = """object_teams AS (
    SELECT match_id, trackable_object, min(team_id) AS team_id
    FROM player_performance_fact JOIN player_dim ON player_dim.id = player_id
    WHERE trackable_object <> 55 GROUP BY ALL)"""
DEDUPLICATED_PERFORMANCES = """kept AS (
    SELECT * FROM player_performance_fact
    QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY id) = 1)"""


def intensity_report_sql(positions_table: str) -> str:
    """Return the intensity report SQL for a positions table."""
    return f"""SELECT match_id, {INTENSE_CLASS} AS intense_class,
        count(*) FILTER ({HAS_COORDINATES}) AS actions FROM {positions_table} GROUP BY ALL"""


def spread_report_sql(positions_table: str) -> str:
    """Return the spread report SQL for a positions table."""
    return f"""WITH people AS (
        SELECT *, {SPREAD_CLASS} AS spread_class FROM {positions_table} WHERE trackable_object <> 55),
    entries AS (
        SELECT DISTINCT match_id, spread_class, trackable_object, period,
            avg(x) OVER person AS x, avg(y) OVER person AS y
        FROM people WINDOW person AS (PARTITION BY match_id, spread_class, trackable_object))
    SELECT a.match_id, a.spread_class,
        coalesce(sum(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)), 0) / 2 AS spread
    FROM entries a JOIN entries b
        ON a.match_id = b.match_id AND a.spread_class IS NOT DISTINCT FROM b.spread_class
    GROUP BY ALL"""
