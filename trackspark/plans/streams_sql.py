"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from trackspark.plans.inputs_sql import (
    DELIVERED_POSITIONS,
    FRAMES,
    intensity_report_sql,
    spread_report_sql,
)
from trackspark.plans.loads_sql import (
    BUILD_POSSESSION_FACT,
    FILE_POSITIONS,
    MATCH_COLUMNS,
)

STREAM_TRACKING_INGEST = f"WITH {FILE_POSITIONS} SELECT * FROM complete"

STREAM_INTENSITY = (
    f"WITH {FRAMES}, {DELIVERED_POSITIONS} {intensity_report_sql('complete')}"
)

STREAM_SPREAD = f"WITH {FRAMES}, {DELIVERED_POSITIONS} SELECT * FROM ({spread_report_sql('complete')})"

STREAM_POSSESSION_SHARE = f"""
SELECT match_id, team_id, count(*) AS held,
    count(*) / sum(count(*)) OVER (PARTITION BY match_id) AS share, max(timestamp) AS last_clock
FROM ({BUILD_POSSESSION_FACT}) WHERE timestamp IS NOT NULL GROUP BY match_id, team_id
"""

STREAM_LATEST_POSITIONS = f"""
WITH {FRAMES}
SELECT match_id, s.trackable_object, period, timestamp AS seconds, s.x, s.y
FROM (SELECT *, unnest(data) AS s FROM frames)
WHERE s.trackable_object + s.x + s.y + period + timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, s.trackable_object
    ORDER BY period DESC, timestamp DESC, received_at DESC, s.x, s.y) = 1
"""

STREAM_MATCH_DIM_UPSERT = f"""
WITH merged AS (
    FROM (SELECT {MATCH_COLUMNS}, delivery_id FROM match_metadata d)
    WHERE length(COLUMNS(*)::TEXT) <= 255
    UNION ALL BY NAME FROM match_dim)
SELECT * FROM merged
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC NULLS LAST) = 1
"""

STREAM_FEED_SESSIONS = """
WITH arrivals AS (
    SELECT *, epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY match_id ORDER BY received_at) AS pause
    FROM tracking_frames)
SELECT match_id, min(received_at) AS first_received, max(received_at) AS last_received,
    count(*) AS frames, count(*) FILTER (coalesce(len(data), 0) = 0) AS empty_frames
FROM (SELECT *, count(*) FILTER (pause > 60000000)
    OVER (PARTITION BY match_id ORDER BY received_at) AS session FROM arrivals)
GROUP BY match_id, session
"""
