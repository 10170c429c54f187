"""DuckDB SQL stating what the streaming queries return.

The stream's watermark for load ``b`` is the newest ``updated_at`` of all earlier
loads minus two hours; the SQL computes it per load with a running maximum.
"""

from __future__ import annotations

_WATERMARKS = """per_load AS (SELECT batch_id, max(updated_at) AS newest FROM trip_feed GROUP BY batch_id)
, marks AS (SELECT batch_id, max(newest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
    AND 1 PRECEDING) - INTERVAL 2 HOUR AS w FROM per_load)"""

STREAM_DROP_OFFS_WINDOWED_SQL = f"""WITH {_WATERMARKS}
, r AS (SELECT f.id, time_bucket(INTERVAL 1 HOUR, f.updated_at) AS ws, m.w FROM trip_feed f
  JOIN marks m ON m.batch_id = f.batch_id
  WHERE f.id IS NOT NULL AND f.updated_at IS NOT NULL AND f.reason = 'drop_off')
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(DISTINCT id) AS drop_offs
FROM r WHERE w IS NULL OR ws + INTERVAL 1 HOUR > w GROUP BY ws"""

STREAM_LATE_ROWS_SQL = f"""WITH {_WATERMARKS}
SELECT f.id, f.batch_id, f.updated_at FROM trip_feed f JOIN marks m ON m.batch_id = f.batch_id
WHERE f.updated_at IS NOT NULL AND m.w IS NOT NULL AND f.updated_at < m.w"""

STREAM_DISTINCT_VERSIONS_SQL = """SELECT id, updated_at, min(batch_id) AS batch_id FROM trip_feed
WHERE id IS NOT NULL AND updated_at IS NOT NULL GROUP BY id, updated_at"""


def streams_sql() -> dict[str, str]:
    """Reference SQL per streaming query name."""
    return {
    }
