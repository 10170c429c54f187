"""DuckDB SQL stating what the driver-activity and linked-entity queries return.

The SQL takes the direct routes the Spark plans avoid at scale: a self-join for
overlapping pairs, one global running sum for concurrency, per-driver windows for
shifts and a recursive reachability closure for components.
"""

from __future__ import annotations

from tripmart.plans.reference_sql import CURATED_TRIPS_CTE, LATEST_USERS_SQL

_TIMED = f"""WITH {CURATED_TRIPS_CTE}
, t AS (SELECT id, driver, start_at, updated_at FROM curated WHERE reason = 'drop_off'
  AND start_at IS NOT NULL AND updated_at IS NOT NULL AND start_at <= updated_at)
"""

DRIVER_OVERLAPPING_TRIPS_SQL = _TIMED + """SELECT a.driver, a.id AS id_a, b.id AS id_b
FROM t a JOIN t b ON a.driver = b.driver AND a.id < b.id
  AND a.start_at < b.updated_at AND b.start_at < a.updated_at"""

CONCURRENT_TRIPS_PEAK_SQL = _TIMED + """, ev AS (
  SELECT start_at AS t, 1 AS d FROM t UNION ALL SELECT updated_at, -1 FROM t
  UNION ALL SELECT CAST(unnest(generate_series((SELECT min(CAST(start_at AS DATE)) FROM t),
    (SELECT max(CAST(updated_at AS DATE)) FROM t), INTERVAL 1 DAY)) AS TIMESTAMP), 0)
, net AS (SELECT t, sum(d) AS d FROM ev GROUP BY t)
, c AS (SELECT t, sum(d) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS c FROM net)
, pd AS (SELECT CAST(t AS DATE) AS day, max(c) AS peak FROM c GROUP BY 1)
SELECT pd.day, CAST(pd.peak AS BIGINT) AS peak, min(c.t) AS peak_at
FROM pd JOIN c ON CAST(c.t AS DATE) = pd.day AND c.c = pd.peak
WHERE pd.peak > 0 GROUP BY pd.day, pd.peak"""

DRIVER_SHIFTS_SQL = _TIMED + """, r AS (SELECT *, max(updated_at) OVER (PARTITION BY driver
    ORDER BY start_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_end
  FROM t WHERE driver IS NOT NULL)
, f AS (SELECT *, CASE WHEN run_end IS NULL OR start_at > run_end + INTERVAL 60 MINUTE
    THEN 1 ELSE 0 END AS opens FROM r)
, n AS (SELECT *, sum(opens) OVER (PARTITION BY driver ORDER BY start_at, id
    ROWS UNBOUNDED PRECEDING) AS shift FROM f)
SELECT driver, min(start_at) AS shift_start, max(updated_at) AS shift_end, count(*) AS trips,
  sum((epoch_us(updated_at) - epoch_us(start_at)) / 60e6) AS busy_minutes
FROM n GROUP BY driver, shift"""

DUPLICATE_USER_ACCOUNTS_SQL = f"""WITH RECURSIVE u AS ({LATEST_USERS_SQL})
, e AS (SELECT a.id AS x, b.id AS y FROM u a JOIN u b ON a.id <> b.id
    AND (a.email = b.email OR a.mobile_num = b.mobile_num))
, reach(x, y) AS (SELECT x, x FROM e UNION SELECT reach.x, e.y FROM reach JOIN e ON reach.y = e.x)
, g AS (SELECT x AS id, min(y) AS group_id FROM reach GROUP BY x)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS accounts FROM g"""

USER_DRIVER_COMPONENTS_SQL = f"""WITH RECURSIVE {CURATED_TRIPS_CTE}
, done AS (SELECT "user", driver FROM curated WHERE reason = 'drop_off' AND "user" IS NOT NULL)
, e AS (SELECT DISTINCT 'u' || "user" AS x, 'd' || driver AS y FROM done WHERE driver IS NOT NULL
  UNION SELECT DISTINCT 'd' || driver, 'u' || "user" FROM done WHERE driver IS NOT NULL)
, nodes AS (SELECT DISTINCT 'u' || "user" AS n FROM done UNION SELECT y FROM e WHERE y LIKE 'd%')
, reach(x, y) AS (SELECT n, n FROM nodes UNION SELECT reach.x, e.y FROM reach JOIN e ON reach.y = e.x)
, lab AS (SELECT x, min(y) FILTER (WHERE y LIKE 'u%') AS label FROM reach GROUP BY x)
, sizes AS (SELECT label, count(*) FILTER (WHERE x LIKE 'u%') AS users,
    count(*) FILTER (WHERE x LIKE 'd%') AS drivers FROM lab GROUP BY label)
SELECT substr(lab.x, 2) AS "user", substr(lab.label, 2) AS component, sizes.users, sizes.drivers
FROM lab JOIN sizes ON lab.label = sizes.label WHERE lab.x LIKE 'u%'"""


def activity_sql() -> dict[str, str]:
    """Reference SQL per activity and linked-entity query name."""
    return {
        "driver_overlapping_trips": DRIVER_OVERLAPPING_TRIPS_SQL,
        "concurrent_trips_peak": CONCURRENT_TRIPS_PEAK_SQL,
        "driver_shifts": DRIVER_SHIFTS_SQL,
    }
