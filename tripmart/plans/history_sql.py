"""DuckDB SQL stating what the history, as-of and route queries return.

Written with plain per-id windows (``lag``/``lead``), correlated lookups and list
functions, independent of the bucketed Spark operators that compute them.
"""

from __future__ import annotations

from tripmart.plans.reference_sql import CURATED_TRIPS_CTE, _STOPS_JSON

_USER_ORDER = "updated_at, name NULLS LAST, mobile_num NULLS LAST, email NULLS LAST, " \
    "locale NULLS LAST, created_at NULLS LAST"

USER_VERSIONS_SCD2_SQL = f"""WITH v AS (
  SELECT DISTINCT id, name, mobile_num, email, locale, created_at, updated_at FROM user_feed
  WHERE id IS NOT NULL AND updated_at IS NOT NULL)
, p AS (SELECT *, lag(struct_pack(name, mobile_num, email, locale)) OVER (
    PARTITION BY id ORDER BY {_USER_ORDER}) AS prev FROM v)
, k AS (SELECT * FROM p WHERE prev IS NULL
    OR prev.name IS DISTINCT FROM name OR prev.mobile_num IS DISTINCT FROM mobile_num
    OR prev.email IS DISTINCT FROM email OR prev.locale IS DISTINCT FROM locale)
SELECT id, name, mobile_num, email, locale, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY id ORDER BY {_USER_ORDER}) AS valid_to,
  lead(updated_at) OVER (PARTITION BY id ORDER BY {_USER_ORDER}) IS NULL AS is_current
FROM k"""

_DRIVER_ORDER = "updated_at, name NULLS LAST, state NULLS LAST, created_at NULLS LAST"

DRIVER_STATE_HISTORY_SQL = f"""WITH v AS (
  SELECT DISTINCT id, name, state, created_at, updated_at FROM driver_feed
  WHERE id IS NOT NULL AND updated_at IS NOT NULL)
, c AS (SELECT *, lower(trim(state, ' ')) AS cs FROM v)
, p AS (SELECT *, lag(struct_pack(cs)) OVER (PARTITION BY id ORDER BY {_DRIVER_ORDER}) AS prev
  FROM c)
, k AS (SELECT * FROM p WHERE prev IS NULL OR prev.cs IS DISTINCT FROM cs)
SELECT id AS driver, cs AS state, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY id ORDER BY {_DRIVER_ORDER}) AS valid_to FROM k"""

_TRIP_ORDER = "updated_at, car NULLS LAST, driver NULLS LAST, \"user\" NULLS LAST, " \
    "price NULLS LAST, reason NULLS LAST, stops NULLS LAST, created_at NULLS LAST, " \
    "start_at NULLS LAST"

TRIP_STATUS_HISTORY_SQL = f"""WITH v AS (
  SELECT DISTINCT id, car, driver, "user", price, reason, {_STOPS_JSON} AS stops,
    created_at, start_at, updated_at FROM trip_feed
  WHERE id IS NOT NULL AND updated_at IS NOT NULL)
, s AS (SELECT id, count(*) AS versions, min(updated_at) AS first_update,
    max(updated_at) AS last_update FROM v GROUP BY id)
, r AS (SELECT *, lag(reason) OVER (PARTITION BY id ORDER BY {_TRIP_ORDER}) AS prev,
    row_number() OVER (PARTITION BY id ORDER BY {_TRIP_ORDER}) AS rn
  FROM v WHERE reason IS NOT NULL)
, paths AS (SELECT id, list(reason ORDER BY rn) AS statuses FROM r
  WHERE prev IS NULL OR prev <> reason GROUP BY id)
SELECT s.id, coalesce(paths.statuses, []::VARCHAR[]) AS statuses, versions, first_update,
  last_update FROM s LEFT JOIN paths ON s.id = paths.id"""

LATE_VERSIONS_REPORT_SQL = """WITH w AS (
  SELECT id, batch_id, max(updated_at) AS incoming_updated_at FROM trip_feed
  WHERE id IS NOT NULL AND updated_at IS NOT NULL GROUP BY id, batch_id)
, s AS (SELECT *, max(incoming_updated_at) OVER (PARTITION BY id ORDER BY batch_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen_updated_at FROM w)
SELECT batch_id, id, incoming_updated_at, newest_seen_updated_at FROM s
WHERE incoming_updated_at < newest_seen_updated_at"""


def _quality(entity: str, table: str, key: str) -> str:
    return f"""SELECT '{entity}' AS entity, f.batch_id, count(*) AS rows,
  count(*) FILTER (WHERE f.{key} IS NULL) AS null_ids,
  count(*) FILTER (WHERE f.updated_at IS NULL) AS null_versions,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} g
    WHERE g.batch_id = f.batch_id)) AS copies,
  count(*) FILTER (WHERE f.updated_at < b.window_start) AS late_rows,
  count(DISTINCT f.{key}) AS distinct_ids
FROM {table} f LEFT JOIN load_batches b ON b.batch_id = f.batch_id GROUP BY f.batch_id"""


BATCH_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [
        _quality("trips", "trip_feed", "id"),
        _quality("users", "user_feed", "id"),
        _quality("drivers", "driver_feed", "id"),
        _quality("cars", "car_feed", "_id"),
    ]
)

DRIVER_STATE_AT_TRIP_SQL = f"""WITH {CURATED_TRIPS_CTE}
, t AS (SELECT id, driver, start_at FROM curated WHERE reason = 'drop_off'
  AND driver IS NOT NULL AND start_at IS NOT NULL)
, v AS (SELECT id AS did, timezone('UTC', updated_at) AS vt, updated_at, name, state, created_at
  FROM driver_feed WHERE id IS NOT NULL AND updated_at IS NOT NULL)
, m AS (SELECT t.id, t.driver, t.start_at, v.state, row_number() OVER (PARTITION BY t.id
    ORDER BY v.vt DESC, v.name DESC NULLS LAST, v.state DESC NULLS LAST,
    v.created_at DESC NULLS LAST) AS rn
  FROM t LEFT JOIN v ON v.did = t.driver AND v.vt <= t.start_at)
SELECT id, driver, start_at, lower(trim(state, ' ')) AS state_at_trip FROM m WHERE rn = 1"""

_PRODUCTS = """CASE WHEN product_ids IS NULL THEN NULL ELSE '[' || array_to_string(
  list_transform(product_ids, lambda x: coalesce(to_json(x), 'null')), ',') || ']' END"""

DISABLED_CAR_TRIPS_SQL = f"""WITH {CURATED_TRIPS_CTE}
, t AS (SELECT id, car, start_at FROM curated WHERE reason = 'drop_off'
  AND car IS NOT NULL AND start_at IS NOT NULL)
, v AS (SELECT _id AS cid, timezone('UTC', updated_at) AS vt, reg_plate, disabled, icon,
    licensed, {_PRODUCTS} AS product_ids, created_at
  FROM car_feed WHERE _id IS NOT NULL AND updated_at IS NOT NULL)
, m AS (SELECT t.id, t.car, t.start_at, v.disabled, v.licensed, row_number() OVER (
    PARTITION BY t.id ORDER BY v.vt DESC, v.reg_plate DESC NULLS LAST,
    v.disabled DESC NULLS LAST, v.icon DESC NULLS LAST, v.licensed DESC NULLS LAST,
    v.product_ids DESC NULLS LAST, v.created_at DESC NULLS LAST) AS rn
  FROM t JOIN v ON v.cid = t.car AND v.vt <= t.start_at)
SELECT id, car, start_at, disabled, licensed FROM m
WHERE rn = 1 AND (lower(trim(disabled, ' ')) = 'true' OR lower(trim(licensed, ' ')) = 'false')"""

CROSS_BORDER_TRIPS_SQL = f"""WITH {CURATED_TRIPS_CTE}
, c AS (SELECT id, "user", list_sort(list_distinct(list_transform(
    list_filter(route, lambda s: s IS NOT NULL AND s.country IS NOT NULL),
    lambda s: upper(s.country)))) AS countries FROM curated WHERE route IS NOT NULL)
SELECT id, "user", countries FROM c WHERE len(countries) >= 2"""

_VALID = """(s IS NOT NULL AND s.loc IS NOT NULL AND len(s.loc) = 2 AND s.loc[1] IS NOT NULL
  AND s.loc[2] IS NOT NULL AND s.loc[1] BETWEEN -90 AND 90 AND s.loc[2] BETWEEN -180 AND 180
  AND NOT (s.loc[1] = 0 AND s.loc[2] = 0))"""

STOP_HOTSPOTS_SQL = f"""WITH {CURATED_TRIPS_CTE}
, s AS (SELECT unnest(route) AS s FROM curated WHERE reason = 'drop_off' AND route IS NOT NULL)
, c AS (SELECT CAST(floor(100 * CAST(CAST(s.loc[1] AS VARCHAR) AS DECIMAL(24,14))) AS BIGINT)
    AS cell_lat, CAST(floor(100 * CAST(CAST(s.loc[2] AS VARCHAR) AS DECIMAL(24,14))) AS BIGINT)
    AS cell_lon FROM s WHERE {_VALID})
, g AS (SELECT cell_lat, cell_lon, count(*) AS stops FROM c GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY stops DESC, cell_lat, cell_lon) AS INTEGER) AS rank,
  cell_lat, cell_lon, stops FROM g ORDER BY rank LIMIT 100"""

SERVICE_LEVELS_SQL = f"""WITH {CURATED_TRIPS_CTE}
, s AS (SELECT reason, created_at, start_at, route[1] AS s FROM curated)
, c AS (SELECT CASE WHEN {_VALID} THEN CAST(floor(10 * CAST(CAST(s.loc[1] AS VARCHAR) AS DECIMAL(24,14)))
    AS BIGINT) END AS cell_lat,
  CASE WHEN {_VALID} THEN CAST(floor(10 * CAST(CAST(s.loc[2] AS VARCHAR) AS DECIMAL(24,14)))
    AS BIGINT) END AS cell_lon,
  CAST(hour(created_at) AS INTEGER) AS hour, reason,
  CASE WHEN start_at >= created_at THEN (epoch_us(start_at) - epoch_us(created_at)) / 60e6 END AS wait FROM s)
SELECT cell_lat, cell_lon, hour, count(*) AS requests,
  count(*) FILTER (reason = 'drop_off') AS completed,
  quantile_disc(wait, 0.5) AS wait_p50, quantile_disc(wait, 0.9) AS wait_p90
FROM c GROUP BY ALL"""

STOPS_JSON_EXTRACT_SQL = f"""WITH {CURATED_TRIPS_CTE}
SELECT id, route[1].country AS first_country, route[1].loc[1] AS first_lat,
  route[1].loc[2] AS first_lon, route[-1].country AS last_country, route[-1].loc[1] AS last_lat,
  route[-1].loc[2] AS last_lon
FROM curated WHERE route IS NOT NULL AND len(route) > 0"""

TRIP_ROUTE_METRICS_COUNTS_SQL = f"""WITH {CURATED_TRIPS_CTE}
SELECT id, CAST(len(list_filter(route, lambda s: s IS NOT NULL)) AS INTEGER) AS n_stops,
  CAST(len(list_distinct(list_transform(list_filter(route,
    lambda s: s IS NOT NULL AND s.country IS NOT NULL), lambda s: upper(s.country))))
    AS INTEGER) AS countries
FROM curated WHERE route IS NOT NULL"""


def history_sql() -> dict[str, str]:
    """Reference SQL per history, as-of and route query name."""
    return {
        "cross_border_trips": CROSS_BORDER_TRIPS_SQL,
        "stop_hotspots": STOP_HOTSPOTS_SQL,
        "service_levels": SERVICE_LEVELS_SQL,
        "stops_json_extract": STOPS_JSON_EXTRACT_SQL,
    }
