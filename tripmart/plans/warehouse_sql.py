"""DuckDB SQL stating what the store-backed warehouse queries return.

Load-by-load upserts are stated in closed form: under replace upserts an id ends with
its passing winner from the latest load that had one; under newer-wins with the
passing winner of the greatest second-truncated version, ties to the later load.
"""

from __future__ import annotations

from tripmart.plans.reference_sql import (
    CURATED_TRIPS_CTE,
    NORMALIZE_TRIPS_SQL,
    _STATS_BODY,
    _STOPS_JSON,
    _TRIP_CONTRACTS,
    _TRIP_ORDER,
    _price,
    _wall,
)

# Each load's newest version per id, passing the contracts, typed.
_LOAD_WINNERS = f"""load_winners AS (
  SELECT id, car, driver, "user", {_price()} AS price, reason, stops,
    {_wall('created_at')} AS created_at, {_wall('start_at')} AS start_at,
    {_wall('updated_at')} AS updated_at, batch_id
  FROM (SELECT id, car, driver, "user", price, reason, {_STOPS_JSON} AS stops, created_at,
          start_at, updated_at, batch_id FROM trip_feed
        WHERE id IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY batch_id, id ORDER BY {_TRIP_ORDER}) = 1)
  WHERE {_TRIP_CONTRACTS}
)"""

_COLS = 'id, car, driver, "user", price, reason, stops, created_at, start_at, updated_at'

_REPLACED = f"""{_LOAD_WINNERS}
, curated AS (SELECT {_COLS} FROM load_winners
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) = 1)"""

CURATED_UPSERT_SQL = f"WITH {_REPLACED}\nSELECT * FROM curated"

INGEST_NEWER_WINS_SQL = f"""WITH {_LOAD_WINNERS}
SELECT {_COLS} FROM load_winners
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, batch_id DESC) = 1"""

CURATED_CHANGE_SET_SQL = f"""WITH {_LOAD_WINNERS}
, p AS (SELECT *, lag(struct_pack(car, driver, "user", price, reason, stops, created_at,
    start_at, updated_at)) OVER (PARTITION BY id ORDER BY batch_id) AS prev FROM load_winners)
SELECT batch_id, id, CASE WHEN prev IS NULL THEN 'insert'
  WHEN prev.car IS NOT DISTINCT FROM car AND prev.driver IS NOT DISTINCT FROM driver
   AND prev."user" IS NOT DISTINCT FROM "user" AND prev.price IS NOT DISTINCT FROM price
   AND prev.reason IS NOT DISTINCT FROM reason AND prev.stops IS NOT DISTINCT FROM stops
   AND prev.created_at IS NOT DISTINCT FROM created_at
   AND prev.start_at IS NOT DISTINCT FROM start_at
   AND prev.updated_at IS NOT DISTINCT FROM updated_at THEN 'unchanged'
  ELSE 'update' END AS change
FROM p"""

STATS_JOB_SQL = f"WITH {_REPLACED}\n{_STATS_BODY}"

USER_STATS_AS_OF_SQL = (
    f"WITH {CURATED_TRIPS_CTE.replace('FROM trip_feed', 'FROM trip_feed WHERE batch_id <= 300', 1)}"
    f"\n{_STATS_BODY}"
)

RAW_APPEND_SQL = NORMALIZE_TRIPS_SQL
JDBC_APPEND_SQL = NORMALIZE_TRIPS_SQL
JDBC_UPSERT_SQL = CURATED_UPSERT_SQL

RAW_PARTITION_RETENTION_SQL = """WITH present AS (
  SELECT f.batch_id, count(*) AS raw_rows, any_value(b.received_at) AS received_at
  FROM trip_feed f LEFT JOIN load_batches b ON b.batch_id = f.batch_id GROUP BY f.batch_id)
SELECT batch_id, raw_rows FROM present
WHERE NOT (received_at < (SELECT max(received_at) FROM present) - INTERVAL 30 DAY)"""

USER_ERASURE_SQL = f"""WITH {CURATED_TRIPS_CTE}
, victim AS (SELECT "user" FROM trip_feed WHERE "user" IS NOT NULL GROUP BY "user"
  ORDER BY count(*) DESC, "user" ASC LIMIT 1)
SELECT {_COLS} FROM curated
WHERE "user" IS NULL OR "user" <> (SELECT "user" FROM victim)"""

REVENUE_ADJUSTMENTS_SQL = f"""WITH {_LOAD_WINNERS}
, counted AS (SELECT id, batch_id, reason = 'drop_off' AND price IS NOT NULL AND created_at IS NOT NULL AS counts,
    CAST(created_at AS DATE) AS day, price FROM load_winners)
, replaced AS (SELECT batch_id, lag(struct_pack(counts, day, price)) OVER (PARTITION BY id ORDER BY batch_id) AS old
  FROM counted)
, entries AS (SELECT batch_id, day, 1 AS n, price FROM counted WHERE counts
  UNION ALL SELECT batch_id, old.day, -1, -old.price FROM replaced WHERE old.counts)
SELECT batch_id, day, CAST(sum(n) AS BIGINT) AS trips_change, CAST(sum(price) AS DECIMAL(20,2)) AS revenue_change
FROM entries GROUP BY ALL HAVING sum(n) <> 0 OR sum(price) <> 0"""

RAW_VACUUM_SQL = """WITH rows AS (SELECT 'cars' AS entity, batch_id FROM car_feed
  UNION ALL SELECT 'drivers', batch_id FROM driver_feed
  UNION ALL SELECT 'users', batch_id FROM user_feed
  UNION ALL SELECT 'trips', batch_id FROM trip_feed)
, present AS (SELECT entity, batch_id, any_value(received_at) AS received_at, count(*) AS raw_rows
  FROM rows LEFT JOIN load_batches USING (batch_id) GROUP BY ALL)
, aged AS (SELECT *, (SELECT max(received_at) FROM present) - received_at AS age FROM present)
SELECT entity, batch_id, CASE WHEN age > INTERVAL 30 DAY THEN 'retired' ELSE 'kept' END AS state, raw_rows
FROM aged WHERE age IS NULL OR age <= INTERVAL 37 DAY"""

LOAD_COMPLETENESS_SQL = """WITH expected AS (SELECT entity, batch_id,
    CASE WHEN count(*) = count(expected_rows) THEN sum(expected_rows) END AS expected_rows
  FROM load_manifest GROUP BY ALL)
, received AS (SELECT 'trips' AS entity, batch_id, count(*) AS n FROM trip_feed GROUP BY ALL
  UNION ALL SELECT 'users', batch_id, count(*) FROM user_feed GROUP BY ALL
  UNION ALL SELECT 'drivers', batch_id, count(*) FROM driver_feed GROUP BY ALL
  UNION ALL SELECT 'cars', batch_id, count(*) FROM car_feed GROUP BY ALL
  UNION ALL SELECT split_part(file_name, '/', 1), batch_id, count(*) FROM feed_lines WHERE line <> '' GROUP BY ALL)
SELECT entity, batch_id, CAST(expected_rows AS BIGINT) AS expected_rows, coalesce(n, 0) AS received_rows,
  CASE WHEN expected_rows IS NULL THEN 'unproven' WHEN coalesce(n, 0) < expected_rows THEN 'short'
    WHEN n > expected_rows THEN 'excess' ELSE 'complete' END AS status
FROM expected FULL JOIN received USING (entity, batch_id)"""

INGEST_RESTART_SQL = """SELECT 'trips' AS entity, batch_id, count(*) AS raw_rows FROM trip_feed GROUP BY ALL
UNION ALL SELECT 'users', batch_id, count(*) FROM user_feed GROUP BY ALL
UNION ALL SELECT 'drivers', batch_id, count(*) FROM driver_feed GROUP BY ALL
UNION ALL SELECT 'cars', batch_id, count(*) FROM car_feed GROUP BY ALL
UNION ALL SELECT split_part(file_name, '/', 1), batch_id, count(*) FROM feed_lines
  WHERE line <> '' GROUP BY ALL"""


# Replay of stats refreshes, spelled out per state: every load position's curated
# table, its anchor, and each user's statistics in the last state that includes them.
STATS_UPSERT_SQL = f"""WITH {_LOAD_WINNERS}
, loads AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) - 1 AS pos
  FROM (SELECT DISTINCT batch_id FROM trip_feed))
, cur AS (SELECT w.*, l.pos, coalesce(lead(l.pos) OVER (PARTITION BY w.id ORDER BY l.pos),
    (SELECT count(*) FROM loads)) AS next_pos FROM load_winners w JOIN loads l USING (batch_id))
, states AS (SELECT pos AS p FROM loads)
, state_anchor AS (SELECT s.p, max(c.updated_at) AS a FROM states s JOIN cur c
    ON c.pos <= s.p AND s.p < c.next_pos GROUP BY s.p)
, done AS (SELECT s.p, c.* FROM states s JOIN cur c ON c.pos <= s.p AND s.p < c.next_pos
    WHERE c.reason = 'drop_off' AND c."user" IS NOT NULL)
, last_state AS (SELECT "user", max(p) AS p FROM done GROUP BY "user")
, mine AS (SELECT d.*, sa.a FROM done d JOIN last_state ls ON d."user" = ls."user" AND d.p = ls.p
    JOIN state_anchor sa ON sa.p = d.p)
, pairs AS (SELECT "user", driver, count(*) AS n FROM mine GROUP BY "user", driver)
, fav AS (SELECT "user", driver AS frequent_driver, n AS trips_frequent_driver FROM pairs
  QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY n DESC, driver ASC NULLS LAST) = 1)
, per AS (SELECT "user",
    count(*) FILTER (WHERE updated_at > a - INTERVAL 30 DAY) AS c30,
    count(*) FILTER (WHERE updated_at > a - INTERVAL 15 DAY) AS c15,
    count(*) FILTER (WHERE updated_at > a - INTERVAL 7 DAY) AS c7,
    max(updated_at) AS last_dop_off,
    CAST(coalesce(sum(price), 0) * 100 AS HUGEINT) AS s, count(price) AS k
  FROM mine GROUP BY "user")
, per6 AS (SELECT *, CASE WHEN k > 0 THEN sign(s) * ((abs(s) * 20000 + k) // (2 * k)) END AS m6
  FROM per)
SELECT p."user", CAST(c30 AS INTEGER) AS count_30_days, CAST(c15 AS INTEGER) AS count_15_days,
  CAST(c7 AS INTEGER) AS count_7_days, last_dop_off, f.frequent_driver,
  CAST(f.trips_frequent_driver AS INTEGER) AS trips_frequent_driver,
  CAST(CASE WHEN k > 0 THEN CAST(sign(m6) * ((abs(m6) * 2 + 10000) // 20000) AS DECIMAL(38,0)) / 100
    END AS DECIMAL(10,2)) AS avg_price_trip
FROM per6 p JOIN fav f ON p."user" = f."user"
"""


def warehouse_sql() -> dict[str, str]:
    """Reference SQL per store-backed query name."""
    return {
        "curated_upsert": CURATED_UPSERT_SQL,
        "ingest_newer_wins": INGEST_NEWER_WINS_SQL,
        "curated_change_set": CURATED_CHANGE_SET_SQL,
        "stats_job": STATS_JOB_SQL,
        "user_stats_as_of": USER_STATS_AS_OF_SQL,
        "raw_append": RAW_APPEND_SQL,
        "jdbc_append": JDBC_APPEND_SQL,
        "jdbc_upsert": JDBC_UPSERT_SQL,
        "raw_partition_retention": RAW_PARTITION_RETENTION_SQL,
        "user_erasure": USER_ERASURE_SQL,
        "ingest_restart": INGEST_RESTART_SQL,
        "revenue_adjustments": REVENUE_ADJUSTMENTS_SQL,
        "raw_vacuum": RAW_VACUUM_SQL,
        "stats_upsert": STATS_UPSERT_SQL,
    }
