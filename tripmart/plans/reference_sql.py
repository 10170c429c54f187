"""DuckDB SQL stating what the warehouse queries return, used to test the Spark plans.

Each statement runs over the feed tables registered as views under their own names
(``trip_feed``, ``user_feed``, ...). The SQL is deliberately written the plain way,
with windows and joins, independent of how the Spark plans are built. Instants are
read as UTC, route and product lists are rendered as the same compact JSON text the
raw layer stores, and the mean fare is computed in integer cents so no step goes
through floating point.
"""

from __future__ import annotations

# Route list as compact JSON text, NULL struct fields omitted, NULL elements as null.
_STOPS_JSON = """CASE WHEN stops IS NULL THEN NULL ELSE '[' || array_to_string(list_transform(stops,
  lambda s: CASE WHEN s IS NULL THEN 'null' ELSE '{' || concat_ws(',',
    CASE WHEN s.country IS NOT NULL THEN '"country":' || to_json(s.country) END,
    CASE WHEN s.loc IS NOT NULL THEN '"loc":[' || array_to_string(list_transform(s.loc,
      lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ',') || ']' END) || '}' END), ',') || ']' END"""

_PRODUCTS_JSON = """CASE WHEN product_ids IS NULL THEN NULL ELSE '[' || array_to_string(
  list_transform(product_ids, lambda x: coalesce(to_json(x), 'null')), ',') || ']' END"""


def _text(c: str) -> str:
    return f"strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S')"


def _wall(c: str) -> str:
    return f"date_trunc('second', timezone('UTC', {c}))"


def _price(c: str = "price") -> str:
    return f"TRY_CAST(trim({c}, ' ') AS DECIMAL(10,2))"


_TRIP_ORDER = (
    'updated_at DESC, car DESC NULLS LAST, driver DESC NULLS LAST, "user" DESC NULLS LAST, '
    "price DESC NULLS LAST, reason DESC NULLS LAST, stops DESC NULLS LAST, "
    "created_at DESC NULLS LAST, start_at DESC NULLS LAST"
)

_TRIP_CONTRACTS = (
    "coalesce(length(id) <= 50, true) AND coalesce(length(car) <= 50, true) AND "
    'coalesce(length(driver) <= 50, true) AND coalesce(length("user") <= 50, true) AND '
    "coalesce(length(reason) <= 50, true) AND "
    f"(price IS NULL OR {_price()} IS NOT NULL)"
)

# Curated trips: newest version per id over all loads, contracts applied, typed.
CURATED_TRIPS_CTE = f"""trip_versions AS (
  SELECT id, car, driver, "user", price, reason, {_STOPS_JSON} AS stops,
         created_at, start_at, updated_at, batch_id, stops AS route
  FROM trip_feed
), trip_latest AS (
  SELECT * FROM trip_versions WHERE id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_TRIP_ORDER}) = 1
), curated AS (
  SELECT id, car, driver, "user", {_price()} AS price, reason, stops,
         {_wall('created_at')} AS created_at, {_wall('start_at')} AS start_at,
         {_wall('updated_at')} AS updated_at, route, upper(route[1].country) AS country
  FROM trip_latest WHERE {_TRIP_CONTRACTS}
)"""

# Mean in cents, rounded half away from zero to 6 then 2 decimals, in integers.
_MEAN = """CASE WHEN k > 0 THEN CAST(
  sign(m6) * ((abs(m6) * 2 + 10000) // 20000) AS DECIMAL(38,0)) / 100 END"""

_STATS_BODY = """, anchor AS (SELECT max(updated_at) AS a FROM curated)
, done AS (SELECT * FROM curated WHERE reason = 'drop_off' AND "user" IS NOT NULL)
, pairs AS (SELECT "user", driver, count(*) AS n FROM done GROUP BY "user", driver)
, fav AS (
  SELECT "user", driver AS frequent_driver, n AS trips_frequent_driver FROM pairs
  QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY n DESC, driver ASC NULLS LAST) = 1
), per AS (
  SELECT "user",
    count(*) FILTER (WHERE updated_at > (SELECT a FROM anchor) - INTERVAL 30 DAY) AS c30,
    count(*) FILTER (WHERE updated_at > (SELECT a FROM anchor) - INTERVAL 15 DAY) AS c15,
    count(*) FILTER (WHERE updated_at > (SELECT a FROM anchor) - INTERVAL 7 DAY) AS c7,
    max(updated_at) AS last_dop_off,
    CAST(coalesce(sum(price), 0) * 100 AS HUGEINT) AS s, count(price) AS k
  FROM done GROUP BY "user"
), per6 AS (
  SELECT *, CASE WHEN k > 0 THEN sign(s) * ((abs(s) * 20000 + k) // (2 * k)) END AS m6
  FROM per
)
SELECT p."user", CAST(c30 AS INTEGER) AS count_30_days, CAST(c15 AS INTEGER) AS count_15_days,
  CAST(c7 AS INTEGER) AS count_7_days, last_dop_off, f.frequent_driver,
  CAST(f.trips_frequent_driver AS INTEGER) AS trips_frequent_driver,
  CAST(""" + _MEAN + """ AS DECIMAL(10,2)) AS avg_price_trip
FROM per6 p JOIN fav f ON p."user" = f."user\""""

USER_STATS_SQL = (
    f"WITH {CURATED_TRIPS_CTE}\n{_STATS_BODY}\n"
    'ORDER BY count_30_days DESC, count_15_days DESC, count_7_days DESC, p."user" ASC'
)

USER_STATS_JOINED_SQL = f"WITH {CURATED_TRIPS_CTE}\n{_STATS_BODY}"

ACTIVITY_ANCHOR_SQL = f"WITH {CURATED_TRIPS_CTE}\nSELECT max(updated_at) AS anchor FROM curated"

COMPLETED_TRIPS_SQL = f"""WITH {CURATED_TRIPS_CTE}
SELECT id, "user", driver, price, updated_at FROM curated WHERE reason = 'drop_off'"""

RECENT_TRIPS_SQL = f"""WITH {CURATED_TRIPS_CTE}
SELECT id, "user", reason, updated_at FROM curated
WHERE updated_at > (SELECT max(updated_at) FROM curated) - INTERVAL 30 DAY"""


def _drop_offs_sql(days: int) -> str:
    return f"""WITH {CURATED_TRIPS_CTE}
SELECT "user", count(*) AS count_{days}_days FROM curated
WHERE reason = 'drop_off' AND "user" IS NOT NULL
  AND updated_at > (SELECT max(updated_at) FROM curated) - INTERVAL {days} DAY
GROUP BY "user\""""


DROP_OFFS_7D_SQL = _drop_offs_sql(7)
DROP_OFFS_15D_SQL = _drop_offs_sql(15)
DROP_OFFS_30D_SQL = _drop_offs_sql(30)

LAST_DROP_OFF_SQL = f"""WITH {CURATED_TRIPS_CTE}
SELECT "user", max(updated_at) AS last_dop_off FROM curated
WHERE reason = 'drop_off' AND "user" IS NOT NULL GROUP BY "user"
ORDER BY last_dop_off DESC, "user" ASC"""

USER_DRIVER_TRIPS_SQL = f"""WITH {CURATED_TRIPS_CTE}
SELECT count(*) AS count, driver, "user" FROM curated
WHERE reason = 'drop_off' AND "user" IS NOT NULL GROUP BY "user", driver"""

FREQUENT_DRIVER_SQL = f"""WITH {CURATED_TRIPS_CTE}
, pairs AS (SELECT "user", driver, count(*) AS n FROM curated
  WHERE reason = 'drop_off' AND "user" IS NOT NULL GROUP BY "user", driver)
SELECT n AS trips_frequent_driver, "user", driver AS frequent_driver FROM pairs
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY n DESC, driver ASC NULLS LAST) = 1"""

AVG_TRIP_PRICE_SQL = f"""WITH {CURATED_TRIPS_CTE}
, per AS (SELECT "user", CAST(coalesce(sum(price), 0) * 100 AS HUGEINT) AS s, count(price) AS k
  FROM curated WHERE reason = 'drop_off' AND "user" IS NOT NULL GROUP BY "user")
, per6 AS (SELECT *, CASE WHEN k > 0 THEN sign(s) * ((abs(s) * 20000 + k) // (2 * k)) END AS m6
  FROM per)
SELECT "user", CAST({_MEAN} AS DECIMAL(10,2)) AS avg_price_trip FROM per6"""

TYPED_TRIPS_SQL = f"""WITH {CURATED_TRIPS_CTE}
SELECT id, car, driver, "user", price, reason, stops, created_at, start_at, updated_at
FROM curated"""

KEYED_ROWS_SQL = "SELECT * FROM trip_feed WHERE id IS NOT NULL"

NEWEST_VERSIONS_SQL = """WITH t AS (
  SELECT id, date_trunc('second', updated_at) AS updated_at, batch_id FROM trip_feed
  WHERE id IS NOT NULL)
SELECT id, updated_at, batch_id FROM t
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id)"""

NORMALIZE_TRIPS_SQL = f"""SELECT id, car, driver, "user", price, reason, {_STOPS_JSON} AS stops,
  {_text('created_at')} AS created_at, {_text('start_at')} AS start_at,
  {_text('updated_at')} AS updated_at, batch_id FROM trip_feed"""

NORMALIZE_CARS_SQL = f"""SELECT _id AS id, reg_plate, disabled, icon, licensed,
  {_PRODUCTS_JSON} AS product_ids, {_text('created_at')} AS created_at,
  {_text('updated_at')} AS updated_at, batch_id FROM car_feed"""

NORMALIZE_DRIVERS_SQL = f"""SELECT id, name, state, {_text('created_at')} AS created_at,
  {_text('updated_at')} AS updated_at, batch_id FROM driver_feed"""

NORMALIZE_USERS_SQL = f"""SELECT id, name, mobile_num, email, locale,
  {_text('created_at')} AS created_at, {_text('updated_at')} AS updated_at, batch_id
FROM user_feed"""

LATEST_TRIPS_SQL = f"""SELECT id, car, driver, "user", price, reason, stops,
  {_text('created_at')} AS created_at, {_text('start_at')} AS start_at,
  {_text('updated_at')} AS updated_at
FROM (SELECT id, car, driver, "user", price, reason, {_STOPS_JSON} AS stops,
        created_at, start_at, updated_at FROM trip_feed)
WHERE id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_TRIP_ORDER}) = 1"""

LATEST_CARS_SQL = f"""SELECT id, reg_plate, disabled, icon, licensed, product_ids,
  {_text('created_at')} AS created_at, {_text('updated_at')} AS updated_at
FROM (SELECT _id AS id, reg_plate, disabled, icon, licensed, {_PRODUCTS_JSON} AS product_ids,
        created_at, updated_at FROM car_feed)
WHERE id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC,
  reg_plate DESC NULLS LAST, disabled DESC NULLS LAST, icon DESC NULLS LAST,
  licensed DESC NULLS LAST, product_ids DESC NULLS LAST, created_at DESC NULLS LAST) = 1"""

LATEST_DRIVERS_SQL = f"""SELECT id, name, state, {_text('created_at')} AS created_at,
  {_text('updated_at')} AS updated_at
FROM driver_feed WHERE id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC,
  name DESC NULLS LAST, state DESC NULLS LAST, created_at DESC NULLS LAST) = 1"""

LATEST_USERS_SQL = f"""SELECT id, name, mobile_num, email, locale,
  {_text('created_at')} AS created_at, {_text('updated_at')} AS updated_at
FROM user_feed WHERE id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC,
  name DESC NULLS LAST, mobile_num DESC NULLS LAST, email DESC NULLS LAST,
  locale DESC NULLS LAST, created_at DESC NULLS LAST) = 1"""


def _violations(entity: str, latest_sql: str, widths: dict[str, int], price: bool) -> str:
    parts = [
        f"SELECT '{entity}' AS entity, id, '{c}' AS column_name, \"{c}\" AS value "
        f"FROM {entity}_latest WHERE length(\"{c}\") > {w}"
        for c, w in widths.items()
    ]
    if price:
        parts.append(
            f"SELECT '{entity}', id, 'price', price FROM {entity}_latest "
            f"WHERE price IS NOT NULL AND {_price()} IS NULL"
        )
    return " UNION ALL ".join(parts)


CONTRACT_VIOLATIONS_SQL = (
    f"WITH trips_latest AS ({LATEST_TRIPS_SQL}),\n"
    f"users_latest AS ({LATEST_USERS_SQL}),\n"
    f"drivers_latest AS ({LATEST_DRIVERS_SQL}),\n"
    f"cars_latest AS ({LATEST_CARS_SQL})\n"
    + " UNION ALL ".join(
        [
            _violations("trips", LATEST_TRIPS_SQL,
                        {"id": 50, "car": 50, "driver": 50, "user": 50, "reason": 50}, True),
            _violations("users", LATEST_USERS_SQL,
                        {"id": 50, "name": 50, "mobile_num": 50, "email": 50, "locale": 50},
                        False),
            _violations("drivers", LATEST_DRIVERS_SQL, {"id": 40, "name": 40, "state": 40},
                        False),
            _violations("cars", LATEST_CARS_SQL,
                        {"id": 40, "reg_plate": 40, "icon": 40, "licensed": 40,
                         "disabled": 5}, False),
        ]
    )
)


def reference_sql() -> dict[str, str]:
    """Reference SQL per query name."""
    return {
        "user_stats": USER_STATS_SQL,
        "user_stats_joined": USER_STATS_JOINED_SQL,
        "activity_anchor": ACTIVITY_ANCHOR_SQL,
        "completed_trips": COMPLETED_TRIPS_SQL,
        "recent_trips": RECENT_TRIPS_SQL,
        "drop_offs_7d": DROP_OFFS_7D_SQL,
        "drop_offs_15d": DROP_OFFS_15D_SQL,
        "drop_offs_30d": DROP_OFFS_30D_SQL,
        "last_drop_off": LAST_DROP_OFF_SQL,
        "user_driver_trips": USER_DRIVER_TRIPS_SQL,
        "frequent_driver": FREQUENT_DRIVER_SQL,
        "avg_trip_price": AVG_TRIP_PRICE_SQL,
        "typed_trips": TYPED_TRIPS_SQL,
        "keyed_rows": KEYED_ROWS_SQL,
        "newest_versions": NEWEST_VERSIONS_SQL,
        "normalize_trips": NORMALIZE_TRIPS_SQL,
        "normalize_cars": NORMALIZE_CARS_SQL,
        "normalize_drivers": NORMALIZE_DRIVERS_SQL,
        "normalize_users": NORMALIZE_USERS_SQL,
        "latest_trips": LATEST_TRIPS_SQL,
        "latest_cars": LATEST_CARS_SQL,
        "latest_drivers": LATEST_DRIVERS_SQL,
        "latest_users": LATEST_USERS_SQL,
        "contract_violations": CONTRACT_VIOLATIONS_SQL,
    }
