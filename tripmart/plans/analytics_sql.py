"""DuckDB SQL stating what the reporting queries in ``analytics`` return.

Written plainly (windows, joins, ``GROUP BY``) over the feed tables, on top of the
same curated-trips definition as ``reference_sql``. Quantiles are picked by rank
(the smallest value with at least that share of values at or below it).
"""

from __future__ import annotations

from tripmart.plans.reference_sql import (
    CURATED_TRIPS_CTE,
    LATEST_CARS_SQL,
    LATEST_DRIVERS_SQL,
    LATEST_USERS_SQL,
)

_W = f"WITH {CURATED_TRIPS_CTE}\n, done AS (SELECT * FROM curated WHERE reason = 'drop_off')\n"

_MINUTES = "(epoch_us(updated_at) - epoch_us(start_at)) / 60e6"
_INTERVAL_OK = "start_at IS NOT NULL AND updated_at IS NOT NULL AND start_at <= updated_at"

ACTIVE_RIDERS_ROLLING_SQL = _W + """, d AS (SELECT DISTINCT "user", CAST(updated_at AS DATE) AS d
  FROM done WHERE "user" IS NOT NULL)
, days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT day, count(DISTINCT "user") FILTER (WHERE d > day - 7) AS riders_7_days,
  count(DISTINCT "user") FILTER (WHERE d > day - 15) AS riders_15_days, count(DISTINCT "user") AS riders_30_days
FROM days JOIN d ON d.d > day - 30 AND d.d <= day GROUP BY day"""

DRIVER_STATS_SQL = _W + """, a AS (SELECT max(updated_at) AS a FROM curated)
, per AS (
  SELECT driver,
    count(*) FILTER (WHERE updated_at > (SELECT a FROM a) - INTERVAL 30 DAY) AS count_30_days,
    count(*) FILTER (WHERE updated_at > (SELECT a FROM a) - INTERVAL 15 DAY) AS count_15_days,
    count(*) FILTER (WHERE updated_at > (SELECT a FROM a) - INTERVAL 7 DAY) AS count_7_days,
    max(updated_at) AS last_drop_off, count(DISTINCT "user") AS riders,
    CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
    CAST(coalesce(sum(price), 0) * 100 AS HUGEINT) AS s, count(price) AS k
  FROM done WHERE driver IS NOT NULL GROUP BY driver)
SELECT driver, count_30_days, count_15_days, count_7_days, last_drop_off, riders, revenue,
  CASE WHEN k > 0 THEN CAST(CAST(sign(s) * ((abs(s) * 2 + k) // (2 * k)) AS DECIMAL(38,0)) / 100
    AS DECIMAL(10,2)) END AS avg_price
FROM per"""

CAR_UTILISATION_SQL = _W + f"""SELECT car, count(*) AS trips,
  count(DISTINCT CAST(updated_at AS DATE)) AS active_days,
  coalesce(sum(CASE WHEN {_INTERVAL_OK} THEN {_MINUTES} END), 0.0) AS trip_minutes
FROM done WHERE car IS NOT NULL GROUP BY car"""

DAILY_DROP_OFFS_SQL = _W + """SELECT CAST(updated_at AS DATE) AS day, count(*) AS trips,
  count(DISTINCT "user") AS riders, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM done GROUP BY 1 ORDER BY 1"""

REVENUE_BY_COUNTRY_DAY_SQL = _W + """, d AS (SELECT country, CAST(updated_at AS DATE) AS day, price
  FROM done)
SELECT 'country_day' AS level, country, day, count(*) AS trips,
  CAST(sum(price) AS DECIMAL(20,2)) AS revenue FROM d GROUP BY country, day
UNION ALL
SELECT 'country', country, NULL, count(*), CAST(sum(price) AS DECIMAL(20,2)) FROM d GROUP BY country
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(price) AS DECIMAL(20,2)) FROM d"""

_LOCALE = """CASE WHEN t IS NULL OR t = '' THEN NULL
  WHEN position('-' IN t) = 0 THEN lower(t)
  ELSE lower(substr(t, 1, position('-' IN t) - 1)) || '-' || upper(substr(t, position('-' IN t) + 1))
  END"""

STATS_CUBE_LOCALE_COUNTRY_SQL = (
    _W
    + f""", u AS (SELECT id, replace(trim(locale, ' '), '_', '-') AS t FROM ({LATEST_USERS_SQL}))
, lu AS (SELECT id, {_LOCALE} AS locale FROM u)
, x AS (SELECT lu.locale, done.country FROM done LEFT JOIN lu ON done."user" = lu.id)
SELECT locale, country, false AS all_locales, false AS all_countries, count(*) AS trips
FROM x GROUP BY locale, country
UNION ALL SELECT locale, NULL, false, true, count(*) FROM x GROUP BY locale
UNION ALL SELECT NULL, country, true, false, count(*) FROM x GROUP BY country
UNION ALL SELECT NULL, NULL, true, true, count(*) FROM x"""
)

TOP_DRIVERS_BY_COUNTRY_SQL = _W + """, c AS (SELECT country, driver, count(*) AS trips FROM done
  WHERE country IS NOT NULL AND driver IS NOT NULL GROUP BY country, driver)
SELECT country, CAST(rank AS INTEGER) AS rank, driver, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY trips DESC, driver ASC) AS rank
  FROM c) WHERE rank <= 3"""

REASON_BY_DAY_PIVOT_SQL = f"""WITH {CURATED_TRIPS_CTE}
SELECT CAST(updated_at AS DATE) AS day,
  count(*) FILTER (WHERE reason = 'drop_off') AS drop_off,
  count(*) FILTER (WHERE reason = 'cancel') AS cancel,
  count(*) FILTER (WHERE reason = 'no_show') AS no_show,
  count(*) FILTER (WHERE reason = 'assigned') AS assigned,
  count(*) FILTER (WHERE reason = 'pick_up') AS pick_up,
  count(*) FILTER (WHERE reason IS NULL OR reason NOT IN
    ('drop_off', 'cancel', 'no_show', 'assigned', 'pick_up')) AS other
FROM curated GROUP BY 1"""

USER_RETENTION_COHORTS_SQL = _W + """, w AS (SELECT DISTINCT "user",
  CAST(date_trunc('week', updated_at) AS DATE) AS week FROM done WHERE "user" IS NOT NULL)
, c AS (SELECT "user", min(week) AS cohort_week FROM w GROUP BY "user")
SELECT cohort_week, CAST((w.week - c.cohort_week) // 7 AS INTEGER) AS week_offset,
  count(DISTINCT w."user") AS users
FROM w JOIN c ON w."user" = c."user" GROUP BY 1, 2"""

USER_TRIP_GAPS_SQL = _W + """, g AS (
  SELECT "user", (epoch_us(updated_at) - epoch_us(lag(updated_at) OVER (
    PARTITION BY "user" ORDER BY updated_at, id))) / 3600e6 AS gap
  FROM done WHERE "user" IS NOT NULL)
SELECT "user", count(gap) AS gaps, avg(gap) AS mean_gap_hours, max(gap) AS max_gap_hours
FROM g GROUP BY "user" HAVING count(gap) >= 1"""

USER_RUNNING_SPEND_SQL = _W + """SELECT "user", id, updated_at,
  CAST(sum(price) OVER (PARTITION BY "user" ORDER BY updated_at, id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_spend
FROM done WHERE "user" IS NOT NULL AND price IS NOT NULL"""

REVENUE_MOVING_AVERAGE_SQL = _W + """, daily AS (SELECT CAST(updated_at AS DATE) AS day,
  sum(price) AS rev FROM done GROUP BY 1)
, cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily)
, s AS (SELECT cal.day, CAST(coalesce(daily.rev, 0) AS DECIMAL(20,2)) AS revenue
  FROM cal LEFT JOIN daily ON cal.day = daily.day)
SELECT day, revenue, avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY day
  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d FROM s"""


def _rank_quantile(value: str, p: float) -> str:
    return f"min({value}) FILTER (WHERE rn >= ceil({p} * n))"


TRIP_DURATIONS_SQL = _W + f""", d AS (SELECT country, {_MINUTES} AS m FROM done
  WHERE {_INTERVAL_OK})
, r AS (SELECT country, m, row_number() OVER (PARTITION BY country ORDER BY m) AS rn,
  count(*) OVER (PARTITION BY country) AS n FROM d)
SELECT country, count(*) AS trips, avg(m) AS mean_minutes,
  {_rank_quantile('m', 0.5)} AS p50_minutes, {_rank_quantile('m', 0.9)} AS p90_minutes
FROM r GROUP BY country"""

PRICE_OUTLIERS_SQL = _W + f""", p AS (SELECT id, country, price FROM done WHERE price IS NOT NULL)
, r AS (SELECT country, price, row_number() OVER (PARTITION BY country ORDER BY price) AS rn,
  count(*) OVER (PARTITION BY country) AS n FROM p)
, q AS (SELECT country, {_rank_quantile('price', 0.25)} AS q1,
  {_rank_quantile('price', 0.75)} AS q3 FROM r GROUP BY country)
, b AS (SELECT country, CAST(q1 - 3 * (q3 - q1) AS DECIMAL(12,2)) AS low,
  CAST(q3 + 3 * (q3 - q1) AS DECIMAL(12,2)) AS high FROM q)
SELECT p.id, p.country, p.price, b.low, b.high
FROM p JOIN b ON p.country IS NOT DISTINCT FROM b.country
WHERE p.price < b.low OR p.price > b.high"""

USERS_WITHOUT_TRIPS_SQL = f"""WITH {CURATED_TRIPS_CTE}
SELECT id, created_at FROM ({LATEST_USERS_SQL}) u
WHERE NOT EXISTS (SELECT 1 FROM curated c WHERE c."user" = u.id)"""

INACTIVE_DRIVERS_SQL = _W + f""", last AS (SELECT driver, max(updated_at) AS last_drop_off
  FROM done WHERE driver IS NOT NULL GROUP BY driver)
SELECT d.id, last.last_drop_off FROM ({LATEST_DRIVERS_SQL}) d
LEFT JOIN last ON last.driver = d.id
WHERE lower(trim(d.state, ' ')) = 'active'
  AND (last.last_drop_off IS NULL
       OR last.last_drop_off <= (SELECT max(updated_at) FROM curated) - INTERVAL 30 DAY)"""

PRODUCT_TRIP_COUNTS_SQL = _W + f""", c AS (SELECT id, product_ids FROM ({LATEST_CARS_SQL}))
, p AS (SELECT DISTINCT c.id AS car, unnest(CAST(json(c.product_ids) AS VARCHAR[])) AS product_id
  FROM c WHERE c.product_ids IS NOT NULL)
SELECT p.product_id, count(*) AS trips, count(DISTINCT done.car) AS cars
FROM done JOIN p ON done.car = p.car WHERE p.product_id IS NOT NULL GROUP BY p.product_id"""

TRIPS_ENRICHED_SQL = f"""WITH {CURATED_TRIPS_CTE}
SELECT t.id, t."user", t.driver, t.car, t.price, t.reason, t.updated_at, u.locale,
  d.name AS driver_name, d.state AS driver_state, c.reg_plate, c.icon
FROM curated t
LEFT JOIN ({LATEST_USERS_SQL}) u ON u.id = t."user"
LEFT JOIN ({LATEST_DRIVERS_SQL}) d ON d.id = t.driver
LEFT JOIN ({LATEST_CARS_SQL}) c ON c.id = t.car"""

ORPHAN_TRIPS_SQL = f"""WITH {CURATED_TRIPS_CTE}
SELECT id, 'user' AS ref, "user" AS ref_id FROM curated t WHERE "user" IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({LATEST_USERS_SQL}) u WHERE u.id = t."user")
UNION ALL
SELECT id, 'driver', driver FROM curated t WHERE driver IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({LATEST_DRIVERS_SQL}) d WHERE d.id = t.driver)
UNION ALL
SELECT id, 'car', car FROM curated t WHERE car IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({LATEST_CARS_SQL}) c WHERE c.id = t.car)"""


def analytics_sql() -> dict[str, str]:
    """Reference SQL per reporting query name."""
    return {
        "active_riders_rolling": ACTIVE_RIDERS_ROLLING_SQL,
        "driver_stats": DRIVER_STATS_SQL,
        "car_utilisation": CAR_UTILISATION_SQL,
        "daily_drop_offs": DAILY_DROP_OFFS_SQL,
        "revenue_by_country_day": REVENUE_BY_COUNTRY_DAY_SQL,
        "stats_cube_locale_country": STATS_CUBE_LOCALE_COUNTRY_SQL,
        "top_drivers_by_country": TOP_DRIVERS_BY_COUNTRY_SQL,
        "reason_by_day_pivot": REASON_BY_DAY_PIVOT_SQL,
        "user_retention_cohorts": USER_RETENTION_COHORTS_SQL,
        "user_trip_gaps": USER_TRIP_GAPS_SQL,
        "user_running_spend": USER_RUNNING_SPEND_SQL,
        "revenue_moving_average": REVENUE_MOVING_AVERAGE_SQL,
        "trip_durations": TRIP_DURATIONS_SQL,
        "price_outliers": PRICE_OUTLIERS_SQL,
        "users_without_trips": USERS_WITHOUT_TRIPS_SQL,
        "inactive_drivers": INACTIVE_DRIVERS_SQL,
        "product_trip_counts": PRODUCT_TRIP_COUNTS_SQL,
        "trips_enriched": TRIPS_ENRICHED_SQL,
        "orphan_trips": ORPHAN_TRIPS_SQL,
    }
