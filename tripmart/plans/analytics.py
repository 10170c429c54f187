"""Reporting queries over curated trips: drivers, cars, days, countries, cohorts.

Every query starts from the curated trips (newest valid version per trip id) and
reduces early: grouping keys are aggregated partially on the map side, distinct
counts are computed as two grouping levels, and dimension lookups join after the
trips have been collapsed to one row per key where the result allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.entities import CARS, DRIVERS, USERS
from tripmart.functions.money import exact_mean
from tripmart.functions.routes import first_country, stops_from_json
from tripmart.functions.text import clean_locale, clean_lower
from tripmart.functions.times import days_before, hours_between, minutes_between, utc_day
from tripmart.operators import metrics, sequences
from tripmart.plans.curated import curated_trips, curated_trips_once, latest_text

REVENUE = "decimal(20,2)"


def _completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.completed(curated_trips(spark, data_dir))


def _with_country(trips: DataFrame) -> DataFrame:
    return trips.withColumn("country", first_country(stops_from_json("stops")))


def _interval_ok() -> F.Column:
    return (
        F.col("start_at").isNotNull()
        & F.col("updated_at").isNotNull()
        & (F.col("start_at") <= F.col("updated_at"))
    )


# ---------------------------------------------------------------- active riders


def active_riders_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct riders of the trailing 7, 15 and 30 days, for every day.

    A rider's active day counts for the days it is the first to cover, so each distinct
    (rider, day) gives one start and one end per period and no row is copied for every day it
    counts in. The running sum runs over one row per calendar day.
    """
    trips = metrics.completed_by_user(_completed(spark, data_dir))
    days = trips.select("user", F.to_date("updated_at").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("user").orderBy("day"))
    periods = sorted(metrics.PERIODS)
    covers = F.array(
        *[
            F.struct(F.lit(n).alias("n"), moment.alias("day"), F.lit(change).alias("change"))
            for n in periods
            for moment, change in ((F.greatest("day", F.date_add("before", n)), 1), (F.date_add("day", n), -1))
        ]
    )
    changes = (
        days.withColumn("before", before).select(F.inline(covers))
        .groupBy("day").agg(*[F.sum(F.when(F.col("n") == n, F.col("change"))).alias(f"c{n}") for n in periods])
    )
    # The last change is an end, 30 days after the last active day.
    last = F.date_sub(F.max("day"), max(periods))
    calendar = changes.select(F.explode(F.sequence(F.min("day"), last)).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(f"c{n}").over(so_far), F.lit(0)).alias(f"riders_{n}_days") for n in periods]
    )


# ---------------------------------------------------------------- per driver / car / day


def driver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: completed trips in the last 30/15/7 days, last drop-off, distinct
    riders, revenue and mean fare. Riders are counted from ``(driver, user)`` pairs
    so a busy driver is reduced on the map side before any shuffle.
    """
    trips = curated_trips_once(spark, data_dir)
    anchor = metrics.activity_anchor(trips)
    done = metrics.completed(trips).where(F.col("driver").isNotNull()).withColumn(
        "_anchor", anchor
    )
    pairs = done.groupBy("driver", "user").agg(
        *[
            F.count_if(metrics.within_days(F.col("_anchor"), d)).alias(f"c{d}")
            for d in metrics.PERIODS
        ],
        F.count(F.lit(1)).alias("n"),
        F.max("updated_at").alias("last"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )
    per = pairs.groupBy("driver").agg(
        *[F.sum(f"c{d}").alias(f"count_{d}_days") for d in metrics.PERIODS],
        F.max("last").alias("last_drop_off"),
        F.count("user").alias("riders"),
        F.sum("price_sum").alias("revenue"),
        F.sum("price_n").alias("price_n"),
    )
    return per.select(
        "driver",
        *[f"count_{d}_days" for d in metrics.PERIODS],
        "last_drop_off",
        "riders",
        F.col("revenue").cast(REVENUE).alias("revenue"),
        exact_mean(F.col("revenue"), F.col("price_n"), steps=(2,)).alias("avg_price"),
    )


def car_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car: completed trips, active days and minutes spent on trips."""
    done = _completed(spark, data_dir).where(F.col("car").isNotNull())
    minutes = F.when(_interval_ok(), minutes_between("start_at", "updated_at"))
    per_day = done.groupBy("car", utc_day("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(minutes).alias("m")
    )
    return per_day.groupBy("car").agg(
        F.sum("n").alias("trips"),
        F.count("day").alias("active_days"),
        F.coalesce(F.sum("m"), F.lit(0.0)).alias("trip_minutes"),
    )


def daily_drop_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series of completed trips, distinct riders and revenue."""
    done = _completed(spark, data_dir).withColumn("day", utc_day("updated_at"))
    per_user = done.groupBy("day", "user").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev")
    )
    return (
        per_user.groupBy("day")
        .agg(
            F.sum("n").alias("trips"),
            F.count("user").alias("riders"),
            F.sum("rev").cast(REVENUE).alias("revenue"),
        )
        .orderBy("day")
    )


# ---------------------------------------------------------------- rollups and cubes


def revenue_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips and revenue per (country, day), per country and overall."""
    done = _with_country(_completed(spark, data_dir)).withColumn("day", utc_day("updated_at"))
    agg = done.rollup("country", "day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("price").cast(REVENUE).alias("revenue"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "country_day").when(F.col("_g") == 1, "country").otherwise("all")
    )
    return agg.select(level.alias("level"), "country", "day", "trips", "revenue")


def stats_cube_locale_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips over every combination of rider locale and trip country.

    Trips are first collapsed to ``(user, country)`` counts, so a hot rider becomes a
    handful of rows before the join with the user profiles.
    """
    done = _with_country(_completed(spark, data_dir))
    per_user = done.groupBy("user", "country").agg(F.count(F.lit(1)).alias("n"))
    users = latest_text(spark, data_dir, USERS).select(
        F.col("id").alias("user"), clean_locale("locale").alias("locale")
    )
    joined = per_user.join(users, "user", "left")
    cube = joined.cube("locale", "country").agg(
        F.sum("n").alias("trips"),
        F.grouping("locale").alias("_gl"),
        F.grouping("country").alias("_gc"),
    )
    return cube.select(
        "locale",
        "country",
        (F.col("_gl") == 1).alias("all_locales"),
        (F.col("_gc") == 1).alias("all_countries"),
        "trips",
    )


def top_drivers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three drivers with most completed trips in each country."""
    done = _with_country(_completed(spark, data_dir)).where(
        F.col("country").isNotNull() & F.col("driver").isNotNull()
    )
    counts = done.groupBy("country", "driver").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("country").orderBy(F.col("trips").desc(), F.col("driver").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 3)
        .select("country", F.col("rank").cast("int").alias("rank"), "driver", "trips")
    )


# Trip statuses reported as their own columns, in this order.
PIVOT_REASONS = ("drop_off", "cancel", "no_show", "assigned", "pick_up")


def reason_by_day_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily outcome mix of curated trips, one column per status plus ``other``."""
    trips = curated_trips(spark, data_dir).withColumn("day", utc_day("updated_at"))
    named = [F.count_if(F.col("reason") == r).alias(r) for r in PIVOT_REASONS]
    known = F.col("reason").isin(*PIVOT_REASONS)
    return trips.groupBy("day").agg(
        *named, F.count_if(F.coalesce(~known, F.lit(True))).alias("other")
    )


# ---------------------------------------------------------------- riders over time


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention: riders of each first-trip week still riding weeks later."""
    done = metrics.completed_by_user(curated_trips(spark, data_dir))
    weeks = done.select(
        "user", F.to_date(F.date_trunc("week", F.col("updated_at"))).alias("week")
    ).distinct()
    first = Window.partitionBy("user")
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(first))
    return cohorts.groupBy(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
    ).agg(F.count(F.lit(1)).alias("users"))


def user_trip_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider with two or more completed trips: gaps, mean and longest gap in hours."""
    done = metrics.completed_by_user(curated_trips(spark, data_dir))
    summary = sequences.gap_summary(
        done,
        key="user",
        time_col="updated_at",
        tiebreak=["id"],
        bucket=utc_day("updated_at"),
        gap=lambda a, b: hours_between(a, b),
    )
    return summary.where(F.col("n") >= 2).select(
        "user",
        (F.col("n") - 1).alias("gaps"),
        (hours_between("first", "last") / (F.col("n") - 1)).alias("mean_gap_hours"),
        F.col("max_gap").alias("max_gap_hours"),
    )


def user_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each rider's spending over their completed trips."""
    done = metrics.completed_by_user(curated_trips(spark, data_dir)).where(
        F.col("price").isNotNull()
    )
    out = sequences.running_total(
        done.select("user", "id", "updated_at", "price"),
        key="user",
        order=["updated_at", "id"],
        value="price",
        bucket=utc_day("updated_at"),
        out="running_spend",
    )
    return out.select(
        "user", "id", "updated_at", F.col("running_spend").cast(REVENUE).alias("running_spend")
    )


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with its trailing seven-day mean, every day from first to last.

    The day series is bounded by the time span, not by the data, so the final
    calendar window runs over a few hundred rows.
    """
    done = _completed(spark, data_dir).withColumn("day", utc_day("updated_at"))
    daily = done.groupBy("day").agg(F.sum("price").alias("rev"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    series = calendar.join(daily, "day", "left").select(
        "day", F.coalesce(F.col("rev"), F.lit(0)).cast(REVENUE).alias("revenue")
    )
    w = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return series.withColumn("avg_7d", F.avg(F.col("revenue").cast("double")).over(w))


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: completed trips with a duration, mean, exact median and 90th
    percentile in minutes (smallest value with at least that share at or below it).
    """
    done = _with_country(_completed(spark, data_dir)).where(_interval_ok())
    d = done.select("country", minutes_between("start_at", "updated_at").alias("minutes"))
    return d.groupBy("country").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("minutes").alias("mean_minutes"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY minutes)").alias("p50_minutes"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY minutes)").alias("p90_minutes"),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips whose fare lies beyond three interquartile ranges of their
    country's quartiles. Quartiles are exact (smallest fare with at least that share
    at or below it); the per-country bounds are one row per country.
    """
    done = _with_country(_completed(spark, data_dir)).where(F.col("price").isNotNull())
    bounds = done.groupBy("country").agg(
        F.expr("percentile_disc(0.25) WITHIN GROUP (ORDER BY price)").alias("q1"),
        F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY price)").alias("q3"),
    )
    bounds = bounds.select(
        F.col("country").alias("_country"),
        (F.col("q1") - 3 * (F.col("q3") - F.col("q1"))).cast("decimal(12,2)").alias("low"),
        (F.col("q3") + 3 * (F.col("q3") - F.col("q1"))).cast("decimal(12,2)").alias("high"),
    )
    joined = done.join(bounds, done["country"].eqNullSafe(bounds["_country"]), "inner").select(
        "id", "country", "price", "low", "high"
    )
    return joined.where((F.col("price") < F.col("low")) | (F.col("price") > F.col("high")))


# ---------------------------------------------------------------- referential checks


def users_without_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users that no curated trip of any reason refers to."""
    riders = curated_trips(spark, data_dir).where(F.col("user").isNotNull()).select(
        F.col("user").alias("id")
    ).distinct()
    users = latest_text(spark, data_dir, USERS).select("id", "created_at")
    return users.join(riders, "id", "left_anti")


def inactive_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers marked active with no completed trip in the 30 days before the anchor."""
    trips = curated_trips_once(spark, data_dir)
    anchor = metrics.activity_anchor(trips)
    last = (
        metrics.completed(trips)
        .where(F.col("driver").isNotNull())
        .groupBy(F.col("driver").alias("id"))
        .agg(F.max("updated_at").alias("last_drop_off"))
    )
    active = latest_text(spark, data_dir, DRIVERS).where(clean_lower("state") == "active")
    return (
        active.select("id")
        .join(last, "id", "left")
        .where(
            F.col("last_drop_off").isNull()
            | (F.col("last_drop_off") <= days_before(anchor, 30))
        )
        .select("id", "last_drop_off")
    )


def product_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips and distinct cars per product of each car's current list."""
    per_car = (
        _completed(spark, data_dir)
        .where(F.col("car").isNotNull())
        .groupBy("car")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cars = latest_text(spark, data_dir, CARS).select(
        F.col("id").alias("car"),
        F.array_distinct(
            F.filter(F.from_json("product_ids", "array<string>"), lambda p: p.isNotNull())
        ).alias("products"),
    )
    rows = per_car.join(cars, "car", "inner").select(
        "car", "n", F.explode("products").alias("product_id")
    )
    return rows.groupBy("product_id").agg(
        F.sum("n").alias("trips"), F.count(F.lit(1)).alias("cars")
    )


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated trip with its rider's locale, its driver's name and state and its
    car's plate and class, from the current profiles; unmatched references give NULL.
    """
    trips = curated_trips(spark, data_dir).select(
        "id", "user", "driver", "car", "price", "reason", "updated_at"
    )
    users = latest_text(spark, data_dir, USERS).select(
        F.col("id").alias("user"), "locale"
    )
    drivers = latest_text(spark, data_dir, DRIVERS).select(
        F.col("id").alias("driver"),
        F.col("name").alias("driver_name"),
        F.col("state").alias("driver_state"),
    )
    cars = latest_text(spark, data_dir, CARS).select(F.col("id").alias("car"), "reg_plate", "icon")
    return (
        trips.join(users, "user", "left")
        .join(drivers, "driver", "left")
        .join(cars, "car", "left")
        .select(
            "id", "user", "driver", "car", "price", "reason", "updated_at",
            "locale", "driver_name", "driver_state", "reg_plate", "icon",
        )
    )


def orphan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips pointing at a user, driver or car with no curated row."""
    trips = curated_trips(spark, data_dir)
    out = None
    for ref, entity in (("user", USERS), ("driver", DRIVERS), ("car", CARS)):
        known = latest_text(spark, data_dir, entity).select(F.col("id").alias("ref_id"))
        refs = trips.where(F.col(ref).isNotNull()).select(
            "id", F.lit(ref).alias("ref"), F.col(ref).alias("ref_id")
        )
        missing = refs.join(known, "ref_id", "left_anti").select("id", "ref", "ref_id")
        out = missing if out is None else out.unionByName(missing)
    return out


# ---------------------------------------------------------------- sampling and sketches


def stratified_trip_sample(spark: SparkSession, data_dir: str, per_country: int = 100,
                           seed: int | None = None) -> DataFrame:
    """Up to ``per_country`` completed trips drawn uniformly at random per country.

    A random key is drawn per trip and the smallest ``per_country`` keys per country
    are kept; Spark keeps a partial top-k per map task, so no country is ever gathered
    whole in one place.
    """
    done = _with_country(_completed(spark, data_dir))
    keyed = done.select("id", "country", F.rand(seed).alias("_r"))
    w = Window.partitionBy("country").orderBy("_r", "id")
    return (
        keyed.withColumn("_k", F.row_number().over(w))
        .where(F.col("_k") <= per_country)
        .select("id", "country")
    )


def approx_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct riders with a completed trip per day (HyperLogLog++, 1% rsd)."""
    done = metrics.completed_by_user(curated_trips(spark, data_dir))
    return done.groupBy(utc_day("updated_at").alias("day")).agg(
        F.approx_count_distinct("user", rsd=0.01).cast("double").alias("users")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: exact count and approximate 50th, 90th and 99th percentile fares.

    Each percentile is a fare from the data within 1/10000 of the rank of the exact one.
    """
    done = _with_country(_completed(spark, data_dir)).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], 10000)
    agg = done.groupBy("country").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return agg.select(
        "country",
        "trips",
        *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def approx_heavy_hitter_users(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Riders holding more than ``share`` of completed trips, with their trip counts.

    Counts are exact (a partially aggregated ``groupBy``), which is within any
    allowance for estimates; the threshold is a scalar subquery on the total.
    """
    done = metrics.completed_by_user(curated_trips(spark, data_dir))
    counts = done.groupBy("user").agg(F.count(F.lit(1)).alias("trips"))
    total = done.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("trips") > total * F.lit(share))
