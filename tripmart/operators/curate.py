"""Curated-layer contracts and typing.

The curated tables have column widths and a money type. A row whose values break them
is refused (kept aside in quarantine by the jobs) instead of being truncated or
silently nulled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.entities import ENTITIES, TRIPS, Entity
from tripmart.functions.money import parse_price, price_breaks_contract
from tripmart.functions.times import utc_wall_second

TYPED_TRIP_COLUMNS = [
    "id", "car", "driver", "user", "price", "reason", "stops",
    "created_at", "start_at", "updated_at",
]


def _entity(e: Entity | str) -> Entity:
    return ENTITIES[e] if isinstance(e, str) else e


def _breaks(entity: Entity) -> list[tuple[str, Column]]:
    """(column, predicate) pairs: the predicate is true when the value breaks a contract."""
    out = [
        (c, F.col(c).isNotNull() & (F.length(F.col(c)) > w)) for c, w in entity.widths.items()
    ]
    if entity.name == TRIPS.name:
        out.append(("price", price_breaks_contract("price")))
    return out


def passes_contracts(entity: Entity | str) -> Column:
    """True when no column of the row breaks its contract. NULL never breaks one."""
    e = _entity(entity)
    ok = F.lit(True)
    for _, broken in _breaks(e):
        ok = ok & ~F.coalesce(broken, F.lit(False))
    return ok


def broken_contracts(entity: Entity | str) -> Column:
    """Array of ``struct(column_name, value)`` for every contract the row breaks."""
    e = _entity(entity)
    items = [
        F.when(broken, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, broken in _breaks(e)
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def contract_violations(rows: DataFrame, entity: Entity | str) -> DataFrame:
    """One row per ``(entity, id, column_name)`` whose value breaks its contract."""
    e = _entity(entity)
    return rows.select(
        F.lit(e.name).alias("entity"), "id", F.explode(broken_contracts(e)).alias("v")
    ).select("entity", "id", "v.column_name", "v.value")


def typed_trips(rows: DataFrame) -> DataFrame:
    """Trip version rows that pass the contracts, typed for the curated table.

    Price becomes ``decimal(10,2)``; instants become UTC wall-clock ``timestamp_ntz``
    truncated to the second; text is unchanged, ``reason`` included.
    """
    return rows.where(passes_contracts(TRIPS)).select(
        "id", "car", "driver", "user",
        parse_price("price").alias("price"),
        "reason", "stops",
        *[utc_wall_second(c).alias(c) for c in ("created_at", "start_at", "updated_at")],
        *[c for c in rows.columns if c not in TRIPS.columns],
    )
