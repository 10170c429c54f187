"""One declarative spec per entity: input schema, key, version column, widths.

The same spec drives reading (JSON lines and parsed feed tables), normalising into the
raw text form, choosing the newest version per key and checking curated contracts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STOP = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("loc", T.ArrayType(T.DoubleType())),
    ]
)


@dataclass(frozen=True)
class Entity:
    """How one feed is read, stored and curated.

    ``schema`` is the input schema in source order; ``key_source`` is the key's input
    name (cars deliver ``_id``), stored as ``id``. ``json_columns`` are nested values the
    raw layer keeps as JSON text, ``time_columns`` are instants the raw layer keeps as
    second-precision UTC text, and ``widths`` are the curated column contracts in
    characters.
    """

    name: str
    feed_table: str
    schema: T.StructType
    key_source: str = "id"
    json_columns: tuple[str, ...] = ()
    time_columns: tuple[str, ...] = ("created_at", "updated_at")
    widths: dict[str, int] = field(default_factory=dict)
    version_column: str = "updated_at"

    @property
    def input_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def columns(self) -> list[str]:
        """Stored column names, in schema order, with the key renamed to ``id``."""
        return ["id" if c == self.key_source else c for c in self.input_columns]

    @property
    def file_prefix(self) -> str:
        """Folder prefix of this entity's JSON-lines files, e.g. ``trips/``."""
        return f"{self.name}/"


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def _times(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.TimestampType()) for n in names]


CARS = Entity(
    name="cars",
    feed_table="car_feed",
    schema=T.StructType(
        _strings("_id", "reg_plate", "disabled", "icon", "licensed")
        + [T.StructField("product_ids", T.ArrayType(T.StringType()))]
        + _times("created_at", "updated_at")
    ),
    key_source="_id",
    json_columns=("product_ids",),
    # Curated column widths in characters.
    widths={"id": 40, "reg_plate": 40, "disabled": 5, "icon": 40, "licensed": 40},
)

DRIVERS = Entity(
    name="drivers",
    feed_table="driver_feed",
    schema=T.StructType(_strings("id", "name", "state") + _times("created_at", "updated_at")),
    # Curated column widths in characters.
    widths={"id": 40, "name": 40, "state": 40},
)

USERS = Entity(
    name="users",
    feed_table="user_feed",
    schema=T.StructType(
        _strings("id", "name", "mobile_num", "email", "locale")
        + _times("created_at", "updated_at")
    ),
    # Curated column widths in characters.
    widths={"id": 50, "name": 50, "mobile_num": 50, "email": 50, "locale": 50},
)

TRIPS = Entity(
    name="trips",
    feed_table="trip_feed",
    schema=T.StructType(
        _strings("id", "car", "driver", "user", "price", "reason")
        + [T.StructField("stops", T.ArrayType(STOP))]
        + _times("created_at", "start_at", "updated_at")
    ),
    json_columns=("stops",),
    time_columns=("created_at", "start_at", "updated_at"),
    # Curated column widths in characters; price has its own money contract.
    widths={"id": 50, "car": 50, "driver": 50, "user": 50, "reason": 50},
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (CARS, DRIVERS, USERS, TRIPS)}

# Entities in the order the ingestion job loads them.
LOAD_ORDER = ("cars", "drivers", "users", "trips")

COMPLETED = "drop_off"
