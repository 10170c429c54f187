"""tripmart: a PySpark warehouse and analytics library for ride-hailing feeds.

Feeds of cars, drivers, users and trips arrive in loads. Every row is kept in an
append-only raw layer, the newest version of each entity is kept in a keyed curated
layer, and per-user trip statistics are computed from the curated trips. All data
work is expressed as DataFrame plans so Catalyst and the cluster do the heavy lifting.
"""

__all__ = ["entities", "session"]
