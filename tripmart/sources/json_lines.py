"""Lenient reads of raw JSON-lines feed files with each entity's declared schema.

Lines are parsed by field name with ``from_json`` in PERMISSIVE mode: unknown fields
are ignored, missing ones are NULL, a value that does not fit its type makes only that
field NULL, and a line that is not a JSON object gives a row of NULLs. The schema is
always the declared one, never inferred, so a single odd file cannot change the
table's types. Times are read as text first, because a cast alone would also take a bare
year, a time without a date or a zone name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.entities import ENTITIES, Entity
from tripmart.session import use_utc

JSON_OPTIONS = {"mode": "PERMISSIVE"}

#: ``2026-06-28 10:00:00.123 UTC``, or ISO 8601 with an offset or Z.
TIME_FORMS = (
    r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?( UTC)?|T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?))\z"
)


def read_time(text: Column) -> Column:
    """The instant of a time in one of the accepted forms, else NULL."""
    return F.when(text.rlike(TIME_FORMS), text.try_cast("timestamp"))


def _times_as_text(schema: T.StructType) -> T.StructType:
    return T.StructType(
        [T.StructField(f.name, T.StringType() if f.dataType == T.TimestampType() else f.dataType) for f in schema]
    )


def _field(row: Column, field: T.StructField) -> Column:
    value = row.getField(field.name)
    return read_time(value) if field.dataType == T.TimestampType() else value


def _entity(e: Entity | str) -> Entity:
    return ENTITIES[e] if isinstance(e, str) else e


def entity_of_file(file_name: Column | str) -> Column:
    """The entity a feed file belongs to: the first segment of its path."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def parse_lines(lines: DataFrame, entity: Entity | str, line_col: str = "line") -> DataFrame:
    """Parse JSON-lines text of one entity into its schema columns.

    Keeps every other column of ``lines`` in front. Empty lines give no row.
    """
    e = _entity(entity)
    keep = [c for c in lines.columns if c != line_col]
    parsed = F.from_json(F.col(line_col), _times_as_text(e.schema), JSON_OPTIONS)
    return (
        lines.where(F.col(line_col) != "")
        .select(*keep, parsed.alias("_row"))
        .select(*keep, *[_field(F.col("_row"), f).alias(f.name) for f in e.schema])
    )


def scan_entity(lines: DataFrame, entity: Entity | str) -> DataFrame:
    """Rows of one entity's files in ``feed_lines``: ``line_id, batch_id`` then its schema."""
    e = _entity(entity)
    mine = lines.where(F.col("file_name").startswith(e.file_prefix)).select(
        "line_id", "batch_id", "line"
    )
    return parse_lines(mine, e)


def read_json_files(spark: SparkSession, path: str, entity: Entity | str) -> DataFrame:
    """Read JSON-lines files from storage with the entity's declared schema."""
    use_utc(spark)
    return parse_lines(spark.read.text(path), entity, "value")


def _as_text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def malformed_fields(lines: DataFrame) -> DataFrame:
    """Damage a lenient read does to each line: ``line_id, entity, field, problem``.

    A line that is not a JSON object gives field ``'*'`` and problem ``'broken'``. In a
    JSON object, a schema field whose value is present and not null but does not fit the
    field's type gives ``'bad_value'``. Each line is parsed twice in one pass, once typed
    and once with every field as raw JSON text, and the two are compared field by field.
    """
    entity = entity_of_file("file_name")
    # The parsed rows get a projection of their own, so each line is parsed once per form.
    parsed = lines.where(F.col("line") != "").select(
        "line_id",
        "line",
        entity.alias("entity"),
        *[
            F.when(entity == e.name, F.from_json("line", form(e.schema), JSON_OPTIONS)).alias(f"{e.name}_{kind}")
            for e in ENTITIES.values()
            for kind, form in (("typed", _times_as_text), ("raw", _as_text_schema))
        ],
    )
    bad_fields = F.lit(None).cast("array<string>")
    for e in ENTITIES.values():
        typed, raw = F.col(f"{e.name}_typed"), F.col(f"{e.name}_raw")
        checks = [F.when(raw.getField(f.name).isNotNull() & _field(typed, f).isNull(), F.lit(f.name)) for f in e.schema]
        bad_fields = F.when(F.col("entity") == e.name, F.array(*checks)).otherwise(bad_fields)
    problem = F.struct(F.lit("*").alias("field"), F.lit("broken").alias("problem"))
    problems = F.when(F.json_object_keys("line").isNull(), F.array(problem)).otherwise(
        F.transform(
            F.filter(bad_fields, lambda x: x.isNotNull()),
            lambda f: F.struct(f.alias("field"), F.lit("bad_value").alias("problem")),
        )
    )
    return (
        parsed.select("line_id", "entity", F.explode(problems).alias("p"))
        .select("line_id", "entity", "p.field", "p.problem")
    )


_DECLARED = {
    e.name: {f.name: "array" if isinstance(f.dataType, T.ArrayType) else "string" for f in e.schema} for e in ENTITIES.values()
}


def field_types(lines: DataFrame) -> DataFrame:
    """Which fields feed files hold, and of which JSON types, against the declared schema.

    One row per ``entity``, top-level ``field`` and ``json_type``, also ``missing`` where a line
    lacks a declared field: number of ``lines``, ``first_batch``, ``last_batch`` and ``status``
    (``ok``, ``retyped`` or ``undeclared``). Lines that aren't a JSON object are ignored. Lines
    are read as variants, so no schema is assumed, and are counted by load at once; all that
    follows works on those few counts.
    """
    objects = lines.select(
        entity_of_file("file_name").alias("entity"), "batch_id", F.try_parse_json("line").alias("v")
    ).where(F.schema_of_variant("v").startswith("OBJECT"))
    per_load = objects.groupBy("entity", "batch_id").agg(F.count(F.lit(1)).alias("all"))
    shape = F.schema_of_variant("value")
    json_type = (
        F.when(shape == "VOID", "null").when(shape == "STRING", "string").when(shape == "BOOLEAN", "boolean")
        .when(shape.startswith("ARRAY"), "array").when(shape.startswith("OBJECT"), "object").otherwise("number")
    )
    fields = objects.lateralJoin(objects.sparkSession.tvf.variant_explode(F.col("v").outer()))
    found = (
        fields.select("entity", "batch_id", F.col("key").alias("field"), json_type.alias("json_type"))
        .groupBy("entity", "batch_id", "field", "json_type").agg(F.count(F.lit(1)).alias("lines"))
    )
    declared = objects.sparkSession.createDataFrame(
        [(e, f, t) for e, types in _DECLARED.items() for f, t in types.items()], "entity string, field string, declared string"
    )
    held = found.groupBy("entity", "batch_id", "field").agg(F.sum("lines").alias("held"))
    missing = (
        per_load.join(declared, "entity").join(held, ["entity", "batch_id", "field"], "left")
        .withColumn("lines", F.col("all") - F.coalesce("held", F.lit(0))).where("lines > 0")
        .select("entity", "batch_id", "field", F.lit("missing").alias("json_type"), "lines")
    )
    fits = F.col("json_type").isin("null", "missing") | (F.col("json_type") == F.col("declared"))
    status = F.when(F.col("declared").isNull(), "undeclared").when(fits, "ok").otherwise("retyped")
    return (
        found.unionByName(missing)
        .groupBy("entity", "field", "json_type")
        .agg(F.sum("lines").alias("lines"), F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))
        .join(declared, ["entity", "field"], "left")
        .select("entity", "field", "json_type", "lines", "first_batch", "last_batch", status.alias("status"))
    )
