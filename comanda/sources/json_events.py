"""Delivery events kept as files of JSON arrays of objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields are read as variants first, so each is typed by its JSON type: a number is never
# taken for a time or a status, and text is never taken for a number.
EVENT_FILE_SCHEMA = "pedido_id variant, estado variant, fecha_evento variant, monto variant"

_INTEGRAL = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))$"
_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,[0-9]+\)|DOUBLE|FLOAT)$"


def _json_type(c: str) -> Column:
    return F.schema_of_variant(F.col(c))


def read_json_array_events(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per object of the files' JSON arrays: ``pedido_id`` from an integral number,
    ``estado`` from a string, ``fecha_evento`` from ISO 8601 text (UTC when no offset), and
    ``monto`` from a number; anything else, absent or null reads null. Extra fields are
    ignored."""
    raw = (
        spark.read.schema(EVENT_FILE_SCHEMA)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .json(paths)
    )
    return raw.select(
        F.when(_json_type("pedido_id").rlike(_INTEGRAL),
               F.try_variant_get("pedido_id", "$", "bigint")).alias("pedido_id"),
        F.when(_json_type("estado") == "STRING",
               F.try_variant_get("estado", "$", "string")).alias("estado"),
        F.when(_json_type("fecha_evento") == "STRING",
               F.try_to_timestamp(F.try_variant_get("fecha_evento", "$", "string")))
        .alias("fecha_evento"),
        F.when(_json_type("monto").rlike(_NUMERIC),
               F.try_variant_get("monto", "$", "double")).alias("monto"),
    )
