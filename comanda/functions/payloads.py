"""Reading delivery-status payloads: JSON text sent by order systems.

A payload counts as an event only when it is one JSON object with no repeated key. Key
presence and key value are told apart, because the intake and validation rules test presence
("estado": null is present) while storage needs typed values. Parsing goes through Spark's
variant type, so each payload is parsed once per row inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comanda.functions.cells import number_cell

# Required event fields, in the order their absence is reported.
EVENT_FIELDS = ["pedido_id", "estado", "fecha_evento", "monto"]

# Columns of the delivery table, in order.
DELIVERY_COLUMNS = ["pedido_id", "estado", "fecha_evento", "monto", "created_at"]

_OBJECT_START = r"^[ \t\r\n]*\{"

# ISO 8601 date and time text; an offset is allowed only where the sender stamps one.
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"
_OFFSET = r"(?:Z|[+-][0-9]{2}:?[0-9]{2})"


def parse_listed(payload: str | Column) -> Column:
    """The payload parsed as the elements of an array, else null: a parser may stop after a first
    object and so overlook what follows it."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.when(p.rlike(_OBJECT_START), F.try_parse_json(F.concat(F.lit("["), p, F.lit("]"))))


def only_object(listed: Column) -> Column:
    """The one object of :func:`parse_listed` as a variant, or null if there is none or more."""
    return F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))


def parse_object(payload: str | Column) -> Column:
    """The payload as a variant when it is a JSON object without repeated keys, else null."""
    return only_object(parse_listed(payload))


def object_keys(payload: str | Column) -> Column:
    """The keys of a payload that is one JSON object, repeated keys allowed, else null."""
    p = F.col(payload) if isinstance(payload, str) else payload
    alone = p.rlike(_OBJECT_START) & (F.json_array_length(F.concat(F.lit("["), p, F.lit("]"))) == 1)
    return F.when(alone, F.json_object_keys(p))


def _time(text: Column, form: str) -> Column:
    """A time from text of exactly this form; a bare clock time would mean today's date."""
    return F.when(text.rlike(f"^{form}$"), F.try_to_timestamp(text))


def has_key(v: Column, key: str) -> Column:
    """True when the object holds the key, whatever its value (JSON null included)."""
    return F.try_variant_get(v, f"$.{key}", "variant").isNotNull()


def is_json_null(v: Column, key: str) -> Column:
    """True when the key is absent or holds JSON null."""
    return F.try_variant_get(v, f"$.{key}", "string").isNull()


def text_of(v: Column, key: str) -> Column:
    """The value as text: strings as they are, numbers and booleans as JSON prints them."""
    return F.try_variant_get(v, f"$.{key}", "string")


def typed_fields(v: Column) -> list[Column]:
    """The five delivery columns typed from a parsed object; an untypeable value gives null.

    Ids come from integral numbers or their text (``del-5``, ``7.5`` and booleans give null);
    amounts from numbers or numeric text (``S/ 52.3`` gives null); times from ISO 8601 text,
    read as UTC when no offset is given.
    """
    return [
        text_of(v, "pedido_id").try_cast("bigint").alias("pedido_id"),
        text_of(v, "estado").alias("estado"),
        _time(text_of(v, "fecha_evento"), _TIME).alias("fecha_evento"),
        number_cell(text_of(v, "monto")).alias("monto"),
        _time(text_of(v, "created_at"), f"{_TIME}{_OFFSET}?").alias("created_at"),
    ]


def untypeable(v: Column, key: str, typed: Column) -> Column:
    """True when the key holds a non-null value that could not be typed."""
    return ~is_json_null(v, key) & typed.isNull()
