"""Delivery-status events: intake classification, typing, keying, dedup and validation.

These operators work on batch and streaming DataFrames alike. Payloads stay raw text until
:func:`parse_payloads` adds one parsed variant column, from which presence tests and typed
values are read. Rules are reason columns built from ``F.when`` chains, so valid and rejected
rows come from one projection.

Two pipelines store events. The production one keys each message by its typed order id,
keeps the first message per id for ever (whatever it says, so an invalid first message uses
up its id), then validates. The local one validates and stores every valid message, repeats
included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.payloads import (
    DELIVERY_COLUMNS,
    EVENT_FIELDS,
    has_key,
    is_json_null,
    object_keys,
    only_object,
    parse_listed,
    typed_fields,
    untypeable,
)

MESSAGE_COLUMNS = ["message_id", "publish_time"]

# Arrival order of messages: broker acceptance time, then message id.
ARRIVAL_ORDER = ["publish_time", "message_id"]

# Outcomes of the deduplicating pipeline, one per message.
OUTCOMES = ["bad_json", "no_key", "bad_key", "duplicate", "invalid", "stored"]


def parse_payloads(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``__v`` (the parsed object, null for bad JSON), ``is_object`` and the five typed
    delivery columns.

    Each payload is parsed once: later filters on the new columns cannot move below the row
    generator that yields them, where they would parse it again."""
    parsed = messages.withColumn("__listed", parse_listed(payload)).withColumn("__v", only_object(F.col("__listed")))
    typed = F.struct(_v().alias("__v"), _v().isNotNull().alias("is_object"), *typed_fields(_v()))
    return parsed.select(*messages.columns, F.inline(F.array(typed)))


def _v() -> Column:
    return F.col("__v")


def _lacking() -> Column:
    """The required keys that a payload lacks, in order; null unless it is one JSON object."""
    return F.array_except(F.array(*[F.lit(f) for f in EVENT_FIELDS]), object_keys("payload"))


def event_intake(messages: DataFrame) -> DataFrame:
    """Status per message as the intake service answers: 500 for a payload that is not a JSON
    object, 400 naming the first absent required key, else 200 (values are not checked)."""
    missing = F.get("__lacking", F.lit(0))
    status = F.when(F.col("__lacking").isNull(), 500).when(missing.isNotNull(), 400).otherwise(200)
    return messages.withColumn("__lacking", _lacking()).select(
        "message_id", status.cast("int").alias("status"), missing.alias("missing_field"))


def accepted(messages: DataFrame) -> DataFrame:
    """The messages that the intake service answers with 200."""
    return messages.where(F.size(_lacking()) == 0)


def iso_utc_text(ts: Column) -> Column:
    """ISO 8601 text of a UTC timestamp with a ``+00:00`` offset; microseconds only when
    non-zero."""
    micros = F.unix_micros(ts) % 1_000_000
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.coalesce(fraction, F.lit("")),
        F.lit("+00:00"),
    )


def publish_events(parsed: DataFrame, now: Column) -> DataFrame:
    """Accepted payloads as topic messages: the object with ``created_at`` set to ``now``
    (replacing any value sent) and every other key, extras and nulls included, unchanged."""
    entries = F.try_variant_get(_v(), "$", "map<string,variant>")
    kept = F.map_filter(entries, lambda k, _: k != F.lit("created_at"))
    stamp = F.parse_json(F.to_json(F.array(iso_utc_text(now))))
    stamped = F.map_concat(kept, F.create_map(F.lit("created_at"), F.variant_get(stamp, "$[0]", "variant")))
    return accepted(parsed).select("message_id", F.to_json(stamped).alias("value"))


def key_events(parsed: DataFrame) -> DataFrame:
    """Messages with a usable typed order id; bad JSON and absent, null or untypeable ids
    leave silently."""
    return parsed.where(F.col("pedido_id").isNotNull())


def first_per_key(keyed: DataFrame, key: str = "pedido_id",
                  order: list[str] = ARRIVAL_ORDER, carry: list[str] = ()) -> DataFrame:
    """Per key, the earliest message in arrival order, with ``carry`` columns of that message.

    A partial aggregation before the shuffle keeps a hot key from landing whole on one task."""
    first = F.min(F.struct(*order, *carry)).alias("__f")
    return keyed.groupBy(key).agg(first).select(
        key, *[F.col(f"__f.{c}").alias(c) for c in [*order, *carry]]
    )


def validation_reason(parsed: DataFrame) -> Column:
    """The first failed validation rule of a parsed object, or null.

    Presence is tested on keys (a null value is present); the amount must be a number or
    numeric text, not NaN and not negative."""
    monto = F.col("monto")
    return (
        F.when(~has_key(_v(), "pedido_id"), "missing_pedido_id")
        .when(~has_key(_v(), "estado"), "missing_estado")
        .when(~has_key(_v(), "fecha_evento"), "missing_fecha_evento")
        .when(~has_key(_v(), "monto"), "missing_monto")
        .when(monto.isNull() | F.isnan(monto), "bad_monto")
        .when(monto < 0, "negative_monto")
    )


def time_reason(parsed: DataFrame) -> Column:
    """``bad_time`` when an event or ingest time is given but is not ISO 8601 text."""
    bad = untypeable(_v(), "fecha_evento", F.col("fecha_evento")) | untypeable(
        _v(), "created_at", F.col("created_at")
    )
    return F.when(bad, F.lit("bad_time"))


def bad_id(parsed: DataFrame) -> Column:
    """True when the order id is given (non-null) but cannot be typed."""
    return untypeable(_v(), "pedido_id", F.col("pedido_id"))


def validate_events(parsed: DataFrame) -> DataFrame:
    """Validation verdict per JSON-object message: the first failed rule, or null."""
    return parsed.where("is_object").select("message_id", validation_reason(parsed).alias("reason"))


def plain_rejection(parsed: DataFrame) -> Column:
    """Why the local (non-deduplicating) pipeline refuses a message, or null to store it."""
    base = validation_reason(parsed)
    return (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .otherwise(F.coalesce(base, F.when(bad_id(parsed), F.lit("bad_pedido_id")), time_reason(parsed)))
    )


def store_rejection(parsed: DataFrame) -> Column:
    """Why the deduplicating pipeline rejects a first message at validation, or null."""
    monto = F.col("monto")
    return (
        F.when(~has_key(_v(), "estado"), "missing_estado")
        .when(~has_key(_v(), "fecha_evento"), "missing_fecha_evento")
        .when(~has_key(_v(), "monto"), "missing_monto")
        .when(monto.isNull() | F.isnan(monto), "bad_monto")
        .when(monto < 0, "negative_monto")
        .otherwise(time_reason(parsed))
    )


def key_outcome(parsed: DataFrame) -> Column:
    """Outcome decided before dedup: bad_json, no_key, bad_key, or null when keyed."""
    return (
        F.when(~F.col("is_object"), "bad_json")
        .when(is_json_null(_v(), "pedido_id"), "no_key")
        .when(F.col("pedido_id").isNull(), "bad_key")
    )


def event_rejects(parsed: DataFrame) -> DataFrame:
    """Messages the local pipeline does not store, with payload and reason."""
    reason = plain_rejection(parsed)
    return parsed.select("message_id", "publish_time", "payload", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def plain_stored(parsed: DataFrame) -> DataFrame:
    """Rows the local pipeline stores: every valid message, typed, repeats included."""
    return parsed.where(plain_rejection(parsed).isNull()).select(*DELIVERY_COLUMNS)


def dedup_stages(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The deduplicating pipeline in batch form: (every message with its pre-dedup outcome
    ``__pre`` and validation verdict ``__why``, the first message per typed id).

    The first message per id is found by a partial aggregation; exact redeliveries share
    message id and time, so only one copy of the first message counts as first."""
    staged = parsed.select(
        "*", key_outcome(parsed).alias("__pre"), store_rejection(parsed).alias("__why")
    )
    keyed = staged.where(F.col("__pre").isNull())
    winners = first_per_key(keyed, carry=["__why", *DELIVERY_COLUMNS[1:]])
    return staged, winners


def dedup_stored(parsed: DataFrame) -> DataFrame:
    """Rows the deduplicating pipeline stores: the first message per id, when valid."""
    _, winners = dedup_stages(parsed)
    return winners.where(F.col("__why").isNull()).select(*DELIVERY_COLUMNS)


def audit_counts(parsed: DataFrame) -> DataFrame:
    """One row of message counts per outcome of the deduplicating pipeline.

    Messages and first messages are unioned as indicator rows and summed in one global
    aggregation; duplicates are keyed messages less first messages."""
    staged, winners = dedup_stages(parsed)

    def flag(cond: Column) -> Column:
        return cond.cast("bigint")

    zero = F.lit(0).cast("bigint")
    pre = F.col("__pre")
    per_message = staged.select(
        F.lit(1).cast("bigint").alias("read"),
        flag(pre == "bad_json").alias("bad_json"),
        flag(pre == "no_key").alias("no_key"),
        flag(pre == "bad_key").alias("bad_key"),
        flag(pre.isNull()).alias("keyed"),
        zero.alias("firsts"), zero.alias("invalid"), zero.alias("stored"),
    )
    per_first = winners.select(
        zero.alias("read"), zero.alias("bad_json"), zero.alias("no_key"), zero.alias("bad_key"),
        zero.alias("keyed"), F.lit(1).cast("bigint").alias("firsts"),
        flag(F.col("__why").isNotNull()).alias("invalid"),
        flag(F.col("__why").isNull()).alias("stored"),
    )
    names = ["read", "bad_json", "no_key", "bad_key", "keyed", "firsts", "invalid", "stored"]
    totals = per_message.unionByName(per_first).agg(
        *[F.coalesce(F.sum(n), zero).alias(n) for n in names]
    )
    return totals.select(
        "read", "bad_json", "no_key", "bad_key",
        (F.col("keyed") - F.col("firsts")).alias("duplicate"), "invalid", "stored",
    )


# The same results as DuckDB SQL, for the delivery queries, used by tests. ``json_type`` of a key is
# NULL when the key is absent and 'NULL' when it holds JSON null.
_PARSED_SQL = """
WITH v AS (SELECT message_id, publish_time, payload,
                  CASE WHEN json_valid(payload) THEN payload END AS j FROM delivery_payloads),
p AS (SELECT message_id, publish_time, payload,
             CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM v),
t AS (SELECT message_id, publish_time, payload, o IS NOT NULL AS is_object,
        json_type(o, '$.pedido_id') AS k_id, json_type(o, '$.estado') AS k_estado,
        json_type(o, '$.fecha_evento') AS k_fecha, json_type(o, '$.monto') AS k_monto,
        json_type(o, '$.created_at') AS k_created,
        TRY_CAST(json_extract_string(o, '$.pedido_id') AS BIGINT) AS pedido_id,
        json_extract_string(o, '$.estado') AS estado,
        TRY_CAST(json_extract_string(o, '$.fecha_evento') AS TIMESTAMP) AS fecha_evento,
        TRY_CAST(json_extract_string(o, '$.monto') AS DOUBLE) AS monto,
        timezone('UTC', TRY_CAST(json_extract_string(o, '$.created_at') AS TIMESTAMPTZ))
          AS created_at
      FROM p),
r AS (SELECT *,
        CASE WHEN NOT is_object THEN 'bad_json'
             WHEN k_id IS NULL OR k_id = 'NULL' THEN 'no_key'
             WHEN pedido_id IS NULL THEN 'bad_key' END AS pre,
        CASE WHEN k_id IS NULL THEN 'missing_pedido_id' WHEN k_estado IS NULL THEN 'missing_estado'
             WHEN k_fecha IS NULL THEN 'missing_fecha_evento' WHEN k_monto IS NULL THEN 'missing_monto'
             WHEN monto IS NULL OR isnan(monto) THEN 'bad_monto' WHEN monto < 0 THEN 'negative_monto'
        END AS why,
        (k_fecha IS NOT NULL AND k_fecha <> 'NULL' AND fecha_evento IS NULL)
          OR (k_created IS NOT NULL AND k_created <> 'NULL' AND created_at IS NULL) AS bad_time,
        k_id IS NOT NULL AND k_id <> 'NULL' AND pedido_id IS NULL AS bad_id
      FROM t),
s AS (SELECT *,
        CASE WHEN NOT is_object THEN 'bad_json'
             ELSE coalesce(why, CASE WHEN bad_id THEN 'bad_pedido_id' END,
                           CASE WHEN bad_time THEN 'bad_time' END) END AS plain_reason,
        CASE WHEN why IS NOT NULL AND why <> 'missing_pedido_id' THEN why
             WHEN bad_time THEN 'bad_time' END AS store_reason
      FROM r),
firsts AS (SELECT * FROM s WHERE pre IS NULL
           QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY publish_time, message_id) = 1),
stored AS (SELECT pedido_id, estado, fecha_evento, monto, created_at FROM firsts
           WHERE store_reason IS NULL)
"""
PARSE_EVENTS_SQL = _PARSED_SQL + (
    "SELECT message_id, publish_time, is_object, pedido_id, estado, fecha_evento, monto, "
    "created_at FROM s")
KEY_EVENTS_SQL = _PARSED_SQL + (
    "SELECT message_id, publish_time, pedido_id FROM s WHERE pedido_id IS NOT NULL")
STREAM_DEDUP_SQL = _PARSED_SQL + "SELECT pedido_id, message_id, publish_time FROM firsts"
VALIDATE_EVENTS_SQL = _PARSED_SQL + "SELECT message_id, why AS reason FROM s WHERE is_object"
EVENT_INTAKE_SQL = _PARSED_SQL + (
    "SELECT message_id, CAST(CASE WHEN NOT is_object THEN 500 WHEN k_id IS NULL OR k_estado IS "
    "NULL OR k_fecha IS NULL OR k_monto IS NULL THEN 400 ELSE 200 END AS INTEGER) AS status, "
    "CASE WHEN is_object THEN CASE WHEN k_id IS NULL THEN 'pedido_id' WHEN k_estado IS NULL THEN "
    "'estado' WHEN k_fecha IS NULL THEN 'fecha_evento' WHEN k_monto IS NULL THEN 'monto' END END "
    "AS missing_field FROM s")
EVENT_REJECTS_SQL = _PARSED_SQL + (
    "SELECT message_id, publish_time, payload, plain_reason AS reason FROM s "
    "WHERE plain_reason IS NOT NULL")
PLAIN_STORED_SQL = _PARSED_SQL + (
    "SELECT pedido_id, estado, fecha_evento, monto, created_at FROM s WHERE plain_reason IS NULL")
DEDUP_STORED_SQL = _PARSED_SQL + "SELECT * FROM stored"
AUDIT_EVENTS_SQL = _PARSED_SQL + (
    "SELECT count(*) AS read, count(*) FILTER (WHERE pre = 'bad_json') AS bad_json, "
    "count(*) FILTER (WHERE pre = 'no_key') AS no_key, "
    "count(*) FILTER (WHERE pre = 'bad_key') AS bad_key, "
    "count(*) FILTER (WHERE pre IS NULL) - (SELECT count(*) FROM firsts) AS duplicate, "
    "(SELECT count(*) FROM firsts WHERE store_reason IS NOT NULL) AS invalid, "
    "(SELECT count(*) FROM stored) AS stored FROM s")
DELIVERY_SUMMARY_SQL = _PARSED_SQL + (
    "SELECT CAST(fecha_evento AS DATE) AS fecha, estado, count(*) AS pedidos, "
    "CAST(SUM(CAST(monto AS DECIMAL(38,9))) AS DOUBLE) AS monto_total, "
    "(sign(CAST(SUM(CAST(monto AS DECIMAL(38,9))) AS DOUBLE) / count(monto)) * "
    "floor(abs(CAST(SUM(CAST(monto AS DECIMAL(38,9))) AS DOUBLE) / count(monto)) * 100 + 0.5) "
    "/ 100) AS monto_promedio FROM stored GROUP BY 1, 2")
