"""Delivery messages: intake, typing, publishing, dedup and validation, batch and stream."""

import datetime as dt
import json
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from comanda.operators import events as ev
from comanda.plans.warehouse import Warehouse
from comanda.streaming.jobs import run_delivery_stream

SCHEMA = "message_id bigint, publish_time timestamp, payload string"
T0 = dt.datetime(2025, 5, 1, 12, 0, 0)


def event(pid, **fields):
    body = {"pedido_id": pid, "estado": "ENTREGADO", "fecha_evento": "2025-05-01T12:00:00",
            "monto": 10.5, "canal": "app"}
    body.update(fields)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


# Made-up delivery messages, one per arrival; each exercises one rule.
SEQUENCE = [
    event(1),                                        # stored
    event(1),                                        # the same payload again
    event(2, monto=-5),                              # negative amount
    event(2, monto=5),                               # id 2 already used up
    event(1, estado="EN_CAMINO"),                    # later status of id 1
    event(None),                                     # null id
    event(3, estado=None),                           # null status passes
    event(4, estado=...),                            # status key absent
    event(5, monto="4.5"),                           # numeric text amount
    event(6, monto=None),                            # null amount
    event("x-9"),                                    # untypeable id
    '{"pedido_id": 8, "estado": ',                   # truncated JSON
    event(7, monto=0, fecha_evento="2024-05-01T00:00:00"),  # zero amount, a year late
]


def messages(spark):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), p) for i, p in enumerate(SEQUENCE)]
    return spark.createDataFrame(rows, SCHEMA)


def test_intake_status(spark):
    payloads = [event("del-999"), event(..., estado="x"), event(1, estado=...),
                "not json", "{}", "[1, 2]", "null", ""]
    rows = [(i, T0, p) for i, p in enumerate(payloads)]
    got = ev.event_intake(ev.parse_payloads(spark.createDataFrame(rows, SCHEMA)))
    out = {r.message_id: (r.status, r.missing_field) for r in got.collect()}
    assert out[0] == (200, None)
    assert out[1] == (400, "pedido_id")
    assert out[2] == (400, "estado")
    assert out[3] == (500, None)
    assert out[4] == (400, "pedido_id")
    assert out[5] == out[6] == out[7] == (500, None)


def test_typing(spark):
    payloads = [
        '{"pedido_id": "7", "monto": "4.5", "created_at": "2025-01-01T05:00:00.5-05:00"}',
        '{"pedido_id": 7.5, "monto": "S/ 52.3", "fecha_evento": "2025-01-01T03:04:05"}',
        '{"pedido_id": "del-5", "monto": true, "estado": "Entregado"}',
        '{"pedido_id": 1, "pedido_id": 2}',
    ]
    rows = [(i, T0, p) for i, p in enumerate(payloads)]
    got = {r.message_id: r for r in ev.parse_payloads(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0].pedido_id == 7 and got[0].monto == 4.5
    assert got[0].created_at == dt.datetime(2025, 1, 1, 10, 0, 0, 500000)
    assert got[1].pedido_id is None and got[1].monto is None
    assert got[1].fecha_evento == dt.datetime(2025, 1, 1, 3, 4, 5)
    assert got[2].pedido_id is None and got[2].monto is None and got[2].estado == "Entregado"
    assert got[3].is_object is False


def test_publish_sets_stamp_and_keeps_other_keys(spark):
    payload = json.dumps({"pedido_id": "del-1", "estado": None, "fecha_evento": "x",
                          "monto": 3, "nota": "ají 🙂", "created_at": "old"})
    df = ev.parse_payloads(spark.createDataFrame([(1, T0, payload), (2, T0, "{}")], SCHEMA))
    now = F.to_timestamp(F.lit("2026-06-01 12:00:00"))
    out = ev.publish_events(df, now).collect()
    assert len(out) == 1
    body = json.loads(out[0].value)
    assert body == {"pedido_id": "del-1", "estado": None, "fecha_evento": "x", "monto": 3,
                    "nota": "ají 🙂", "created_at": "2026-06-01T12:00:00+00:00"}


def test_dedup_pipeline_batch(spark):
    parsed = ev.parse_payloads(messages(spark))
    stored = ev.dedup_stored(parsed).collect()
    assert sorted(r.pedido_id for r in stored) == [1, 3, 5, 7]
    first = next(r for r in stored if r.pedido_id == 1)
    assert first.estado == "ENTREGADO"
    audit = ev.audit_counts(parsed).collect()[0].asDict()
    assert audit == {"read": 13, "bad_json": 1, "no_key": 1, "bad_key": 1, "duplicate": 3,
                     "invalid": 3, "stored": 4}


def test_plain_pipeline_batch(spark):
    parsed = ev.parse_payloads(messages(spark))
    stored = ev.plain_stored(parsed).collect()
    assert len(stored) == 8
    rejects = {r.message_id: r.reason for r in ev.event_rejects(parsed).collect()}
    assert rejects == {3: "negative_monto", 8: "missing_estado", 10: "bad_monto",
                       11: "bad_pedido_id", 12: "bad_json"}


def _land(spark, folder, frame, start, stop):
    for i in range(start, stop):
        path = os.path.join(folder, f"part-{i:05d}")
        frame.where(F.col("message_id") == i + 1).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))


def test_streams_match_batch_across_a_restart(spark):
    frame = messages(spark)
    for dedup, expected in [(True, [1, 3, 5, 7]), (False, None)]:
        landing = tempfile.mkdtemp(prefix="landing-")
        work = tempfile.mkdtemp(prefix="work-")
        wh = Warehouse.fresh(spark, "stream-test")
        _land(spark, landing, frame, 0, 3)
        run_delivery_stream(wh, landing, work, dedup=dedup, files_per_batch=1)
        _land(spark, landing, frame, 3, len(SEQUENCE))
        run_delivery_stream(wh, landing, work, dedup=dedup, files_per_batch=2)
        stored = wh.table("delivery_realtime").collect()
        if dedup:
            assert sorted(r.pedido_id for r in stored) == expected
            first = next(r for r in stored if r.pedido_id == 1)
            assert first.estado == "ENTREGADO"
            audit = wh.table("delivery_audit").groupBy().sum().collect()[0]
            assert audit["sum(read)"] == 13 and audit["sum(stored)"] == 4
        else:
            batch = ev.plain_stored(ev.parse_payloads(frame))
            assert sorted(map(tuple, stored), key=str) == sorted(map(tuple, batch.collect()), key=str)
        if not dedup:
            assert wh.table("delivery_rejects").count() == 5


def test_disk_backed_state_gives_the_same_rows(spark):
    frame = messages(spark)
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="work-")
    wh = Warehouse.fresh(spark, "rocksdb-test")
    _land(spark, landing, frame, 0, len(SEQUENCE))
    run_delivery_stream(wh, landing, work, dedup=True, files_per_batch=4, disk_state=True)
    assert sorted(r.pedido_id for r in wh.table("delivery_realtime").collect()) == [1, 3, 5, 7]


def test_only_one_plain_object_is_an_event(spark):
    # Made-up payloads with trailing text, repeated keys, and values that are not what they seem.
    rest = '"estado": "X", "fecha_evento": %s, "monto": %s}'
    rows = [(1, '{"pedido_id": 1, ' + rest % ('"2025-01-01T10:00:00"', '"12.5"')), (2, '{"pedido_id": 1} x'),
            (3, '{"pedido_id": 1}, {"pedido_id": 2}'), (4, '{"pedido_id": 1, "pedido_id": 2}'),
            (5, '{"pedido_id": 5, ' + rest % ('"12:30:00"', '"12.5d"')), (6, '{"pedido_id": 6, ' + rest % ("2025", "1")),
            (7, '{"pedido_id": 7, ' + rest % ('"2025-01-01T10:00:00+05:00"', "-2"))]
    frame = spark.createDataFrame(rows, "message_id bigint, payload string").withColumn("publish_time", F.current_timestamp())
    parsed = ev.parse_payloads(frame)
    got = {r.message_id: (r.is_object, r.fecha_evento is not None, r.monto) for r in parsed.collect()}
    assert got == {1: (True, True, 12.5), 2: (False, False, None), 3: (False, False, None), 4: (False, False, None),
                   5: (True, False, None), 6: (True, False, 1.0), 7: (True, False, -2.0)}
    intake = {r.message_id: (r.status, r.missing_field) for r in ev.event_intake(parsed).collect()}
    assert intake == {1: (200, None), 2: (500, None), 3: (500, None), 4: (400, "estado"), 5: (200, None),
                      6: (200, None), 7: (200, None)}


@pytest.mark.parametrize("dedup", [True, False])
def test_a_failed_sink_write_loses_and_repeats_nothing(spark, monkeypatch, dedup):
    frame = messages(spark)
    results = []
    for broken in [None, ("before", "delivery_realtime"), ("after", "delivery_realtime"), ("after", "delivery_rejects")]:
        landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="work-")
        wh = Warehouse.fresh(spark, "retry-test")
        _land(spark, landing, frame, 0, len(SEQUENCE))
        append = Warehouse.append_once

        def fail(self, table, df, staging, broken=broken):
            if broken != ("before", table):
                append(self, table, df, staging)
            if broken and broken[1] == table:
                raise OSError("made-up failure of a sink")

        if broken:
            with monkeypatch.context() as patch:
                patch.setattr(Warehouse, "append_once", fail)
                with pytest.raises(Exception, match="made-up failure"):
                    run_delivery_stream(wh, landing, work, dedup=dedup, files_per_batch=5)
        run_delivery_stream(wh, landing, work, dedup=dedup, files_per_batch=5)
        results.append([sorted(map(tuple, wh.table(t).collect()), key=str)
                        for t in ("delivery_realtime", "delivery_rejects", "delivery_audit")])
    assert all(r == results[0] for r in results) and results[0][0]
