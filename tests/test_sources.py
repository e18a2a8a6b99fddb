"""Readers: header CSV files bound by header name, and JSON-array event files."""

import datetime as dt
import os
import tempfile

import pytest
from comanda.sources.json_events import read_json_array_events


def test_json_arrays_type_fields_by_json_type(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    # Made-up delivery events, one field of the wrong JSON type per object.
    with open(os.path.join(folder, "events.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"pedido_id": "1000033", "estado": "EN_CAMINO", '
                 '"fecha_evento": "2025-01-01T00:00:00", "monto": 12.5},\n'
                 ' {"pedido_id": 7.5, "estado": 5, "fecha_evento": 1700000000, "monto": "4.5"},\n'
                 ' {"pedido_id": 8, "estado": null, "monto": 3, "extra": {"a": [1, 2]}}]\n')
    got = [tuple(r) for r in read_json_array_events(spark, folder).orderBy("monto").collect()]
    assert sorted(got, key=str) == sorted([
        (None, "EN_CAMINO", dt.datetime(2025, 1, 1), 12.5),
        (None, None, None, None),
        (8, None, None, 3.0),
    ], key=str)
