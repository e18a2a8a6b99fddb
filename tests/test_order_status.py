"""Tables about orders, fed by a stream of messages: current states and overdue alerts."""

import datetime as dt
import json
import uuid

from comanda.plans.warehouse import Warehouse
from comanda.session import shared_dir


def message(n, order, status, time, amount=5.0, **more):
    """A made-up delivery message that arrives n minutes into the day."""
    payload = {"pedido_id": order, "estado": status, "fecha_evento": time, "monto": amount, **more}
    return n, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=n), json.dumps(payload)


def test_repeated_overwrite_survives_a_half_written_table(spark):
    wh = Warehouse.fresh(spark, "overwrite-test")
    staging = f"{shared_dir(spark)}/staged-{uuid.uuid4().hex[:12]}"
    at = dt.datetime(2025, 1, 1)
    rows = [(i, "PREPARANDO", at, 1.0, None, at, i, i % 2) for i in range(4)]
    table = spark.createDataFrame(rows, wh.table("order_status").schema)
    wh.overwrite_partitions_once("order_status", table, staging)
    wh.truncate("order_status")  # as if the job had stopped between deleting and writing
    wh.overwrite_partitions_once("order_status", wh.table("order_status"), staging)
    assert wh.table("order_status").count() == 4
