"""Keyed upsert: matching rows take the new values, new keys are added, nothing is deleted.

The merge is one full outer join on the key. A target row whose key matches takes the
source's values (a key held twice in the target stays twice, both overwritten); a source row
with no match is inserted once; all other target rows pass through. A null key component never
matches, as in SQL ``MERGE``. The source must hold each key once: callers refuse a source with a
repeated key before writing, which keeps the result equal to the merge statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.operators.quality import KEY_COLUMNS


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str] = KEY_COLUMNS,
    values: list[str] | None = None,
) -> DataFrame:
    """The target after merging ``source`` into it on ``keys``, overwriting ``values``."""
    values = values or [c for c in source.columns if c not in keys]
    columns = [*keys, *values]
    old = target.select(*columns, F.lit(True).alias("__old"))
    new = source.select(
        *keys, *[F.col(v).alias(f"__new_{v}") for v in values], F.lit(True).alias("__new")
    )
    joined = old.join(new, keys, "full")
    merged = [F.when(F.col("__new"), F.col(f"__new_{v}")).otherwise(F.col(v)).alias(v) for v in values]
    return joined.select(*keys, *merged)
