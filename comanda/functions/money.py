"""Money arithmetic for the reports.

Amounts are doubles, but summing doubles depends on the order rows meet in, and a report that
rounds a quotient to cents would flip on that noise. Sums are therefore taken exactly as
decimals and turned back into doubles; NaN, infinities and amounts too large for the decimal
fall back to a plain double sum, which is what they would give anyway. Rounding is to cents,
halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(38,9)"
_DECIMAL_SAFE = 1e20


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum_parts(c: str | Column, name: str) -> list[Column]:
    """Aggregates that :func:`exact_sum` combines into one sum named ``name``."""
    c = _col(c).cast("double")
    odd = F.isnan(c) | (F.abs(c) >= _DECIMAL_SAFE)
    return [
        F.sum(F.when(~odd, c.cast(MONEY_DECIMAL))).alias(f"{name}__dec"),
        F.sum(c).alias(f"{name}__dbl"),
        F.max(odd.cast("int")).alias(f"{name}__odd"),
    ]


def exact_sum_of_parts(name: str) -> list[Column]:
    """Aggregates over groups of :func:`exact_sum_parts`, to be combined in the same way."""
    return [F.sum(f"{name}__dec").alias(f"{name}__dec"), F.sum(f"{name}__dbl").alias(f"{name}__dbl"),
            F.max(f"{name}__odd").alias(f"{name}__odd")]


def exact_sum(name: str) -> Column:
    """The sum gathered by :func:`exact_sum_parts`, as a double."""
    dec, dbl, odd = (F.col(f"{name}__{p}") for p in ("dec", "dbl", "odd"))
    return F.when(odd == 1, dbl).otherwise(dec.cast("double"))


def round_cents(c: str | Column) -> Column:
    """Round to two places, halves away from zero.

    Written as ``sign(x) * floor(|x| * 100 + 0.5) / 100`` in plain double arithmetic, which
    any SQL engine evaluates bit for bit alike; NaN, infinities and huge values pass through."""
    c = _col(c).cast("double")
    rounded = F.signum(c) * F.floor(F.abs(c) * 100 + 0.5).cast("double") / 100
    return F.when(F.abs(c) < 1e15, rounded).otherwise(c)
