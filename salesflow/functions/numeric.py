"""Exact integer aggregation helpers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMB_BITS = 21
_LIMB_MASK = (1 << _LIMB_BITS) - 1
_DEC = "decimal(38,0)"


def _dec(value: int) -> Column:
    return F.lit(Decimal(value)).cast(_DEC)


def limb_sums(c: Column) -> list[Column]:
    """Three long sums of 21-bit limbs of a bigint column.

    Each limb sum stays inside the long range for up to 2^42 rows per group,
    so plain (codegen, hash-aggregated) long sums never overflow, whatever
    the values are."""
    c = c.cast("bigint")
    return [
        F.sum(c.bitwiseAND(F.lit(_LIMB_MASK))),
        F.sum(F.shiftright(c, _LIMB_BITS).bitwiseAND(F.lit(_LIMB_MASK))),
        F.sum(F.shiftright(c, 2 * _LIMB_BITS)),
    ]


def _combine(l0: Column, l1: Column, l2: Column) -> Column:
    return l0.cast(_DEC) + l1.cast(_DEC) * _dec(1 << _LIMB_BITS) + l2.cast(_DEC) * _dec(1 << (2 * _LIMB_BITS))


def exact_sum(c: Column) -> Column:
    """Exact sum of a bigint column as decimal(38,0); never overflows or wraps."""
    return _combine(*limb_sums(c))


def wrap_to_long(total: Column) -> Column:
    """Reduce an exact integer to the signed 64-bit value it wraps to."""
    return (F.pmod(total + _dec(1 << 63), _dec(1 << 64)) - _dec(1 << 63)).cast("bigint")


def wrapping_sum(c: Column) -> Column:
    """Sum in 64-bit two's-complement arithmetic that wraps on overflow,
    independent of ANSI mode."""
    return wrap_to_long(exact_sum(c))


def wrapping_add(a: Column, b: Column) -> Column:
    """a + b wrapping in 64 bits; null operands count as 0."""
    total = F.coalesce(a, F.lit(0)).cast(_DEC) + F.coalesce(b, F.lit(0)).cast(_DEC)
    return wrap_to_long(total)


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c.cast("timestamp"))


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms).cast("bigint"))
