"""Distinct-count sketches.

Two kinds are used:

- Spark's built-in HyperLogLog (``hll_sketch_agg`` / ``hll_union_agg`` /
  ``hll_sketch_estimate``), stored as BINARY. ``lg_k`` is the base-2 log of
  the register count: 12 (4,096 registers, about 1.6% standard error) by
  default, 5 (32 registers, about 18.4%) for the coarse setting. Sketches merge
  only with sketches of the same ``lg_k`` and alignment.
- A readable register sketch (``register_sketch``) built from plain aggregates,
  so the registers can be stored as ``ARRAY<INT>`` and checked by hand.
  Register sketches merge by register-wise maximum.

Register sketch, with ``p = lg_k`` and ``m = 2**p``: ``h`` is the first 15 hex
digits of the MD5 of the value as a 60-bit unsigned integer, the register is
``h mod m``, and with ``w = h >> p`` the rank is ``61 - p - bitlength(w)``
(``61 - p`` when ``w = 0``). The estimate is ``alpha * m^2 / sum(2^-register)``
with the small-range correction ``m * ln(m / zeros)`` when the raw estimate is
at most ``2.5 m`` and some register is zero (Flajolet et al., 2007).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_K = 12
COARSE_LG_K = 5
HASH_BITS = 60


def sketch_agg(col: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: mergeable HLL sketch of the column's values (nulls and empty text ignored)."""
    return F.hll_sketch_agg(col, lg_k)


def union_agg(col: str | Column) -> Column:
    """Aggregate: union of HLL sketches of one precision."""
    return F.hll_union_agg(col, False)


def estimate(col: str | Column) -> Column:
    """Rounded estimate of an HLL sketch, as BIGINT."""
    return F.hll_sketch_estimate(col)


def alpha(m: int) -> float:
    """Bias constant of the raw HyperLogLog estimate for ``m`` registers."""
    if m == 16:
        return 0.673
    if m == 32:
        return 0.697
    if m == 64:
        return 0.709
    return 0.7213 / (1 + 1.079 / m)


def register_hash(value: Column) -> Column:
    """60-bit hash of the value's UTF-8 text: the first 15 hex digits of its MD5."""
    return F.conv(F.substring(F.md5(value), 1, 15), 16, 10).cast("long")


def register_index(h: Column, lg_k: int) -> Column:
    return F.pmod(h, F.lit(1 << lg_k)).cast("int")


def register_rank(h: Column, lg_k: int) -> Column:
    """Position of the leftmost 1-bit in the ``60 - lg_k`` bits above the register bits."""
    w = F.shiftright(h, lg_k)
    top = HASH_BITS - lg_k + 1
    return F.when(w == 0, F.lit(top)).otherwise(F.lit(top) - F.length(F.bin(w))).cast("int")


def register_sketch_aggs(value: Column, lg_k: int = COARSE_LG_K) -> Column:
    """Aggregate: the register array of the group's non-empty values.

    One aggregation with one ``max`` per register, so partial aggregation
    keeps at most ``m`` integers per group per task before the shuffle.
    """
    m = 1 << lg_k
    usable = value.isNotNull() & (value != "")
    h = register_hash(value)
    idx = register_index(h, lg_k)
    rank = register_rank(h, lg_k)
    return F.array(*[F.coalesce(F.max(F.when(usable & (idx == i), rank)), F.lit(0)) for i in range(m)])


def merge_registers_agg(registers: Column, lg_k: int = COARSE_LG_K) -> Column:
    """Aggregate: register-wise maximum of register arrays."""
    m = 1 << lg_k
    return F.array(*[F.max(F.get(registers, i)) for i in range(m)])


def registers_estimate(registers: Column, lg_k: int = COARSE_LG_K) -> Column:
    """Rounded (half up) HyperLogLog estimate of a register array, as BIGINT."""
    m = 1 << lg_k
    inverse_sum = F.aggregate(registers, F.lit(0.0), lambda acc, r: acc + F.pow(F.lit(2.0), -r))
    raw = F.lit(alpha(m) * m * m) / inverse_sum
    zeros = F.size(F.filter(registers, lambda r: r == 0))
    corrected = F.when((raw <= F.lit(2.5 * m)) & (zeros > 0), F.lit(float(m)) * F.log(F.lit(float(m)) / zeros)).otherwise(raw)
    return F.floor(corrected + F.lit(0.5)).cast("long")
