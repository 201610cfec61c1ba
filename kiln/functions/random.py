"""Seeded, partition-independent random draws as column expressions.

A draw is a pure function of ``(seed, id, draw number)``: the 64-bit xxhash of the
three, mapped to [0, 1). Rows therefore get the same values whatever the
partitioning, ordering or executor that computes them, and a lost task
recomputes exactly the same numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO53 = float(1 << 53)


def uniform(seed: int, id_col: Column, draw: Column | int = 0) -> Column:
    """Uniform in [0, 1)."""
    d = draw if isinstance(draw, Column) else F.lit(draw)
    h = F.xxhash64(F.lit(seed).cast("bigint"), id_col.cast("bigint"), d.cast("bigint"))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO53)


def uniform_open(seed: int, id_col: Column, draw: Column | int = 0) -> Column:
    """Uniform in (0, 1), safe under a logarithm."""
    d = draw if isinstance(draw, Column) else F.lit(draw)
    h = F.xxhash64(F.lit(seed).cast("bigint"), id_col.cast("bigint"), d.cast("bigint"))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(_TWO53)


def normal(seed: int, id_col: Column, draw: Column | int = 0) -> Column:
    """Standard normal by Box–Muller from two uniform draws (2·draw and 2·draw + 1)."""
    d = draw if isinstance(draw, Column) else F.lit(draw)
    u1 = uniform_open(seed, id_col, d * 2)
    u2 = uniform(seed, id_col, d * 2 + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def binomial(seed: int, id_col: Column, trials: int, p: float, draw_base: int = 0) -> Column:
    """Binomial(trials, p) as the number of ``trials`` Bernoulli draws below ``p``."""
    seq = F.sequence(F.lit(0), F.lit(trials - 1))
    return F.size(F.filter(seq, lambda t: uniform(seed, id_col, t + draw_base) < p))
