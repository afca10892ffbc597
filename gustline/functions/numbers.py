"""Exact decimal text of doubles.

``fixed_text`` prints a double with a fixed number of decimals, rounded from
the double's exact binary value with ties to even (as C's ``printf`` does),
without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def fixed_text(x: Column, decimals: int) -> Column:
    """``x`` printed with ``decimals`` digits after the point, rounded from its
    exact binary value, ties to even; ``nan``, ``inf`` and ``-inf`` spelled out.

    With ``a = |x|`` and ``q = 10**decimals``, the candidate ``f = floor(a*q)``
    is compared with the midpoint ``(2f+1)/(2q)`` exactly: ``a * 2**s`` is an
    integer for a large enough ``s``, so ``a <> (2f+1)/(2q)`` is decided by
    comparing the integers ``2q * a * 2**s`` and ``(2f+1) * 2**s``.
    """
    q = 10**decimals
    a = F.abs(x)
    f = F.floor(a * F.lit(float(q)))
    # Scale making a * 2**s an integer: one more bit than the mantissa needs.
    s = F.lit(53) - F.floor(F.log2(a)).cast("int")
    two_s = F.pow(F.lit(2.0), s.cast("double"))
    n = (a * two_s).cast("decimal(38,0)")
    lhs = n * F.lit(2 * q).cast("decimal(38,0)")
    rhs = (f.cast("decimal(38,0)") * 2 + 1) * two_s.cast("decimal(38,0)")
    fd = f.cast("decimal(38,0)")
    rounded = (
        F.when(lhs > rhs, fd + 1)
        .when(lhs < rhs, fd)
        .otherwise(F.when(fd % 2 == 0, fd).otherwise(fd + 1))
    )
    # Values too large to need rounding, or too small to reach half a unit.
    rounded = (
        F.when(a >= F.lit(2.0**52), F.floor(a * F.lit(float(q))).cast("decimal(38,0)"))
        .when(a < F.lit(0.5 / q), F.lit(0).cast("decimal(38,0)"))
        .otherwise(rounded)
    )
    units = rounded.cast("string")
    if decimals:
        # lpad cuts longer text, so pad only short values.
        padded = F.when(F.length(units) <= decimals, F.lpad(units, decimals + 1, "0")).otherwise(units)
        body = F.concat(
            F.substring(padded, F.lit(1), F.length(padded) - F.lit(decimals)),
            F.lit("."),
            F.right(padded, F.lit(decimals)),
        )
    else:
        body = units
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), body))
    )
