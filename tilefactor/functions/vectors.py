"""Column expressions over factor vectors stored as ``array<double>``.

Everything here is a built-in Spark expression; no Python is involved at execution
time. Products of vectors of a known length also run inside generated code.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0
# Longer vectors are summed in a loop: generated code must stay small.
MOST_TERMS = 64


def dot(a: Column, b: Column, k: int | None = None) -> Column:
    """Inner product of two equally long vectors, summed left to right.

    With their length ``k`` the sum is written out term by term, which gives the same
    result several times faster.
    """
    if k is not None and k <= MOST_TERMS:
        return reduce(add, (F.get(a, F.lit(f)) * F.get(b, F.lit(f)) for f in range(k)), F.lit(0.0))
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def all_finite(a: Column) -> Column:
    """True when no component is NaN or infinite (null for a null vector)."""
    return F.forall(a, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def md5_unit(text: Column) -> Column:
    """First 8 hex digits of the MD5 digest of ``text``, as a fraction of 2^32 in [0, 1)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def seeded_vector(seed: int, side: str, idx: Column, k: int) -> Column:
    """Repeatable start vector: component f is md5_unit('<seed>:<side>:<idx>:<f>').

    It depends only on the seed, the side ('W' users, 'H' titles), the dense index and
    the component, never on partitioning or row order.
    """
    prefix = F.concat(F.lit(f"{seed}:{side}:"), idx.cast("string"), F.lit(":"))
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda f: md5_unit(F.concat(prefix, f.cast("string"))))
