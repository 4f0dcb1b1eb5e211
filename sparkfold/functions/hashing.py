"""Seeded hashes that make batching and splitting independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(*parts) -> Column:
    """Integer value of the first 8 hex digits of MD5 over the parts joined by colons.

    Plain Python values become literals, strings name columns only when wrapped
    in ``F.col``.  The result lies in [0, 2**32).
    """
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_fraction_below(h: Column, fraction: float) -> Column:
    """True when hash ``h`` falls in the lowest ``fraction`` of the 32-bit range."""
    return h < F.lit(float(fraction) * 4294967296.0)
