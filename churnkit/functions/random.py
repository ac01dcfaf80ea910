"""Keyed pseudo-random numbers.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on a
different cluster gives different draws. These numbers depend only on a
seed, a tag naming the purpose, and row keys:

    u(seed, tag, keys) = (h + 0.5) / 2**32

where ``h`` is the integer value of the first eight hex digits of
``md5('<seed>:<tag>:<key1>:<key2>...')``. The same formula is easy to state
in SQL (DuckDB: ``('0x' || md5(...)[1:8])::BIGINT``), which lets tests
recompute a split or a draw independently.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(seed, tag: str, *keys) -> Column:
    """A uniform number in (0, 1) that is a pure function of seed, tag and keys."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [k.cast("string") if isinstance(k, Column) else F.lit(str(k)) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_POW_32)


def keyed_normal(seed, tag: str, *keys) -> Column:
    """A standard normal draw by Box-Muller from two keyed uniforms."""
    u1 = keyed_uniform(seed, tag + ":a", *keys)
    u2 = keyed_uniform(seed, tag + ":b", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_uniform_sql(seed, tag: str, *key_sql: str) -> str:
    """The same number as a DuckDB expression, for reference queries."""
    inner = " || ':' || ".join([f"'{seed}'", f"'{tag}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sql])
    return f"((CAST(('0x' || substr(md5({inner}), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0)"
