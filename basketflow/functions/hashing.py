"""Repeatable pseudo-random selection from key hashes.

Sampling by a hash of key and seed gives the same split on every run, on any
number of partitions, and can be reproduced outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_md5(key: Column | str, seed: int) -> Column:
    """MD5 hex of the text '<key>:<seed>'."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(k.cast("string"), F.lit(f":{seed}")))


def keyed_fraction(key: Column | str, seed: int) -> Column:
    """First 8 hex digits of keyed_md5 as an unsigned integer over 2^32, in [0, 1)."""
    head = F.substring(keyed_md5(key, seed), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2 ** 32))
