"""Reproducible pseudo-random draws keyed by an entity, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, seed: int = 42) -> Column:
    """First hexadecimal digit (0-f) of MD5 over the text '<seed>:<key>'."""
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 1)


def seeded_coin(key: Column, seed: int = 42) -> Column:
    """1 when the digit is 8 to f, else 0: a fair coin flip per key, as an int."""
    return F.when(md5_bucket(key, seed) >= F.lit("8"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def in_holdout(key: Column, seed: int = 42, digits: str = "01") -> Column:
    """True for keys whose first MD5 digit is one of `digits` (1/8 of keys for two digits)."""
    return md5_bucket(key, seed).isin(list(digits))
