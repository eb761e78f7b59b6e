"""Order-free comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return round(value, digits)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    return value


def normalize_rows(rows, digits: int = 5) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in tuple(r)) for r in rows)


def assert_same_rows(spark_rows, expected_rows, digits: int = 5):
    got = normalize_rows(spark_rows, digits)
    want = normalize_rows(expected_rows, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum((got - want).values())} unexpected, "
                             f"{sum((want - got).values())} missing; e.g. unexpected {extra}, "
                             f"missing {missing}")


def float32(x):
    """Round a Python float to the nearest float32, as Spark's FLOAT holds it."""
    import struct
    if x is None:
        return None
    return struct.unpack("f", struct.pack("f", x))[0]
