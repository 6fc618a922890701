"""Order-insensitive comparison of Spark and DuckDB results."""

import math
from collections import Counter
from datetime import datetime, timezone


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    a = Counter(tuple(_norm(x) for x in r) for r in spark_rows)
    b = Counter(tuple(_norm(x) for x in r) for r in duck_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return False, f"spark only: {only_a}\nduckdb only: {only_b}"
