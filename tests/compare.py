"""Row comparison between Spark results and DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff_rows(left: list, right: list, limit: int = 5) -> list[str]:
    """Differences between two row lists, ignoring order; empty when equal."""
    lrows = sorted((tuple(normalise(v) for v in r) for r in left), key=sort_key)
    rrows = sorted((tuple(normalise(v) for v in r) for r in right), key=sort_key)
    problems = []
    if len(lrows) != len(rrows):
        problems.append(f"row counts differ: {len(lrows)} vs {len(rrows)}")
    for a, b in zip(lrows, rrows):
        if not same_value(a, b):
            problems.append(f"{a!r}\n   != {b!r}")
            if len(problems) >= limit:
                break
    return problems
