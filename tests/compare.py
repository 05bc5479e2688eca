"""Order-insensitive comparison of result rows with tolerance for floating-point noise."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    def k(x):
        if x is None:
            return (0, "", 0)
        if isinstance(x, float):
            return (1, "float", round(x, 6))
        return (1, str(type(x)), x)
    return tuple(k(x) for x in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, expected, columns, tol: float = 1e-6, tolerances: dict | None = None):
    """Rows are sequences in ``columns`` order; compares as multisets."""
    tolerances = tolerances or {}
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(g) == len(e), f"row counts differ: got {len(g)}, expected {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(columns, a, b):
            t = tolerances.get(c, tol)
            assert _close(x, y, t), f"row {i} column {c}: got {x!r}, expected {y!r}\n got row {a}\n exp row {b}"
