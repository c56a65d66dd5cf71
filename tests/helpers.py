import datetime as dt
import math


def naive_utc(v):
    """Aware datetimes as naive UTC; Spark returns naive UTC in a UTC session."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def close(a, b, rel=1e-9, abs_tol=1e-9):
    a, b = naive_utc(a), naive_utc(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_rows_match(actual: dict, expected: dict, columns):
    missing = set(expected) - set(actual)
    extra = set(actual) - set(expected)
    assert not missing, f"missing keys: {sorted(missing)[:5]}"
    assert not extra, f"extra keys: {sorted(extra)[:5]}"
    for key, exp in expected.items():
        got = actual[key]
        for c in columns:
            assert close(got[c], exp[c]), f"{key} {c}: {got[c]!r} != {exp[c]!r}"
