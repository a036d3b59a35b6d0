import math


def norm_value(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if hasattr(v, "asDict"):
        return tuple(norm_value(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    return v


def norm_rows(rows, digits=6):
    return sorted((tuple(norm_value(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(actual, expected, digits=6):
    a, e = norm_rows(actual, digits), norm_rows(expected, digits)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)} expected"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
