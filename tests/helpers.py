import math
from datetime import date, datetime, timezone


def norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows(values, places=6):
    return [tuple(norm(v, places) for v in r) for r in values]


def bag(values, places=6):
    return sorted(rows(values, places), key=lambda r: tuple((x is None, str(x)) for x in r))
