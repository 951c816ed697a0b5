"""Compare a Spark result with a DuckDB query, ignoring row order."""

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(sdf, duck, sql, tol=1e-6):
    cols = sdf.columns
    spark_rows = [tuple(_norm(r[c]) for c in cols) for r in sdf.collect()]
    dres = duck.execute(sql)
    dcols = [d[0] for d in dres.description]
    assert dcols == cols, (dcols, cols)
    duck_rows = [tuple(_norm(x) for x in r) for r in dres.fetchall()]
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    spark_rows.sort(key=_key)
    duck_rows.sort(key=_key)
    for s, d in zip(spark_rows, duck_rows):
        assert all(_close(a, b, tol) for a, b in zip(s, d)), (s, d)
