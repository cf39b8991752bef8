import datetime as dt
import math

import duckdb

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(root, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            raise AssertionError("naive timestamp in comparison")
        return ("ts", (v - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, float):
        return v
    return v


def as_utc(rows):
    """Converts Spark rows to tuples with instants as epoch seconds."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                v = v.astimezone(dt.timezone.utc)
            vals.append(v)
        out.append(tuple(vals))
    return out


def assert_same_rows(actual, expected, rel=1e-9):
    """Compares two row multisets, floats with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if math.isnan(u) and math.isnan(v):
                    continue
                assert abs(u - v) <= rel * max(1.0, abs(v)), (x, y)
            elif isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and abs(float(u) - float(v)) <= rel * max(1.0, abs(float(v))), (x, y)
            else:
                assert u == v, (x, y)


def spark_rows(df):
    """Collects a DataFrame; timestamps come back as aware UTC datetimes.

    PySpark returns timestamps as naive datetimes in the Python process's
    local time zone, which ``astimezone`` reads back correctly.
    """
    return as_utc(df.collect())


def duck_rows(con, sql):
    out = []
    for r in con.execute(sql).fetchall():
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc)
            vals.append(v)
        out.append(tuple(vals))
    return out
