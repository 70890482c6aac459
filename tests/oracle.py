"""Compare a Spark result with DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "rides", "drivers", "passengers", "driver_licenses", "vehicles", "vehicle_assignments", "locations",
    "payment_methods", "promo_codes", "trips", "trip_cancellations", "api_captures",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)


def assert_same(df, con, sql):
    cols, want = sql_rows(con, sql)
    assert df.columns == cols
    got = rows(df)
    assert got == want, f"spark {len(got)} rows vs sql {len(want)} rows; first diff: {[g for g in got if g not in want][:3]} / {[w for w in want if w not in got][:3]}"
