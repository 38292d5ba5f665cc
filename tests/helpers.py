"""Row normalisation and DuckDB access shared by the tests."""

import datetime
import glob
import math
import os

import duckdb


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) if abs(value) < 1e6 else float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df, ordered: bool = False):
    rows = [tuple(normalise(v) for v in r) for r in df.collect()]
    return rows if ordered else sorted(rows, key=_sort_key)


def duck_rows(folder: str, sql: str, ordered: bool = False):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = [tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()]
    return rows if ordered else sorted(rows, key=_sort_key)
