"""Order-insensitive comparison of query results."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

from walletsieve.sources.tables import SCHEMAS, table_path


def _norm(v, digits=9):
    if isinstance(v, bool) or v is None or isinstance(v, (str, int)):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.{digits}g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(values):
    return Counter(tuple(_norm(v) for v in row) for row in values)


def duck(folder: str, sql: str):
    """Run ``sql`` in DuckDB with every input table of ``folder`` as a view; returns (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    corpus = [name for name in ["documents"] if os.path.exists(table_path(folder, name))]
    for name in [*SCHEMAS, *corpus]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    assert list(cols) == spark_df.columns, (cols, spark_df.columns)
    got = rows_of([tuple(r) for r in spark_df.collect()])
    want = rows_of(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
