"""Helpers of the payroll tests: test folders, DuckDB and row comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

PAYROLL_TABLES = ("worker", "bonus", "title", "worker_upload", "bonus_upload", "title_upload",
                  "worker_change")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(path: str, sql: str, tables=PAYROLL_TABLES):
    import duckdb
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual, expected, label=""):
    a, e = Counter(actual), Counter(tuple(_norm(v) for v in r) for r in expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"{label}: {len(actual)} vs {len(expected)} rows; "
                             f"missing {missing}; unexpected {extra}")
