"""Comparing a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import inspect
import math
import os

import duckdb

TABLES = ("employee_records", "extract_lines", "column_specs", "model_configs", "runs",
          "run_params", "run_metrics", "prediction_log")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(job, spark, tables_dir: str):
    """The result of a job, failed gates included."""
    options = {"strict": False} if "strict" in inspect.signature(job).parameters else {}
    return job(spark, tables_dir, **options)


def _canon(v, digits: int):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        if v == 0:
            return ("f", "0")
        return ("f", f"{v:.{digits}g}")
    if isinstance(v, int):
        return ("f", f"{float(v):.{digits}g}")
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return ("m",) + tuple(sorted((str(k), _canon(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("l",) + tuple(_canon(x, digits) for x in v)
    return ("s", str(v))


def canonical_rows(rows, columns, digits: int = 8):
    return sorted(tuple(_canon(r[c], digits) for c in columns) for r in rows)


def assert_same(spark_df, con, sql: str, digits: int = 8, columns=None):
    """The Spark rows equal the SQL rows as multisets, numbers to ``digits`` significant digits."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = [dict(zip(names, r)) for r in res.fetchall()]
    columns = columns or spark_df.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    spark_rows = [r.asDict() for r in spark_df.collect()]
    a = canonical_rows(spark_rows, columns, digits)
    b = canonical_rows(duck_rows, columns, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark     {x}\n reference {y}"
