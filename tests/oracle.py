"""Helpers that compare a Spark job with its expected-result SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = ("paper_meta", "meta_feed", "api_responses", "paper_vectors", "topic_shares",
               "topic_words", "lexicon", "stop_words", "taxonomy")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (dt.datetime,)):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    return v


def rows_of_spark(df, places: int = 6):
    return [tuple(norm(x, places) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str, places: int = 6):
    return [tuple(norm(x, places) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, sql_rows):
    a, b = Counter(spark_rows), Counter(sql_rows)
    return list((a - b).elements()), list((b - a).elements())


def compare(spark, fn, sql: str, folder: str, places: int = 6):
    """(spark_only, sql_only, n_spark, n_sql) for one job over ``folder``."""
    s_rows = rows_of_spark(fn(spark, folder), places)
    q_rows = rows_of_sql(duck(folder), sql, places)
    only_s, only_q = diff(s_rows, q_rows)
    return only_s, only_q, len(s_rows), len(q_rows)
