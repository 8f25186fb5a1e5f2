"""Comparison helpers for the tests."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["sales_activity", "credits", "deposits", "incentives", "pricebook", "participants", "periods",
          "event_types", "classifiers", "holiday_calendar", "approval_mails", "run_requests"]


def norm_value(v):
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 4))
    if isinstance(v, float):
        return ("n", "nan" if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def bag(rows):
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()
