"""Period labels.

Monthly periods are labelled ``<English month> <yyyy> M`` (``April 2026 M``);
mid-month periods ``<MON><yy|yyyy><A-E>`` (``APR26D``, ``APR2026D``). The label
is kept as stored; these columns derive its parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# English month names in calendar order; the first three letters give the
# mid-month label's month.
MONTH_NAMES = ["JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE", "JULY", "AUGUST",
               "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER"]
MONTH_ABBR = [m[:3] for m in MONTH_NAMES]

MONTHLY_RE = "(?i)^(" + "|".join(MONTH_NAMES) + ") ([0-9]{4}) M$"
MIDMONTH_RE = "(?i)^(" + "|".join(MONTH_ABBR) + ")([0-9]{2}|[0-9]{4})([A-E])$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_monthly(label: Column | str) -> Column:
    return F.coalesce(_c(label).rlike(MONTHLY_RE), F.lit(False))


def is_midmonth(label: Column | str) -> Column:
    return F.coalesce(_c(label).rlike(MIDMONTH_RE), F.lit(False))


def parse_period(label: Column | str) -> Column:
    """``struct<kind, month_start, week, mon_yyyy, mm_yyyy, short_label>``.

    ``kind`` is ``monthly``, ``mid-month`` or null (quarters, years, junk);
    two-digit years are 20xx.
    """
    s = _c(label)
    monthly = is_monthly(s)
    mid = is_midmonth(s)
    month_names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    month_abbr = F.array(*[F.lit(m) for m in MONTH_ABBR])
    m_month = F.array_position(month_names, F.upper(F.regexp_extract(s, MONTHLY_RE, 1))).cast("int")
    m_year = F.regexp_extract(s, MONTHLY_RE, 2).cast("int")
    d_month = F.array_position(month_abbr, F.upper(F.regexp_extract(s, MIDMONTH_RE, 1))).cast("int")
    d_year_txt = F.regexp_extract(s, MIDMONTH_RE, 2)
    d_year = F.when(F.length(d_year_txt) == 2, F.lit(2000) + d_year_txt.cast("int")).otherwise(d_year_txt.cast("int"))
    month = F.when(monthly, m_month).when(mid, d_month)
    year = F.when(monthly, m_year).when(mid, d_year)
    week = F.when(mid, F.upper(F.regexp_extract(s, MIDMONTH_RE, 3)))
    mon = F.try_element_at(month_abbr, month)
    yyyy = F.lpad(year.cast("string"), 4, "0")
    return F.struct(
        F.when(monthly, F.lit("monthly")).when(mid, F.lit("mid-month")).alias("kind"),
        F.make_date(year, month, F.lit(1)).alias("month_start"),
        week.alias("week"),
        F.concat(mon, yyyy).alias("mon_yyyy"),
        F.concat(F.lpad(month.cast("string"), 2, "0"), yyyy).alias("mm_yyyy"),
        F.when(mid, F.concat(mon, F.substring(yyyy, 3, 2), week)).alias("short_label"),
    )


def monthly_start(label: Column | str) -> Column:
    """First day of the month of a monthly label, else null."""
    return F.when(is_monthly(label), parse_period(label)["month_start"])


def month_label(month_start: Column | str) -> Column:
    """``<English month> <yyyy> M`` of a date."""
    return F.concat(F.date_format(_c(month_start), "MMMM yyyy"), F.lit(" M"))


def month_label_of(day: dt.date) -> str:
    """Monthly label of a Python date (for parameters, not data)."""
    return f"{MONTH_NAMES[day.month - 1].capitalize()} {day.year} M"


def add_months(day: dt.date, k: int) -> dt.date:
    idx = day.year * 12 + day.month - 1 + k
    return dt.date(idx // 12, idx % 12 + 1, 1)


def trailing_month_labels(as_of: dt.date, n: int = 6) -> list[str]:
    """Monthly labels of the ``n`` months before ``as_of``'s month, newest first."""
    return [month_label_of(add_months(as_of, -k)) for k in range(1, n + 1)]


def year_to_date_months(as_of: dt.date) -> list[dt.date]:
    """Month starts from January of last month's year through last month
    (in January: the whole previous year)."""
    last = add_months(as_of, -1)
    return [dt.date(last.year, m, 1) for m in range(1, last.month + 1)]


def year_to_date_labels(anchor_label: str) -> list[str]:
    """Monthly labels from January through the anchor's month."""
    name, year, _ = anchor_label.split(" ")
    month = MONTH_NAMES.index(name.upper()) + 1
    return [month_label_of(dt.date(int(year), m, 1)) for m in range(1, month + 1)]


def month_frame(spark: SparkSession, months: list[dt.date]) -> DataFrame:
    """A small frame of month starts with their labels (parameters, not data)."""
    return spark.createDataFrame([(m,) for m in months], "month_start date").withColumn(
        "period_name", month_label("month_start"))
