"""Incentive reports: monthly partner incentive totals with quarter- and
year-to-date running sums and the amounts of earlier months.

Incentives are summed to one row per feed × partner × month first; the
windows then run over at most a few dozen months per partner, so even the
largest partner's window partition stays small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerpay.functions.codes import norm
from partnerpay.functions.periods import is_monthly, monthly_start, trailing_month_labels
from partnerpay.operators.dimensions import latest_partners, period_bounds
from partnerpay.operators.joins import month_offsets, to_date_totals
from partnerpay.plans.deposits import write_full_report
from partnerpay.sources import sinks
from partnerpay.sources.tables import Tables

DEFAULT_PERIOD = "April 2026 M"
DEFAULT_AS_OF = dt.date(2026, 5, 10)

# Incentives that make up the proposed commission, as patterns of the name after its prefix.
LISTED_PREFIX = "I[NR]_MCAL_IP_"
LISTED_INCENTIVES = (
    "C[VMH]H[AU]_(ADDON_)?MRC(SHARE|SUBSIDY)COMMISSION", "CVH[AU]_HANDSETBONUS", "C[MH]H[AU]_DEVICEBONUS", "CMH[AU]_(DEVICE|RECURRING|TARIFF)",
    "CMS[AU]_(RECURRING|TARIFF)", "CVHA_USIM", "CVS[AU](_ADDON)?", "(MANUAL_ADJUSTMENT|VOLUME_ADJUSTMENT_BP)(_[MH]BB)?", "ADVANCE_ADJUSTMENT",
    "PAYG_ITU_TOTALREBATE", "PAYG_NONITU_(REBATE|REVSHARE|TOPUP1)",
)


def is_listed(name: str) -> Column:
    """Whether an incentive, compared trimmed and upper-cased, counts towards the proposed commission."""
    return norm(name).rlike(f"^{LISTED_PREFIX}({'|'.join(LISTED_INCENTIVES)})$")


# Percentage shown when the current month is zero.
ZERO_BASE_PERCENT = 9999.99


def incentive_to_date_totals(incentives: DataFrame) -> DataFrame:
    """Per feed, partner and monthly period: the month's total, QTD, YTD and
    the totals of exactly one, two and three months earlier."""
    rows = incentives.withColumn("month_start", monthly_start("period")).where(F.col("month_start").isNotNull())
    keys = ["feed", "partner_code"]
    monthly = rows.groupBy(*keys, "period", "month_start").agg(F.sum("incentive_amount").alias("month_amount"))
    out = to_date_totals(monthly, keys, "month_start", "month_amount")
    out = month_offsets(out, keys, "month_start", "month_amount")
    return out.select("feed", "partner_code", "period", "month_start", "month_amount", "qtd", "ytd",
                      "month_1", "month_2", "month_3")


def proposed_commission(incentives: DataFrame, participants: DataFrame, periods: DataFrame,
                        period_names: Sequence[str] | None = None) -> DataFrame:
    """Proposed commission per partner for the given monthly periods (all when None).

    Per feed, listed incentive rules are summed per partner and month; QTD
    and YTD run over those sums, while the earlier-month amounts take every
    rule of the month (one aggregate computes both sums). Months without a
    listed rule are dropped after the windows, the requested periods are
    kept and the feeds are added. Partners must resolve; a period without a
    version keeps its rows with null bounds.
    """
    rows = incentives.withColumn("month_start", monthly_start("period")).where(F.col("month_start").isNotNull())
    listed = F.coalesce(is_listed("incentive_name"), F.lit(False))
    keys = ["feed", "partner_code"]
    monthly = rows.groupBy(*keys, "period", "month_start").agg(
        F.sum(F.when(listed, F.col("incentive_amount"))).alias("current_month"),
        F.sum("incentive_amount").alias("all_rules"),
        F.max(listed.cast("int")).alias("has_listed"),
    )
    monthly = to_date_totals(monthly, keys, "month_start", "current_month")
    monthly = month_offsets(monthly, keys, "month_start", "all_rules")
    monthly = monthly.where("has_listed = 1")
    if period_names is not None:
        monthly = monthly.where(F.col("period").isin(list(period_names)))
    both = monthly.groupBy("partner_code", "period").agg(
        *[F.sum(c).cast("decimal(28,4)").alias(c) for c in ["current_month", "qtd", "ytd", "month_1", "month_2", "month_3"]])
    partners = latest_partners(participants).select("partner_code", "partner_name")
    bounds = period_bounds(periods).withColumnRenamed("period_name", "period")
    out = both.join(partners, on="partner_code", how="inner").join(bounds, on="period", how="left")
    return out.select(
        F.col("partner_name").alias("payeename"), "period_start_date", "period_end_date", F.col("period").alias("periodname"),
        "current_month", "qtd", "ytd", "month_1", "month_2", "month_3", F.col("partner_code").alias("participantid"),
        F.when(F.col("current_month") != 0, 1).otherwise(0).alias("inv_cnt"),
    )


def commission_variance(proposed: DataFrame) -> DataFrame:
    """Deviation and percentage change of the current month against each of
    the three prior months; ``9999.99`` when the current month is zero."""
    cols = {}
    for k in (1, 2, 3):
        dev = F.col("current_month") - F.col(f"month_{k}")
        cols[f"dev_{k}"] = dev
        cols[f"pct_{k}"] = F.when(F.col("current_month") == 0, F.lit(ZERO_BASE_PERCENT)).otherwise(
            F.round(F.try_divide(dev, F.col("current_month")) * 100, 2).cast("double"))
    return proposed.withColumns(cols)


# Jobs over a data folder -------------------------------------------------

def run_incentive_to_date_totals(spark: SparkSession, base: str) -> DataFrame:
    return incentive_to_date_totals(Tables(spark, base).incentives)


def run_proposed_commission(spark: SparkSession, base: str) -> DataFrame:
    """Build every month that has incentives and replace it in the report table."""
    t = Tables(spark, base)
    rows = proposed_commission(t.incentives, t.participants, t.periods)
    name = sinks.Store(spark).create("proposed_commission", rows.schema, partition_by=["periodname"])
    # One label for each month of incentives.
    months = [r["period"] for r in t.incentives.where(is_monthly("period")).select("period").distinct().collect()]
    sinks.replace_period_range(spark, name, rows, months, "periodname")
    return spark.table(name).select(*rows.columns)


def run_commission_variance(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    rows = commission_variance(proposed_commission(t.incentives, t.participants, t.periods,
                                                   trailing_month_labels(as_of)))
    return write_full_report(spark, sinks.Store(spark), "commission_variance", rows)


# Expected results as DuckDB SQL (tables as views under their names) ------

INCENTIVE_TO_DATE_TOTALS_SQL = """
with m as (
  select feed, partner_code, period,
         strptime('1 ' || regexp_extract(period, '^([A-Za-z]+) ([0-9]{4}) [Mm]$', 1) || ' ' ||
                  regexp_extract(period, '^([A-Za-z]+) ([0-9]{4}) [Mm]$', 2), '%d %B %Y')::date as month_start,
         incentive_amount
  from incentives
  where regexp_matches(period, '^(january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{4} m$', 'i')),
g as (
  select feed, partner_code, period, month_start, sum(incentive_amount) as month_amount
  from m group by all)
select g.feed, g.partner_code, g.period, g.month_start, cast(g.month_amount as decimal(28,4)) as month_amount,
  cast(sum(g.month_amount) over (partition by g.feed, g.partner_code, year(g.month_start), quarter(g.month_start)
       order by g.month_start) as decimal(38,4)) as qtd,
  cast(sum(g.month_amount) over (partition by g.feed, g.partner_code, year(g.month_start)
       order by g.month_start) as decimal(38,4)) as ytd,
  cast(m1.month_amount as decimal(28,4)) as month_1,
  cast(m2.month_amount as decimal(28,4)) as month_2,
  cast(m3.month_amount as decimal(28,4)) as month_3
from g
left join g m1 on m1.feed = g.feed and m1.partner_code is not distinct from g.partner_code
  and m1.month_start = g.month_start - interval 1 month
left join g m2 on m2.feed = g.feed and m2.partner_code is not distinct from g.partner_code
  and m2.month_start = g.month_start - interval 2 month
left join g m3 on m3.feed = g.feed and m3.partner_code is not distinct from g.partner_code
  and m3.month_start = g.month_start - interval 3 month
"""

PROPOSED_COMMISSION_SQL = f"""
with i as (
  select *, try_strptime('1 ' || regexp_replace(period, ' [Mm]$', ''), '%d %B %Y')::date as mon,
    coalesce(regexp_full_match(upper(trim(incentive_name)), '{LISTED_PREFIX}({"|".join(LISTED_INCENTIVES)})'), false) as listed
  from incentives where regexp_full_match(period, '[A-Za-z]+ [0-9]{{4}} [Mm]')),
k as (select distinct feed, partner_code, period, mon from i where listed),
f as (
  select k.*,
    sum(incentive_amount) filter (listed and i.mon = k.mon) as current_month,
    sum(incentive_amount) filter (listed and i.mon between date_trunc('quarter', k.mon) and k.mon) as qtd,
    sum(incentive_amount) filter (listed and i.mon between date_trunc('year', k.mon) and k.mon) as ytd,
    sum(incentive_amount) filter (i.mon = k.mon - interval 1 month) as month_1,
    sum(incentive_amount) filter (i.mon = k.mon - interval 2 month) as month_2,
    sum(incentive_amount) filter (i.mon = k.mon - interval 3 month) as month_3
  from k join i using (feed, partner_code) group by all),
t as (select partner_code, period, sum(current_month) as current_month, sum(qtd) as qtd, sum(ytd) as ytd,
        sum(month_1) as month_1, sum(month_2) as month_2, sum(month_3) as month_3 from f group by all),
partner as (select * from participants qualify row_number() over (partition by genericattribute12
  order by removedate desc nulls first, insert_ts desc, participantseq desc) = 1),
bounds as (select name, startdate, enddate from periods qualify row_number() over (partition by name order by removedate desc nulls first, periodseq desc) = 1)
select lastname as payeename, startdate as period_start_date, cast(enddate - interval 1 day as date) as period_end_date, period as periodname,
  current_month, qtd, ytd, month_1, month_2, month_3, partner_code as participantid, case when current_month <> 0 then 1 else 0 end as inv_cnt
from t join partner on partner_code = 'IP_' || genericattribute12 left join bounds on name = period
"""
