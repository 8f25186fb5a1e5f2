"""Deposit reports: payable totals by partner, period and earning group.

Deposits arrive from two feeds (PAYM, PAYG). Identical twins within a feed
are re-deliveries and collapse; twins differing only in feed are distinct.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerpay.functions.periods import monthly_start, trailing_month_labels
from partnerpay.operators.dimensions import latest_partners, latest_periods
from partnerpay.operators.joins import number_invoice_lines
from partnerpay.sources import sinks
from partnerpay.sources.tables import Tables

DEFAULT_PERIOD = "April 2026 M"
DEFAULT_AS_OF = dt.date(2026, 5, 10)

# Earning codes and deposit names of the two pay-as-you-go commission
# reports (compared upper-cased, not trimmed).
ITU_EARNING_CODES = ("EC_IP_PAYG_REBATE", "EC_IP_PAYG_VOLUME")
ITU_DEPOSIT_NAMES = ("DR_MCAL_IP_PAYG_ITU_VOLUME_BONUS_CLAWBACK",
                     "DR_MCAL_IP_PAYG_ITU_VOLUME_BONUS_CLAWBACK_ANN_TRUEUP",
                     "DR_MCAL_IP_PAYG_ITU_TOTAL_REBATE")
NONITU_EARNING_CODES = ("EC_IP_PAYG_REBATE", "EC_IP_PAYG_VOLUME", "EC_PAYG_1ST_TOPUP", "EC_PAYG_REVSHARE")
NONITU_DEPOSIT_NAMES = ("DR_MCAL_IP_PAYG_NONITU_REBATE", "DR_MCAL_IP_PAYG_NONITU_REVSHARE",
                        "DR_MCAL_IP_PAYG_NONITU_TOPUP1", "DR_MCAL_IP_PAYG_NONITU_VOLUME_BONUS_CLAWBACK",
                        "DR_MCAL_IP_PAYG_NONITU_VOLUME_BONUS_CLAWBACK_ANN_TRUEUP")
COMMISSION_KINDS = {
    "itu": (ITU_EARNING_CODES, ITU_DEPOSIT_NAMES),
    "nonitu": (NONITU_EARNING_CODES, NONITU_DEPOSIT_NAMES),
}
# Deposit names start with this 11-character prefix; the rest is the payment type.
DEPOSIT_NAME_PREFIX_LEN = len("DR_MCAL_IP_")

COMMISSION_COLUMNS = ["period", "partner_id", "partner_name", "payment_type", "commission_amount"]


def distinct_deposits(deposits: DataFrame) -> DataFrame:
    """Both feeds stacked, identical rows (feed included) collapsed."""
    return deposits.distinct()


def deposit_invoice_numbering(deposits: DataFrame, period: str, feed: str = "PAYG") -> DataFrame:
    """Each deposit with its invoice total and the dense line number of its
    earning group within the invoice (partner × period)."""
    rows = deposits.where((F.col("feed") == feed) & (F.col("period") == period)).select(
        "partner_code", "period", "earning_groups", "deposit_amount")
    keys = ["partner_code", "period"]
    rows = number_invoice_lines(rows, keys, "deposit_amount", "earning_groups", "invoice_amount", "line_no")
    return rows.select("partner_code", "period", "earning_groups", "deposit_amount", "invoice_amount", "line_no")


def deposit_commission(deposits: DataFrame, participants: DataFrame, kind: str,
                       periods: Sequence[str]) -> DataFrame:
    """Pay-as-you-go commission by partner and payment type (``itu`` or
    ``nonitu``) for the given periods."""
    codes, names = COMMISSION_KINDS[kind]
    rows = deposits.where(
        (F.col("feed") == "PAYG") & F.col("period").isin(list(periods))
        & F.upper("earning_codes").isin(list(codes)) & F.upper("deposit_name").isin(list(names)))
    partners = latest_partners(participants).select("partner_code", "partner_name")
    rows = rows.join(partners, on="partner_code", how="left")
    rows = rows.withColumn("payment_type", F.expr(f"substr(deposit_name, {DEPOSIT_NAME_PREFIX_LEN + 1})"))
    out = rows.groupBy("period", "partner_code", "partner_name", "payment_type").agg(
        F.sum("deposit_amount").alias("commission_amount"))
    return out.select("period", F.col("partner_code").alias("partner_id"), "partner_name", "payment_type",
                      "commission_amount")


def volume_bonus_deposits(deposits: DataFrame, incentives: DataFrame, participants: DataFrame,
                          periods: DataFrame, anchor: str, feed: str = "PAYG") -> DataFrame:
    """Year-to-date deposits of one feed (PAYG by default) of partners
    holding a non-zero volume-adjustment incentive of that feed, flagged
    ``Volume Bonus``.

    Incentive holders are found with a semi join on partner, so each deposit
    counts once however many qualifying incentives the partner has.
    """
    anchor_month = monthly_start(F.lit(anchor))
    trimmed = F.trim("period")
    d = deposits.where((F.col("feed") == feed) & trimmed.endswith("M"))
    month = monthly_start(trimmed)
    d = d.where((month >= F.trunc(anchor_month, "year")) & (month <= anchor_month))
    holders = incentives.where(
        (F.col("feed") == feed) & F.upper("incentive_output_name").like("%VOLUME_ADJUSTMENT_BP%")
        & F.col("incentive_amount").isNotNull() & (F.col("incentive_amount") != 0)).select("partner_code")
    d = d.join(holders, on="partner_code", how="left_semi")
    partners = latest_partners(participants).select("partner_code", "partner_name")
    bounds = latest_periods(periods).select(
        F.col("name").alias("period"), "startdate", "enddate")
    d = d.join(partners, on="partner_code", how="inner").join(bounds, on="period", how="inner")
    return d.select(
        F.col("startdate").alias("period_start_date"),
        F.col("period").alias("transaction_month"),
        F.date_format(F.add_months("enddate", 1), "MMMM yyyy").alias("payment_month"),
        F.lit(feed).alias("bus_service_type"),
        F.col("ga1_line_type_desc").alias("lob"),
        "partner_code", "partner_name",
        F.col("deposit_amount").alias("volume_bonus"),
        F.col("deposit_amount").alias("total_payment"),
        F.lit("Volume Bonus").alias("vb_flag"),
    )


def write_period_report(spark: SparkSession, store: sinks.Store, table: str, rows: DataFrame,
                        period: str, period_col: str = "period") -> DataFrame:
    """Replace ``period`` in a period-partitioned report table; returns the
    period as stored."""
    name = store.create(table, rows.schema, partition_by=[period_col])
    sinks.replace_period(spark, name, rows, period, period_col)
    return spark.table(name).where(F.col(period_col) == period).select(*rows.columns)


def write_full_report(spark: SparkSession, store: sinks.Store, table: str, rows: DataFrame) -> DataFrame:
    """Full refresh of a reporting table; returns it as stored."""
    name = store.create(table, rows.schema)
    sinks.full_refresh(spark, name, rows)
    return spark.table(name).select(*rows.columns)


# Jobs over a data folder -------------------------------------------------

def run_deposits_both_feeds_distinct(spark: SparkSession, base: str) -> DataFrame:
    return distinct_deposits(Tables(spark, base).deposits)


def run_deposit_invoice_numbering(spark: SparkSession, base: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return deposit_invoice_numbering(Tables(spark, base).deposits, period)


def _commission_job(spark: SparkSession, base: str, kind: str, period: str) -> DataFrame:
    t = Tables(spark, base)
    rows = deposit_commission(t.deposits, t.participants, kind, [period])
    return write_period_report(spark, sinks.Store(spark), f"payg_{kind}_commission", rows, period)


def run_payg_itu_commission(spark: SparkSession, base: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return _commission_job(spark, base, "itu", period)


def run_payg_nonitu_commission(spark: SparkSession, base: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return _commission_job(spark, base, "nonitu", period)


def recent_commission(spark: SparkSession, base: str, kind: str, as_of: dt.date) -> DataFrame:
    """Six months of a commission report before ``as_of``'s month, as a full
    refresh of its reporting table."""
    t = Tables(spark, base)
    rows = deposit_commission(t.deposits, t.participants, kind, trailing_month_labels(as_of))
    return write_full_report(spark, sinks.Store(spark), f"recent_payg_{kind}_commission", rows)


def run_recent_payg_itu_commission(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return recent_commission(spark, base, "itu", as_of)


def run_recent_payg_nonitu_commission(spark: SparkSession, base: str,
                                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return recent_commission(spark, base, "nonitu", as_of)


def run_volume_bonus_deposits(spark: SparkSession, base: str, anchor: str = DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, base)
    return volume_bonus_deposits(t.deposits, t.incentives, t.participants, t.periods, anchor)


# Expected results as DuckDB SQL (tables as views under their names) ------

DEPOSITS_BOTH_FEEDS_DISTINCT_SQL = "select distinct * from deposits"

DEPOSIT_INVOICE_NUMBERING_SQL = """
select partner_code, period, earning_groups, deposit_amount,
       cast(sum(deposit_amount) over (partition by partner_code, period) as decimal(28,4)) as invoice_amount,
       cast(dense_rank() over (partition by partner_code, period order by earning_groups asc nulls first) as int)
         as line_no
from deposits where feed = 'PAYG' and period = 'April 2026 M'
"""

_LATEST_PARTNER_CTE = """
lp as (
  select 'IP_' || genericattribute12 as partner_code, lastname as partner_name, genericnumber1 as vat_rate
  from participants
  qualify row_number() over (partition by genericattribute12
          order by removedate desc nulls first, insert_ts desc, participantseq desc) = 1)
"""


def _commission_sql(codes: Sequence[str], names: Sequence[str], periods: Sequence[str]) -> str:
    code_list = ", ".join(f"'{c}'" for c in codes)
    name_list = ", ".join(f"'{n}'" for n in names)
    period_list = ", ".join(f"'{p}'" for p in periods)
    return f"""
with {_LATEST_PARTNER_CTE}
select d.period, d.partner_code as partner_id, lp.partner_name, substr(d.deposit_name, 12) as payment_type,
       cast(sum(d.deposit_amount) as decimal(28,4)) as commission_amount
from deposits d left join lp on lp.partner_code = d.partner_code
where d.feed = 'PAYG' and d.period in ({period_list})
  and upper(d.earning_codes) in ({code_list}) and upper(d.deposit_name) in ({name_list})
group by 1, 2, 3, 4
"""


PAYG_ITU_COMMISSION_SQL = _commission_sql(ITU_EARNING_CODES, ITU_DEPOSIT_NAMES, [DEFAULT_PERIOD])
PAYG_NONITU_COMMISSION_SQL = _commission_sql(NONITU_EARNING_CODES, NONITU_DEPOSIT_NAMES, [DEFAULT_PERIOD])
RECENT_PAYG_ITU_COMMISSION_SQL = _commission_sql(ITU_EARNING_CODES, ITU_DEPOSIT_NAMES,
                                                 trailing_month_labels(DEFAULT_AS_OF))

VOLUME_BONUS_DEPOSITS_SQL = f"""
with {_LATEST_PARTNER_CTE},
p as (
  select name, startdate, enddate from periods
  qualify row_number() over (partition by name order by removedate desc nulls first, periodseq desc) = 1),
d as (
  select *, try_strptime('1 ' || regexp_replace(trim(period), ' M$', ''), '%d %B %Y')::date as m
  from deposits where feed = 'PAYG' and trim(period) like '%M')
select p.startdate as period_start_date, d.period as transaction_month,
       strftime(p.enddate + interval 1 month, '%B %Y') as payment_month, 'PAYG' as bus_service_type,
       d.ga1_line_type_desc as lob, d.partner_code, lp.partner_name,
       d.deposit_amount as volume_bonus, d.deposit_amount as total_payment, 'Volume Bonus' as vb_flag
from d join lp on lp.partner_code = d.partner_code join p on p.name = d.period
where d.m between date '2026-01-01' and date '2026-04-01'
  and d.partner_code in (
    select partner_code from incentives
    where feed = 'PAYG' and upper(incentive_output_name) like '%VOLUME_ADJUSTMENT_BP%'
      and incentive_amount is not null and incentive_amount <> 0)
"""
