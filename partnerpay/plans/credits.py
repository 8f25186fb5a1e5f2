"""Credit-level workloads: matching credits to sales, orphans, partner totals
and the summary bucket pivot.

One partner carries a large share of all credits, so every per-partner
total is a plain grouped aggregate: Spark combines each partition's rows
map-side before the shuffle, so the hot partner sends one partial row per
task, never all its credits to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerpay.functions.codes import norm
from partnerpay.operators.buckets import SUMMARY_BUCKETS, pivot_sum
from partnerpay.operators.dimensions import latest_periods
from partnerpay.operators.joins import (CREDIT_KEY, SALE_KEY, credits_on_sale_key,
                                        match_credits, unmatched)
from partnerpay.sources.tables import Tables

GROUP = ["partner_code", "period", "feed"]


def credit_sale_match(credits: DataFrame, sales: DataFrame) -> DataFrame:
    """Each credit paired with every delivery of its sales transaction."""
    c = credits.select(*CREDIT_KEY, "creditseq", "credit_type", "credit_amount", "partner_code")
    s = sales.select(*SALE_KEY, "feed", "data_source", "value",
                     F.col("generic_attribute_20").alias("sale_partner_code"))
    out = match_credits(c, s)
    return out.select(
        "creditseq", F.col("order_id"), F.col("line_number").alias("line"),
        F.col("subline_number").alias("subline"), F.col("event_type_id").alias("event_type"), "period",
        "credit_type", "credit_amount", "partner_code", "feed", "data_source", "value", "sale_partner_code")


def unmatched_sales(sales: DataFrame, credits: DataFrame) -> DataFrame:
    """Sales rows that earned no credit (repeats kept)."""
    s = sales.select(*SALE_KEY, "feed", "data_source", "value")
    return unmatched(s, credits_on_sale_key(credits.select(*CREDIT_KEY)), SALE_KEY)


def orphan_credits(credits: DataFrame, sales: DataFrame) -> DataFrame:
    """Credits whose sales transaction is missing."""
    c = credits_on_sale_key(credits.select("creditseq", *CREDIT_KEY, "partner_code", "credit_type", "credit_amount"))
    out = unmatched(c, sales.select(*SALE_KEY), SALE_KEY)
    return out.select("creditseq", "order_id", F.col("line_number").alias("line"),
                      F.col("subline_number").alias("subline"), F.col("event_type_id").alias("event_type"),
                      "period", "partner_code", "credit_type", "credit_amount")


def partner_period_credit_totals(credits: DataFrame) -> DataFrame:
    """Total, row count, clawback total and last compensation date per
    partner, period and feed (codes raw; a null partner is one group)."""
    clawback = norm("credit_type").endswith("_BACK")
    return credits.groupBy(*GROUP).agg(
        F.sum("credit_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("credit_rows"),
        F.sum(F.when(clawback, F.col("credit_amount")).otherwise(F.lit(0))).alias("clawback_amount"),
        F.max("compensation_date").alias("last_compensation_date"),
    )


def partner_credit_per_transaction(credits: DataFrame) -> DataFrame:
    """Average credit per distinct transaction of each partner group.

    Two aggregation levels instead of ``count(distinct …)``: credits are
    first summed per transaction (partial-aggregated map-side), then the
    transactions are counted per group — no expand of every row.
    """
    txn = credits.groupBy(*GROUP, *[c for c in CREDIT_KEY if c != "period"]).agg(
        F.sum("credit_amount").alias("txn_total"))
    out = txn.groupBy(*GROUP).agg(F.sum("txn_total").alias("total"),
                                  F.count(F.lit(1)).alias("transactions"))
    return out.withColumn("per_transaction", (F.col("total").cast("double") / F.col("transactions")))


def credit_buckets_by_partner(credits: DataFrame) -> DataFrame:
    """Summary-report bonus buckets per partner, period and feed, plus total."""
    return credits.groupBy(*GROUP).agg(
        *pivot_sum(SUMMARY_BUCKETS, "credit_type", "credit_amount"),
        F.sum("credit_amount").alias("total"),
    )


def credits_with_period_bounds(credits: DataFrame, periods: DataFrame) -> DataFrame:
    """Each credit with its period's start and inclusive end, from the
    latest version of the period (one version, so credits never repeat)."""
    p = latest_periods(periods).select(
        F.col("name").alias("period"), F.col("startdate").alias("period_start_date"),
        F.date_sub("enddate", 1).alias("period_end_date"))
    return credits.select("creditseq", "period").join(p, on="period", how="left").select(
        "creditseq", "period", "period_start_date", "period_end_date")


# Jobs over a data folder -------------------------------------------------

def run_credit_sale_match(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return credit_sale_match(t.credits, t.sales_activity)


def run_unmatched_sales(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return unmatched_sales(t.sales_activity, t.credits)


def run_orphan_credits(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orphan_credits(t.credits, t.sales_activity)


def run_partner_period_credit_totals(spark: SparkSession, base: str) -> DataFrame:
    return partner_period_credit_totals(Tables(spark, base).credits)


def run_partner_credit_per_transaction(spark: SparkSession, base: str) -> DataFrame:
    return partner_credit_per_transaction(Tables(spark, base).credits)


def run_credit_buckets_by_partner(spark: SparkSession, base: str) -> DataFrame:
    return credit_buckets_by_partner(Tables(spark, base).credits)


def run_credits_with_period_bounds(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return credits_with_period_bounds(t.credits, t.periods)


# Expected results as DuckDB SQL (tables as views under their names) ------

CREDIT_SALE_MATCH_SQL = """
select c.creditseq, c.order_id, c.line, c.subline, c.event_type, c.period, c.credit_type,
       c.credit_amount, c.partner_code, s.feed, s.data_source, s.value,
       s.generic_attribute_20 as sale_partner_code
from credits c
join sales_activity s
  on c.order_id = s.order_id and c.line = s.line_number and c.subline = s.subline_number
 and c.event_type = s.event_type_id and c.period = s.period
"""

UNMATCHED_SALES_SQL = """
select s.order_id, s.line_number, s.subline_number, s.event_type_id, s.period, s.feed, s.data_source, s.value
from sales_activity s
where not exists (
  select 1 from credits c
  where c.order_id = s.order_id and c.line = s.line_number and c.subline = s.subline_number
    and c.event_type = s.event_type_id and c.period = s.period)
"""

ORPHAN_CREDITS_SQL = """
select c.creditseq, c.order_id, c.line, c.subline, c.event_type, c.period, c.partner_code,
       c.credit_type, c.credit_amount
from credits c
where not exists (
  select 1 from sales_activity s
  where c.order_id = s.order_id and c.line = s.line_number and c.subline = s.subline_number
    and c.event_type = s.event_type_id and c.period = s.period)
"""

PARTNER_PERIOD_CREDIT_TOTALS_SQL = """
select partner_code, period, feed,
       cast(sum(credit_amount) as decimal(28,4)) as total_amount,
       count(*) as credit_rows,
       cast(sum(case when upper(trim(credit_type)) like '%\\_BACK' escape '\\' then credit_amount else 0 end)
            as decimal(28,4)) as clawback_amount,
       max(compensation_date) as last_compensation_date
from credits
group by partner_code, period, feed
"""

PARTNER_CREDIT_PER_TRANSACTION_SQL = """
with t as (
  select partner_code, period, feed, order_id, line, subline, event_type, sum(credit_amount) as amt
  from credits group by all)
select partner_code, period, feed, cast(sum(amt) as decimal(28,4)) as total, count(*) as transactions,
       cast(sum(amt) as double) / count(*) as per_transaction
from t group by partner_code, period, feed
"""

CREDIT_BUCKETS_BY_PARTNER_SQL = """
with c as (select *, upper(trim(credit_type)) as ct from credits)
select partner_code, period, feed,
  cast(sum(case when ct not like 'CT%ADDON%' and (ct like 'CT%TARIFF%' or ct like 'CT%MRCSHARE%'
       or ct like 'CT%SUBSIDY%' or ct like 'CT%RECURRING%' or ct like 'CT%MONTHLY_RENEWAL%')
       then credit_amount else 0 end) as decimal(28,4)) as tariff,
  cast(sum(case when ct like 'CT%DEVICE%' or ct like 'CT%HANDSET%'
       or ct in ('CT_OMRC_RENEWAL_CONNECTION', 'CT_OMRC_RENEWAL_CONNECTION_BACK')
       then credit_amount else 0 end) as decimal(28,4)) as promotion,
  cast(sum(case when ct like 'CT%ADDON%' then credit_amount else 0 end) as decimal(28,4)) as addon,
  cast(sum(case when ct in ('CT_ADVANCE_ADJ', 'CT_ADVANCE_BACK_ADJ') then credit_amount else 0 end)
       as decimal(28,4)) as advance,
  cast(sum(case when ct like 'CT%USIM%' then credit_amount else 0 end) as decimal(28,4)) as usim,
  cast(sum(case when ct like 'CT_MANUAL%' or ct like 'CT_VOLUME_ADJ_BP%' then credit_amount else 0 end)
       as decimal(28,4)) as misc,
  cast(sum(case when ct like 'CT_VOLUME_ADJ%' then credit_amount else 0 end) as decimal(28,4)) as volume,
  cast(sum(case when ct = 'CT_PAYG_NONITU_TOPUP1' then credit_amount else 0 end) as decimal(28,4)) as topup,
  cast(sum(case when ct = 'CT_PAYG_NONITU_REVSHARE' then credit_amount else 0 end) as decimal(28,4)) as revshare,
  cast(sum(case when ct in ('CT_PAYG_ITU_REBATE', 'CT_PAYG_ITU_ENHANCED_REBATE', 'CT_PAYG_NONITU_REBATE')
       then credit_amount else 0 end) as decimal(28,4)) as rebate,
  cast(sum(credit_amount) as decimal(28,4)) as total
from c group by partner_code, period, feed
"""

CREDITS_WITH_PERIOD_BOUNDS_SQL = """
with p as (
  select name, startdate, enddate from periods
  qualify row_number() over (partition by name order by removedate desc nulls first, periodseq desc) = 1)
select c.creditseq, c.period, p.startdate as period_start_date,
       cast(p.enddate - interval 1 day as date) as period_end_date
from credits c left join p on p.name = c.period
"""
