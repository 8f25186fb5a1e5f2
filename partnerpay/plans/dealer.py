"""Dealer reports built on the enriched credit details.

``dealer_details`` joins each credit of the period to its sales
transaction, event type, line-of-business mapping, partner and period. The
statement, summary and contract reports all read it, so a period run writes
it once and the three reports read the stored table.

Join strategy: credits ⋈ sales is a shuffle join on the five-column
transaction key (both sides filtered to the period at the scan); event
types, the mapping, partners and periods are dimension tables broadcast
after a size check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerpay.functions.codes import code_in, norm, not_in_keep_null
from partnerpay.functions.periods import trailing_month_labels
from partnerpay.operators.buckets import CONTRACT_BUCKETS, STATEMENT_BUCKETS, SUMMARY_BUCKETS, bucket_flags
from partnerpay.operators.dimensions import latest_partners, lob_mapping, period_bounds
from partnerpay.operators.joins import SALE_KEY, credits_on_sale_key, once_delivered
from partnerpay.sources import sinks
from partnerpay.sources.tables import Tables

DEFAULT_PERIOD = "April 2026 M"
DEFAULT_AS_OF = dt.date(2026, 5, 10)

# Credit types never reported on dealer statements.
EXCLUDED_CREDIT_TYPES = ("CT_PAYG_ITU", "CT_PAYG_ITU_EXTRA", "CT_PAYG_NONITU_TOPUP1_AMOUNT")
# Adjustment credit types: their date is the compensation date (``adjustment_date``).
ADJUSTMENT_TYPES = ("CT_ADVANCE_BACK_ADJ", "CT_ADVANCE_ADJ", "CT_MANUAL_ADJ", "CT_MANUAL_ADJ_MBB",
                    "CT_MANUAL_ADJ_HBB", "CT_MANUAL_PAYMENT", "CT_VOLUME_ADJ", "CT_VOLUME_ADJ_BP",
                    "CT_VOLUME_ADJ_BP_MBB", "CT_VOLUME_ADJ_BP_HBB")
# Connection and disconnection events counted as +1 / -1 connections.
CONNECT_EVENTS = ("ET_CONN_UPFR", "ET_SMARTY_CONN")
DISCONNECT_EVENTS = ("ET_CONN_UPFR_BACK", "ET_SMARTY_DISC")
PAYG_ACTIVATION_EVENT = "ET_PAYG_NONITU"

# Columns the statement groups on (one transaction may give several rows,
# since the three routed dates are among them).
STATEMENT_KEYS = [
    "period_name", "period_start_date", "period_end_date", "business_type", "bus_service_type", "connection_id",
    "connection_dt", "disconnection_dt", "reason_code", "adjustment_date", "addon_date", "imei1", "imei2", "iccid",
    "lob", "event_type", "initial_msisdn", "portin_msisdn", "product_code", "product_desc", "source",
    "tariff_code", "tariff_desc", "addon_name", "ind_rep_addon_value", "first_name", "last_name",
    "sold_by_dealer_code", "partner_code", "partner_name", "order_id", "line_number", "subline_number",
    "contract_type", "commitment_type", "service_type", "adhoc_trans", "tenure", "payg_topup_dt", "txn_ref_no",
    "ban", "channel", "channel_full_name", "customer_status",
]


def dealer_details(credits: DataFrame, sales: DataFrame, event_types: DataFrame, classifiers: DataFrame,
                   participants: DataFrame, periods: DataFrame, period_names: Sequence[str],
                   as_of: dt.date) -> DataFrame:
    """One enriched row per credit of the periods, however often its sale was delivered.

    Inner joins to the sale, the event type and the mapping (unmapped credits
    drop); left joins to the credit's partner and the period's latest
    version (so credits are never repeated by old period versions).
    """
    c = credits.where(F.col("period").isin(list(period_names)))
    c = c.where(not_in_keep_null("ga1_event_description", ["VOLUME CNT"])
                & ~code_in("credit_type", EXCLUDED_CREDIT_TYPES))
    c = credits_on_sale_key(c.select(
        "order_id", "line", "subline", "event_type", "period", "feed", F.col("partner_code").alias("credit_partner_code"),
        "credit_type", "credit_name", F.col("compensation_date").alias("credit_compensation_date"),
        "credit_amount", "ga1_event_description", "gn1_cohort_id", "gn4_contract_active_duration_in_months",
        "gn6_paid_for_contract_duration"))
    s = sales.where(F.col("period").isin(list(period_names)))
    s = s.where(not_in_keep_null("data_source", ["LEGACY"]))
    joined = c.join(once_delivered(s), on=[*SALE_KEY, "feed"], how="inner").withColumns({"mapped_type": norm("credit_type"), "event": norm("event_type_id")})
    joined = joined.join(event_types.select(norm("eventtypeid").alias("event")), on="event", how="left_semi")
    mapping = lob_mapping(classifiers).select(
        norm("event_type").alias("event"), norm("credit_type").alias("mapped_type"),
        F.col("lob").alias("lob"), F.col("service_type").alias("bus_service_type"), "business_type",
        "business_event_type").dropDuplicates(["event", "mapped_type"])
    joined = joined.join(mapping, on=["event", "mapped_type"], how="inner")
    partners = latest_partners(participants).select(
        F.col("partner_code").alias("credit_partner_code"), "partner_name")
    joined = joined.join(partners, on="credit_partner_code", how="left")
    bounds = (period_bounds(periods).drop("period_end_exclusive")
                                .withColumnRenamed("period_name", "period"))
    joined = joined.join(bounds, on="period", how="left")

    ct = norm("credit_type")
    is_adjustment = ct.isin(list(ADJUSTMENT_TYPES))
    is_addon = ct.like("CT%ADDON%")
    event = norm("event_type_id")
    acquisition = norm("ga1_event_description") == "ACQUISITION"
    return joined.select(
        F.col("period").alias("period_name"), "period_start_date", "period_end_date",
        F.concat(F.col("order_id"), F.lit("/"), F.col("line_number").cast("string")).alias("connection_id"),
        F.when(~is_adjustment & ~is_addon, F.col("accounting_date")).alias("connection_dt"),
        F.col("generic_date_6").alias("disconnection_dt"),
        F.col("generic_attribute_5").alias("reason_code"),
        F.when(is_adjustment, F.col("compensation_date")).alias("adjustment_date"),
        F.when(is_addon, F.col("accounting_date")).alias("addon_date"),
        F.col("extended_attribute_4").alias("imei1"), F.col("extended_attribute_5").alias("imei2"),
        F.col("event_type_id").alias("event_type"),
        F.col("extended_attribute_6").alias("initial_msisdn"), F.col("extended_attribute_7").alias("portin_msisdn"),
        F.col("extended_attribute_8").alias("plan_description"),
        F.col("extended_attribute_9").alias("device_description"),
        F.col("extended_attribute_3").alias("iccid"),
        F.col("generic_attribute_9").alias("product_code"), F.col("generic_attribute_10").alias("product_desc"),
        F.col("generic_attribute_1").alias("tariff_code"), F.col("generic_attribute_2").alias("tariff_desc"),
        F.col("data_source").alias("source"),
        F.col("extended_attribute_10").alias("addon_name"),
        F.trim("extended_attribute_1").alias("first_name"), F.trim("extended_attribute_2").alias("last_name"),
        F.col("extended_attribute_12").alias("sold_by_dealer_code"),
        F.col("generic_attribute_20").alias("partner_code"),
        "partner_name", "credit_type", "credit_name",
        F.col("credit_compensation_date").alias("compensation_date"),
        "order_id", "line_number",
        F.col("generic_attribute_24").alias("commitment_type"),
        "bus_service_type", "channel",
        F.col("generic_attribute_23").alias("contract_type"),
        F.col("generic_boolean_5").alias("adhoc_trans"),
        F.col("generic_number_1").alias("tenure"),
        F.col("credit_amount").alias("credit_val"),
        F.col("value").alias("trx_val"),
        F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp").alias("modified_date"),
        "subline_number",
        F.when(event.isin(list(CONNECT_EVENTS)) & acquisition, 1)
         .when(event.isin(list(DISCONNECT_EVENTS)) & acquisition, -1)
         .when((event == PAYG_ACTIVATION_EVENT) & (F.col("line_number") == 1), 1)
         .otherwise(0).alias("connections"),
        "lob",
        F.weekofyear(F.lit(as_of)).alias("week_in_year"),
        F.col("extended_attribute_16").alias("triple_net"),
        F.col("generic_attribute_2").alias("ind_rep_tariff"),
        F.col("generic_number_4").alias("ind_rep_tariff_price"),
        F.col("generic_number_6").alias("ind_rep_addon_value"),
        F.col("discount_type").alias("ind_rep_discount_value"),
        F.col("extended_attribute_14").alias("ind_rep_mrc"),
        F.col("extended_attribute_15").alias("mrc_less_vat"),
        F.col("generic_attribute_15").alias("customer_type"),
        "comments", "business_type", "business_event_type",
        F.col("generic_attribute_22").alias("service_type"),
        F.when(event == PAYG_ACTIVATION_EVENT, F.col("compensation_date")).alias("payg_topup_dt"),
        F.col("generic_attribute_25").alias("txn_ref_no"),
        "accounting_date",
        F.col("bill_to_cust_id").alias("ban"),
        F.col("generic_attribute_11").alias("product_group"),
        F.col("generic_attribute_27").alias("channel_full_name"),
        F.col("generic_attribute_28").alias("customer_status"),
        F.col("gn4_contract_active_duration_in_months").alias("targeted_mrc"),
        F.col("gn1_cohort_id").alias("partner_margin"),
        F.col("gn6_paid_for_contract_duration").alias("device_cost_price"),
        "feed",
    )


def dealer_statement(details: DataFrame, period_names: Sequence[str], as_of: dt.date) -> DataFrame:
    """Credits of each transaction grouped on the statement columns and
    pivoted into fifteen bonus buckets (largest credit per bucket) plus the
    total payment."""
    rows = details.where(F.col("period_name").isin(list(period_names)))
    flags = bucket_flags(STATEMENT_BUCKETS, "credit_type")
    buckets = [F.max(F.when(flag, F.col("credit_val"))).alias(name) for name, flag in flags.items()]
    # A transaction belongs to one feed; credits of it may be labelled as different business events.
    out = rows.groupBy(*STATEMENT_KEYS).agg(
        F.min("business_event_type").alias("business_event_type"), F.min("feed").alias("feed"), *buckets,
        F.sum("credit_val").alias("total_payment"),
        F.max("connections").alias("connections"),
        F.max("comments").alias("comments"),
    )
    return out.withColumns({
        "addon_name": F.coalesce(F.col("addon_name"), F.col("ind_rep_addon_value").cast("string")),
        "is_posted": F.lit(0), "is_finalized": F.lit(0),
        "modified_date": F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp"),
    })


# Display labels of the dealer extract, in file order.
EXTRACT_COLUMNS = [
    ("period_name", "period_name"), ("partner_code", "partner_code"), ("partner_name", "partner_name"),
    ("service_type", "bus_service_type"), ("connection_id", "connection_id"),
    ("connection_date", "connection_dt"), ("disconnection_date", "disconnection_dt"),
    ("disconnection_reason", "reason_code"), ("adjustment_date", "adjustment_date"), ("addon_date", "addon_date"),
    ("imei1", "imei1"), ("imei2", "imei2"), ("prepay_topup_date", "payg_topup_dt"),
    ("prepay_topup_ref", "txn_ref_no"), ("event_type", "event_type"), ("iccid", "iccid"),
    ("initial_msisdn", "initial_msisdn"), ("portin_msisdn", "portin_msisdn"),
    ("device_product_code", "product_code"), ("device_product_name", "product_desc"), ("source", None),
    ("tariff_id", "tariff_code"), ("tariff_name", "tariff_desc"), ("tenure_months", "tenure"),
    ("addon_name", "addon_name"), ("first_name", "first_name"), ("last_name", "last_name"),
    ("sold_by_dealer_code", "sold_by_dealer_code"), ("comments", "comments"), ("connections", "connections"),
    ("total_payment", "total_payment"), ("tariff_bonus", None), ("device_bonus", "promotion_bonus"),
    ("addon_bonus", None), ("usim_refund", "usim_refund"), ("topup_bonus", "payg_topup_bonus"),
    ("revshare", "payg_revshare"), ("rebate", "payg_rebate"), ("advance_payment", "advance_payment_bonus"),
    ("miscellaneous", "miscellaneous"),
]
# Columns the pay-monthly extract leaves out.
PAYM_OMITTED = ("topup_bonus", "revshare", "rebate")
# Source label written on every extract line.
EXTRACT_SOURCE_LABEL = "PARTNERPAY"
EXCLUDED_SOURCES = ("Legacy", "Business Paid")


def _nz(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def dealer_extract(statement: DataFrame, feed: str, period: str) -> DataFrame:
    """Payable statement rows of one feed and period, in extract columns.

    Source is compared raw (a null source is not kept); the tariff and
    add-on bonuses add their buckets with nulls as 0.
    """
    rows = statement.where(
        ~F.col("source").isin(list(EXCLUDED_SOURCES))
        & (F.col("feed") == feed) & (F.col("period_name") == period)
        & (F.col("total_payment") != 0) & (F.col("is_posted") == 0))
    derived = {
        "source": F.lit(EXTRACT_SOURCE_LABEL),
        "tariff_bonus": _nz("tariff_bonus") + _nz("mrcsubsidy_bonus") + _nz("mrcshare_bonus"),
        "addon_bonus": _nz("addon_mrcshare_bonus") + _nz("addon_mrcsubs_bonus") + _nz("addon_bonus"),
    }
    cols = []
    for out, src in EXTRACT_COLUMNS:
        if feed == "PAYM" and out in PAYM_OMITTED:
            continue
        cols.append((derived[out] if src is None else F.col(src)).alias(out))
    return rows.select(*cols)


def display_label(column: str) -> str:
    """Header text of an extract column: upper case, words separated by spaces."""
    return column.replace("_", " ").upper()


SUMMARY_SUMMED = list(SUMMARY_BUCKETS)


def dealer_summary(details: DataFrame, period_names: Sequence[str]) -> DataFrame:
    """Quantity, ten bonus buckets and a subtotal per period, product,
    tariff, partner, commitment and service type, each also per unit.

    Per-unit values divide by the group's distinct transactions. Credits are
    first summed per transaction (map-side combined), then transactions are
    counted per group, so no distinct aggregate expands the rows.
    """
    rows = details.where(F.col("period_name").isin(list(period_names))
                         & (norm("source") != "LEGACY"))
    commitment = norm("commitment_type")
    rows = rows.withColumn("commitment_type", F.when(commitment == "NEW CONTRACT", "Connection")
                           .when(commitment == "UPGRADE", "Upgrades").otherwise(F.col("commitment_type")))
    keys = ["period_name", "product_code", "product_desc", "tariff_code", "tariff_desc", "partner_code",
            "partner_name", "commitment_type", "bus_service_type", "feed"]
    txn = ["order_id", "line_number", "subline_number", "event_type"]
    flags = bucket_flags(SUMMARY_BUCKETS, "credit_type")
    per_txn = rows.groupBy(*keys, *txn).agg(
        *[F.sum(F.when(flag, F.col("credit_val")).otherwise(F.lit(0))).alias(name) for name, flag in flags.items()],
        F.sum("credit_val").alias("subtotal"))
    summed = per_txn.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("quantity"),
        *[F.sum(c).alias(c) for c in [*SUMMARY_SUMMED, "subtotal"]])
    return summed.withColumns(
        {f"{c}_per_unit": F.try_divide(F.col(c), F.col("quantity")) for c in [*SUMMARY_SUMMED, "subtotal"]}
    ).withColumn("is_posted", F.lit(0))


# Subsidy uplift applied to the monthly charge net of subsidy.
SUBSIDY_UPLIFT = 1.09

CONTRACT_KEYS = [
    "period_name", "period_start_date", "period_end_date", "partner_code", "partner_name", "connection_id",
    "order_id", "line_number", "connection_dt", "event_type", "product_code", "product_desc", "tariff_code",
    "tariff_desc", "commitment_type", "contract_type", "service_type", "bus_service_type", "lob", "tenure",
    "ind_rep_tariff_price", "ind_rep_mrc", "mrc_less_vat", "triple_net", "initial_msisdn",
]


def contract_economics(details: DataFrame, period_names: Sequence[str]) -> DataFrame:
    """Subsidy, revenue share, commission and net monthly charge after
    subsidy per pay-monthly contract. All derived values are null when
    the contract term is null or 0."""
    rows = details.where(F.col("period_name").isin(list(period_names)) & (F.col("feed") == "PAYM")
                         & (norm("source") != "LEGACY"))
    flags = bucket_flags(CONTRACT_BUCKETS, "credit_type")
    out = rows.groupBy(*CONTRACT_KEYS).agg(
        *[F.max(F.when(flag, F.col("credit_val"))).alias(name) for name, flag in flags.items()])
    term_ok = F.col("tenure").isNotNull() & (F.col("tenure") != 0)
    subsidy = _nz("promo_subsidy") + _nz("tariff_subsidy") + _nz("addon_subsidy")
    share = _nz("tariff_mrc") + _nz("addon_mrc")
    mrc = F.trim("mrc_less_vat").try_cast("decimal(18,4)")
    indirect = mrc - F.lit(SUBSIDY_UPLIFT).cast("decimal(3,2)") * subsidy / F.col("tenure")
    return out.withColumns({
        "mrc_less_vat_amount": mrc,
        "subsidy": F.when(term_ok, subsidy),
        "revenue_share": F.when(term_ok, share),
        "commission": F.when(term_ok, subsidy + share),
        "indirect_nmrc": F.when(term_ok, F.round(indirect, 4)),
        "nmrc_inc_revshare": F.when(term_ok, F.round(indirect - share / F.col("tenure"), 4)),
    })


def dealer_summary_view(summary: DataFrame, feed: str, as_of: dt.date) -> DataFrame:
    """Six months of unposted summaries for one feed; the pay-as-you-go view
    keeps the top-up, revenue share and rebate columns."""
    rows = summary.where(F.col("period_name").isin(trailing_month_labels(as_of)) & (F.col("is_posted") == 0)
                         & (F.col("feed") == feed))
    drop = [] if feed == "PAYG" else [f"{c}{s}" for c in ("topup", "revshare", "rebate") for s in ("", "_per_unit")]
    return rows.drop(*drop)


CONTRACT_VIEW_COLUMNS = [
    "period_name", "period_start_date", "period_end_date", "partner_code", "partner_name", "connection_id",
    "order_id", "line_number", "connection_dt", "event_type", "product_code", "product_desc", "tariff_code",
    "tariff_desc", "commitment_type", "contract_type", "service_type", "tenure", "ind_rep_mrc",
    "mrc_less_vat_amount", "tariff_mrc", "promo_subsidy", "tariff_subsidy", "addon_mrc", "addon_subsidy",
    "subsidy", "commission", "indirect_nmrc", "nmrc_inc_revshare",
]


def contract_view(contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """Six months of contract economics in 29 columns."""
    return contracts.where(F.col("period_name").isin(trailing_month_labels(as_of))).select(*CONTRACT_VIEW_COLUMNS)


# Jobs over a data folder -------------------------------------------------

def details_for(t: Tables, period_names: Sequence[str], as_of: dt.date) -> DataFrame:
    return dealer_details(t.credits, t.sales_activity, t.event_types, t.classifiers, t.participants, t.periods,
                          period_names, as_of)


def stored_details(spark: SparkSession, store: sinks.Store, t: Tables, period_names: Sequence[str],
                   as_of: dt.date) -> DataFrame:
    """Write the details of the periods once (each period replaced) and read
    them back for the reports that share them."""
    rows = details_for(t, period_names, as_of)
    name = store.create("dealer_details", rows.schema, partition_by=["period_name"])
    sinks.replace_period_range(spark, name, rows, period_names, "period_name")
    return spark.table(name).select(*rows.columns)


def run_dealer_details(spark: SparkSession, base: str, period: str = DEFAULT_PERIOD,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return stored_details(spark, sinks.Store(spark), Tables(spark, base), [period], as_of)


def run_dealer_statement(spark: SparkSession, base: str, period: str = DEFAULT_PERIOD,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return dealer_statement(details_for(Tables(spark, base), [period], as_of), [period], as_of)


def run_dealer_summary(spark: SparkSession, base: str, period: str = DEFAULT_PERIOD,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return dealer_summary(details_for(Tables(spark, base), [period], as_of), [period])


def run_contract_economics(spark: SparkSession, base: str, period: str = DEFAULT_PERIOD,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return contract_economics(details_for(Tables(spark, base), [period], as_of), [period])


def run_dealer_summary_view(spark: SparkSession, base: str, feed: str = "PAYG",
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    months = trailing_month_labels(as_of)
    return dealer_summary_view(dealer_summary(details_for(Tables(spark, base), months, as_of), months), feed, as_of)


def run_contract_view(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    months = trailing_month_labels(as_of)
    return contract_view(contract_economics(details_for(Tables(spark, base), months, as_of), months), as_of)
