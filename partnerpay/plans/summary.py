"""Year-to-date commission summary per partner and line of business, and
the whole period-close run that produces every period report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerpay.functions.periods import month_label_of, monthly_start, year_to_date_labels, year_to_date_months
from partnerpay.plans import dealer, deposits as dep, exceptions, incentives, rebates
from partnerpay.plans.control import close_runs, create_run_ledger, next_run, queue_triggers
from partnerpay.plans.invoices import period_label_of_mail
from partnerpay.sources import sinks
from partnerpay.sources.tables import Tables

DEFAULT_PERIOD = "April 2026 M"
DEFAULT_AS_OF = dt.date(2026, 5, 10)

VIEW_COLUMNS = ["period_start_date", "transaction_month", "payment_month", "bus_service_type", "lob",
                "partner_code", "partner_name", "volume", "total_payment"]
# The statement's bonuses that the summary adds up.
BONUS_COLUMNS = ["tariff_bonus", "promotion_bonus", "mrcshare_bonus", "advance_payment_bonus", "usim_refund", "miscellaneous", "volume_bonus",
                 "tactical_bonus", "addon_bonus", "mrcsubsidy_bonus", "addon_mrcshare_bonus", "addon_mrcsubs_bonus"]
SUMMARY_COLUMNS = [*VIEW_COLUMNS, *BONUS_COLUMNS, "vb_flag"]


def lob_label(lob: Column, event: Column, disconnected: Column, reason: Column) -> Column:
    """``<lob> - <event>`` while connected (an ``Addon`` event becomes the
    acquisition or upgrade of its LOB); ``<lob> - Trueup`` for a disconnected
    true-up; the reason code for other disconnections; a null LOB gives the
    bare event."""
    addon_as = (F.when(lob.endswith("A"), F.lit("Acquisition")).when(lob.endswith("U"), F.lit("Upgrade"))
                .otherwise(event))
    connected_event = F.when(event == "Addon", addon_as).otherwise(event)
    connected = F.when(lob.isNull(), event).otherwise(F.concat(lob, F.lit(" - "), connected_event))
    trueup = F.when(lob.isNull(), event).otherwise(F.concat(lob, F.lit(" - Trueup")))
    return (F.when(~disconnected, connected)
            .when(event == "Trueup", trueup)
            .otherwise(reason))


def commission_summary(statement: DataFrame, volume_bonus: dict[str, DataFrame]) -> DataFrame:
    """Branch 1 sums the statement per feed, partner and LOB label in one pass
    (raw source not ``Legacy``/``Business Paid``), bonus by bonus, paid the month after;
    branch 2 adds each feed's volume-bonus deposits (paid two months after)."""
    rows = statement.where(~F.col("source").isin(list(dealer.EXCLUDED_SOURCES)) & F.col("feed").isin(list(volume_bonus)))
    rows = rows.withColumns({
        "lob_label": lob_label(F.col("lob"), F.col("business_event_type"), F.col("disconnection_dt").isNotNull(),
                               F.col("reason_code")),
        "payment_month": F.date_format(F.add_months("period_start_date", 1), "MMMM yyyy"),
    })
    branch1 = rows.groupBy("period_start_date", "period_name", "payment_month", "feed", "bus_service_type", "lob_label",
                           "partner_code", "partner_name").agg(
        F.count(F.lit(1)).alias("volume"), *[F.sum(c).cast("decimal(28,4)").alias(c) for c in ("total_payment", *BONUS_COLUMNS)])
    out = branch1.select(
        "period_start_date", F.col("period_name").alias("transaction_month"), "payment_month",
        F.col("feed").alias("bus_service_type"), F.col("lob_label").alias("lob"), "partner_code", "partner_name",
        "volume", "total_payment", *BONUS_COLUMNS, F.lit(None).cast("string").alias("vb_flag"))
    for feed, deposits in volume_bonus.items():
        out = out.unionByName(deposits.select(
            "period_start_date", "transaction_month", "payment_month", F.lit(feed).alias("bus_service_type"), "lob",
            "partner_code", "partner_name", F.lit(None).cast("bigint").alias("volume"),
            *[(F.col(c) if c in deposits.columns else F.lit(None)).cast("decimal(28,4)").alias(c) for c in ("total_payment", *BONUS_COLUMNS)], "vb_flag"))
    return out


def commission_summary_view(summary: DataFrame, as_of: dt.date) -> DataFrame:
    """Nine columns for the year to date as of last month (January: the
    whole previous year)."""
    months = [month_label_of(m) for m in year_to_date_months(as_of)]
    return summary.where(F.col("transaction_month").isin(months)).select(*VIEW_COLUMNS)


def volume_bonuses(t: Tables, anchor: str) -> dict[str, DataFrame]:
    """Each feed's volume-bonus deposits of the year up to the anchor month."""
    return {feed: dep.volume_bonus_deposits(t.deposits, t.incentives, t.participants, t.periods, anchor, feed) for feed in ("PAYG", "PAYM")}


def summary_for(spark: SparkSession, base: str, anchor: str, as_of: dt.date) -> DataFrame:
    """Both feeds' summaries from one pass of details and statement."""
    months = year_to_date_labels(anchor)
    statement = dealer.dealer_statement(dealer.details_for(Tables(spark, base), months, as_of), months, as_of)
    return commission_summary(statement, volume_bonuses(Tables(spark, base), anchor))


# Jobs over a data folder -------------------------------------------------

def run_commission_summary(spark: SparkSession, base: str, anchor: str = DEFAULT_PERIOD,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    store = sinks.Store(spark)
    rows = summary_for(spark, base, anchor, as_of)
    name = store.create("commission_summary", rows.withColumnRenamed("transaction_month", "period").schema,
                        partition_by=["period"])
    sinks.replace_period_range(spark, name, rows.withColumnRenamed("transaction_month", "period"),
                               year_to_date_labels(anchor))
    return spark.table(name).withColumnRenamed("period", "transaction_month").select(*SUMMARY_COLUMNS)


def run_commission_summary_view(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    last = [month_label_of(m) for m in year_to_date_months(as_of)][-1]
    rows = run_commission_summary(spark, base, last, as_of)
    return dep.write_full_report(spark, sinks.Store(spark), "commission_summary_view",
                                 commission_summary_view(rows, as_of))


def run_dealer_extract(spark: SparkSession, base: str, feed: str = "PAYG", period: str = DEFAULT_PERIOD,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Payable statement rows of the feed, written as a sequenced CSV."""
    from partnerpay.plans.control import create_sequence_tracker, take_sequences
    from partnerpay.functions.periods import parse_period

    store = sinks.Store(spark)
    statement = dealer.dealer_statement(dealer.details_for(Tables(spark, base), [period], as_of), [period], as_of)
    rows = dealer.dealer_extract(statement, feed, period)
    stored = dep.write_period_report(spark, store, f"dealer_extract_{feed.lower()}", rows, period, "period_name")
    tracker = create_sequence_tracker(store)
    request = spark.range(1).select(F.lit(f"{feed}_DEALER_EXTRACT_MMYYYY_<SEQ>.csv").alias("extract_name"),
                                    parse_period(F.lit(period))["mm_yyyy"].alias("extract_month"))
    file_name = take_sequences(spark, tracker, request, as_of).select("file_name").first()["file_name"]
    sinks.write_csv_extract(stored, {c: dealer.display_label(c) for c in stored.columns},
                            f"{store.location}/files/{file_name}")
    return stored


def run_period_close_run(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    """Whole period run: queue triggers, take the next one, stage and promote
    the reference tables, build the period's reports from that batch (dealer details once,
    then statement, summary, contract economics, extracts, exceptions,
    proposed commission, deposit commissions, rebates, top-up cohort,
    commission summary), refresh the reporting views and close the run.
    ``as_of`` is the run's date, by default the first day after the month.
    Returns one row per written table with its row count."""
    from partnerpay.plans.loads import pin_reference_tables

    t = Tables(spark, base)
    store = sinks.Store(spark)
    ledger = create_run_ledger(store)
    queue_triggers(spark, ledger, t.run_requests)
    run = next_run(spark.table(ledger)).first()
    if run is None:
        return spark.createDataFrame([], "report string, rows bigint")
    period = period_label_of_mail(F.lit(run["period_name"]))
    period, after = spark.range(1).select(period, F.add_months(monthly_start(period), 1)).first()
    as_of = as_of or after or DEFAULT_AS_OF
    t = pin_reference_tables(spark, store, t, f"{sinks.load_id(dt.datetime.combine(as_of, dt.time()))}_run{run['run_id']}")
    months = [period]
    details = dealer.stored_details(spark, store, t, months, as_of)
    reports = {
        "dealer_statement": dealer.dealer_statement(details, months, as_of),
        "dealer_summary": dealer.dealer_summary(details, months),
        "contract_economics": dealer.contract_economics(details, months),
        "pricebook_exceptions": exceptions.pricebook_exceptions(t.sales_activity, t.credits, t.pricebook,
                                                                t.event_types, t.participants, months),
        "proposed_commission": incentives.proposed_commission(t.incentives, t.participants, t.periods, months),
        "payg_itu_commission": dep.deposit_commission(t.deposits, t.participants, "itu", months),
        "payg_nonitu_commission": dep.deposit_commission(t.deposits, t.participants, "nonitu", months),
        "itu_rebate": rebates.itu_rebate(t.credits, t.sales_activity, months),
        "topup_cohort": rebates.topup_cohort(t.sales_activity, t.credits, t.periods, t.participants, months),
    }
    if after:  # a mid-month run has no monthly summary
        reports["commission_summary"] = commission_summary(reports["dealer_statement"], volume_bonuses(t, period))
    counts = []
    for name, rows in reports.items():
        period_col = next(c for c in ("period", "period_name", "periodname", "transaction_month") if c in rows.columns)
        stored = dep.write_period_report(spark, store, name, rows, period, period_col)
        counts.append(stored.select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")))
    statement = spark.table(store.name("dealer_statement"))
    for feed in ("PAYG", "PAYM"):
        extract = dep.write_period_report(spark, store, f"dealer_extract_{feed.lower()}",
                                          dealer.dealer_extract(statement, feed, period), period,
                                          "period_name")
        counts.append(extract.select(F.lit(f"dealer_extract_{feed.lower()}").alias("report"),
                                     F.count(F.lit(1)).alias("rows")))
    views = {
        "dealer_summary_view": dealer.dealer_summary_view(spark.table(store.name("dealer_summary")), "PAYG", as_of),
        "contract_view": dealer.contract_view(spark.table(store.name("contract_economics")), as_of),
        "exception_view": exceptions.exception_view(spark.table(store.name("pricebook_exceptions"))),
        "commission_variance": incentives.commission_variance(spark.table(store.name("proposed_commission"))),
        "rebate_margins": rebates.rebate_margins(spark.table(store.name("itu_rebate"))),
    }
    if after:
        views["commission_summary_view"] = commission_summary_view(spark.table(store.name("commission_summary")), as_of)
    for name, rows in views.items():
        stored = dep.write_full_report(spark, store, name, rows)
        counts.append(stored.select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")))
    close_runs(spark, ledger, spark.createDataFrame([(run["run_id"],)], "run_id bigint"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
