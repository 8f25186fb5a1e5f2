"""Reconciliations, idempotence, partition independence and plan shape."""

import datetime as dt

from pyspark.sql import functions as F

from partnerpay.functions.codes import norm
from partnerpay.plans import credits, dealer
from partnerpay.sources.tables import Tables

from helpers import bag

PERIOD = "April 2026 M"
AS_OF = dt.date(2026, 5, 10)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_statement_and_summary_reconcile_to_details(spark, small):
    details = dealer.details_for(Tables(spark, small), [PERIOD], AS_OF)
    statement = dealer.dealer_statement(details, [PERIOD], AS_OF)
    assert _total(statement, "total_payment") == _total(details, "credit_val")
    summary = dealer.dealer_summary(details, [PERIOD])
    kept = details.where(norm("source") != "LEGACY")
    assert _total(summary, "subtotal") == _total(kept, "credit_val")


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = bag(credits.run_credit_buckets_by_partner(spark, small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = bag(credits.run_credit_buckets_by_partner(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_details_plan_is_jvm_side_and_prunes_at_the_scan(spark, small):
    details = dealer.details_for(Tables(spark, small), [PERIOD], AS_OF)
    plan = _plan(details)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "PushedFilters: [IsNotNull(period), In(period" in plan or "EqualTo(period" in plan


def test_credit_totals_aggregate_partially_before_the_shuffle(spark, small):
    plan = _plan(credits.partner_period_credit_totals(Tables(spark, small).credits))
    assert plan.count("HashAggregate") >= 2


def test_details_count_each_credit_once_however_sales_arrive(spark, small):
    """Sales delivered twice and padded, lower-cased credit types change neither the rows nor the money."""
    t = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in ("credits", "sales_activity", "event_types", "classifiers", "participants", "periods")}

    def totals(credits, sales):
        d = dealer.dealer_details(credits, sales, t["event_types"], t["classifiers"], t["participants"], t["periods"], ["April 2026 M"], dt.date(2026, 5, 10))
        return d.agg(F.count("*"), F.sum("credit_val")).first()

    plain = totals(t["credits"], t["sales_activity"])
    padded = t["credits"].withColumn("credit_type", F.concat(F.lit(" "), F.lower("credit_type"), F.lit(" ")))
    assert plain[0] > 0
    assert totals(padded, t["sales_activity"].union(t["sales_activity"])) == plain
