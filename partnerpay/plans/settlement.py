"""Checks on the money: what happened to every credit, what clawed-back
connections still owe, and whether commission, invoices and payments agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partnerpay.functions.codes import code_in, norm, not_in_keep_null
from partnerpay.operators.dimensions import lob_mapping
from partnerpay.operators.joins import SALE_KEY, credits_on_sale_key, once_delivered
from partnerpay.plans.dealer import EXCLUDED_CREDIT_TYPES
from partnerpay.plans.invoices import INVOICE_LINES_SQL, invoice_lines
from partnerpay.plans.payments import ap_payment_file, ap_payment_lines
from partnerpay.sources import sinks
from partnerpay.sources.tables import Tables

DEFAULT_PERIOD = "April 2026 M"
DEFAULT_RUN_DATE = dt.date(2026, 5, 10)
VALUED = dt.date(2026, 6, 30)
CONNECTION, CLAWBACK = "ET_CONN_UPFR", "ET_CONN_UPFR_BACK"


def clawback_recovery(sales: DataFrame, credits: DataFrame) -> DataFrame:
    """Every clawed-back connection with the commission paid on it, recovered and still owed, over all periods.

    Credits are summed before they meet the sales, so a sale delivered again
    changes no amount.
    """
    key = ["order_id", "line_number", "subline_number", "feed"]
    event = norm("event_type_id")
    date_of = lambda pick, code: pick(F.when(event == code, F.col("accounting_date")))
    connections = (sales.where(event.isin(CONNECTION, CLAWBACK)).groupBy(*key)
                   .agg(date_of(F.min, CONNECTION).alias("connection_date"), date_of(F.max, CLAWBACK).alias("clawback_date"),
                        F.bool_or(event == CONNECTION).alias("connected"), F.bool_or(event == CLAWBACK).alias("clawed_back"))
                   .where("clawed_back"))
    amount_of = lambda code: F.coalesce(F.sum(F.when(event == code, F.col("credit_amount"))), F.lit(0)).cast("decimal(28,4)")
    money = (credits_on_sale_key(credits).where(event.isin(CONNECTION, CLAWBACK)).groupBy(*key)
             .agg(amount_of(CONNECTION).alias("paid"), (-amount_of(CLAWBACK)).alias("recovered")))
    rows = connections.join(money, key, "left").withColumns({c: F.coalesce(c, F.lit(0)).cast("decimal(28,4)") for c in ("paid", "recovered")})
    outstanding = (F.col("paid") - F.col("recovered")).cast("decimal(29,4)")
    status = F.when(~F.col("connected"), "NO CONNECTION").when(outstanding > 0, "OPEN").otherwise("RECOVERED")
    return rows.select(*key, "connection_date", "clawback_date", "paid", "recovered", outstanding.alias("outstanding"), status.alias("status"))


def credit_reasons(credits: DataFrame, sales: DataFrame, event_types: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Every credit once, with the first ``reason`` why its period's dealer statement leaves it out; null if it counts."""
    delivered = once_delivered(sales).select(*SALE_KEY, "feed", norm("data_source").alias("sale_source"), F.lit(True).alias("sold"))
    events = event_types.select(norm("eventtypeid").alias("event"), F.lit(True).alias("known")).distinct()
    mapping = lob_mapping(classifiers).select(norm("event_type").alias("event"), norm("credit_type").alias("mapped_type"), F.lit(True).alias("mapped")).distinct()
    rows = (credits_on_sale_key(credits).join(delivered, [*SALE_KEY, "feed"], "left")
            .withColumns({"event": norm("event_type_id"), "mapped_type": norm("credit_type")})
            .join(events, "event", "left").join(mapping, ["event", "mapped_type"], "left"))
    reason = (F.when(F.col("sold").isNull(), "NO SALE").when(F.col("known").isNull(), "UNKNOWN EVENT")
              .when(norm("ga1_event_description") == "VOLUME CNT", "VOLUME COUNT").when(code_in("credit_type", EXCLUDED_CREDIT_TYPES), "EXCLUDED TYPE")
              .when(F.col("sale_source") == "LEGACY", "LEGACY SOURCE").when(F.col("mapped").isNull(), "UNMAPPED"))
    return rows.select("creditseq", "period", "feed", "partner_code", "credit_type", "credit_amount", reason.alias("reason"))


def settlement_reconciliation(counted: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Commission earned, invoiced and paid of each partner, with the difference between payment and invoice.

    ``counted``: the credits of the period's statement; ``lines``: its invoice
    lines; ``payments``: its payment file. Each source is summed by partner on
    its own, so no amount is repeated; amounts without a partner share one row.
    """
    sources = {"earned": (counted, "partner_code", "credit_amount"), "invoiced": (lines, "account_no", "value"), "paid": (payments, "partner_code", "line_amount")}
    summed = None
    for name, (rows, partner, amount) in sources.items():
        part = rows.groupBy(norm(partner).alias("partner_code")).agg(F.sum(amount).cast("decimal(28,4)").alias("amount")).withColumn("source", F.lit(name))
        summed = part if summed is None else summed.unionByName(part)
    amounts = [F.coalesce(F.max(F.when(F.col("source") == name, F.col("amount"))), F.lit(0)).cast("decimal(28,4)").alias(name) for name in sources]
    found = {name: F.bool_or(F.col("source") == name).alias(f"has_{name}") for name in ("invoiced", "paid")}
    difference = (F.col("paid") - F.col("invoiced")).cast("decimal(29,4)")
    status = (F.when(~F.col("has_invoiced") & ~F.col("has_paid"), "NOT SETTLED").when(~F.col("has_invoiced"), "NOT INVOICED")
              .when(~F.col("has_paid"), "NOT PAID").when(difference == 0, "MATCHED").otherwise("DIFFERENT"))
    return summed.groupBy("partner_code").agg(*amounts, *found.values()).select("partner_code", *sources, difference.alias("difference"), status.alias("status"))


def run_restatement_history(runs: DataFrame, credits: DataFrame, sales: DataFrame, event_types: DataFrame, classifiers: DataFrame) -> DataFrame:
    """What each period run counted from the data as it stood then, and why its total differs from the run before.

    A run sees credits and sales inserted by its time, and one load of event
    types: the latest by then, else the first. ``late_amount`` comes from
    credits inserted after the period's previous run, ``other_change`` from
    late sales and changed event types.

    A credit meets its period only once, however often that was run: it is
    placed in the order of the period's runs and summed there. Running totals
    over these sums give each run what it saw, so the work grows with the
    credits and the runs, not with their product.
    """
    runs = runs.select("run_id", "period_name", "run_timestamp").dropDuplicates(["run_id"])
    order = F.row_number().over(Window.partitionBy("period_name").orderBy("run_timestamp", "run_id")) - 1
    loads = event_types.select("insert_ts").distinct().withColumnRenamed("insert_ts", "load")
    by_then = F.max(F.when(F.col("load") <= F.col("run_timestamp"), F.col("load")))
    # Event types have a handful of loads.
    runs = (runs.withColumn("turn", order).join(F.broadcast(loads.agg(F.collect_list("load").alias("loads"))))
            .select("*", F.explode("loads").alias("load")).groupBy("run_id", "period_name", "run_timestamp", "turn")
            .agg(F.coalesce(by_then, F.min("load")).alias("event_load")).checkpoint())

    sold = sales.groupBy(*SALE_KEY, "feed").agg(F.min("insert_ts").alias("sold_ts"), F.max(norm("data_source")).alias("sale_source"))
    mapping = lob_mapping(classifiers).select(norm("event_type").alias("event"), norm("credit_type").alias("mapped_type")).distinct()
    # One row per period with the times of its runs, and the powers of two up to their number, greatest first.
    times = runs.groupBy(F.col("period_name").alias("period")).agg(F.sort_array(F.collect_list("run_timestamp")).alias("times"))
    times = times.withColumn("jumps", F.expr("transform(sequence(length(bin(size(times))) - 1, 0), k -> shiftleft(1, k))"))
    counted = (credits_on_sale_key(credits).where(not_in_keep_null("ga1_event_description", ["VOLUME CNT"]) & ~code_in("credit_type", EXCLUDED_CREDIT_TYPES))
               .join(F.broadcast(times.select("period")), "period", "left_semi").join(sold, [*SALE_KEY, "feed"]).where(not_in_keep_null("sale_source", ["LEGACY"]))
               .withColumns({"event": norm("event_type_id"), "mapped_type": norm("credit_type")}).join(mapping, ["event", "mapped_type"], "left_semi"))

    def runs_before(ts: Column) -> Column:
        """How many of the sorted ``times`` lie before ``ts``, by halving the range that is left."""
        return F.aggregate("jumps", F.lit(0), lambda at, jump: F.when(F.get("times", at + jump - 1) < ts, at + jump).otherwise(at))

    # The times join last, so that the credits are not shuffled with them.
    placed = counted.join(F.broadcast(times), "period").select(
        F.col("period").alias("period_name"), "event", "credit_amount", runs_before(F.greatest("insert_ts", "sold_ts")).alias("turn"), runs_before(F.col("insert_ts")).alias("inserted"))
    # Seen first by the run of this turn; late if inserted after the run before it.
    sums = placed.groupBy("period_name", "event", "turn").agg(
        F.count("*").alias("n"), F.sum("credit_amount").alias("amount"), F.sum(F.when(F.col("inserted") == F.col("turn"), F.col("credit_amount"))).alias("late"))
    known = event_types.select(F.col("insert_ts").alias("event_load"), norm("eventtypeid").alias("event")).where("event_load is not null").distinct()
    seen = sums.join(known, "event").groupBy("period_name", "event_load", "turn").agg(*[F.sum(c).alias(c) for c in ("n", "amount", "late")])
    turns = runs.select("run_id", "period_name", "event_load", "turn").unionByName(seen, allowMissingColumns=True)
    upto = Window.partitionBy("period_name", "event_load").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = upto.rangeBetween(Window.currentRow, Window.currentRow)
    totals = turns.select("run_id", F.sum("n").over(upto).alias("n"), F.sum("amount").over(upto).alias("total"), F.sum("late").over(own).alias("late")).where("run_id is not null")
    money = lambda c, digits=28: F.coalesce(c, F.lit(0)).cast(f"decimal({digits},4)")
    found = runs.join(totals, "run_id", "left").select("*", F.coalesce("n", F.lit(0)).alias("counted_credits"), money(F.col("total")).alias("total_payment"))
    change = (F.col("total_payment") - F.lag("total_payment").over(Window.partitionBy("period_name").orderBy("turn"))).cast("decimal(29,4)")
    late = F.when(F.col("turn") > 0, money(F.col("late")))
    return found.withColumns({"change": change, "late_amount": late}).select(
        "run_id", "period_name", "run_timestamp", "event_load", "counted_credits", "total_payment", "change", "late_amount",
        (F.col("change") - F.col("late_amount")).cast("decimal(30,4)").alias("other_change"))


def clawback_reserve(sales: DataFrame, credits: DataFrame, valued: dt.date) -> DataFrame:
    """The commission still to be clawed back from each month's connections, as of the month of ``valued``.

    The share of commission recovered at each age (months from connection to
    clawback) is taken from all months old enough to show it; a month's
    reserve is its commission times the shares of the ages it has yet to reach.
    """
    key, event = ["order_id", "line_number", "subline_number", "feed"], norm("event_type_id")
    last = valued.year * 12 + valued.month
    month = F.year("compensation_date") * 12 + F.month("compensation_date")
    month_of = lambda pick, code: pick(F.when(event == code, month))
    connected = (sales.where(event.isin(CONNECTION, CLAWBACK) & (month <= last)).groupBy(*key)
                 .agg(month_of(F.min, CONNECTION).alias("month"), month_of(F.max, CLAWBACK).alias("back")).where("month is not null"))
    amount_of = lambda code: F.coalesce(F.sum(F.when(event == code, F.col("credit_amount"))), F.lit(0))
    money = credits_on_sale_key(credits).where(event.isin(CONNECTION, CLAWBACK)).groupBy(*key).agg(amount_of(CONNECTION).alias("paid"), (-amount_of(CLAWBACK)).alias("recovered"))
    exact = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,4)")
    cells = (connected.join(money, key, "left").groupBy("month", F.greatest(F.col("back") - F.col("month"), F.lit(0)).alias("age"))
             .agg(F.count("*").alias("connections"), exact("paid").alias("paid"), exact(F.when(F.col("back").isNotNull(), F.col("recovered"))).alias("recovered"))).checkpoint()
    # From here on there is one row per calendar month. Month x is the last one old enough to show the age last - x.
    months = cells.groupBy("month").agg(F.sum("connections").alias("connections"), exact("paid").alias("paid"), exact("recovered").alias("recovered"))
    at_age = cells.where("age is not null").groupBy((F.lit(last) - F.col("age")).alias("month")).agg(F.sum("recovered").alias("at_age"))
    every = cells.agg(F.explode(F.sequence(F.min("month"), F.lit(last))).alias("month"))
    dense = every.join(months, "month", "left").join(at_age, "month", "left")
    upto = Window.orderBy("month")
    shown = F.sum(F.coalesce("paid", F.lit(0))).over(upto)
    rate = F.coalesce(F.when(shown != 0, F.col("at_age").cast("double") / shown.cast("double")), F.lit(0.0))
    to_come = F.coalesce(F.sum("rate").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return dense.withColumn("rate", rate).withColumn("reserve", F.col("paid").cast("double") * to_come).where("connections is not null").select(
        F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), ((F.col("month") - 1) % 12 + 1).cast("int"), F.lit(1)).alias("connection_month"),
        "connections", "paid", "recovered", "reserve")


# Jobs over a data folder -------------------------------------------------

def run_restatement(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return run_restatement_history(t.run_requests, t.credits, t.sales_activity, t.event_types, t.classifiers)


def run_clawback_reserve(spark: SparkSession, base: str, valued: dt.date = VALUED) -> DataFrame:
    t = Tables(spark, base)
    return clawback_reserve(t.sales_activity, t.credits, valued)


def run_clawback_recovery(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return clawback_recovery(t.sales_activity, t.credits)


def run_credit_completeness_audit(spark: SparkSession, base: str) -> DataFrame:
    """Judge all credits and keep those left out, with their reason, in the table ``credits_left_out``."""
    t = Tables(spark, base)
    store = sinks.Store(spark)
    rows = credit_reasons(t.credits, t.sales_activity, t.event_types, t.classifiers)
    judged = store.create("credit_reasons", rows.schema)
    sinks.full_refresh(spark, judged, rows)
    left_out = store.create("credits_left_out", rows.schema)
    sinks.full_refresh(spark, left_out, spark.table(judged).where("reason is not null"))
    return spark.table(judged)


def run_settlement_reconciliation(spark: SparkSession, base: str, period: str = DEFAULT_PERIOD, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    t = Tables(spark, base)
    in_period = lambda rows: rows.where(F.col("period") == period)
    counted = credit_reasons(in_period(t.credits), in_period(t.sales_activity), t.event_types, t.classifiers).where("reason is null")
    lines = invoice_lines(t.deposits, t.classifiers, t.participants, t.periods, period, run_date)
    payments = ap_payment_file(ap_payment_lines(t.deposits, t.classifiers, t.participants, t.periods, period, run_date), "")
    return settlement_reconciliation(counted, lines, payments)


# Expected results as DuckDB SQL (tables as views under their names) ------

CLAWBACK_RECOVERY_SQL = """
with s as (select *, upper(trim(event_type_id)) as ev from sales_activity),
b as (select order_id, line_number, subline_number, feed, max(accounting_date) as clawback_date
      from s where ev = 'ET_CONN_UPFR_BACK' group by all),
k as (select order_id, line_number, subline_number, feed, min(accounting_date) as connection_date, count(*) as n
      from s where ev = 'ET_CONN_UPFR' group by all),
c as (select order_id, line as line_number, subline as subline_number, feed,
        coalesce(sum(credit_amount) filter (upper(trim(event_type)) = 'ET_CONN_UPFR'), 0) as paid,
        -coalesce(sum(credit_amount) filter (upper(trim(event_type)) = 'ET_CONN_UPFR_BACK'), 0) as recovered
      from credits group by all)
select order_id, line_number, subline_number, feed, connection_date, clawback_date,
  coalesce(paid, 0) as paid, coalesce(recovered, 0) as recovered, coalesce(paid, 0) - coalesce(recovered, 0) as outstanding,
  case when n is null then 'NO CONNECTION' when coalesce(paid, 0) > coalesce(recovered, 0) then 'OPEN' else 'RECOVERED' end as status
from b left join k using (order_id, line_number, subline_number, feed) left join c using (order_id, line_number, subline_number, feed)
"""

CREDIT_COMPLETENESS_AUDIT_SQL = """
select creditseq, period, feed, partner_code, credit_type, credit_amount,
  case
    when not exists (select 1 from sales_activity s where s.order_id = c.order_id and s.line_number = c.line and s.subline_number = c.subline
                     and s.event_type_id = c.event_type and s.period = c.period and s.feed = c.feed) then 'NO SALE'
    when upper(trim(event_type)) not in (select upper(trim(eventtypeid)) from event_types) then 'UNKNOWN EVENT'
    when upper(trim(ga1_event_description)) = 'VOLUME CNT' then 'VOLUME COUNT'
    when upper(trim(credit_type)) in ('CT_PAYG_ITU', 'CT_PAYG_ITU_EXTRA', 'CT_PAYG_NONITU_TOPUP1_AMOUNT') then 'EXCLUDED TYPE'
    when exists (select 1 from sales_activity s where s.order_id = c.order_id and s.line_number = c.line and s.subline_number = c.subline
                 and s.event_type_id = c.event_type and s.period = c.period and s.feed = c.feed and upper(trim(s.data_source)) = 'LEGACY') then 'LEGACY SOURCE'
    when not exists (select 1 from classifiers m where upper(trim(m.tree_name)) = 'CREDIT MAPPINGS' and m.removedate = date '2200-01-01'
                     and upper(trim(m.name)) = upper(trim(c.credit_type)) and upper(trim(m.genericattribute1)) = upper(trim(c.event_type))) then 'UNMAPPED'
  end as reason
from credits c
"""

RUN_RESTATEMENT_SQL = """
with r as (select distinct run_id, period_name, run_timestamp from run_requests),
l as (select distinct insert_ts from event_types),
run as (select *, coalesce((select max(insert_ts) from l where insert_ts <= run_timestamp), (select min(insert_ts) from l)) as event_load,
          lag(run_timestamp) over (partition by period_name order by run_timestamp, run_id) as previous from r),
hit as (
  select run.run_id, run.previous, c.credit_amount, c.insert_ts from run join credits c on c.period = run.period_name and c.insert_ts <= run.run_timestamp
  where exists (select 1 from sales_activity s where s.order_id = c.order_id and s.line_number = c.line and s.subline_number = c.subline and s.event_type_id = c.event_type
                and s.period = c.period and s.feed = c.feed and s.insert_ts <= run.run_timestamp)
    and not exists (select 1 from sales_activity s where s.order_id = c.order_id and s.line_number = c.line and s.subline_number = c.subline and s.event_type_id = c.event_type
                    and s.period = c.period and s.feed = c.feed and upper(trim(s.data_source)) = 'LEGACY')
    and exists (select 1 from event_types e where e.insert_ts = run.event_load and upper(trim(e.eventtypeid)) = upper(trim(c.event_type)))
    and coalesce(upper(trim(c.ga1_event_description)), '') <> 'VOLUME CNT'
    and upper(trim(c.credit_type)) not in ('CT_PAYG_ITU', 'CT_PAYG_ITU_EXTRA', 'CT_PAYG_NONITU_TOPUP1_AMOUNT')
    and exists (select 1 from classifiers m where upper(trim(m.tree_name)) = 'CREDIT MAPPINGS' and m.removedate = date '2200-01-01'
                and upper(trim(m.name)) = upper(trim(c.credit_type)) and upper(trim(m.genericattribute1)) = upper(trim(c.event_type)))),
t as (select run_id, count(*) as n, sum(credit_amount) as total, sum(credit_amount) filter (insert_ts > previous) as late from hit group by run_id),
f as (select run.*, coalesce(n, 0) as counted_credits, coalesce(total, 0) as total_payment, case when previous is not null then coalesce(late, 0) end as late_amount from run left join t using (run_id)),
g as (select *, total_payment - lag(total_payment) over (partition by period_name order by run_timestamp, run_id) as change from f)
select run_id, period_name, run_timestamp, event_load, counted_credits, total_payment, change, late_amount, change - late_amount as other_change from g
"""

CLAWBACK_RESERVE_SQL = """
with s as (select *, upper(trim(event_type_id)) as ev, date_trunc('month', compensation_date)::date as mon from sales_activity where compensation_date < date '2026-07-01'),
k as (select order_id, line_number, subline_number, feed, min(mon) filter (ev = 'ET_CONN_UPFR') as m, max(mon) filter (ev = 'ET_CONN_UPFR_BACK') as b from s group by all having m is not null),
c as (select order_id, line as line_number, subline as subline_number, feed, coalesce(sum(credit_amount) filter (upper(trim(event_type)) = 'ET_CONN_UPFR'), 0) as paid,
        -coalesce(sum(credit_amount) filter (upper(trim(event_type)) = 'ET_CONN_UPFR_BACK'), 0) as recovered from credits group by all),
j as (select m, greatest(datediff('month', m, b), 0) as age, coalesce(paid, 0) as paid, case when b is null then 0 else coalesce(recovered, 0) end as recovered
      from k left join c using (order_id, line_number, subline_number, feed)),
a as (select cast(unnest(range(0, 600)) as int) as age),
rate as (select a.age, coalesce((select sum(recovered) from j where j.age = a.age)::double
           / nullif((select sum(paid) from j where datediff('month', j.m, date '2026-06-01') >= a.age), 0)::double, 0) as rate from a),
t as (select m, count(*) as connections, sum(paid) as paid, sum(recovered) as recovered from j group by m)
select m as connection_month, connections, paid, recovered,
  paid::double * coalesce((select sum(rate) from rate where rate.age > datediff('month', t.m, date '2026-06-01')), 0) as reserve from t
"""

SETTLEMENT_RECONCILIATION_SQL = f"""
with newest as (select * from participants qualify row_number() over (partition by genericattribute12
  order by removedate desc nulls first, insert_ts desc, participantseq desc) = 1),
coded as (select distinct genericattribute1 as g from classifiers where upper(trim(tree_name)) = 'GL STRINGS'),
payable as (
  select d.* from (select distinct * from deposits where period = '{DEFAULT_PERIOD}') d join newest on d.partner_code = 'IP_' || genericattribute12
  where genericattribute7 is null or earning_groups in (select g from coded)),
amounts as (
  select 'earned' as source, upper(trim(partner_code)) as partner_code, sum(credit_amount) as amount
  from ({CREDIT_COMPLETENESS_AUDIT_SQL}) where reason is null and period = '{DEFAULT_PERIOD}' group by all
  union all select 'invoiced', upper(trim(account_no)), sum(value) from ({INVOICE_LINES_SQL}) group by all
  union all select 'paid', upper(trim(partner_code)), sum(deposit_amount) from payable group by all),
t as (
  select partner_code, coalesce(sum(amount) filter (source = 'earned'), 0) as earned, coalesce(sum(amount) filter (source = 'invoiced'), 0) as invoiced,
    coalesce(sum(amount) filter (source = 'paid'), 0) as paid, bool_or(source = 'invoiced') as billed, bool_or(source = 'paid') as settled
  from amounts group by partner_code)
select partner_code, earned, invoiced, paid, paid - invoiced as difference,
  case when not billed and not settled then 'NOT SETTLED' when not billed then 'NOT INVOICED' when not settled then 'NOT PAID'
       when paid = invoiced then 'MATCHED' else 'DIFFERENT' end as status
from t
"""
