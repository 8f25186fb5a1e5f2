"""Hand-computed cases for the business rules (small frames built here)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from partnerpay.functions.periods import parse_period, year_to_date_months
from partnerpay.operators.dimensions import latest_partners, live_partners
from partnerpay.plans import control, dealer, deposits, incentives, settlement
from partnerpay.sources import sinks
from partnerpay.sources.schemas import DDL
from partnerpay.sources.tables import Tables

DETAIL_DDL = ", ".join(
    [f"{c} string" for c in dealer.STATEMENT_KEYS if c not in ("line_number", "subline_number", "tenure")]
    + ["business_event_type string", "line_number int", "subline_number bigint", "tenure int", "feed string", "credit_type string",
       "credit_val decimal(18,4)", "connections int", "comments string", "mrc_less_vat string",
       "ind_rep_mrc string", "ind_rep_tariff_price string", "triple_net string"])


def details(spark, rows):
    base = {c.split(" ")[0]: None for c in DETAIL_DDL.split(", ")}
    full = [{**base, "period_name": "April 2026 M", "order_id": "o1", "line_number": 1, "subline_number": 1,
             "event_type": "ET_CONN_UPFR", "feed": "PAYM", "source": "Retail", "connections": 0, **r} for r in rows]
    return spark.createDataFrame(full, DETAIL_DDL).withColumn("ind_rep_addon_value", F.lit(None).cast("decimal(18,4)"))


def test_statement_keeps_largest_credit_per_bucket(spark):
    d = details(spark, [{"credit_type": "CT_CVHA_TARIFF", "credit_val": D(10)},
                        {"credit_type": "CT_CVHA_TARIFF", "credit_val": D(30)}])
    row = dealer.dealer_statement(d, ["April 2026 M"], dt.date(2026, 5, 10)).first()
    assert row["tariff_bonus"] == 30 and row["total_payment"] == 40
    assert row["promotion_bonus"] is None and row["volume_bonus"] is None


def test_volume_bp_counts_in_two_buckets(spark):
    d = details(spark, [{"credit_type": "CT_VOLUME_ADJ_BP", "credit_val": D(5)}])
    row = dealer.dealer_statement(d, ["April 2026 M"], dt.date(2026, 5, 10)).first()
    assert (row["miscellaneous"], row["volume_bonus"], row["total_payment"]) == (5, 5, 5)


def test_summary_divides_by_group_transactions(spark):
    d = details(spark, [{"credit_type": "CT_CVHA_TARIFF", "credit_val": D(10), "order_id": "o1"},
                        {"credit_type": "CT_CVHA_TARIFF", "credit_val": D(30), "order_id": "o2"},
                        {"credit_type": "CT_CVHA_DEVICE", "credit_val": D(8), "order_id": "o2"}])
    row = dealer.dealer_summary(d, ["April 2026 M"]).first()
    assert row["quantity"] == 2 and row["tariff_per_unit"] == 20 and row["promotion_per_unit"] == 4


def test_contract_economics(spark):
    rows = [{"credit_type": "CT_CVHA_DEVICE", "credit_val": D(120), "tenure": 24, "mrc_less_vat": " 30 "},
            {"credit_type": "CT_CVHA_TARIFF", "credit_val": D(48), "tenure": 24, "mrc_less_vat": " 30 "},
            {"credit_type": "CT_CVHA_TARIFF", "credit_val": D(48), "tenure": 0, "mrc_less_vat": "30",
             "order_id": "o2"}]
    out = {r["order_id"]: r for r in dealer.contract_economics(details(spark, rows), ["April 2026 M"]).collect()}
    assert out["o1"]["commission"] == 168
    assert out["o1"]["indirect_nmrc"] == D("24.55") and out["o1"]["nmrc_inc_revshare"] == D("22.55")
    assert out["o2"]["commission"] is None and out["o2"]["indirect_nmrc"] is None


def test_latest_version_keeps_expired_live_rows_drop_it(spark):
    p = spark.createDataFrame(
        [(1, "A", "a-old", dt.date(2020, 1, 1), dt.datetime(2020, 1, 1)),
         (2, "B", "b", dt.date(2200, 1, 1), dt.datetime(2020, 1, 1)),
         (3, "B", "b-null", None, dt.datetime(2019, 1, 1))],
        "participantseq bigint, genericattribute12 string, lastname string, removedate date, insert_ts timestamp"
    ).withColumns({"genericnumber1": F.lit(None).cast("decimal(9,6)"), "genericattribute7": F.lit(None)})
    latest = {r["partner_id"]: r["partner_name"] for r in latest_partners(p).collect()}
    assert latest == {"A": "a-old", "B": "b-null"}
    assert [r["partner_id"] for r in live_partners(p).collect()] == ["B"]


def test_promote_takes_table_wide_latest_batch(spark):
    h = spark.createDataFrame([("a", 1), ("b", 1), ("a", 2)], "k string, insert_ts int")
    assert sorted(r["k"] for r in sinks.promote_latest(h).collect()) == ["a"]


def test_empty_rerun_clears_only_its_period(spark):
    store = sinks.Store(spark)
    rows = spark.createDataFrame([("x", "April 2026 M"), ("y", "March 2026 M")], "v string, period string")
    t = store.create("t", rows.schema, partition_by=["period"])
    sinks.full_refresh(spark, t, rows)
    sinks.replace_period(spark, t, rows.limit(0), "April 2026 M")
    assert [(r["v"], r["period"]) for r in spark.table(t).collect()] == [("y", "March 2026 M")]


def test_retry_of_a_run_replaces_it(spark):
    store = sinks.Store(spark)
    rows = spark.createDataFrame([("a",)], "v string")
    t = store.create("ledger", "v string, run_no string", partition_by=["run_no"])
    for run in ("000001", "000002", "000002"):
        sinks.append_run(spark, t, rows, run)
    assert sorted(r["run_no"] for r in spark.table(t).collect()) == ["000001", "000002"]


def test_to_date_totals_and_exact_month_offsets(spark):
    inc = spark.createDataFrame([("January 2026 M", D(10)), ("February 2026 M", D(20)), ("April 2026 M", D(40))],
                                "period string, incentive_amount decimal(18,4)").withColumns(
        {"feed": F.lit("PAYM"), "partner_code": F.lit("IP_1")})
    april = incentives.incentive_to_date_totals(inc).where("period = 'April 2026 M'").first()
    assert (april["qtd"], april["ytd"], april["month_1"], april["month_2"], april["month_3"]) == (40, 70, None, 20, 10)


def test_variance_percentages(spark):
    p = spark.createDataFrame([(D(0), D(5)), (D(80), D(100))], "current_month decimal(28,4), month_1 decimal(28,4)")
    p = p.withColumns({"month_2": F.lit(None).cast("decimal(28,4)"), "month_3": F.lit(None).cast("decimal(28,4)")})
    assert sorted(r["pct_1"] for r in incentives.commission_variance(p).collect()) == [-25.0, 9999.99]


def test_invoice_numbering(spark):
    d = spark.createDataFrame([("IP_1", "April 2026 M", "PAYG", "A", D(10)), ("IP_1", "April 2026 M", "PAYG", "A", D(5)),
                               ("IP_1", "April 2026 M", "PAYG", "B", D(7))],
                              "partner_code string, period string, feed string, earning_groups string, "
                              "deposit_amount decimal(18,4)")
    out = sorted((r["earning_groups"], r["invoice_amount"], r["line_no"])
                 for r in deposits.deposit_invoice_numbering(d, "April 2026 M").collect())
    assert out == [("A", 22, 1), ("A", 22, 1), ("B", 22, 2)]


def test_year_to_date_in_january_is_previous_year():
    months = year_to_date_months(dt.date(1999, 1, 15))
    assert months[0] == dt.date(1998, 1, 1) and months[-1] == dt.date(1998, 12, 1) and len(months) == 12


def test_period_labels(spark):
    df = spark.createDataFrame([("April 2026 M",), ("APR26D",), ("APR2026D",), ("Q2 2026",)], "l string")
    out = {r["l"]: (r["p"]["month_start"], r["p"]["week"]) for r in df.select("l", parse_period("l").alias("p")).collect()}
    assert out["April 2026 M"] == (dt.date(2026, 4, 1), None)
    assert out["APR26D"] == out["APR2026D"] == (dt.date(2026, 4, 1), "D")
    assert out["Q2 2026"] == (None, None)


def test_sequences_continue_the_tracker(spark):
    tracker = spark.createDataFrame([("X_<SEQ>", "042026", 4)], control.SEQUENCE_TRACKER_DDL)
    req = spark.createDataFrame([("X_<SEQ>", "042026"), ("X_<SEQ>", "042026")], "extract_name string, extract_month string")
    assigned, nxt = control.assign_sequences(req, tracker, dt.date(2026, 5, 10))
    assert sorted(r["file_name"] for r in assigned.collect()) == ["X_0005", "X_0006"]
    assert nxt.first()["seq_num"] == 6


def test_next_run_number(spark):
    used = spark.createDataFrame([("000009",), ("x",), ("",)], "run_no string")
    assert control.next_run_number(used).first()["next_run_no"] == "000010"
    assert control.next_run_number(used.limit(0)).first()["next_run_no"] == "000001"


def test_next_business_time(spark):
    cal = spark.createDataFrame([(dt.date(2026, 1, 9), "N"), (dt.date(2026, 1, 10), "Y"), (dt.date(2026, 1, 11), "Y"),
                                 (dt.date(2026, 1, 12), "Y"), (dt.date(2026, 1, 13), "N")],
                                "cal_date date, holidayflag string")
    req = spark.createDataFrame([(1, dt.datetime(2026, 1, 9, 13, 29)), (2, dt.datetime(2026, 1, 9, 13, 30))],
                                "run_id bigint, run_timestamp timestamp")
    out = {r["run_id"]: (r["start_at"], r["deferred"]) for r in control.next_business_time(req, cal).collect()}
    assert out[1] == (dt.datetime(2026, 1, 9, 13, 29), False)
    assert out[2] == (dt.datetime(2026, 1, 13, 0, 1), True)


def test_invoice_kind_spellings(spark):
    df = spark.createDataFrame([("Mid-Monthly",), ("mid monthly",), ("MID_MONTHLY",), ("weekly",)], "t string")
    assert [r[0] for r in df.select(control.invoice_kind("t")).collect()] == ["MIDMONTHLY"] * 3 + ["WEEKLY"]


def test_tilde_escaping(spark):
    df = spark.createDataFrame([("a~b", None, "c")], "x string, y string, z string")
    assert sinks.delimited_lines(df, ["x", "y", "z"]).first()["line"] == "a\\~b~~c"


def test_conditional_update_sees_values_before_the_update(spark):
    store = sinks.Store(spark)
    rows = spark.createDataFrame([("f1", "N"), ("f2", "N"), ("f3", "Y")], "source_file string, processed string")
    t = store.create("inbox", rows.schema, partition_by=["source_file"])
    sinks.full_refresh(spark, t, rows)
    keys = spark.createDataFrame([("f1",), ("f3",)], "source_file string")
    for _ in range(2):
        sinks.update_matched(spark, t, keys, ["source_file"], {"processed": F.lit("Y")},
                             condition=F.col("processed") == "N")
    assert sorted(tuple(r) for r in spark.table(t).select("source_file", "processed").collect()) == [
        ("f1", "Y"), ("f2", "N"), ("f3", "Y")]


def test_proposed_commission_counts_listed_names_and_all_earlier_amounts(spark):
    rows = [("PAYM", "IP_1", "April 2026 M", " in_mcal_ip_cvsa ", D(10)), ("PAYG", "IP_1", "April 2026 M", "IR_MCAL_IP_PAYG_NONITU_TOPUP1", D(5)),
            ("PAYM", "IP_1", "April 2026 M", "IN_MCAL_IP_CVSA_OTHER", D(100)), ("PAYM", "IP_1", "March 2026 M", "IN_MCAL_IP_OTHER", D(7)), ("PAYM", "IP_1", "February 2026 M", "IN_MCAL_IP_CVSA", D(3))]
    inc = spark.createDataFrame(rows, "feed string, partner_code string, period string, incentive_name string, incentive_amount decimal(18,4)")
    partners = spark.createDataFrame([(1, "1", "One", dt.date(2200, 1, 1))], "participantseq bigint, genericattribute12 string, lastname string, removedate date").withColumns(
        {"insert_ts": F.current_timestamp(), "genericnumber1": F.lit(None).cast("decimal(9,6)"), "genericattribute7": F.lit(None)})
    found = {r["periodname"]: r for r in incentives.proposed_commission(inc, partners, spark.createDataFrame([], DDL["periods"])).collect()}
    assert set(found) == {"April 2026 M", "February 2026 M"}
    april = found["April 2026 M"]
    assert (april["current_month"], april["qtd"], april["ytd"], april["month_1"], april["month_2"], april["inv_cnt"]) == (15, 15, 18, 7, 3, 1)


def test_counted_credits_add_up_to_the_statement(spark, small):
    t = Tables(spark, small)
    details = dealer.dealer_details(t.credits, t.sales_activity, t.event_types, t.classifiers, t.participants, t.periods, ["April 2026 M"], dt.date(2026, 5, 10))
    total = dealer.dealer_statement(details, ["April 2026 M"], dt.date(2026, 5, 10)).agg(F.sum("total_payment")).first()[0]
    counted = settlement.credit_reasons(t.credits, t.sales_activity, t.event_types, t.classifiers).where("reason is null and period = 'April 2026 M'")
    assert total == counted.agg(F.sum("credit_amount")).first()[0]


def test_settlement_keeps_every_partner_and_amount(spark):
    counted = spark.createDataFrame([("IP_1", D(5)), ("ip_2 ", D(1)), (None, D(2))], "partner_code string, credit_amount decimal(18,4)")
    lines = spark.createDataFrame([("IP_1", D(4)), ("IP_1", D(6)), ("IP_3", D(1)), ("IP_4", None)], "account_no string, value decimal(28,4)")
    payments = spark.createDataFrame([("IP_1", D(10)), ("IP_4", D(3)), ("IP_5", D(8))], "partner_code string, line_amount decimal(28,4)")
    found = {r["partner_code"]: (r["earned"], r["difference"], r["status"]) for r in settlement.settlement_reconciliation(counted, lines, payments).collect()}
    assert found == {"IP_1": (5, 0, "MATCHED"), "IP_2": (1, 0, "NOT SETTLED"), None: (2, 0, "NOT SETTLED"), "IP_3": (0, -1, "NOT PAID"), "IP_4": (0, 3, "DIFFERENT"), "IP_5": (0, 8, "NOT INVOICED")}
