"""Payment runs, credit feeds, files and state tables. All partners and amounts are made up for the tests."""

import csv
import datetime as dt
import glob
import json
import re
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from partnerpay.operators.joins import number_invoice_lines
from partnerpay.plans import control, dealer, loads, settlement, summary
from partnerpay.sources import sinks
from partnerpay.sources.schemas import DDL
from partnerpay.sources.tables import Tables

LIVE, RUN_DATE = dt.date(2200, 1, 1), dt.date(2026, 5, 10)


def table(spark, name, rows):
    """A source table from rows that name only some columns."""
    columns = [c.strip().split(" ")[0] for c in spark.createDataFrame([], DDL[name]).columns]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], DDL[name])


def test_run_numbers_are_never_shared(spark):
    store = sinks.Store(spark)
    months = [f"month {i % 6}" for i in range(18)]
    with ThreadPoolExecutor(9) as pool:
        numbers = list(pool.map(lambda m: control.reserve_run_number(store, m), months))
    by_month = {m: {n for k, n in zip(months, numbers, strict=True) if k == m} for m in months}
    assert all(len(found) == 1 for found in by_month.values())
    assert len(set(numbers)) == 6 and min(numbers) == "000001"
    assert control.reserve_run_number(store, "later", after=40) == "000041"


def payment_lines(spark, period, amounts):
    rows = [(f"{p}100526", RUN_DATE, "V1", f"IP_{p}", "Name", "30", 1, f"text {g}", "4100", 1, D("0.2"), period, g, D(a), D("12.345")) for p, g, a in amounts]
    return spark.createDataFrame(rows, "invoice_no string, invoice_date date, vendor_ref string, partner_code string, partner_name string, payment_terms string, line_no int, description string, "
                                       "gl_string string, vat_code int, vat_rate decimal(9,6), period string, earning_groups string, deposit_amount decimal(18,4), invoice_amount decimal(28,4)")


def test_line_numbers_and_totals_of_an_invoice(spark):
    rows = [("p", "b", D(1)), ("p", "a", D(2)), ("p", "b", D(3)), ("p", None, D(4)), (None, "z", D(5)), ("q", "b", None)]
    found = number_invoice_lines(spark.createDataFrame(rows, "k string, g string, v decimal(18,4)"), ["k"], "v", "g", "total", "line").collect()
    assert sorted((str(r.k), str(r.g), r.total, r.line) for r in found if r.k != "q") == [("None", "z", 5, 1), ("p", "None", 10, 1), ("p", "a", 10, 2), ("p", "b", 10, 3), ("p", "b", 10, 3)]
    assert [(r.total, r.line) for r in found if r.k == "q"] == [(None, 1)]


def feed_tables(spark):
    sale = {"order_id": "o1", "line_number": 1, "subline_number": 1, "period": "April 2026 M", "feed": "PAYM", "data_source": "Retail", "compensation_date": dt.date(2026, 4, 3), "event_type_id": "ET_A"}
    sales = [sale, sale, {**sale, "order_id": "o2", "data_source": " legacy"}, {**sale, "order_id": "o3", "compensation_date": dt.date(2026, 5, 1)}, {**sale, "order_id": "o4", "event_type_id": "ET_Back"}]
    credit = {"order_id": "o1", "line": 1, "subline": 1, "event_type": "ET_A", "period": "April 2026 M", "feed": "PAYM", "partner_code": "ip_1 ", "credit_type": "ct_x", "credit_amount": D(5)}
    credits = [{**credit, "creditseq": 1}, {**credit, "creditseq": 2, "order_id": "o2"}, {**credit, "creditseq": 3, "order_id": "o3"}, {**credit, "creditseq": 4, "order_id": "o4", "event_type": "ET_Back", "credit_amount": D(-2)},
               {**credit, "creditseq": 5, "ga1_event_description": "volume cnt"}, {**credit, "creditseq": 6, "partner_code": "IP_2"}, {**credit, "creditseq": 7, "credit_type": "CT_OTHER"}]
    deposit = {"partner_code": "IP_1", "period": "April 2026 M", "feed": "PAYM", "deposit_amount": D(3)}
    deposits = [{**deposit, "earning_groups": "EG_B", "ga1_line_type_desc": "b"}, {**deposit, "earning_groups": "EG_A", "ga1_line_type_desc": "second"}, {**deposit, "earning_groups": "eg_a", "ga1_line_type_desc": "first"}]
    kinds = [{"tree_name": "CREDIT MAPPINGS", "name": "CT_X", "genericattribute1": "ET_A", "genericattribute3": g, "removedate": LIVE} for g in ("EG_A", "EG_B")]
    partner = {"participantseq": 1, "genericattribute12": "1", "lastname": "One", "removedate": LIVE, "genericattribute11": "AR1", "genericattribute9": "AP1", "genericattribute6": "GB1", "genericattribute7": "UK"}
    period = {"periodseq": 1, "name": "April 2026 M", "startdate": dt.date(2026, 4, 1), "enddate": dt.date(2026, 5, 1), "removedate": LIVE}
    return [table(spark, n, rows) for n, rows in (("deposits", deposits), ("credits", credits), ("sales_activity", sales), ("classifiers", kinds), ("participants", [partner]), ("periods", [period]))]


def test_extract_is_one_file_with_one_header(spark):
    rows = [(i, f'a "{i}", b' if i % 2 else " padded ", None) for i in range(50)]
    path = f"{sinks.Store(spark).location}/files/extract.csv"
    df = spark.createDataFrame(rows, "id int, name string, gone string").repartitionByRange(4, "id").sortWithinPartitions("id")
    for _ in range(2):
        assert sinks.write_csv_extract(df, {"id": "ID", "name": "FULL NAME, SHORT", "gone": "GONE"}, path)
    with open(path.removeprefix("file:"), newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["ID", "FULL NAME, SHORT", "GONE"], *[[str(i), name, ""] for i, name, _ in rows]]
    assert len(glob.glob(path.removeprefix("file:") + "*")) == 1
    assert not sinks.write_csv_extract(df.limit(0), {"id": "ID"}, path + ".none")


def test_reference_tables_stay_pinned_during_a_run(spark, small):
    store, source = sinks.Store(spark), Tables(spark, small)
    run = loads.pin_reference_tables(spark, store, source, "first")
    before = run.participants.count()
    assert before == source.participants.count() and run.credits.count() == source.credits.count()

    class Changed(Tables):
        def __getattr__(self, name):
            return super().__getattr__(name).limit(0)

    loads.pin_reference_tables(spark, store, Changed(spark, small), "second")
    assert run.participants.count() == before
    assert loads.promoted_tables(store, source).participants.count() == 0


def test_state_tables_keep_their_number_of_partitions(spark):
    name = sinks.create_state_table(sinks.Store(spark), "states", "id bigint, state string, insert_ts timestamp")
    rows = spark.range(1000).withColumn("state", F.lit("new"))
    for _ in range(2):
        sinks.insert_if_absent(spark, name, rows, ["id"], stamp=dt.datetime(2026, 1, 1))
    assert spark.table(name).count() == 1000 and spark.sql(f"show partitions {name}").count() <= sinks.STATE_BUCKETS
    files = lambda: {r.bucket: set(r.files) for r in spark.table(name).select("bucket", F.input_file_name().alias("file")).groupBy("bucket").agg(F.collect_set("file").alias("files")).collect()}
    before = files()
    sinks.update_matched(spark, name, spark.createDataFrame([(5,)], "id bigint"), ["id"], {"state": F.lit("done")})
    assert [r.id for r in spark.table(name).where("state = 'done'").collect()] == [5] and spark.table(name).count() == 1000
    assert sum(before[b] != f for b, f in files().items()) == 1


def test_invoice_kinds_follow_one_rule(spark):
    kinds = ["Monthly", "mid-monthly", "MID_MONTHLY", "MONTHLY2", "", None]
    df = spark.createDataFrame(list(enumerate(kinds)), "run_id bigint, period_type string")
    valid = {r.run_id: r.valid for r in control.invoice_kind_check(df).collect()}
    for i, kind in enumerate(kinds):
        if valid[i]:
            control.require_valid_kind(kind)
        else:
            with pytest.raises(ValueError, match="kind"):
                control.require_valid_kind(kind)


def test_old_mapping_snapshots_go(spark):
    rows = spark.createDataFrame([("a",)], "code string")
    history = sinks.Store(spark).create("history", "code string, snapshot_date date", partition_by=["snapshot_date"])
    for day in (dt.date(2025, 12, 9), dt.date(2025, 12, 10), dt.date(2026, 5, 10), dt.date(2026, 5, 10)):
        sinks.daily_snapshot(spark, history, rows, day)
    assert sorted(r.snapshot_date for r in spark.table(history).collect()) == [dt.date(2025, 12, 10), dt.date(2026, 5, 10)]


def test_summary_adds_up_each_bonus(spark):
    row = {"period_start_date": dt.date(2026, 4, 1), "period_name": "April 2026 M", "feed": "PAYG", "bus_service_type": "PAYG", "lob": "LOBA", "business_event_type": "Addon", "disconnection_dt": None,
           "reason_code": None, "partner_code": "IP_1", "partner_name": "One", "source": "Retail", "total_payment": D(5), **{c: D(i) for i, c in enumerate(summary.BONUS_COLUMNS)}}
    kinds = {"period_start_date": "date", "disconnection_dt": "date"}
    schema = ", ".join(f"{c} {kinds.get(c, 'decimal(18,4)' if isinstance(v, D) else 'string')}" for c, v in row.items())
    statement = spark.createDataFrame([tuple(row.values()), tuple(row.values()), tuple({**row, "source": "Legacy"}.values())], schema)
    bonus = spark.createDataFrame([(dt.date(2026, 4, 1), "April 2026 M", "June 2026", "text", "IP_1", "One", D(9), D(9), "Volume Bonus")],
                                  "period_start_date date, transaction_month string, payment_month string, lob string, partner_code string, partner_name string, volume_bonus decimal(18,4), total_payment decimal(18,4), vb_flag string")
    found = {r.vb_flag: r for r in summary.commission_summary(statement, {"PAYG": bonus}).collect()}
    assert found[None].lob == "LOBA - Acquisition" and (found[None].volume, found[None].total_payment, found[None].payment_month) == (2, 10, "May 2026")
    assert [found[None][c] for c in summary.BONUS_COLUMNS] == [2 * i for i in range(12)]
    assert (found["Volume Bonus"].volume_bonus, found["Volume Bonus"].total_payment, found["Volume Bonus"].tariff_bonus) == (9, 9, None)


def test_restated_runs_tell_late_credits_from_other_changes(spark):
    day = lambda n: dt.datetime(2026, 5, n)
    deposits, credits, sales, kinds, *_ = feed_tables(spark)
    runs = spark.createDataFrame([(1, "April 2026 M", day(5)), (2, "April 2026 M", day(10)), (2, "April 2026 M", day(10)), (3, "May 2026 M", day(20))], "run_id bigint, period_name string, run_timestamp timestamp")
    credits = credits.where("creditseq in (1, 3)").withColumn("insert_ts", F.when(F.col("creditseq") == 1, F.lit(day(1))).otherwise(F.lit(day(7))))
    credits = credits.unionByName(credits.where("creditseq = 1").withColumns({"creditseq": F.lit(9).cast("bigint"), "event_type": F.lit("ET_NEW")}))
    sales = sales.withColumn("insert_ts", F.lit(day(1)))
    sales = sales.unionByName(sales.where("order_id = 'o1'").withColumn("event_type_id", F.lit("ET_NEW")))
    kinds = kinds.unionByName(kinds.withColumn("genericattribute1", F.lit("ET_NEW")))
    events = spark.createDataFrame([("ET_A", day(2)), ("ET_A", day(8)), ("ET_NEW", day(8))], "eventtypeid string, insert_ts timestamp")
    found = {r.run_id: tuple(r)[3:] for r in settlement.run_restatement_history(runs, credits, sales, events, kinds).collect()}
    assert found == {1: (day(2), 1, 5, None, None, None), 2: (day(8), 3, 15, 10, 5, 5), 3: (day(8), 0, 0, None, None, None)}


def test_many_runs_of_a_period_add_up_and_stay_out_of_the_shuffle(spark):
    hour = lambda n: dt.datetime(2026, 5, 1) + dt.timedelta(hours=n)
    _, credits, sales, kinds, *_ = feed_tables(spark)
    runs = spark.createDataFrame([(i, "April 2026 M", hour(2 * i)) for i in range(37)], "run_id bigint, period_name string, run_timestamp timestamp")
    # Copies of one credit, inserted an hour before every third run, at the time of a run, and after the last one.
    inserted = [*range(-1, 72, 6), 20, 500]
    credits = credits.where("creditseq = 1").drop("insert_ts").crossJoin(spark.createDataFrame([(hour(n),) for n in inserted], "insert_ts timestamp"))
    events = spark.createDataFrame([("ET_A", hour(-9))], "eventtypeid string, insert_ts timestamp")
    found = settlement.run_restatement_history(runs, credits, sales.withColumn("insert_ts", F.lit(hour(-5))), events, kinds)
    rows = {r.run_id: r for r in found.collect()}
    amount = credits.first().credit_amount
    for i in range(37):
        seen, late = sum(n < 2 * i or n == 2 * i for n in inserted), sum(2 * i - 2 < n <= 2 * i for n in inserted)
        assert (rows[i].counted_credits, rows[i].total_payment) == (seen, seen * amount)
        assert rows[i].late_amount == (late * amount if i else None) and rows[i].other_change == (0 if i else None)
    plan = found._jdf.queryExecution().explainString(found._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert not re.search(r"\) Exchange\nInput[^\n]*\btimes#", plan)


def mail_files(folder, names):
    """Approval mails as delivered files, made up for the tests."""
    folder.mkdir(parents=True)
    for name in names:
        (folder / name).write_text(json.dumps({"mail_from": "a@b", "mail_subject": "Commission Payment File Generation 2026-05-06 April 2026 M 1",
                                               "mail_body": f"<p>{name}</p>", "mail_received": "2026-05-06T10:00:00.000000"}))


def test_dealer_extract_holds_payable_rows_of_its_feed(spark):
    amounts = ["total_payment", "tariff_bonus", "mrcsubsidy_bonus", "mrcshare_bonus", "addon_mrcshare_bonus", "addon_mrcsubs_bonus", "addon_bonus", "promotion_bonus", "usim_refund",
               "payg_topup_bonus", "payg_revshare", "payg_rebate", "advance_payment_bonus", "miscellaneous"]
    texts = [c for _, c in dealer.EXTRACT_COLUMNS if c and c not in amounts] + ["source", "feed"]
    row = {"feed": "PAYM", "source": "Retail", "period_name": "April 2026 M", "partner_code": "IP_1", "is_posted": 0, "total_payment": D(9), "tariff_bonus": D(1), "mrcshare_bonus": D(2), "addon_bonus": D(6)}
    others = [{"feed": "PAYG"}, {"source": "Legacy"}, {"source": "Business Paid"}, {"source": None}, {"total_payment": D(0)}, {"is_posted": 1}, {"period_name": "March 2026 M"}]
    columns = [*texts, *amounts, "is_posted"]
    table = spark.createDataFrame([tuple({**row, **r}.get(c) for c in columns) for r in ({}, *others)], ", ".join(f"{c} {'decimal(18,4)' if c in amounts else 'int' if c == 'is_posted' else 'string'}" for c in columns))
    [found] = dealer.dealer_extract(table, "PAYM", "April 2026 M").collect()
    assert (found.partner_code, found.source, found.total_payment, found.tariff_bonus, found.addon_bonus, found.device_bonus) == ("IP_1", "PARTNERPAY", 9, 3, 6, None)
    assert not {"topup_bonus", "revshare", "rebate"} & set(found.asDict())
    assert {"topup_bonus", "revshare", "rebate"} < set(dealer.dealer_extract(table, "PAYG", "April 2026 M").first().asDict())
