"""Run control: the period-run ledger, run status, start times on the
working-day calendar, invoice kinds, file sequences and payment run numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partnerpay.functions.text import subject_parts
from partnerpay.sources import sinks
from partnerpay.sources.schemas import RUN_LEDGER_DDL, SEQUENCE_TRACKER_DDL
from partnerpay.sources.tables import Tables

LONDON = "Europe/London"
CUTOFF = "13:30:00"
RETRY_TIME = "00:01:00"
VALID_KINDS = ("MONTHLY", "MIDMONTHLY")
COMPLETED_BEFORE = dt.datetime(2026, 1, 1)


# Period-run ledger --------------------------------------------------------

def create_run_ledger(store: sinks.Store, table: str = "run_ledger") -> str:
    """Ledger of period runs with their current states."""
    return sinks.create_state_table(store, table, RUN_LEDGER_DDL)


def queue_triggers(spark: SparkSession, ledger: str, requests: DataFrame,
                   load_ts: dt.datetime | None = None) -> None:
    """Insert each trigger whose run id is not in the ledger yet, pending."""
    rows = requests.select("run_id", "period_name", "period_type", "run_timestamp",
                           F.lit("N").alias("run_flag"), F.lit("Pending").alias("status"),
                           F.lit(None).cast("timestamp").alias("update_ts"))
    sinks.insert_if_absent(spark, ledger, rows, ["run_id"],
                           stamp=load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def with_next_run(ledger: DataFrame) -> DataFrame:
    """Flag the pending run with the earliest timestamp (ties: smallest id)."""
    pending = ledger.where(F.col("status") == "Pending")
    first = pending.select(F.min(F.struct("run_timestamp", "run_id")).alias("m")).select("m.run_id")
    return ledger.withColumn("is_next", F.coalesce(F.col("run_id") == first.scalar(), F.lit(False)))


def next_run(ledger: DataFrame) -> DataFrame:
    """Period name and type of the next run to execute (at most one row)."""
    return with_next_run(ledger).where("is_next").select("run_id", "period_name", "period_type")


def close_runs(spark: SparkSession, ledger: str, completed: DataFrame) -> None:
    """Set flag 'Y' and status 'Success' on ledger rows of completed runs."""
    sinks.update_matched(spark, ledger, completed.select("run_id"), ["run_id"],
                         {"run_flag": F.lit("Y"), "status": F.lit("Success"),
                          "update_ts": F.current_timestamp()})


# Working-day start times --------------------------------------------------

def next_working_days(calendar: DataFrame) -> DataFrame:
    """For each day of the calendar's span, whether it is working (dates
    missing from the calendar are not) and the earliest working date strictly
    after it. The span is a small fixed dimension (one row per day), so this
    window runs over a bounded input.
    """
    span = calendar.agg(F.min("cal_date").alias("lo"), F.max("cal_date").alias("hi"))
    dense = span.select(F.explode(F.sequence("lo", "hi")).alias("cal_date"))
    flags = calendar.select("cal_date", (F.col("holidayflag") == "N").alias("working"))
    days = dense.join(flags, on="cal_date", how="left").withColumn(
        "working", F.coalesce("working", F.lit(False)))
    w = Window.orderBy("cal_date").rowsBetween(1, Window.unboundedFollowing)
    return days.withColumn("next_working", F.min(F.when(F.col("working"), F.col("cal_date"))).over(w))


def next_business_time(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Earliest start of each request: unchanged on a working day before
    13:30 London time, else 00:01 London time on the next working day
    (dates missing from the calendar are not working)."""
    local = F.from_utc_timestamp("run_timestamp", LONDON)
    req = requests.select("run_id", "run_timestamp").dropDuplicates(["run_id"]).withColumns({
        "local_date": F.to_date(local), "local_time": F.date_format(local, "HH:mm:ss")})
    days = next_working_days(calendar)
    first_working = days.where("working").select(F.min("cal_date")).scalar()
    first_day = days.select(F.min("cal_date")).scalar()
    cal = days.withColumnRenamed("cal_date", "local_date")
    joined = req.join(cal, on="local_date", how="left")
    working_now = F.coalesce(F.col("working"), F.lit(False)) & (F.col("local_time") < CUTOFF)
    next_day = F.when(F.col("local_date") < first_day, first_working).otherwise(F.col("next_working"))
    start = F.to_utc_timestamp(F.to_timestamp(F.concat(next_day.cast("string"), F.lit(" " + RETRY_TIME))), LONDON)
    return joined.select(
        "run_id", "run_timestamp",
        F.when(working_now, F.col("run_timestamp")).otherwise(start).alias("start_at"),
        (~working_now).alias("deferred"))


# Invoice kinds ------------------------------------------------------------

def invoice_kind(period_type: Column | str) -> Column:
    """Upper case without '-', '_' or spaces."""
    c = F.col(period_type) if isinstance(period_type, str) else period_type
    return F.regexp_replace(F.upper(c), "[-_ ]", "")


def invoice_kind_check(requests: DataFrame) -> DataFrame:
    kind = invoice_kind("period_type")
    return requests.select("run_id", "period_type").dropDuplicates(["run_id"]).select(
        "run_id", "period_type", kind.alias("kind"),
        F.coalesce(kind.isin(list(VALID_KINDS)), F.lit(False)).alias("valid"))


def require_valid_kind(kind: str) -> str:
    """Normalised kind of an invoice run; refuses anything but the two kinds."""
    plain = (kind or "").upper().translate(dict.fromkeys(map(ord, "-_ ")))
    if plain in VALID_KINDS:
        return plain
    raise ValueError(f"unknown invoice run kind {kind!r}; known are {', '.join(VALID_KINDS)}")


# File sequences -----------------------------------------------------------

def create_sequence_tracker(store: sinks.Store, table: str = "sequence_tracker") -> str:
    return store.create(table, SEQUENCE_TRACKER_DDL)


def assign_sequences(requests: DataFrame, tracker: DataFrame, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Next sequence per (extract name, MMYYYY month) for each request.

    Returns the numbered requests (``seq`` four digits, ``file_name`` with
    ``MMYYYY`` and ``<SEQ>`` filled in) and the tracker's next state. A
    request without a month takes the month before the run date.
    """
    prev_month = F.date_format(F.add_months(F.lit(run_date), -1), "MMyyyy")
    req = requests.withColumn("extract_month", F.coalesce(F.col("extract_month"), prev_month))
    keys = ["extract_name", "extract_month"]
    start = tracker.groupBy(*keys).agg(F.max("seq_num").alias("start"))
    w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in req.columns])
    numbered = (req.withColumn("n", F.row_number().over(w))
                .join(start, on=keys, how="left")
                .withColumn("seq_num", (F.coalesce("start", F.lit(0)) + F.col("n")).cast("int")))
    seq = F.format_string("%04d", F.col("seq_num"))
    assigned = numbered.withColumns({
        "seq": seq,
        "file_name": F.replace(F.replace(F.col("extract_name"), F.lit("MMYYYY"), F.col("extract_month")),
                               F.lit("<SEQ>"), seq),
    })
    latest = assigned.groupBy(*keys).agg(F.max("seq_num").alias("seq_num"))
    return assigned, sinks.upsert(tracker.select(*keys, "seq_num"), latest, keys)


def take_sequences(spark: SparkSession, tracker: str, requests: DataFrame, run_date: dt.date) -> DataFrame:
    """Number the requests and store the tracker's next state."""
    assigned, new_tracker = assign_sequences(requests, spark.table(tracker), run_date)
    assigned = assigned.checkpoint()
    sinks.full_refresh(spark, tracker, new_tracker.checkpoint())
    return assigned


# Payment run numbers ------------------------------------------------------

def format_run_number(n: Column) -> Column:
    """Zero-padded to at least six digits, never truncated."""
    s = n.cast("string")
    return F.when(F.length(s) < 6, F.lpad(s, 6, "0")).otherwise(s)


def next_run_number(used: DataFrame, column: str = "run_no") -> DataFrame:
    """One row: the greatest numeric run number plus one (from 1)."""
    numeric = F.when(F.col(column).rlike("^[0-9]+$"), F.col(column).cast("decimal(38,0)"))
    return used.agg(F.max(numeric).alias("m")).select(
        format_run_number(F.coalesce(F.col("m"), F.lit(0)) + 1).alias("next_run_no"))


RUN_TABLE = "payment_run_"


def numbered_runs(store: sinks.Store) -> dict[int, str]:
    """The run numbers taken so far and what each one is for."""
    tables = store.spark.catalog.listTables(store.database, RUN_TABLE + "*")
    return {int(t.name.removeprefix(RUN_TABLE)): t.description for t in tables}


def reserve_run_number(store: sinks.Store, purpose: str, after: int = 0) -> str:
    """The run number of ``purpose``: the one it has, else the next free one, greater than ``after``.

    A number is taken by creating an empty table of that name, which the
    catalog lets only one session do, and which outlives a run that stops. Of
    two runs started together for the same purpose, the later one gives its
    number back and goes on under the earlier one.
    """
    taken = None
    while True:
        runs = numbered_runs(store)
        own = [n for n, name in runs.items() if name == purpose]
        if own:
            if taken not in (None, min(own)):
                store.spark.sql(f"DROP TABLE {store.name(f'{RUN_TABLE}{taken:06d}')}")
            return f"{min(own):06d}"
        number = max([after, *runs]) + 1
        try:
            store.spark.sql(f"CREATE TABLE {store.name(f'{RUN_TABLE}{number:06d}')} (taken_at timestamp) USING parquet COMMENT {sinks.sql_literal(purpose)}")
            taken = number
        except AnalysisException as e:
            if e.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise


# Jobs over a data folder -------------------------------------------------

def run_period_run_trigger(spark: SparkSession, base: str) -> DataFrame:
    store = sinks.Store(spark)
    ledger = create_run_ledger(store)
    requests = Tables(spark, base).run_requests
    queue_triggers(spark, ledger, requests)
    queue_triggers(spark, ledger, requests)
    return with_next_run(spark.table(ledger)).select(
        "run_id", "period_name", "period_type", "run_timestamp", "run_flag", "status", "is_next")


def run_update_run_status(spark: SparkSession, base: str, completed_before: dt.datetime = COMPLETED_BEFORE) -> DataFrame:
    store = sinks.Store(spark)
    ledger = create_run_ledger(store)
    requests = Tables(spark, base).run_requests
    queue_triggers(spark, ledger, requests)
    completed = requests.where(F.col("run_timestamp") < F.lit(completed_before)).select("run_id").checkpoint()
    close_runs(spark, ledger, completed)
    close_runs(spark, ledger, completed)
    return spark.table(ledger).select("run_id", "period_name", "run_timestamp", "run_flag", "status")


def run_next_business_time(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return next_business_time(t.run_requests, t.holiday_calendar)


def run_invoice_kind_check(spark: SparkSession, base: str) -> DataFrame:
    return invoice_kind_check(Tables(spark, base).run_requests)


def run_next_run_number(spark: SparkSession, base: str) -> DataFrame:
    mails = Tables(spark, base).approval_mails
    return next_run_number(mails.select(subject_parts("mail_subject")["file_sequence"].alias("run_no")))


# Expected results as DuckDB SQL (tables as views under their names) ------

PERIOD_RUN_TRIGGER_SQL = """
with r as (select distinct run_id, period_name, period_type, run_timestamp from run_requests),
n as (select run_id from r order by run_timestamp, run_id limit 1)
select r.run_id, r.period_name, r.period_type, r.run_timestamp, 'N' as run_flag, 'Pending' as status,
       r.run_id = (select run_id from n) as is_next
from r
"""

UPDATE_RUN_STATUS_SQL = """
with r as (select distinct run_id, period_name, run_timestamp from run_requests),
c as (select distinct run_id from run_requests where run_timestamp < timestamptz '2026-01-01 00:00:00+00')
select run_id, period_name, run_timestamp,
       case when run_id in (select run_id from c) then 'Y' else 'N' end as run_flag,
       case when run_id in (select run_id from c) then 'Success' else 'Pending' end as status
from r
"""

INVOICE_KIND_CHECK_SQL = """
with r as (select distinct run_id, period_type from run_requests)
select run_id, period_type, regexp_replace(upper(period_type), '[-_ ]', '', 'g') as kind,
       coalesce(regexp_replace(upper(period_type), '[-_ ]', '', 'g') in ('MONTHLY', 'MIDMONTHLY'), false) as valid
from r
"""

NEXT_RUN_NUMBER_SQL = r"""
with s as (
  select regexp_extract(mail_subject, '(?i)Commission Payment File Generation\s+[0-9/-]+\s+(.+?)\s+([0-9]+)\s*$', 2)
    as seq from approval_mails),
m as (select coalesce(max(try_cast(seq as decimal(38,0))) filter (where regexp_full_match(seq, '[0-9]+')), 0) + 1 as n
      from s)
select case when length(cast(cast(n as hugeint) as varchar)) < 6 then lpad(cast(cast(n as hugeint) as varchar), 6, '0')
            else cast(cast(n as hugeint) as varchar) end as next_run_no
from m
"""

NEXT_BUSINESS_TIME_SQL = """
with r as (
  select distinct run_id, run_timestamp,
         timezone('Europe/London', run_timestamp) as local_ts from run_requests),
d as (select *, cast(local_ts as date) as local_date, strftime(local_ts, '%H:%M:%S') as local_time from r)
select d.run_id, d.run_timestamp,
  case when exists (select 1 from holiday_calendar h where h.cal_date = d.local_date and h.holidayflag = 'N')
        and d.local_time < '13:30:00' then d.run_timestamp
       else timezone('Europe/London',
              (select min(h.cal_date) from holiday_calendar h where h.holidayflag = 'N' and h.cal_date > d.local_date)
              + interval '1 minute') end as start_at,
  not (exists (select 1 from holiday_calendar h where h.cal_date = d.local_date and h.holidayflag = 'N')
       and d.local_time < '13:30:00') as deferred
from d
"""
