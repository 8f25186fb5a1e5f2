"""Load jobs: staged snapshots of reference tables, promotion of the newest
batch, publishing copies, and period/run-keyed report slices.

Each job writes into a fresh store in the shared folder and returns what
was stored, so its result is the table as a reader would see it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerpay.functions.periods import year_to_date_labels
from partnerpay.sources import sinks
from partnerpay.sources.tables import Tables

DEFAULT_PERIOD = "April 2026 M"
DEFAULT_LOAD_TS = dt.datetime(2026, 7, 1, 0, 0, 0)


def rerun_period(spark: SparkSession, store: sinks.Store, target: DataFrame, new_rows: DataFrame,
                 period: str, table: str = "report") -> DataFrame:
    """Load ``target`` into a period-partitioned table, then replace
    ``period`` with ``new_rows`` twice (a re-run is idempotent)."""
    name = store.create(table, target.schema, partition_by=["period"])
    sinks.full_refresh(spark, name, target)
    sinks.replace_period(spark, name, new_rows, period)
    sinks.replace_period(spark, name, new_rows, period)
    return spark.table(name).select(*target.columns)


def rerun_year_to_date(spark: SparkSession, store: sinks.Store, target: DataFrame, new_rows: DataFrame,
                       periods: Sequence[str], table: str = "ytd_report") -> DataFrame:
    """Rewrite every listed period (also those now empty), twice."""
    name = store.create(table, target.schema, partition_by=["period"])
    sinks.full_refresh(spark, name, target)
    for _ in range(2):
        sinks.replace_period_range(spark, name, new_rows, periods)
    return spark.table(name).select(*target.columns)


def payment_ledger_runs(spark: SparkSession, store: sinks.Store, runs: Sequence[tuple[str, DataFrame]],
                        table: str = "payment_ledger") -> DataFrame:
    """Append numbered runs to a ledger partitioned by run number."""
    first = runs[0][1]
    schema = first.withColumn("run_no", F.lit("")).schema
    name = store.create(table, schema, partition_by=["run_no"])
    for run_no, rows in runs:
        sinks.append_run(spark, name, rows, run_no)
    return spark.table(name).select("run_no", *first.columns)


def staged_history(spark: SparkSession, store: sinks.Store, source: DataFrame, load_ts: dt.datetime,
                   times: int = 2, table: str = "staged_history") -> DataFrame:
    """Stage ``source`` ``times`` times under one stamp: one batch results."""
    stamped = source.withColumns({"insert_ts": F.lit(load_ts).cast("timestamp"),
                                  "update_ts": F.lit(load_ts).cast("timestamp"),
                                  "load_id": F.lit("")})
    name = store.create(table, stamped.schema, partition_by=["load_id"])
    for _ in range(times):
        sinks.stage_snapshot(spark, name, source, load_ts)
    return spark.table(name).select(*source.columns, "insert_ts", "update_ts")


def promote(spark: SparkSession, store: sinks.Store, history: DataFrame, table: str = "current") -> DataFrame:
    """Overwrite the current table with the newest staged batch."""
    latest = sinks.promote_latest(history)
    name = store.create(table, history.schema)
    sinks.full_refresh(spark, name, latest)
    return spark.table(name).select(*history.columns)


REFERENCE_TABLES = ("event_types", "periods", "classifiers", "participants")


class PinnedTables(Tables):
    """The source tables, with the reference tables as they were in one promoted batch."""

    def __init__(self, source: Tables, store: sinks.Store, batch: str):
        super().__init__(source.spark, source.base)
        self.store = store
        self.batch = batch

    def __getattr__(self, name: str) -> DataFrame:
        if name in REFERENCE_TABLES:
            return self.store.read(f"{name}_batches").where(F.col("batch") == self.batch).drop("batch")
        return super().__getattr__(name)


def pin_reference_tables(spark: SparkSession, store: sinks.Store, source: Tables, batch: str) -> PinnedTables:
    """Stage all reference tables under ``batch`` and promote it: later readers take it from ``promoted_batches``.

    The returned tables stay with this batch, so a promotion during a run
    changes none of its reports. Pinning a batch again replaces it.
    """
    for name in REFERENCE_TABLES:
        rows = getattr(source, name)
        table = store.create(f"{name}_batches", rows.withColumn("batch", F.lit("")).schema, partition_by=["batch"])
        sinks.append_run(spark, table, rows, batch, "batch")
    promoted = store.create("promoted_batches", "promoted_at timestamp, batch string")
    sinks.append(spark, promoted, spark.range(1).select(F.current_timestamp().alias("promoted_at"), F.lit(batch).alias("batch")))
    return PinnedTables(source, store, batch)


def promoted_tables(store: sinks.Store, source: Tables) -> PinnedTables:
    """The source tables with the reference tables of the batch promoted last."""
    latest = store.read("promoted_batches").agg(F.max_by("batch", "promoted_at")).first()[0]
    return PinnedTables(source, store, latest)


def publish_copy(spark: SparkSession, store: sinks.Store, source: DataFrame, table: str,
                 times: int = 1) -> DataFrame:
    """Full-refresh reporting copy of a reference table."""
    name = store.create(table, source.schema)
    for _ in range(times):
        sinks.full_refresh(spark, name, source)
    return spark.table(name).select(*source.columns)


# Jobs over a data folder -------------------------------------------------

def run_replace_period(spark: SparkSession, base: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    deposits = Tables(spark, base).deposits
    new_rows = deposits.where((F.col("period") == period) & (F.col("feed") == "PAYG"))
    return rerun_period(spark, sinks.Store(spark), deposits, new_rows, period, "deposits_by_period")


def run_replace_period_range(spark: SparkSession, base: str, anchor: str = DEFAULT_PERIOD) -> DataFrame:
    incentives = Tables(spark, base).incentives
    periods = year_to_date_labels(anchor)
    new_rows = incentives.where(F.col("period").isin(periods) & F.col("incentive_amount").isNotNull()
                                & (F.col("incentive_amount") != 0))
    return rerun_year_to_date(spark, sinks.Store(spark), incentives, new_rows, periods, "incentives_ytd")


def run_append_run(spark: SparkSession, base: str) -> DataFrame:
    deposits = Tables(spark, base).deposits
    march = deposits.where(F.col("period") == "March 2026 M")
    april = deposits.where(F.col("period") == "April 2026 M")
    return payment_ledger_runs(spark, sinks.Store(spark), [("000001", march), ("000002", april), ("000002", april)])


def run_stage_snapshot(spark: SparkSession, base: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    source = Tables(spark, base).periods.drop("insert_ts")
    return staged_history(spark, sinks.Store(spark), source, load_ts, times=2, table="periods_history")


def run_promote_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return promote(spark, sinks.Store(spark), Tables(spark, base).event_types, "event_types_current")


def run_publish_reference_copy(spark: SparkSession, base: str) -> DataFrame:
    return publish_copy(spark, sinks.Store(spark), Tables(spark, base).classifiers, "classifiers_report", times=2)


# Expected results as DuckDB SQL (tables as views under their names) ------

REPLACE_PERIOD_SQL = """
select * from deposits where period is distinct from 'April 2026 M'
union all
select * from deposits where period = 'April 2026 M' and feed = 'PAYG'
"""

REPLACE_PERIOD_RANGE_SQL = """
select * from incentives
where period is null or period not in ('January 2026 M', 'February 2026 M', 'March 2026 M', 'April 2026 M')
union all
select * from incentives
where period in ('January 2026 M', 'February 2026 M', 'March 2026 M', 'April 2026 M')
  and incentive_amount is not null and incentive_amount <> 0
"""

APPEND_RUN_SQL = """
select '000001' as run_no, * from deposits where period = 'March 2026 M'
union all
select '000002' as run_no, * from deposits where period = 'April 2026 M'
"""

STAGE_SNAPSHOT_SQL = """
select periodseq, name, periodtypename, startdate, enddate, removedate, createdate,
       timestamptz '2026-07-01 00:00:00+00' as insert_ts, timestamptz '2026-07-01 00:00:00+00' as update_ts
from periods
"""

PROMOTE_LATEST_SNAPSHOT_SQL = """
select * from event_types where insert_ts = (select max(insert_ts) from event_types)
"""

PUBLISH_REFERENCE_COPY_SQL = "select * from classifiers"


def run_read_external_query(spark: SparkSession, base: str) -> DataFrame:
    """The trigger list read through the generic external-query reader.

    The reader takes any Spark source format with its options; against a
    warehouse it is ``jdbc`` with the query pushed down as a subquery and a
    partitioned parallel read. Here the trigger list is read from its stored
    table through the same call.
    """
    from partnerpay.sources.schemas import schema
    from partnerpay.sources.tables import read_query

    df = read_query(spark, "parquet", {"path": f"{base.rstrip('/')}/run_requests.parquet"})
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema("run_requests").fields])


# Partner master lines of the payment-system file, in field order.
PARTNER_FILE_FIELDS = ["genericattribute12", "lastname", "genericattribute1", "genericattribute2",
                       "genericattribute3", "genericattribute6", "genericattribute7"]


def partner_master_lines(participants: DataFrame) -> DataFrame:
    """One tilde-delimited line per participant row (repeats kept)."""
    fields = [F.col(c) for c in PARTNER_FILE_FIELDS] + [
        F.col("genericnumber1").cast("string"), F.date_format("removedate", "yyyy-MM-dd")]
    return sinks.delimited_lines(participants, fields)


def run_tilde_delimited_file(spark: SparkSession, base: str) -> DataFrame:
    """Write the partner master file (headerless, unquoted, nothing when
    empty) and return its lines."""
    lines = partner_master_lines(Tables(spark, base).participants)
    sinks.write_delimited(lines, f"{sinks.Store(spark).location}/files/partner_master")
    return lines


TILDE_DELIMITED_FILE_SQL = r"""
select concat_ws('~',
  coalesce(regexp_replace(genericattribute12, '([\\~"\n\r])', '\\\1', 'g'), ''),
  coalesce(regexp_replace(lastname, '([\\~"\n\r])', '\\\1', 'g'), ''),
  coalesce(regexp_replace(genericattribute1, '([\\~"\n\r])', '\\\1', 'g'), ''),
  coalesce(regexp_replace(genericattribute2, '([\\~"\n\r])', '\\\1', 'g'), ''),
  coalesce(regexp_replace(genericattribute3, '([\\~"\n\r])', '\\\1', 'g'), ''),
  coalesce(regexp_replace(genericattribute6, '([\\~"\n\r])', '\\\1', 'g'), ''),
  coalesce(regexp_replace(genericattribute7, '([\\~"\n\r])', '\\\1', 'g'), ''),
  coalesce(cast(genericnumber1 as varchar), ''),
  coalesce(strftime(removedate, '%Y-%m-%d'), '')) as line
from participants
"""
