"""Table loads and file extracts.

Period-keyed report tables are partitioned by their period (or run number,
load stamp, snapshot day) so a re-run rewrites only its own slice with a
static ``INSERT OVERWRITE … PARTITION`` — an empty re-run clears the slice,
and retries are idempotent. Parquet tables cannot ``UPDATE``/``MERGE``, so
updates compute the next state of the touched partitions, cut its lineage
with ``checkpoint()``, and overwrite just those partitions.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partnerpay.session import new_work_dir, unique_name


def sql_literal(value) -> str:
    """A SQL literal for a partition value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Store:
    """A database of job tables under one shared folder.

    Every table is a managed parquet table, so the catalog owns its files:
    overwrites and partition drops are Spark SQL statements, never file
    deletions by path.
    """

    def __init__(self, spark: SparkSession, location: str | None = None, database: str | None = None):
        self.spark = spark
        self.location = location or new_work_dir(spark, "store")
        self.database = database or unique_name("partnerpay")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self, table: str, struct: StructType | str, partition_by: Sequence[str] = ()) -> str:
        """Create an empty table; partition columns are stored last."""
        if isinstance(struct, str):
            struct = StructType.fromDDL(struct)
        data = [f for f in struct.fields if f.name not in partition_by]
        parts = [struct[p] for p in partition_by]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + parts)
        spec = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet{spec}")
        return self.name(table)

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        df = self.spark.table(self.name(table))
        return df.select(*columns) if columns else df


def _table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Read from the table's description, which unlike the catalog's column list starts no Spark job."""
    names = [r["col_name"] for r in spark.sql(f"DESCRIBE TABLE {table}").collect()]
    return names[names.index("# col_name") + 1:] if "# col_name" in names else []


@contextmanager
def _view(rows: DataFrame):
    name = unique_name("rows")
    rows.createOrReplaceTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _insert(spark: SparkSession, table: str, rows: DataFrame, *, overwrite: bool,
            static: Mapping[str, object] | None = None, dynamic: bool = False) -> None:
    static = dict(static or {})
    cols = [c for c in _table_columns(spark, table) if c not in static]
    parts = _partition_columns(spark, table)
    select = ", ".join(f"`{c}`" for c in cols)
    spec = ""
    if parts:
        spec = " PARTITION (" + ", ".join(
            f"`{p}` = {sql_literal(static[p])}" if p in static else f"`{p}`" for p in parts) + ")"
    verb = "INSERT OVERWRITE TABLE" if overwrite else "INSERT INTO"
    with _view(rows) as view, _overwrite_mode(spark, "dynamic" if dynamic else "static"):
        spark.sql(f"{verb} {table}{spec} SELECT {select} FROM {view}")


def full_refresh(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace the whole table with ``rows`` (delete-all + insert)."""
    _insert(spark, table, rows, overwrite=True)


def append(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append ``rows`` by column name."""
    _insert(spark, table, rows, overwrite=False)


def replace_period(spark: SparkSession, table: str, rows: DataFrame, period: str,
                   period_col: str = "period") -> None:
    """Replace one period slice: rows outside ``period`` are not written, an
    empty ``rows`` clears the period, other periods stay untouched."""
    _insert(spark, table, rows.where(F.col(period_col) == F.lit(period)), overwrite=True,
            static={period_col: period})


def replace_period_range(spark: SparkSession, table: str, rows: DataFrame, periods: Iterable[str],
                         period_col: str = "period") -> None:
    """Replace every listed period in one write and clear those that now have no rows."""
    periods = list(periods)
    listed = lambda df: df.where(F.col(period_col).isin(periods))
    had = {r[0] for r in listed(spark.table(table)).select(period_col).distinct().collect()}
    new = listed(rows).checkpoint() if had else listed(rows)
    _insert(spark, table, new, overwrite=True, dynamic=True)
    has = {r[0] for r in new.select(period_col).distinct().collect()} if had else set()
    if had - has:
        specs = ", ".join(f"PARTITION (`{period_col}` = {sql_literal(p)})" for p in sorted(had - has))
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def append_run(spark: SparkSession, table: str, rows: DataFrame, run_no: str, run_col: str = "run_no") -> None:
    """Write a numbered run to a ledger; retrying a run number replaces its
    rows instead of doubling them, earlier runs stay untouched."""
    _insert(spark, table, rows.withColumn(run_col, F.lit(run_no)), overwrite=True,
            static={run_col: run_no})


def load_id(load_ts: dt.datetime) -> str:
    """Partition label of a load stamp."""
    return load_ts.strftime("%Y%m%dT%H%M%S%f")


def stage_snapshot(spark: SparkSession, history: str, source: DataFrame, load_ts: dt.datetime,
                   id_col: str = "load_id") -> None:
    """Append the whole ``source`` to its staged history as one batch stamped
    ``insert_ts = update_ts = load_ts``; restaging one stamp replaces it."""
    stamp = F.lit(load_ts).cast("timestamp")
    stamped = source.withColumns({"insert_ts": stamp, "update_ts": stamp})
    _insert(spark, history, stamped, overwrite=True, static={id_col: load_id(load_ts)})


def promote_latest(history: DataFrame, stamp_col: str = "insert_ts") -> DataFrame:
    """Rows of the newest batch of the whole table (not per key): keys absent
    from that batch disappear. The table-wide maximum is a scalar subquery."""
    return history.where(F.col(stamp_col) == history.select(F.max(stamp_col)).scalar())


def daily_snapshot(spark: SparkSession, history: str, rows: DataFrame, as_of: dt.date,
                   months: int = 5, date_col: str = "snapshot_date") -> None:
    """Replace the ``as_of`` day of a dated history and drop days strictly
    before ``as_of`` minus ``months`` calendar months."""
    _insert(spark, history, rows.withColumn(date_col, F.lit(as_of)), overwrite=True,
            static={date_col: as_of})
    cutoff = spark.range(1).select(F.add_months(F.lit(as_of), -months).alias("c")).first()["c"]
    expired = [
        r[date_col]
        for r in spark.table(history).select(date_col).distinct().where(F.col(date_col) < F.lit(cutoff)).collect()
    ]
    if expired:
        specs = ", ".join(f"PARTITION (`{date_col}` = {sql_literal(d)})" for d in expired)
        spark.sql(f"ALTER TABLE {history} DROP IF EXISTS {specs}")


STATE_BUCKETS = 64
BUCKET = "bucket"


def create_state_table(store: Store, table: str, columns: str) -> str:
    """A table of current states, such as an inbox or a run ledger.

    Its rows lie in a fixed number of buckets by a hash of their key, so an
    update rewrites single buckets and the number of partitions does not grow with the rows.
    Batches of a stream lie whole in as many further buckets, see ``insert_batch``.
    """
    return store.create(table, f"{columns}, {BUCKET} int", partition_by=[BUCKET])


def _bucket_of(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(STATE_BUCKETS)).cast("int")


def insert_new(spark: SparkSession, table: str, rows: DataFrame, keys: Sequence[str],
               stamp: dt.datetime | None = None) -> None:
    """Append rows whose keys the table is known not to hold; nothing is read from it."""
    if BUCKET in _partition_columns(spark, table) and BUCKET not in rows.columns:
        rows = rows.withColumn(BUCKET, _bucket_of(keys))
    if stamp is not None:
        rows = rows.withColumn("insert_ts", F.lit(stamp).cast("timestamp"))
    append(spark, table, rows)


def insert_batch(spark: SparkSession, table: str, rows: DataFrame, batch_id: int, stamp: dt.datetime) -> None:
    """Append one batch of a stream to a state table that is known not to hold its keys.

    A small batch dealt out by key would leave a tiny file in most buckets. It goes whole into one of the buckets
    after those of the keys, which the batches fill in turn.
    """
    rows = rows.withColumn("insert_ts", F.lit(stamp).cast("timestamp"))
    _insert(spark, table, rows, overwrite=False, static={BUCKET: STATE_BUCKETS + batch_id % STATE_BUCKETS})


def insert_if_absent(spark: SparkSession, table: str, rows: DataFrame, keys: Sequence[str],
                     stamp: dt.datetime | None = None) -> None:
    """Insert-only merge: rows whose key is already in the table (or repeated
    within ``rows``) are not inserted again. Inserted rows get ``insert_ts``.
    Only the buckets that the new rows fall into and those of streamed batches are read."""
    new, current = rows.dropDuplicates(list(keys)), spark.table(table)
    if BUCKET in _partition_columns(spark, table):
        new = new.withColumn(BUCKET, _bucket_of(keys)).checkpoint()
        buckets = [r[0] for r in new.select(BUCKET).distinct().collect()]
        current = current.where(F.col(BUCKET).isin(buckets) | (F.col(BUCKET) >= STATE_BUCKETS))
    insert_new(spark, table, new.join(current.select(*keys), on=list(keys), how="left_anti"), keys, stamp)


def update_matched(spark: SparkSession, table: str, keys: DataFrame, on: Sequence[str],
                   sets: Mapping[str, Column], condition: Column | None = None) -> None:
    """Conditional update of the rows whose key is in ``keys``.

    Only the partitions holding a matched row are rewritten; the new state of
    those partitions is checkpointed first so the overwrite never reads the
    files it replaces.
    """
    parts = _partition_columns(spark, table)
    target = spark.table(table)
    hits = keys.select(*on).distinct().withColumn("_hit", F.lit(True))
    joined = target.join(hits, on=list(on), how="left")
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    if condition is not None:
        matched = matched & F.coalesce(condition, F.lit(False))
    flagged = joined.withColumn("_matched", matched)
    updated = flagged.withColumns({c: F.when(F.col("_matched"), v).otherwise(F.col(c)) for c, v in sets.items()})
    if parts:
        touched = updated.where("_matched").select(*parts).distinct()
        updated = updated.join(touched, on=parts, how="left_semi")
    new_state = updated.drop("_hit", "_matched").select(*target.columns).checkpoint()
    _insert(spark, table, new_state, overwrite=True, dynamic=bool(parts))


def upsert(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Next state of a keyed table: rows replace same-key rows, others stay."""
    return target.join(rows.select(*keys), on=list(keys), how="left_anti").unionByName(rows)


def write_one_file(rows: DataFrame, path: str, first_line: str | None = None) -> None:
    """Write text lines (one string column) as the single file ``path``, in the order of ``rows``.

    The tasks write parts into a folder of their own; the parts' bytes are then
    copied one after another, so neither a task nor the driver holds the
    whole. A file that is there already is replaced.
    """
    spark = rows.sparkSession
    parts = f"{path}.{uuid.uuid4().hex}"
    rows.write.text(parts)
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    folder = hadoop.fs.Path(parts)
    files = folder.getFileSystem(conf)
    out = files.create(hadoop.fs.Path(path), True)
    try:
        if first_line is not None:
            out.write(bytearray((first_line + "\n").encode()))
        for name in sorted(s.getPath().getName() for s in files.listStatus(folder)):
            if name.startswith("part-"):
                part = files.open(hadoop.fs.Path(folder, name))
                try:
                    hadoop.io.IOUtils.copyBytes(part, out, 1 << 16, False)
                finally:
                    part.close()
    finally:
        out.close()
    files.delete(folder, True)


def _csv_field(c: Column) -> Column:
    text = F.coalesce(c.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\n\r]'), quoted).otherwise(text)


def write_csv_extract(df: DataFrame, labels: Mapping[str, str], path: str) -> bool:
    """One comma CSV file with display headers; nothing is written when empty.

    Values with a comma, quote or line break are quoted, quotes doubled; null is empty.
    Returns whether a file was written.
    """
    if df.isEmpty():
        return False
    header = io.StringIO()
    csv.writer(header, lineterminator="").writerow(labels.values())
    write_one_file(df.select(F.concat_ws(",", *[_csv_field(F.col(c)) for c in labels]).alias("line")), path, header.getvalue())
    return True


def stage_release(rows: DataFrame, store: Store, table: str) -> str:
    """First step of a release: write ``rows`` into a folder of their own, which no reader sees yet."""
    folder = f"{store.location}/{table}_releases/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return folder


def publish_release(spark: SparkSession, table: str, slice_: Mapping[str, object], folder: str) -> None:
    """Second step: point one partition of the published ``table`` to a staged folder.

    The catalog changes the place at once, so readers see the former copy or
    the new one, and a run that never gets here leaves the former copy as it was.
    """
    spec = ", ".join(f"`{k}` = {sql_literal(v)}" for k, v in slice_.items())
    place = sql_literal(folder)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION {place}")
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {place}")
    spark.catalog.refreshTable(table)


def escape_field(c: Column, sep: str = "~") -> Column:
    """Precede backslash, the separator, double quote, LF and CR with a
    backslash; null becomes the empty string."""
    specials = "\\\\" + "".join("\\" + ch if ch in "^$.|?*+()[]{}-" else ch for ch in sep) + '"\n\r'
    return F.coalesce(F.regexp_replace(c.cast("string"), f"([{specials}])", r"\\$1"), F.lit(""))


def delimited_lines(df: DataFrame, fields: Sequence[Column | str], sep: str = "~") -> DataFrame:
    """One text line per row: escaped fields joined by ``sep``; no quoting."""
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    return df.select(F.concat_ws(sep, *[escape_field(c, sep) for c in cols]).alias("line"))


def write_delimited(lines: DataFrame, path: str) -> bool:
    """Write ``line`` as one headerless text file; nothing when there are no lines."""
    if lines.isEmpty():
        return False
    write_one_file(lines.select("line"), path)
    return True
