"""Readers: stored tables, external warehouse queries and approval mail files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partnerpay.sources.schemas import MAIL_FILE_DDL, schema


def read_table(spark: SparkSession, base: str, name: str, struct: StructType | None = None) -> DataFrame:
    """Scan ``<base>/<name>.parquet`` with its declared schema.

    Filters and projections applied later reach the parquet scan
    (``PushedFilters`` / ``ReadSchema`` in the plan).
    """
    return spark.read.schema(struct or schema(name)).parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the source tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def read_query(
    spark: SparkSession,
    fmt: str,
    options: Mapping[str, str],
    query: str | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan the result of a query on an external warehouse.

    For JDBC the query becomes a ``dbtable`` subquery so the warehouse runs
    it; with ``partition_column`` and ``bounds`` the read is split into
    ``num_partitions`` parallel range scans instead of one connection.
    """
    reader = spark.read.format(fmt).options(**dict(options))
    if query is not None:
        reader = reader.option("dbtable", f"({query}) q")
    if partition_column is not None:
        if bounds is None or num_partitions is None:
            raise ValueError("a partitioned read needs bounds and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read approval mails delivered as one multi-line JSON document per file.

    The declared schema avoids a schema-inference pass over every file; the
    file name (not the folder) identifies the mail as ``source_file``.
    """
    return (
        spark.read.schema(MAIL_FILE_DDL)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .json(path)
        .select(F.col("_metadata.file_name").alias("source_file"), "mail_from", "mail_subject",
                "mail_body", "mail_received")
    )
