"""Row numbering and row keys shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerpay.session import shared_dir

# monotonically_increasing_id() holds the partition above this many bits and the row within it below.
_PARTITION_SHIFT = 33


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, without its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def number_rows(df: DataFrame, group: str, order: list[str], name: str, few_groups: bool = False) -> DataFrame:
    """Add ``name``: each row's gapless position from 0 inside its ``group``, in ``order``.

    Rows are range-partitioned by group and order, so a group of any size is
    spread over many tasks. Each partition counts its rows per group; the
    running totals of those counts place the partitions one after another.
    Rows that tie in ``order`` get different positions; an empty table stays empty.
    ``few_groups`` says that the number of groups is fixed and small.
    """
    place = f"{name}__place"
    dealt = stored(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn(place, F.monotonically_increasing_id()))
    part = F.shiftrightunsigned(F.col(place), _PARTITION_SHIFT)
    counts = dealt.groupBy(part.alias(f"{name}__part"), F.col(group).alias(f"{name}__group")).agg(
        F.min(place).alias(f"{name}__first"), F.count("*").alias(f"{name}__rows"))
    before = f"sum({name}__rows) over (partition by {name}__group order by {name}__part rows between unbounded preceding and 1 preceding)"
    starts = counts.withColumn(f"{name}__before", F.coalesce(F.expr(before), F.lit(0)))
    if few_groups:  # one row per partition and group that meet: at most partitions + groups rows
        starts = F.broadcast(starts)
    joined = dealt.join(starts, (part == F.col(f"{name}__part")) & F.col(group).eqNullSafe(F.col(f"{name}__group")))
    return joined.select(*df.columns, (F.col(place) - F.col(f"{name}__first") + F.col(f"{name}__before")).alias(name))


def text_key(text: Column) -> Column:
    """A 128-bit key that rows share when their texts are equal; null counts as the empty text."""
    return F.md5(F.coalesce(text, F.lit("")))


def row_key(id_: Column, text: Column) -> Column:
    """A key that only rows with the same id and the same text share; null ids are one value."""
    return F.concat(F.coalesce(id_.cast("string"), F.lit("-")), F.lit(":"), text_key(text))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, share: float = 0.001) -> DataFrame:
    """Join to each row the columns of its group; ``groups`` has one row per ``key`` and its number of rows in ``size``.

    Groups with at least ``share`` of all rows, of which there are ``1 / share``
    at most, are broadcast, so their rows stay spread over the tasks. The
    others are joined by a shuffle. Rows with a null key are left out.
    """
    large = share * (groups.agg(F.sum(size)).first()[0] or 0)
    hot = F.broadcast(groups.filter(F.col(size) >= large))
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(groups.filter(F.col(size) < large), key))


def sample_below(share: float, *key: str | Column) -> Column:
    """True for about ``share`` of all rows, chosen by a hash of ``key`` as fine as a share can be."""
    # The hash is spread over 0 to 1 in steps of 2 ** -53.
    return F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0 ** -53) < F.lit(min(1.0, share))
