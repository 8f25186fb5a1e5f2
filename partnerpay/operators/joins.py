"""Join building blocks.

No join forces a broadcast: adaptive execution picks the strategy from the
measured sizes and splits skewed keys. Fact-to-fact joins run on the five-column transaction key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALE_KEY = ["order_id", "line_number", "subline_number", "event_type_id", "period"]
CREDIT_KEY = ["order_id", "line", "subline", "event_type", "period"]


def once_delivered(sales: DataFrame) -> DataFrame:
    """Sales without re-deliveries: one row per transaction key and feed."""
    return sales.dropDuplicates([*SALE_KEY, "feed"])


def credits_on_sale_key(credits: DataFrame) -> DataFrame:
    """Credits with their key renamed to the sales column names."""
    return credits.withColumnsRenamed(dict(zip(CREDIT_KEY, SALE_KEY)))


def match_credits(credits: DataFrame, sales: DataFrame, how: str = "inner") -> DataFrame:
    """Credits joined to their sales transaction on the five-column key,
    compared raw; a transaction delivered k times matches k times."""
    return credits_on_sale_key(credits).join(sales, on=SALE_KEY, how=how)


def unmatched(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no equal key in ``right`` (anti join)."""
    return left.join(right.select(*on), on=list(on), how="left_anti")


def matched(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``left`` having an equal key in ``right`` (semi join): each
    left row once, however many right rows match."""
    return left.join(right.select(*on), on=list(on), how="left_semi")


def month_index(month_start: str) -> F.Column:
    return F.year(month_start) * 12 + F.month(month_start)


def month_offsets(monthly: DataFrame, keys: Sequence[str], month_start: str, value: str,
                  offsets: Sequence[int] = (1, 2, 3), prefix: str = "month_") -> DataFrame:
    """For each row, ``value`` exactly k calendar months earlier for the same
    keys; null when that month is absent (a gap is not skipped, unlike
    ``lag``). Input must have one row per keys × month."""
    idx = month_index(month_start)
    w = Window.partitionBy(*keys).orderBy(idx)
    return monthly.withColumns(
        {f"{prefix}{k}": F.max(value).over(w.rangeBetween(-k, -k)) for k in offsets}
    )


def to_date_totals(monthly: DataFrame, keys: Sequence[str], month_start: str, value: str) -> DataFrame:
    """Running sums that reset each calendar quarter (``qtd``) and year (``ytd``)."""
    idx = month_index(month_start)
    upto = (Window.unboundedPreceding, Window.currentRow)
    wq = Window.partitionBy(*keys, F.year(month_start), F.quarter(month_start)).orderBy(idx).rangeBetween(*upto)
    wy = Window.partitionBy(*keys, F.year(month_start)).orderBy(idx).rangeBetween(*upto)
    return monthly.withColumns({"qtd": F.sum(value).over(wq), "ytd": F.sum(value).over(wy)})


def number_invoice_lines(rows: DataFrame, keys: Sequence[str], value: str, line_of: str, total: str, line: str) -> DataFrame:
    """Each row with its invoice's ``total`` of ``value`` and its ``line`` number, the dense rank of ``line_of`` (null first).

    One summary row per invoice holds the total and the sorted list of what
    its lines are for; a row's place in that list is its number, so one join
    gives both. The sums are combined before they are shuffled, and the
    list only grows with the kinds of lines, not with a partner's rows. Null
    keys form one invoice.
    """
    none = F.col(line_of).isNull()
    invoices = rows.groupBy(*keys).agg(F.sum(value).alias(total), F.sort_array(F.collect_set(line_of)).alias("__lines"), F.bool_or(none).cast("int").alias("__first"))
    own = [F.col(k).alias(f"__{k}") for k in keys]
    joined = rows.join(invoices.select(*own, total, "__lines", "__first"), [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    number = F.when(none, 1).otherwise(F.array_position("__lines", F.col(line_of)) + F.col("__first")).cast("int")
    return joined.select(*rows.columns, total, number.alias(line))
