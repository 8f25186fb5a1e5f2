"""Reference dimensions resolved to one row per lookup key.

Partner codes in the facts are ``IP_`` + the partner id held in
``participants.genericattribute12``. Classifier trees arrive flattened with
their members; the three trees the reports use are ``CREDIT MAPPINGS``,
``GL STRINGS`` and ``LOCATION``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerpay.functions.codes import norm
from partnerpay.operators.versions import latest_version, live_rows, newest_first

PARTNER_PREFIX = "IP_"


def latest_partners(participants: DataFrame) -> DataFrame:
    """Latest version per partner id (compared raw); partners whose versions
    have all expired still appear. Ties: newest insert, then highest sequence."""
    latest = latest_version(
        participants, ["genericattribute12"],
        [newest_first("removedate"), F.col("insert_ts").desc_nulls_last(), F.col("participantseq").desc_nulls_last()],
    )
    return latest.withColumns({
        "partner_id": F.col("genericattribute12"),
        "partner_code": F.concat(F.lit(PARTNER_PREFIX), F.col("genericattribute12")),
        "partner_name": F.col("lastname"),
        "vat_rate": F.col("genericnumber1"),
        "vat_location": F.col("genericattribute7"),
    })


def live_partners(participants: DataFrame) -> DataFrame:
    """Rows at the end-of-time remove date only; removed partners drop."""
    return live_rows(participants).select(
        F.col("genericattribute12").alias("partner_id"), "participantseq",
        F.col("lastname").alias("partner_name"), "removedate")


def latest_periods(periods: DataFrame, type_name: str | None = None) -> DataFrame:
    """Latest version per period name (exact), optionally of one period type."""
    if type_name is not None:
        periods = periods.where(F.col("periodtypename") == type_name)
    return latest_version(periods, ["name"], [newest_first("removedate"), F.col("periodseq").desc_nulls_last()])


def period_bounds(periods: DataFrame) -> DataFrame:
    """``name, period_start_date, period_end_date`` with the inclusive end."""
    return latest_periods(periods).select(
        F.col("name").alias("period_name"),
        F.col("startdate").alias("period_start_date"),
        F.date_sub(F.col("enddate"), 1).alias("period_end_date"),
        F.col("enddate").alias("period_end_exclusive"),
    )


def tree(classifiers: DataFrame, name: str) -> DataFrame:
    """Members of one classifier tree (name compared trimmed, upper-cased)."""
    return classifiers.where(norm("tree_name") == name)


def lob_mapping(classifiers: DataFrame, snapshot_date: dt.date | None = None) -> DataFrame:
    """Credit type × event type → earning code/group, LOB, service and
    business type, from the live ``CREDIT MAPPINGS`` members. Effective dates
    are carried, not applied."""
    out = live_rows(tree(classifiers, "CREDIT MAPPINGS")).select(
        F.col("name").alias("credit_type"),
        F.col("genericattribute1").alias("event_type"),
        F.col("genericattribute2").alias("earning_code"),
        F.col("genericattribute3").alias("earning_group"),
        F.col("genericattribute4").alias("lob"),
        F.col("genericattribute5").alias("service_type"),
        F.col("genericattribute6").alias("business_type"),
        F.col("genericattribute7").alias("business_event_type"),
        F.col("effectivestartdate").alias("effective_start_date"),
        F.col("effectiveenddate").alias("effective_end_date"),
    )
    if snapshot_date is not None:
        out = out.withColumn("snapshot_date", F.lit(snapshot_date))
    return out


def gl_strings(classifiers: DataFrame) -> DataFrame:
    """One GL string and VAT code per earning group (raw), from the group's
    latest version inside the ``GL STRINGS`` tree."""
    latest = latest_version(tree(classifiers, "GL STRINGS"), ["genericattribute1"],
                            [newest_first("removedate"), F.col("classifierseq").desc_nulls_last()])
    return latest.select(
        F.col("genericattribute1").alias("earning_group"),
        F.col("genericattribute4").alias("gl_string"),
        F.col("genericnumber2").alias("vat_code"),
        "classifierseq", "removedate",
    )


def vat_rates(classifiers: DataFrame) -> DataFrame:
    """VAT rate per (location, VAT code) from the ``LOCATION`` tree; the
    location is compared trimmed and upper-cased."""
    members = tree(classifiers, "LOCATION").where(
        F.col("genericattribute1").isNotNull() & F.col("genericnumber2").isNotNull()
    ).withColumn("location", norm("genericattribute1"))
    latest = latest_version(members, ["location", "genericnumber2"],
                            [newest_first("removedate"), F.col("classifierseq").desc_nulls_last()])
    return latest.select("location", F.col("genericnumber2").alias("vat_code"),
                         F.col("genericnumber1").alias("vat_rate"))
