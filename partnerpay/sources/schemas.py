"""Declared schemas of the commission source tables.

Money is ``decimal(18,4)``, rates ``decimal(9,6)`` (0.200000 = 20 %),
timestamps are UTC instants. Reading with a declared schema keeps types
stable across loads and lets the parquet scan prune columns.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(18,4)"
RATE = "decimal(9,6)"

_SALES_SLOTS = ", ".join(
    [f"generic_attribute_{i} string" for i in (1, 2, 4, 5, 6, 7, 9, 10, 11, 15, 20, 21, 22, 23, 24, 25, 26, 27, 28)]
    + ["generic_number_1 int", f"generic_number_4 {MONEY}", f"generic_number_6 {MONEY}",
       "generic_date_6 date", "generic_boolean_5 boolean"]
    + [f"extended_attribute_{i} string" for i in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 14, 15, 16)]
)

DDL = {
    "sales_activity": (
        "order_id string, line_number int, subline_number bigint, event_type_id string, period string, "
        f"feed string, accounting_date date, compensation_date date, value {MONEY}, unit_value {MONEY}, "
        "number_of_units int, channel string, data_source string, alternate_order_number string, "
        "discount_type string, comments string, bill_to_cust_id string, "
        f"{_SALES_SLOTS}, insert_ts timestamp"
    ),
    "credits": (
        "creditseq bigint, order_id string, line int, subline bigint, event_type string, period string, "
        "feed string, partner_code string, credit_name string, credit_output_name string, credit_type string, "
        f"credit_amount {MONEY}, compensation_date date, ga1_event_description string, gn1_cohort_id {MONEY}, "
        f"gn2_payg_rev_share_rate {RATE}, gn4_contract_active_duration_in_months int, "
        f"gn6_paid_for_contract_duration {MONEY}, insert_ts timestamp"
    ),
    "deposits": (
        "partner_code string, period string, feed string, deposit_name string, "
        f"deposit_amount {MONEY}, earning_codes string, earning_groups string, ga1_line_type_desc string, "
        "position_name string, payee_id string, insert_ts timestamp, update_ts timestamp"
    ),
    "incentives": (
        "partner_code string, period string, feed string, incentive_name string, incentive_output_name string, "
        f"incentive_amount {MONEY}, gn1_target_quantity int, insert_ts timestamp"
    ),
    "pricebook": (
        "mdlt_name string, partner_code string, product_code string, tariff_code string, tenure int, "
        f"reward_type string, commitment_type string, source_attr string, value {MONEY}, "
        "effective_start_dt date, effective_end_dt date, insert_ts timestamp"
    ),
    "participants": (
        "participantseq bigint, userid string, firstname string, lastname string, removedate date, "
        f"genericnumber1 {RATE}, effectivestartdate date, "
        + ", ".join(f"genericattribute{i} string" for i in range(1, 14))
        + ", insert_ts timestamp"
    ),
    "periods": (
        "periodseq bigint, name string, periodtypename string, startdate date, enddate date, "
        "removedate date, createdate date, insert_ts timestamp"
    ),
    "event_types": (
        "eventtypeid string, description string, removedate date, createdate date, "
        "insert_ts timestamp, update_ts timestamp"
    ),
    "classifiers": (
        "categorytreeseq bigint, tree_name string, classifierseq bigint, classifierid string, name string, "
        + ", ".join(f"genericattribute{i} string" for i in range(1, 8))
        + f", genericnumber1 {RATE}, genericnumber2 int, effectivestartdate date, effectiveenddate date, "
        "removedate date, insert_ts timestamp"
    ),
    "holiday_calendar": "cal_date date, holidayflag string, day_name string",
    "approval_mails": (
        "source_file string, mail_from string, mail_subject string, mail_body string, mail_received string"
    ),
    "run_requests": (
        "run_id bigint, period_name string, period_type string, run_timestamp timestamp, requested_by string"
    ),
}

# One approval mail as delivered: a JSON document per file; the file name
# identifies the mail.
MAIL_FILE_DDL = "mail_from string, mail_subject string, mail_body string, mail_received string"

# Control tables written by the jobs.
INBOX_DDL = (
    "source_file string, mail_from string, mail_subject string, file_date date, period string, "
    "file_sequence string, mail_body string, mail_received_time timestamp, processed string, "
    "insert_ts timestamp"
)
RUN_LEDGER_DDL = (
    "run_id bigint, period_name string, period_type string, run_timestamp timestamp, run_flag string, "
    "status string, insert_ts timestamp, update_ts timestamp"
)
SEQUENCE_TRACKER_DDL = "extract_name string, extract_month string, seq_num int"


def schema(name: str) -> StructType:
    """The declared ``StructType`` of a source table."""
    return StructType.fromDDL(DDL[name])
