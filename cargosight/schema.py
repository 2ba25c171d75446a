"""Table schemas, as Spark DDL strings.

Money is ``decimal(20,4)`` so that sums are exact and do not depend on how the
data is partitioned; summing gives ``decimal(30,4)``. Timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

PROFILES = (
    "id STRING, full_name STRING, role STRING, active BOOLEAN, created_at TIMESTAMP, email STRING"
)
CUSTOMERS = (
    "id BIGINT, customer_code STRING, owner_id STRING, entered_on DATE, customer_name STRING, "
    "company STRING, contact_person STRING, email STRING, phone STRING, segment STRING, "
    "country STRING, channel STRING, chat_link STRING, birthday DATE, facebook STRING, "
    "marital_status STRING, personality STRING, remarks STRING, created_at TIMESTAMP, "
    "updated_at TIMESTAMP, stage STRING"
)
FREIGHT_ORDERS = (
    "id BIGINT, order_code STRING, customer_id BIGINT, order_date DATE, shipper STRING, "
    "consignee STRING, goods STRING, incoterm STRING, transport_mode STRING, quantity_text STRING, "
    "origin_port STRING, destination_port STRING, deal_status STRING, deal_history STRING, "
    "cost DECIMAL(20,4), supplier STRING, revenue DECIMAL(20,4), profit DECIMAL(20,4), "
    "cargo_status STRING, eta DATE, payment_status STRING, debt_note STRING, "
    "created_at TIMESTAMP, updated_at TIMESTAMP"
)
FEES = (
    "id BIGINT, order_id BIGINT, description STRING, amount DECIMAL(20,4), fee_type STRING, "
    "created_at TIMESTAMP"
)
NOTES = (
    "id BIGINT, customer_id BIGINT, user_id STRING, body STRING, follow_up_date DATE, "
    "done BOOLEAN, created_at TIMESTAMP"
)
AUDIT_LOG = (
    "id BIGINT, user_id STRING, user_email STRING, table_name STRING, action STRING, "
    "record_id STRING, old_row STRING, new_row STRING, changed_at TIMESTAMP"
)
CHANGE_EVENT = (
    "change_id BIGINT, user_id STRING, table_name STRING, action STRING, record_id STRING, "
    "changed_cols ARRAY<STRING>, old_row STRING, new_row STRING, changed_at TIMESTAMP"
)
RAW_SHEET = (
    "source_file STRING, sheet STRING, row_no BIGINT, headers ARRAY<STRING>, cells ARRAY<STRING>"
)
MANIFEST = "source_file STRING, owner_email STRING"
ROSTER = "email STRING, full_name STRING, role STRING"
WORKBOOK = "source_file STRING, owner_email STRING, content BINARY"

TABLE_SCHEMAS = {
    "profiles": PROFILES,
    "customers": CUSTOMERS,
    "freight_orders": FREIGHT_ORDERS,
    "fees": FEES,
    "notes": NOTES,
    "audit_log": AUDIT_LOG,
    "change_event": CHANGE_EVENT,
    "raw_sheet": RAW_SHEET,
    "manifest": MANIFEST,
    "roster": ROSTER,
    "workbook": WORKBOOK,
}

# Names used in the audit trail and change feed for the stored tables.
AUDITED_TABLES = ("customers", "orders", "fees", "notes")


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL string, in order."""
    return [f.name for f in T._parse_datatype_string(ddl).fields]
