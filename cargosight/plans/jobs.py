"""Runnable jobs: one function per report or job, taking ``(spark, src)``.

``src`` is a folder holding the tables as ``<name>.parquet``. Each function reads
what it needs, applies the operator with its default parameters and returns the
result DataFrame lazily; jobs that write take a destination in ``plans.runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargosight.operators import access as AC
from cargosight.operators import audit as AU
from cargosight.operators import changes as CH
from cargosight.operators import customers as C
from cargosight.operators import followups as N
from cargosight.operators import history as H
from cargosight.operators import ingest as IN
from cargosight.operators import matching as M
from cargosight.operators import order_views as V
from cargosight.operators import quality as Q
from cargosight.operators import reports as R
from cargosight.operators import search as SE
from cargosight.plans import runs as RU
from cargosight.session import scratch_path
from cargosight.sources.tables import CrmTables, table_path
from cargosight.streaming import audit_stream as AS
from cargosight.streaming import change_stream as CS


def _t(spark: SparkSession, src: str) -> CrmTables:
    return CrmTables(spark, src)


# --- dashboard and order reports ---------------------------------------------------------

def dashboard_kpis(spark: SparkSession, src: str) -> DataFrame:
    """Headline figures: profit, revenue, customer count, unpaid orders."""
    t = _t(spark, src)
    return R.dashboard_kpis(t.freight_orders, t.customers)


def month_over_month(spark: SparkSession, src: str) -> DataFrame:
    """Profit and revenue change, latest month against the month before."""
    return R.month_over_month(_t(spark, src).freight_orders)


def delivery_rate(spark: SparkSession, src: str) -> DataFrame:
    """Share of orders delivered or received."""
    return R.delivery_rate(_t(spark, src).freight_orders)


def monthly_totals(spark: SparkSession, src: str) -> DataFrame:
    """Revenue and profit per calendar month."""
    return R.monthly_totals(_t(spark, src).freight_orders)


def cargo_status_mix(spark: SparkSession, src: str) -> DataFrame:
    """Orders and share per cargo status."""
    return R.cargo_status_mix(_t(spark, src).freight_orders)


def top_customers(spark: SparkSession, src: str) -> DataFrame:
    """The five most profitable customer names of the last 365 days."""
    t = _t(spark, src)
    return R.top_customers(t.freight_orders, t.customers)


def customer_totals(spark: SparkSession, src: str) -> DataFrame:
    """Orders, revenue and profit of every customer."""
    t = _t(spark, src)
    return R.customer_totals(t.freight_orders, t.customers)


def order_totals(spark: SparkSession, src: str) -> DataFrame:
    """Totals of the dated order list."""
    return R.order_totals(_t(spark, src).freight_orders)


def order_list(spark: SparkSession, src: str) -> DataFrame:
    """The dated order list, newest first."""
    t = _t(spark, src)
    return R.order_list(t.freight_orders, t.customers)


def fee_totals(spark: SparkSession, src: str) -> DataFrame:
    """Fee lines and their total per order."""
    t = _t(spark, src)
    return R.fee_totals(t.fees, t.freight_orders)


def shipment_eta(spark: SparkSession, src: str) -> DataFrame:
    """Shipments with an ETA, days left and bucket."""
    t = _t(spark, src)
    return R.shipment_eta(t.freight_orders, t.customers)


def due_soon_shipments(spark: SparkSession, src: str) -> DataFrame:
    """Shipments due within a week, soonest first."""
    t = _t(spark, src)
    return R.due_soon_shipments(t.freight_orders, t.customers)


def overdue_shipments(spark: SparkSession, src: str) -> DataFrame:
    """Shipments past their ETA, most overdue first."""
    t = _t(spark, src)
    return R.overdue_shipments(t.freight_orders, t.customers)


def eta_summary(spark: SparkSession, src: str) -> DataFrame:
    """Tracked, due-soon and overdue shipment counts."""
    return R.eta_summary(_t(spark, src).freight_orders)


def receivables(spark: SparkSession, src: str) -> DataFrame:
    """Orders still owed."""
    t = _t(spark, src)
    return R.receivables(t.freight_orders, t.customers)


def receivables_summary(spark: SparkSession, src: str) -> DataFrame:
    """Number and amount of owed orders."""
    return R.receivables_summary(_t(spark, src).freight_orders)


def receivables_by_customer(spark: SparkSession, src: str) -> DataFrame:
    """Amount owed per customer name, ranked."""
    t = _t(spark, src)
    return R.receivables_by_customer(t.freight_orders, t.customers)


def top_debtor(spark: SparkSession, src: str) -> DataFrame:
    """The name that owes most."""
    t = _t(spark, src)
    return R.top_debtor(t.freight_orders, t.customers)


def trend_badges(spark: SparkSession, src: str) -> DataFrame:
    """Display texts of the month-over-month changes and the delivery rate."""
    return R.trend_badges(_t(spark, src).freight_orders)


# --- customers, funnel and board ----------------------------------------------------------

def stage_funnel(spark: SparkSession, src: str) -> DataFrame:
    """Customers per sales stage, zeros included."""
    return C.stage_funnel(_t(spark, src).customers)


def stage_board(spark: SparkSession, src: str) -> DataFrame:
    """Customer cards per stage with position and stage count."""
    return C.stage_board(_t(spark, src).customers)


def customer_labels(spark: SparkSession, src: str) -> DataFrame:
    """Display labels that tell namesakes apart."""
    return C.customer_labels(_t(spark, src).customers)


def customer_by_name(spark: SparkSession, src: str) -> DataFrame:
    """First customer and holder count per stored name."""
    return C.customer_by_name(_t(spark, src).customers)


def customer_cards(spark: SparkSession, src: str) -> DataFrame:
    """Profile card of every customer."""
    return C.customer_cards(_t(spark, src).customers)


def customer_match_keys(spark: SparkSession, src: str) -> DataFrame:
    """Match keys of every customer's name and code."""
    return C.customer_match_keys(_t(spark, src).customers)


def customer_duplicate_groups(spark: SparkSession, src: str) -> DataFrame:
    """Customers sharing a name match key."""
    return C.customer_duplicate_groups(_t(spark, src).customers)


def backfill_stage(spark: SparkSession, src: str) -> DataFrame:
    """Every customer's stage with the default filled in."""
    return C.backfill_stage(_t(spark, src).customers)


# --- search -------------------------------------------------------------------------------

def find_customers(spark: SparkSession, src: str) -> DataFrame:
    """Customers whose name or code contains the search text."""
    return SE.find_customers(_t(spark, src).customers)


def customer_search(spark: SparkSession, src: str) -> DataFrame:
    """Global customer search."""
    return SE.customer_search(_t(spark, src).customers)


def search_preview(spark: SparkSession, src: str) -> DataFrame:
    """First twenty customer hits in name order."""
    return SE.search_preview(_t(spark, src).customers)


def order_search(spark: SparkSession, src: str) -> DataFrame:
    """Global order search."""
    t = _t(spark, src)
    return SE.order_search(t.freight_orders, t.customers)


def search_counts(spark: SparkSession, src: str) -> DataFrame:
    """Customer and order hit counts of one search."""
    t = _t(spark, src)
    return SE.search_counts(t.customers, t.freight_orders)


# --- notes and follow-ups -----------------------------------------------------------------

def open_followups(spark: SparkSession, src: str) -> DataFrame:
    """Open follow-up tasks, earliest first."""
    t = _t(spark, src)
    return N.open_followups(t.notes, t.customers)


def followup_summary(spark: SparkSession, src: str) -> DataFrame:
    """Overdue and upcoming follow-up counts."""
    return N.followup_summary(_t(spark, src).notes)


def note_timeline(spark: SparkSession, src: str) -> DataFrame:
    """Every note with its reminder flag and timeline position."""
    return N.note_timeline(_t(spark, src).notes)


def reload_dropped_notes(spark: SparkSession, src: str) -> DataFrame:
    """Notes a replacing reload would delete."""
    t = _t(spark, src)
    return N.reload_dropped_notes(t.notes, t.customers)


# --- order and customer views -------------------------------------------------------------

def customer_history(spark: SparkSession, src: str) -> DataFrame:
    """Each customer's orders, newest first."""
    t = _t(spark, src)
    return V.customer_history(t.freight_orders, t.customers)


def customer_360(spark: SparkSession, src: str) -> DataFrame:
    """One summary row per customer."""
    t = _t(spark, src)
    return V.customer_360(t.customers, t.freight_orders, t.fees, t.notes)


def order_labels(spark: SparkSession, src: str) -> DataFrame:
    """One-line label of every order."""
    t = _t(spark, src)
    return V.order_labels(t.freight_orders, t.customers)


def order_status_tones(spark: SparkSession, src: str) -> DataFrame:
    """Tone of each order's statuses."""
    return V.order_status_tones(_t(spark, src).freight_orders)


def status_options(spark: SparkSession, src: str) -> DataFrame:
    """Cargo and payment status choice lists."""
    return V.status_options(_t(spark, src).freight_orders)


def receivables_report(spark: SparkSession, src: str) -> DataFrame:
    """Receivables formatted for export."""
    t = _t(spark, src)
    return V.receivables_report(t.freight_orders, t.customers)


def facet_values(spark: SparkSession, src: str) -> DataFrame:
    """Filter choices of the order statuses and audit table names."""
    t = _t(spark, src)
    return V.facet_values(t.freight_orders, t.audit_log)


# --- data quality and migrations ----------------------------------------------------------

def _stored(t: CrmTables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in ("profiles", "customers", "freight_orders", "fees", "notes", "audit_log")}


def check_constraints(spark: SparkSession, src: str) -> DataFrame:
    """Every row breaking a key, parent link, required value or the role list."""
    return Q.check_constraints(_stored(_t(spark, src)))


def junk_order_counts(spark: SparkSession, src: str) -> DataFrame:
    """Junk and remaining order counts."""
    return Q.junk_order_counts(_t(spark, src).freight_orders)


def quantity_to_text(spark: SparkSession, src: str) -> DataFrame:
    """Quantities back to their plain text form."""
    return Q.quantity_to_text(_t(spark, src).freight_orders)


# --- visibility by role and ownership ----------------------------------------------------

def role_flags(spark: SparkSession, src: str) -> DataFrame:
    """Per user: active director, active accountant, sees all rows."""
    return AC.role_flags(_t(spark, src).profiles)


def visible_customers(spark: SparkSession, src: str) -> DataFrame:
    """Which customers each user may see."""
    t = _t(spark, src)
    return AC.visible_customers(t.profiles, t.customers)


def visible_orders(spark: SparkSession, src: str) -> DataFrame:
    """Which orders each user may see."""
    t = _t(spark, src)
    return AC.visible_orders(t.profiles, t.customers, t.freight_orders)


def visible_fees(spark: SparkSession, src: str) -> DataFrame:
    """Which fee lines each user may see."""
    t = _t(spark, src)
    return AC.visible_fees(t.profiles, t.customers, t.freight_orders, t.fees)


def visible_notes(spark: SparkSession, src: str) -> DataFrame:
    """Which notes each user may see."""
    t = _t(spark, src)
    return AC.visible_notes(t.profiles, t.customers, t.notes)


def visible_audit(spark: SparkSession, src: str) -> DataFrame:
    """Which audit rows each user may see."""
    t = _t(spark, src)
    return AC.visible_audit(t.profiles, t.audit_log)


def dashboard_by_user(spark: SparkSession, src: str) -> DataFrame:
    """Each user's headline figures over what they may see."""
    t = _t(spark, src)
    return AC.dashboard_by_user(t.profiles, t.customers, t.freight_orders)


def followups_by_user(spark: SparkSession, src: str) -> DataFrame:
    """Each user's open follow-up counts over what they may see."""
    t = _t(spark, src)
    return AC.followups_by_user(t.profiles, t.customers, t.notes)


def receivables_by_user(spark: SparkSession, src: str) -> DataFrame:
    """Each user's owed orders and amount over what they may see."""
    t = _t(spark, src)
    return AC.receivables_by_user(t.profiles, t.customers, t.freight_orders)


def per_user_datasets(spark: SparkSession, src: str) -> DataFrame:
    """Per user, the number of customers, orders, fees and notes in their dataset."""
    return RU.run_per_user_datasets(spark, src, scratch_path(spark, "per-user"))


def authorize_changes(spark: SparkSession, src: str) -> DataFrame:
    """Allowed or refused, per change in the feed; the refused events are written to a table."""
    t = _t(spark, src)
    allowed = RU.checkpointed(AC.authorize_changes(t.change_event, t.profiles, t.customers, t.freight_orders, t.fees, t.notes, RU.checkpointed))
    return RU.write_held(t.change_event, allowed, "NOT allowed", scratch_path(spark, "refused"))


# --- changes and the audit trail ----------------------------------------------------------
# Each change writes the next version of its tables and appends its audit rows, then reports.

def _written(t: CrmTables, name: str, result: CH.ChangeResult) -> DataFrame:
    return RU.write_change(result, t, scratch_path(t.spark, name))


def insert_customers(spark: SparkSession, src: str) -> DataFrame:
    """New customer rows from insert requests."""
    t = _t(spark, src)
    return _written(t, "insert-customers", CH.insert_customers(t.change_event, t.customers, t.profiles))


def update_customers(spark: SparkSession, src: str) -> DataFrame:
    """The customers table after edit requests."""
    t = _t(spark, src)
    return _written(t, "update-customers", CH.update_customers(t.change_event, t.customers))


def delete_customers(spark: SparkSession, src: str) -> DataFrame:
    """Impact of deleting the requested customers."""
    t = _t(spark, src)
    return _written(t, "delete-customers", CH.delete_customers(t.change_event, t.customers, t.notes, t.freight_orders))


def delete_impact(spark: SparkSession, src: str) -> DataFrame:
    """Orders each requested customer deletion would unlink."""
    t = _t(spark, src)
    return CH.delete_impact(t.change_event, t.freight_orders)


def insert_orders(spark: SparkSession, src: str) -> DataFrame:
    """New orders from insert requests."""
    t = _t(spark, src)
    return _written(t, "insert-orders", CH.insert_orders(t.change_event, t.freight_orders))


def apply_order_edits(spark: SparkSession, src: str) -> DataFrame:
    """Orders patched by grid edits."""
    t = _t(spark, src)
    return _written(t, "apply-order-edits", CH.apply_order_edits(t.change_event, t.freight_orders))


def update_orders(spark: SparkSession, src: str) -> DataFrame:
    """Orders after overwriting their editable fields."""
    t = _t(spark, src)
    return _written(t, "update-orders", CH.update_orders(t.change_event, t.freight_orders))


def delete_orders(spark: SparkSession, src: str) -> DataFrame:
    """Requested order deletions and the fee lines removed with them."""
    t = _t(spark, src)
    return _written(t, "delete-orders", CH.delete_orders(t.change_event, t.freight_orders, t.fees))


def purge_junk_orders(spark: SparkSession, src: str) -> DataFrame:
    """Junk orders purged with their fees."""
    t = _t(spark, src)
    return _written(t, "purge-junk-orders", CH.purge_junk_orders(t.freight_orders, t.fees))


def move_stages(spark: SparkSession, src: str) -> DataFrame:
    """Customers moved to a new stage by board placements."""
    t = _t(spark, src)
    return _written(t, "move-stages", CH.move_stages(t.change_event, t.customers))


def insert_notes(spark: SparkSession, src: str) -> DataFrame:
    """New notes from note requests."""
    t = _t(spark, src)
    return _written(t, "insert-notes", CH.insert_notes(t.change_event, t.notes))


def set_notes_done(spark: SparkSession, src: str) -> DataFrame:
    """Follow-ups closed or reopened."""
    t = _t(spark, src)
    return _written(t, "set-notes-done", CH.set_notes_done(t.change_event, t.notes))


def note_updates(spark: SparkSession, src: str) -> DataFrame:
    """Notes after requested edits of text, follow-up date, customer and author."""
    t = _t(spark, src)
    return _written(t, "note-updates", CH.note_updates(t.change_event, t.notes))


def fee_changes(spark: SparkSession, src: str) -> DataFrame:
    """Fee lines that requests add, edit or delete."""
    t = _t(spark, src)
    return _written(t, "fee-changes", CH.fee_changes(t.change_event, t.fees))


def relink_orders(spark: SparkSession, src: str) -> DataFrame:
    """Orders without a customer whose shipper or consignee names one, and whom they were linked with."""
    t = _t(spark, src)
    return _written(t, "relink-orders", M.relink_orders(t.freight_orders, t.customers, cut=RU.checkpointed))


def merge_customers(spark: SparkSession, src: str) -> DataFrame:
    """Records of the same customer, the one kept of each, and the orders and notes that each had."""
    t = _t(spark, src)
    return _written(t, "merge-customers", M.merge_customers(t.customers, t.freight_orders, t.notes))


def restore_tables(spark: SparkSession, src: str) -> DataFrame:
    """Records removed, returned or reset to bring the tables back to how they stood at a moment."""
    t = _t(spark, src)
    tables = {name: getattr(t, name) for name in H.RESTORED.values()}
    return _written(t, "restore-tables", H.restore_tables(t.audit_log, tables, cut=RU.checkpointed))


def stage_history(spark: SparkSession, src: str) -> DataFrame:
    """How long each customer stayed in each sales stage, and where it went next."""
    return H.stage_history(_t(spark, src).audit_log)


def validate_change_batch(spark: SparkSession, src: str) -> DataFrame:
    """Issues that quarantine change events; these events are written to a table."""
    t = _t(spark, src)
    issues = RU.checkpointed(CH.validate_change_batch(t.change_event, t.customers, t.freight_orders, t.fees, t.notes, t.profiles))
    return RU.write_held(t.change_event, issues, "true", scratch_path(spark, "quarantined"))


def upsert_profiles(spark: SparkSession, src: str) -> DataFrame:
    """The profiles table after merging the roster, written as its next version."""
    t = _t(spark, src)
    # Files in the order of their names, rows as they stand in them.
    roster = t.roster.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("row_order"))
    return RU.write_next(CH.upsert_profiles(t.profiles, roster), scratch_path(spark, "profiles"), "profiles")


def audit_changes(spark: SparkSession, src: str) -> DataFrame:
    """Audit rows of the change feed, appended to a trail."""
    t = _t(spark, src)
    return RU.write_next(AU.audit_changes(t.change_event, t.profiles), scratch_path(spark, "audit"), "audit_log")


def recent_changes(spark: SparkSession, src: str) -> DataFrame:
    """The newest audit entries."""
    return AU.recent_changes(_t(spark, src).audit_log)


def field_changes(spark: SparkSession, src: str) -> DataFrame:
    """Each logged edit field by field, old and new."""
    return AU.field_changes(_t(spark, src).audit_log)


def audit_replay(spark: SparkSession, src: str) -> DataFrame:
    """Each audited record's latest state from the trail."""
    return AU.audit_replay(_t(spark, src).audit_log)


# --- workbook import ------------------------------------------------------------------------

def parse_workbook_cells(spark: SparkSession, src: str) -> DataFrame:
    """Every workbook cell read as a date and as an amount."""
    return IN.parse_workbook_cells(_t(spark, src).raw_sheet)


def workbook_header_map(spark: SparkSession, src: str) -> DataFrame:
    """How each sheet's headers map to columns."""
    return IN.workbook_header_map(_t(spark, src).raw_sheet)


def import_customers(spark: SparkSession, src: str) -> DataFrame:
    """Customers loaded from owned workbooks."""
    t = _t(spark, src)
    return RU.write_next(IN.import_customers(t.raw_sheet, t.manifest, t.profiles), scratch_path(spark, "import"), "customers")


def import_orders(spark: SparkSession, src: str) -> DataFrame:
    """Orders loaded from owned workbooks."""
    t = _t(spark, src)
    return RU.write_next(IN.import_orders(t.raw_sheet, t.manifest, t.profiles), scratch_path(spark, "import"), "freight_orders")


def import_fees(spark: SparkSession, src: str) -> DataFrame:
    """Fee lines loaded from owned workbooks."""
    t = _t(spark, src)
    return IN.import_fees(t.raw_sheet, t.manifest, t.profiles)


def import_rejects(spark: SparkSession, src: str) -> DataFrame:
    """Workbook rows the import does not load, with the reason."""
    t = _t(spark, src)
    return IN.import_rejects(t.raw_sheet, t.manifest, t.profiles)


def workbook_import(spark: SparkSession, src: str) -> DataFrame:
    """Append the workbooks' rows to the tables; the per-file load report."""
    return RU.run_workbook_import(spark, src, scratch_path(spark, "workbook-import"))


def read_workbooks(spark: SparkSession, src: str) -> DataFrame:
    """Sheet rows of the workbook files, ready for the import."""
    return RU.run_read_workbooks(spark, src, scratch_path(spark, "workbooks"))


# --- end-to-end jobs -------------------------------------------------------------------------

def apply_change_batch(spark: SparkSession, src: str) -> DataFrame:
    """Apply the feed; the outcome of every change (refused, unknown_record, rejected, superseded, applied)."""
    return RU.run_change_batch(spark, src, scratch_path(spark, "change-batch"))


def changed_row_counts(spark: SparkSession, src: str) -> DataFrame:
    """Rows that the feed adds to, removes from and changes in each table."""
    t = _t(spark, src)
    return RU.batch_row_counts(t, RU.batch_changes(t))


def changed_totals(spark: SparkSession, src: str) -> DataFrame:
    """Every figure of the reports that the feed moves, before and after."""
    return RU.run_changed_totals(spark, src, scratch_path(spark, "changed-totals"))


def export_order_lists(spark: SparkSession, src: str) -> DataFrame:
    """Rows per export file (owner, month) of the order list."""
    return RU.run_export_order_lists(spark, src, scratch_path(spark, "order-lists"))


def export_receivables(spark: SparkSession, src: str) -> DataFrame:
    """Owed orders and amount per owner's receivables file."""
    return RU.run_export_receivables(spark, src, scratch_path(spark, "receivables"))


def user_reports(spark: SparkSession, src: str) -> DataFrame:
    """The records that each report page shows to one user in sales."""
    return RU.run_user_reports(spark, src, scratch_path(spark, "user-reports"))


def audit_stream(spark: SparkSession, src: str) -> DataFrame:
    """The audit trail appended by streaming the change feed into a fresh folder under
    the session's checkpoint folder; returns everything the stream wrote."""
    base = scratch_path(spark, "audit-stream")
    return AS.run_audit_stream(spark, table_path(src, "change_event"), _t(spark, src).profiles,
                               f"{base}/sink", f"{base}/checkpoint")


def apply_change_stream(spark: SparkSession, src: str) -> DataFrame:
    """What becomes of each edit when the feed is applied as a stream, each edit on the data as it stands at its time."""
    base = scratch_path(spark, "change-stream")
    return CS.run_change_stream(spark, _t(spark, src), table_path(src, "change_event"), f"{base}/tables", f"{base}/progress")
