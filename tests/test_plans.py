"""Plan properties: reports stay in the JVM, filters reach the scan, scans read only needed columns."""

from __future__ import annotations

import re

import pytest

from cargosight.operators import reports as R
from cargosight.plans import jobs
from cargosight.sources.tables import CrmTables

REPORTS = [
    "dashboard_kpis", "month_over_month", "delivery_rate", "monthly_totals", "cargo_status_mix", "top_customers",
    "customer_totals", "order_totals", "fee_totals", "shipment_eta", "eta_summary", "receivables",
    "receivables_summary", "receivables_by_customer", "top_debtor", "trend_badges", "stage_funnel",
    "customer_labels", "customer_by_name", "customer_cards", "customer_match_keys", "find_customers",
    "customer_search", "search_preview", "order_search", "search_counts", "followup_summary", "order_labels",
    "order_status_tones", "receivables_report", "facet_values", "check_constraints", "junk_order_counts",
    "quantity_to_text", "role_flags", "visible_customers", "visible_orders", "dashboard_by_user",
    "followups_by_user", "receivables_by_user", "per_user_datasets", "authorize_changes",
    "validate_change_batch", "delete_impact", "audit_replay", "recent_changes", "workbook_header_map",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_report_plans(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_period_filter_and_columns_reach_the_scan(spark, sf_dir):
    t = CrmTables(spark, sf_dir)
    plan = _plan(R.dashboard_kpis(t.freight_orders, t.customers, days=90))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date", plan)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    orders_schema = [s for s in schemas if "order_date" in s][0]
    assert set(re.findall(r"(\w+):", orders_schema)) == {"order_date", "revenue", "profit", "payment_status"}


def test_top_k_is_a_bounded_sort(spark, sf_dir):
    t = CrmTables(spark, sf_dir)
    plan = _plan(R.top_customers(t.freight_orders, t.customers))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["visible_customers", "visible_orders", "visible_fees", "visible_notes",
                                  "visible_audit", "dashboard_by_user", "followups_by_user", "receivables_by_user",
                                  "per_user_datasets", "top_customers", "order_list", "stage_board"])
def test_no_cross_joins(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
