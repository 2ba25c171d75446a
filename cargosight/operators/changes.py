"""Bulk table changes from a feed of requested edits.

A change request is a ``change_event`` row: who acts, on which table and record,
which fields it sets (``changed_cols``) and a JSON payload (``new_row``). Each
operator takes the feed and the tables as they are and returns a ``ChangeResult``:
the report the operator is known for, the next version of every table it changes,
and the audit rows of the change. Nothing is rewritten in place; the caller writes
next versions to new locations (see ``plans.runs``).

Requests for one record are reduced to one row per record before any join (the
latest by ``changed_at`` then ``change_id`` wins), so joins against the stored
tables are one-to-one and a record with many requests cannot fan out.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargosight import schema as S
from cargosight import vocab
from cargosight.functions.clock import instant
from cargosight.functions.display import derive_profit
from cargosight.functions.text import blank_to_null, is_blank, strip_text
from cargosight.operators.access import role_flags
from cargosight.operators.customers import board_stage
from cargosight.operators.groups import rows_with, rows_without, set_apart, with_found
from cargosight.operators.quality import is_junk_order
from cargosight.operators.sequence import dense_sequence

DEFAULT_NOW = dt.datetime(2025, 1, 1, 0, 0, 0)

CUSTOMER_EDITABLE = ("customer_name", "company", "email", "phone", "country", "segment", "personality",
                     "remarks", "owner_id")
ORDER_EDITABLE = ("goods", "cargo_status", "payment_status", "cost", "revenue", "eta")
ORDER_TEXT = ("goods", "cargo_status", "payment_status")
AUDIT_COLUMNS = ("user_id", "table_name", "action", "record_id", "old_row", "new_row", "changed_at")

#: Stores the rows that a change finds or edits, of which its report, next tables and audit rows are all made.
Cut = Callable[[DataFrame], DataFrame]


def _not_stored(rows: DataFrame) -> DataFrame:
    return rows


@dataclass
class ChangeResult:
    """What a change produces: a report, next table versions and audit rows (without ids)."""
    report: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    audit: DataFrame | None = None


def _now(now) -> Column:
    return instant(now)


def requests(events: DataFrame, table: str, action: str) -> DataFrame:
    """Distinct requests for one table and action, with their payload (see ``with_payload``).

    Copies of a change share its change_id, so one copy of each is kept.
    """
    return with_payload(events.filter((F.col("table_name") == table) & (F.col("action") == action)).dropDuplicates(["change_id"]))


def with_payload(events: DataFrame) -> DataFrame:
    """Add the payload as a map, ``__p``, and the listed fields that it holds, ``__given``."""
    return events.withColumn("__p", F.from_json(F.col("new_row"), "map<string,string>")).withColumn(
        "__given", F.array_intersect("changed_cols", F.map_keys("__p")))


def p(name: str) -> Column:
    """A payload field as text (null when absent or JSON null)."""
    return F.col("__p").getItem(name)


def record_key(c: str = "record_id") -> Column:
    """The record id as a bigint when it is exactly the text of one, else null.

    Joining on this key lets the stored tables join on their own ``id`` column
    instead of casting every stored id to text.
    """
    k = F.col(c).try_cast("bigint")
    return F.when(k.cast("string") == F.col(c), k)


def lists(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("changed_cols"), F.lit(name)), F.lit(False))


def order_key() -> Column:
    """Request order: changed_at, then change_id."""
    return F.struct(F.col("changed_at"), F.col("change_id"))


def gives(name: str) -> Column:
    """True when a request lists a field and its payload holds it."""
    return F.coalesce(F.array_contains("__given", F.lit(name)), F.lit(False))


def latest_fields(reqs: DataFrame, values: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Per record, for each field, the value of the latest request (by changed_at, then
    change_id) that sets it, as ``__u_<field>``: a ``struct(v)``, so an explicit null
    differs from "not requested" (a null struct).

    ``values`` gives, per field, when a request sets it and to what. One aggregate per
    record id; partial aggregation keeps a busy record cheap.
    """
    aggs = [F.max_by(F.when(sets, F.struct(value.alias("v"))), F.when(sets, order_key())).alias(f"__u_{name}")
            for name, (sets, value) in values.items()]
    return reqs.filter(record_key().isNotNull()).groupBy(record_key().alias("__rid")).agg(
        *aggs, F.max(order_key()).alias("__last"), F.max_by(F.col("user_id"), order_key()).alias("__actor"))


def customer_values() -> dict[str, tuple[Column, Column]]:
    """When a request sets each editable field of a customer, and to what: '' is kept but for
    the segment, and a null name sets nothing."""
    values = {f: (gives(f), p(f)) for f in CUSTOMER_EDITABLE}
    values["customer_name"] = (gives("customer_name") & p("customer_name").isNotNull(), p("customer_name"))
    values["segment"] = (gives("segment"), F.nullif(p("segment"), F.lit("")))
    return values


def stage_value() -> dict[str, tuple[Column, Column]]:
    """The stage that a request places a customer in."""
    return {"stage": (lists("stage"), p("stage"))}


def order_values() -> dict[str, tuple[Column, Column]]:
    """When a request sets each editable field of an order, and to what, still as text."""
    return {f: (gives(f), p(f)) for f in ORDER_EDITABLE}


def _payload_columns(ddl: str, skip: tuple[str, ...]) -> list[Column]:
    """A table's columns, but for ``skip``, from the payload: typed, with blank text as null."""
    columns = []
    for f in S.T._parse_datatype_string(ddl).fields:
        if f.name in skip:
            continue
        if isinstance(f.dataType, S.T.StringType):
            value = blank_to_null(p(f.name))
        elif isinstance(f.dataType, S.T.DateType):
            value = F.try_to_date(p(f.name))
        else:
            value = p(f.name).try_cast(f.dataType)
        columns.append(value.alias(f.name))
    return columns


def _new_ids(rows: DataFrame, existing: DataFrame | None, order: list, name: str = "id") -> DataFrame:
    """Give new rows consecutive ids after the largest existing id, in the given order."""
    if existing is None:
        return dense_sequence(rows, order, name, 1)
    # Read once here: the numbered rows are worked out for each of a change's results.
    return dense_sequence(rows, order, name, existing.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).head()[0])


def audit_rows_of(rows: DataFrame, table: str, action: str, record_id: Column, old: Column | None,
                  new: Column | None, user: Column | None, when: Column) -> DataFrame:
    """An audit row, still without an id, for each row of a change."""
    return rows.select(
        (user if user is not None else F.lit(None)).cast("string").alias("user_id"), F.lit(table).alias("table_name"), F.lit(action).alias("action"),
        record_id.cast("string").alias("record_id"),
        (old if old is not None else F.lit(None)).cast("string").alias("old_row"),
        (new if new is not None else F.lit(None)).cast("string").alias("new_row"),
        when.cast("timestamp").alias("changed_at"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def _full_columns(df: DataFrame, ddl: str, overrides: dict[str, Column] | None = None) -> list[Column]:
    """A table's full column list over df, with missing columns as typed nulls and
    ``overrides`` replacing the named columns."""
    cols = []
    for f in S.T._parse_datatype_string(ddl).fields:
        if overrides and f.name in overrides:
            value = overrides[f.name]
        else:
            value = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return cols


def _full_row(df: DataFrame, ddl: str) -> DataFrame:
    """Project to a table's full column list, adding missing columns as nulls."""
    return df.select(*_full_columns(df, ddl))


def image(df: DataFrame, ddl: str, overrides: dict[str, Column] | None = None) -> Column:
    """JSON image of the full table row (null fields kept), for the audit trail;
    ``overrides`` gives the image of the row after those columns change."""
    return F.to_json(F.struct(*_full_columns(df, ddl, overrides)), {"ignoreNullFields": "false"})


# --- customers -----------------------------------------------------------------------------

INSERT_CUSTOMER_COLUMNS = ("change_id", "id", "owner_id", "customer_name", "company", "email", "phone", "country",
                           "segment", "personality", "remarks", "stage", "created_at", "updated_at")


def new_customers(events: DataFrame, profiles: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """The customers that insert requests ask for, still without ids."""
    flags = role_flags(profiles).select("user_id", F.col("is_director").alias("__director"))
    reqs = requests(events, "customers", "INSERT").filter(~is_blank(p("customer_name")))
    reqs = reqs.join(flags, "user_id", "left")
    director = F.coalesce(F.col("__director"), F.lit(False))
    return reqs.select(
        "change_id", F.col("user_id").alias("__actor"),
        F.when(director & ~is_blank(p("owner_id")), p("owner_id")).otherwise(F.col("user_id")).alias("owner_id"),
        *_payload_columns(S.CUSTOMERS, ("id", "owner_id", "stage", "created_at", "updated_at")),
        F.coalesce(blank_to_null(p("stage")), F.lit(vocab.DEFAULT_STAGE)).alias("stage"),
        _now(now).alias("created_at"), _now(now).alias("updated_at"),
    )


def insert_customers(events: DataFrame, customers: DataFrame, profiles: DataFrame, now=DEFAULT_NOW,
                     whole: DataFrame | None = None) -> ChangeResult:
    """New customers from insert requests: nameless ones are rejected, blank text takes
    the column default (the first stage for ``stage``, else null), and the owner is the
    acting user unless an active director names one. New ids follow those of ``whole``, if
    ``customers`` is only a part of it."""
    rows = _new_ids(new_customers(events, profiles, now), customers if whole is None else whole, [F.col("change_id")])
    audit = audit_rows_of(rows.withColumn("__img", image(rows, S.CUSTOMERS)), "customers", "INSERT", F.col("id"),
                   None, F.col("__img"), F.col("__actor"), _now(now))
    return ChangeResult(
        report=rows.select(*INSERT_CUSTOMER_COLUMNS),
        tables={"customers": customers.unionByName(_full_row(rows, S.CUSTOMERS))},
        audit=audit,
    )


UPDATE_CUSTOMER_COLUMNS = ("id", "customer_name", "company", "email", "phone", "country", "segment",
                           "personality", "remarks", "owner_id", "stage", "updated_at")


def _patch(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Join one request row per record onto the stored rows, of which only those with a request are shuffled."""
    return with_found(stored, "id", latest.withColumnRenamed("__rid", "id"))


def _hit(stored: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """The stored rows whose ``key`` is in ``found``, with its other columns."""
    return set_apart(stored, {key: found.select(key)})[0].join(found, key)


def update_customers(events: DataFrame, customers: DataFrame, now=DEFAULT_NOW, with_stage: bool = False, cut: Cut = _not_stored) -> ChangeResult:
    """Apply edit requests: each editable field takes the value of the latest request that
    sets it (see ``customer_values``); every requested customer gets
    ``updated_at = now`` even when nothing differs; unknown ids do nothing.

    ``with_stage`` also applies stage placements, by the rule of ``move_stages``, so
    that a request for both leaves one audit row.
    """
    fields = customer_values() | (stage_value() if with_stage else {})
    joined = _patch(customers, latest_fields(requests(events, "customers", "UPDATE"), fields))
    touched = F.col("__last").isNotNull()
    cols = []
    for c in customers.columns:
        if c in fields:
            requested, value = F.col(f"__u_{c}").isNotNull(), F.col(f"__u_{c}.v")
            if c == "stage":
                value = board_stage(value)
                requested = requested & (board_stage() != value)
            cols.append(F.when(requested, value).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(touched, _now(now)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    after = cut(joined.select(*cols, touched.alias("__touched"), F.col("__actor"),
                              F.when(touched, image(customers, S.CUSTOMERS)).alias("__old_img")))
    nxt = after.select(*customers.columns)
    audit = audit_rows_of(after.filter("__touched").withColumn("__new_img", image(nxt, S.CUSTOMERS)),
                   "customers", "UPDATE", F.col("id"), F.col("__old_img"), F.col("__new_img"),
                   F.col("__actor"), _now(now))
    return ChangeResult(report=nxt.select(*UPDATE_CUSTOMER_COLUMNS), tables={"customers": nxt}, audit=audit)


def _delete_targets(events: DataFrame, table: str) -> DataFrame:
    """Record ids of delete requests (as the stored bigint id), one row per id, with the acting user."""
    reqs = requests(events, table, "DELETE").filter(record_key().isNotNull())
    return reqs.groupBy(record_key().alias("id")).agg(F.max_by(F.col("user_id"), order_key()).alias("__actor"))


def delete_customers(events: DataFrame, customers: DataFrame, notes: DataFrame, orders: DataFrame,
                     now=DEFAULT_NOW, cut: Cut = _not_stored) -> ChangeResult:
    """Delete requested customers with their notes, unlink their orders (fees stay),
    and report per deleted customer how many notes went and orders were unlinked."""
    targets = _delete_targets(events, "customers")
    deleted = cut(_hit(customers, "id", targets))
    gone = deleted.select(F.col("id").alias("customer_id"), "__actor")
    notes_hit = _hit(notes, "customer_id", gone)
    orders_hit = _hit(orders, "customer_id", gone)
    n_counts = notes_hit.groupBy("customer_id").agg(F.count(F.lit(1)).alias("notes_removed"))
    o_counts = orders_hit.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_unlinked"))
    report = gone.select("customer_id").join(n_counts, "customer_id", "left").join(o_counts, "customer_id", "left")
    report = report.select("customer_id", F.coalesce("notes_removed", F.lit(0)).cast("long").alias("notes_removed"),
                           F.coalesce("orders_unlinked", F.lit(0)).cast("long").alias("orders_unlinked"))
    gone_ids = gone.select("customer_id")
    next_orders = with_found(orders, "customer_id", gone_ids.withColumn("__gone", F.lit(True))).select(
        *[F.when(F.col("__gone"), F.lit(None).cast("long")).otherwise(F.col(c)).alias(c) if c == "customer_id"
          else F.when(F.col("__gone"), _now(now)).otherwise(F.col(c)).alias(c) if c == "updated_at"
          else F.col(c) for c in orders.columns])
    unlinked = {"customer_id": F.lit(None), "updated_at": _now(now)}
    audit = _union([
        audit_rows_of(deleted, "customers", "DELETE", F.col("id"), image(deleted, S.CUSTOMERS), None, F.col("__actor"),
               _now(now)),
        audit_rows_of(notes_hit, "notes", "DELETE", F.col("id"), image(notes_hit, S.NOTES), None, F.col("__actor"),
               _now(now)),
        audit_rows_of(orders_hit, "orders", "UPDATE", F.col("id"), image(orders_hit, S.FREIGHT_ORDERS),
               image(orders_hit, S.FREIGHT_ORDERS, unlinked), F.col("__actor"), _now(now)),
    ])
    return ChangeResult(
        report=report,
        tables={
            "customers": rows_without(customers, "id", gone_ids),
            "notes": rows_without(notes, "customer_id", gone_ids),
            "freight_orders": next_orders,
        },
        audit=audit,
    )


def _record_ids(events: DataFrame, table: str, *actions: str) -> DataFrame:
    """Ids of the stored rows of one table that requests name, for all actions or the given ones."""
    asked = events.filter((F.col("table_name") == table) & (F.col("action").isin(*actions) if actions else F.lit(True)))
    return asked.select(record_key().alias("id")).filter("id IS NOT NULL")


def split_touched(events: DataFrame, tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split ``customers``, ``freight_orders``, ``fees`` and ``notes`` into the rows that requests may touch and those that stay.

    Touched are the rows named in a request, the notes and orders of a customer to delete, and the fees of an order to delete.
    """
    lost_customers, lost_orders = (_record_ids(events, feed, "DELETE") for feed in ("customers", "orders"))
    asked = {
        "customers": {"id": _record_ids(events, "customers")},
        "freight_orders": {"id": _record_ids(events, "orders"), "customer_id": lost_customers},
        "fees": {"id": _record_ids(events, "fees"), "order_id": lost_orders},
        "notes": {"id": _record_ids(events, "notes"), "customer_id": lost_customers},
    }
    parts = {name: set_apart(tables[name], ids) for name, ids in asked.items()}
    return {name: part[0] for name, part in parts.items()}, {name: part[1] for name, part in parts.items()}


def delete_impact(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders each requested customer deletion would unlink (0 when none; unknown ids too)."""
    candidates = requests(events, "customers", "DELETE").select(
        F.col("record_id").try_cast("bigint").alias("customer_id")).filter(F.col("customer_id").isNotNull()).distinct()
    counts = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"))
    return candidates.join(counts, "customer_id", "left").select(
        "customer_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))


DELETE_IMPACT_SQL = """
WITH c AS (SELECT DISTINCT TRY_CAST(record_id AS BIGINT) AS customer_id FROM change_event
           WHERE table_name = 'customers' AND action = 'DELETE')
SELECT c.customer_id, CAST(COUNT(o.id) AS BIGINT) AS orders
FROM c LEFT JOIN freight_orders o ON o.customer_id = c.customer_id
WHERE c.customer_id IS NOT NULL GROUP BY c.customer_id
"""


# --- orders --------------------------------------------------------------------------------

def form_profit(cost: Column, revenue: Column) -> tuple[Column, Column, Column]:
    """The form rule: profit = revenue - cost reading nulls as 0, null when both are 0;
    then a zero price is stored as null. Returns (cost, revenue, profit)."""
    profit = derive_profit(revenue, cost, "form")
    return F.nullif(cost, F.lit(0)).cast("decimal(20,4)"), F.nullif(revenue, F.lit(0)).cast("decimal(20,4)"), profit


INSERT_ORDER_COLUMNS = ("change_id", "id", "customer_id", "goods", "cargo_status", "payment_status", "cost",
                        "revenue", "profit", "eta", "created_at", "updated_at")


def new_orders(events: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """The orders that insert requests ask for, still without ids."""
    reqs = requests(events, "orders", "INSERT")
    typed = reqs.select(
        "change_id", F.col("user_id").alias("__actor"),
        *_payload_columns(S.FREIGHT_ORDERS, ("id", "profit", "created_at", "updated_at")),
        _now(now).alias("created_at"), _now(now).alias("updated_at"))
    ok = typed.filter(F.col("customer_id").isNotNull()
                      & ~F.coalesce(F.col("cost") < 0, F.lit(False)) & ~F.coalesce(F.col("revenue") < 0, F.lit(False)))
    cost, revenue, profit = form_profit(F.col("cost"), F.col("revenue"))
    return ok.withColumns({"cost": cost, "revenue": revenue, "profit": profit})


def insert_orders(events: DataFrame, orders: DataFrame, now=DEFAULT_NOW, whole: DataFrame | None = None) -> ChangeResult:
    """New orders: a customer and non-negative prices are required; profit by the form
    rule (any payload profit is ignored); other fields are copied, blank text as null.
    New ids follow those of ``whole``, if ``orders`` is only a part of it."""
    rows = _new_ids(new_orders(events, now), orders if whole is None else whole, [F.col("change_id")])
    audit = audit_rows_of(rows.withColumn("__img", image(rows, S.FREIGHT_ORDERS)), "orders", "INSERT", F.col("id"),
                   None, F.col("__img"), F.col("__actor"), _now(now))
    return ChangeResult(report=rows.select(*INSERT_ORDER_COLUMNS),
                        tables={"freight_orders": orders.unionByName(_full_row(rows, S.FREIGHT_ORDERS))},
                        audit=audit)


def _text_key(c: Column) -> Column:
    return F.coalesce(strip_text(c), F.lit(""))


EDIT_ORDER_COLUMNS = ("id", "changed_cols", "goods", "cargo_status", "payment_status", "cost", "revenue",
                      "profit", "eta")


def apply_order_edits(events: DataFrame, orders: DataFrame, now=DEFAULT_NOW, log_all: bool = False, cut: Cut = _not_stored) -> ChangeResult:
    """Grid edits: patch only fields that really changed and recompute profit when a price changed.

    Texts compare trimmed with null equal to '' (a patched text is stored trimmed, or
    null when empty); prices compare as numbers (null differs from 0); ETA as a date.
    Profit after a price change is revenue - cost reading nulls as 0 (zero prices kept).
    The next table is one pass over the stored orders left-joined to one request row per order.
    ``log_all`` also writes audit rows for requested orders in which nothing changed.
    """
    joined = _patch(orders, latest_fields(requests(events, "orders", "UPDATE"), order_values()))
    proposed = {
        "goods": F.col("__u_goods.v"), "cargo_status": F.col("__u_cargo_status.v"),
        "payment_status": F.col("__u_payment_status.v"),
        "cost": F.col("__u_cost.v").try_cast("decimal(20,4)"),
        "revenue": F.col("__u_revenue.v").try_cast("decimal(20,4)"),
        "eta": F.try_to_date(F.col("__u_eta.v")),
    }
    changed = {}
    for f in ORDER_EDITABLE:
        listed = F.col(f"__u_{f}").isNotNull()
        if f in ORDER_TEXT:
            differs = _text_key(proposed[f]) != _text_key(F.col(f))
        else:
            differs = ~proposed[f].eqNullSafe(F.col(f))
        changed[f] = F.coalesce(listed & differs, F.lit(False))
    new = {}
    for f in ORDER_EDITABLE:
        value = F.nullif(strip_text(proposed[f]), F.lit("")) if f in ORDER_TEXT else proposed[f]
        new[f] = F.when(changed[f], value).otherwise(F.col(f))
    price_changed = changed["cost"] | changed["revenue"]
    profit = F.when(price_changed, derive_profit(new["revenue"], new["cost"], "grid")).otherwise(F.col("profit"))
    cols = F.array_compact(F.array(*[F.when(changed[f], F.lit(f)) for f in ORDER_EDITABLE],
                                   F.when(price_changed, F.lit("profit"))))
    touched = F.size(cols) > 0
    after = cut(joined.select(
        *[new[c].alias(c) if c in ORDER_EDITABLE else profit.alias(c) if c == "profit"
          else F.when(touched, _now(now)).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
          for c in orders.columns],
        cols.alias("changed_cols"), touched.alias("__touched"), F.col("__last"), F.col("__actor"),
        F.when(F.col("__last").isNotNull(), image(orders, S.FREIGHT_ORDERS)).alias("__old_img"),
    ))
    patched = after.filter("__touched")
    logged = after.filter(F.col("__last").isNotNull()) if log_all else patched
    audit = audit_rows_of(logged.withColumn("__new_img", image(logged, S.FREIGHT_ORDERS)), "orders", "UPDATE",
                   F.col("id"), F.col("__old_img"), F.col("__new_img"), F.col("__actor"), _now(now))
    return ChangeResult(report=patched.select(*EDIT_ORDER_COLUMNS),
                        tables={"freight_orders": after.select(*orders.columns)}, audit=audit)


UPDATE_ORDER_COLUMNS = ("id", "goods", "cargo_status", "payment_status", "cost", "revenue", "profit", "eta")


def update_orders(events: DataFrame, orders: DataFrame, now=DEFAULT_NOW) -> ChangeResult:
    """Overwrite the six editable fields from the latest request per order (a missing key
    means null), with profit by the form rule."""
    reqs = requests(events, "orders", "UPDATE")
    latest = reqs.filter(record_key().isNotNull()).groupBy(record_key().alias("__rid")).agg(
        F.max_by(F.col("__p"), order_key()).alias("__lp"), F.max_by(F.col("user_id"), order_key()).alias("__actor"),
        F.max(order_key()).alias("__last"))
    joined = _patch(orders, latest)
    lp, hit = F.col("__lp"), F.col("__last").isNotNull()
    cost, revenue, profit = form_profit(lp.getItem("cost").try_cast("decimal(20,4)"),
                                        lp.getItem("revenue").try_cast("decimal(20,4)"))
    new = {
        "goods": lp.getItem("goods"), "cargo_status": lp.getItem("cargo_status"),
        "payment_status": lp.getItem("payment_status"), "cost": cost, "revenue": revenue, "profit": profit,
        "eta": F.try_to_date(lp.getItem("eta")), "updated_at": _now(now),
    }
    after = joined.select(
        *[F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in orders.columns],
        hit.alias("__touched"), F.col("__actor"), image(orders, S.FREIGHT_ORDERS).alias("__old_img"),
    )
    patched = after.filter("__touched")
    audit = audit_rows_of(patched.withColumn("__new_img", image(patched, S.FREIGHT_ORDERS)), "orders", "UPDATE",
                   F.col("id"), F.col("__old_img"), F.col("__new_img"), F.col("__actor"), _now(now))
    return ChangeResult(report=patched.select(*UPDATE_ORDER_COLUMNS),
                        tables={"freight_orders": after.select(*orders.columns)}, audit=audit)


def _delete_orders_with_fees(doomed: DataFrame, orders: DataFrame, fees: DataFrame, now,
                             audit_orders: bool) -> ChangeResult:
    ids = doomed.select(F.col("id").alias("order_id"), "__actor")
    fees_hit = _hit(fees, "order_id", ids)
    counts = fees_hit.groupBy("order_id").agg(F.count(F.lit(1)).alias("fees_removed"))
    report = ids.select("order_id").join(counts, "order_id", "left").select(
        "order_id", F.coalesce("fees_removed", F.lit(0)).cast("long").alias("fees_removed"))
    audits = [audit_rows_of(fees_hit, "fees", "DELETE", F.col("id"), image(fees_hit, S.FEES), None, F.col("__actor"),
                     _now(now))]
    if audit_orders:
        audits.append(audit_rows_of(doomed, "orders", "DELETE", F.col("id"), image(doomed, S.FREIGHT_ORDERS), None,
                             F.col("__actor"), _now(now)))
    return ChangeResult(
        report=report,
        tables={"freight_orders": rows_without(orders, "id", ids), "fees": rows_without(fees, "order_id", ids)},
        audit=_union(audits),
    )


def delete_orders(events: DataFrame, orders: DataFrame, fees: DataFrame, now=DEFAULT_NOW, cut: Cut = _not_stored) -> ChangeResult:
    """Delete requested orders and their fee lines; report removed fees per deleted order."""
    targets = _delete_targets(events, "orders")
    doomed = cut(_hit(orders, "id", targets))
    return _delete_orders_with_fees(doomed, orders, fees, now, audit_orders=True)


def purge_junk_orders(orders: DataFrame, fees: DataFrame, now=DEFAULT_NOW) -> ChangeResult:
    """Delete junk orders (no customer, no content) and their fees. The cascaded fee
    deletions are audited, the order deletions are not. Purging the result purges nothing."""
    doomed = orders.filter(is_junk_order()).withColumn("__actor", F.lit(None).cast("string"))
    return _delete_orders_with_fees(doomed, orders, fees, now, audit_orders=False)


DELETE_ORDERS_SQL = """
WITH d AS (SELECT o.id FROM freight_orders o
           WHERE CAST(o.id AS VARCHAR) IN (SELECT record_id FROM change_event
                                          WHERE table_name = 'orders' AND action = 'DELETE'))
SELECT d.id AS order_id, CAST(COUNT(f.id) AS BIGINT) AS fees_removed
FROM d LEFT JOIN fees f ON f.order_id = d.id GROUP BY d.id
"""

DELETE_CUSTOMERS_SQL = """
WITH d AS (SELECT c.id FROM customers c
           WHERE CAST(c.id AS VARCHAR) IN (SELECT record_id FROM change_event
                                          WHERE table_name = 'customers' AND action = 'DELETE'))
SELECT d.id AS customer_id,
       CAST((SELECT COUNT(*) FROM notes n WHERE n.customer_id = d.id) AS BIGINT) AS notes_removed,
       CAST((SELECT COUNT(*) FROM freight_orders o WHERE o.customer_id = d.id) AS BIGINT) AS orders_unlinked
FROM d
"""


# --- stages and notes ---------------------------------------------------------------------

def move_stages(events: DataFrame, customers: DataFrame, now=DEFAULT_NOW) -> ChangeResult:
    """Apply board placements: the latest stage request per customer, moving only those
    whose stage really changes (blank reads as the first stage on both sides, so
    applying the same placements again moves nobody)."""
    joined = _patch(customers, latest_fields(requests(events, "customers", "UPDATE").filter(lists("stage")),
                                             stage_value()))
    old_stage, new_stage = board_stage("stage"), board_stage("__u_stage.v")
    moves = F.col("__u_stage").isNotNull() & (old_stage != new_stage)
    after = joined.select(
        *[F.when(moves, new_stage).otherwise(F.col(c)).alias(c) if c == "stage"
          else F.when(moves, _now(now)).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
          for c in customers.columns],
        moves.alias("__moved"), old_stage.alias("__old_stage"), "__actor",
        image(customers, S.CUSTOMERS).alias("__old_img"))
    moved = after.filter("__moved")
    report = moved.select(F.col("id").alias("customer_id"), F.col("__old_stage").alias("old_stage"),
                          F.col("stage").alias("new_stage"))
    audit = audit_rows_of(moved.withColumn("__new_img", image(moved, S.CUSTOMERS)), "customers", "UPDATE", F.col("id"),
                   F.col("__old_img"), F.col("__new_img"), F.col("__actor"), _now(now))
    return ChangeResult(report=report, tables={"customers": after.select(*customers.columns)}, audit=audit)


INSERT_NOTE_COLUMNS = ("change_id", "id", "customer_id", "user_id", "body", "follow_up_date", "done", "created_at")


def new_notes(events: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """The notes that insert requests ask for, still without ids."""
    return requests(events, "notes", "INSERT").select(
        "change_id", p("customer_id").try_cast("bigint").alias("customer_id"), F.col("user_id"),
        strip_text(p("body")).alias("body"), F.try_to_date(p("follow_up_date")).alias("follow_up_date"),
        F.lit(False).alias("done"), _now(now).alias("created_at"),
    ).filter(F.col("body").isNotNull() & (F.col("body") != ""))


def insert_notes(events: DataFrame, notes: DataFrame | None = None, now=DEFAULT_NOW, whole: DataFrame | None = None) -> ChangeResult:
    """New notes: trimmed non-blank body, optional follow-up date, the acting user as author.
    New ids follow those of ``whole``, if ``notes`` is only a part of it."""
    rows = _new_ids(new_notes(events, now), notes if whole is None else whole, [F.col("change_id")])
    audit = audit_rows_of(rows.withColumn("__img", image(rows, S.NOTES)), "notes", "INSERT", F.col("id"), None,
                   F.col("__img"), F.col("user_id"), _now(now))
    tables = {"notes": notes.unionByName(_full_row(rows, S.NOTES))} if notes is not None else {}
    return ChangeResult(report=rows.select(*INSERT_NOTE_COLUMNS), tables=tables, audit=audit)


def set_notes_done(events: DataFrame, notes: DataFrame, now=DEFAULT_NOW) -> ChangeResult:
    """Close or reopen follow-ups: the latest request per note sets ``done`` (a null value
    leaves it). Every existing note with a request is listed, changed or not."""
    reqs = requests(events, "notes", "UPDATE").filter(lists("done"))
    latest = reqs.filter(record_key().isNotNull()).groupBy(record_key().alias("__rid")).agg(
        F.max_by(F.struct(p("done").try_cast("boolean").alias("v")), order_key()).alias("__d"),
        F.max_by(F.col("user_id"), order_key()).alias("__actor"))
    joined = _patch(notes, latest)
    hit = F.col("__d").isNotNull()
    after = joined.select(
        *[F.coalesce(F.col("__d.v"), F.col("done")).alias(c) if c == "done" else F.col(c) for c in notes.columns],
        hit.alias("__touched"), F.col("done").alias("__before"), "__actor", image(notes, S.NOTES).alias("__old_img"))
    touched = after.filter("__touched")
    report = touched.select("id", F.col("__before").alias("done_before"), F.col("done").alias("done_after"))
    audit = audit_rows_of(touched.withColumn("__new_img", image(touched, S.NOTES)), "notes", "UPDATE", F.col("id"),
                   F.col("__old_img"), F.col("__new_img"), F.col("__actor"), _now(now))
    return ChangeResult(report=report, tables={"notes": after.select(*notes.columns)}, audit=audit)


# --- batch validation ---------------------------------------------------------------------

def validate_change_batch(events: DataFrame, customers: DataFrame, orders: DataFrame, fees: DataFrame, notes: DataFrame,
                          profiles: DataFrame, cut: Cut = _not_stored) -> DataFrame:
    """Issues that quarantine a change before it is applied, one row per (change_id, issue):
    'repeated', 'unknown_record', 'unknown_user', 'superseded' and 'bad_payload'.

    ``cut`` stores what the checks need of each change, without its payload, so the feed is read once.
    """
    keys = F.json_object_keys(F.col("new_row"))
    missing = F.exists(F.coalesce(F.col("changed_cols"), F.array().cast("array<string>")),
                       lambda c: ~F.coalesce(F.array_contains(keys, c), F.lit(False)))
    bad = (F.col("new_row").isNotNull() & keys.isNull()) | ((F.col("action") == "UPDATE") & missing)
    needed = ["user_id", "table_name", "action", "record_id", "changed_at", "__bad"]
    ev = cut(events.withColumn("__bad", bad).groupBy("change_id").agg(F.count(F.lit(1)).alias("__copies"), *[F.first(c).alias(c) for c in needed])
             .withColumn("__rid", record_key()))
    targeted = ev.filter(F.col("action").isin("UPDATE", "DELETE"))
    known = _union([
        rows_with(df.select("id"), "id", targeted.filter(F.col("table_name") == t).select("__rid")).select(F.lit(t).alias("table_name"), F.col("id").alias("__rid"))
        for t, df in (("customers", customers), ("orders", orders), ("fees", fees), ("notes", notes))])
    users = profiles.select(F.col("id").alias("user_id"))
    on_record = ev.filter(F.col("record_id").isNotNull())
    last = on_record.groupBy("table_name", "record_id").agg(F.max(order_key()).alias("__last"))
    found = {
        "repeated": ev.filter("__copies > 1"),
        "unknown_record": targeted.join(known, ["table_name", "__rid"], "left_anti"),
        "unknown_user": ev.filter(F.col("user_id").isNotNull()).join(users, "user_id", "left_anti"),
        "superseded": on_record.join(last, ["table_name", "record_id"]).filter(order_key() < F.col("__last")),
        "bad_payload": ev.filter("__bad"),
    }
    return _union([rows.select("change_id", F.lit(issue).alias("issue")) for issue, rows in found.items()])


VALIDATE_CHANGE_BATCH_SQL = """
WITH ev AS (SELECT DISTINCT ON (change_id) * FROM change_event),
known AS (SELECT 'customers' AS table_name, CAST(id AS VARCHAR) AS record_id FROM customers
          UNION ALL SELECT 'orders', CAST(id AS VARCHAR) FROM freight_orders
          UNION ALL SELECT 'fees', CAST(id AS VARCHAR) FROM fees
          UNION ALL SELECT 'notes', CAST(id AS VARCHAR) FROM notes)
SELECT change_id, 'repeated' AS issue FROM change_event GROUP BY change_id HAVING COUNT(*) > 1
UNION ALL
SELECT change_id, 'unknown_record' FROM ev WHERE action IN ('UPDATE', 'DELETE')
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.table_name = ev.table_name AND k.record_id = ev.record_id)
UNION ALL
SELECT change_id, 'unknown_user' FROM ev WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM profiles)
UNION ALL
SELECT e.change_id, 'superseded' FROM ev e WHERE e.record_id IS NOT NULL AND EXISTS (
  SELECT 1 FROM ev f WHERE f.table_name = e.table_name AND f.record_id = e.record_id
    AND (f.changed_at > e.changed_at OR (f.changed_at = e.changed_at AND f.change_id > e.change_id)))
UNION ALL
SELECT change_id, 'bad_payload' FROM ev
WHERE (new_row IS NOT NULL AND json_type(try_cast(new_row AS JSON)) IS DISTINCT FROM 'OBJECT')
   OR (action = 'UPDATE'
       AND len(list_filter(changed_cols, lambda c: NOT COALESCE(list_contains(json_keys(new_row), c), false))) > 0)
"""


# --- users ---------------------------------------------------------------------------------

def _user_id_for(email: Column) -> Column:
    """A stable uuid-shaped id derived from the e-mail, so a re-run gives the same id."""
    h = F.sha2(F.concat(F.lit("cargosight-user:"), email), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def upsert_profiles(profiles: DataFrame, roster: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Merge a roster into profiles: a known e-mail (exact match) keeps its id and
    created_at and takes the roster name and role and becomes active; a new e-mail
    gets a new id. Empty e-mails and roles outside the role list are skipped; for a
    repeated e-mail the last roster row wins, by the column ``row_order`` if there is one."""
    ordered = roster.withColumn("__pos", F.col("row_order") if "row_order" in roster.columns else F.monotonically_increasing_id())
    valid = ordered.filter((F.col("email") != "") & F.col("role").isin(*vocab.ROLES))
    last = valid.groupBy("email").agg(F.max_by(F.struct("full_name", "role"), "__pos").alias("r"))
    last = last.select("email", F.col("r.full_name").alias("__name"), F.col("r.role").alias("__role"),
                       F.lit(True).alias("__listed"))
    merged = profiles.join(last, "email", "full")
    matched = F.col("id").isNotNull() & F.coalesce(F.col("__listed"), F.lit(False))
    new = F.col("id").isNull()
    return merged.select(
        F.when(new, _user_id_for(F.col("email"))).otherwise(F.col("id")).alias("id"),
        F.when(matched | new, F.col("__name")).otherwise(F.col("full_name")).alias("full_name"),
        F.when(matched | new, F.col("__role")).otherwise(F.col("role")).alias("role"),
        F.when(matched | new, F.lit(True)).otherwise(F.col("active")).alias("active"),
        F.when(new, _now(now)).otherwise(F.col("created_at")).alias("created_at"),
        "email",
    )


# --- fee lines and note edits ---------------------------------------------------------------

FEE_CHANGE_COLUMNS = ("action", "ref", "id", "order_id", "description", "amount", "fee_type")
NOTE_UPDATE_COLUMNS = ("id", "customer_id", "user_id", "body", "follow_up_date")


def patch_rows(events: DataFrame, stored: DataFrame, feed_table: str, values: dict[str, tuple[Column, Column]],
               ddl: str, now=DEFAULT_NOW, only_set: bool = False, cut: Cut = _not_stored) -> ChangeResult:
    """Apply update requests field by field (see ``latest_fields``); other fields stay.

    Reports and audits every stored row with a request, or with ``only_set`` only those
    in which some request sets a field.
    """
    joined = _patch(stored, latest_fields(requests(events, feed_table, "UPDATE"), values))
    requested = F.col("__last").isNotNull()
    if only_set:
        requested = functools.reduce(Column.__or__, [F.col(f"__u_{f}").isNotNull() for f in values])
    after = cut(joined.select(
        *[F.when(F.col(f"__u_{c}").isNotNull(), F.col(f"__u_{c}.v")).otherwise(F.col(c)).alias(c)
          if c in values else F.col(c) for c in stored.columns],
        requested.alias("__touched"), "__actor", F.when(requested, image(stored, ddl)).alias("__old_img")))
    touched = after.filter("__touched")
    audit = audit_rows_of(touched.withColumn("__new_img", image(touched, ddl)), feed_table, "UPDATE", F.col("id"),
                   F.col("__old_img"), F.col("__new_img"), F.col("__actor"), _now(now))
    return ChangeResult(report=touched.select(*stored.columns), tables={feed_table: after.select(*stored.columns)},
                        audit=audit)


def _note_values() -> dict[str, tuple[Column, Column]]:
    body = strip_text(p("body"))
    return {
        "customer_id": (gives("customer_id"), p("customer_id").try_cast("bigint")),
        "user_id": (gives("user_id"), p("user_id")),
        "body": (gives("body") & (F.coalesce(body, F.lit("")) != ""), body),
        "follow_up_date": (gives("follow_up_date"), F.try_to_date(p("follow_up_date"))),
    }


def note_values() -> dict[str, tuple[Column, Column]]:
    """When a request sets each field of a note, the done flag included, and to what."""
    done = p("done").try_cast("boolean")
    return {**_note_values(), "done": (lists("done") & done.isNotNull(), done)}


def note_updates(events: DataFrame, notes: DataFrame, now=DEFAULT_NOW) -> ChangeResult:
    """Edit notes: text (trimmed; a blank one sets nothing, so a note never loses its text),
    follow-up date, customer and author. Lists every note in which a request sets a field."""
    result = patch_rows(events, notes, "notes", _note_values(), S.NOTES, now, only_set=True)
    return ChangeResult(result.report.select(*NOTE_UPDATE_COLUMNS), result.tables, result.audit)


def edit_notes(events: DataFrame, notes: DataFrame, now=DEFAULT_NOW, cut: Cut = _not_stored) -> ChangeResult:
    """``note_updates`` and ``set_notes_done`` in one pass, with one audit row per requested note."""
    return patch_rows(events, notes, "notes", note_values(), S.NOTES, now, cut=cut)


def new_fees(events: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """New fee lines from insert requests, as given (text untrimmed), still without ids."""
    return requests(events, "fees", "INSERT").select(
        "change_id", F.col("user_id").alias("__actor"), p("order_id").try_cast("bigint").alias("order_id"),
        p("description").alias("description"), p("amount").try_cast("decimal(20,4)").alias("amount"),
        p("fee_type").alias("fee_type"), _now(now).alias("created_at"))


def fee_values() -> dict[str, tuple[Column, Column]]:
    """When a request sets each field of a fee line, and to what."""
    return {"order_id": (gives("order_id"), p("order_id").try_cast("bigint")),
            "description": (gives("description"), p("description")),
            "amount": (gives("amount"), p("amount").try_cast("decimal(20,4)")),
            "fee_type": (gives("fee_type"), p("fee_type"))}


def fee_changes(events: DataFrame, fees: DataFrame, now=DEFAULT_NOW, whole: DataFrame | None = None, cut: Cut = _not_stored) -> ChangeResult:
    """Insert, edit and delete fee lines, listing every line touched: new ones by the
    change that asked for them, the others by id. A deleted line is listed once, as it was.
    New ids follow those of ``whole``, if ``fees`` is only a part of it."""
    removed = delete_rows(events, fees, "fees", S.FEES, now, cut)
    edited = patch_rows(events, removed.tables["fees"], "fees", fee_values(), S.FEES, now, cut=cut)
    added = _new_ids(new_fees(events, now), fees if whole is None else whole, [F.col("change_id")])
    added_audit = audit_rows_of(added.withColumn("__img", image(added, S.FEES)), "fees", "INSERT", F.col("id"), None,
                         F.col("__img"), F.col("__actor"), _now(now))
    report = _union([
        rows.withColumns({"action": F.lit(action), "ref": F.col(ref)}).select(*FEE_CHANGE_COLUMNS)
        for action, ref, rows in (("INSERT", "change_id", added), ("UPDATE", "id", edited.report),
                                  ("DELETE", "id", removed.report))])
    return ChangeResult(report, {"fees": edited.tables["fees"].unionByName(_full_row(added, S.FEES))},
                        _union([added_audit, edited.audit, removed.audit]))


def delete_rows(events: DataFrame, stored: DataFrame, feed_table: str, ddl: str, now=DEFAULT_NOW, cut: Cut = _not_stored) -> ChangeResult:
    """Remove the rows named by delete requests."""
    targets = cut(_delete_targets(events, feed_table))
    doomed = _hit(stored, "id", targets)
    audit = audit_rows_of(doomed, feed_table, "DELETE", F.col("id"), image(doomed, ddl), None, F.col("__actor"), _now(now))
    return ChangeResult(report=doomed.select(*stored.columns),
                        tables={feed_table: rows_without(stored, "id", targets)}, audit=audit)


def insert_rejected(events: DataFrame) -> DataFrame:
    """change_ids of insert requests that the insert rules reject."""
    ev = events.dropDuplicates(["change_id"]).withColumn("__p", F.from_json(F.col("new_row"), "map<string,string>"))
    ins = F.col("action") == "INSERT"
    cost, rev = p("cost").try_cast("decimal(20,4)"), p("revenue").try_cast("decimal(20,4)")
    rule = (
        F.when(F.col("table_name") == "customers", is_blank(p("customer_name")))
        .when(F.col("table_name") == "orders",
              p("customer_id").try_cast("bigint").isNull() | F.coalesce(cost < 0, F.lit(False))
              | F.coalesce(rev < 0, F.lit(False)))
        .when(F.col("table_name") == "notes", F.coalesce(strip_text(p("body")), F.lit("")) == "")
        .otherwise(F.lit(False))
    )
    return ev.filter(ins & rule).select("change_id")


PURGE_JUNK_ORDERS_SQL = f"""
SELECT o.id AS order_id, CAST(COUNT(f.id) AS BIGINT) AS fees_removed
FROM freight_orders o LEFT JOIN fees f ON f.order_id = o.id
WHERE {" AND ".join(f"o.{c} IS NULL" for c in ("customer_id",) + vocab.ORDER_CONTENT_FIELDS)}
GROUP BY o.id
"""

MOVE_STAGES_SQL = """
WITH r AS (SELECT DISTINCT ON (change_id) * FROM change_event
           WHERE table_name = 'customers' AND action = 'UPDATE' AND list_contains(changed_cols, 'stage')),
l AS (SELECT record_id, arg_max_null(json_extract_string(new_row, '$.stage'), (changed_at, change_id)) AS placement
      FROM r GROUP BY record_id),
m AS (SELECT c.id AS customer_id, COALESCE(NULLIF(c.stage, ''), 'Tiềm năng') AS old_stage,
             COALESCE(NULLIF(l.placement, ''), 'Tiềm năng') AS new_stage
      FROM customers c JOIN l ON CAST(c.id AS VARCHAR) = l.record_id)
SELECT * FROM m WHERE old_stage <> new_stage
"""

SET_NOTES_DONE_SQL = """
WITH r AS (SELECT DISTINCT ON (change_id) * FROM change_event
           WHERE table_name = 'notes' AND action = 'UPDATE' AND list_contains(changed_cols, 'done')),
l AS (SELECT record_id,
             arg_max_null(TRY_CAST(json_extract_string(new_row, '$.done') AS BOOLEAN), (changed_at, change_id)) AS d
      FROM r GROUP BY record_id)
SELECT n.id, n.done AS done_before, COALESCE(l.d, n.done) AS done_after
FROM notes n JOIN l ON CAST(n.id AS VARCHAR) = l.record_id
"""

INSERT_NOTES_SQL = """
WITH r AS (SELECT DISTINCT ON (change_id) * FROM change_event WHERE table_name = 'notes' AND action = 'INSERT'),
t AS (SELECT change_id, TRY_CAST(json_extract_string(new_row, '$.customer_id') AS BIGINT) AS customer_id, user_id,
             regexp_replace(json_extract_string(new_row, '$.body'), '^\\s+|\\s+$', '', 'g') AS body,
             TRY_CAST(json_extract_string(new_row, '$.follow_up_date') AS DATE) AS follow_up_date
      FROM r)
SELECT change_id, (SELECT MAX(id) FROM notes) + ROW_NUMBER() OVER (ORDER BY change_id) AS id, customer_id, user_id,
       body, follow_up_date, false AS done, TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM t WHERE body IS NOT NULL AND body <> ''
"""


def _json(field: str, row: str = "new_row") -> str:
    return f"json_extract_string({row}, '$.{field}')"


def _blank_null(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR regexp_matches({expr}, '^\\s*$') THEN NULL ELSE {expr} END"


INSERT_ORDERS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (change_id) * FROM change_event WHERE table_name = 'orders' AND action = 'INSERT'),
t AS (SELECT change_id, TRY_CAST({_json('customer_id')} AS BIGINT) AS customer_id,
             {_blank_null(_json('goods'))} AS goods, {_blank_null(_json('cargo_status'))} AS cargo_status,
             {_blank_null(_json('payment_status'))} AS payment_status,
             TRY_CAST({_json('cost')} AS DECIMAL(20,4)) AS c, TRY_CAST({_json('revenue')} AS DECIMAL(20,4)) AS r,
             TRY_CAST({_json('eta')} AS DATE) AS eta
      FROM r),
k AS (SELECT * FROM t WHERE customer_id IS NOT NULL AND COALESCE(c, 0) >= 0 AND COALESCE(r, 0) >= 0)
SELECT change_id, (SELECT MAX(id) FROM freight_orders) + ROW_NUMBER() OVER (ORDER BY change_id) AS id,
       customer_id, goods, cargo_status, payment_status,
       CAST(NULLIF(c, 0) AS DECIMAL(20,4)) AS cost, CAST(NULLIF(r, 0) AS DECIMAL(20,4)) AS revenue,
       CAST(CASE WHEN COALESCE(c, 0) = 0 AND COALESCE(r, 0) = 0 THEN NULL ELSE COALESCE(r, 0) - COALESCE(c, 0) END
            AS DECIMAL(20,4)) AS profit,
       eta, TIMESTAMP '2025-01-01 00:00:00' AS created_at, TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM k
"""

INSERT_CUSTOMERS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (change_id) * FROM change_event WHERE table_name = 'customers' AND action = 'INSERT'),
d AS (SELECT id AS user_id, (role = 'director' AND active) AS director FROM profiles),
k AS (SELECT r.*, COALESCE(d.director, false) AS director FROM r LEFT JOIN d USING (user_id)
      WHERE {_blank_null(_json('customer_name'))} IS NOT NULL)
SELECT change_id, (SELECT MAX(id) FROM customers) + ROW_NUMBER() OVER (ORDER BY change_id) AS id,
       CASE WHEN director AND {_blank_null(_json('owner_id'))} IS NOT NULL THEN {_json('owner_id')} ELSE user_id END
         AS owner_id,
       {_json('customer_name')} AS customer_name,
       {", ".join(f"{_blank_null(_json(c))} AS {c}" for c in ("company", "email", "phone", "country", "segment",
                                                               "personality", "remarks"))},
       COALESCE({_blank_null(_json('stage'))}, 'Tiềm năng') AS stage,
       TIMESTAMP '2025-01-01 00:00:00' AS created_at, TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM k
"""

UPDATE_ORDERS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (change_id) * FROM change_event WHERE table_name = 'orders' AND action = 'UPDATE'),
l AS (SELECT record_id, arg_max(new_row, (changed_at, change_id)) AS p FROM r GROUP BY record_id),
t AS (SELECT o.id, {_json('goods', 'l.p')} AS goods, {_json('cargo_status', 'l.p')} AS cargo_status,
             {_json('payment_status', 'l.p')} AS payment_status,
             TRY_CAST({_json('cost', 'l.p')} AS DECIMAL(20,4)) AS c, TRY_CAST({_json('revenue', 'l.p')} AS DECIMAL(20,4)) AS r,
             TRY_CAST({_json('eta', 'l.p')} AS DATE) AS eta
      FROM freight_orders o JOIN l ON CAST(o.id AS VARCHAR) = l.record_id)
SELECT id, goods, cargo_status, payment_status,
       CAST(NULLIF(c, 0) AS DECIMAL(20,4)) AS cost, CAST(NULLIF(r, 0) AS DECIMAL(20,4)) AS revenue,
       CAST(CASE WHEN COALESCE(c, 0) = 0 AND COALESCE(r, 0) = 0 THEN NULL ELSE COALESCE(r, 0) - COALESCE(c, 0) END
            AS DECIMAL(20,4)) AS profit, eta
FROM t
"""


def _latest_field_sql(field: str) -> str:
    sets = f"list_contains(changed_cols, '{field}') AND COALESCE(list_contains(json_keys(new_row), '{field}'), false)"
    value = _json(field)
    if field == "customer_name":
        sets += f" AND {value} IS NOT NULL"
    if field == "segment":
        value = f"NULLIF({value}, '')"
    return f"arg_max(CASE WHEN {sets} THEN {{'v': {value}}} END, CASE WHEN {sets} THEN (changed_at, change_id) END) AS u_{field}"


UPDATE_CUSTOMERS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (change_id) * FROM change_event WHERE table_name = 'customers' AND action = 'UPDATE'),
l AS (SELECT record_id, {", ".join(_latest_field_sql(f) for f in CUSTOMER_EDITABLE)} FROM r GROUP BY record_id)
SELECT c.id,
       {", ".join(f"CASE WHEN l.u_{f} IS NOT NULL THEN l.u_{f}.v ELSE c.{f} END AS {f}" for f in CUSTOMER_EDITABLE)},
       c.stage, CASE WHEN l.record_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE c.updated_at END AS updated_at
FROM customers c LEFT JOIN l ON CAST(c.id AS VARCHAR) = l.record_id
"""


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _apply_order_edits_sql() -> str:
    typed = {"goods": "u_goods.v", "cargo_status": "u_cargo_status.v", "payment_status": "u_payment_status.v",
             "cost": "TRY_CAST(u_cost.v AS DECIMAL(20,4))", "revenue": "TRY_CAST(u_revenue.v AS DECIMAL(20,4))",
             "eta": "TRY_CAST(u_eta.v AS DATE)"}
    changed = []
    for f in ORDER_EDITABLE:
        if f in ORDER_TEXT:
            diff = f"COALESCE({_trim_sql(typed[f])}, '') <> COALESCE({_trim_sql(f)}, '')"
        else:
            diff = f"{typed[f]} IS DISTINCT FROM {f}"
        changed.append(f"COALESCE(u_{f} IS NOT NULL AND ({diff}), false) AS ch_{f}")
    new = {f: (f"CASE WHEN ch_{f} THEN NULLIF({_trim_sql(typed[f])}, '') ELSE {f} END" if f in ORDER_TEXT
               else f"CASE WHEN ch_{f} THEN {typed[f]} ELSE {f} END") for f in ORDER_EDITABLE}
    cols = ", ".join([f"CASE WHEN ch_{f} THEN '{f}' END" for f in ORDER_EDITABLE]
                     + ["CASE WHEN ch_cost OR ch_revenue THEN 'profit' END"])
    any_change = " OR ".join(f"ch_{f}" for f in ORDER_EDITABLE)
    return f"""
WITH r AS (SELECT DISTINCT ON (change_id) * FROM change_event WHERE table_name = 'orders' AND action = 'UPDATE'),
l AS (SELECT record_id, {", ".join(_latest_field_sql(f) for f in ORDER_EDITABLE)} FROM r GROUP BY record_id),
j AS (SELECT o.*, l.* FROM freight_orders o JOIN l ON CAST(o.id AS VARCHAR) = l.record_id),
c AS (SELECT j.*, {", ".join(changed)} FROM j)
SELECT id, list_filter([{cols}], lambda x: x IS NOT NULL) AS changed_cols,
       {new['goods']} AS goods, {new['cargo_status']} AS cargo_status, {new['payment_status']} AS payment_status,
       {new['cost']} AS cost, {new['revenue']} AS revenue,
       CASE WHEN ch_cost OR ch_revenue
            THEN CAST(COALESCE({new['revenue']}, 0) - COALESCE({new['cost']}, 0) AS DECIMAL(20,4)) ELSE profit END
         AS profit,
       {new['eta']} AS eta
FROM c WHERE {any_change}
"""


APPLY_ORDER_EDITS_SQL = _apply_order_edits_sql()
