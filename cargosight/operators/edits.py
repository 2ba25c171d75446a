"""Requested edits applied one by one, each on the data as it stands at its time.

``apply_in_order`` gives the tables that result if every edit is judged and applied by itself, in order
of ``changed_at``, then ``change_id``. It doesn't walk through the edits: what an edit finds is
looked up from the edits before it, for all edits at once.

* Only an active director changes or ends a customer's ownership, and directors may edit any existing row. So the owner
  of a customer at any time follows from the directors' edits alone.
* A note can move to another customer, and a fee line to another order, by anyone who owns both. Whether
  such an edit is allowed depends on earlier ones of the same row. The edits of a row are judged again until nothing
  changes in it; each pass settles at least one more edit of every row, and most rows need two or three.
* A row's fields before an edit are the last values that applied edits gave them.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargosight import schema as S
from cargosight.functions.display import derive_profit
from cargosight.functions.text import strip_text
from cargosight.operators import changes as CH
from cargosight.operators.access import role_flags
from cargosight.operators.customers import board_stage
from cargosight.operators.groups import rows_with, set_apart
from cargosight.operators.sequence import last_before
from cargosight.session import together

#: A new row's id is this plus its ``change_id``, so it doesn't depend on how the feed arrives, and no
#: request reaches it. Ids of stored rows and ids in requests count only below it.
NEW_IDS = 1 << 62

TABLES = {"customers": S.CUSTOMERS, "freight_orders": S.FREIGHT_ORDERS, "fees": S.FEES, "notes": S.NOTES}
FEED_NAMES = {"customers": "customers", "freight_orders": "orders", "fees": "fees", "notes": "notes"}
#: Column and table of the row that a row goes with when that is deleted.
PARENTS = {"fees": ("order_id", "freight_orders"), "notes": ("customer_id", "customers")}


@dataclass
class Edited:
    """Every edit's outcome, the rows to write and the ids to remove per table, and audit rows."""
    outcomes: DataFrame
    written: dict[str, DataFrame]
    removed: dict[str, DataFrame]
    audit: DataFrame


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def _true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _prepared(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct edits with their payload, record id, place in the order and the user's rights."""
    record = CH.record_key()
    flags = role_flags(profiles).select("user_id", F.col("is_director").alias("director"), F.col("is_accountant").alias("accountant"))
    roles = profiles.select(F.col("id").alias("user_id"), _true((F.col("role") == "sales") & F.col("active")).alias("seller"), F.lit(True).alias("known"))
    return (CH.with_payload(events.dropDuplicates(["change_id"]))
            .withColumns({"rid": F.when(record < NEW_IDS, record), "key": CH.order_key()})
            .join(flags, "user_id", "left").join(roles, "user_id", "left"))


def _payload_id(name: str) -> Column:
    value = CH.p(name).try_cast("bigint")
    return F.when(value < NEW_IDS, value)


def _has(name: str) -> Column:
    return F.coalesce(F.map_contains_key("__p", F.lit(name)), F.lit(False))


def _stored_parents(edits: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The stored customers and orders that edits name, each with its customer as ``parent``."""
    return _union([
        rows_with(tables[name].select("id", parent.alias("parent")), "id", edits.filter(F.col("table_name") == feed).select("rid")).select(
            F.lit(feed).alias("table_name"), F.col("id").alias("rid"), "parent", F.lit(True).alias("stored"))
        for name, feed, parent in (("customers", "customers", F.col("id")), ("freight_orders", "orders", F.col("customer_id")))])


class _Ownership:
    """Who owns a customer at a given time, by the stored rows and the directors' edits."""

    def __init__(self, edits: DataFrame, tables: dict[str, DataFrame], named: DataFrame):
        self.tables = tables
        by_director = edits.filter(_true(F.col("director")) & F.col("rid").isNotNull())
        self.gone = {name: self._gone(by_director, named, name) for name in ("customers", "freight_orders")}
        self.moves = by_director.filter((F.col("table_name") == "customers") & (F.col("action") == "UPDATE") & CH.gives("owner_id")).select(
            F.col("rid").alias("customer"), "key", F.struct(CH.p("owner_id").alias("v")).alias("owner"))

    def _gone(self, by_director: DataFrame, named: DataFrame, name: str) -> DataFrame:
        """When each deleted row went, and by whom."""
        asked = by_director.filter((F.col("table_name") == FEED_NAMES[name]) & (F.col("action") == "DELETE"))
        first = asked.groupBy("rid").agg(F.min(F.struct("key", "user_id")).alias("first"))
        return first.join(named.filter(F.col("table_name") == FEED_NAMES[name]), "rid", "left_semi").select(
            F.col("rid").alias("gone_id"), F.col("first.key").alias("gone_at"), F.col("first.user_id").alias("gone_by"))

    def stored_orders(self, ids: DataFrame) -> DataFrame:
        """The customers of stored orders: ``oid`` and ``of_customer``."""
        return rows_with(self.tables["freight_orders"].select(F.col("id").alias("oid"), F.col("customer_id").alias("of_customer")), "oid", ids)

    def stored_owners(self, ids: DataFrame) -> DataFrame:
        """The owners of stored customers: ``customer`` and ``first``."""
        return rows_with(self.tables["customers"].select(F.col("id").alias("customer"), F.col("owner_id").alias("first")), "customer", ids)

    def customers_of(self, rows: DataFrame, order: str, orders: DataFrame) -> DataFrame:
        """Add ``customer``, that of the order in column ``order``; null if the order is gone by then. ``orders`` are the ``stored_orders`` that it can be."""
        joined = rows.join(orders, F.col(order) == F.col("oid"), "left").join(self.gone["freight_orders"], F.col(order) == F.col("gone_id"), "left")
        customer = F.when(F.col("gone_at").isNull() | (F.col("key") <= F.col("gone_at")), F.col("of_customer"))
        return joined.select(*rows.columns, customer.alias("customer"))

    def owners(self, asked: DataFrame, stored: DataFrame) -> DataFrame:
        """``change_id``, ``side``, ``owner`` for rows of ``change_id``, ``side``, ``key``, ``customer``. ``stored`` are the ``stored_owners`` of these customers."""
        asked = asked.filter(F.col("customer").isNotNull())
        asked = asked.select("customer", "key", F.struct("change_id", "side").alias("of"), F.lit(None).cast("struct<v:string>").alias("owner"))
        moves = self.moves.select("customer", "key", F.lit(None).cast(asked.schema["of"].dataType).alias("of"), "owner")
        seen = last_before(asked.unionByName(moves), ["customer"], ["key"], ["owner"]).filter(F.col("of").isNotNull())
        seen = seen.join(stored, "customer").join(self.gone["customers"], F.col("customer") == F.col("gone_id"), "left")
        owner = F.when(F.col("before_owner").isNotNull(), F.col("before_owner.v")).otherwise(F.col("first"))
        return seen.filter(F.col("gone_at").isNull() | (F.col("key") <= F.col("gone_at"))).select("of.change_id", "of.side", owner.alias("owner"))


def _sides(edits: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``owns_old`` and ``owns_new``: whether the user owns what the row belongs to, before and after."""
    sides = owners.groupBy("change_id").agg(*[F.max(F.when(F.col("side") == s, F.col("owner"))).alias(f"__{s}") for s in ("old", "new")])
    joined = edits.join(sides, "change_id", "left")
    return joined.withColumns({f"owns_{s}": _true(F.col(f"__{s}") == F.col("user_id")) for s in ("old", "new")}).drop("__old", "__new")


def _judge_parents(edits: DataFrame, named: DataFrame, who: _Ownership, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change_id`` and ``allowed`` for edits of customers and orders; ``named`` are the stored rows that they name."""
    asked = edits.filter(F.col("table_name").isin("customers", "orders"))
    is_order = F.col("table_name") == "orders"
    gone = _union([who.gone[name].select(F.lit(FEED_NAMES[name]).alias("table_name"), F.col("gone_id").alias("rid"), "gone_at") for name in who.gone])
    exists = _true(F.col("stored")) & (F.col("gone_at").isNull() | (F.col("key") <= F.col("gone_at")))
    after = F.when((F.col("action") == "INSERT") | _has("customer_id"), _payload_id("customer_id")).otherwise(F.col("parent"))
    names_self = CH.p("owner_id") == F.col("user_id")
    found = cut(asked.join(named, ["table_name", "rid"], "left").join(gone, ["table_name", "rid"], "left").select(
        "change_id", "key", "user_id", "table_name", "action", _true(F.col("director")).alias("director"), _true(F.col("seller")).alias("seller"), _true(F.col("known")).alias("known"),
        exists.alias("exists"), "parent", F.when(is_order, after).alias("after"), _true(names_self).alias("names_self"), F.when(_has("owner_id"), names_self).otherwise(F.lit(True)).alias("keeps")))
    probes = found.select("change_id", "key", F.inline(F.array(*[F.struct(F.lit(side).alias("side"), F.col(c).alias("customer")) for side, c in (("old", "parent"), ("new", "after"))])))
    judged = _sides(found, who.owners(probes, who.stored_owners(probes.select("customer"))))
    rule = (F.when(F.col("action") == "INSERT", F.col("director") | F.when(is_order, F.col("owns_new")).otherwise(F.col("names_self")))
            .when(~F.col("exists"), F.lit(False)).when(F.col("director"), F.lit(True)).when(F.col("action") == "DELETE", F.lit(False))
            .when(is_order, F.col("owns_old") & F.col("owns_new")).otherwise(F.col("seller") & F.col("owns_old") & F.col("keeps")))
    return judged.select("change_id", (F.col("known") & _true(rule)).alias("allowed"))


def _judge_children(edits: DataFrame, tables: dict[str, DataFrame], who: _Ownership, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change_id`` and ``allowed`` for edits of fee lines and notes."""
    asked = edits.filter(F.col("table_name").isin("fees", "notes"))
    is_fee = F.col("table_name") == "fees"
    link = F.when(is_fee, _payload_id("order_id")).otherwise(_payload_id("customer_id"))
    moves = F.when(is_fee, CH.gives("order_id")).otherwise(CH.gives("customer_id"))
    stored = _union([
        rows_with(tables[name].select("id", F.col(column).alias("parent"), author.alias("author")), "id", asked.filter(F.col("table_name") == name).select("rid")).select(
            F.lit(name).alias("table_name"), F.col("id").alias("rid"), "parent", "author", F.lit(True).alias("stored"))
        for name, column, author in (("fees", "order_id", F.lit(None).cast("string")), ("notes", "customer_id", F.col("user_id")))])
    asked = asked.join(stored, ["table_name", "rid"], "left").select(
        "change_id", "key", "user_id", "table_name", "action", F.coalesce("rid", -F.col("change_id") - 1).alias("rid"), "parent", "author",
        _true(F.col("stored")).alias("stored"), _true(F.col("known")).alias("known"),
        (_true(F.col("director")) | (is_fee & _true(F.col("accountant")))).alias("free"),
        link.alias("link"), F.when(is_fee, _has("order_id")).otherwise(_has("customer_id")).alias("has_link"), moves.alias("moves"),
        (~is_fee & CH.gives("user_id")).alias("signs"), CH.p("user_id").alias("new_author"))
    asked = cut(asked.withColumn("allowed", F.col("known") & F.col("free") & (F.col("stored") | (F.col("action") == "INSERT"))))
    # All orders and customers that a row can come to belong to are known beforehand.
    parents = asked.select("table_name", F.explode(F.array("parent", "link")).alias("at"))
    orders = cut(who.stored_orders(parents.filter("table_name = 'fees'").select("at")))
    owners = cut(who.stored_owners(orders.select("of_customer").unionByName(parents.filter("table_name = 'notes'").select(F.col("at").alias("of_customer")))))

    passes = []
    while True:
        applied = F.col("allowed") & (F.col("action") == "UPDATE")
        states = asked.withColumns({
            "link_set": F.when(applied & F.col("moves"), F.struct(F.col("link").alias("v"), F.col("key").alias("since"))),
            "author_set": F.when(applied & F.col("signs"), F.struct(F.col("new_author").alias("v"))),
            "ended": F.when(F.col("allowed") & (F.col("action") == "DELETE"), F.lit(True))})
        seen = last_before(states, ["table_name", "rid"], ["key"], ["link_set", "author_set", "ended"])
        now = seen.withColumns({
            "at": F.when(F.col("before_link_set").isNotNull(), F.col("before_link_set.v")).otherwise(F.col("parent")),
            "by": F.when(F.col("before_author_set").isNotNull(), F.col("before_author_set.v")).otherwise(F.col("author"))})
        gone = _union([who.gone[PARENTS[name][1]].select(F.lit(name).alias("table_name"), F.col("gone_id").alias("at"), "gone_at") for name in PARENTS])
        now = now.join(gone, ["table_name", "at"], "left")
        went = _true((F.col("gone_at") < F.col("key")) & (F.col("before_link_set").isNull() | (F.col("before_link_set.since") < F.col("gone_at"))))
        now = now.withColumn("exists", F.col("stored") & F.col("before_ended").isNull() & ~went)
        after = F.when((F.col("action") == "INSERT") | F.col("has_link"), F.col("link")).otherwise(F.col("at"))
        links = _union([now.select("change_id", "table_name", "key", F.lit(side).alias("side"), value.alias("at")) for side, value in (("old", F.col("at")), ("new", after))])
        fees = who.customers_of(links.filter("table_name = 'fees'"), "at", orders)
        notes = links.filter("table_name = 'notes'").withColumn("customer", F.col("at"))
        judged = _sides(now, who.owners(fees.unionByName(notes).select("change_id", "side", "key", "customer"), owners))
        both = F.col("owns_old") & F.col("owns_new")
        writes = _true(F.col("new_author") == F.col("user_id"))
        rule = (F.when(F.col("action") == "INSERT", (F.col("free") | F.col("owns_new")) & (is_fee | writes))
                .when(~F.col("exists"), F.lit(False)).when(F.col("free"), F.lit(True)).when(F.col("action") == "UPDATE", both)
                .when(is_fee, F.col("owns_old")).otherwise(_true(F.col("by") == F.col("user_id"))))
        judged = cut(judged.select(*[c for c in asked.columns if c != "allowed"], F.col("allowed").alias("guess"), (F.col("known") & _true(rule)).alias("allowed")))
        passes.append(judged.select("change_id", "allowed", F.lit(len(passes)).alias("pass")))
        # Nothing depends on an insert, and rows don't depend on each other: only those with a new judgement go on.
        open_rows = cut(judged.filter((F.col("guess") != F.col("allowed")) & (F.col("action") != "INSERT")).select("table_name", "rid").distinct())
        if open_rows.isEmpty():
            return _union(passes).groupBy("change_id").agg(F.max_by("allowed", "pass").alias("allowed"))
        asked = judged.drop("guess").join(open_rows, ["table_name", "rid"], "left_semi").select(*asked.columns)


def _text_key(value: Column) -> Column:
    return F.coalesce(strip_text(value), F.lit(""))


def _fields(name: str) -> dict[str, tuple[Column, Column, Callable[[Column], Column] | None]]:
    """Per field: when a request sets it, to what, and how values compare where an equal one leaves the stored text."""
    if name == "customers":
        values = {f: (*v, None) for f, v in CH.customer_values().items()}
        return values | {"stage": (CH.lists("stage"), board_stage(CH.p("stage")), board_stage)}
    if name == "freight_orders":
        typed = {"cost": lambda v: v.try_cast("decimal(20,4)"), "revenue": lambda v: v.try_cast("decimal(20,4)"), "eta": F.try_to_date}
        return {f: (sets, F.nullif(strip_text(v), F.lit("")), _text_key) if f in CH.ORDER_TEXT else (sets, typed[f](v), lambda c: c)
                for f, (sets, v) in CH.order_values().items()}
    return {f: (*v, None) for f, v in (CH.fee_values() if name == "fees" else CH.note_values()).items()}


def _edit_rows(name: str, applied: DataFrame, table: DataFrame, new: DataFrame, gone: dict[str, DataFrame],
               cut: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the allowed edits of one table: the rows to write, the ids to remove, and audit rows."""
    ddl, fields, columns = TABLES[name], _fields(name), S.column_names(TABLES[name])
    own = applied.filter((F.col("table_name") == FEED_NAMES[name]) & (F.col("action") != "INSERT"))
    sets = {f: F.when(when & (F.col("action") == "UPDATE"), F.struct(value.alias("v"))).alias(f"set_{f}") for f, (when, value, _) in fields.items()}
    steps = own.select("rid", "key", "action", "user_id", *sets.values())

    # What deleting a customer or an order does to the rows that belong to it.
    link, parent = PARENTS.get(name, ("customer_id", "customers"))
    asked = {"id": own.select("rid")} | ({} if name == "customers" else {link: gone[parent].select("gone_id")})
    born = new.select(*CH._full_columns(new, ddl), F.struct("changed_at", "change_id").alias("born"))
    # One pass over the table finds all rows that a step can touch.
    near = cut(set_apart(table.unionByName(born, allowMissingColumns=True), asked)[0])
    if name != "customers":
        lost = gone[parent]
        belongs = near.select(F.col("id").alias("rid"), F.col(link).alias("at"), F.col("born").alias("since"))
        ended = own.filter("action = 'DELETE'").select("rid", F.col("key").alias("ended_at"))
        if name in PARENTS:  # only the last customer or order of a row can take it along
            moved = steps.filter(F.col(f"set_{link}").isNotNull()).groupBy("rid").agg(
                F.max(F.struct("key", F.col(f"set_{link}.v").alias("at"))).alias("last")).select("rid", "last.at", F.col("last.key").alias("since"))
            belongs = belongs.join(moved, "rid", "left_anti").unionByName(moved)
        hit = belongs.join(lost, F.col("at") == F.col("gone_id")).filter(F.col("since").isNull() | (F.col("since") < F.col("gone_at")))
        hit = hit.join(ended, "rid", "left").filter(F.col("ended_at").isNull() | (F.col("gone_at") < F.col("ended_at")))
        steps = steps.unionByName(hit.select("rid", F.col("gone_at").alias("key"), F.lit("DELETE" if name in PARENTS else "UNLINK").alias("action"),
                                             F.col("gone_by").alias("user_id")), allowMissingColumns=True)

    steps = steps.join(near.select(F.col("id").alias("rid"), F.struct(*columns).alias("base")), "rid")
    differs = {f: F.when(F.col(f"set_{f}").isNotNull() & ~same(F.col(f"set_{f}.v")).eqNullSafe(same(F.col(f"base.{f}"))), F.lit(True)).alias(f"new_{f}")
               for f, (_, _, same) in fields.items() if same}
    steps = steps.select("*", *differs.values(), F.when(F.col("action") == "UNLINK", F.lit(True)).alias("unlinked"),
                         F.when(F.col("action") == "UPDATE", F.col("key.changed_at")).alias("touched"))
    carried = [f"set_{f}" for f in fields] + [f"new_{f}" for f in differs] + ["unlinked", "touched"]
    steps = last_before(steps, ["rid"], ["key"], carried)

    def state(field: str, after: bool) -> Column:
        """A field's value before or after a step."""
        latest = (lambda c: F.coalesce(c, f"before_{c}")) if after else (lambda c: F.col(f"before_{c}"))
        base = F.col(f"base.{field}")
        if field in fields:
            value = latest(f"set_{field}")
            changed = latest(f"new_{field}") if field in differs else value
            return F.when(changed.isNotNull(), value["v"]).otherwise(base)
        if name == "freight_orders" and field == "profit":
            priced = latest("new_cost").isNotNull() | latest("new_revenue").isNotNull()
            return F.when(priced, derive_profit(state("revenue", after), state("cost", after), "grid")).otherwise(base)
        if name == "freight_orders" and field == "customer_id":
            return F.when(latest("unlinked").isNull(), base)
        if name == "customers" and field == "updated_at":
            return F.coalesce(latest("touched"), base)
        return base

    types = {f.name: f.dataType for f in S.T._parse_datatype_string(ddl).fields}
    image = {after: F.struct(*[state(c, after).cast(types[c]).alias(c) for c in columns]) for after in (False, True)}
    steps = steps.select("rid", "key", "action", "user_id", image[False].alias("before"), image[True].alias("after"), F.col("base.updated_at" if "updated_at" in columns else "base.id").alias("stamp"))
    if name == "freight_orders":  # an order's time changes only with its fields
        same = functools.reduce(Column.__and__, [compare(F.col(f"before.{f}")).eqNullSafe(compare(F.col(f"after.{f}"))) for f, (_, _, compare) in fields.items()])
        steps = last_before(steps.withColumn("touched", F.when((F.col("action") == "UNLINK") | ((F.col("action") == "UPDATE") & ~same), F.col("key.changed_at"))),
                            ["rid"], ["key"], ["touched"])
        steps = steps.withColumns({"before": F.col("before").withField("updated_at", F.coalesce("before_touched", "stamp")),
                                   "after": F.col("after").withField("updated_at", F.coalesce("touched", "before_touched", "stamp"))})

    steps = cut(steps)
    last = cut(steps.groupBy("rid").agg(F.max(F.struct("key", "action", "after")).alias("last")))
    written = _union([last.filter("last.action != 'DELETE'").select("last.after.*"),
                      CH._full_row(new, ddl).join(last.select(F.col("rid").alias("id")), "id", "left_anti").select(*columns)])
    text = lambda row: F.to_json(row, {"ignoreNullFields": "false"})
    feed = F.lit(FEED_NAMES[name]).alias("table_name")
    audit = _union([
        steps.select("user_id", feed, F.when(F.col("action") == "UNLINK", F.lit("UPDATE")).otherwise(F.col("action")).alias("action"),
                     F.col("rid").cast("string").alias("record_id"), text("before").alias("old_row"),
                     F.when(F.col("action") != "DELETE", text("after")).alias("new_row"), F.col("key.changed_at").alias("changed_at"), F.col("key.change_id").alias("step")),
        new.select(F.col("__actor").alias("user_id"), feed, F.lit("INSERT").alias("action"), F.col("id").cast("string").alias("record_id"),
                   F.lit(None).cast("string").alias("old_row"), CH.image(new, ddl).alias("new_row"), "changed_at", F.col("change_id").alias("step"))])
    return written, last.select(F.col("rid").alias("id")), audit


def apply_in_order(events: DataFrame, tables: dict[str, DataFrame], profiles: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> Edited:
    """Apply requested edits to ``customers``, ``freight_orders``, ``fees`` and ``notes`` one by one, in order.

    ``events`` is a change feed; copies of a ``change_id`` count once, late events take their place. ``cut`` stores a frame.
    Outcomes are ``applied``, ``refused`` (by the rules of ``authorize_changes``, or for a row that is not there) and ``rejected``
    (by the insert rules). Updated rows are stamped with the edit's ``changed_at``. Rows not
    in ``written`` stay as they are. ``change_id`` must be from 0 to 2**62 - 1.
    """
    edits = cut(_prepared(events, profiles))
    named = cut(_stored_parents(edits, tables))
    who = _Ownership(edits, tables, named)
    who.gone, who.moves = {name: cut(df) for name, df in who.gone.items()}, cut(who.moves)
    allowed = _union(together(lambda: _judge_parents(edits, named, who, cut), lambda: _judge_children(edits, tables, who, cut)))
    rejected = CH.insert_rejected(edits).withColumn("rejected", F.lit(True))
    outcome = F.when(~_true(F.col("allowed")), "refused").when(F.col("rejected"), "rejected").otherwise("applied")
    outcomes = cut(edits.select("change_id", "table_name", "action", "changed_at").join(allowed, "change_id", "left").join(rejected, "change_id", "left").select(
        "change_id", "table_name", "action", outcome.alias("outcome"), "changed_at"))
    applied = cut(edits.join(outcomes.filter("outcome = 'applied'").select("change_id"), "change_id", "left_semi"))

    at = F.col("changed_at")
    inserted = {"customers": CH.new_customers(applied, profiles, at), "freight_orders": CH.new_orders(applied, at),
                "fees": CH.new_fees(applied, at), "notes": CH.new_notes(applied, at).withColumn("__actor", F.col("user_id"))}

    def edited(name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        new = cut(inserted[name].withColumns({"id": F.col("change_id") + F.lit(NEW_IDS), "changed_at": F.col("created_at")}))
        return _edit_rows(name, applied, tables[name], new, who.gone, cut)

    written, removed, audit = zip(*together(*[functools.partial(edited, name) for name in inserted]))
    return Edited(outcomes, dict(zip(inserted, written)), dict(zip(inserted, removed)), _union(list(audit)))
