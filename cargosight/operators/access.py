"""Row visibility and write rules by role and ownership.

Directors and accountants who are active see every row; everyone else sees the
rows of the customers they own (whatever their role, even when inactive). These
are per-user datasets for reporting, not a security boundary: whoever can read
the files can read every row.

A visibility list pairs every sees-all user with every row, so its size is
inherent; rows fan out by an ``explode`` over the ids of those users, which the
plan reads as one array. Per-user *totals* never fan out: they are computed once
per owner and once overall, then attached to each user.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargosight.operators.groups import rows_with
from cargosight.operators.reports import (
    DEFAULT_AS_OF, _date, count_where, is_owed, is_unpaid, period_orders, sum0,
)


def role_flags(profiles: DataFrame) -> DataFrame:
    """Per user: active director, active accountant, and whether the user sees all rows."""
    active = F.coalesce(F.col("active"), F.lit(False))
    director = F.coalesce(F.col("role") == F.lit("director"), F.lit(False)) & active
    accountant = F.coalesce(F.col("role") == F.lit("accountant"), F.lit(False)) & active
    return profiles.select(
        F.col("id").alias("user_id"), director.alias("is_director"), accountant.alias("is_accountant"),
        (director | accountant).alias("sees_all"),
    )


ROLE_FLAGS_SQL = """
SELECT id AS user_id, (role = 'director' AND active) AS is_director,
       (role = 'accountant' AND active) AS is_accountant,
       ((role = 'director' OR role = 'accountant') AND active) AS sees_all
FROM profiles
"""


def _fan_out(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pair every row with every sees-all user, adding ``user_id``."""
    viewers = role_flags(profiles).filter("sees_all").agg(F.collect_list("user_id")).scalar()
    return rows.withColumn("user_id", F.explode(viewers))


def _visible(rows: DataFrame, owned: DataFrame, profiles: DataFrame, out_id: str, whole: bool = False, own_only: bool = False) -> DataFrame:
    """All ``rows`` for sees-all users, and those of ``owned`` (with ``owner_id``) for their other owners.

    Gives ``user_id`` and the row's id as ``out_id``; with ``whole``, ``visible_to`` and the row as it is. Rows for
    sees-all users aren't shuffled, and those of an owner come together. ``own_only`` leaves out sees-all users.
    """
    flags = role_flags(profiles)
    owners = flags.filter(~F.col("sees_all")).select(F.col("user_id").alias("owner_id"))
    user, shown = ("visible_to", rows.columns) if whole else ("user_id", [F.col("id").alias(out_id)])
    mine = owned.join(owners, "owner_id").select(F.col("owner_id").alias(user), *shown)
    # One owner may hold a large share: rebalancing lets adaptive execution split it over many tasks and files.
    mine = mine.hint("rebalance", user) if whole else mine
    if own_only:
        return mine
    viewers = flags.filter("sees_all").agg(F.collect_list("user_id")).scalar()
    return mine.unionByName(rows.select(F.explode(viewers).alias(user), *shown))


def _with_owner(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows that belong to a customer with an owner, with that ``owner_id``."""
    owners = customers.filter(F.col("owner_id").isNotNull()).select(F.col("id").alias("customer_id"), "owner_id")
    return rows.join(owners, "customer_id")


def visible_customers(profiles: DataFrame, customers: DataFrame, whole: bool = False, own_only: bool = False) -> DataFrame:
    """(user_id, customer_id) for every customer each user may see; with ``whole``, (visible_to, the customer's columns)."""
    return _visible(customers, customers, profiles, "customer_id", whole, own_only)


def visible_orders(profiles: DataFrame, customers: DataFrame, orders: DataFrame, whole: bool = False, own_only: bool = False) -> DataFrame:
    """(user_id, order_id): all orders for sees-all users, otherwise orders of owned customers."""
    return _visible(orders, _with_owner(orders, customers), profiles, "order_id", whole, own_only)


def visible_fees(profiles: DataFrame, customers: DataFrame, orders: DataFrame, fees: DataFrame, whole: bool = False, own_only: bool = False) -> DataFrame:
    """(user_id, fee_id), reached through the fee's order and its customer."""
    owned = _with_owner(orders.select("id", "customer_id"), customers).select(F.col("id").alias("order_id"), "owner_id")
    return _visible(fees, fees.join(owned, "order_id"), profiles, "fee_id", whole, own_only)


def visible_notes(profiles: DataFrame, customers: DataFrame, notes: DataFrame, whole: bool = False, own_only: bool = False) -> DataFrame:
    """(user_id, note_id) for notes on owned customers (authorship alone gives nothing)."""
    return _visible(notes, _with_owner(notes, customers), profiles, "note_id", whole, own_only)


def visible_audit(profiles: DataFrame, audit_log: DataFrame) -> DataFrame:
    """(user_id, audit_id): the whole trail for sees-all users, nothing for others."""
    return _fan_out(audit_log.select(F.col("id").alias("audit_id")), profiles).select("user_id", "audit_id")


def _sees_all_sql(alias: str = "p") -> str:
    return f"(({alias}.role = 'director' OR {alias}.role = 'accountant') AND {alias}.active)"


VISIBLE_CUSTOMERS_SQL = f"""
SELECT p.id AS user_id, c.id AS customer_id FROM profiles p JOIN customers c
  ON {_sees_all_sql()} OR c.owner_id = p.id
"""

VISIBLE_ORDERS_SQL = f"""
SELECT p.id AS user_id, o.id AS order_id
FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id
JOIN profiles p ON {_sees_all_sql()} OR c.owner_id = p.id
"""

VISIBLE_FEES_SQL = f"""
SELECT p.id AS user_id, f.id AS fee_id
FROM fees f LEFT JOIN freight_orders o ON o.id = f.order_id LEFT JOIN customers c ON c.id = o.customer_id
JOIN profiles p ON {_sees_all_sql()} OR c.owner_id = p.id
"""

VISIBLE_NOTES_SQL = f"""
SELECT p.id AS user_id, n.id AS note_id
FROM notes n LEFT JOIN customers c ON c.id = n.customer_id
JOIN profiles p ON {_sees_all_sql()} OR c.owner_id = p.id
"""

VISIBLE_AUDIT_SQL = f"""
SELECT p.id AS user_id, a.id AS audit_id FROM profiles p JOIN audit_log a ON {_sees_all_sql()}
"""


# --- per-user totals: one aggregate per owner plus one overall, never a fan-out -----------

def _per_user(profiles: DataFrame, per_owner: DataFrame, overall: list[DataFrame],
              measures: list[str], zero_types: dict[str, str]) -> DataFrame:
    """Attach to every user the overall totals (sees-all) or their own owner totals.

    Each one-row overall frame is read once as a scalar subquery of a struct.
    """
    flags = role_flags(profiles).select("user_id", "sees_all")
    owner = per_owner.withColumnRenamed("owner_id", "user_id")
    joined = flags.join(owner, "user_id", "left")
    totals = {}
    for frame in overall:
        packed = frame.select(F.struct(*[F.col(c) for c in frame.columns]).alias("t")).scalar()
        totals.update({c: packed.getField(c) for c in frame.columns})
    out = [F.col("user_id")]
    for m in measures:
        value = F.when(F.col("sees_all"), F.coalesce(totals[m], F.lit(0))).otherwise(F.coalesce(F.col(m), F.lit(0)))
        out.append(value.cast(zero_types[m]).alias(m))
    return joined.select(*out)


def _totals(per_customer: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sum the measures of a table of totals per ``customer_id`` by owner, and over all.

    Totalling per customer first keeps a busy customer's rows out of the join.
    """
    sums = [F.sum(m).alias(m) for m in per_customer.columns if m != "customer_id"]
    return _with_owner(per_customer, customers).groupBy("owner_id").agg(*sums), per_customer.agg(*sums)


def dashboard_by_user(profiles: DataFrame, customers: DataFrame, orders: DataFrame,
                      days: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's headline figures over the customers and orders that user may see."""
    per_customer = period_orders(orders, days, as_of).groupBy("customer_id").agg(
        sum0("profit").alias("profit"), sum0("revenue").alias("revenue"), count_where(is_unpaid()).alias("unpaid"))
    o_owner, o_all = _totals(per_customer, customers)
    c_owner, c_all = _totals(customers.select(F.col("id").alias("customer_id"), F.lit(1).alias("customers")), customers)
    per_owner = o_owner.join(c_owner, "owner_id", "full")
    out = _per_user(profiles, per_owner, [o_all, c_all], ["profit", "revenue", "customers", "unpaid"],
                    {"profit": "decimal(30,4)", "revenue": "decimal(30,4)", "customers": "long", "unpaid": "long"})
    return out.select("user_id", "profit", "revenue", "customers", "unpaid")


def followups_by_user(profiles: DataFrame, customers: DataFrame, notes: DataFrame,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's overdue and upcoming open follow-ups among the notes they may see."""
    open_notes = notes.filter(F.col("follow_up_date").isNotNull() & (F.col("done") == F.lit(False)))
    overdue = F.col("follow_up_date") < _date(as_of)
    per_owner, overall = _totals(open_notes.groupBy("customer_id").agg(
        count_where(overdue).alias("overdue"), count_where(~overdue).alias("upcoming")), customers)
    return _per_user(profiles, per_owner, [overall], ["overdue", "upcoming"], {"overdue": "long", "upcoming": "long"})


def receivables_by_user(profiles: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each user's owed orders and amount among the orders they may see."""
    per_owner, overall = _totals(orders.filter(is_owed()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), sum0("revenue").alias("amount")), customers)
    return _per_user(profiles, per_owner, [overall], ["orders", "amount"],
                     {"orders": "long", "amount": "decimal(30,4)"})


def visible_counts(profiles: DataFrame, customers: DataFrame, orders: DataFrame, fees: DataFrame,
                   notes: DataFrame) -> DataFrame:
    """Per user, how many customers, orders, fees and notes they may see."""
    fee_counts = fees.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    order_customers = orders.select(F.col("id").alias("order_id"), "customer_id")
    one = F.lit(1).cast("long").alias("n")
    parts = {
        "customers": customers.select(F.col("id").alias("customer_id"), one),
        "orders": orders.select("customer_id", one),
        "fees": fee_counts.join(order_customers, "order_id", "left").select("customer_id", "n"),
        "notes": notes.select("customer_id", one),
    }
    tagged = functools.reduce(DataFrame.unionByName, [
        df.select("customer_id", *[(F.col("n") if k == name else F.lit(0)).alias(k) for k in parts])
        for name, df in parts.items()])
    per_owner, overall = _totals(tagged.groupBy("customer_id").agg(*[F.sum(k).alias(k) for k in parts]), customers)
    return _per_user(profiles, per_owner, [overall], list(parts), {k: "long" for k in parts})


DASHBOARD_BY_USER_SQL = f"""
WITH o AS (SELECT o.*, c.owner_id FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id),
v AS (SELECT p.id AS user_id, o.* FROM profiles p JOIN o ON {_sees_all_sql()} OR o.owner_id = p.id),
vc AS (SELECT p.id AS user_id, COUNT(*) AS customers FROM profiles p JOIN customers c
       ON {_sees_all_sql()} OR c.owner_id = p.id GROUP BY p.id),
agg AS (SELECT user_id, SUM(profit) AS profit, SUM(revenue) AS revenue,
               COUNT(*) FILTER (WHERE COALESCE(contains(lower(payment_status), 'chưa'), false)) AS unpaid
        FROM v GROUP BY user_id)
SELECT p.id AS user_id, CAST(COALESCE(agg.profit, 0) AS DECIMAL(30,4)) AS profit,
       CAST(COALESCE(agg.revenue, 0) AS DECIMAL(30,4)) AS revenue,
       CAST(COALESCE(vc.customers, 0) AS BIGINT) AS customers, CAST(COALESCE(agg.unpaid, 0) AS BIGINT) AS unpaid
FROM profiles p LEFT JOIN agg ON agg.user_id = p.id LEFT JOIN vc ON vc.user_id = p.id
"""

FOLLOWUPS_BY_USER_SQL = f"""
WITH n AS (SELECT n.*, c.owner_id FROM notes n LEFT JOIN customers c ON c.id = n.customer_id
           WHERE n.follow_up_date IS NOT NULL AND NOT n.done),
agg AS (SELECT p.id AS user_id,
               COUNT(*) FILTER (WHERE n.follow_up_date < DATE '2024-12-31') AS overdue,
               COUNT(*) FILTER (WHERE n.follow_up_date >= DATE '2024-12-31') AS upcoming
        FROM profiles p JOIN n ON {_sees_all_sql()} OR n.owner_id = p.id GROUP BY p.id)
SELECT p.id AS user_id, CAST(COALESCE(agg.overdue, 0) AS BIGINT) AS overdue,
       CAST(COALESCE(agg.upcoming, 0) AS BIGINT) AS upcoming
FROM profiles p LEFT JOIN agg ON agg.user_id = p.id
"""

RECEIVABLES_BY_USER_SQL = f"""
WITH o AS (SELECT o.*, c.owner_id FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id
           WHERE COALESCE(contains(lower(o.payment_status), 'chưa'), false)
              OR COALESCE(contains(lower(o.debt_note), 'chưa'), false)),
agg AS (SELECT p.id AS user_id, COUNT(*) AS orders, SUM(o.revenue) AS amount
        FROM profiles p JOIN o ON {_sees_all_sql()} OR o.owner_id = p.id GROUP BY p.id)
SELECT p.id AS user_id, CAST(COALESCE(agg.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(agg.amount, 0) AS DECIMAL(30,4)) AS amount
FROM profiles p LEFT JOIN agg ON agg.user_id = p.id
"""

PER_USER_DATASETS_SQL = f"""
WITH vc AS (SELECT p.id AS user_id, COUNT(*) AS n FROM profiles p JOIN customers c
            ON {_sees_all_sql()} OR c.owner_id = p.id GROUP BY 1),
o AS (SELECT o.id, c.owner_id FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id),
vo AS (SELECT p.id AS user_id, COUNT(*) AS n FROM profiles p JOIN o ON {_sees_all_sql()} OR o.owner_id = p.id GROUP BY 1),
f AS (SELECT f.id, o.owner_id FROM fees f LEFT JOIN o ON o.id = f.order_id),
vf AS (SELECT p.id AS user_id, COUNT(*) AS n FROM profiles p JOIN f ON {_sees_all_sql()} OR f.owner_id = p.id GROUP BY 1),
nn AS (SELECT n.id, c.owner_id FROM notes n LEFT JOIN customers c ON c.id = n.customer_id),
vn AS (SELECT p.id AS user_id, COUNT(*) AS n FROM profiles p JOIN nn ON {_sees_all_sql()} OR nn.owner_id = p.id GROUP BY 1)
SELECT p.id AS user_id, CAST(COALESCE(vc.n, 0) AS BIGINT) AS customers, CAST(COALESCE(vo.n, 0) AS BIGINT) AS orders,
       CAST(COALESCE(vf.n, 0) AS BIGINT) AS fees, CAST(COALESCE(vn.n, 0) AS BIGINT) AS notes
FROM profiles p LEFT JOIN vc ON vc.user_id = p.id LEFT JOIN vo ON vo.user_id = p.id
LEFT JOIN vf ON vf.user_id = p.id LEFT JOIN vn ON vn.user_id = p.id
"""


# --- write rules ---------------------------------------------------------------------------

def payload(c: str = "new_row") -> Column:
    """The JSON payload of a change as a string map (numbers keep their JSON text)."""
    return F.from_json(F.col(c), "map<string,string>")


def _field(name: str, existing: Column, cast: str | None = None) -> Column:
    """The value a change gives a field: the payload's on INSERT, or on UPDATE when the
    payload has the key; otherwise the stored value."""
    p = F.col("__p")
    raw = p.getItem(name)
    value = raw.try_cast(cast) if cast else raw
    has = F.coalesce(F.map_contains_key(p, F.lit(name)), F.lit(False))
    return F.when(F.col("action") == "INSERT", value).when(has, value).otherwise(existing)


def _look_up(rows: DataFrame, table: DataFrame, value: str, sides: dict[str, str]) -> DataFrame:
    """Add a field of the rows whose ids stand in some columns: ``sides`` gives each column's new one."""
    held = rows_with(table.select("id", value), "id", rows.select(F.explode(F.array(*sides))))
    for key, name in sides.items():
        rows = rows.join(held.select(F.col("id").alias("__id"), F.col(value).alias(name)), F.col(key) == F.col("__id"), "left").drop("__id")
    return rows


def _stored(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """A table keyed by its id (joined to a change's exact record key), with renamed
    columns and an existence flag."""
    return df.select(F.col("id").alias("__rid"),
                     *[F.col(c).alias(a) for c, a in cols.items()], F.lit(True).alias("__exists"))


def authorize_changes(events: DataFrame, profiles: DataFrame, customers: DataFrame, orders: DataFrame,
                      fees: DataFrame, notes: DataFrame, cut: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Split a change batch into allowed and refused events (one row per change_id).

    D is an active director, A an active accountant, O the owner of the row's
    customer (any role, active or not). Tables are judged as they were before the
    batch; an UPDATE must pass on the stored row and on the row after the change.

    Each table is first cut down to the ids that the batch needs, so a small batch shuffles no
    whole table. ``cut`` stores the events with what was found so far, which keeps the plan short.
    """
    flags = role_flags(profiles).select(
        "user_id", F.col("is_director").alias("D"), F.col("is_accountant").alias("A"),
        F.lit(True).alias("__known"),
    )
    active_sales = profiles.select(
        F.col("id").alias("user_id"),
        (F.coalesce(F.col("role") == "sales", F.lit(False)) & F.coalesce(F.col("active"), F.lit(False)))
        .alias("__active_sales"),
    )
    record = F.col("record_id").try_cast("bigint")
    ev = cut(events.dropDuplicates(["change_id"])
          .select("change_id", "user_id", "table_name", "action", "record_id", payload().alias("__p"),
                  F.when(record.cast("string") == F.col("record_id"), record).alias("__rid"))
          .join(flags, "user_id", "left").join(active_sales, "user_id", "left"))
    D, A = F.coalesce(F.col("D"), F.lit(False)), F.coalesce(F.col("A"), F.lit(False))
    user = F.col("user_id")
    exists = F.coalesce(F.col("__exists"), F.lit(False))
    act = F.col("action")

    def owns(owner_col: str) -> Column:
        return F.coalesce(F.col(owner_col) == user, F.lit(False))

    def with_stored(feed: str, table: DataFrame, cols: dict[str, str]) -> DataFrame:
        asked = ev.filter(F.col("table_name") == feed)
        return asked.join(_stored(rows_with(table, "id", asked.select("__rid")), cols), "__rid", "left")

    # customers: the row's own owner decides.
    c = with_stored("customers", customers, {"owner_id": "__old_owner"})
    c = c.withColumn("__new_owner", _field("owner_id", F.col("__old_owner")))
    c_rule = (F.when(act == "INSERT", D | owns("__new_owner"))
              .when(act == "UPDATE", exists & (D | (F.coalesce(F.col("__active_sales"), F.lit(False))
                                                    & owns("__old_owner") & owns("__new_owner"))))
              .when(act == "DELETE", exists & D))

    # Orders, fees (through their order) and notes: the owner of the row's customer decides, before and after.
    o = with_stored("orders", orders, {"customer_id": "__old_cust"})
    o = o.withColumn("__new_cust", _field("customer_id", F.col("__old_cust"), "bigint"))
    f = with_stored("fees", fees, {"order_id": "__old_order"})
    f = cut(f.withColumn("__new_order", _field("order_id", F.col("__old_order"), "bigint")).drop("__p"))
    f = _look_up(f, orders, "customer_id", {"__old_order": "__old_cust", "__new_order": "__new_cust"})
    n = with_stored("notes", notes, {"customer_id": "__old_cust", "user_id": "__old_author"})
    n = n.withColumns({"__new_cust": _field("customer_id", F.col("__old_cust"), "bigint"),
                       "__new_author": _field("user_id", F.col("__old_author"))})
    held = cut(functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                                [part.drop("__p", "__old_order", "__new_order") for part in (n, o, f)]))
    held = _look_up(held, customers, "owner_id", {"__old_cust": "__old_owner", "__new_cust": "__new_owner"})
    is_fee, is_note = F.col("table_name") == "fees", F.col("table_name") == "notes"
    free = D | (is_fee & A)
    # Inserted notes must be authored by the acting user, and authors may delete theirs.
    held_rule = (F.when(act == "INSERT", (free | owns("__new_owner")) & (~is_note | owns("__new_author")))
                 .when(act == "UPDATE", exists & (free | (owns("__old_owner") & owns("__new_owner"))))
                 .when(act == "DELETE", exists & (free | (is_fee & owns("__old_owner")) | (is_note & owns("__old_author")))))

    # Any other table (profiles): directors only.
    other = ev.filter(~F.col("table_name").isin("customers", "orders", "fees", "notes"))
    other_rule = D

    known = F.coalesce(F.col("__known"), F.lit(False)) & user.isNotNull()
    parts = [
        part.select("change_id", F.coalesce(known & rule, F.lit(False)).alias("allowed"))
        for part, rule in ((c, c_rule), (held, held_rule), (other, other_rule))
    ]
    return functools.reduce(DataFrame.unionByName, parts)


