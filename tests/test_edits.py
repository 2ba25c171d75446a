"""Edits applied in order, against a plain loop that applies one at a time."""

import datetime as dt
import json
import random

import pytest

from cargosight import schema as S
from cargosight.operators.edits import NEW_IDS, TABLES, apply_in_order
from cargosight.plans.runs import checkpointed

T0 = dt.datetime(2024, 5, 1)
PROFILES = [("boss", "Boss", "director", True), ("acc", "Acc", "accountant", True), ("s1", "One", "sales", True),
            ("s2", "Two", "sales", True), ("off", "Off", "director", False)]


def frame(spark, ddl, rows):
    names = S.column_names(ddl)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl)


def made_up_tables():
    day = dt.datetime(2024, 1, 1)
    return {
        "customers": [{"id": i, "owner_id": ["s1", "s2", None, "boss"][i % 4], "customer_name": f"C{i}", "stage": ["", "Đã chốt"][i % 2],
                       "created_at": day, "updated_at": day} for i in range(1, 9)],
        "freight_orders": [{"id": i, "customer_id": i % 9 or None, "goods": ["Tea ", None, "Silk"][i % 3], "created_at": day, "updated_at": day} for i in range(1, 15)],
        "fees": [{"id": i, "order_id": i % 16, "fee_type": "Thu", "created_at": day} for i in range(1, 21)],
        "notes": [{"id": i, "customer_id": i % 9 or None, "user_id": ["s1", "s2", "boss"][i % 3], "body": f"n{i}", "done": False, "created_at": day} for i in range(1, 21)],
    }


def made_up_edits(rng, n):
    rows = []
    for change_id in range(1, n + 1):
        table = rng.choice(["customers", "orders", "fees", "fees", "notes", "notes"])
        action = rng.choices(["INSERT", "UPDATE", "DELETE"], [2, 6, 1])[0]
        user = rng.choice(["boss", "acc", "s1", "s2", "off", None, "nobody", "s1", "s2", "boss"])
        some = {
            "customers": {"customer_name": rng.choice(["N", " ", None]), "owner_id": rng.choice(["s1", "s2", None, user]), "stage": rng.choice(["", "Đã chốt", "Khác", None]), "segment": rng.choice(["", "x"])},
            "orders": {"customer_id": rng.choice([None, *range(1, 10)]), "goods": rng.choice(["Tea", " Silk", "", None]), "revenue": rng.choice([5, 0, None, -1]), "cost": rng.choice([2, 0, None])},
            "fees": {"order_id": rng.choice([None, *range(1, 17)]), "amount": rng.choice([3, None]), "fee_type": rng.choice(["Chi", None])},
            "notes": {"customer_id": rng.choice([None, *range(1, 10)]), "user_id": rng.choice([user, "s1", "s2"]), "body": rng.choice([" hi ", "", None]), "done": rng.choice([True, False, None])},
        }[table]
        fields = list(some) if action == "INSERT" else rng.sample(list(some), rng.randrange(len(some) + 1))
        payload = None if action == "DELETE" else json.dumps({f: some[f] for f in fields})
        rows.append({"change_id": change_id, "user_id": user, "table_name": table, "action": action,
                     "record_id": None if action == "INSERT" else str(rng.randrange(1, 22 if table in ("fees", "notes") else 12)),
                     "changed_cols": [] if action == "DELETE" else fields + (["missing"] if rng.random() < 0.1 else []),
                     "new_row": payload, "changed_at": T0 + dt.timedelta(minutes=rng.randrange(n))})
    return rows


def one_by_one(stored, edits):
    """The rules, read plainly: each edit is judged and applied before the next."""
    t = {name: {r["id"]: dict(r) for r in rows} for name, rows in stored.items()}
    role = {i: r for i, _, r, active in PROFILES if active}
    outcomes, cascades = {}, 0

    def owner(customer):
        return t["customers"].get(customer, {}).get("owner_id")

    def owner_by_order(order):
        return owner(t["freight_orders"].get(order, {}).get("customer_id"))

    for e in sorted(edits, key=lambda e: (e["changed_at"], e["change_id"])):
        u, kind, act, new = e["user_id"], e["table_name"], e["action"], json.loads(e["new_row"] or "{}")
        name = "freight_orders" if kind == "orders" else kind
        row = t[name].get(int(e["record_id"])) if e["record_id"] else {}
        director, known = role.get(u) == "director", u in {p[0] for p in PROFILES}
        ok = known and row is not None
        if ok:
            merged = {**row, **new}
            if kind == "customers":
                mine = merged.get("owner_id") == u
                ok = director or act == "INSERT" and mine or act == "UPDATE" and mine and row["owner_id"] == u and role.get(u) == "sales"
            elif kind == "orders":
                ok = director or act != "DELETE" and owner(merged.get("customer_id")) == u and (act == "INSERT" or owner(row["customer_id"]) == u)
            elif kind == "fees":
                ok = director or role.get(u) == "accountant" or (act == "DELETE" or owner_by_order(merged.get("order_id")) == u) and (
                    act == "INSERT" or owner_by_order(row["order_id"]) == u)
            elif act == "DELETE":
                ok = director or row["user_id"] == u
            else:
                ok = (director or owner(merged.get("customer_id")) == u and (act == "INSERT" or owner(row["customer_id"]) == u)) and (
                    act == "UPDATE" or new.get("user_id") == u)
        blank = lambda v: not (v or "").strip()
        bad = act == "INSERT" and {
            "customers": lambda: blank(new["customer_name"]), "fees": lambda: False, "notes": lambda: blank(new["body"]),
            "orders": lambda: new["customer_id"] is None or (new["cost"] or 0) < 0 or (new["revenue"] or 0) < 0}[kind]()
        outcomes[e["change_id"]] = "refused" if not ok else "rejected" if bad else "applied"
        if not ok or bad:
            continue
        when, sets = e["changed_at"], {f: new[f] for f in e["changed_cols"] if f in new}
        if act == "INSERT":
            row = {"id": NEW_IDS + e["change_id"], **new, "created_at": when}
            if kind == "customers":
                row |= {"updated_at": when, "stage": new["stage"] or "Tiềm năng", "segment": new["segment"] or None,
                        "owner_id": new["owner_id"] if director and new["owner_id"] else u}
            elif kind == "orders":
                cost, revenue = new["cost"] or 0, new["revenue"] or 0
                row |= {"updated_at": when, "goods": None if blank(new["goods"]) else new["goods"], "cost": cost or None, "revenue": revenue or None,
                        "profit": revenue - cost if cost or revenue else None}
            elif kind == "notes":
                row |= {"body": new["body"].strip(), "user_id": u, "done": False}
            t[name][row["id"]] = row
        elif act == "UPDATE":
            if kind == "customers":
                stage = sets.pop("stage", None) or "Tiềm năng"
                if "stage" in e["changed_cols"] and stage != (row["stage"] or "Tiềm năng"):
                    row["stage"] = stage
                if sets.get("customer_name", "") is None:
                    del sets["customer_name"]
                if "segment" in sets:
                    sets["segment"] = sets["segment"] or None
                row |= {**sets, "updated_at": when}
            elif kind == "orders":
                sets.pop("customer_id", None)
                if (sets.get("goods", row.get("goods")) or "").strip() == (row.get("goods") or "").strip():
                    sets.pop("goods", None)
                sets = {f: (v or "").strip() or None if f == "goods" else v for f, v in sets.items() if v != row.get(f)}
                row |= sets
                if {"cost", "revenue"} & set(sets):
                    row["profit"] = (row.get("revenue") or 0) - (row.get("cost") or 0)
                if sets:
                    row["updated_at"] = when
            elif kind == "notes":
                if blank(sets.get("body")):
                    sets.pop("body", None)
                if sets.get("done", 0) is None:
                    del sets["done"]
                row |= {f: v.strip() if f == "body" else v for f, v in sets.items()}
            else:
                row |= sets
        else:
            del t[name][row["id"]]
            for child, link in {"customers": [("notes", "customer_id")], "orders": [("fees", "order_id")]}.get(kind, []):
                gone = [i for i, r in t[child].items() if r.get(link) == row["id"]]
                cascades += len(gone)
                for i in gone:
                    del t[child][i]
            if kind == "customers":
                for r in t["freight_orders"].values():
                    if r["customer_id"] == row["id"]:
                        r |= {"customer_id": None, "updated_at": when}
                        cascades += 1
    return outcomes, t, cascades


def listed(ddl, rows):
    """Rows as comparable tuples, numbers by value."""
    return sorted((tuple(float(v) if hasattr(v, "as_tuple") or isinstance(v, int) and not isinstance(v, bool) else v
                        for v in (r.get(n) for n in S.column_names(ddl))) for r in rows), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_like_one_edit_at_a_time(spark, seed):
    rng = random.Random(seed)
    stored, edits = made_up_tables(), made_up_edits(rng, 260)
    tables = {name: frame(spark, ddl, stored[name]) for name, ddl in TABLES.items()}
    profiles = spark.createDataFrame([(*p, T0, f"{p[0]}@x") for p in PROFILES], S.PROFILES)
    feed = frame(spark, S.CHANGE_EVENT, edits + edits[:20])
    got = apply_in_order(feed, tables, profiles, checkpointed)
    outcomes, expected, cascades = one_by_one(stored, edits)
    found = {r.change_id: r.outcome for r in got.outcomes.collect()}
    assert {k: (v, outcomes[k]) for k, v in found.items() if v != outcomes[k]} == {} and len(found) == len(outcomes)
    for name, ddl in TABLES.items():
        kept = tables[name].join(got.removed[name], "id", "left_anti").unionByName(got.written[name])
        assert listed(ddl, [r.asDict() for r in kept.collect()]) == listed(ddl, expected[name].values()), name
    assert got.audit.count() == sum(o == "applied" for o in outcomes.values()) + cascades


def test_stored_tables_are_read_once_for_each_purpose(spark):
    rng = random.Random(3)
    stored, edits = made_up_tables(), made_up_edits(rng, 60)
    read = {name: spark.sparkContext.accumulator(0) for name in TABLES}

    def counted(name):
        def count(batches, total=read[name]):
            for batch in batches:
                total.add(batch.num_rows)
                yield batch
        rows = frame(spark, TABLES[name], stored[name])
        return rows.mapInArrow(count, rows.schema)

    profiles = spark.createDataFrame([(*p, T0, f"{p[0]}@x") for p in PROFILES], S.PROFILES)
    got = apply_in_order(frame(spark, S.CHANGE_EVENT, edits), {name: counted(name) for name in TABLES}, profiles, checkpointed)
    for rows in (got.audit, *got.written.values(), *got.removed.values()):
        rows.collect()
    # To find the rows that edits name, those that they lead to, and those that they change.
    times = {name: total.value / len(stored[name]) for name, total in read.items()}
    assert times["freight_orders"] <= 3 and times["customers"] <= 4 and times["fees"] <= 2 and times["notes"] <= 2, times
