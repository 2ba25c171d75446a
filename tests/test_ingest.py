"""The workbook import against a plain-Python reading of the same rules, row by row,
plus the dirty cases the import must handle (rows invented for the test)."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from cargosight import vocab
from cargosight.operators import ingest as IN
from cargosight.sources.tables import CrmTables


def py_key(s):
    if s is None:
        return None
    s = s.replace("đ", "d").replace("Đ", "D")
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return " ".join(s.lower().split())


def _valid(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def py_date(s):
    if s is None:
        return None
    s = re.split(r"[ T]", s.strip(), maxsplit=1)[0]
    m = re.fullmatch(r"(\d{4})([/.-])(\d{1,2})\2(\d{1,2})", s, re.ASCII)
    if m:
        return _valid(int(m[1]), int(m[3]), int(m[4]))
    m = re.fullmatch(r"(\d{1,2})([/.-])(\d{1,2})\2(\d{2}|\d{4})", s, re.ASCII)
    if not m:
        return None
    y = int(m[4])
    if len(m[4]) == 2:
        y = 1900 + y if y >= 75 else 2000 + y
    return _valid(y, int(m[3]), int(m[1])) or _valid(y, int(m[1]), int(m[3]))


def py_amount(s):
    if s is None:
        return None
    s = s.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s, re.ASCII):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def py_text(s):
    return None if s is None else s.strip()


def py_import(src):
    raw = pq.read_table(os.path.join(src, "raw_sheet.parquet")).to_pylist()
    manifest = pq.read_table(os.path.join(src, "manifest.parquet")).to_pylist()
    profiles = pq.read_table(os.path.join(src, "profiles.parquet")).to_pylist()
    owners = {}
    for m in manifest:
        ids = [p["id"] for p in profiles if p["email"] is not None and p["email"] == m["owner_email"]]
        if ids:
            owners[m["source_file"]] = min(ids + ([owners[m["source_file"]]] if m["source_file"] in owners else []))
    loaded = {"customers": [], "orders": [], "fees": []}
    rejects = set()
    typed_rows = {"customers": [], "orders": [], "fees": []}
    for r in sorted(raw, key=lambda r: (r["source_file"], r["row_no"])):
        kind = vocab.SHEET_KINDS.get(py_key(r["sheet"]))
        if kind is None:
            continue
        labels = vocab.SHEET_HEADERS[kind]
        keys = [py_key(h) for h in r["headers"]]
        row = {}
        for key, col in labels.items():
            pos = max((i for i, k in enumerate(keys) if k == key), default=None)
            row["raw_" + col] = r["cells"][pos] if pos is not None else None
        blank = all(row["raw_" + c] is None for c in labels.values())
        for col in labels.values():
            v = row["raw_" + col]
            row[col] = py_date(v) if col in vocab.DATE_COLUMNS else py_amount(v) if col in vocab.AMOUNT_COLUMNS \
                else py_text(v)
        row.update(source_file=r["source_file"], sheet=r["sheet"], row_no=r["row_no"], blank=blank)
        typed_rows[kind].append(row)
    last_customer = {}
    for row in typed_rows["customers"]:
        if row["source_file"] not in owners:
            rejects.add((row["source_file"], row["sheet"], row["row_no"], "unowned_file"))
        elif row["blank"]:
            rejects.add((row["source_file"], row["sheet"], row["row_no"], "blank_row"))
        elif row["customer_name"] is None:
            rejects.add((row["source_file"], row["sheet"], row["row_no"], "no_name"))
        else:
            loaded["customers"].append(row)
            k = py_key(row["customer_name"])
            if k:
                key = (row["source_file"], k)
                last_customer[key] = max(last_customer.get(key, 0), row["row_no"])
    last_order = {}
    keep_fields = [c for c in vocab.ORDER_HEADERS.values() if c not in ("customer_link", "cost", "revenue", "profit")]
    for row in typed_rows["orders"]:
        link = last_customer.get((row["source_file"], py_key(row["customer_link"])))
        row["customer_row_no"] = link
        if row["source_file"] not in owners:
            rejects.add((row["source_file"], row["sheet"], row["row_no"], "unowned_file"))
        elif row["blank"]:
            rejects.add((row["source_file"], row["sheet"], row["row_no"], "blank_row"))
        elif link is None and all(row[c] is None for c in keep_fields):
            rejects.add((row["source_file"], row["sheet"], row["row_no"], "junk_order"))
        else:
            loaded["orders"].append(row)
            k = py_key(row["order_code"])
            if k:
                key = (row["source_file"], k)
                last_order[key] = max(last_order.get(key, 0), row["row_no"])
    for row in typed_rows["fees"]:
        link = last_order.get((row["source_file"], py_key(row["order_link"])))
        row["order_row_no"] = link
        if row["source_file"] not in owners:
            rejects.add((row["source_file"], row["sheet"], row["row_no"], "unowned_file"))
        elif row["blank"]:
            rejects.add((row["source_file"], row["sheet"], row["row_no"], "blank_row"))
        elif link is None:
            rejects.add((row["source_file"], row["sheet"], row["row_no"], "unlinked_fee"))
        else:
            loaded["fees"].append(row)
    return owners, loaded, rejects


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_import_matches_plain_python(spark, folder):
    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(src):
        pytest.skip("no such folder")
    owners, expected, expected_rejects = py_import(src)
    t = CrmTables(spark, src)
    res = IN.import_workbooks(t.raw_sheet, t.manifest, t.profiles)
    cust = sorted((r.source_file, r.row_no, r.owner_id, r.customer_name, r.entered_on, r.phone)
                  for r in res.customers.collect())
    assert cust == sorted((r["source_file"], r["row_no"], owners[r["source_file"]], r["customer_name"],
                           r["entered_on"], r["phone"]) for r in expected["customers"])
    orders = sorted((r.source_file, r.row_no, r.customer_row_no, r.order_code, r.order_date, r.cost, r.eta, r.goods)
                    for r in res.orders.collect())
    assert orders == sorted((r["source_file"], r["row_no"], r["customer_row_no"], r["order_code"], r["order_date"],
                             r["cost"], r["eta"], r["goods"]) for r in expected["orders"])
    fees = sorted((r.source_file, r.row_no, r.order_row_no, r.amount, r.fee_type) for r in res.fees.collect())
    assert fees == sorted((r["source_file"], r["row_no"], r["order_row_no"], r["amount"], r["fee_type"])
                          for r in expected["fees"])
    rejects = {(r.source_file, r.sheet, r.row_no, r.reason) for r in res.rejects.collect()}
    assert rejects == expected_rejects


def test_ids_increase_in_file_and_row_order(spark, sf_dir):
    t = CrmTables(spark, sf_dir)
    rows = IN.import_workbooks(t.raw_sheet, t.manifest, t.profiles).orders.select("source_file", "row_no", "id").collect()
    ordered = sorted(rows, key=lambda r: (r.source_file, r.row_no))
    assert [r.id for r in ordered] == list(range(1, len(rows) + 1))


def test_cells_match_plain_python(spark, sf_dir):
    t = CrmTables(spark, sf_dir)
    for r in IN.parse_workbook_cells(t.raw_sheet).collect():
        assert r.as_date == py_date(r.raw), r.raw
        assert r.as_amount == py_amount(r.raw), r.raw


def test_dirty_workbook_cases(spark):
    # A made-up workbook with the awkward rows the import must handle.
    cust_h = [" TÊN  KHÁCH HÀNG ", "Cột lạ", "Mã KH"]
    order_h = ["Mã đơn hàng", "Tên khách hàng", "Giá bán", "Giá mua", "Tên hàng", "Ngày đặt hàng"]
    fee_h = ["Mã đơn hàng", "Số tiền"]
    rows = [
        ("w1", "DS Khách Hàng", 2, cust_h, ["Đặng Hà", "x", "KH1"]),
        ("w1", "DS Khách Hàng", 3, cust_h, ["dang ha", None, "KH2"]),
        ("w1", "DS Khách Hàng", 4, cust_h, [None, "y", "KH3"]),
        ("w1", "Chi tiết đơn hàng", 2, order_h, ["DH1", "DANG  HA", "10", None, None, "3/4/2024"]),
        ("w1", "Chi tiết đơn hàng", 3, order_h, [None, None, "0", "0", None, None]),
        ("w1", "Chi tiết đơn hàng", 4, order_h, [None, "Không ai", "5", None, None, None]),
        ("w1", "Chi tiết đơn hàng", 5, order_h, [None, None, None, None, "  ", None]),
        ("w1", "Chi tiết đơn hàng", 6, order_h, ["DH9", "Người khác", None, None, None, "31/02/2024"]),
        ("w1", "Chi tiết phí", 2, fee_h, [" dh1 ", "1,200"]),
        ("w1", "Chi tiết phí", 3, fee_h, ["DH404", "5"]),
        ("w1", "Chi tiết phí", 4, fee_h, ["", "5"]),
        ("w2", "DS Khách Hàng", 2, cust_h, ["Ai đó", None, None]),
    ]
    raw = spark.createDataFrame(rows, "source_file string, sheet string, row_no long, headers array<string>, "
                                      "cells array<string>")
    manifest = spark.createDataFrame([("w1", "u1@x"), ("w2", "nobody@x")], "source_file string, owner_email string")
    profiles = spark.createDataFrame([("u1", "u1@x")], "id string, email string")
    res = IN.import_workbooks(raw, manifest, profiles)
    cust = sorted((r.row_no, r.customer_name, r.customer_code) for r in res.customers.collect())
    assert cust == [(2, "Đặng Hà", "KH1"), (3, "dang ha", "KH2")]
    orders = {r.row_no: r for r in res.orders.collect()}
    assert sorted(orders) == [2, 5, 6]
    assert orders[2].customer_row_no == 3 and orders[2].order_date == dt.date(2024, 4, 3)
    assert orders[5].goods == "" and orders[6].customer_row_no is None and orders[6].order_date is None
    fees = [(r.row_no, r.order_row_no, r.amount) for r in res.fees.collect()]
    assert fees == [(2, 2, None)]
    rejects = sorted((r.source_file, r.row_no, r.reason) for r in res.rejects.collect())
    assert rejects == [("w1", 3, "junk_order"), ("w1", 3, "unlinked_fee"), ("w1", 4, "junk_order"),
                       ("w1", 4, "no_name"), ("w1", 4, "unlinked_fee"), ("w2", 2, "unowned_file")]
    header_map = {(r.sheet, r.pos): r.target for r in IN.workbook_header_map(raw).collect()}
    assert header_map[("DS Khách Hàng", 1)] == "customer_name" and header_map[("DS Khách Hàng", 2)] is None


def test_exact_keys_agree_with_the_jvm_fold_on_the_sample(spark, sf_dir):
    t = CrmTables(spark, sf_dir)
    fast = IN.import_workbooks(t.raw_sheet, t.manifest, t.profiles)
    exact = IN.import_workbooks(t.raw_sheet, t.manifest, t.profiles, exact_keys=True)
    key = lambda r: (r.source_file, r.row_no, r.customer_row_no)
    assert sorted(map(key, fast.orders.collect())) == sorted(map(key, exact.orders.collect()))
    assert fast.rejects.count() == exact.rejects.count()
