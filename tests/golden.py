"""Small hand-made CRM tables that pin edge cases. Every row is invented for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from cargosight import schema as S

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
d = dt.date.fromisoformat


def _row(ddl: str, **values):
    return tuple(values.get(name) for name in S.column_names(ddl))


def profiles(spark):
    rows = [
        _row(S.PROFILES, id="u1", full_name="Giám đốc", role="director", active=True, created_at=T0, email="u1@x"),
        _row(S.PROFILES, id="u2", full_name="Kế toán", role="accountant", active=True, created_at=T0, email="u2@x"),
        _row(S.PROFILES, id="u3", full_name="Sale ba", role="sales", active=True, created_at=T0, email="u3@x"),
        _row(S.PROFILES, id="u4", full_name="Sale bốn", role="sales", active=False, created_at=T0, email="u4@x"),
        _row(S.PROFILES, id="u5", full_name="Cựu giám đốc", role="director", active=False, created_at=T0,
             email="u5@x"),
    ]
    return spark.createDataFrame(rows, S.PROFILES)


def customers(spark):
    def c(i, code, owner, name, stage):
        return _row(S.CUSTOMERS, id=i, customer_code=code, owner_id=owner, customer_name=name, stage=stage,
                    created_at=T0, updated_at=T0)
    rows = [c(1, "KH1", "u3", "Nguyễn Văn Đức", "Đã chốt"), c(2, None, "u4", "Nguyễn Văn Đức", ""),
            c(3, "KH3", "u3", "Acme", "Đang tư vấn"), c(4, "KH4", None, "Trần Hoa", "Khác")]
    return spark.createDataFrame(rows, S.CUSTOMERS)


def orders(spark):
    def o(i, code, cust, date, cost, rev, profit, cargo, eta, pay, debt):
        money = (lambda v: None if v is None else Decimal(v))
        return _row(S.FREIGHT_ORDERS, id=i, order_code=code, customer_id=cust,
                    order_date=d(date) if date else None, cost=money(cost), revenue=money(rev),
                    profit=money(profit), cargo_status=cargo, eta=d(eta) if eta else None, payment_status=pay,
                    debt_note=debt, goods="Gạo" if i < 5 else None, created_at=T0, updated_at=T0)
    rows = [
        o(1, "DH1", 1, "2024-03-10", 700, 1000, 300, "Đã giao hàng", "2024-03-14", "Đã thanh toán", None),
        o(2, "DH2", 2, "2024-02-14", 600, 500, -100, "Đang trung chuyển", "2024-03-15", "Chưa thanh toán", None),
        o(3, "DH3", 3, "2024-02-13", 150, 200, 50, "Đã nhận hàng", "2024-03-22", "Đã thanh toán", "chưa đủ"),
        o(4, "DH4", None, "2023-12-01", 300, 900, 600, "", "2024-03-23", "Chưa thanh toán", None),
        o(5, None, 3, None, None, None, None, None, None, None, None),
        o(6, None, None, None, 0, 0, 0, None, None, None, None),
    ]
    return spark.createDataFrame(rows, S.FREIGHT_ORDERS)


def fees(spark):
    rows = [_row(S.FEES, id=1, order_id=1, amount=Decimal("25.5"), created_at=T0),
            _row(S.FEES, id=2, order_id=1, amount=None, created_at=T0),
            _row(S.FEES, id=3, order_id=2, amount=Decimal(10), created_at=T0),
            _row(S.FEES, id=4, order_id=4, amount=None, created_at=T0)]
    return spark.createDataFrame(rows, S.FEES)


def notes(spark):
    rows = [_row(S.NOTES, id=1, customer_id=1, user_id="u3", body="Gọi lại", follow_up_date=d("2024-03-14"),
                 done=False, created_at=T0),
            _row(S.NOTES, id=2, customer_id=1, user_id="u1", body="Báo giá", follow_up_date=d("2024-03-15"),
                 done=False, created_at=T0),
            _row(S.NOTES, id=3, customer_id=2, user_id="u4", body="Xong", follow_up_date=d("2024-03-01"),
                 done=True, created_at=T0),
            _row(S.NOTES, id=4, customer_id=3, user_id="u3", body="Ghi chú", follow_up_date=None, done=False,
                 created_at=T0)]
    return spark.createDataFrame(rows, S.NOTES)


def events(spark, items):
    """Change events from (change_id, user, table, action, record_id, changed_cols, payload, minute)."""
    rows = []
    for change_id, user, table, action, record_id, cols, payload, minute in items:
        new_row = None if payload is None else (payload if isinstance(payload, str) else json.dumps(payload))
        rows.append((change_id, user, table, action, record_id, cols, None, new_row,
                     T0 + dt.timedelta(minutes=minute)))
    return spark.createDataFrame(rows, S.CHANGE_EVENT)
