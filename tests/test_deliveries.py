"""Each workbook loads once, however often and under whatever name it is sent."""

import datetime as dt

import pandas as pd

from cargosight import schema as S
from cargosight.plans.deliveries import import_deliveries, open_deliveries
from cargosight.sources.tables import CrmTables
from cargosight.sources.workbooks import workbook_bytes


def book(*names):
    return workbook_bytes({"DS Khách Hàng": pd.DataFrame({"Tên khách hàng": list(names)}),
                           "Chi tiết đơn hàng": pd.DataFrame({"Mã đơn hàng": [f"D{names[0]}"], "Tên khách hàng": [names[0]]})})


def test_each_content_loads_once(spark, tmp_path):
    # Made-up workbooks; "x" is no workbook at all.
    day = dt.datetime(2024, 1, 1)
    profiles = spark.createDataFrame([("u", "U", "sales", True, day, "u@x")], S.PROFILES)
    tables = CrmTables(spark, "", {"profiles": profiles, **{n: spark.createDataFrame([], S.TABLE_SCHEMAS[n]) for n in ("freight_orders", "fees", "audit_log")},
                                   "customers": spark.createDataFrame([tuple([41] + [None] * 20)], S.CUSTOMERS)})
    a, b, c = book("An", "Bo"), book("Chi"), book("Dung")

    def sent(*rows):
        return spark.createDataFrame([(n, e, bytes(x)) for n, e, x in rows], S.WORKBOOK)

    first = sent(("a", "u@x", a), ("a2", "u@x", a), ("b", "U@x", b), ("n", None, b), ("x", "u@x", b"x"))
    second = sent(("a", "u@x", c), ("a2", "u@x", c), ("b", "u@x", b), ("d", "u@x", a), ("e", "u@x", c))
    dest = str(tmp_path)
    report = import_deliveries(tables, [first, second], dest)
    found = {(r.delivery, r.source_file): (r.outcome, r.customers, r.orders, r.fees) for r in report.collect()}
    none = (0, 0, 0)
    assert found == {
        (1, "a"): ("loaded", 2, 1, 0), (1, "a2"): ("known", *none), (1, "b"): ("unowned", *none), (1, "n"): ("unowned", *none), (1, "x"): ("unreadable", *none),
        (2, "a"): ("changed", *none), (2, "a2"): ("loaded", 1, 1, 0), (2, "b"): ("loaded", 1, 1, 0), (2, "d"): ("known", *none), (2, "e"): ("known", *none)}
    again = import_deliveries(tables, [first, second], dest).filter("delivery > 2")
    assert again.filter("outcome = 'loaded'").count() == 0
    store = open_deliveries(tables, dest)
    last = store.version(store.history()[0].number)
    customers = [(r.id, r.customer_name) for r in store.read(last, "customers").collect()]
    assert sorted(n or "" for _, n in customers) == ["", "An", "Bo", "Chi", "Dung"] and len({i for i, _ in customers}) == 5
    orders = {r.customer_id for r in store.read(last, "freight_orders").collect()}
    assert len(orders) == 3 and orders < {i for i, _ in customers}
    assert store.read(last, "audit_log").count() == 7
