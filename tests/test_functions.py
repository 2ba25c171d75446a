"""Column functions: match keys, cell parsing, display formats, classifications."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cargosight.functions.text import _match_key_py, match_key
from cargosight.functions.classify import segment_tier, status_tone
from cargosight.functions.display import (days_until, derive_profit, format_rate, format_trend, format_usd, initials,
                                          month_of, order_label, report_view)
from cargosight.functions.parse import parse_amount, parse_date
from cargosight.functions.text import contains_text, match_key, strip_text
from cargosight.sources.tables import combine_sources


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def _py_key(s):
    if s is None:
        return None
    s = s.replace("đ", "d").replace("Đ", "D")
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return " ".join(s.lower().split())


def test_match_key_folds_case_accents_and_spaces(spark):
    values = ["  ĐẶNG  Hà ", "dang ha", "Nguyễn Văn Đức", None, "Tên\tkhách hàng", "Nguyễn"]
    got = _one(spark, values, "s string", match_key("s"))
    assert got == ["dang ha", "dang ha", "nguyen van duc", None, "ten khach hang", "nguyen"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aAđĐêẾệ ỗÕơưỨ\t x1-")), max_size=12), min_size=1,
                max_size=8))
def test_match_key_agrees_with_python_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(match_key("s").alias("k"), match_key(match_key("s")).alias("kk")).collect()
    for text, row in zip(texts, rows):
        assert row.k == _py_key(text)
        assert row.kk == row.k


def test_exact_match_key_expands_ligatures(spark):
    got = _one(spark, ["ﬁx  Ａ"], "s string", match_key("s", exact=True))
    assert got == ["fix a"]


def test_parse_date_rules(spark):
    values = ["3/4/2024", "04/13/2024", "31/02/2024", "2024-02-29", " 2024-03-05T10:00 ", "1/2/85", "5.2.74",
              "24.02.23", "07/03/24 08:00", "abc", "", None, "2023-02-29"]
    got = _one(spark, values, "s string", parse_date("s"))
    d = dt.date
    assert got == [d(2024, 4, 3), d(2024, 4, 13), None, d(2024, 2, 29), d(2024, 3, 5), d(1985, 2, 1),
                   d(2074, 2, 5), d(2023, 2, 24), d(2024, 3, 7), None, None, None, None]


def test_parse_amount_rules(spark):
    values = [" 12.5 ", "1e3", "1,200", "$5", "NaN", "", None, "-7", "2.2e+03", "0.00005", ".5", "1."]
    got = _one(spark, values, "s string", parse_amount("s"))
    assert got == [Decimal("12.5"), Decimal("1000"), None, None, None, None, None, Decimal("-7"), Decimal("2200"),
                   Decimal("0.0001"), Decimal("0.5"), Decimal("1")]


def test_format_usd_rounds_half_even(spark):
    values = [Decimal("2.675"), Decimal("0.125"), Decimal("-1234.5"), None, Decimal("1234567.891")]
    got = _one(spark, values, "x decimal(20,4)", format_usd("x"))
    assert got == ["$2.68", "$0.12", "$-1,234.50", "-", "$1,234,567.89"]


def test_trend_and_rate_texts(spark):
    assert _one(spark, [12.5, -3.5, 0.0, None], "x double", format_trend("x")) == ["▲ 12%", "▼ 4%", "▲ 0%", None]
    assert _one(spark, [100 / 3, 0.0, 100.0], "x double", format_rate("x")) == ["33.3%", "0.0%", "100.0%"]


def test_initials(spark):
    got = _one(spark, ["Nguyễn Văn Đức", "  acme ", "", None, "—"], "n string", initials("n"))
    assert got == ["NĐ", "AC", "?", "?", "—"]


def test_order_label(spark):
    df = spark.createDataFrame(
        [("Acme", "Gạo", dt.date(2024, 3, 5), "DH1"), (None, None, None, None), ("", "  ", None, "")],
        "n string, g string, d date, c string")
    got = [r[0] for r in df.select(order_label("n", "g", "d", "c")).collect()]
    assert got == ["Acme – Gạo · 05/03/2024 [DH1]", "— – (chưa có hàng)", "— –   "]


def test_search_is_literal_and_case_insensitive(spark):
    df = spark.createDataFrame([("+84 909",), ("Đức",), (None,)], "s string")
    assert [r[0] for r in df.select(contains_text("s", "+84")).collect()] == [True, False, False]
    assert [r[0] for r in df.select(contains_text("s", "đức")).collect()] == [False, True, False]


def test_tones_and_tiers(spark):
    got = _one(spark, ["Chưa hoàn tất", "Chưa thanh toán", "Đang trung chuyển", "x", None], "s string",
               status_tone("s"))
    assert got == ["good", "bad", "warning", "neutral", "neutral"]
    got = _one(spark, ["Khách Hàng Thường Xuyên", "Khách hàng đã mất", "Đang Tư Vấn", "Khách Hàng Cũ", None],
               "s string", segment_tier("s"))
    assert got == ["loyal", "lost", "prospect", "casual", "other"]


def test_strip_text_removes_unicode_space(spark):
    assert _one(spark, ["  a b\t", None], "s string", strip_text("s")) == ["a b", None]
    assert _one(spark, ["x"], "s string", F.length(strip_text("s"))) == [1]


def test_profit_rules_and_dates(spark):
    df = spark.createDataFrame([(Decimal(0), Decimal(0)), (None, Decimal(5)), (Decimal(3), None)],
                               "revenue decimal(20,4), cost decimal(20,4)")
    assert [r[0] for r in df.select(derive_profit("revenue", "cost", "form")).collect()] == [None, Decimal(-5), Decimal(3)]
    assert [r[0] for r in df.select(derive_profit("revenue", "cost", "grid")).collect()] == [0, Decimal(-5), Decimal(3)]
    d = spark.createDataFrame([(dt.date(2024, 3, 15),)], "d date")
    row = d.select(month_of("d").alias("m"), days_until("d", dt.date(2024, 3, 20)).alias("n")).first()
    assert (row.m, row.n) == (dt.date(2024, 3, 1), -5)


def test_report_view_keeps_listed_columns_that_exist(spark):
    df = spark.createDataFrame([(1, "DH1")], "id long, order_code string")
    view = report_view(df, {"order_code": "Mã ĐH", "missing": "x", "id": "ID"})
    assert view.columns == ["Mã ĐH", "ID"]


def test_combine_sources_keeps_every_row(spark):
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(1, "y")], "id long, b string")
    rows = Counter(tuple(r) for r in combine_sources([a, b, a]).collect())
    assert rows == Counter({(1, "x", None): 2, (1, None, "y"): 1})


def test_match_key_spells_out_ligatures_and_signs(spark):
    rows = spark.createDataFrame([("№ 5",), ("Cà phê…",), ("ﬁ ½",), ("Đức",), (None,)], "s string")
    got = rows.select(match_key("s").alias("fast"), match_key("s", exact=True).alias("exact")).collect()
    assert [r.fast for r in got] == [r.exact for r in got]
    assert got[0].fast == "no 5"


def test_match_key_of_hangul(spark):
    names = ["김민준", "각 힣가", unicodedata.normalize("NFD", "김민준"), "박 Đặng ﬁ", None]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", match_key("name").alias("key")).collect()
    for r in rows:
        assert r.key == _match_key_py(r.name)
    assert rows[0].key == rows[2].key
