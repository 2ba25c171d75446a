"""Display formats: money, percentages, dates, initials and order labels.

Rounding is half-to-even on exact decimals (``bround``), so 2.675 shows as 2.68.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargosight import vocab
from cargosight.functions.text import ColumnOrName, _col, _whitespace_class, clean_text

DATE_STYLES = {"iso": "yyyy-MM-dd", "day": "dd/MM/yyyy", "minute": "dd/MM/yyyy HH:mm"}


def format_usd(c: ColumnOrName) -> Column:
    """'$1,234.50', '$-1,234.50', or '-' for null."""
    value = _col(c).cast("decimal(38,4)")
    return F.when(value.isNull(), F.lit("-")).otherwise(
        F.concat(F.lit("$"), F.format_number(F.bround(value, 2), 2))
    )


def format_trend(pct: ColumnOrName) -> Column:
    """'▲ 12%' for a change of at least 0, '▼ 5%' below; the whole percent is half-even."""
    p = _col(pct).cast("double")
    arrow = F.when(p >= 0, F.lit("▲ ")).otherwise(F.lit("▼ "))
    whole = F.bround(F.abs(p), 0).cast("decimal(38,0)").cast("string")
    return F.when(p.isNotNull(), F.concat(arrow, whole, F.lit("%")))


def format_rate(pct: ColumnOrName) -> Column:
    """A rate with one decimal, half-even: '33.3%', '0.0%'."""
    p = F.bround(_col(pct).cast("double"), 1).cast("decimal(38,1)")
    return F.when(p.isNotNull(), F.concat(p.cast("string"), F.lit("%")))


def format_date(c: ColumnOrName, style: str = "day") -> Column:
    """A date or timestamp as ISO, 'dd/MM/yyyy' or 'dd/MM/yyyy HH:mm'; null stays null."""
    return F.date_format(_col(c), DATE_STYLES[style])


def initials(name: ColumnOrName) -> Column:
    """Two letters for an avatar: '?' if blank, the first two characters of a single
    word, otherwise the first letters of the first and last words; upper-cased."""
    ws = _whitespace_class()
    words = F.split(clean_text(name), f"{ws}+")
    words = F.filter(words, lambda w: w != F.lit(""))
    n = F.size(words)
    first = F.element_at(words, 1)
    last = F.element_at(words, -1)
    return (
        F.when(n == 0, F.lit("?"))
        .when(n == 1, F.upper(F.substring(first, 1, 2)))
        .otherwise(F.upper(F.concat(F.substring(first, 1, 1), F.substring(last, 1, 1))))
    )


def order_label(name: ColumnOrName, goods: ColumnOrName, order_date: ColumnOrName,
                order_code: ColumnOrName) -> Column:
    """'name – goods · dd/MM/yyyy [code]'.

    The name defaults to '—' and the goods to '(chưa có hàng)' when null or '';
    the date and code parts are left out when missing.
    """
    name_part = F.coalesce(F.nullif(_col(name), F.lit("")), F.lit(vocab.EM_DASH))
    goods_part = F.coalesce(F.nullif(_col(goods), F.lit("")), F.lit(vocab.NO_GOODS))
    date_part = F.coalesce(F.concat(F.lit(" · "), format_date(order_date, "day")), F.lit(""))
    code = F.nullif(_col(order_code), F.lit(""))
    code_part = F.coalesce(F.concat(F.lit(" ["), code, F.lit("]")), F.lit(""))
    return F.concat(name_part, F.lit(" – "), goods_part, date_part, code_part)


def month_of(c: ColumnOrName) -> Column:
    """The first day of the value's calendar month."""
    return F.trunc(_col(c), "month")


def days_until(c: ColumnOrName, as_of) -> Column:
    """Signed whole days from ``as_of`` to the date (negative in the past)."""
    when = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.datediff(_col(c), when)


def derive_profit(revenue: ColumnOrName, cost: ColumnOrName, rule: str = "form") -> Column:
    """Revenue minus cost, reading nulls as 0.

    ``form``: null when both prices are 0 (the order form). ``grid``: always a
    number (the order grid, after a price change). Reports never recompute profit.
    """
    r0, c0 = F.coalesce(_col(revenue), F.lit(0)), F.coalesce(_col(cost), F.lit(0))
    if rule == "grid":
        return (r0 - c0).cast("decimal(20,4)")
    if rule == "form":
        return F.when((r0 == 0) & (c0 == 0), F.lit(None)).otherwise(r0 - c0).cast("decimal(20,4)")
    raise ValueError("rule must be 'form' or 'grid'")


def report_view(df, labels: dict[str, str]):
    """Keep the listed columns that exist, in the listed order, under their display names."""
    return df.select(*[F.col(c).alias(label) for c, label in labels.items() if c in df.columns])
