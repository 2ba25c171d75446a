"""Workbook import: raw spreadsheet rows become typed, linked customers, orders and fees.

Input is ``raw_sheet``: one row per spreadsheet row, with the sheet's header line
repeated on each row. Sheets and headers are recognised by their match key, so
case, accents and spacing do not matter. The header mapping is computed once per
distinct sheet (a small table: one row per workbook sheet) and joined back to the
rows; every cell is then read by position with JVM expressions.

Linking is by match key *within one workbook*: an order attaches to the last
customer row of its file with the same name key, a fee to the last kept order
row with the same code key. The lookups are reduced to one row per (file, key)
before the join, so duplicate names never fan rows out.

Every owned-sheet row that is not loaded is returned by ``import_rejects`` with a
reason, so nothing is dropped silently.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargosight import vocab
from cargosight.functions.clock import instant
from cargosight.functions.parse import parse_amount, parse_date
from cargosight.functions.text import match_key, strip_text
from cargosight.operators.sequence import dense_sequence
from cargosight.session import ensure_checkpoint_dir

CUSTOMER_COLUMNS = tuple(vocab.CUSTOMER_HEADERS.values())
ORDER_COLUMNS = tuple(vocab.ORDER_HEADERS.values())
FEE_COLUMNS = tuple(vocab.FEE_HEADERS.values())
ORDER_LINK, FEE_LINK = "customer_link", "order_link"
# Order fields that make a row worth keeping besides a customer link.
ORDER_KEEP_FIELDS = tuple(c for c in ORDER_COLUMNS if c not in (ORDER_LINK, "cost", "revenue", "profit"))


def _label_map(labels: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])


def sheet_kind(sheet: Column | str) -> Column:
    """'customers', 'orders', 'fees' or 'other', from the match key of the sheet name."""
    return F.coalesce(F.element_at(_label_map(vocab.SHEET_KINDS), match_key(sheet)), F.lit("other"))


def parse_workbook_cells(raw: DataFrame) -> DataFrame:
    """Every cell with its typed readings as a date and as an amount."""
    cells = raw.select("source_file", "sheet", "row_no", F.posexplode("cells").alias("pos0", "raw"))
    return cells.select(
        "source_file", "sheet", "row_no", (F.col("pos0") + 1).cast("int").alias("pos"), "raw",
        parse_date("raw").alias("as_date"), parse_amount("raw").alias("as_amount"),
    )


def _sheets(raw: DataFrame) -> DataFrame:
    """One row per workbook sheet with its header line and kind (partial aggregation
    keeps the shuffle to one row per sheet and task)."""
    return raw.groupBy("source_file", "sheet").agg(F.first("headers").alias("headers")).withColumn(
        "kind", sheet_kind("sheet"))


def workbook_header_map(raw: DataFrame) -> DataFrame:
    """How each sheet's headers map to columns; a header whose key repeats later in the
    sheet, or that no label knows, maps to nothing."""
    heads = _sheets(raw).select("source_file", "sheet", "kind", F.posexplode("headers").alias("pos0", "header"))
    heads = heads.withColumn("header_key", match_key("header")).withColumn("pos", (F.col("pos0") + 1).cast("int"))
    # One row per header of a sheet: a per-sheet window is tiny.
    later = F.max("pos").over(Window.partitionBy("source_file", "sheet", "header_key"))
    target = F.coalesce(*[
        F.when(F.col("kind") == kind, F.element_at(_label_map(labels), F.col("header_key")))
        for kind, labels in vocab.SHEET_HEADERS.items()
    ])
    return heads.select(
        "source_file", "sheet", "kind", "pos", "header", "header_key",
        F.when(F.col("pos") == later, target).alias("target"),
    )


def sheet_positions(raw: DataFrame, exact: bool = False) -> DataFrame:
    """Per workbook sheet, its kind and the 1-based position of each column's header
    (a later header with the same key wins), for every kind's columns at once."""
    sheets = _sheets(raw)
    if exact:
        keyed = sheets.select("source_file", "sheet", F.posexplode("headers").alias("__i", "__h")).withColumn(
            "__k", match_key("__h", exact=True)).groupBy("source_file", "sheet").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("__i", "__k"))), lambda x: x["__k"]).alias("__keys"))
        sheets = sheets.join(keyed, ["source_file", "sheet"])
    else:
        sheets = sheets.withColumn("__keys", F.transform("headers", lambda h: match_key(h)))
    out = [F.col("source_file"), F.col("sheet"), F.col("kind")]
    for kind, labels in vocab.SHEET_HEADERS.items():
        for key, column in labels.items():
            rpos = F.array_position(F.reverse(F.col("__keys")), F.lit(key))
            pos = F.when((F.col("kind") == kind) & (rpos > 0), F.size("__keys") - rpos + 1)
            out.append(pos.cast("int").alias(f"__pos_{kind}_{column}"))
    return sheets.select(*out)


def sheet_cells(raw: DataFrame, positions: DataFrame, owned_files: DataFrame) -> DataFrame:
    """One pass over the raw rows of customer, order and fee sheets: each row gets its
    kind, its workbook's owner (null when unowned), a blank flag, and the raw cell of
    every column of its kind read by header position (``<kind>__<column>``).

    Typing happens per kind afterwards (``_kind_rows``), which keeps each generated
    projection small. The positions table has one row per sheet; Spark's adaptive
    execution turns the join into a broadcast when its measured size is small.
    """
    known = positions.filter(F.col("kind") != "other")
    rows = raw.join(known, ["source_file", "sheet"], "inner").join(owned_files, "source_file", "left")
    out = [F.col("source_file"), F.col("sheet"), F.col("row_no"), F.col("kind"), F.col("owner_id")]
    for kind, labels in vocab.SHEET_HEADERS.items():
        cells = []
        for c in labels.values():
            pos = F.col(f"__pos_{kind}_{c}")
            cell = F.when(pos.isNotNull(), F.element_at("cells", pos))
            cells.append(cell)
            out.append(cell.alias(f"{kind}__{c}"))
        out.append(functools.reduce(lambda a, b: a & b, [r.isNull() for r in cells]).alias(f"{kind}__blank"))
    return rows.select(*out)


def _kind_rows(cells: DataFrame, kind: str) -> DataFrame:
    cols = vocab.SHEET_HEADERS[kind].values()
    return cells.filter(F.col("kind") == kind).select(
        "source_file", "sheet", "row_no", "owner_id", F.col(f"{kind}__blank").alias("__blank"),
        *[_typed_cell(c, F.col(f"{kind}__{c}")).alias(c) for c in cols])


def _typed_cell(c: str, raw: Column) -> Column:
    """A cell typed by its column: dates and amounts parsed, other text trimmed."""
    if c in vocab.DATE_COLUMNS:
        return parse_date(raw)
    if c in vocab.AMOUNT_COLUMNS:
        return parse_amount(raw)
    return strip_text(raw)


def _materialise(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def owned_workbooks(manifest: DataFrame, profiles: DataFrame) -> DataFrame:
    """Workbooks whose manifest e-mail exactly matches a user's e-mail, with that user's
    id (the smallest if several)."""
    emails = profiles.select(F.col("email").alias("owner_email"), F.col("id").alias("owner_id")).filter(
        F.col("owner_email").isNotNull())
    return manifest.join(emails, "owner_email", "inner").groupBy("source_file").agg(F.min("owner_id").alias("owner_id"))


class ImportResult:
    """The import's typed rows (with their sheet row numbers and links) and its rejects.

    The loaded rows get their ids (increasing in (source_file, row_no) order from the
    table's start id) only when a table is asked for, so a job that needs one table
    does not number the others.
    """

    def __init__(self, kept: dict[str, DataFrame], starts: dict, rejects: DataFrame, owned: DataFrame):
        self.kept = kept
        self.starts = starts
        self.rejects = rejects
        self.owned = owned
        self._numbered: dict[str, DataFrame] = {}

    def _ids(self, table: str) -> DataFrame:
        if table not in self._numbered:
            self._numbered[table] = dense_sequence(
                self.kept[table], [F.col("source_file"), F.col("row_no")], "id", self.starts[table])
        return self._numbered[table]

    @property
    def customers(self) -> DataFrame:
        return self._ids("customers")

    @property
    def orders(self) -> DataFrame:
        return self._ids("freight_orders")

    @property
    def fees(self) -> DataFrame:
        return self._ids("fees")

    @property
    def loaded_rows(self) -> DataFrame:
        """(source_file, kind) of every loaded row, without ids."""
        return functools.reduce(DataFrame.unionByName, [
            df.select("source_file", F.lit(kind).alias("kind"))
            for kind, df in (("customers", self.kept["customers"]), ("orders", self.kept["freight_orders"]),
                             ("fees", self.kept["fees"]))
        ])


def _keyed_last(df: DataFrame, key_col: str, out: str, exact: bool = False) -> DataFrame:
    """Per (file, match key) the greatest row_no, for linking within one workbook."""
    keyed = df.select("source_file", match_key(key_col, exact).alias("__key"), "row_no").filter(
        F.col("__key").isNotNull() & (F.col("__key") != ""))
    return keyed.groupBy("source_file", "__key").agg(F.max("row_no").alias(out))


def import_workbooks(raw: DataFrame, manifest: DataFrame, profiles: DataFrame,
                     start_ids: dict[str, int | DataFrame] | None = None, cut=None,
                     exact_keys: bool = False) -> ImportResult:
    """Run the import rules over raw sheet rows.

    ``start_ids`` gives the first new id per table (``customers``, ``freight_orders``,
    ``fees``), so that appended rows do not reuse existing ids; ids increase in
    (source_file, row_no) order. ``cut`` materialises the typed rows and the linked
    orders once; by default it checkpoints them in the session's checkpoint folder.
    ``exact_keys`` computes match keys with full Unicode decomposition (a vectorised
    pandas UDF) instead of the JVM fold, for names with ligatures or other
    multi-character decompositions.
    """
    cut = cut or _materialise
    starts = {"customers": 1, "freight_orders": 1, "fees": 1, **(start_ids or {})}
    owned = owned_workbooks(manifest, profiles)
    owned_files = owned.select("source_file", "owner_id")
    # One read of the raw rows, cells placed by header and stored once; every branch
    # below (loaded rows, links, rejects) reads the stored rows.
    typed = cut(sheet_cells(raw, sheet_positions(raw, exact_keys), owned_files))

    # Customers.
    c_rows = _kind_rows(typed, "customers")
    c_reason = (F.when(F.col("owner_id").isNull(), F.lit("unowned_file"))
                .when(F.col("__blank"), F.lit("blank_row"))
                .when(F.col("customer_name").isNull(), F.lit("no_name")))
    c_rows = c_rows.withColumn("__reason", c_reason)
    kept_customers = c_rows.filter(F.col("__reason").isNull()).drop("__reason", "__blank").withColumn(
        "stage", F.lit(vocab.DEFAULT_STAGE))

    # Orders, linked to the last customer row of the same file with the same name key.
    o_rows = _kind_rows(typed, "orders")
    names = _keyed_last(kept_customers, "customer_name", "customer_row_no", exact_keys)
    o_rows = o_rows.withColumn("__key", match_key(ORDER_LINK, exact_keys)).join(names, ["source_file", "__key"], "left")
    content = functools.reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in ORDER_KEEP_FIELDS])
    o_reason = (F.when(F.col("owner_id").isNull(), F.lit("unowned_file"))
                .when(F.col("__blank"), F.lit("blank_row"))
                .when(F.col("customer_row_no").isNull() & ~content, F.lit("junk_order")))
    o_rows = cut(o_rows.withColumn("__reason", o_reason))
    kept_orders = o_rows.filter(F.col("__reason").isNull()).drop("__reason", "__blank", "__key")

    # Fees, attached to the last kept order row of the same file with the same code key.
    f_rows = _kind_rows(typed, "fees")
    codes = _keyed_last(kept_orders, "order_code", "order_row_no", exact_keys)
    f_rows = f_rows.withColumn("__key", match_key(FEE_LINK, exact_keys)).join(codes, ["source_file", "__key"], "left")
    f_reason = (F.when(F.col("owner_id").isNull(), F.lit("unowned_file"))
                .when(F.col("__blank"), F.lit("blank_row"))
                .when(F.col("order_row_no").isNull(), F.lit("unlinked_fee")))
    f_rows = f_rows.withColumn("__reason", f_reason)
    kept_fees = f_rows.filter(F.col("__reason").isNull()).drop("__reason", "__blank", "__key")

    rejects = functools.reduce(DataFrame.unionByName, [
        df.filter(F.col("__reason").isNotNull()).select("source_file", "sheet", "row_no",
                                                        F.col("__reason").alias("reason"))
        for df in (c_rows, o_rows, f_rows)
    ])
    kept = {"customers": kept_customers, "freight_orders": kept_orders, "fees": kept_fees}
    return ImportResult(kept, starts, rejects, owned)


IMPORT_CUSTOMER_COLUMNS = ("source_file", "row_no", "id", "owner_id") + CUSTOMER_COLUMNS + ("stage",)
IMPORT_ORDER_COLUMNS = ("source_file", "row_no", "id", "customer_row_no") + tuple(
    c for c in ORDER_COLUMNS if c != ORDER_LINK)
IMPORT_FEE_COLUMNS = ("source_file", "row_no", "id", "order_row_no", "description", "amount", "fee_type")


def import_customers(raw: DataFrame, manifest: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customer sheet rows of owned workbooks, cleaned and typed, with their owner."""
    return import_workbooks(raw, manifest, profiles).customers.select(*IMPORT_CUSTOMER_COLUMNS)


def import_orders(raw: DataFrame, manifest: DataFrame, profiles: DataFrame) -> DataFrame:
    """Order sheet rows of owned workbooks, linked by name within the workbook; blank and junk rows dropped."""
    return import_workbooks(raw, manifest, profiles).orders.select(*IMPORT_ORDER_COLUMNS)


def import_fees(raw: DataFrame, manifest: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fee sheet rows of owned workbooks attached to their order by code within the workbook."""
    return import_workbooks(raw, manifest, profiles).fees.select(*IMPORT_FEE_COLUMNS)


def import_rejects(raw: DataFrame, manifest: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every customer, order or fee sheet row the import does not load, with the reason."""
    return import_workbooks(raw, manifest, profiles).rejects


def load_report(raw: DataFrame, result: ImportResult) -> DataFrame:
    """Per source file: owned or not, rows loaded per table, rows rejected."""
    files = raw.select("source_file").distinct()
    # Counting needs no ids, so the unnumbered rows are counted (no sort for numbering).
    tagged = result.loaded_rows.unionByName(result.rejects.select("source_file", F.lit("rejected").alias("kind")))
    kinds = ("customers", "orders", "fees", "rejected")
    counts = tagged.groupBy("source_file").agg(
        *[F.count(F.when(F.col("kind") == k, F.lit(1))).alias(k) for k in kinds])
    owned = result.owned.select("source_file", F.lit(True).alias("owned"))
    return files.join(owned, "source_file", "left").join(counts, "source_file", "left").select(
        "source_file", F.coalesce("owned", F.lit(False)).alias("owned"),
        *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in ("customers", "orders", "fees", "rejected")],
    )


def as_tables(result: ImportResult, now) -> dict[str, DataFrame]:
    """The loaded rows as stored tables: orders get their customer's id, fees their order's id."""
    ts = instant(now)
    customers = result.customers
    cust_ids = customers.select("source_file", F.col("row_no").alias("customer_row_no"),
                                F.col("id").alias("customer_id"))
    orders = result.orders.join(cust_ids, ["source_file", "customer_row_no"], "left")
    order_ids = result.orders.select("source_file", F.col("row_no").alias("order_row_no"),
                                     F.col("id").alias("order_id"))
    fees = result.fees.join(order_ids, ["source_file", "order_row_no"], "inner")
    return {
        "customers": customers.withColumn("created_at", ts).withColumn("updated_at", ts),
        "freight_orders": orders.withColumn("created_at", ts).withColumn("updated_at", ts),
        "fees": fees.withColumn("created_at", ts),
    }


def _workbook_header_map_sql() -> str:
    key = ("trim(regexp_replace(lower(strip_accents(replace(replace({c}, 'đ', 'd'), 'Đ', 'D'))), "
           "'\\s+', ' ', 'g'))")
    kinds = " ".join(f"WHEN {key.format(c='sheet')} = '{k}' THEN '{v}'" for k, v in vocab.SHEET_KINDS.items())
    targets = " ".join(
        f"WHEN kind = '{kind}' AND header_key = '{label}' THEN '{column}'"
        for kind, labels in vocab.SHEET_HEADERS.items() for label, column in labels.items())
    return f"""
WITH s AS (SELECT DISTINCT source_file, sheet, headers FROM raw_sheet),
h AS (SELECT source_file, sheet, CASE {kinds} ELSE 'other' END AS kind,
             CAST(generate_subscripts(headers, 1) AS INTEGER) AS pos, unnest(headers) AS header FROM s),
k AS (SELECT *, {key.format(c='header')} AS header_key FROM h)
SELECT source_file, sheet, kind, pos, header, header_key,
       CASE WHEN pos = MAX(pos) OVER (PARTITION BY source_file, sheet, header_key) THEN CASE {targets} END END
         AS target
FROM k
"""


WORKBOOK_HEADER_MAP_SQL = _workbook_header_map_sql()


def _parse_workbook_cells_sql() -> str:
    seps = ("/", "-", ".")
    iso = "|".join(f"^[0-9]{{4}}[{x}][0-9]{{1,2}}[{x}][0-9]{{1,2}}$" for x in seps)
    dmy = "|".join(f"^[0-9]{{1,2}}[{x}][0-9]{{1,2}}[{x}]([0-9]{{2}}|[0-9]{{4}})$" for x in seps)
    part = "TRY_CAST(string_split_regex(s, '[/.-]')[{i}] AS INTEGER)"
    year = (f"CASE WHEN length(string_split_regex(s, '[/.-]')[3]) = 2 "
            f"THEN CASE WHEN {part.format(i=3)} >= 75 THEN 1900 + {part.format(i=3)} ELSE 2000 + {part.format(i=3)} END "
            f"ELSE {part.format(i=3)} END")

    def date(y, m, d):
        return f"CAST(try_strptime(printf('%04d-%02d-%02d', {y}, {m}, {d}), '%Y-%m-%d') AS DATE)"

    return f"""
WITH c AS (SELECT source_file, sheet, row_no, CAST(generate_subscripts(cells, 1) AS INTEGER) AS pos,
                  unnest(cells) AS raw FROM raw_sheet),
t AS (SELECT *, regexp_replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '[ T].*$', '') AS s,
             regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS a FROM c)
SELECT source_file, sheet, row_no, pos, raw,
       CASE WHEN regexp_matches(s, '{iso}')
              THEN {date(part.format(i=1), part.format(i=2), part.format(i=3))}
            WHEN regexp_matches(s, '{dmy}')
              THEN COALESCE({date(year, part.format(i=2), part.format(i=1))},
                            {date(year, part.format(i=1), part.format(i=2))}) END AS as_date,
       CASE WHEN regexp_matches(a, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(a AS DECIMAL(20,4)) END AS as_amount
FROM t
"""


PARSE_WORKBOOK_CELLS_SQL = _parse_workbook_cells_sql()
