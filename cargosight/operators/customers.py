"""Customer views: sales funnel and board, display labels, profile cards, match keys
and groups of likely duplicates.

A stage, a name or a match key can hold a large share of all customers, so
per-group counts are aggregated (partial, then final) and joined back, and
positions within a group use ``sequence_within`` rather than a window that
would sort the whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargosight import vocab
from cargosight.functions.classify import segment_tier
from cargosight.functions.display import format_date, initials
from cargosight.functions.text import clean_text, match_key, strip_text
from cargosight.operators.sequence import sequence_within


def board_stage(stage: Column | str = "stage") -> Column:
    """The stored stage, with null or '' read as the first stage."""
    c = F.col(stage) if isinstance(stage, str) else stage
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(vocab.DEFAULT_STAGE))


def _stage_table(spark, stages=vocab.STAGES) -> DataFrame:
    return spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(stages)], "stage_no int, stage string"
    )


def stage_funnel(customers: DataFrame, stages=vocab.STAGES) -> DataFrame:
    """Customers in each stage, in stage order, zeros included; off-list stages count nowhere."""
    placed = customers.select(board_stage().alias("stage")).filter(F.col("stage").isin(*stages))
    # At most one row per listed stage, so the broadcast is bounded by the stage list.
    counts = placed.groupBy("stage").agg(F.count(F.lit(1)).alias("customers"))
    return _stage_table(customers.sparkSession, stages).join(F.broadcast(counts), "stage", "left").select(
        "stage_no", "stage", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")
    )


STAGE_FUNNEL_SQL = """
WITH s(stage_no, stage) AS (VALUES (1, 'Tiềm năng'), (2, 'Đang tư vấn'), (3, 'Đã báo giá'),
                                   (4, 'Đã chốt'), (5, 'Đã thanh toán'))
SELECT CAST(s.stage_no AS INTEGER) AS stage_no, s.stage,
       CAST((SELECT COUNT(*) FROM customers c
             WHERE COALESCE(NULLIF(c.stage, ''), 'Tiềm năng') = s.stage) AS BIGINT) AS customers
FROM s
"""


def customer_labels(customers: DataFrame) -> DataFrame:
    """A label per customer: the trimmed name ('—' if empty), plus ' · code' (or ' · id')
    for every holder of a name that two or more customers share."""
    base = F.coalesce(F.nullif(strip_text("customer_name"), F.lit("")), F.lit(vocab.EM_DASH))
    based = customers.select(F.col("id").alias("customer_id"), "customer_code", base.alias("base"))
    holders = based.groupBy("base").agg(F.count(F.lit(1)).alias("holders"))
    suffix = F.coalesce(F.nullif(strip_text("customer_code"), F.lit("")), F.col("customer_id").cast("string"))
    return based.join(holders, "base").select(
        "customer_id",
        F.when(F.col("holders") > 1, F.concat(F.col("base"), F.lit(" · "), suffix))
        .otherwise(F.col("base")).alias("label"),
    )


CUSTOMER_LABELS_SQL = """
WITH b AS (SELECT id, customer_code,
                  COALESCE(NULLIF(trim(customer_name), ''), '—') AS base FROM customers),
n AS (SELECT base, COUNT(*) AS holders FROM b GROUP BY base)
SELECT b.id AS customer_id,
       CASE WHEN n.holders > 1 THEN b.base || ' · ' || COALESCE(NULLIF(trim(b.customer_code), ''), CAST(b.id AS VARCHAR))
            ELSE b.base END AS label
FROM b JOIN n USING (base)
"""


def stage_board(customers: DataFrame, stages=vocab.STAGES) -> DataFrame:
    """One card per placed customer: stage, label, position by name (then id), stage count."""
    placed = customers.select(
        F.col("id").alias("customer_id"), "customer_name", board_stage().alias("stage")
    ).join(F.broadcast(_stage_table(customers.sparkSession, stages)), "stage")
    labels = customer_labels(customers)
    positioned = sequence_within(placed, ["stage_no"], [F.col("customer_name").asc(), F.col("customer_id").asc()], "pos")
    counts = placed.groupBy("stage_no").agg(F.count(F.lit(1)).alias("stage_count"))
    return positioned.join(labels, "customer_id").join(F.broadcast(counts), "stage_no").select(
        F.col("stage_no").cast("int").alias("stage_no"), "stage", "customer_id", "label",
        F.col("pos").cast("long").alias("pos"), F.col("stage_count").cast("long").alias("stage_count"),
    )


def customer_by_name(customers: DataFrame) -> DataFrame:
    """Per distinct stored name: the smallest id holding it and how many share it."""
    return customers.groupBy("customer_name").agg(
        F.min("id").alias("customer_id"), F.count(F.lit(1)).alias("holders")
    )


CUSTOMER_BY_NAME_SQL = """
SELECT customer_name, MIN(id) AS customer_id, CAST(COUNT(*) AS BIGINT) AS holders
FROM customers GROUP BY customer_name
"""

# Contact attributes shown on a card, in order, with their labels.
CARD_CONTACTS = (
    ("email", "email"), ("phone", "phone"), ("contact", "contact_person"), ("channel", "channel"),
    ("birthday", "birthday"), ("marital", "marital_status"), ("personality", "personality"),
)


def customer_cards(customers: DataFrame) -> DataFrame:
    """A profile card per customer: name, initials, tier, subtitle and non-blank contacts."""
    name = F.coalesce(F.nullif(clean_text("customer_name"), F.lit("")), F.lit(vocab.EM_DASH))
    subtitle = F.concat_ws(" · ", F.nullif(clean_text("company"), F.lit("")),
                           F.nullif(clean_text("country"), F.lit("")))
    contacts = []
    for label, column in CARD_CONTACTS:
        value = format_date(column, "day") if column == "birthday" else clean_text(column)
        value = F.nullif(F.coalesce(value, F.lit("")), F.lit(""))
        contacts.append(F.concat(F.lit(f"{label}: "), value))
    return customers.select(
        F.col("id").alias("customer_id"),
        name.alias("name"),
        initials(name).alias("initials"),
        segment_tier("segment").alias("tier"),
        F.coalesce(F.nullif(subtitle, F.lit("")), F.lit(vocab.EM_DASH)).alias("subtitle"),
        F.array_compact(F.array(*contacts)).alias("contacts"),
    )


def customer_match_keys(customers: DataFrame, exact: bool = False) -> DataFrame:
    """Accent-, case- and space-insensitive keys of every customer's name and code."""
    return customers.select(
        F.col("id").alias("customer_id"),
        match_key("customer_name", exact).alias("name_key"),
        match_key("customer_code", exact).alias("code_key"),
    )


def customer_duplicate_groups(customers: DataFrame, exact: bool = False) -> DataFrame:
    """Match keys held by two or more customers: ids, stored spellings and distinct owners.

    The ids and spellings are part of the result, so each group's arrays are built
    by the final aggregate; partial aggregation keeps the shuffle to one row per
    key and task.
    """
    keyed = customers.select("id", "customer_name", "owner_id",
                             match_key("customer_name", exact).alias("name_key"))
    keyed = keyed.filter(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    groups = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("customers"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.array_sort(F.collect_set("customer_name")).alias("spellings"),
        F.countDistinct("owner_id").alias("owners"),
    )
    return groups.filter(F.col("customers") >= 2).select(
        "name_key", F.col("customers").cast("long").alias("customers"), "ids", "spellings",
        F.col("owners").cast("long").alias("owners"),
    )


def backfill_stage(customers: DataFrame, default: str = vocab.DEFAULT_STAGE) -> DataFrame:
    """Every customer with a stage: the default where the column is missing or null."""
    if "stage" not in customers.columns:
        return customers.select(F.col("id"), F.lit(default).alias("stage"))
    return customers.select("id", F.coalesce("stage", F.lit(default)).alias("stage"))


BACKFILL_STAGE_SQL = "SELECT id, COALESCE(stage, 'Tiềm năng') AS stage FROM customers"


STAGE_BOARD_SQL = f"""
WITH s(stage_no, stage) AS (VALUES (1, 'Tiềm năng'), (2, 'Đang tư vấn'), (3, 'Đã báo giá'),
                                   (4, 'Đã chốt'), (5, 'Đã thanh toán')),
l AS ({CUSTOMER_LABELS_SQL}),
p AS (SELECT c.id, c.customer_name, COALESCE(NULLIF(c.stage, ''), 'Tiềm năng') AS stage FROM customers c)
SELECT CAST(s.stage_no AS INTEGER) AS stage_no, s.stage, p.id AS customer_id, l.label,
       ROW_NUMBER() OVER (PARTITION BY s.stage_no ORDER BY p.customer_name, p.id) AS pos,
       COUNT(*) OVER (PARTITION BY s.stage_no) AS stage_count
FROM p JOIN s ON p.stage = s.stage JOIN l ON l.customer_id = p.id
"""

#: A column's match key; ``c`` stands for the column.
MATCH_KEY_SQL = ("trim(regexp_replace(lower(strip_accents(replace(replace({c}, 'đ', 'd'), 'Đ', 'D'))), "
            "'\\s+', ' ', 'g'))")

CUSTOMER_MATCH_KEYS_SQL = f"""
SELECT id AS customer_id, {MATCH_KEY_SQL.format(c='customer_name')} AS name_key,
       {MATCH_KEY_SQL.format(c='customer_code')} AS code_key
FROM customers
"""

CUSTOMER_DUPLICATE_GROUPS_SQL = f"""
WITH k AS (SELECT id, customer_name, owner_id, {MATCH_KEY_SQL.format(c='customer_name')} AS name_key FROM customers)
SELECT name_key, CAST(COUNT(*) AS BIGINT) AS customers, list(id ORDER BY id) AS ids,
       list(DISTINCT customer_name ORDER BY customer_name) AS spellings,
       CAST(COUNT(DISTINCT owner_id) AS BIGINT) AS owners
FROM k WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY name_key HAVING COUNT(*) >= 2
"""


def _clean_sql(c: str) -> str:
    return f"COALESCE(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _customer_cards_sql() -> str:
    tiers = " ".join(
        f"WHEN {' OR '.join(f'contains(lower(segment), {chr(39)}{w}{chr(39)})' for w in words)} THEN '{tier}'"
        for tier, words in vocab.TIER_RULES)
    contacts = ", ".join(
        (f"CASE WHEN birthday IS NOT NULL THEN '{label}: ' || strftime(birthday, '%d/%m/%Y') END"
         if column == "birthday" else
         f"CASE WHEN {_clean_sql(column)} <> '' THEN '{label}: ' || {_clean_sql(column)} END")
        for label, column in CARD_CONTACTS)
    return f"""
WITH n AS (SELECT *, COALESCE(NULLIF({_clean_sql('customer_name')}, ''), '—') AS name FROM customers),
w AS (SELECT *, list_filter(string_split_regex(name, '\\s+'), lambda x: x <> '') AS words FROM n)
SELECT id AS customer_id, name,
       CASE len(words) WHEN 0 THEN '?' WHEN 1 THEN upper(substring(words[1], 1, 2))
            ELSE upper(substring(words[1], 1, 1) || substring(words[len(words)], 1, 1)) END AS initials,
       CASE {tiers} ELSE 'other' END AS tier,
       COALESCE(NULLIF(concat_ws(' · ', NULLIF({_clean_sql('company')}, ''), NULLIF({_clean_sql('country')}, '')), ''),
                '—') AS subtitle,
       list_filter([{contacts}], lambda x: x IS NOT NULL) AS contacts
FROM w
"""


CUSTOMER_CARDS_SQL = _customer_cards_sql()
