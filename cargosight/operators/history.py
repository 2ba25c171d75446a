"""What the audit trail tells about the past: stays in sales stages, and tables as they once stood."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargosight import schema as S
from cargosight.functions.clock import instant
from cargosight.operators.audit import image_fields
from cargosight.operators.changes import DEFAULT_NOW, ChangeResult, audit_rows_of, image, record_key
from cargosight.operators.customers import board_stage
from cargosight.operators.groups import rows_with
from cargosight.operators.sequence import last_before, sequence_within

DEFAULT_MOMENT = dt.datetime(2024, 7, 1)

#: The tables that can be restored, by their names in the audit trail.
RESTORED = {"customers": "customers", "orders": "freight_orders", "fees": "fees", "notes": "notes"}


def stage_history(audit_log: DataFrame) -> DataFrame:
    """Every customer's stays in sales stages, numbered, with when each began and ended and what came next.

    A stay lasts until a row puts the customer in another stage or deletes it; rows that repeat the stage don't end
    it. The time before a customer's first row with a stage is no stay.
    """
    fields = image_fields("new_row")
    places = F.col("action").isin("INSERT", "UPDATE") & F.coalesce(F.map_contains_key(fields, F.lit("stage")), F.lit(False))
    rows = audit_log.filter((F.col("table_name") == "customers") & F.col("record_id").isNotNull() & (places | (F.col("action") == "DELETE")))
    rows = rows.select("record_id", "changed_at", "id", F.struct(F.when(places, board_stage(fields["stage"])).alias("stage")).alias("now"))
    # A null stage means that the customer is in none.
    moves = last_before(rows, ["record_id"], ["changed_at", "id"], ["now"]).filter(~F.col("now.stage").eqNullSafe(F.col("before_now.stage")))
    moves = moves.select("record_id", "changed_at", "id", F.col("now.stage").alias("stage"), F.struct("changed_at", "now.stage").alias("move"))
    # Read backwards, the row before a move is the next one.
    stays = last_before(moves, ["record_id"], [F.col("changed_at").desc(), F.col("id").desc()], ["move"]).filter("stage IS NOT NULL")
    return sequence_within(stays, ["record_id"], [F.col("changed_at"), F.col("id")]).select(
        "record_id", "seq", "stage", F.col("changed_at").alias("entered_at"), F.col("before_move.changed_at").alias("left_at"), F.col("before_move.stage").alias("next_stage"))


STAGE_HISTORY_SQL = """
WITH placed AS (
  SELECT record_id, changed_at, id,
         CASE WHEN action <> 'DELETE' THEN COALESCE(NULLIF(json_extract_string(new_row, '$.stage'), ''), 'Tiềm năng') END AS stage
  FROM audit_log WHERE table_name = 'customers' AND record_id IS NOT NULL
   AND (action = 'DELETE' OR (action IN ('INSERT', 'UPDATE') AND json_exists(new_row, '$.stage')))),
moves AS (SELECT * FROM placed
          QUALIFY stage IS DISTINCT FROM LAG(stage) OVER (PARTITION BY record_id ORDER BY changed_at, id)),
stays AS (SELECT *, LEAD(changed_at) OVER w AS left_at, LEAD(stage) OVER w AS next_stage FROM moves
          WINDOW w AS (PARTITION BY record_id ORDER BY changed_at, id))
SELECT record_id, ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY changed_at, id) AS seq, stage,
       changed_at AS entered_at, left_at, next_stage
FROM stays WHERE stage IS NOT NULL
"""


def states_at(audit_log: DataFrame, at=DEFAULT_MOMENT) -> DataFrame:
    """How each record that was changed after a moment stood then: ``table_name``, ``id`` and ``image``, which is null if it didn't exist.

    The first change after the moment tells: an insert means that there was no record, and other rows hold it as it
    was. Updates and deletions without a JSON object are passed over.
    """
    tells = (F.col("action") == "INSERT") | (F.col("action").isin("UPDATE", "DELETE") & F.json_object_keys("old_row").isNotNull())
    later = audit_log.filter((F.col("changed_at") > instant(at)) & F.col("table_name").isin(*RESTORED) & tells & record_key().isNotNull())
    return later.groupBy("table_name", record_key().alias("record")).agg(
        F.min_by(F.when(F.col("action") != "INSERT", F.col("old_row")), F.struct("changed_at", "id")).alias("image")).withColumnRenamed("record", "id")


def restore_tables(audit_log: DataFrame, tables: dict[str, DataFrame], at=DEFAULT_MOMENT, now=DEFAULT_NOW,
                   cut: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> ChangeResult:
    """Bring ``customers``, ``freight_orders``, ``fees`` and ``notes`` back to how they stood at a moment.

    Records that came later are removed, deleted ones return, and changed ones are reset. A field that the audit
    trail's image lacks stays as stored, and is null in a returned record. Reports each of these records. ``cut``
    stores the states and the records found, which are few next to the tables.
    """
    when, states = instant(now), cut(states_at(audit_log, at))
    reports, after, audits = [], {}, []
    for feed, name in RESTORED.items():
        table, ddl = tables[name], S.TABLE_SCHEMAS[name]
        then = states.filter(F.col("table_name") == feed).select("id", "image", image_fields("image").alias("fields"))
        stored = rows_with(table, "id", then).select("id", F.struct(*table.columns).alias("row"))
        listed = cut(then.join(stored, "id", "left").filter("image IS NOT NULL OR row IS NOT NULL"))
        outcome = F.when(F.col("image").isNull(), "removed").when(F.col("row").isNull(), "returned").otherwise("reset")
        reports.append(listed.select(F.lit(feed).alias("table_name"), F.col("id").cast("string").alias("record_id"), outcome.alias("outcome"), "image"))

        def field(f) -> Column:
            if f.name == "id":
                return F.col("id")
            given = F.coalesce(F.map_contains_key("fields", F.lit(f.name)), F.lit(False))
            return F.when(given, F.col("fields")[f.name].try_cast(f.dataType)).otherwise(F.col(f"row.{f.name}")).alias(f.name)

        restored = listed.filter("image IS NOT NULL").select(*[field(f) for f in S.T._parse_datatype_string(ddl).fields], "row")
        after[name] = table.join(listed.select("id"), "id", "left_anti").select(*table.columns).unionByName(restored.select(*table.columns))
        before = F.to_json("row", {"ignoreNullFields": "false"})
        removed = listed.filter("image IS NULL")
        audits += [audit_rows_of(removed, feed, "DELETE", F.col("id"), before, None, None, when),
                   audit_rows_of(restored.filter("row IS NULL"), feed, "INSERT", F.col("id"), None, image(restored, ddl), None, when),
                   audit_rows_of(restored.filter("row IS NOT NULL"), feed, "UPDATE", F.col("id"), before, image(restored, ddl), None, when)]
    union = functools.partial(functools.reduce, DataFrame.unionByName)
    return ChangeResult(union(reports), after, union(audits))


RESTORE_TABLES_SQL = """
WITH later AS (
  SELECT DISTINCT ON (table_name, record_id) table_name, record_id, CASE WHEN action <> 'INSERT' THEN old_row END AS image
  FROM audit_log WHERE changed_at > TIMESTAMPTZ '2024-07-01 00:00:00+00' AND table_name IS NOT NULL AND record_id IS NOT NULL
   AND (action = 'INSERT' OR (action IN ('UPDATE', 'DELETE') AND json_type(old_row) = 'OBJECT'))
  ORDER BY table_name, record_id, changed_at, id),
stored AS (SELECT 'customers' AS table_name, CAST(id AS VARCHAR) AS record_id FROM customers
           UNION ALL SELECT 'orders', CAST(id AS VARCHAR) FROM freight_orders
           UNION ALL SELECT 'fees', CAST(id AS VARCHAR) FROM fees UNION ALL SELECT 'notes', CAST(id AS VARCHAR) FROM notes)
SELECT l.table_name, l.record_id,
       CASE WHEN l.image IS NULL THEN 'removed' WHEN s.record_id IS NULL THEN 'returned' ELSE 'reset' END AS outcome, l.image
FROM later l LEFT JOIN stored s USING (table_name, record_id) WHERE l.image IS NOT NULL OR s.record_id IS NOT NULL
"""
