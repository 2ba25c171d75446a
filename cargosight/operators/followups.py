"""Notes and follow-up tasks: open tasks, their summary, customer timelines, and the
notes a replacing reload would delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargosight import vocab
from cargosight.operators.reports import DEFAULT_AS_OF, _date, count_where
from cargosight.operators.sequence import dense_sequence, sequence_within


def _open(notes: DataFrame) -> DataFrame:
    return notes.filter(F.col("follow_up_date").isNotNull() & (F.col("done") == F.lit(False)))


def open_followups(notes: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open follow-ups (dated, not done) with their customer, overdue or upcoming,
    numbered earliest first (then id)."""
    names = customers.select(F.col("id").alias("customer_id"), "customer_name")
    rows = _open(notes).join(names, "customer_id", "left").select(
        "id", "customer_id",
        F.coalesce("customer_name", F.lit(vocab.UNKNOWN_CUSTOMER)).alias("customer_name"),
        "user_id", "body", "follow_up_date",
        F.when(F.col("follow_up_date") < _date(as_of), F.lit("overdue")).otherwise(F.lit("upcoming")).alias("bucket"),
    )
    numbered = dense_sequence(rows, [F.col("follow_up_date").asc(), F.col("id").asc()], "seq")
    return numbered.select("seq", "id", "customer_id", "customer_name", "user_id", "body",
                           "follow_up_date", "bucket")


OPEN_FOLLOWUPS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY n.follow_up_date, n.id) AS seq, n.id, n.customer_id,
       COALESCE(c.customer_name, '(không rõ)') AS customer_name, n.user_id, n.body, n.follow_up_date,
       CASE WHEN n.follow_up_date < DATE '2024-12-31' THEN 'overdue' ELSE 'upcoming' END AS bucket
FROM notes n LEFT JOIN customers c ON c.id = n.customer_id
WHERE n.follow_up_date IS NOT NULL AND n.done = false
"""


def followup_summary(notes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counts of overdue and upcoming open follow-ups."""
    overdue = F.col("follow_up_date") < _date(as_of)
    return _open(notes).agg(count_where(overdue).alias("overdue"), count_where(~overdue).alias("upcoming"))


FOLLOWUP_SUMMARY_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE follow_up_date < DATE '2024-12-31') AS BIGINT) AS overdue,
       CAST(COUNT(*) FILTER (WHERE follow_up_date >= DATE '2024-12-31') AS BIGINT) AS upcoming
FROM notes WHERE follow_up_date IS NOT NULL AND done = false
"""


def note_flag(as_of=DEFAULT_AS_OF):
    """'none' when undated, 'overdue' when past and not done, otherwise 'reminder'."""
    return (
        F.when(F.col("follow_up_date").isNull(), F.lit("none"))
        .when((F.col("follow_up_date") < _date(as_of)) & (F.col("done") == F.lit(False)), F.lit("overdue"))
        .otherwise(F.lit("reminder"))
    )


def note_timeline(notes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every note with its reminder flag and its place in its customer's timeline (newest first)."""
    rows = notes.select("id", "customer_id", "created_at", "follow_up_date", "done", note_flag(as_of).alias("flag"))
    placed = sequence_within(rows, ["customer_id"], [F.col("created_at").desc(), F.col("id").desc()], "seq")
    return placed.select("id", "customer_id", "created_at", "follow_up_date", "done", "flag", "seq")


NOTE_TIMELINE_SQL = """
SELECT id, customer_id, created_at, follow_up_date, done,
       CASE WHEN follow_up_date IS NULL THEN 'none'
            WHEN follow_up_date < DATE '2024-12-31' AND done = false THEN 'overdue'
            ELSE 'reminder' END AS flag,
       ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at DESC, id DESC) AS seq
FROM notes
"""


def reload_dropped_notes(notes: DataFrame, customers: DataFrame) -> DataFrame:
    """Notes whose customer exists: a replacing reload deletes those customers and,
    by cascade, these notes. Each note appears once, with its customer's name."""
    names = customers.select(F.col("id").alias("customer_id"), "customer_name")
    return notes.join(names, "customer_id", "inner").select(
        "id", "customer_id", "customer_name", "user_id", "body", "follow_up_date", "done", "created_at"
    )


RELOAD_DROPPED_NOTES_SQL = """
SELECT n.id, n.customer_id, c.customer_name, n.user_id, n.body, n.follow_up_date, n.done, n.created_at
FROM notes n JOIN customers c ON c.id = n.customer_id
"""
