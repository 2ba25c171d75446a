"""Keep the tables current as requested edits arrive.

Each micro-batch makes a new version of the tables (see ``sources.versions``), as if all edits so far had been
applied one by one in order of ``changed_at``, then ``change_id`` (see ``operators.edits``). A late edit
takes its place in that order: the tables go back to the last version before it, and the edits that
follow are applied again. So neither the pieces in which the feed arrives nor a stop changes the result.

An edit that arrives again is found in the log of those applied, which makes a repeated batch harmless.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargosight import schema as S
from cargosight.operators.changes import order_key
from cargosight.operators.edits import TABLES, apply_in_order
from cargosight.plans.runs import checkpointed, numbered_audit, write_next
from cargosight.session import scratch_path, together
from cargosight.sources.tables import CrmTables
from cargosight.sources.versions import VersionedTables
from cargosight.streaming.audit_stream import stream_source

OUTCOMES = "change_id BIGINT, table_name STRING, action STRING, outcome STRING, changed_at TIMESTAMP"

#: The tables, the log of edits, what became of each, those refused or rejected, and the audit trail.
SCHEMAS = {**TABLES, "change_event": S.CHANGE_EVENT, "change_outcomes": OUTCOMES, "quarantine": f"{S.CHANGE_EVENT}, outcome STRING", "audit_log": S.AUDIT_LOG}


def open_store(tables: CrmTables, dest: str) -> VersionedTables:
    """The versions under ``dest``; the first one is a copy of the stored tables."""
    store = VersionedTables(tables.spark, dest, SCHEMAS)
    if not store.history():
        store.commit(None, added={name: getattr(tables, name) for name in (*TABLES, "audit_log")})
    return store


def stored(rows: DataFrame) -> DataFrame:
    """Write a frame to the shared scratch folder and read it back.

    A checkpointed frame keeps all that Spark has inferred about its columns. Edits are judged in passes, each on the
    result of the last, and that knowledge grows with each pass until planning takes minutes.
    """
    return write_next(rows, scratch_path(rows.sparkSession, "edits"), "rows")


def apply_batch(store: VersionedTables, batch: DataFrame, profiles: DataFrame) -> None:
    """Add edits to the tables as if they had been there from the start."""
    line = store.history()
    head = store.version(line[0].number)
    # A stream's own session plans without run-time statistics, so the edits are stored and read by the caller's.
    path = scratch_path(store.spark, "edits")
    batch.dropDuplicates(["change_id"]).write.parquet(path)
    batch = store.spark.read.schema(S.CHANGE_EVENT).parquet(path)
    span = batch.agg(F.min("changed_at").alias("least"), F.max("changed_at").alias("most")).first()
    if span.least is None:
        return
    # Copies of an edit have the same time, so only that part of the log has to be read.
    known = store.read(head, "change_event").filter(F.col("changed_at").between(span.least, span.most)).select("change_id")
    fresh = batch.join(known, "change_id", "left_anti").select(*S.column_names(S.CHANGE_EVENT))
    first = fresh.agg(F.min(order_key()).alias("key")).first().key
    if first is None:
        return
    base = store.version(next(v.number for v in line if v.upto is None or v.upto < (first.changed_at, first.change_id)))
    later = store.read(head, "change_event")
    if base.upto:
        at, change_id = base.upto
        later = later.filter((F.col("changed_at") > at) | ((F.col("changed_at") == at) & (F.col("change_id") > change_id)))
    events = checkpointed(fresh.unionByName(later))
    last = events.agg(F.max(order_key()).alias("key")).first().key

    edited = apply_in_order(events, {name: store.read(base, name) for name in TABLES}, profiles, stored)
    held = events.join(edited.outcomes.filter("outcome != 'applied'").select("change_id", "outcome"), "change_id").select(*S.column_names(SCHEMAS["quarantine"]))
    audit = numbered_audit(edited.audit, store.read(base, "audit_log"), profiles)
    written = dict(zip(edited.written, together(*[functools.partial(stored, rows) for rows in edited.written.values()])))
    store.commit(base, written, edited.removed,
                 {"change_event": events, "change_outcomes": edited.outcomes, "quarantine": held, "audit_log": audit},
                 (last.changed_at, last.change_id))


def start_change_stream(tables: CrmTables, events_dir: str, dest: str, checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start applying the edits that arrive as Parquet files in ``events_dir`` to the versions under ``dest``.

    ``available_now`` applies what is there and stops; otherwise new files are picked up as they land.
    """
    spark = tables.spark
    store, profiles = open_store(tables, dest), tables.profiles
    reader = spark.readStream.schema(S.CHANGE_EVENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = reader.parquet(stream_source(events_dir)).writeStream.foreachBatch(lambda batch, _: apply_batch(store, batch, profiles)).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_change_stream(spark: SparkSession, tables: CrmTables, events_dir: str, dest: str, checkpoint_dir: str) -> DataFrame:
    """Apply every edit there is and return what became of each."""
    start_change_stream(tables, events_dir, dest, checkpoint_dir).awaitTermination()
    store = VersionedTables(spark, dest, SCHEMAS)
    return store.read(store.version(store.history()[0].number), "change_outcomes").select("change_id", "table_name", "action", "outcome")
