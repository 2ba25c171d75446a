"""The audit trail as a stream: audit rows are appended as change events arrive.

Source: change events as Parquet files in a folder (``readStream`` in file
order). Each micro-batch becomes audit rows (see ``operators.audit``) and is
appended to the sink folder as ``batch_id=<n>/``.

Exactly once, across restarts and repeated deliveries:

* progress and the set of change_ids already seen are checkpointed: the stream's
  ``dropDuplicates("change_id")`` keeps seen ids in the state store, so a repeated
  delivery in any later batch is dropped at the cost of one state lookup per
  event (no re-read of the trail). No watermark is used, so late events are
  never discarded, whatever their ``changed_at``;
* a restart resumes after the last committed batch, with the state of that batch;
* a re-run of a batch after a failure recomputes the same rows from the same
  state version and overwrites that batch's own folder, so a half-done attempt
  never leaves rows behind.

The state holds one entry per distinct change_id. It is kept on disk (RocksDB), and each
batch checkpoints only what it changed, so it can outgrow an executor's memory.

Ids are ``batch_id * 2**40`` plus the row's place in (changed_at, change_id)
order within the batch: unique across batches and increasing within one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargosight import schema as S
from cargosight.operators.audit import AUDIT_CHANGE_COLUMNS, audit_rows
from cargosight.operators.sequence import dense_sequence

BATCH_ID_SHIFT = 2 ** 40

#: State on disk. A query keeps the store that its checkpoint began with.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SINK_SCHEMA = (
    "change_id BIGINT, id BIGINT, user_id STRING, user_email STRING, table_name STRING, action STRING, "
    "record_id STRING, old_row STRING, new_row STRING, changed_at TIMESTAMP, batch_id BIGINT"
)


def stream_source(path: str) -> str:
    """A path pattern the file-stream source accepts for a table stored either as one
    Parquet file or as a folder of part files (the last character becomes a class)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The audit rows written so far (empty when nothing is committed yet)."""
    try:
        return spark.read.schema(SINK_SCHEMA).parquet(sink_dir)
    except Exception as exc:  # a sink folder that does not exist yet has no rows
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], SINK_SCHEMA)


def _write_batch(profiles: DataFrame, sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = audit_rows(batch, profiles)
        start = batch_id * BATCH_ID_SHIFT + 1
        numbered = dense_sequence(rows, [F.col("changed_at"), F.col("change_id")], "id", start)
        (numbered.select(*AUDIT_CHANGE_COLUMNS)
         .write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}"))
    return write


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set session settings for a while; a query keeps those that it starts with."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_audit_stream(spark: SparkSession, events_dir: str, profiles: DataFrame, sink_dir: str,
                       checkpoint_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending audit rows for the change events arriving in ``events_dir``.

    ``available_now`` processes what is there and stops (a scheduled job);
    otherwise the query keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(S.CHANGE_EVENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    events = reader.parquet(stream_source(events_dir)).dropDuplicates(["change_id"])
    writer = (events.writeStream.foreachBatch(_write_batch(profiles, sink_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with session_settings(spark, STATE_STORE):
        return writer.start()


def run_audit_stream(spark: SparkSession, events_dir: str, profiles: DataFrame, sink_dir: str,
                     checkpoint_dir: str) -> DataFrame:
    """Consume every available event, then return the whole appended trail."""
    query = start_audit_stream(spark, events_dir, profiles, sink_dir, checkpoint_dir, available_now=True)
    query.awaitTermination()
    return read_sink(spark, sink_dir).select(*AUDIT_CHANGE_COLUMNS)
