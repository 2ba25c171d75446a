"""Versions of tables, and the stream of edits: pieces, stops and late edits don't matter."""

import random

from pyspark.sql import functions as F

from cargosight import schema as S
from cargosight.operators.edits import TABLES
from cargosight.sources.tables import CrmTables
from cargosight.sources.versions import VersionedTables
from cargosight.streaming.change_stream import SCHEMAS, run_change_stream
from tests.test_edits import PROFILES, T0, frame, listed, made_up_edits, made_up_tables, one_by_one


def test_a_small_change_leaves_other_buckets_alone(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path), {"fees": S.FEES}, buckets=8)
    fees = [{"id": i, "order_id": i, "created_at": T0} for i in range(100)]
    first = store.commit(None, added={"fees": frame(spark, S.FEES, fees)})
    changed = frame(spark, S.FEES, [{"id": 7, "order_id": 70, "created_at": T0}])
    second = store.commit(first, written={"fees": changed}, removed={"fees": changed.select("id")})
    assert sum(second.folders["fees"][b] != first.folders["fees"][b] for b in range(8)) == 1
    read = lambda version: {r.id: r.order_id for r in store.read(store.version(version.number), "fees").collect()}
    assert read(first) == {i: i for i in range(100)} and read(second) == {**read(first), 7: 70}
    third = store.commit(second, removed={"fees": frame(spark, S.FEES, fees).select("id")}, added={"fees": frame(spark, S.FEES, fees[:1])})
    assert read(third) == {0: 0} and [v.number for v in store.history()] == [2, 1, 0]


def test_rows_that_stay_are_not_shuffled(spark, tmp_path):
    # Made-up fees in two files: shuffled rows, so few, would end up in one.
    frame(spark, S.FEES, [{"id": i, "order_id": i, "created_at": T0} for i in range(100)]).repartition(2).write.parquet(str(tmp_path / "fees"))
    store = VersionedTables(spark, str(tmp_path / "store"), {"fees": S.FEES}, buckets=1)
    first = store.commit(None, added={"fees": spark.read.schema(S.FEES).parquet(str(tmp_path / "fees"))})
    second = store.commit(first, written={"fees": frame(spark, S.FEES, [{"id": 7, "order_id": 70, "created_at": T0}])})
    for version in (first, second):
        rows = store.read(version, "fees")
        assert rows.count() == 100 and rows.filter("id != 7").select(F.input_file_name()).distinct().count() == 2


def test_pieces_and_late_edits(spark, tmp_path):
    rng = random.Random(9)
    stored, edits = made_up_tables(), made_up_edits(rng, 120)
    profiles = spark.createDataFrame([(*p, T0, f"{p[0]}@x") for p in PROFILES], S.PROFILES)
    tables = CrmTables(spark, "", {**{name: frame(spark, ddl, stored[name]) for name, ddl in TABLES.items()},
                                   "profiles": profiles, "audit_log": spark.createDataFrame([], S.AUDIT_LOG)})
    edits.sort(key=lambda e: e["changed_at"])
    # The second piece holds early edits that come late, and some that came before.
    pieces = [edits[:50] + edits[60:90], edits[50:60] + edits[30:40] + edits[90:]]
    events, dest = str(tmp_path / "events"), str(tmp_path / "tables")
    for piece in pieces:  # each run starts anew, as after a stop
        frame(spark, S.CHANGE_EVENT, piece).coalesce(1).write.mode("append").parquet(events)
        got = run_change_stream(spark, tables, events, dest, str(tmp_path / "progress"))
    outcomes, expected, cascades = one_by_one(stored, edits)
    assert {r.change_id: r.outcome for r in got.collect()} == outcomes and got.count() == len(outcomes)
    store = VersionedTables(spark, dest, SCHEMAS)
    last = store.version(store.history()[0].number)
    for name, ddl in TABLES.items():
        assert listed(ddl, [r.asDict() for r in store.read(last, name).collect()]) == listed(ddl, expected[name].values()), name
    audit = store.read(last, "audit_log")
    assert audit.count() == audit.select("id").distinct().count() == sum(o == "applied" for o in outcomes.values()) + cascades
    assert store.read(last, "quarantine").count() == sum(o != "applied" for o in outcomes.values())
