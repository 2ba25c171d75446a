"""Tables kept in versions, so that a change writes only the parts it touches.

Rows are dealt into buckets by id. A version is a list of the folders that hold each table's buckets,
written in one file after all of its data: readers see a whole version or none, and a job that
stops halfway leaves only folders that no version names. Nothing is overwritten or removed.
"""

from __future__ import annotations

import datetime as dt
import functools
import re
import uuid
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargosight.operators.groups import rows_without
from cargosight.schema import TABLE_SCHEMAS
from cargosight.session import together

_LIST = "version BIGINT, parent BIGINT, upto_at TIMESTAMP, upto_id BIGINT, table_name STRING, bucket INT, folder STRING"


@dataclass
class Version:
    """One version: its parent, the last edit in it, and each table's folders by bucket."""
    number: int
    parent: int | None = None
    upto: tuple[dt.datetime, int] | None = None
    folders: dict[str, dict[int, list[str]]] = field(default_factory=lambda: defaultdict(lambda: defaultdict(list)))


class VersionedTables:
    """The tables under ``root``. ``schemas`` gives the columns of each; every table has an ``id``, but for logs, which only grow.
    Choose ``buckets`` so that one of the largest table holds a few hundred MB, and keep to it."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str] = TABLE_SCHEMAS, buckets: int = 16):
        self.spark, self.root, self.schemas, self.buckets = spark, root.rstrip("/"), schemas, buckets

    def _lists(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LIST).parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LIST)

    def history(self) -> list[Version]:
        """The last version, its parent, and so on, without their folders."""
        heads = {r.version: r for r in self._lists().filter("table_name IS NULL").collect()}
        line, number = [], max(heads, default=None)
        while number is not None:
            head = heads[number]
            line.append(Version(number, head.parent, (head.upto_at, head.upto_id) if head.upto_at else None))
            number = head.parent
        return line

    def version(self, number: int) -> Version:
        """A version with its folders: a few short rows per bucket."""
        found = Version(number)
        for row in self._lists().filter(F.col("version") == number).collect():
            if row.table_name is None:
                found.parent, found.upto = row.parent, (row.upto_at, row.upto_id) if row.upto_at else None
            else:
                found.folders[row.table_name][row.bucket].append(row.folder)
        return found

    def read(self, version: Version, name: str, only: list[int] | None = None) -> DataFrame:
        """A table as of a version, or only some of its buckets."""
        folders = [f for bucket, fs in version.folders[name].items() if only is None or bucket in only for f in fs]
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*[f"{self.root}/{f}" for f in folders])

    def _bucket(self, key: str = "id") -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _write(self, name: str, new: DataFrame | None = None, kept: DataFrame | None = None) -> dict[int, list[str]]:
        """Write rows to new folders, one per bucket that has any.

        ``new`` rows are gathered by bucket, for few files. ``kept`` rows, which may be a whole table, are written by the
        tasks that read them and not shuffled.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        dealt = lambda rows: rows.withColumn("bucket", self._bucket() if "id" in rows.columns else F.lit(0))
        parts = ([dealt(kept)] if kept is not None else []) + ([dealt(new).hint("rebalance", "bucket")] if new is not None else [])
        functools.reduce(DataFrame.unionByName, parts).write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        files = self.spark.read.schema(f"{self.schemas[name]}, bucket INT").parquet(f"{self.root}/{folder}").inputFiles()
        return {int(bucket): [f"{folder}/bucket={bucket}"] for bucket in {b for f in files for b in re.findall(rf"{folder}/bucket=(\d+)/", f)}}

    def commit(self, parent: Version | None, written: dict[str, DataFrame] | None = None, removed: dict[str, DataFrame] | None = None,
               added: dict[str, DataFrame] | None = None, upto: tuple[dt.datetime, int] | None = None) -> Version:
        """Make the version that follows ``parent`` and return it.

        ``written`` replaces the rows of the same ids and ``removed`` takes rows out (``id``); both rewrite only the
        buckets that hold these ids. ``added`` rows are new and go into files of their own. Ids are read several times, so
        store frames that are slow to work out.
        """
        numbers = [v.number for v in self.history()[:1]]
        version = Version(numbers[0] + 1 if numbers else 0, parent.number if parent else None, upto)
        for name, buckets in (parent.folders if parent else {}).items():
            version.folders[name].update({bucket: list(folders) for bucket, folders in buckets.items()})
        written, removed, added = written or {}, removed or {}, added or {}

        def change(name: str) -> None:
            new = written.get(name, self.spark.createDataFrame([], self.schemas[name]))
            ids = new.select("id").unionByName(removed[name].select("id")) if name in removed else new.select("id")
            touched = [r.bucket for r in ids.select(self._bucket().alias("bucket")).distinct().collect()]
            fresh = self._write(name, new, rows_without(self.read(version, name, touched).select(*new.columns), "id", ids)) if touched else {}
            version.folders[name].update({bucket: fresh.get(bucket, []) for bucket in touched})

        changed = {**written, **removed}
        together(*[functools.partial(change, name) for name in changed])
        part = "new" if parent else "kept"  # the first version is a copy of whole tables
        for name, buckets in zip(added, together(*[functools.partial(self._write, name, **{part: rows}) for name, rows in added.items()])):
            for bucket, folders in buckets.items():
                version.folders[name][bucket] += folders
        head = (version.number, version.parent, *(upto or (None, None)))
        rows = [(*head, None, None, None)] + [(*head, name, bucket, f) for name, buckets in version.folders.items() for bucket, fs in buckets.items() for f in fs]
        self.spark.createDataFrame(rows, _LIST).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return version
