"""Dense numbering of rows without a single-task window.

``row_number()`` over an unpartitioned window, or over a hot group, sorts the
whole table (or the whole group) in one task. These helpers number rows with a
distributed sort instead: the data is range-partitioned on the ordering keys,
each partition counts its rows, a running sum over the (few) partition counts
gives each partition's offset, and a row's number is its offset plus its place
in the partition. A group that holds a third of all rows is spread over many
range partitions like any other data.

The sorted rows are tagged with their partition and place and materialised once
with ``checkpoint()`` (in the session's shared checkpoint folder). The counts and
the numbering then read the same stored rows. Two evaluations of a sort could
otherwise split the data differently (range bounds come from a sample, and
adaptive execution may merge partitions differently), which would break the
numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargosight.session import ensure_checkpoint_dir

_PART, _MONO, _OFFSET, _N, _FIRST = "__part", "__mono", "__offset", "__n", "__first"


def _start_value(start: int | DataFrame) -> Column:
    """The start: an int, or a one-row DataFrame whose first column is the start
    (used as a scalar subquery)."""
    if isinstance(start, DataFrame):
        return start.select(F.col(start.columns[0]).cast("long")).scalar()
    return F.lit(int(start)).cast("long")


def _sorted_rows(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """The rows sorted and stored once, each tagged with its partition and place."""
    ensure_checkpoint_dir(df.sparkSession)
    return (df.orderBy(*order).withColumn(_PART, F.spark_partition_id())
            .withColumn(_MONO, F.monotonically_increasing_id()).checkpoint(eager=True))


def dense_sequence(df: DataFrame, order: list[Column | str], name: str = "seq",
                   start: int | DataFrame = 1) -> DataFrame:
    """Number rows start, start+1, ... in the given order (the order must be total).

    Runs the sort and writes the tagged rows to the checkpoint folder when called.
    """
    tagged = _sorted_rows(df, order)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_N))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this window is tiny whatever the table size.
    offsets = counts.select(_PART, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFFSET))
    numbered = tagged.join(F.broadcast(offsets), _PART)
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    out = numbered.withColumn(name, F.col(_OFFSET) + local + _start_value(start))
    return out.drop(_PART, _MONO, _OFFSET)


def sequence_within(df: DataFrame, group: list[str], order: list[Column | str],
                    name: str = "seq") -> DataFrame:
    """1-based position of each row within its group (nulls form one group).

    Equivalent to ``row_number().over(partitionBy(group).orderBy(order))`` but a hot
    group does not end up in one task: rows are sorted by (group, order), and each
    partition's share of a group starts after the shares of the partitions before it.
    """
    tagged = _sorted_rows(df, [F.col(g).asc_nulls_first() for g in group] + list(order))
    aliases = [f"__g{i}" for i in range(len(group))]
    shares = tagged.groupBy(_PART, *[F.col(g).alias(a) for g, a in zip(group, aliases)]).agg(
        F.min(_MONO).alias(_FIRST), F.count(F.lit(1)).alias(_N))
    # A group has at most one share per partition, so this window is small whatever its size.
    before = Window.partitionBy(*aliases).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = shares.select(F.col(_PART).alias("__p"), *aliases, _FIRST,
                            F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFFSET))
    same = [tagged[_PART] == offsets["__p"], *[tagged[g].eqNullSafe(offsets[a]) for g, a in zip(group, aliases)]]
    place = F.col(_OFFSET) + F.col(_MONO) - F.col(_FIRST) + F.lit(1)
    return tagged.join(offsets, same).withColumn(name, place).drop(_PART, _MONO, _OFFSET, _FIRST, "__p", *aliases)


def last_before(df: DataFrame, group: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Add, as ``before_<column>``, the last non-null value of each column among the earlier rows of the row's group.

    Equivalent to ``last(ignorenulls)`` over a window of all preceding rows, but a hot group is spread
    over many tasks: each partition looks back within its share, and takes what is left from the shares before it.
    Groups must not be null. Stores the sorted rows once when called.
    """
    tagged = _sorted_rows(df, [*group, *order])
    near = Window.partitionBy(_PART, *group).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, -1)
    aliases = [f"__g{i}" for i in range(len(group))]
    # One row per partition and group, so the second window is small whatever the table size.
    shares = tagged.groupBy(F.col(_PART).alias("__p"), *[F.col(g).alias(a) for g, a in zip(group, aliases)]).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(_MONO))).alias(f"__last_{v}") for v in values])
    before = Window.partitionBy(*aliases).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    carried = shares.select("__p", *aliases, *[F.last(f"__last_{v}", ignorenulls=True).over(before).alias(f"__far_{v}") for v in values])
    rows = tagged.select("*", *[F.last(v, ignorenulls=True).over(near).alias(f"__near_{v}") for v in values])
    same = [rows[_PART] == carried["__p"], *[rows[g] == carried[a] for g, a in zip(group, aliases)]]
    return rows.join(carried, same).select(
        *df.columns, *[F.coalesce(f"__near_{v}", f"__far_{v}").alias(f"before_{v}") for v in values])
