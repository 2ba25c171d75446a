"""Reading tables by a few ids, and connected groups of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargosight.session import ensure_checkpoint_dir


#: Places for marks of ids: 64 to a number, so that the marks of any number of ids are a million rows at most.
_PLACES = 1 << 26


def set_apart(table: DataFrame, asked: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Split a table into the rows that may be asked for and the rest, without shuffling it.

    ``asked`` gives the ids asked for (the first column) by the column that they stand in. Each id is marked
    in one of a fixed number of places. So the first part has every row asked for in any column, and a few others that
    share a place with one; the second part has none, and keeps the rows without an id.
    """
    rows, hit = table, F.lit(False)
    for i, (key, ids) in enumerate(asked.items()):
        place = lambda c: F.when(F.col(c).isNotNull(), F.pmod(F.xxhash64(F.col(c).cast(table.schema[key].dataType)), F.lit(_PLACES)))
        marks = ids.select(place(ids.columns[0]).alias("place")).filter("place IS NOT NULL").groupBy(
            F.expr("place div 64").alias(f"__of{i}")).agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias(f"__marks{i}"))
        rows = rows.withColumn("__place", place(key)).withColumns({f"__at{i}": F.expr("__place div 64"), f"__bit{i}": F.expr("int(__place % 64)")})
        rows = rows.join(F.broadcast(marks), F.col(f"__at{i}") == F.col(f"__of{i}"), "left").drop("__place")
        hit = hit | F.coalesce(F.getbit(f"__marks{i}", F.col(f"__bit{i}")) == 1, F.lit(False))
    return rows.filter(hit).select(*table.columns), rows.filter(~hit).select(*table.columns)


def rows_with(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of a table whose ``key`` is among few ids, the first column of ``ids``: the table itself isn't shuffled."""
    wanted = ids.select(F.col(ids.columns[0]).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return set_apart(table, {key: wanted})[0].join(wanted, key, "left_semi").select(*table.columns)


def rows_without(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The other rows of a table, those without a ``key`` too."""
    near, rest = set_apart(table, {key: ids})
    return rest.unionByName(near.join(ids.select(F.col(ids.columns[0]).alias(key)), key, "left_anti").select(*table.columns))


def with_found(table: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """Add the other columns of ``found``, which has few values of ``key``, to a table; null where there is none. Only rows with a match are shuffled."""
    near, rest = set_apart(table, {key: found.select(key)})
    more = [f for f in found.schema.fields if f.name != key]
    return near.join(found, key, "left").select(*table.columns, *[f.name for f in more]).unionByName(
        rest.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in more]))


def connected(links: DataFrame) -> DataFrame:
    """Label the ends of ``links`` (``a``, ``b``; bigint) with the least number in their group.

    Returns ``node`` and ``label``. In each round a node takes the least label around it and then that
    label's own label, which halves the distance that is left. A round's result is checkpointed, so a
    lost executor repeats one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label")).checkpoint()
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(around, labels["node"] == around["a"]).select("node", "label", F.least("label", "near").alias("near"))
        above = labels.select(F.col("node").alias("near"), F.col("label").alias("above"))
        moved = nearer.join(above, "near").select("node", F.col("above").alias("label"), (F.col("label") != F.col("above")).alias("moved")).checkpoint()
        labels = moved.select("node", "label")
        if moved.filter("moved").isEmpty():
            return labels
