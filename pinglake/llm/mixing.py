"""Mixing sources to target weights by cutting each source at an exact word budget.

Every document has a hash-random key, which puts a source's documents in a random but
repeatable order.  Prefix sums of sizes along that order say where a source's budget
ends.  They are taken in two steps, so that no task sees a whole source: over the sums
of key ranges first, then over the documents of the one range that holds the cut.  The
result is one cut key per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.llm.common import column, small
from pinglake.session import land

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 3
#: Key ranges whose sums one task adds up for a source: 2 to this power.  One range of documents is sorted in a task.
RANGE_BITS = 12
SEED = 42


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def random_key(doc_id: Column) -> Column:
    return F.xxhash64(F.lit(SEED), doc_id)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = MOST_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source``, ``size``.

    The targets share the total size by weight, none above ``epochs`` times its source's
    size.  That is a water level: with sources in order of size over weight, those below
    the level are full, and the level follows from what they leave to the others.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    share = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(every) - 1) % len(weights) + 1)
    table = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", share)
        .withColumn("most", F.col("source_size") * F.lit(float(epochs)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("place", F.row_number().over(filling))
        .withColumn("full_before", F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("weight_left"))
    )
    # The first source that the level does not fill fixes the level for all after it.
    fixed = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(Window.partitionBy())["level"]
    return table.withColumn("target", F.least("most", F.col("weight") * F.coalesce(fixed, F.lit(float("inf"))))).select("source", "source_size", "target")


def source_cuts(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``full`` epochs of all its documents, and
    ``cut``: documents whose key is at most this are taken once more (null: none).

    ``sized`` has ``source``, ``key`` and ``size``.  The cut falls where the words taken come
    nearest to the budget.
    """
    targets = (
        source_targets(sized, weights, epochs)
        .withColumn("full", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("int"))
        .withColumn("budget", F.col("target") - F.col("full") * F.col("source_size"))
    )
    targets = land(targets, "mix-targets")
    part = F.shiftright("key", 64 - RANGE_BITS)
    along = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("inside")).withColumn("before", F.coalesce(F.sum("inside").over(along), F.lit(0)))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    edge = (
        ranges.join(small(targets).alias("t"), same(ranges, targets))
        .where((F.col("budget") > 0) & (F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("inside")))
        .select(ranges["source"], "part", "before", "budget")
    )
    edge = land(edge, "mix-edges")
    keys = sized.groupBy("source", "key").agg(F.sum("size").alias("size"))
    inside = keys.join(small(edge).alias("e"), same(keys, edge) & (part == edge["part"])).select(keys["source"], "key", "size", "before", "budget")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    exact = (
        inside.withColumn("middle", F.col("before") + running - F.col("size") / 2)
        .groupBy("source")
        .agg(F.max(F.when(F.col("middle") <= F.col("budget"), F.col("key"))).alias("last"), F.min("key").alias("least"))
        .select(F.col("source").alias("of"), F.coalesce("last", F.col("least") - 1).alias("cut"))
    )
    return land(targets.join(exact, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "source_size", "target", "full", "cut"), "mix-cuts")


def with_copies(df: DataFrame, cuts: DataFrame, source: str, key: Column) -> DataFrame:
    """``df`` as a struct ``row``, with its source's figures and ``copies``: how often the mix takes it."""
    packed = df.select(F.struct(*[column(c).alias(c) for c in df.columns]).alias("row"), column(source).alias("own"), key.alias("key"))
    taken = F.col("full") + F.coalesce((F.col("key") <= F.col("cut")).cast("int"), F.lit(0))
    return packed.join(small(cuts), F.col("own").eqNullSafe(F.col("source"))).select("row", "source_size", "target", taken.alias("copies"))


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The sized documents (``doc_id``, ``source``, ``key``, ``size``) and the cuts of their sources."""
    sized = land(
        docs.select(column(doc_id).alias("doc_id"), column(source).alias("source"), random_key(column(doc_id)).alias("key"), word_count(column(text)).alias("size")),
        "mix-sizes",
    )
    return sized, source_cuts(sized)


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as its source's target asks, with all its columns.

    Null sources are one source.  Documents without words take no budget.  Rows that
    repeat a doc_id share its key, so they are taken together.
    """
    _, cuts = plan_mix(docs)
    mixed = with_copies(docs, cuts, "source", random_key(F.col("doc_id"))).where("copies > 0")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
