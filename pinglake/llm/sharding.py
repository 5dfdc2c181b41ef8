"""Sharding by a k-d tree over document metadata, with shards of near equal bytes.

The tree splits every part at a weighted median along its widest dimension until there
is one leaf for each shard.  A median is found by narrowing a range of positions: each
step sums bytes over a few thousand equal ranges and goes on in the one that holds the
cut, for all parts at once.  Ties along a dimension
are broken by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.llm.common import column
from pinglake.session import land

BINS = 4096
TIE_BITS = 31
#: Ranges of keys that are numbered one by one in each group: 2 to this power.
RANGE_BITS = 12


@dataclass(frozen=True)
class Cut:
    """Rows of ``part`` at or above ``at`` along ``dimension`` move to the part ``above``."""

    part: int
    dimension: int
    at: int
    above: int


def dimensions(text: Column) -> list[Column]:
    """Metadata that equal texts share: bytes, lines, bytes of non-ASCII characters."""
    filled = F.coalesce(text, F.lit(""))
    size = F.octet_length(filled)
    return [size, F.length(filled) - F.length(F.translate(filled, "\n", "")), size - F.length(filled)]


def positions(text: Column) -> Column:
    """A document's place along each dimension: the value, then a hash of the text for ties."""
    tie = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - TIE_BITS)
    return F.array(*[F.shiftleft(d.cast("long"), TIE_BITS) + tie for d in dimensions(text)])


def assign(place: Column, tree: list[list[Cut]]) -> Column:
    """The shard of a row: one step for each level of the tree, which looks up the cut of its part."""
    if not tree:
        return F.lit(0)

    def numbers(values: Iterable[int], name: str) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>").alias(name)

    levels = []
    for cuts in tree:
        own = {cut.part: cut for cut in cuts}
        row = [own.get(part, Cut(part, -1, 0, part)) for part in range(max(own) + 1)]
        levels.append(F.struct(numbers((c.dimension for c in row), "dimension"), numbers((c.at for c in row), "at"), numbers((c.above for c in row), "above")))

    def step(part: Column, level: Column) -> Column:
        # Parts without a cut have no such dimension, and stay.
        there = F.get(place, F.get(level["dimension"], part).cast("int"))
        return F.when(there >= F.get(level["at"], part), F.get(level["above"], part).cast("int")).otherwise(part)

    return F.aggregate(F.array(*levels), F.lit(0), step)


def build_tree(placed: DataFrame, shards: int) -> list[list[Cut]]:
    """Cuts, level by level, that deal the rows of ``placed`` (``place``, ``size``) to ``shards`` parts of near equal size."""
    count = placed.select(F.max(F.size("place"))).first()[0]
    tree: list[list[Cut]] = []
    leaves = {0: shards}  # part: shards it still holds
    while count and any(n > 1 for n in leaves.values()):
        parts = land(placed.select("place", "size", assign(F.col("place"), tree).alias("part")), "shard-parts")
        ends = [f(F.col("place")[i]).alias(f"{f.__name__}{i}") for i in range(count) for f in (F.min, F.max)]
        stats = {r["part"]: r for r in parts.groupBy("part").agg(F.sum("size").alias("size"), *ends).collect()}
        whole = [max(r[f"max{i}"] for r in stats.values()) - min(r[f"min{i}"] for r in stats.values()) or 1 for i in range(count)]
        search = {}
        for part, n in leaves.items():
            if n > 1 and part in stats:
                r = stats[part]
                widest = max(range(count), key=lambda i, r=r: ((r[f"max{i}"] - r[f"min{i}"]) / whole[i], -i))
                search[part] = {"dimension": widest, "low": r[f"min{widest}"], "high": r[f"max{widest}"] + 1, "want": r["size"] * (n // 2) / n, "before": 0}
        find_cuts(parts, search)
        cuts = []
        for part, n in [(part, n) for part, n in leaves.items() if n > 1]:
            above = part + n // 2
            leaves[part], leaves[above] = n // 2, n - n // 2
            if part in search:
                cuts.append(Cut(part, search[part]["dimension"], search[part]["low"], above))
        if cuts:
            tree.append(cuts)
    return tree


def find_cuts(parts: DataFrame, search: dict[int, dict]) -> None:
    """Narrow each part's range until its lower end is the cut that comes nearest to the wanted size.

    Each step sums sizes over equal ranges and picks the one that holds the cut, so one row
    for each part reaches the driver.
    """
    fields = {"dimension": "int", "low": "long", "high": "long", "step": "long", "want": "double", "before": "long"}
    open_parts = dict(search)
    while open_parts:
        for s in open_parts.values():
            s["step"] = max(1, -(-(s["high"] - s["low"]) // BINS))
        ranges = parts.sparkSession.createDataFrame([(part, *[s[f] for f in fields]) for part, s in open_parts.items()], ", ".join(["part int", *[f"{f} {t}" for f, t in fields.items()]]))
        # At most one row for each shard.
        inside = parts.join(F.broadcast(ranges), "part").withColumn("at", F.get("place", F.col("dimension"))).where("at >= low and at < high")
        sums = inside.groupBy("part", "want", "before", F.expr("(at - low) div step").alias("bin")).agg(F.sum("size").alias("size"))
        so_far = F.col("before") + F.sum("size").over(Window.partitionBy("part").orderBy("bin"))
        holds = sums.withColumn("so_far", so_far).where("so_far >= want").groupBy("part").agg(F.min(F.struct("bin", "so_far", "size")).alias("b"))
        for part, (bin_, upto, size) in holds.collect():
            s = open_parts[part]
            s["before"], low = upto - size, s["low"] + bin_ * s["step"]
            if s["step"] == 1:
                s["low"] = low if s["want"] - s["before"] <= upto - s["want"] else low + 1
                del open_parts[part]
            else:
                s["low"], s["high"] = low, min(s["high"], low + s["step"])


def numbered(df: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """``df`` with ``name``: gapless numbers from 0 within each group, in the order of ranges of ``key``.

    The counts of the ranges are summed up first, so numbering runs range by range.
    """
    part = F.shiftright(key, 64 - RANGE_BITS)
    ranges = df.groupBy(group, part.alias("range")).count()
    along = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(F.col(group).alias("of"), "range", F.coalesce(F.sum("count").over(along), F.lit(0)).alias("offset"))
    inside = df.withColumn("range", part).withColumn("place_in", F.row_number().over(Window.partitionBy(group, "range").orderBy(key)))
    offsets = offsets.withColumnRenamed("range", "from")
    joined = inside.join(offsets, (F.col(group) == F.col("of")) & (F.col("range") == F.col("from")))
    return joined.withColumn(name, F.col("offset") + F.col("place_in") - 1).drop("range", "place_in", "of", "from", "offset")


def shard_tree(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, text: str = "text") -> list[list[Cut]]:
    """The tree for ``docs``: for a number of shards, or as many as hold about ``target_bytes`` each, or the greater of both."""
    size = F.coalesce(F.octet_length(column(text)), F.lit(0)) + 1
    placed = land(docs.select(positions(column(text)).alias("place"), size.cast("long").alias("size")), "shard-places")
    if target_bytes is not None:
        total = placed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
        shards = max(shards or 1, -(-total // target_bytes))
    return build_tree(placed, shards)


def shard(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, text: str = "text") -> DataFrame:
    """``docs`` as a struct ``row``, with ``shard`` from 0.

    Equal texts go to one shard, so shards differ by no more than the largest group of
    copies (beyond rounding).  Null texts count as empty.  An empty table has no cuts.
    """
    cuts = shard_tree(docs, shards, target_bytes, text)
    row = F.struct(*[column(c).alias(c) for c in docs.columns]).alias("row")
    return docs.select(row, positions(column(text)).alias("place")).select("row", assign(F.col("place"), cuts).alias("shard"))
