"""Traffic heat map with small cells where many pings are and large ones where few are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from pinglake.functions.geo import located
from pinglake.operators.runs import settled_pings
from pinglake.operators.sizes import small
from pinglake.session import bounded_tasks, land

MAX_PINGS = 500
MAX_LEVEL = 30
#: Levels that one pass over the pings decides.
LEVELS_AT_ONCE = 6
#: Lower edge and width of the whole map, in degrees.
AXES = {"y": (-90.0, 180.0), "x": (-180.0, 360.0)}


def _grid_line(value: Column, low: float, width: float, level: int) -> Column:
    """The cell of ``level`` along one axis; a value on an inner edge belongs to the upper cell."""
    cells = 1 << level
    line = F.floor((value - low) * cells / width)
    # Edges are exact numbers, but adding ``low`` may have rounded a value up onto one.
    line = line - F.when(value < line * (width / cells) + low, 1).otherwise(0)
    return F.least(F.greatest(line, F.lit(0)), F.lit(cells - 1))


def _above(line: str, levels: Column) -> Column:
    return F.call_function("shiftright", F.col(line), levels).alias(line)


def _cells(bronze: DataFrame, max_pings: int, max_level: int) -> list[DataFrame]:
    settled = settled_pings(bronze).withColumn("place", located()).where("place IS NOT NULL")
    lines = [_grid_line(F.col(at), *AXES[axis], max_level).alias(axis) for axis, at in (("y", "latitude"), ("x", "longitude"))]
    rest, found, first = land(settled.select(*lines, "speed"), "heat-pings"), [], 0
    while True:
        last = min(first + LEVELS_AT_ONCE - 1, max_level)
        finest = rest.groupBy(*[_above(a, F.lit(max_level - last)) for a in AXES]).agg(F.count("*").alias("pings"), F.sum("speed").alias("speed"))
        levels = finest.withColumn("level", F.explode(F.sequence(F.lit(first), F.lit(last))))
        cells = levels.groupBy("level", *[_above(a, F.lit(last) - F.col("level")) for a in AXES]).agg(F.sum("pings").alias("pings"), F.sum("speed").alias("speed"))
        cells = land(cells, "heat-cells")
        full = cells.where(F.col("pings") > max_pings)
        parents = full.select((F.col("level") + 1).alias("level"), F.col("y").alias("up_y"), F.col("x").alias("up_x"))
        done = cells.where((F.col("pings") <= max_pings) | (F.col("level") == max_level))
        below = done.withColumn("up_y", F.shiftright("y", 1)).withColumn("up_x", F.shiftright("x", 1)).join(parents, ["level", "up_y", "up_x"], "left_semi")
        found += [done.where(F.col("level") == first), below.select(*done.columns)]
        deeper = full.where(F.col("level") == last).select(F.col("y").alias("up_y"), F.col("x").alias("up_x"))
        if last == max_level or deeper.isEmpty():
            break
        up = {f"up_{a}": F.shiftright(a, max_level - last) for a in AXES}
        rest = land(rest.withColumns(up).join(small(deeper), list(up), "left_semi").select("y", "x", "speed"), "heat-pings")
        first = last + 1
    return found


def heat_map(bronze: DataFrame, max_pings: int = MAX_PINGS, max_level: int = MAX_LEVEL) -> DataFrame:
    """Quadtree cells with the number of silver ``pings`` and their mean speed.

    The whole map is level 0.  A cell with more than ``max_pings`` is replaced by its
    quarters, down to ``max_level``.  Cells without pings, and pings without a usable
    position, give no row.  Each pass counts a few levels at once and goes on with the
    pings of the cells that are still too full.
    """
    with bounded_tasks(bronze):
        found = _cells(bronze, max_pings, max_level)
    edges = [(F.col(a) * F.lit(width) / F.pow(F.lit(2.0), "level") + low).alias(name) for name, (a, (low, width)) in zip(("south", "west"), AXES.items(), strict=True)]
    return reduce(DataFrame.union, found).select("level", *edges, "pings", (F.col("speed") / F.col("pings")).alias("avg_speed"))
