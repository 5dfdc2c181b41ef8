"""Searching all rows of a vector table for each of many queries, in bounded cells.

Queries and rows are dealt at random to groups of bounded size, and every pair of groups
is one cell, searched by one task.  So no task holds more than two groups, whatever the
number of rows and however alike they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.llm.common import column
from pinglake.session import land

#: Bytes of vectors in a group.
GROUP_BYTES = 8 << 20
FOUND = "query long, query_id long, part int, row long, id long, score long"
#: The place of a query in its cell, a part of its question, and the places and scores of rows.
Found = tuple[int, int, np.ndarray, np.ndarray]


def whole_vectors(df: DataFrame, scale: int, vector: str, vector_id: str, *keep: Column) -> DataFrame:
    """``row`` (a number of its own), ``id``, ``v`` and the columns ``keep`` of every usable vector.

    Components become ``floor(scale * x)``, so that inner products are exact as long as
    they stay below 2^53.  Vectors that are null, or hold a null, NaN or infinity, are left
    out; shorter ones are filled up with zeros.
    """
    given = column(vector)
    finite = F.forall(given, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rounded = F.transform(given, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = land(df.where(finite).select(F.monotonically_increasing_id().alias("row"), column(vector_id).alias("id"), rounded.alias("v"), *keep), "vectors")
    longest = usable.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    return usable.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("v"))))


def matrix(rows: pa.Table) -> np.ndarray:
    """The vectors of a table, one per line."""
    flat = rows.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(rows), -1)


def _group(groups: int, seed: int) -> Column:
    return F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(groups)).cast("int")


def tie_ids(rows: pa.Table) -> np.ndarray:
    """The rows' ids as numbers that tell ties apart: null comes last."""
    return rows.column("id").fill_null(np.iinfo(np.int64).max).to_numpy()


def as_table(queries: pa.Table, rows: pa.Table, found: list[Found]) -> pa.Table:
    """What was found in a cell, as ``FOUND`` names its columns."""
    lengths = [len(places) for _, _, places, _ in found]
    of = np.repeat(np.array([query for query, _, _, _ in found], int), lengths)
    places = np.concatenate([np.empty(0, int), *[places for _, _, places, _ in found]])
    # Scores beyond 64 bits are held at their bounds.
    scores = np.clip(np.concatenate([np.empty(0), *[scores for _, _, _, scores in found]]), -(2.0**63), 2.0**63 - 1024)
    parts = np.repeat(np.array([part for _, part, _, _ in found], np.int32), lengths)
    columns = [queries.column("row").take(of), queries.column("id").take(of), parts, rows.column("row").take(places), rows.column("id").take(places), scores.astype(np.int64)]
    return pa.table(columns, names=[part.split()[0] for part in FOUND.split(", ")])


def search_cells(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], Iterator[Found]]) -> DataFrame:
    """What ``search(queries, rows)`` finds in every cell, as ``FOUND`` names its columns.

    Both tables come from ``whole_vectors``.
    """
    sizes = (df.agg(F.coalesce(F.sum(8 * F.size("v")), F.lit(0))).first()[0] for df in (queries, rows))
    across, down = (max(1, -(-size // GROUP_BYTES)) for size in sizes)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = queries.withColumn("asks", F.lit(True)).withColumn("across", _group(across, 1)).withColumn("down", every(down))
    asked = rows.withColumn("asks", F.lit(False)).withColumn("down", _group(down, 2)).withColumn("across", every(across))
    # The number of partitions is given, since small partitions would be joined to few slow tasks.
    cells = asking.unionByName(asked, allowMissingColumns=True).repartition(2 * across * down, "across", "down")

    def run(cell: pa.Table) -> pa.Table:
        asks = cell.column("asks")
        asking, others = cell.filter(asks), cell.filter(pc.invert(asks))
        return as_table(asking, others, list(search(asking, others)) if len(asking) and len(others) else [])

    return cells.groupBy("across", "down").applyInArrow(run, FOUND)


def best(found: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` best rows of every query and part, with ``rank`` from 1: higher scores first, then smaller ids."""
    order = Window.partitionBy("query", "part").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

