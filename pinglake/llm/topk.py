"""Exact top-k search by branch and bound over blocks of dimensions.

A cell's vectors are stored dimension by dimension, those with most mass first.  Scores
are summed up block by block.  After each block, what a row can still gain is at most the
product of the two remaining lengths, so rows that cannot reach the best ones any more are
ruled out.  While many rows are left, a block is added for all rows and a batch of queries in
one matrix product, as picking rows out costs more than it saves; once few are left, each
query goes on with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.llm.vectors import Found, best, matrix, search_cells, tie_ids, whole_vectors

#: Dimensions in a block, and queries in a batch.
BLOCK = 16
BATCH = 16
#: Share of a batch's rows up to which each query goes on alone.
FEW = 1 / 8
#: Rows whose full scores are worked out for a bound, for each one wanted.
LEADERS = 2
#: Lengths are rounded, so bounds get this much room.
ROOM = 1 + 1e-9


def remaining_lengths(vectors: np.ndarray) -> np.ndarray:
    """For vectors as columns: each one's length without the first n blocks, for every n."""
    masses = np.add.reduceat(vectors**2, np.arange(0, len(vectors), BLOCK), axis=0)
    left = np.vstack([np.cumsum(masses[::-1], axis=0)[::-1], np.zeros(vectors.shape[1])])
    return np.sqrt(left) * ROOM


def search_block(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the places and scores of its ``wanted`` best rows; ``ids`` tells ties apart."""
    order = np.argsort(-(rows**2).sum(axis=0), kind="stable")
    queries, tall = queries[:, order].T.copy(), rows[:, order].T.copy()
    query_left, row_left = remaining_lengths(queries), remaining_lengths(tall)
    blocks = [slice(start, start + BLOCK) for start in range(0, len(tall), BLOCK)]
    found = []
    for start in range(0, queries.shape[1], BATCH):
        batch, batch_left = queries[:, start : start + BATCH], query_left[:, start : start + BATCH]
        scores, least = np.zeros((batch.shape[1], len(ids))), np.full((batch.shape[1], 1), -np.inf)
        for done, own in enumerate(blocks, 1):
            scores += batch[own].T @ tall[own]
            if len(ids) > wanted:
                # The full scores of the rows that lead so far are a bound for the others.
                leaders = min(LEADERS * wanted, len(ids))
                leads = np.argpartition(scores, -leaders, axis=1)[:, -leaders:]
                full = np.stack([query @ tall[:, lead] for query, lead in zip(batch.T, leads, strict=True)])
                least = np.maximum(least, np.partition(full, -wanted, axis=1)[:, -wanted, None])
            near = scores + np.outer(batch_left[done], row_left[done]) >= least
            if near.mean() <= FEW:
                break
        for place, query in enumerate(batch.T):
            alive = np.flatnonzero(near[place])
            sums = scores[place, alive]
            for block, own in enumerate(blocks[done:], done + 1):
                sums = sums + query[own] @ tall[own, alive]
                close = sums + batch_left[block, place] * row_left[block, alive] >= least[place]
                alive, sums = alive[close], sums[close]
            top = np.lexsort((ids[alive], -sums))[:wanted]
            found.append((alive[top], sums[top]))
    return found


def top_k(df: DataFrame, asks: Column, k: int = 20, scale: int = 64, vector: str = "embedding", vector_id: str = "vec_id") -> DataFrame:
    """For every row where ``asks`` holds, the ``k`` other rows with the greatest inner product.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``.  Ties go to the smaller id.
    Vectors are rounded, or left out, as ``whole_vectors`` says.  Rows may repeat an id: each
    is a row, and a query, of its own.  An empty table has no results.
    """
    rows = whole_vectors(df, scale, vector, vector_id, F.coalesce(asks, F.lit(False)).alias("query_row"))

    def search(queries: pa.Table, others: pa.Table) -> Iterator[Found]:
        # One more than wanted, as the query itself may be among them.
        for place, (places, scores) in enumerate(search_block(matrix(queries), matrix(others), tie_ids(others), k + 1)):
            yield place, 0, places, scores

    found = search_cells(rows.where("query_row").drop("query_row"), rows.drop("query_row"), search)
    return best(found.where("row <> query"), k).select("query_id", "rank", "id", "score")
