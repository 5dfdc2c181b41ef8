"""Shared helpers of the corpus operators: reading, and text work in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 4 << 20
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``limit`` rows, else as it is
    (a shuffle join follows).  Call it on landed tables: it counts the rows."""
    return F.broadcast(df) if df.count() <= limit else df


def column(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def text_slices(batch: pa.RecordBatch, name: str, limit: int = SLICE_BYTES, texts: pa.Array | None = None) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``limit`` bytes of text each,
    so that memory follows the text, not the number of rows."""
    sizes = pc.fill_null(pc.binary_length(batch.column(name) if texts is None else texts), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()


def add_columns(df: DataFrame, make: Callable, fields: list[StructField], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Compute columns from the whole text of each row, in Arrow batches.

    ``make()`` runs once per task and returns a function from an array of texts (and,
    if it takes two arguments, the rows) to one array per field.  The result has a struct
    ``row`` of the input columns (all, or those in ``keep``) beside the new fields, so
    names cannot clash.
    """
    names = df.columns if keep is None else keep
    row = F.struct(*[column(c).alias(c) for c in names]).alias("row")
    inside = text in names  # then the text travels once
    packed = df.select(row) if inside else df.select(row, column(text).cast("string").alias("text"))
    schema = StructType([packed.schema["row"], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        takes_rows = compute.__code__.co_argcount > 1
        for batch in batches:
            texts = pc.struct_field(batch.column("row"), [text]).cast(pa.string()) if inside else batch.column("text")
            done = 0
            for part in text_slices(batch, "text", texts=texts):
                rows, own = part.column("row"), texts.slice(done, len(part))
                done += len(part)
                yield pa.RecordBatch.from_arrays([rows, *(compute(own, rows) if takes_rows else compute(own))], names=schema.names)

    return packed.mapInArrow(run, schema)
