"""Reading the lake's Parquet layers, as batch or as stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, types as T


def read_layer(
    spark: SparkSession, path: str, schema: T.StructType | None = None, missing_ok: bool = False
) -> DataFrame:
    """A layer as it is now, read by folder.

    Reading the folder (not a glob of its files) lets Spark use a stream sink's
    commit log, so files of a micro-batch that never committed are not read.
    With ``missing_ok`` a layer that does not exist yet, or has no files, reads
    as an empty frame of ``schema``; any other error is raised.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        absent = err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
        if missing_ok and absent and schema is not None:
            return spark.createDataFrame([], schema)
        raise


def layer_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored in the files already in a layer, to declare a stream on it."""
    return spark.read.parquet(path).schema


def stream_layer(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
) -> DataFrame:
    """A layer as a stream: each new file once, in modification order.

    Without ``schema`` the schema is taken from the files already there (the
    stream then fails if the layer is still empty).  A layer written by a stream
    sink is read through its commit log, so only committed files are seen.
    """
    declared = schema if schema is not None else layer_schema(spark, path if not path_glob else f"{path}/{path_glob}")
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def stream_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A table as a stream, be it a folder of files or a single one.

    Spark streams folders only, so a single file is picked by name from its folder.
    """
    if is_folder(spark, path):
        return stream_layer(spark, path, schema)
    folder, name = path.rsplit("/", 1)
    return stream_layer(spark, folder, schema, path_glob=name)
