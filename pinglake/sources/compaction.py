"""Few large files by day instead of the many small ones that a stream leaves.

The stream's own folder stays as it is, so the stream goes on from its checkpoint.  Its
rows are copied into a compacted layer of numbered versions.  A version is one folder of
data by ``event_date`` and one list of the stream's files that it covers; readers take the
newest complete version and add the files that came later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pinglake.schemas import SILVER
from pinglake.sources.layers import is_folder, read_layer

FILE_BYTES = 128 << 20
DATED = T.StructType([*SILVER.fields, T.StructField("event_date", T.DateType())])


def _dated(silver: DataFrame) -> DataFrame:
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    return silver.withColumn("event_date", day).select(*DATED.names)


def newest_version(spark: SparkSession, path: str) -> int:
    """The newest version whose data are complete; 0 if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not is_folder(spark, path):
        return 0
    names = [f.getPath().getName() for f in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)]
    # Spark writes the mark last, in one step.
    return max((int(n.removeprefix("data-")) for n in names if n.startswith("data-") and _complete(spark, f"{path}/{n}")), default=0)


def _complete(spark: SparkSession, folder: str) -> bool:
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def _later_files(spark: SparkSession, silver_path: str, path: str, version: int) -> list[str]:
    """The stream's committed files that a version does not cover."""
    committed = read_layer(spark, silver_path, SILVER, missing_ok=True).inputFiles()
    covered = {r["file"] for r in spark.read.parquet(f"{path}/files-{version}").collect()} if version else set()
    return sorted(set(committed) - covered)


def read_compacted(spark: SparkSession, silver_path: str, path: str) -> DataFrame:
    """All rows of the stream so far, with their UTC ``event_date``; filters on it skip the other days' files."""
    version = newest_version(spark, path)
    later = _later_files(spark, silver_path, path, version)
    rows = spark.read.schema(DATED).parquet(f"{path}/data-{version}") if version else spark.createDataFrame([], DATED)
    return rows.union(_dated(spark.read.schema(SILVER).parquet(*later))) if later else rows


def compact(spark: SparkSession, silver_path: str, path: str, file_bytes: int = FILE_BYTES) -> int:
    """Bring what the stream has written since the last run into a new version, and return its number.

    Each day is stored apart, in files of about ``file_bytes``.  A run that fails leaves no
    complete version, and the next one uses a new number.  Old versions may be deleted once
    nobody reads them.
    """
    version = newest_version(spark, path)
    later = _later_files(spark, silver_path, path, version)
    if not later:
        return version
    taken = version + 1
    while is_folder(spark, f"{path}/files-{taken}") or is_folder(spark, f"{path}/data-{taken}"):
        taken += 1
    covered = spark.createDataFrame([(file,) for file in later], "file string")
    if version:
        covered = covered.union(spark.read.parquet(f"{path}/files-{version}"))
    covered.coalesce(1).write.parquet(f"{path}/files-{taken}")

    rows = _dated(spark.read.schema(SILVER).parquet(*later))
    if version:
        rows = rows.union(spark.read.schema(DATED).parquet(f"{path}/data-{version}"))
    # How many rows fill a file follows from the bytes that the stream's rows take.
    size = sum(_bytes(spark, file) for file in later)
    per_file = max(1, int(file_bytes * max(1, spark.read.schema(SILVER).parquet(*later).count()) / max(1, size)))
    days = rows.groupBy("event_date").count().select(F.col("event_date").alias("of_day"), F.ceil(F.col("count") / per_file).alias("files"))
    # One row for each day, so a broadcast of bounded size.
    dealt = rows.join(F.broadcast(days), F.col("event_date").eqNullSafe(F.col("of_day")))
    dealt = dealt.repartition("event_date", F.pmod(F.xxhash64(*SILVER.names), F.col("files")))
    dealt.select(*DATED.names).write.option("maxRecordsPerFile", per_file).partitionBy("event_date").parquet(f"{path}/data-{taken}")
    return taken


def _bytes(spark: SparkSession, file: str) -> int:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
