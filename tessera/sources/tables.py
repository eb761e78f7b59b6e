"""Reading the input tables, in batch or as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """The files of one table: ``<name>.parquet`` and any landed parts ``<name>-*.parquet``."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a table's files in ``data_dir`` (the same files a stream of it reads)."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table as they land.

    A table stored as a folder ``<name>.parquet/`` streams the part files written into that
    folder. Otherwise files named ``<name>.parquet`` or ``<name>-*.parquet`` in ``data_dir``
    belong to the table, so a landing folder can receive new parts while the stream runs.
    The schema is fixed, never inferred.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(data_dir)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names an existing folder, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
