"""Streaming sources over the project's table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` in ``folder`` as they appear.

    A table stored as a folder ``<name>.parquet/`` of part files is watched
    directly; a table stored as the single file ``<name>.parquet`` is read by
    watching ``folder`` for files of that name. With ``max_files`` each
    micro-batch takes at most that many new files.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def folder_stream(spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream every parquet file that lands in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
