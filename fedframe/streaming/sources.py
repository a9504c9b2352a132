"""Streaming reads of parquet tables with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a parquet table (a folder of files or one file).

    The schema is taken from the table as it is now and declared to the
    stream.  A single file is read through its folder with a name filter,
    since file streams watch folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
