"""Tables that are stored together in versions, each of which appears all at once.

A version is a folder of tables.  Its name is added to the list of versions only
after every table is complete, so a reader finds a whole version or the one before,
also when a job dies while it writes.  Versions are never changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.session import write_table

VERSIONS = "number long, folder string"


def _versions(spark: SparkSession, path: str) -> DataFrame:
    listed = f"{path}/versions"
    folder = spark._jvm.org.apache.hadoop.fs.Path(listed)
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(VERSIONS).parquet(listed) if exists else spark.createDataFrame([], VERSIONS)


def newest_version(spark: SparkSession, path: str, number: int | None = None) -> str | None:
    """Folder of the newest version stored under ``path``, or of the one with ``number``; None without any."""
    versions = _versions(spark, path)
    if number is not None:
        versions = versions.where(F.col("number") == number)
    found = versions.orderBy(F.desc("number"), "folder").first()
    if found is None and number is not None:
        raise ValueError(f"{path} holds no version {number}")
    return f"{path}/{found.folder}" if found else None


def publish(spark: SparkSession, path: str, tables: dict[str, DataFrame],
            partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Store ``tables`` as the next version under ``path`` and return them read back."""
    folder = f"version-{uuid.uuid4().hex[:12]}"
    stored = {name: write_table(table, f"{path}/{folder}/{name}", (partition_by or {}).get(name))
              for name, table in tables.items()}
    number = _versions(spark, path).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    spark.createDataFrame([(number, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return stored
