"""Where jobs keep their tables, and how they cut lineage.

Jobs write their intermediate and final tables under the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster is a
shared file system that survives the loss of executors.  When the setting
is absent a directory is chosen once per session: a fresh temporary folder
for a local master, or a folder under the warehouse directory otherwise.
A warehouse on a machine's own disk is refused on a cluster, because each
executor would write its share of a table to a disk that no other one reads.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set from configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="fedframe-")
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            if ":" not in warehouse or warehouse.startswith("file:"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            configured = warehouse + "/_fedframe_work"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet and return the table read back.

    Reading back cuts the lineage, so iterative jobs keep short plans and a
    lost executor only recomputes from the last written table.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path)


class Versions:
    """Successive versions of one table, in a folder that is made for them.

    A version is removed once the next one is written, so an iteration takes
    the disk of two versions however many steps it has.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = new_run_dir(spark, job)
        self._written = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write the next version and return it read back."""
        table = write_table(df, f"{self._folder}/{self._written}")
        if self._written:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{self._written - 1}")
            old.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(old, True)
        self._written += 1
        return table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over all shuffle partitions of the session, for work that is heavy per row.

    Adaptive execution otherwise merges partitions by their bytes alone, which
    leaves most cores idle when few bytes mean much computation.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


BROADCAST_BYTES = 64 << 20
FIELD_BYTES = 16


def _field_bytes(name: str, kind: T.DataType) -> Column:
    """Bytes that one field takes in memory, at most."""
    column = F.col(f"`{name}`")
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return FIELD_BYTES + F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(kind, T.ArrayType):
        fields = len(kind.elementType.fields) if isinstance(kind.elementType, T.StructType) else 1
        return FIELD_BYTES + FIELD_BYTES * fields * F.greatest(F.size(column), F.lit(0))
    if isinstance(kind, (T.MapType, T.StructType)):
        return FIELD_BYTES + F.octet_length(F.to_json(column))
    return F.lit(FIELD_BYTES)


def is_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether all rows of ``df`` together take at most ``max_bytes`` in memory, by measuring them."""
    row = sum((_field_bytes(f.name, f.dataType) for f in df.schema.fields), F.lit(0))
    return df.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0] <= max_bytes


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join a big table to a side that is usually small.

    The small side is broadcast only after its rows were measured and take at
    most ``max_bytes``; beyond that the join is left to a shuffle join, where
    adaptive execution splits skewed keys (a hot client) across tasks.  The
    rows of both plans are the same.
    """
    return big.join(F.broadcast(small) if is_small(small, max_bytes) else small, on, how)
