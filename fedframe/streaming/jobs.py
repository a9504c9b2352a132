"""Streaming jobs.

Each job keeps its durable state in a checkpoint folder and writes every
micro-batch to a folder named by the batch id with overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it.
Re-delivered rows are dropped by streaming de-duplication on their key,
whose state lives in the checkpoint and survives restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.functions.vectors import WIDTH, is_clean_vector, vector_reason
from fedframe.operators import pools
from fedframe.operators.merge import centroid_average
from fedframe.plans.boost_jobs import STUMP_QUORUM
from fedframe.plans.tree_jobs import FOREST_QUORUM
from fedframe.session import join_small, new_run_dir, read_table, write_table
from fedframe.sources.requests import clean_requests
from fedframe.sources.samples import flag_ok, target_ok
from fedframe.sources.updates import validate
from fedframe.sources.uploads import accepted_forests, accepted_stumps
from fedframe.streaming.sources import read_stream

#: A micro-batch reads at most so many new files.
MAX_FILES = 256

TREE_UPLOAD = ("update_seq long, client_id long, tree_id int, node_id long, feature_index int, "
               "threshold double, prediction double, received_at timestamp")
STUMP_UPLOAD = ("update_seq long, client_id long, round int, feature_index int, threshold double, "
                "alpha double, received_at timestamp")


def expected_lengths(spark: SparkSession, support_rows: int, width: int = WIDTH) -> DataFrame:
    """Fixed length of each family's updates, given as a parameter to streams."""
    return spark.createDataFrame(
        [("linreg", width), ("logreg", width), ("lsvm", width), ("kmeans", 2 * width),
         ("kernel_svm", support_rows)], "model_id string, expected_len long")


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so memory does not grow with the keys seen."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def _run(query, timeout: float | None = None):
    query.awaitTermination(timeout)
    if query.exception():
        raise query.exception()


class BatchTable:
    """A table that each micro-batch of a stream writes anew from the one before.

    The version of a batch lies in a folder named by the batch's number, so a
    replayed batch starts from the same version as the first time and replaces
    its own.  Reading the current table reads one version, not the stream's history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._path, self._schema = spark, path, schema
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id=-1")

    def _read(self, batch_id: int) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(f"{self._path}/batch_id={batch_id}")

    def before(self, batch_id: int) -> DataFrame:
        return self._read(batch_id - 1)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self._path}/batch_id={batch_id}")
        return self._read(batch_id)

    def current(self) -> DataFrame:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        listed = folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).listStatus(folder)
        return self._read(max(int(f.getPath().getName().removeprefix("batch_id=")) for f in listed))


def fedavg_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                  source: str | None = None) -> DataFrame:
    """Keep each family's mean current as updates stream in.

    State: de-duplication keys and one running sum and count per
    (family, element); nothing expires, so there is no watermark.
    ``source`` overrides the update table (a folder or file); ``run``
    reuses a run folder, which resumes from its checkpoints.
    """
    run = run or new_run_dir(spark, "fedavg_stream")
    n_support = read_table(spark, data_dir, "kernel_support").count()
    expected = expected_lengths(spark, n_support)
    updates = read_stream(spark, source or f"{data_dir}/model_updates.parquet", MAX_FILES)
    return _merged_stream(spark, updates, expected, run)


def kmeans_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                  source: str | None = None, width: int = WIDTH) -> DataFrame:
    """Keep the merged k-means centroids current as centroid matrices stream in."""
    run = run or new_run_dir(spark, "kmeans_stream")
    updates = read_stream(spark, source or f"{data_dir}/model_updates.parquet", MAX_FILES)
    updates = updates.where(F.lower(F.trim("model_id")) == "kmeans")
    merged = _merged_stream(spark, updates, expected_lengths(spark, 0, width), run)
    return centroid_average(merged, width)


def _merged_stream(spark: SparkSession, updates: DataFrame, expected: DataFrame, run: str) -> DataFrame:
    """Mean of every element of every family over the accepted updates of a stream."""
    normalized = (updates.dropDuplicates(["update_seq"])
                  .withColumn("model_id", F.lower(F.trim("model_id")))
                  .withColumn("dim", F.when(F.col("weights").isNotNull(), F.size("weights").cast("long"))))
    checked = validate(normalized, F.broadcast(expected))
    quarantine = (checked.filter(~F.col("accepted")).writeStream.format("parquet")
                  .option("checkpointLocation", f"{run}/checkpoints/quarantine")
                  .option("path", f"{run}/quarantine").trigger(availableNow=True))
    sums = (checked.filter("accepted")
            .select("model_id", F.posexplode("weights").alias("idx", "value"))
            .groupBy("model_id", F.col("idx").cast("long").alias("idx"))
            .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_updates")))
    models = BatchTable(spark, f"{run}/model", "model_id string, idx long, value double, n_updates long")

    def merge_changes(changes: DataFrame, batch_id: int) -> None:
        key = ["model_id", "idx"]
        kept = models.before(batch_id).join(changes.select(*key), key, "left_anti")
        models.write(kept.unionByName(changes), batch_id)

    with disk_backed_state(spark):
        model = (sums.writeStream.outputMode("update").foreachBatch(merge_changes)
                 .option("checkpointLocation", f"{run}/checkpoints/model").trigger(availableNow=True).start())
        _run(quarantine.start())
        _run(model)
    return models.current()


def sample_ingest_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Append clean, de-duplicated sample rows; quarantine malformed ones."""
    run = run or new_run_dir(spark, "sample_ingest_stream")
    rows = read_stream(spark, source or f"{data_dir}/site_samples.parquet", MAX_FILES).dropDuplicates(["sample_id"])

    def store(df: DataFrame, batch_id: int) -> None:
        checked = df.withColumn("reason", vector_reason("features")).persist()
        (checked.filter(F.col("reason").isNull())
         .select("sample_id", "client_id", "features",
                 F.when(target_ok(), F.col("target")).alias("target"),
                 F.when(flag_ok(), F.col("flag")).alias("flag"), "collected_at")
         .write.mode("overwrite").parquet(f"{run}/clean_samples/batch_id={batch_id}"))
        (checked.filter(F.col("reason").isNotNull())
         .write.mode("overwrite").parquet(f"{run}/quarantine/batch_id={batch_id}"))
        checked.unpersist()

    with disk_backed_state(spark):
        _run(rows.writeStream.foreachBatch(store).option("checkpointLocation", f"{run}/checkpoints/ingest")
             .trigger(availableNow=True).start())
    return spark.read.parquet(f"{run}/clean_samples").drop("batch_id")


class PoolKind(NamedTuple):
    """How a stream of uploads is pooled and scored."""

    name: str
    schema: str
    key: list[str]
    accepted: Callable[[DataFrame], DataFrame]
    size: Callable[[DataFrame], int]
    score: Callable[[DataFrame, DataFrame], DataFrame]
    results: tuple[str, ...]


FORESTS = PoolKind(
    "forest", TREE_UPLOAD, ["update_seq", "tree_id", "node_id"], accepted_forests,
    lambda pool: pool.select("update_seq").distinct().count(),
    lambda requests, pool: pools.forest_votes(requests, pool, ["update_seq", "tree_id"]), ("votes_pos", "votes_neg"))
STUMPS = PoolKind("stump", STUMP_UPLOAD, ["update_seq", "round"], accepted_stumps, lambda pool: pool.count(),
                  pools.stump_scores, ("score",))


def _grow_pool(spark: SparkSession, source: str, requests: DataFrame, run: str, kind: PoolKind) -> DataFrame:
    """Store every micro-batch of uploads, and add its votes to those that each request already has.

    Only uploads that a batch brings or completes are scored.  One whose rows are
    spread over batches counts as it stands: its votes so far are taken back
    and those of the whole upload are added.  Returns request_id, the pool's size and the results.
    """
    pool_path = f"{run}/{kind.name}_pool"
    spark.createDataFrame([], kind.schema).write.mode("ignore").parquet(f"{pool_path}/batch_id=-1")
    totals = BatchTable(spark, f"{run}/{kind.name}_predictions", "request_id long, size long, " + ", ".join(
        f"{name} double" for name in kind.results))

    def store(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{pool_path}/batch_id={batch_id}")
        arrived = spark.read.schema(kind.schema).parquet(f"{pool_path}/batch_id={batch_id}")
        span = arrived.agg(F.min("update_seq").alias("low"), F.max("update_seq").alias("high")).first()
        stored = spark.read.schema(kind.schema + ", batch_id long").parquet(pool_path).where(
            (F.col("batch_id") < batch_id) & F.col("update_seq").between(span.low, span.high)).drop("batch_id")
        begun = join_small(stored, arrived.select("update_seq").distinct(), "update_seq", "left_semi")
        states = [(1, kind.accepted(begun.unionByName(arrived)))]
        if not begun.isEmpty():
            states.append((-1, kind.accepted(begun)))
        before = totals.before(batch_id)
        size = before.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
        changes = before.select("request_id", *kind.results).unionByName(
            requests.select("request_id", *[F.lit(0.0).alias(name) for name in kind.results]))
        for sign, state in states:
            state = write_table(state, new_run_dir(spark, "uploads"))
            size += sign * kind.size(state)
            scored = kind.score(requests, state)
            changes = changes.unionByName(scored.select("request_id", *[
                (sign * F.col(name)).cast("double").alias(name) for name in kind.results]))
        summed = changes.groupBy("request_id").agg(*[F.sum(name).alias(name) for name in kind.results])
        totals.write(summed.select("request_id", F.lit(size).cast("long").alias("size"), *kind.results), batch_id)

    with disk_backed_state(spark):
        _run(read_stream(spark, source, MAX_FILES).dropDuplicates(kind.key).writeStream.foreachBatch(store)
             .option("checkpointLocation", f"{run}/checkpoints/{kind.name}").trigger(availableNow=True).start())
    return totals.current()


def ensemble_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                    tree_source: str | None = None, stump_source: str | None = None) -> DataFrame:
    """Grow both pools from upload streams and keep every request's answer current.

    The requests are those of the run's first start; a later start with the same
    ``run`` goes on with them.
    """
    run = run or new_run_dir(spark, "ensemble_stream")
    clean_requests(spark, data_dir).write.mode("ignore").parquet(f"{run}/requests")
    requests = spark.read.parquet(f"{run}/requests")
    forest = _grow_pool(spark, tree_source or f"{data_dir}/tree_uploads.parquet", requests, run, FORESTS)
    stump = _grow_pool(spark, stump_source or f"{data_dir}/stump_uploads.parquet", requests, run, STUMPS)
    vote = F.when(F.col("votes_pos") > F.col("votes_neg"), 1.0).otherwise(-1.0)
    forest = forest.where(F.col("size") >= FOREST_QUORUM).select("request_id", vote.alias("forest_prediction"))
    stump = stump.where(F.col("size") >= STUMP_QUORUM).select("request_id", F.col("score").alias("stump_score"))
    side = F.when(F.col("stump_score") >= 0, 1.0).when(F.col("stump_score") < 0, -1.0)
    return (requests.select("request_id").join(forest, "request_id", "left").join(stump, "request_id", "left")
            .withColumn("stump_prediction", side))
