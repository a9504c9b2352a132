"""Near-duplicate embeddings by counting collisions on sorted projections.

Every vector is projected on many random lines.  On each line, vectors are
sorted, and a query looks through a window centred on its own position: close
vectors nearly always stand in it, others seldom do.  How often a pair meets over
all lines is counted, and pairs that meet often enough are verified by their
cosine.  The count asked for is calibrated: it is the largest that a pair at
the threshold still reaches with probability ``RECALL``.

One window would hold a fixed share of all vectors, so each line is sorted within
cells, given by the signs of a few more projections; the number of signs grows
with the logarithm of the table, and the vectors in a window do not grow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.llm.linking import connected_components
from fedframe.session import new_run_dir, read_table, write_table

SIMILARITY = 0.95
RECALL = 0.99
CELL_VECTORS = 512
BLOCK_VECTORS = 2048
QUERIES_AT_ONCE = 256
WINDOW_DEVIATIONS = 2.0


@dataclass(frozen=True)
class Plan:
    """How many lines and signs to use, the half-width of windows, and the collisions asked for."""

    lines: int
    signs: int
    window: float
    collisions: int


def calibrate(n_vectors: int, similarity: float = SIMILARITY, recall: float = RECALL) -> Plan:
    """The plan for a table of this size, from the odds of a pair at the threshold to meet on a line."""
    signs = max(0, math.ceil(math.log2(max(n_vectors, 1) / CELL_VECTORS)))
    distance = math.sqrt(2 - 2 * similarity)
    meets = math.erf(WINDOW_DEVIATIONS / math.sqrt(2)) * (1 - math.acos(similarity) / math.pi) ** signs
    lines = math.ceil(math.log((1 - recall) / 10) / math.log(1 - meets))
    collisions, missed = 0, 0.0
    while missed <= 1 - recall:
        missed += math.comb(lines, collisions) * meets ** collisions * (1 - meets) ** (lines - collisions)
        collisions += 1
    return Plan(lines, signs, WINDOW_DEVIATIONS * distance, max(1, collisions - 1))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, finite throughout, and not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _directions(dimensions: int, plan: Plan) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((dimensions, plan.lines * (plan.signs + 1)))


def _projected(plan: Plan):
    """Unit vectors with their position and cell on every line."""
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                vectors = np.stack(rows["vector"].to_list()).astype(np.float64)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                places = (vectors @ _directions(size, plan)).reshape(len(rows), plan.lines, plan.signs + 1)
                cells = (places[:, :, 1:] > 0) @ (1 << np.arange(plan.signs, dtype=np.int64))
                yield pd.DataFrame({"id": rows["id"], "copies": rows["copies"], "size": size,
                                    "vector": [v.tobytes() for v in vectors], "cells": list(cells),
                                    "places": [p.tobytes() for p in places[:, :, 0].copy()]})
    return project


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row it is connected with by pairs (a, b)."""
    least = np.arange(n)
    while len(a):
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if (least == before).all():
            break
    return least


def _compared(plan: Plan, similarity: float):
    """Links among the vectors of one cell, each pair on the first line where it meets."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        line, ids = int(group["line"].iloc[0]), group["id"].to_numpy()
        order = np.argsort(ids)
        group, ids = group.iloc[order], ids[order]
        places = np.frombuffer(b"".join(group["places"]), np.float64).reshape(len(group), plan.lines)
        order = np.argsort(places[:, line], kind="stable")
        group, ids, places = group.iloc[order], ids[order], places[order]
        vectors = np.frombuffer(b"".join(group["vector"]), np.float64).reshape(len(group), -1)
        cells, blocks = np.stack(group["cells"].to_list()), group["block"].to_numpy()
        within = group["low"].iloc[0] == group["high"].iloc[0]
        found = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(group), QUERIES_AT_ONCE):
            q = slice(start, min(start + QUERIES_AT_ONCE, len(group)))
            end = np.searchsorted(places[:, line], places[q.stop - 1, line] + plan.window, "right")
            c = slice(start, end)
            meets = np.zeros((q.stop - start, end - start), np.int16)
            earlier = np.zeros(meets.shape, bool)
            for k in range(plan.lines):
                here = ((cells[q, k, None] == cells[None, c, k])
                        & (np.abs(places[q, k, None] - places[None, c, k]) <= plan.window))
                meets += here
                if k < line:
                    earlier |= here
                elif k == line:
                    chosen = here & ~earlier
            chosen &= (meets >= plan.collisions) & (np.arange(start, end) > np.arange(start, q.stop)[:, None])
            if not within:
                chosen &= blocks[q, None] != blocks[None, c]
            chosen &= vectors[q] @ vectors[c].T >= similarity
            found.append(np.array(np.nonzero(chosen)) + start)
        a, b = np.concatenate(found, axis=1)
        copies = group["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64),
                             "other": ids[_smallest_linked(len(ids), a, b)[linked]]})
    return compare


def linked_vectors(points: DataFrame, plan: Plan, similarity: float) -> DataFrame:
    """(id, links, other): partial link counts of distinct vectors, and a vector each is connected with.

    ``points`` has the columns id, copies and vector.  A cell with many vectors
    is cut into blocks, and every pair of blocks is a task of its own.
    """
    run = new_run_dir(points.sparkSession, "vectors")
    placed = write_table(points.mapInPandas(
        _projected(plan), "id long, copies long, size int, vector binary, cells array<long>, places binary"),
        f"{run}/placed")
    rows = placed.select("*", F.posexplode("cells").alias("line", "cell"))
    cell = ["size", "line", "cell"]
    blocks = (rows.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"),
                                      F.count("*").alias("n")).where("n > 1").drop("n"))
    dealt = (rows.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "partner")).withColumn("high", F.greatest("block", "partner")))
    return dealt.groupBy(*cell, "low", "high").applyInPandas(
        _compared(plan, similarity), "id long, links long, other long")


def near_duplicate_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                           similarity: float = SIMILARITY) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row.

    Rows are linked if the cosine of their vectors, in double precision, is
    ``similarity`` or more; vectors of different length are not.  A vector that
    is null, zero or not finite throughout has no links.  Equal vectors are
    compared as one and counted as many.  component_id is the smallest id that
    links lead to, and the row that has it is kept.  Rows without an id are left
    out; other columns are ignored.
    """
    run = new_run_dir(rows.sparkSession, "near-vectors")
    rows = rows.where(F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("vec_id"),
                                                        F.col(vector).alias("vector"))
    rows = rows.withColumn("vector", F.when(usable(F.col("vector")), F.col("vector")))
    points = write_table(rows.where("vector is not null").groupBy("vector")
                         .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), f"{run}/points")
    found = write_table(linked_vectors(points, calibrate(points.count(), similarity), similarity), f"{run}/links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (points.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
