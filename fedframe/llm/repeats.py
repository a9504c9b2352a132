"""Removal of long byte strings that occur more than once, by prefix doubling.

Every position is ranked by the string that starts there, first by half the
threshold's length and then, for positions that are not yet unique, by pairs
(rank here, rank half a threshold further on), as when a suffix array is built
by doubling.  Two positions with equal rank at the full length start the same
long string.

Ranks of all positions would be many times the size of the text, so the first
round ranks a sample that no repeat can escape: of the half-length strings
inside each full-length window the one with the smallest hash, its anchor.
Equal windows have equal anchors at equal places, and an anchor that occurs
once rules out all windows that chose it.  The second round first ranks the
joint string of all neighbouring windows with one anchor: if it repeats, all of
them do.  Only windows at the rim of a repeat are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.llm.hashing import SpanHasher, mix, signed
from fedframe.session import join_small, new_run_dir, read_table, write_table

REPEAT_BYTES = 200
PART_BYTES = 1 << 20


def first_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first smallest of every ``width`` neighbours stands, by doubling the width covered."""
    covered, least, at = 1, values, np.arange(len(values), dtype=np.int64)
    while covered < width:
        step = min(covered, width - covered)
        left = least[:-step] <= least[step:]
        least = np.where(left, least[:-step], least[step:])
        at = np.where(left, at[:-step], at[step:])
        covered += step
    return at


def anchored_runs(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(rank, joint, first, last) of each run of windows of ``size`` bytes with one anchor.

    ``rank`` is that of the anchor's half-length string; ``joint`` stands for
    the string that the run's windows cover together and the anchor's place in it.
    """
    half = size // 2
    hasher = SpanHasher(data)
    starts = np.arange(len(data) - half + 1)
    ranks = hasher(starts, starts + half)
    anchors = first_minimum(ranks, size - half + 1)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
    last = np.concatenate([first[1:], [len(anchors)]]) - 1
    place = (anchors[first] - first).astype(np.uint64)
    joint = mix(hasher(first, last + size) + place * np.uint64(2 * size) + (last - first).astype(np.uint64))
    return ranks[anchors[first]], joint, first, last


def _parts(text: bytes, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """A text in parts that share ``size - 1`` bytes, so that each window lies in exactly one."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - size + 1, PART_BYTES):
        yield at, data[at:at + PART_BYTES + size - 1]


def _runs(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["rank", "joint", "key", "first", "last"]
        for batch in batches:
            found = [[np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 3]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for at, data in _parts(text, size):
                    rank, joint, first, last = anchored_runs(data, size)
                    found.append([rank, joint, np.full(len(rank), key), first + at, last + at])
            yield pa.RecordBatch.from_arrays([pa.array(signed(np.concatenate(c))) for c in zip(*found)], names=names)
    return run


def _windows(size: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]]
            for key, text, runs in zip(*(batch.column(i).to_pylist() for i in range(3))):
                starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs])
                half = size // 2
                for at, data in _parts(text, size):
                    hasher, here = SpanHasher(data), starts[(starts >= at) & (starts < at + PART_BYTES)] - at
                    pair = hasher(here, here + half) * np.uint64(3) + hasher(here + half, here + size)
                    found.append([mix(pair), np.full(len(here), key), here + at])
            yield pa.RecordBatch.from_arrays([pa.array(signed(np.concatenate(c))) for c in zip(*found)],
                                             names=["rank", "key", "first"])
    return rank


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's overlapping and touching ranges as one."""
    for batch in batches:
        rows = []
        for spans in batch.column(1).to_pylist():
            low, high = np.array(sorted((s["first"], s["end"]) for s in spans)).T
            reach = np.maximum.accumulate(high)
            apart = np.flatnonzero(low[1:] > reach[:-1]) + 1
            rows.append([{"first": a, "end": b} for a, b in zip(low[[0, *apart]].tolist(),
                                                                reach[[*(apart - 1), -1]].tolist())])
        kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["key", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its spans, and how much was removed."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            kept, at, n_spans, removed = [], 0, 0, 0
            end = None
            for low, high in sorted((s["first"], s["end"]) for s in spans or []):
                if end is None or low > end:
                    n_spans += 1
                    kept.append(text[at:low])
                    removed += high - low
                elif high > end:
                    removed += high - end
                end = at = max(high, end or 0)
            kept.append(text[at:])
            rows.append((len(text), removed, n_spans, b"".join(kept)))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_spans(texts: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """(key, first, end) of byte ranges covered by strings of ``size`` bytes that start elsewhere too.

    ``texts`` has the columns key (long) and text (binary).  Ranges may overlap.
    """
    run = new_run_dir(texts.sparkSession, "repeats")
    runs = write_table(texts.where(F.octet_length("text") >= size).mapInArrow(
        _runs(size), "rank long, joint long, key long, first long, last long"), f"{run}/runs")
    again = runs.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    runs = write_table(runs.join(again, "rank"), f"{run}/repeated-anchors")
    joints = write_table(runs.groupBy("rank", "joint").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("one")), f"{run}/joints")
    whole = (runs.join(joints.where("n > 1").select("joint"), "joint", "left_semi")
             .select("key", "first", (F.col("last") + size).alias("end")))
    rims = joints.groupBy("rank").agg(F.min("n").alias("least"), F.count("*").alias("kinds"))
    rims = rims.where("least = 1 and kinds > 1").select("rank")
    to_rank = (joints.join(rims, "rank", "left_semi").select("one.*")
               .groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    to_rank = write_table(to_rank, f"{run}/rims")
    # Ranked twice, once to count and once to look up: that takes less than to store all windows.
    windows = join_small(texts, to_rank, "key").select("key", "text", "runs").mapInArrow(
        _windows(size), "rank long, key long, first long")
    again = windows.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    single = windows.join(again, "rank").select("key", "first", (F.col("first") + size).alias("end"))
    return whole.union(single)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   size: int = REPEAT_BYTES) -> DataFrame:
    """Documents without the bytes that lie in a string of ``size`` bytes found anywhere else too.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed ranges) and
    kept (the remaining bytes).  Repeats count within a document as between
    documents, may overlap, and are judged on the input; so all copies of a
    passage go, the first as well.  A null text is empty, and texts shorter than
    ``size`` are kept whole.  Repeated rows are documents of their own, and so
    lose their text to each other.  Other columns are left out.
    """
    raw = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    texts = docs.select(F.xxhash64(F.col(doc_id), raw).alias("key"), F.col(doc_id).alias("doc_id"), raw.alias("text"))
    spans = (repeated_spans(texts.select("key", "text"), size)
             .groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
             .mapInArrow(_joined, "key long, spans array<struct<first:long,end:long>>"))
    spans = write_table(spans, new_run_dir(docs.sparkSession, "repeated-spans"))
    id_type = docs.schema[doc_id].dataType.simpleString()
    return (join_small(texts, spans, "key", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once its long repeated strings are removed."""
    return (remove_repeats(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
