"""Benchmark decontamination: documents that contain test items.

A short item inside a long document is a matter of containment, not of
similarity: what counts is the share of the item's shingles that the document
has.  Each item is represented by its MinHash sketch, the shingles with the
smallest hashes, and documents are searched for sketches.  Items are partitioned
by size, and each partition has its own sketch size and number of sketch
shingles that a document must have, set so that a document at the threshold is
missed with a chance of about one in a thousand at most.  Documents found are
then measured exactly, by all shingles of the item.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.session import join_small, new_run_dir, read_table, write_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
SKETCH_SIZES = (8, 16, 24, 32)
DEVIATIONS = 3.1


def shingled(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with an array ``shingles``: hashes of all runs of five words.

    Words are letters and digits in lower case.  Fewer than five words are one
    shingle together; no words make none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashes(found: Column) -> Column:
        last = F.greatest(F.size(found) - SHINGLE_WORDS + 1, F.least(F.size(found), F.lit(1)))
        starts = F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(SHINGLE_WORDS)]))
    # The words are bound as a lambda's argument, so that a text is split once and not for every shingle.
    return rows.withColumn("shingles", F.flatten(F.transform(F.array(words), hashes)))


def least_matches(sketch: int, containment: float) -> int:
    """Sketch shingles that a document of this containment has, but for rare bad luck."""
    spread = math.sqrt(sketch * containment * (1 - containment))
    return max(1, math.floor(sketch * containment - DEVIATIONS * spread))


def sketches(items: DataFrame, containment: float) -> DataFrame:
    """(item_id, shingle, needed): every item's smallest shingles by its size partition.

    An item gets the largest sketch that is less than half its shingles, the first
    size at least; items smaller than that are sketched by all they have.
    """
    size = F.size("shingles")
    kept, needed = F.lit(SKETCH_SIZES[0]), F.lit(least_matches(SKETCH_SIZES[0], containment))
    for sketch in SKETCH_SIZES[1:]:
        kept = F.when(size > 2 * sketch, F.lit(sketch)).otherwise(kept)
        needed = F.when(size > 2 * sketch, F.lit(least_matches(sketch, containment))).otherwise(needed)
    needed = F.when(size < SKETCH_SIZES[0], F.lit(1)).otherwise(needed)
    return items.select("item_id", needed.alias("needed"),
                        F.explode(F.slice(F.array_sort("shingles"), 1, kept)).alias("shingle"))


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, n_shingles, containment) of every document that contains an item.

    A document contains an item if it has at least ``containment`` of the item's
    distinct shingles.  An item of fewer than five words is found only in a
    document that consists of these words.  Null and empty texts contain nothing
    and are contained in nothing; rows without an id are left out, and rows with
    one id count as one text.  Other columns are ignored.
    """
    run = new_run_dir(docs.sparkSession, "leaks")
    items = (shingled(items.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).alias("item_id"), F.col(item_text).alias("text")), "text")
        .groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("shingles"))
        .where(F.size("shingles") > 0))
    items = write_table(items, f"{run}/items")
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def matched(rows: DataFrame, wanted: DataFrame) -> DataFrame:
        """Distinct shingles that documents share with the wanted ones."""
        found = shingled(rows, "text").select("doc_id", F.explode_outer("shingles").alias("shingle"))
        return join_small(found, wanted, "shingle").select("doc_id", "item_id", "shingle", "needed").distinct()

    candidates = (matched(docs, sketches(items, containment))
                  .groupBy("doc_id", "item_id").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
                  .where("n >= needed").select("doc_id", "item_id"))
    candidates = write_table(candidates, f"{run}/candidates")
    suspects = join_small(docs, candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    every = items.select("item_id", F.size("shingles").alias("needed"), F.explode("shingles").alias("shingle"))
    share = F.col("n") / F.col("n_shingles")
    return (matched(suspects, every).groupBy("doc_id", "item_id")
            .agg(F.count("*").alias("n"), F.first("needed").cast("long").alias("n_shingles"))
            .join(candidates, ["doc_id", "item_id"], "left_semi").where(share >= containment)
            .select("doc_id", "item_id", "n_shingles", share.alias("containment")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain items of the benchmark table."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
