"""Labelled documents for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.session import read_table

FOLDS = 5
SAMPLE_STEPS = 1_000_000


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def labelled_texts(spark: SparkSession, data_dir: str, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` (0.0 or 1.0) of the documents to learn from.

    At most about ``max_rows`` labelled rows are taken, by a hash of the id, so
    the sample is the same on every run.  That bound also lets the chosen ids
    be sent to every task, and the documents are not shuffled.
    """
    known = (read_table(spark, data_dir, "labels")
             .where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1))
             .select("doc_id", F.col(label).cast("double").alias("label")))
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_STEPS)) < share * SAMPLE_STEPS)
    return (read_table(spark, data_dir, "documents").select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))
