"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of the documents table, so stages can be run, checked and
restarted on their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.llm.decontamination import find_leaks
from fedframe.llm.line_dedup import drop_repeated_lines, has_long_line, has_words
from fedframe.llm.packing import pack_documents
from fedframe.llm.quality import MAX_TRAINING_ROWS, fit_rules, score_quality
from fedframe.llm.shingle_join import near_duplicate_groups
from fedframe.llm.training import labelled_texts
from fedframe.session import join_small, new_run_dir, read_table, write_table

LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score, learned from the labelled ones, is high enough."""
    rules, intercept = fit_rules(labelled_texts(spark, data_dir, "quality", MAX_TRAINING_ROWS))
    return score_quality(docs, rules, intercept).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def keep_lines_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that occurred before; those of which only scraps are left go.

    A scrap has no words, or it is the smaller part of a document that lost all
    its long lines: the title of a copy, say.  Short lines that are most of their
    document are text of its own and stay, as do documents that lost no line.
    """
    before = {"_length": F.length("text"), "_long": has_long_line(F.col("text"))}
    cleaned = drop_repeated_lines(docs.withColumns(before))
    remains = F.col("_long") & ~has_long_line(F.col("text")) & (2 * F.length("text") < F.col("_length"))
    scrap = (F.col("n_removed_lines") > 0) & (~has_words(F.col("text")) | remains)
    length = F.when(F.col("n_removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.where(F.coalesce(~scrap, F.lit(True))).withColumn("n_chars", length).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near-duplicates, the document with the smallest id.

    Rows with the same id and text are one document.  Rows without an id cannot
    be named and stay.
    """
    again = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    again = write_table(again, new_run_dir(spark, "repeated-ids"))
    once = join_small(docs, again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    docs = join_small(docs, again, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))
    groups = near_duplicate_groups(docs.select("doc_id", "text"))
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    others = write_table(others, new_run_dir(spark, "near-duplicate-ids"))
    return join_small(docs, others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    leaks = write_table(leaks, new_run_dir(spark, "leaking-ids"))
    return join_small(docs, leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents, tokenized and placed in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", keep_lines_once),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each writes its table for the next."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}-{name}")
    return docs
