"""The log of uploaded models: de-duplication, validation, long form.

An update is accepted when its weights are present, its declared length is
in 1…10^7 and matches the body, every element is finite, and its length
equals that of its family's earliest accepted update.  The expected length
of a family is found by one small aggregation (``min_by`` over update_seq)
instead of replaying the log in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.functions.vectors import all_finite_array
from fedframe.session import join_small, read_table

MAX_LEN = 10_000_000
REASONS = ("null_weights", "bad_length", "truncated", "bad_value", "wrong_size")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_updates")


def normalized(updates: DataFrame) -> DataFrame:
    """One row per update_seq, model_id trimmed and lower case, with dim."""
    return (updates.dropDuplicates(["update_seq"])
            .withColumn("model_id", F.lower(F.trim("model_id")))
            .withColumn("dim", F.when(F.col("weights").isNotNull(),
                                      F.size("weights").cast("long"))))


def _shape_reason() -> F.Column:
    return (F.when(F.col("weights").isNull(), F.lit("null_weights"))
            .when((F.col("declared_len") < 1) | (F.col("declared_len") > MAX_LEN), F.lit("bad_length"))
            .when(F.col("dim") != F.col("declared_len"), F.lit("truncated"))
            .when(~all_finite_array("weights"), F.lit("bad_value")))


def validate(updates: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Add ``accepted`` and ``reason`` to normalized updates.

    ``expected`` (model_id, expected_len) fixes each family's length; when
    it is None the length of the family's earliest otherwise-valid update
    is used.
    """
    pre = updates.withColumn("_pre", _shape_reason())
    if expected is None:
        expected = (pre.filter(F.col("_pre").isNull()).groupBy("model_id")
                    .agg(F.min_by("dim", "update_seq").alias("expected_len")))
    checked = join_small(pre, expected, "model_id", how="left")
    reason = F.coalesce(
        F.col("_pre"),
        F.when(F.col("expected_len").isNull() | (F.col("dim") != F.col("expected_len")),
               F.lit("wrong_size")))
    return (checked.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("_pre", "expected_len"))


def validated_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(normalized(read_updates(spark, data_dir)))


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated_updates(spark, data_dir).filter("accepted")


def long_form(updates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element (idx, value); null or empty updates keep one row."""
    return updates.select("update_seq", "client_id", "model_id", "dim", *keep,
                          F.posexplode_outer("weights").alias("idx", "value")
                          ).withColumn("idx", F.col("idx").cast("long"))
