"""Site sample rows: de-duplication, validation and training matrices.

A row of ``site_samples`` is one labeled sample of one site.  Re-delivered
copies share a ``sample_id`` and are identical, so row-level filters are
applied before de-duplication (less data to shuffle) without changing the
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.functions.vectors import WIDTH, finite, is_clean_vector, vector_reason
from fedframe.operators.ranking import rank_within
from fedframe.session import read_table

FAMILIES = ("regression", "logistic", "signed")


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_samples")


def target_ok() -> F.Column:
    return finite(F.col("target"))


def flag_ok() -> F.Column:
    return F.coalesce(F.col("flag").isin(0, 1), F.lit(False))


def check_samples(samples: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per sample_id with the reason it is unusable (null when clean)."""
    return (samples.select(
        "sample_id", "client_id",
        vector_reason("features", width).alias("reason"),
        target_ok().alias("target_ok"),
        flag_ok().alias("flag_ok"))
        .dropDuplicates(["sample_id"]))


def family_rows(samples: DataFrame, family: str | None, width: int = WIDTH) -> DataFrame:
    """Clean rows of one family, de-duplicated, with ``label`` as double.

    ``family`` is 'regression' (label = target, finite), 'logistic'
    (label = flag in {0, 1}), 'signed' (label = 2·flag − 1) or None for
    unlabeled rows (k-means).
    """
    cond = is_clean_vector("features", width)
    if family == "regression":
        cond = cond & target_ok()
        label = F.col("target").cast("double")
    elif family == "logistic":
        cond = cond & flag_ok()
        label = F.col("flag").cast("double")
    elif family == "signed":
        cond = cond & flag_ok()
        label = (F.lit(2.0) * F.col("flag") - F.lit(1.0))
    elif family is None:
        label = F.lit(None).cast("double")
    else:
        raise ValueError(f"unknown family {family!r}")
    return (samples.filter(cond)
            .select("sample_id", "client_id", "features", label.alias("label"))
            .dropDuplicates(["sample_id"]))


def with_row_idx(rows: DataFrame) -> DataFrame:
    """Add ``row_idx``: the 0-based rank of sample_id within the client."""
    return rank_within(rows, ["client_id"], "sample_id", "row_idx")


def training_matrix(spark: SparkSession, data_dir: str, family: str | None,
                    row_idx: bool = False, width: int = WIDTH) -> DataFrame:
    rows = family_rows(read_samples(spark, data_dir), family, width)
    return with_row_idx(rows) if row_idx else rows


def assemble_features(samples: DataFrame, width: int = WIDTH) -> DataFrame:
    """All three families' training matrices, with dense row positions."""
    out = None
    for fam in FAMILIES:
        part = with_row_idx(family_rows(samples, fam, width)).withColumn("family", F.lit(fam))
        out = part if out is None else out.unionByName(part)
    return out.select("family", "client_id", "row_idx", "sample_id", "features", "label")


def client_summary(samples: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per-site row counts: all, clean, usable for regression and classes."""
    d = (samples.select("sample_id", "client_id",
                        is_clean_vector("features", width).alias("clean"),
                        target_ok().alias("t_ok"), flag_ok().alias("f_ok"),
                        F.col("flag"))
         .dropDuplicates(["sample_id"]))
    classed = F.col("clean") & F.col("f_ok")
    return (d.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("clean")).alias("n_clean"),
        F.count_if(F.col("clean") & F.col("t_ok")).alias("n_regression"),
        F.count_if(classed).alias("n_classed"),
        F.count_if(classed & (F.col("flag") == 1)).alias("_n_pos"))
        .withColumn("positive_share",
                    F.when(F.col("n_classed") > 0, F.col("_n_pos") / F.col("n_classed")))
        .drop("_n_pos"))


def clean_samples_table(samples: DataFrame, width: int = WIDTH) -> DataFrame:
    """Clean rows with usable labels kept and unusable ones nulled."""
    return (samples.filter(is_clean_vector("features", width))
            .select("sample_id", "client_id", "features",
                    F.when(target_ok(), F.col("target")).alias("target"),
                    F.when(flag_ok(), F.col("flag")).alias("flag"),
                    "collected_at")
            .dropDuplicates(["sample_id"]))
