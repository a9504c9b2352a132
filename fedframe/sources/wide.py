"""The wide labeled extract in its positional layout.

Position 0 is a record code (not a feature), position 1 the integer
label and the remaining positions single-precision features.  Columns
are taken by position, never by name, and widen from float to double
exactly (a stored 0.1 reads as 0.10000000149011612).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType

from fedframe.functions.vectors import finite
from fedframe.operators.ranking import rank_within

N_FEATURES = 200


def labeled_schema(n_features: int = N_FEATURES, code: str = "record_code",
                   label: str = "target", prefix: str = "var_") -> StructType:
    return StructType([StructField(code, StringType(), False), StructField(label, IntegerType())]
                      + [StructField(f"{prefix}{i}", FloatType()) for i in range(n_features)])


def read_labeled_parquet(spark: SparkSession, path: str, n_features: int = N_FEATURES) -> DataFrame:
    """Read with a declared schema; a missing path fails the job."""
    return spark.read.schema(labeled_schema(n_features)).parquet(path)


def read_labeled_csv(spark: SparkSession, path: str, n_features: int = N_FEATURES) -> DataFrame:
    """Read a headed, unquoted CSV in the same layout; malformed rows fail the job."""
    return (spark.read.schema(labeled_schema(n_features))
            .option("header", True).option("mode", "FAILFAST").csv(path))


def positional(df: DataFrame) -> DataFrame:
    """record_code, label, features (double array) taken by column position."""
    cols = df.columns
    feats = [F.col(c).cast("double") for c in cols[2:]]
    return df.select(F.col(cols[0]).alias("record_code"), F.col(cols[1]).alias("label"),
                     F.array(*feats).alias("features"))


def with_reason(rows: DataFrame) -> DataFrame:
    """First failing check: 'null_label', 'bad_label', 'bad_feature'; null when accepted."""
    ok = F.forall("features", lambda v: finite(v))
    return rows.withColumn("reason", F.when(F.col("label").isNull(), F.lit("null_label"))
                           .when(~F.col("label").isin(0, 1), F.lit("bad_label"))
                           .when(~ok, F.lit("bad_feature")))


def code_number(code: str = "record_code") -> F.Column:
    """The digits of a record code ('R' + 12 digits) as a sortable long."""
    return F.substring(F.col(code), 2, 64).cast("long")


def accepted_rows(df: DataFrame) -> DataFrame:
    """Accepted rows, one per record_code, with row_idx = rank of record_code."""
    rows = with_reason(positional(df).dropDuplicates(["record_code"]))
    good = rows.filter(F.col("reason").isNull()).drop("reason")
    ranked = rank_within(good.withColumn("_all", F.lit(0)).withColumn("_code", code_number()),
                         ["_all"], "_code", "row_idx")
    return ranked.select("record_code", "row_idx", "label", "features")


def rejected_rows(df: DataFrame) -> DataFrame:
    return with_reason(positional(df).dropDuplicates(["record_code"])).filter(F.col("reason").isNotNull())
