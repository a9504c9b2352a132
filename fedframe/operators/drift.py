"""How far the distribution of each feature has moved from that of a reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedframe.operators.ranking import in_key_ranges, running_totals
from fedframe.session import new_run_dir, write_table


def largest_distances(reference: DataFrame, observed: DataFrame, period: str) -> DataFrame:
    """``period``, feature_index, n_rows and the Kolmogorov-Smirnov distance to ``reference``.

    Both tables have features; ``observed`` also has ``period``, of which there are
    few (months, say).  Equal values are counted together first.  The counts of all
    periods then run side by side through one order of the values, which is cut into
    ranges, so no task sees all values of a feature.  Without reference rows or
    observed rows there is no result.
    """
    sizes = write_table(observed.groupBy(period).agg(F.count(F.lit(1)).alias("n_rows")),
                        new_run_dir(reference.sparkSession, "period-sizes")).collect()
    n_reference = reference.count()
    if not sizes or not n_reference:
        return observed.limit(0).select(period, F.lit(0).alias("feature_index"), F.lit(0).cast("long").alias("n_rows"),
                                        F.lit(0.0).alias("distance"))
    both = (reference.select(F.lit(None).cast(observed.schema[period].dataType).alias(period), "features")
            .union(observed.select(period, "features")))
    values = both.select(period, F.posexplode("features").alias("feature_index", "value")).withColumn(
        "value", F.col("value") + F.lit(0.0))  # -0.0 becomes 0.0
    names = [f"p{i}" for i in range(len(sizes))]
    counted = values.groupBy("feature_index", "value").agg(
        F.count_if(F.col(period).isNull()).alias("reference"),
        *[F.count_if(F.col(period) == F.lit(size[0])).alias(name) for name, size in zip(names, sizes)])
    upto = running_totals(in_key_ranges(counted, "value"), ["feature_index"], "value", ["reference", *names])
    expected = F.col("cum_reference") / F.lit(n_reference)
    largest = upto.groupBy("feature_index").agg(*[
        F.max(F.abs(F.col(f"cum_{name}") / F.lit(size.n_rows) - expected)).alias(name)
        for name, size in zip(names, sizes)])
    found = F.array(*[F.struct(F.lit(size[0]).alias(period), F.lit(size.n_rows).cast("long").alias("n_rows"),
                               F.col(name).alias("distance")) for name, size in zip(names, sizes)])
    return largest.select("feature_index", F.explode(found).alias("found")).select(
        f"found.{period}", "feature_index", "found.n_rows", "found.distance")
