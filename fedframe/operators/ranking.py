"""Ranks and top-k within groups that may be very large.

A window partitioned by client alone would put a hot client's rows into
one task.  These helpers rank in two levels instead: rows are cut into
ranges of the unique ordering key (``key div width``), each range holds at
most ``width`` rows and is ranked by its own window, and per-range counts
(a small table) give each range its offset within the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fedframe.session import join_small, new_run_dir, write_table

RANGE_WIDTH = 1 << 20


def rank_within(df: DataFrame, group: list[str], key: str, out: str = "row_idx",
                width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``out`` = 0-based rank of ``key`` (unique integer) within ``group``."""
    rng = F.expr(f"`{key}` div {width}")
    ranged = df.withColumn("_range", rng)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, "_range").orderBy(key)) - 1)
    counts = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*group).orderBy("_range")
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    return (local.join(offsets, [*group, "_range"])
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_range", "_local", "_offset"))


def smallest_k(df: DataFrame, group: list[str], order: list[str], k: int,
               rank_col: str = "rank", bucket: str | None = None) -> DataFrame:
    """The ``k`` rows of least ``order`` in each group, ranked 0…k−1.

    With ``bucket`` (a column that splits groups into bounded parts) the
    first pass keeps k rows per part, so no task sees a whole hot group;
    the second pass ranks the few survivors of each group.
    """
    ordering = [F.col(c) for c in order]
    if bucket is not None:
        part = Window.partitionBy(*group, bucket).orderBy(*ordering)
        df = df.withColumn("_pr", F.row_number().over(part)).filter(F.col("_pr") <= k).drop("_pr")
    w = Window.partitionBy(*group).orderBy(*ordering)
    return (df.withColumn(rank_col, F.row_number().over(w) - 1)
            .filter(F.col(rank_col) < k))


def in_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """``df`` written in ranges of ``key``, whose numbers rise with it in the column ``_range``.

    The ranges are the partitions of Spark's own range partitioning, which
    balances them whatever gaps the keys have.
    """
    ranged = df.repartitionByRange(key).withColumn("_range", F.spark_partition_id())
    return write_table(ranged, new_run_dir(df.sparkSession, "key-ranges"))


def running_totals(ranged: DataFrame, group: list[str], key: str, values: list[str]) -> DataFrame:
    """Cumulative ``sum`` and non-null ``count`` of ``values`` within ``group``.

    ``ranged`` comes from ``in_key_ranges`` by the same ``key``, a unique integer; each output column
    ``cum_<v>`` / ``cnt_<v>`` covers every row of the group with key at most
    the row's own.  Ranges are summed by their own windows, and a small table of
    range sums says what each range starts from.
    """
    upto = (Window.partitionBy(*group, "_range").orderBy(key)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    below = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    kinds = [(f"{kind}_{v}", total(v)) for v in values for kind, total in (("cum", F.sum), ("cnt", F.count))]
    starts = ranged.groupBy(*group, "_range").agg(*[total.alias(name) for name, total in kinds])
    starts = starts.select(*group, "_range", *[F.coalesce(F.sum(name).over(below), F.lit(0)).alias(f"_{name}")
                                              for name, _ in kinds])
    local = ranged.withColumns({name: F.coalesce(total.over(upto), F.lit(0)) for name, total in kinds})
    joined = local.join(starts, [*group, "_range"])
    summed = joined.withColumns({name: F.col(name) + F.col(f"_{name}") for name, _ in kinds})
    return summed.drop("_range", *[f"_{name}" for name, _ in kinds])


def value_ranges(rows: DataFrame, width: int, range_rows: int = RANGE_WIDTH) -> tuple[DataFrame, bool]:
    """Add ``ranges``: per feature, the number of the value range that the row lies in.

    The order of a client's values is cut once, at about every ``range_rows``
    rows, for all sums that follow; a smaller client has one range.  The second
    result says whether any client has several.
    """
    sizes = rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("_n"))
    parts = -(-(sizes.agg(F.max("_n")).first()[0] or 0) // range_rows)
    if parts <= 1:
        return rows.withColumn("ranges", F.array_repeat(F.lit(0), width)), False
    large = join_small(rows, sizes.where(F.col("_n") > range_rows), "client_id", "left_semi")
    shares = [i / parts for i in range(1, parts)]
    cuts = large.groupBy("client_id").agg(F.array(*[
        F.percentile_approx(F.col("features")[j], shares, 10 * parts) for j in range(width)]).alias("_cuts"))

    def number(j):
        return F.size(F.filter(F.col("_cuts")[j], lambda cut: cut < F.col("features")[j]))

    numbers = F.array(*[F.when(F.col("_cuts").isNull(), 0).otherwise(number(j)) for j in range(width)])
    return join_small(rows, cuts, "client_id", "left").withColumn("ranges", numbers).drop("_cuts"), True


def prefix_sums(df: DataFrame, group: list[str], order: str, values: list[str], ranged: bool) -> DataFrame:
    """Running sums of ``values`` in the order of ``order`` (unique) within ``group``.

    Adds ``cum_<v>`` (rows up to this one) and ``tot_<v>`` (the whole group).  Each
    value of the column ``range`` has a window of its own; with ``ranged``, groups may have
    several, which start from the sums of those below them.
    """
    whole = Window.partitionBy(*group, "range")
    upto = whole.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = df.withColumns({f"cum_{v}": F.sum(v).over(upto) for v in values}
                          | {f"tot_{v}": F.sum(v).over(whole) for v in values})
    if not ranged:
        return sums
    below = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = df.groupBy(*group, "range").agg(*[F.sum(v).alias(f"_s_{v}") for v in values])
    per_range = per_range.select(
        *group, "range", *[F.coalesce(F.sum(f"_s_{v}").over(below), F.lit(0)).alias(f"_b_{v}") for v in values],
        *[F.sum(f"_s_{v}").over(Window.partitionBy(*group)).alias(f"_t_{v}") for v in values])
    joined = sums.join(per_range, [*group, "range"])
    return joined.withColumns({f"cum_{v}": F.col(f"cum_{v}") + F.col(f"_b_{v}") for v in values}
                              | {f"tot_{v}": F.col(f"_t_{v}") for v in values}).drop(
        *[f"{kind}{v}" for v in values for kind in ("_b_", "_t_")])
