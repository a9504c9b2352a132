"""Sharding along a Hilbert curve over several metadata dimensions.

Rows that are close in every dimension get close positions on the curve, so
a run of the curve is a compact box of the metadata space.  Cutting the curve
into runs gives files whose minimum and maximum statistics are narrow in all
dimensions at once, and a filter on any of them skips most files.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedframe.session import read_table

NAME_BYTES = 6
ROWS_PER_STRAND = 100_000
LEAST_STRANDS = 64


def hilbert_rank(cell: tuple[int, ...], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve (Skilling's transposition)."""
    x, last = list(cell), len(cell) - 1
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for d in range(len(x)):
            if x[d] >> bit & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[d]) & low
                x[0] ^= swap
                x[d] ^= swap
    for d in range(last):
        x[d + 1] ^= x[d]
    flips = 0
    for bit in range(1, bits):
        if x[last] >> bit & 1:
            flips ^= (1 << bit) - 1
    rank = 0
    for bit in reversed(range(bits)):
        for value in x:
            rank = rank * 2 + ((value ^ flips) >> bit & 1)
    return rank


def name_position(name: Column) -> Column:
    """A string's first bytes as a number that sorts like the string."""
    digits = F.rpad(F.hex(F.substring(name.cast("binary"), 1, NAME_BYTES)), 2 * NAME_BYTES, "0")
    return F.conv(digits, 16, 10).cast("double")


def curve_position(rows: DataFrame, dimensions: list[Column], bits: int) -> Column:
    """Each row's cell on the curve, after cutting every dimension at its quantiles.

    Nulls sort before all values.  Equal values always share a slice, also
    when one value holds a large part of the rows.
    """
    slices = 1 << bits
    shares = [i / slices for i in range(1, slices)]
    cuts = rows.select([F.percentile_approx(d, shares, 10_000) for d in dimensions]).first()
    cell = F.lit(0)
    for dimension, points in zip(dimensions, cuts):
        step = sum(((dimension > p).cast("int") for p in points or []), F.lit(0))
        cell = cell * slices + F.coalesce(step, F.lit(0))
    ranks = ",".join(str(hilbert_rank(c, bits)) for c in product(range(slices), repeat=len(dimensions)))
    return F.element_at(F.split(F.lit(ranks), ",").cast("array<int>"), cell + 1)


def assign_shards(rows: DataFrame, dimensions: list[Column], order: list[Column], n_shards: int,
                  bits: int = 4) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0).

    The curve is cut into runs whose row counts differ by one at most.
    ``order`` settles the order of rows in one cell of the curve; rows equal in
    it may take either place.  Columns of ``rows`` called ``shard`` or ``slot``
    are replaced.  A table without rows gives one without rows.

    Positions are counted in strands: each cell is split by a hash into so
    many that none is large, strands are counted with partial sums, and only
    the counts are accumulated over the cells.  No task sees a whole cell.
    """
    n = rows.count()
    strands = max(LEAST_STRANDS, -(-n // ROWS_PER_STRAND))
    placed = (rows.drop("shard", "slot")
              .withColumn("_cell", curve_position(rows, dimensions, bits))
              .withColumn("_strand", F.pmod(F.xxhash64(*order), F.lit(strands))))
    counts = placed.groupBy("_cell", "_strand").agg(F.count("*").alias("_n"))
    earlier = (Window.unboundedPreceding, -1)
    cells = counts.groupBy("_cell").agg(F.sum("_n").alias("_n")).select(
        "_cell", F.coalesce(F.sum("_n").over(Window.orderBy("_cell").rowsBetween(*earlier)), F.lit(0))
        .alias("_before_cell"))
    strand_order = Window.partitionBy("_cell").orderBy("_strand").rowsBetween(*earlier)
    starts = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(strand_order), F.lit(0)))
              .join(cells, "_cell")
              .select("_cell", "_strand", (F.col("_before") + F.col("_before_cell")).alias("_start")))
    in_strand = F.row_number().over(Window.partitionBy("_cell", "_strand").orderBy(*order)) - 1
    ranked = (placed.withColumn("_row", in_strand).join(starts, ["_cell", "_strand"])
              .withColumn("_rank", F.col("_start") + F.col("_row"))
              .withColumn("shard", F.expr(f"int(_rank * {n_shards} div {max(n, 1)})")))
    first = F.expr(f"(shard * bigint({n}) + {n_shards - 1}) div {n_shards}")
    return ranked.withColumn("slot", F.col("_rank") - first).drop(
        "_cell", "_strand", "_row", "_start", "_rank")


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write each shard to its own folder, in files of consecutive slots."""
    run = F.floor(F.col("slot") / rows_per_file)
    (assigned.withColumn("_run", run).repartition("shard", "_run").sortWithinPartitions("shard", "slot")
     .drop("_run").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Every document's place in shards laid out by language, source and length.

    A null text has no bytes: its size is the 8 bytes of its id and its
    checksum that of an empty text.
    """
    docs = read_table(spark, data_dir, "documents")
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", (F.octet_length(raw).cast("long") + 8).alias("size"),
                       F.crc32(raw).alias("text_crc32"), "lang", "source")
    dimensions = [name_position(F.col("lang")), name_position(F.col("source")), F.col("size")]
    placed = assign_shards(rows, dimensions, [F.col("doc_id"), F.col("text_crc32")], n_shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
