"""Every row of one table with every row of another, block by block.

Scoring by a kernel, a pool of trees or a table of support rows pairs all rows
with a whole model.  The model is cut into numbered blocks, each row is repeated
once per block, and the two meet in an equi-join on the block's number.  A small
model is broadcast; a large one is shuffled, with the rows of each block dealt
over as many keys as the session has shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedframe.session import is_small

BLOCK_ROWS = 4096


def in_blocks(df: DataFrame, index: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``block``: the range of ``block_rows`` values that the row's ``index`` (from 0) lies in."""
    return df.withColumn("block", F.expr(f"CAST(`{index}` div {block_rows} AS BIGINT)"))


def last_block(blocks: DataFrame) -> int:
    return blocks.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0]


def numbers_to(last: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))


def pair_with_blocks(rows: DataFrame, blocks: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Each row of ``rows`` with each row of ``blocks`` that has the same ``on`` columns.

    ``blocks`` has a column ``block``, numbered from 0, which the result keeps.
    """
    numbered = rows.withColumn("block", F.explode(numbers_to(last_block(blocks))))
    if is_small(blocks):
        return numbered.join(F.broadcast(blocks), [*on, "block"])
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = numbered.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)))
    copies = blocks.withColumn("_salt", F.explode(numbers_to(salts - 1)))
    return dealt.join(copies, [*on, "block", "_salt"]).drop("_salt")


def apply_models(rows: DataFrame, models: DataFrame, on: Sequence[str], run: Callable, schema: str) -> DataFrame:
    """``run(rows, models)`` for each part of ``rows`` and the models with the same ``on`` columns.

    ``rows`` has a column ``part`` that cuts large groups into parts which one task can
    hold; each part gets its own copy of the models.  Arrays that come with a join are
    copied for every row, so a model of many nodes is better handed over once per part.
    """
    key = [*on, "part"]
    copies = models.join(rows.select(*on, F.col("part").alias("part")).distinct(), list(on))
    return rows.groupBy(*key).cogroup(copies.groupBy(*key)).applyInPandas(run, schema)
