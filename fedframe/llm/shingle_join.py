"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from several global orders of all shingles at once.  Two
documents of similarity J begin with the same shingle under one order with
probability J; a key joins the first shingles under ``ORDERS_PER_KEY`` orders,
so only documents that pass all these filters together are compared.  A shared
passage rarely comes first under every order, while a real pair agrees on at
least one of the ``KEYS`` independent keys but for a chance of 3 in 10**8 at
J = 0.75 (less above).  Where many documents of a key are related but not close
enough, a pair must also begin alike under enough of all orders together (a real
pair fails that with a chance of a few in a million), and must differ in no more
bits than two overlapping sets can (a real pair never fails that).  Every candidate
is then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.llm.hashing import constants, mix, shingle_set, signed
from fedframe.llm.linking import linked_groups
from fedframe.session import join_small, new_run_dir, read_table, write_table

ORDERS_PER_KEY = 3
KEYS = 32
ORDERS = constants(ORDERS_PER_KEY * KEYS, 3)
PLACES = constants(ORDERS_PER_KEY, 4)
SHINGLES_AT_ONCE = 4096
SKETCH_DEVIATIONS = 4.8
SKETCH_NUMBERS = ORDERS_PER_KEY * KEYS // 16
PARITY_BITS = 1024


def set_hash(shingles: np.ndarray) -> int:
    """One number that stands for a whole set."""
    return int(signed(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)))[0])


def first_shingles(shingles: np.ndarray) -> np.ndarray:
    """The first shingle of a set under each order."""
    first = np.full(len(ORDERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        places = np.multiply.outer(ORDERS, shingles[at:at + SHINGLES_AT_ONCE])
        np.minimum(first, places.min(axis=1), out=first)
    return first


def order_keys(first: np.ndarray) -> np.ndarray:
    """The keys made of the first shingles under each group of orders."""
    joined = (first.reshape(KEYS, ORDERS_PER_KEY) * PLACES).sum(axis=1, dtype=np.uint64)
    return signed(mix(joined + np.arange(KEYS, dtype=np.uint64)))


def sketch(first: np.ndarray) -> np.ndarray:
    """Four bits of the first shingle under each order, sixteen to a number."""
    bits = (mix(first) & np.uint64(15)).astype(np.uint8)
    return signed((bits[::2] | bits[1::2] << 4).view(np.uint64))


def begin_alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two sketches differ under no more orders than those of a linked pair may."""
    differ = (1 - percent / 100) * 15 / 16
    most = len(ORDERS) * differ + SKETCH_DEVIATIONS * math.sqrt(len(ORDERS) * differ * (1 - differ))
    found = F.lit(0)
    for k in range(len(ORDERS) // 16):
        x = a[k].bitwiseXOR(b[k])
        for step in (1, 2):
            x = x.bitwiseOR(F.shiftrightunsigned(x, step))
        found = found + F.bit_count(x.bitwiseAND(0x1111111111111111))
    return found <= math.floor(most)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` classes of shingles, whether the set holds an odd number of them."""
    counts = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return signed(np.packbits((counts & 1).astype(np.uint8)).view(np.uint64))


def may_overlap(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets can share ``percent`` per cent of their union, by their traits.

    A trait holds the sketch, the parities and the size of a set.  Each shingle that only one set
    has changes one parity, so sets differ in at least as many shingles as parities;
    linked sets of n and m shingles differ in at most (n + m)(100 - percent)/(100 + percent).
    """
    last = SKETCH_NUMBERS + PARITY_BITS // 64
    differ = F.lit(0)
    for k in range(SKETCH_NUMBERS, last):
        differ = differ + F.bit_count(a[k].bitwiseXOR(b[k]))
    return ((F.least(a[last], b[last]) * 100 >= F.greatest(a[last], b[last]) * percent)
            & (differ * (100 + percent) <= (a[last] + b[last]) * (100 - percent)) & begin_alike(a, b, percent))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, keys, traits = [], [], [], []
        for text in batch.column(1).to_pylist():
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            nodes.append(set_hash(shingles) if len(shingles) else None)
            first = first_shingles(shingles)
            keys.append(order_keys(first) if len(shingles) else None)
            traits.append(np.concatenate([sketch(first), parities(shingles), [len(shingles)]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(traits, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "node", "keys", "trait"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_hash(s) for s in sets], pa.int64()),
             pa.array([signed(s) for s in sets], pa.list_(pa.int64()))], names=["node", "shingles"])


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    A document's set holds its distinct runs of five words (of all its words if
    they are fewer), in lower case as far as A-Z.  Documents are linked if their
    sets share ``percent`` per cent of their union; component_id is the smallest
    id that links lead to, the row's own included.  Null and empty texts have an
    empty set and no links.  Rows of equal sets are compared as one, so repeated
    rows and copies cost nothing.  A row without an id has the component of its
    text.  Other columns are left out.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-duplicates")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    rows = write_table(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, node long, keys array<long>, "
                                        "trait array<long>"), f"{run}/signatures")
    nodes = rows.where("node is not null")
    named = nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
                                      F.first("trait").alias("trait"))
    keyed = nodes.select("node", F.explode("keys").alias("key")).distinct()

    def verify(pairs: DataFrame) -> DataFrame:
        """Pairs whose sets overlap enough; sizes are compared before any text is read."""
        sizes = named.select("node", "n")
        a, b = (sizes.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}")) for s in "ab")
        alike = pairs.join(a, "a").join(b, "b").where(
            F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        part = new_run_dir(spark, "near-duplicate-pairs")
        alike = write_table(alike, f"{part}/pairs")
        involved = alike.select(F.col("a").alias("node")).union(alike.select("b")).distinct()
        wanted = named.join(involved, "node", "left_semi").select("doc_id").distinct()
        sets = write_table(join_small(texts, wanted, "doc_id", "left_semi")
                           .mapInArrow(_sets, "node long, shingles array<long>").dropDuplicates(["node"]),
                           f"{part}/sets")
        joined = (alike.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("s_a")), "a")
                  .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("s_b")), "b"))
        both = F.size(F.array_intersect("s_a", "s_b"))
        return joined.where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")

    groups = linked_groups(keyed, verify, named.select("node", "trait"),
                           lambda a, b: may_overlap(a, b, percent))
    placed = named.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (rows.select("doc_id", "n_shingles", "node")
            .join(placed.select("node", "component").join(least, "component"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
