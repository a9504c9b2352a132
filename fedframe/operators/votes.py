"""Votes of many trees for many rows, found for thousands of rows at a time.

A set of rows is a bit string with one bit for each row.  The rows that a tree
predicts +1 for are found from its leaves up: those of the left child that pass a
node's test, and those of the right child that do not.  That takes three operations
on bit strings for each node, instead of a walk through the tree for each row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a set, and trees whose nodes are worked on together; both fit a core's cache.
SET_ROWS = 2048
TOGETHER = 16
COLUMNS = ["node_id", "feature_index", "threshold", "prediction"]

# Functions of this module run in Python workers; ship them by value so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def packed_trees(nodes: DataFrame, tree_key: list[str]) -> DataFrame:
    """One row per tree of a node table, with an array for each of ``COLUMNS``."""
    trees = nodes.groupBy(*tree_key).agg(F.collect_list(F.struct(*COLUMNS)).alias("_nodes"))
    return trees.select(*tree_key, *[F.col(f"_nodes.{c}").alias(c) for c in COLUMNS])


def first_sets(x: np.ndarray) -> np.ndarray:
    """For every feature in turn, the sets of the 0, 1, 2, ... rows of ``x`` with its least values."""
    n, width = x.shape
    sets = np.zeros((width, n + 1, -(-n // 64)), np.uint64)
    for f in range(width):
        rows = np.argsort(x[:, f], kind="stable")
        sets[f, np.arange(1, n + 1), rows >> 6] = np.uint64(1) << (rows & 63).astype(np.uint64)
        np.bitwise_or.accumulate(sets[f], axis=0, out=sets[f])
    return sets.reshape(-1, sets.shape[2])


def _levels(tree: np.ndarray, depth: np.ndarray, is_split: np.ndarray, positive: np.ndarray) -> Iterator[tuple]:
    """The levels of each group of trees from the deepest up to the roots, which come as a level of their own.

    The nodes stand by group, depth, tree and number, so the children of a level's
    split nodes make up the next level, in pairs.  Each level says which split nodes it has, and
    where the level below keeps the sets of their left and right children.  There, places 0 and 1
    are the sets of no and of all rows, which leaves have.
    """
    n_before = np.cumsum(is_split) - is_split
    starts = np.flatnonzero(np.diff(depth, prepend=-1) | np.diff(tree // TOGETHER, prepend=-1))
    for start, stop in reversed(list(zip(starts, np.append(starts[1:], len(depth))))):
        place = np.where(is_split[start:stop], n_before[start:stop] - n_before[start] + 2, positive[start:stop])
        if depth[start]:
            n_above = (stop - start) // 2
            yield slice(n_before[start] - n_above, n_before[start]), place[0::2], place[1::2]
        else:
            yield None, place, None


def positive_votes(trees: pd.DataFrame, x: np.ndarray) -> np.ndarray:
    """How many of ``trees`` (see ``packed_trees``) predict +1 for each row of ``x``; the others predict −1."""
    votes = np.zeros(len(x), np.int64)
    if not len(trees) or not len(x):
        return votes
    tree = np.repeat(np.arange(len(trees)), [len(ids) for ids in trees["node_id"]])
    node_id, feature, threshold, prediction = (np.concatenate(trees[c].to_numpy()) for c in COLUMNS)
    depth = np.frexp(node_id.astype(float))[1] - 1
    order = np.lexsort((node_id, tree, depth, tree // TOGETHER))
    is_split = feature[order] >= 0
    levels = list(_levels(tree[order], depth[order], is_split, prediction[order] > 0))
    feature, threshold = feature[order][is_split], threshold[order][is_split]
    tests = [np.flatnonzero(feature == f) for f in range(x.shape[1])]
    tests = [splits[np.argsort(threshold[splits])] for splits in tests]
    cuts = [threshold[splits] for splits in tests]
    passing = np.zeros(len(feature), np.intp)
    most = max((len(left) for splits, left, _ in levels if splits), default=0)
    for start in range(0, len(x), SET_ROWS):
        part = x[start:start + SET_ROWS]
        sets = first_sets(part)
        for f, splits in enumerate(tests):
            reached = np.bincount(np.searchsorted(cuts[f], part[:, f]), minlength=len(splits) + 1)
            passing[splits] = np.cumsum(reached)[:-1] + f * (len(part) + 1)
        below, level = np.zeros((2, most + 2, sets.shape[1]), np.uint64)
        below[1] = level[1] = ~np.uint64(0)
        passed, other = np.empty((2, most, sets.shape[1]), np.uint64)
        for splits, left, right in levels:
            if splits is None:
                bits = np.unpackbits(below[left].view(np.uint8), axis=1, bitorder="little")[:, :len(part)]
                votes[start:start + SET_ROWS] += bits.sum(axis=0, dtype=np.uint8)
                continue
            n = len(left)
            chosen = level[2:n + 2]
            np.take(below, left, axis=0, out=chosen, mode="clip")
            np.take(below, right, axis=0, out=other[:n], mode="clip")
            np.take(sets, passing[splits], axis=0, out=passed[:n], mode="clip")
            chosen ^= other[:n]
            chosen &= passed[:n]
            chosen ^= other[:n]
            below, level = level, below
    return votes
