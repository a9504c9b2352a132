"""Repeatable random numbers that do not depend on partitioning.

``u(purpose, keys…)`` is (H + 0.5) / 2^52, where H is the number written by
the first 13 hex digits of md5('seed|purpose|key…').  It is a pure function
of its keys, so a draw is the same however the rows are partitioned or
retried, and any SQL engine with md5 can reproduce it.
"""

from __future__ import annotations

import sys
from hashlib import md5

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from fedframe.functions.vectors import TWO_PI

SEED = 42
TWO_52 = float(2 ** 52)

# Functions of this module run in Python workers; ship them by value so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _key(k) -> Column:
    if isinstance(k, Column):
        return k.cast("string")
    if isinstance(k, str):
        return F.col(k).cast("string")
    return F.lit(str(k))


def uniform(purpose: str, *keys, seed: int = SEED) -> Column:
    """Seeded uniform in (0, 1) keyed by ``purpose`` and ``keys``.

    String keys name columns; integers and Columns are used as values.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[_key(k) for k in keys])
    h = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_52)


def uniforms(purpose: str, *keys: int, count: int, seed: int = SEED) -> np.ndarray:
    """``uniform`` of ``keys`` and a last key that runs from 0 to ``count`` - 1, for use inside a task."""
    text = "|".join(map(str, (seed, purpose, *keys))).encode() + b"|%d"
    digests = b"".join([md5(text % i, usedforsecurity=False).digest()[:8] for i in range(count)])
    return ((np.frombuffer(digests, ">u8") >> np.uint64(12)).astype(float) + 0.5) / TWO_52


def uniform_weight(*keys, seed: int = SEED, low: float = -0.1, high: float = 0.1) -> Column:
    """Starting weight for the regressions: uniform on (low, high)."""
    return F.lit(high - low) * uniform("init", *keys, seed=seed) + F.lit(low)


def normal_weight(*keys, seed: int = SEED, sigma: float = 0.01) -> Column:
    """Starting weight for the SVMs: normal(0, sigma) by Box–Muller."""
    u1 = uniform("init", *keys, seed=seed)
    u2 = uniform("init2", *keys, seed=seed)
    return F.lit(sigma) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(TWO_PI) * u2)
