"""Federated linear regression trained again without each site, for all sites at once.

A squared-loss step is affine in the model: a site turns g into
g + 2η(Σx·y − Σx·xᵀ·g)/n.  The mean over all sites but one follows from the sum
over all sites and that site's own statistics, so leaving out every site in turn
costs one small product per site and round instead of a training run per site.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedframe.functions.vectors import WIDTH
from fedframe.operators.linear import ETA, gram_statistics
from fedframe.session import new_run_dir, write_table


def _mean_statistics(rows: DataFrame, width: int) -> DataFrame:
    """client_id, n and s: Σx·xᵀ/n row by row, then Σx·y/n."""
    xx = [f"xx{min(j, k)}_{max(j, k)}" for j in range(width) for k in range(width)]
    names = xx + [f"xy{j}" for j in range(width)]
    return gram_statistics(rows, width).select("client_id", "n", F.array(*[F.col(c) / F.col("n") for c in names])
                                               .alias("s"))


def models_without_each(rows: DataFrame, rounds: int, width: int = WIDTH, eta: float = ETA) -> DataFrame:
    """client_id, n_train, all_sites and without: the models trained with and without each client.

    ``rows`` has client_id, features and label.  ``without`` is null for an only client.
    """
    stats = write_table(_mean_statistics(rows, width), new_run_dir(rows.sparkSession, "client-statistics"))
    size = width * width + width
    total = stats.agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("s")[i]) for i in range(size)]).alias("s"))
    n_clients, sums = total.first()

    def train(own: np.ndarray) -> np.ndarray:
        """The model after all rounds for each row of mean statistics."""
        xx, xy = own[:, :width * width].reshape(-1, width, width), own[:, width * width:]
        g = np.zeros((len(own), width))
        for _ in range(rounds):
            g = g + 2 * eta * (xy - np.einsum("mij,mj->mi", xx, g))
        return g

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = np.array(sums, float)
        merged = list(train(whole[None] / n_clients)[0])
        for batch in batches:
            if len(batch):
                without = (list(train((whole - np.stack(batch["s"].to_numpy())) / (n_clients - 1)))
                           if n_clients > 1 else [None] * len(batch))
                yield pd.DataFrame({"client_id": batch["client_id"], "n_train": batch["n"],
                                    "all_sites": [merged] * len(batch), "without": without})

    return stats.mapInPandas(run, "client_id long, n_train long, all_sites array<double>, without array<double>")


def squared_error_of(rows: DataFrame, width: int = WIDTH):
    """A function from a model column to its root mean squared error over all ``rows``.

    The error is a quadratic form in the model, so rows are read once, whatever the
    number of models.  It gives null without rows.
    """
    extended = rows.select(F.concat("features", F.array("label")).alias("features"), F.lit(0.0).alias("label"))
    found = gram_statistics(extended, width + 1, keys=()).first()

    def error(model):
        if not found.n:
            return F.lit(None).cast("double")
        w = [F.col(model)[j] for j in range(width)] + [F.lit(-1.0)]
        total = F.lit(0.0)
        for j in range(width + 1):
            for k in range(j, width + 1):
                total = total + F.lit((1 if j == k else 2) * found[f"xx{j}_{k}"] / found.n) * w[j] * w[k]
        return F.sqrt(F.greatest(total, F.lit(0.0)))

    return lambda model: F.when(F.col(model).isNotNull(), error(model))
