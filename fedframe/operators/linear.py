"""Linear models trained per client: one gradient step, rounds, scoring.

Every client's step is one grouped aggregation over all clients at once.
Squared loss is linear in the weights, so its gradient is computed from
per-client sufficient statistics (Σx·y and Σx·xᵀ): a pure partial
aggregation that needs no join of rows to weights and is immune to a hot
client.  Logistic and hinge losses are not, so their rows are joined to
the clients' starting weights (broadcast when the client table is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedframe.functions.seeded import normal_weight, uniform_weight
from fedframe.functions.vectors import WIDTH, dot, sigmoid
from fedframe.operators.blocks import in_blocks, pair_with_blocks
from fedframe.session import join_small

ETA = 0.01
LOSSES = ("squared", "logistic", "hinge")


def start_weights(clients: DataFrame, kind: str, width: int = WIDTH, seed: int = 42) -> DataFrame:
    """Seeded starting weights per client: 'uniform' (±0.1) or 'normal' (σ 0.01)."""
    gen = uniform_weight if kind == "uniform" else normal_weight
    return clients.select(
        "client_id", F.array(*[gen("client_id", j, seed=seed) for j in range(width)]).alias("w0"))


def init_weights_long(clients: DataFrame, support: DataFrame, width: int = WIDTH,
                      seed: int = 42) -> DataFrame:
    """Starting weights in long form for all four families."""
    idx = clients.select("client_id", F.explode(F.sequence(F.lit(0).cast("long"),
                                                            F.lit(width - 1).cast("long")))
                         .alias("idx"))
    parts = []
    for model_id, gen in (("linreg", uniform_weight), ("logreg", uniform_weight),
                          ("lsvm", normal_weight)):
        parts.append(idx.select("client_id", F.lit(model_id).alias("model_id"), "idx",
                                gen("client_id", "idx", seed=seed).alias("weight")))
    kernel_idx = pair_with_blocks(clients, in_blocks(support.select(F.col("support_idx").alias("idx")), "idx"))
    parts.append(kernel_idx.select("client_id", F.lit("kernel_svm").alias("model_id"), "idx",
                                   normal_weight("client_id", "idx", seed=seed).alias("weight")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gram_statistics(rows: DataFrame, width: int = WIDTH, keys=("client_id",)) -> DataFrame:
    """Per-group n, Σx·y (``xy{j}``) and Σx·xᵀ (``xx{j}_{k}``, j ≤ k)."""
    x = [F.col("features")[j] for j in range(width)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[j] * F.col("label")).alias(f"xy{j}") for j in range(width)]
    aggs += [F.sum(x[j] * x[k]).alias(f"xx{j}_{k}") for j in range(width) for k in range(j, width)]
    return rows.groupBy(*keys).agg(*aggs)


def _xx(j: int, k: int) -> F.Column:
    return F.col(f"xx{min(j, k)}_{max(j, k)}")


def squared_step_from_stats(stats: DataFrame, w0: list[F.Column], eta: float = ETA,
                            width: int = WIDTH) -> list[F.Column]:
    """Weights after one squared-loss step, as columns over a statistics row.

    Σ −2x(y − x·w0) = −2(Σxy − (Σxxᵀ)w0), divided by n.
    """
    out = []
    for j in range(width):
        xxw = _xx(j, 0) * w0[0]
        for k in range(1, width):
            xxw = xxw + _xx(j, k) * w0[k]
        grad = F.lit(-2.0) * (F.col(f"xy{j}") - xxw)
        out.append(w0[j] - F.lit(eta) / F.col("n") * grad)
    return out


def loss_coefficient(loss: str, score: F.Column, label: F.Column) -> F.Column:
    """c such that the step is w ← w0 − η·Σ c·x (divided by n except for hinge)."""
    if loss == "squared":
        return F.lit(-2.0) * (label - score)
    if loss == "logistic":
        return sigmoid(score) - label
    if loss == "hinge":
        return F.when(label * score < F.lit(1.0), -label).otherwise(F.lit(0.0))
    raise ValueError(f"unknown loss {loss!r}")


def gradient_sums(rows: DataFrame, loss: str, w: list[F.Column], width: int = WIDTH,
                  keys=("client_id",)) -> DataFrame:
    """Per-group n and Σ c·x[j] (``g{j}``) for weights given as columns."""
    score = dot(F.col("features"), F.array(*w), width)
    coef = loss_coefficient(loss, score, F.col("label"))
    scored = rows.select(*keys, "features", coef.alias("_c"))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col("_c") * F.col("features")[j]).alias(f"g{j}") for j in range(width)]
    return scored.groupBy(*keys).agg(*aggs)


def apply_gradient(loss: str, w0: list[F.Column], eta: float = ETA, width: int = WIDTH):
    """New weight columns from ``g{j}`` and ``n`` columns."""
    scale = F.lit(eta) if loss == "hinge" else F.lit(eta) / F.col("n")
    return [w0[j] - scale * F.col(f"g{j}") for j in range(width)]


def local_step(rows: DataFrame, loss: str, start: DataFrame, eta: float = ETA,
               width: int = WIDTH) -> DataFrame:
    """One gradient step per client from per-client starting weights.

    ``rows``: client_id, features, label.  ``start``: client_id, w0.
    Returns client_id, weights (array<double>), n_samples.
    """
    if loss == "squared":
        stats = gram_statistics(rows, width)
        both = stats.join(start, "client_id")
        w0 = [F.col("w0")[j] for j in range(width)]
        new = squared_step_from_stats(both, w0, eta, width)
        return both.select("client_id", F.array(*new).alias("weights"),
                           F.col("n").alias("n_samples"))
    joined = join_small(rows, start, "client_id")
    sums = gradient_sums(joined.withColumnRenamed("w0", "_w0"), loss,
                         [F.col("_w0")[j] for j in range(width)], width,
                         keys=("client_id", "_w0"))
    new = apply_gradient(loss, [F.col("_w0")[j] for j in range(width)], eta, width)
    return sums.select("client_id", F.array(*new).alias("weights"), F.col("n").alias("n_samples"))


def weights_long(per_client: DataFrame, width: int = WIDTH) -> DataFrame:
    """client_id, feature_index, weight, n_samples from the array form."""
    return per_client.select("client_id", F.posexplode("weights").alias("feature_index", "weight"),
                             "n_samples").withColumn("feature_index",
                                                     F.col("feature_index").cast("int"))


def average_models(per_client: DataFrame, width: int = WIDTH) -> DataFrame:
    """Unweighted element-wise mean of client weight arrays.

    Returns feature_index, weight, n_clients.
    """
    aggs = [F.avg(F.col("weights")[j]).alias(f"m{j}") for j in range(width)]
    merged = per_client.agg(F.count(F.lit(1)).alias("n_clients"), *aggs)
    return merged.select(
        F.posexplode(F.array(*[F.col(f"m{j}") for j in range(width)])).alias("feature_index", "weight"),
        "n_clients").withColumn("feature_index", F.col("feature_index").cast("int")).filter(
        F.col("n_clients") > 0)


def score_rows(rows: DataFrame, weights_col: str = "w0", width: int = WIDTH) -> DataFrame:
    """score = x·w for rows carrying their client's weights."""
    return rows.withColumn("score", dot(F.col("features"), F.col(weights_col), width))
