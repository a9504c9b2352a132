"""Jobs for the linear families: linear regression, logistic regression
and the linear SVM, trained per site and merged by unweighted mean."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.functions.vectors import WIDTH, dot, is_clean_vector, sigmoid
from fedframe.operators import linear
from fedframe.session import join_small, new_run_dir, read_table, write_table
from fedframe.sources.samples import (assemble_features as _assemble, check_samples,
                                      client_summary as _summary, family_rows, flag_ok,
                                      read_samples, target_ok)

RIDGE = 1.0

# Functions of this module run in Python workers; ship them by value so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FAMILY = {"squared": "regression", "logistic": "logistic", "hinge": "signed"}
_START = {"squared": "uniform", "logistic": "uniform", "hinge": "normal"}


def _clients(samples: DataFrame, family: str) -> DataFrame:
    return family_rows(samples, family).select("client_id").distinct()


def _local_weights(spark: SparkSession, data_dir: str, loss: str) -> DataFrame:
    samples = read_samples(spark, data_dir)
    rows = family_rows(samples, _FAMILY[loss])
    start = linear.start_weights(_clients(samples, _FAMILY[loss]), _START[loss])
    return linear.local_step(rows, loss, start)


def _fed(spark: SparkSession, data_dir: str, loss: str, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    per_client = write_table(_local_weights(spark, data_dir, loss), f"{run}/client_weights")
    return write_table(linear.average_models(per_client), f"{run}/merged_model")


def sample_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every sample row; bad rows are written to a quarantine table."""
    run = new_run_dir(spark, "sample_validation")
    samples = read_samples(spark, data_dir)
    checked = write_table(check_samples(samples), f"{run}/checked")
    bad = checked.filter(F.col("reason").isNotNull()).select("sample_id", "reason")
    write_table(join_small(samples.dropDuplicates(["sample_id"]), bad, "sample_id"), f"{run}/quarantine")
    return checked


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training matrices of all families, written as the samples table."""
    run = new_run_dir(spark, "assemble_features")
    return write_table(_assemble(read_samples(spark, data_dir)), f"{run}/samples")


def client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(read_samples(spark, data_dir))


def fed_linreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """One squared-loss step per site from a seeded start, merged by mean."""
    return _fed(spark, data_dir, "squared", "fed_linreg")


def fed_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log-loss step per site from a seeded start, merged by mean."""
    return _fed(spark, data_dir, "logistic", "fed_logreg")


def fed_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hinge subgradient step per site from a seeded start, merged by mean."""
    return _fed(spark, data_dir, "hinge", "fed_linear_svm")


def linreg_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.weights_long(_local_weights(spark, data_dir, "squared"))


def logreg_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.weights_long(_local_weights(spark, data_dir, "logistic"))


def svm_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.weights_long(_local_weights(spark, data_dir, "hinge"))


def init_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded starting weights of every client for every family."""
    samples = read_samples(spark, data_dir)
    clients = (samples.filter(is_clean_vector("features")).select("client_id").distinct())
    support = read_table(spark, data_dir, "kernel_support")
    return linear.init_weights_long(clients, support)


def _scored_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = read_samples(spark, data_dir)
    rows = (samples.filter(is_clean_vector("features"))
            .select("sample_id", "client_id", "features", "target", "flag")
            .dropDuplicates(["sample_id"]))
    start = linear.start_weights(rows.select("client_id").distinct(), "uniform")
    joined = join_small(rows, start, "client_id")
    return joined.withColumn("score", dot("features", "w0"))


def linear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, residual and margin of each clean row under its site's start."""
    s = _scored_clean_rows(spark, data_dir)
    return s.select("sample_id", "client_id", "score",
                    F.when(target_ok(), F.col("target") - F.col("score")).alias("residual"),
                    F.when(flag_ok(), (F.lit(2.0) * F.col("flag") - 1.0) * F.col("score"))
                    .alias("margin"))


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored_clean_rows(spark, data_dir)
    return s.select("sample_id", "client_id", sigmoid(F.col("score")).alias("probability"))


def train_rounds(rows: DataFrame, loss: str, rounds: int, run: str, start: list[float] | None = None,
                 width: int = WIDTH, eta: float = linear.ETA) -> DataFrame:
    """Federated training of one model over ``rounds`` (round, feature_index, weight).

    ``rows`` has client_id, features and label.  Each round every client steps
    from the current global model (``start``, or zeros), and the global model
    becomes the unweighted mean; it is written under ``run`` after every round.
    The model is ``width`` numbers, so each round's model is read back and
    inlined into the next round's expressions.
    """
    if loss == "squared":
        data = write_table(linear.gram_statistics(rows, width), f"{run}/client_statistics")
    else:
        data = write_table(rows.select("client_id", "features", "label"), f"{run}/training_rows")
    g = start or [0.0] * width
    for r in range(1, rounds + 1):
        lits = [F.lit(v) for v in g]
        if loss == "squared":
            new = linear.squared_step_from_stats(data, lits, eta, width)
            per_client = data.select(*[c.alias(f"w{j}") for j, c in enumerate(new)])
        else:
            sums = linear.gradient_sums(data, loss, lits, width)
            new = linear.apply_gradient(loss, lits, eta, width)
            per_client = sums.select(*[c.alias(f"w{j}") for j, c in enumerate(new)])
        merged = per_client.agg(F.array(*[F.avg(f"w{j}") for j in range(width)]).alias("g"))
        model = write_table(
            merged.select(F.lit(r).alias("round"),
                          F.posexplode("g").alias("feature_index", "weight"))
            .select("round", F.col("feature_index").cast("int"), "weight"),
            f"{run}/global_model/round={r:03d}")
        got = sorted(model.collect(), key=lambda row: row.feature_index)
        g = [row.weight for row in got]
    return rows.sparkSession.read.schema("feature_index int, weight double").parquet(
        f"{run}/global_model").select(F.col("round").cast("int"), "feature_index", "weight")


def weights_after(models: DataFrame, number: int) -> list[float]:
    """The global model that ``train_rounds`` reached after one round."""
    return [r.weight for r in models.where(F.col("round") == number).orderBy("feature_index").collect()]


def _rounds(spark: SparkSession, data_dir: str, loss: str, rounds: int, job: str) -> DataFrame:
    rows = family_rows(read_samples(spark, data_dir), _FAMILY[loss])
    return train_rounds(rows, loss, rounds, new_run_dir(spark, job))


def fed_linreg_rounds(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    return _rounds(spark, data_dir, "squared", rounds, "fed_linreg_rounds")


def fed_logreg_rounds(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    return _rounds(spark, data_dir, "logistic", rounds, "fed_logreg_rounds")


def _weighted_rounds(spark: SparkSession, data_dir: str, loss: str, model_id: str, rounds: int, run: str,
                     width: int = WIDTH, eta: float = linear.ETA) -> DataFrame:
    """Rounds from a zero model whose merge weighs each site's model by its rows."""
    rows = family_rows(read_samples(spark, data_dir), _FAMILY[loss])
    rows = write_table(rows.select("client_id", "features", "label"), f"{run}/{model_id}/training_rows")
    start, models = [0.0] * width, []
    for number in range(1, rounds + 1):
        folder = f"{run}/{model_id}/round={number:03d}"
        weights = [F.lit(v) for v in start]
        new = F.array(*linear.apply_gradient(loss, weights, eta, width))
        clients = write_table(linear.gradient_sums(rows, loss, weights, width).select(
            "client_id", "n", new.alias("weights")), f"{folder}/client_weights")
        means = [F.sum(F.col("weights")[j] * F.col("n")) / F.sum("n") for j in range(width)]
        merged = clients.agg(F.array(*means).alias("weights"), F.sum("n").alias("total_samples"))
        merged = write_table(merged.where("total_samples > 0"), f"{folder}/merged_model")
        found = merged.first()
        if found is None:
            return merged.select(F.lit(model_id).alias("model_id"), F.lit(0).alias("round"), F.lit(0).alias(
                "feature_index"), F.lit(0.0).alias("weight"), "total_samples")
        start = found.weights
        models.append(merged.select(F.lit(model_id).alias("model_id"), F.lit(number).alias("round"),
                                    F.posexplode("weights").alias("feature_index", "weight"), "total_samples"))
    return reduce(DataFrame.union, models)


def fedavg_weighted_rounds(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """Linear and logistic regression over rounds in which a site counts by its number of rows."""
    run = new_run_dir(spark, "fedavg_weighted_rounds")
    return _weighted_rounds(spark, data_dir, "squared", "linreg", rounds, run).union(
        _weighted_rounds(spark, data_dir, "logistic", "logreg", rounds, run))


def _solve_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every site's ridge solution, with an intercept as its last number."""
    width = WIDTH + 1
    for batch in batches:
        xx = np.zeros((len(batch), width, width))
        for j in range(width):
            for k in range(j, width):
                xx[:, j, k] = xx[:, k, j] = batch[f"xx{j}_{k}"]
        xy = batch[[f"xy{j}" for j in range(width)]].to_numpy()
        solved = np.linalg.solve(xx + RIDGE * np.eye(width), xy[:, :, None])[:, :, 0]
        yield pd.DataFrame({"client_id": batch["client_id"], "n": batch["n"], "weights": list(solved)})


def _least_squares(rows: DataFrame, run: str) -> list[float]:
    """Least squares with an intercept: each site solves its own, and a site's model counts by its rows."""
    with_bias = rows.withColumn("features", F.concat("features", F.array(F.lit(1.0))))
    models = write_table(linear.gram_statistics(with_bias, WIDTH + 1).mapInPandas(
        _solve_each, "client_id long, n long, weights array<double>"), f"{run}/client_models")
    means = [F.sum(F.col("weights")[j] * F.col("n")) / F.sum("n") for j in range(WIDTH + 1)]
    return write_table(models.agg(F.array(*means).alias("weights")), f"{run}/merged_model").first().weights


def _holdout_split(rows: DataFrame):
    held = F.pmod(F.col("sample_id"), F.lit(5)) == 0
    return rows.filter(~held), rows.filter(held)


def fed_regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Federated least squares trained on 4/5 of rows, predicting the rest."""
    rows = family_rows(read_samples(spark, data_dir), "regression")
    train, test = _holdout_split(rows)
    w = _least_squares(train, new_run_dir(spark, "fed_regression_holdout"))
    pred = dot("features", F.array(*[F.lit(v) for v in w[:WIDTH]])) + F.lit(w[WIDTH])
    return test.select("sample_id", pred.alias("prediction"))


def fed_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear classifier fit by federated least squares on signed labels."""
    rows = family_rows(read_samples(spark, data_dir), "signed")
    train, test = _holdout_split(rows)
    w = _least_squares(train, new_run_dir(spark, "fed_classifier_holdout"))
    score = dot("features", F.array(*[F.lit(v) for v in w[:WIDTH]])) + F.lit(w[WIDTH])
    return test.select("sample_id", F.when(score >= 0, 1).otherwise(0).cast("int").alias("prediction"))
