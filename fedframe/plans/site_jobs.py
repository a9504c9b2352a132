"""What merging does for each site, how the merged classifier is kept current, and when requests drift away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.functions.vectors import WIDTH, dot, is_clean_vector
from fedframe.operators import linear
from fedframe.operators.contribution import models_without_each, squared_error_of
from fedframe.operators.drift import largest_distances
from fedframe.plans.linear_jobs import train_rounds, weights_after
from fedframe.session import join_small, new_run_dir, read_table, write_table
from fedframe.sources.samples import family_rows, flag_ok, read_samples
from fedframe.sources.store import newest_version, publish

HISTORY = "month date, n_clients long, n_rows long, accuracy double, weights array<double>"


def _held() -> Column:
    return F.pmod("sample_id", F.lit(5)) == 0


def _literal(weights: list[float]) -> Column:
    return F.array(*[F.lit(w).cast("double") for w in weights])


def _right(weights: Column) -> Column:
    """1.0 if the model's class (1 for x·w ≥ 0) is the label, else 0.0; null without a model."""
    score = dot(F.col("features"), weights)
    return F.when(score.isNotNull(), ((score >= 0).cast("double") == F.col("label")).cast("double"))


def local_vs_merged(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """Accuracy of the merged classifier and of each site's own, on the site's held-out rows.

    Both are logistic regressions after as many steps; a site's own is never merged.
    """
    run = new_run_dir(spark, "local_vs_merged")
    rows = family_rows(read_samples(spark, data_dir), "logistic")
    train = write_table(rows.where(~_held()), f"{run}/training_rows")
    merged = weights_after(train_rounds(train, "logistic", rounds, f"{run}/merged"), rounds)
    own = train.groupBy("client_id").agg(F.array_repeat(F.lit(0.0), WIDTH).alias("w0"))
    for number in range(1, rounds + 1):
        own = write_table(linear.local_step(train, "logistic", own.select("client_id", "w0")).select(
            "client_id", F.col("weights").alias("w0"), "n_samples"), f"{run}/own/round={number:03d}")
    tests = join_small(rows.where(_held()), own, "client_id", "left")
    return tests.groupBy("client_id").agg(
        F.coalesce(F.max("n_samples"), F.lit(0)).alias("n_train"), F.count(F.lit(1)).alias("n_heldout"),
        F.avg(_right(F.col("w0"))).alias("own_accuracy"), F.avg(_right(_literal(merged))).alias("merged_accuracy"))


def site_contribution(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """Held-out error of the merged regression with and without each site.

    A site helps when the error rises without it.
    """
    rows = family_rows(read_samples(spark, data_dir), "regression")
    error = squared_error_of(rows.where(_held()))
    return models_without_each(rows.where(~_held()), rounds).select(
        "client_id", "n_train", error("all_sites").alias("rmse_all"), error("without").alias("rmse_without"))


def utc_month(time: str) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000))
    return F.trunc(F.date_from_unix_date(days.cast("int")), "month")


def retrain_by_month(rows: DataFrame, path: str, rounds: int = 5) -> DataFrame:
    """Train the classifier stored under ``path`` on every later month of ``rows``.

    ``rows`` has client_id, features, label and month.  The model is first tested on
    a month's rows, then trained on them and published with all earlier months as the
    next version.  A run that is repeated or resumed starts after the last stored
    month, so stored months never change.  Returns the whole history.
    """
    spark = rows.sparkSession
    stored = newest_version(spark, path)
    history = (spark.read.schema(HISTORY).parquet(f"{stored}/history") if stored
               else spark.createDataFrame([], HISTORY))
    last = history.orderBy(F.desc("month")).first()
    later = rows if last is None else rows.where(F.col("month") > F.lit(last.month))
    if later.isEmpty():
        return history
    later = write_table(later.select("client_id", "features", "label", "month"),
                        new_run_dir(spark, "rows-by-month"), ["month"])
    weights = last.weights if last else None
    for month, in later.select("month").distinct().orderBy("month").collect():
        part = later.where(F.col("month") == F.lit(month))
        accuracy = F.avg(_right(_literal(weights))) if weights else F.lit(None).cast("double")
        tested = part.agg(F.countDistinct("client_id").alias("n_clients"), F.count(F.lit(1)).alias("n_rows"),
                          accuracy.alias("accuracy"))
        trained = train_rounds(part, "logistic", rounds, new_run_dir(spark, "monthly-rounds"), weights)
        weights = weights_after(trained, rounds)
        row = tested.select(F.lit(month).cast("date").alias("month"), "n_clients", "n_rows", "accuracy",
                            _literal(weights).alias("weights"))
        history = publish(spark, path, {"history": history.union(row).coalesce(1)})["history"]
    return history


def monthly_retraining(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Test the merged classifier on each month's arrivals, then train it further on them.

    Rows count for the month in which they arrived.  With ``path``, training
    continues from the model that an earlier run stored there.
    """
    samples = read_samples(spark, data_dir).where(is_clean_vector("features") & flag_ok())
    rows = samples.dropDuplicates(["sample_id"]).select(
        "client_id", "features", F.col("flag").cast("double").alias("label"), utc_month("ingested_at").alias("month"))
    return retrain_by_month(rows, path or new_run_dir(spark, "monthly_retraining"))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and feature, how far scoring requests are from the rows that sites train on.

    0 means the same distribution and 1 no overlap at all.
    """
    clean = is_clean_vector("features")
    trained_on = read_samples(spark, data_dir).where(clean).select("sample_id", "features").dropDuplicates(["sample_id"])
    requests = read_table(spark, data_dir, "score_requests").where(clean).dropDuplicates(["request_id"]).select(
        utc_month("requested_at").alias("month"), "features")
    return largest_distances(trained_on, requests, "month").withColumnRenamed("n_rows", "n_requests")
