"""What merging does for sites, monthly retraining, drift and feature importance, against NumPy."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from fedframe.operators.drift import largest_distances
from fedframe.plans import site_jobs
from fedframe.session import new_run_dir
from tests import brute
from tests.compare import duck

ETA, ROUNDS = 0.01, 20


@pytest.fixture(scope="module")
def smallest(data_root):
    return f"{data_root}/sf0.001"


def logistic_step(g, x, y):
    return g - ETA / len(y) * ((1 / (1 + np.exp(-x @ g)) - y) @ x)


def squared_model(sites):
    g = np.zeros(8)
    for _ in range(ROUNDS):
        g = np.mean([g + 2 * ETA / len(y) * ((y - x @ g) @ x) for x, y in sites], axis=0)
    return g


def accuracy(g, x, y):
    return np.mean((x @ g >= 0) == (y > 0))


def test_own_and_merged_models(spark, smallest):
    train = brute.clients(smallest, "flag IN (0, 1) AND sample_id % 5 <> 0")
    held = brute.clients(smallest, "flag IN (0, 1) AND sample_id % 5 = 0")
    merged = np.zeros(8)
    for _ in range(ROUNDS):
        merged = np.mean([logistic_step(merged, x, y) for _, x, y, _ in train.values()], axis=0)
    got = {r.client_id: r for r in site_jobs.local_vs_merged(spark, smallest).collect()}
    assert set(got) == set(held)
    for client, (_, x, y, _) in held.items():
        row = got[client]
        assert row.n_heldout == len(y) and row.merged_accuracy == pytest.approx(accuracy(merged, x, y))
        if client not in train:
            assert row.n_train == 0 and row.own_accuracy is None
            continue
        own = np.zeros(8)
        for _ in range(ROUNDS):
            own = logistic_step(own, *train[client][1:3])
        assert row.n_train == len(train[client][0]) and row.own_accuracy == pytest.approx(accuracy(own, x, y))


def test_error_without_each_site(spark, smallest):
    train = {c: (x, t) for c, (_, x, _, t) in brute.clients(smallest, "isfinite(target) AND sample_id % 5 <> 0").items()}
    held = brute.clients(smallest, "isfinite(target) AND sample_id % 5 = 0").values()
    x, y = np.concatenate([h[1] for h in held]), np.concatenate([h[3] for h in held])
    error = lambda g: np.sqrt(np.mean((y - x @ g) ** 2))
    got = {r.client_id: r for r in site_jobs.site_contribution(spark, smallest).collect()}
    assert {c: r.n_train for c, r in got.items()} == {c: len(t) for c, (_, t) in train.items()}
    for client, row in got.items():
        assert row.rmse_all == pytest.approx(error(squared_model(train.values())))
        assert row.rmse_without == pytest.approx(error(squared_model([s for c, s in train.items() if c != client])))


def one_site(spark, folder, sample_ids):
    rows = [(i, 1, [float(i + j) for j in range(8)], 1.0, 1) for i in sample_ids]
    spark.createDataFrame(rows, "sample_id long, client_id long, features array<double>, target double, flag int"
                          ).write.parquet(f"{folder}/site_samples.parquet")
    return folder


def test_an_only_site_has_no_error_without_it(spark, tmp_path):
    row, = site_jobs.site_contribution(spark, one_site(spark, tmp_path / "both", [1, 5])).collect()
    assert row.rmse_without is None and row.rmse_all > 0
    row, = site_jobs.site_contribution(spark, one_site(spark, tmp_path / "none-held-out", [1, 2])).collect()
    assert row.rmse_without is None and row.rmse_all is None
    assert not site_jobs.site_contribution(spark, one_site(spark, tmp_path / "held-out", [5])).collect()


def test_each_month_is_tested_before_it_is_learned(spark, smallest):
    rows = duck(smallest, f"SELECT DISTINCT ON (sample_id) client_id, features, flag, "
                          f"date_trunc('month', ingested_at)::DATE AS month FROM site_samples "
                          f"WHERE {brute.CLEAN} AND flag IN (0, 1)")
    got = site_jobs.monthly_retraining(spark, smallest).orderBy("month").collect()
    assert [r.month for r in got] == sorted({r["month"] for r in rows})
    g = np.zeros(8)
    for number, row in enumerate(got):
        own = [r for r in rows if r["month"] == row.month]
        sites = {}
        for r in own:
            sites.setdefault(r["client_id"], []).append(r)
        sites = [(np.array([r["features"] for r in s]), np.array([r["flag"] for r in s])) for s in sites.values()]
        assert (row.n_clients, row.n_rows) == (len(sites), len(own))
        right = sum(((x @ g >= 0) == (y > 0)).sum() for x, y in sites) / len(own)
        assert row.accuracy is None if number == 0 else row.accuracy == pytest.approx(right)
        for _ in range(5):
            g = np.mean([logistic_step(g, x, y) for x, y in sites], axis=0)
        np.testing.assert_allclose(row.weights, g, atol=1e-9)


def test_retraining_continues_from_the_stored_model(spark):
    rows = spark.range(60).select(
        (F.col("id") % 3).alias("client_id"), F.array(*[F.sin(F.col("id") * (j + 1)) for j in range(8)]).alias("features"),
        (F.col("id") % 2).cast("double").alias("label"), F.expr("date_add(date'2026-01-01', int(id div 20) * 31)")
        .alias("full")).withColumn("month", F.trunc("full", "month")).drop("full")
    at_once, by_part = new_run_dir(spark, "at-once"), new_run_dir(spark, "by-part")
    want = site_jobs.retrain_by_month(rows, at_once).orderBy("month").collect()
    first = site_jobs.retrain_by_month(rows.where("month < '2026-03-01'"), by_part).orderBy("month").collect()
    assert first == want[:2]
    assert site_jobs.retrain_by_month(rows, by_part).orderBy("month").collect() == want
    assert site_jobs.retrain_by_month(rows, by_part).orderBy("month").collect() == want


def test_request_drift_is_the_largest_gap_of_shares(spark, smallest):
    sample = np.array([r["features"] for r in duck(
        smallest, f"SELECT DISTINCT ON (sample_id) features FROM site_samples WHERE {brute.CLEAN}")])
    months = {}
    for r in duck(smallest, f"SELECT DISTINCT ON (request_id) features, date_trunc('month', requested_at)::DATE AS month "
                            f"FROM score_requests WHERE {brute.CLEAN}"):
        months.setdefault(r["month"], []).append(r["features"])
    got = {(r.month, r.feature_index): r for r in site_jobs.request_drift(spark, smallest).collect()}
    assert len(got) == 8 * len(months)
    for month, features in months.items():
        for f, own in enumerate(np.array(features).T):
            at = np.concatenate([own, sample[:, f]])
            share = lambda values: np.searchsorted(np.sort(values), at, side="right") / len(values)
            row = got[month, f]
            assert row.n_requests == len(own)
            assert row.distance == pytest.approx(np.abs(share(own) - share(sample[:, f])).max())


def test_drift_of_equal_disjoint_and_missing_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "month date, features array<double>")
    january, march = datetime.date(2026, 1, 1), datetime.date(2026, 3, 1)
    rows = table([(january, [0.0, 1.0]), (january, [-0.0, 2.0]), (march, [0.0, 9.0])])
    reference = table([(None, [-0.0, 1.0]), (None, [0.0, 2.0])]).select("features")
    got = {(r.month, r.feature_index): r.distance for r in largest_distances(reference, rows, "month").collect()}
    assert got == {(january, 0): 0.0, (january, 1): 0.0, (march, 0): 0.0, (march, 1): 1.0}
    assert not largest_distances(reference, rows.limit(0), "month").collect()
    assert not largest_distances(reference.limit(0), rows, "month").collect()


def test_no_samples_give_no_rows(spark, tmp_path):
    columns = "sample_id long, client_id long, features array<double>, target double, flag int, ingested_at timestamp"
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/site_samples.parquet")
    for job in (site_jobs.local_vs_merged, site_jobs.site_contribution, site_jobs.monthly_retraining):
        assert not job(spark, str(tmp_path)).collect()
