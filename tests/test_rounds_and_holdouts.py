"""Multi-round training, held-out accuracy and boosting against NumPy."""

import numpy as np
import pytest

from fedframe.functions.vectors import WIDTH
from fedframe.plans import linear_jobs, reference_sql, tree_jobs
from fedframe.streaming import jobs as stream_jobs
from tests import brute
from tests.compare import assert_same

ETA = 0.01


@pytest.fixture(scope="module")
def smallest(data_root):
    return f"{data_root}/sf0.001"


def steps(sites, loss, weighted, rounds=20):
    """Global model after every round; ``sites`` holds (x, y) of each client."""
    g, out = np.zeros(WIDTH), []
    for _ in range(rounds):
        models, sizes = [], []
        for x, y in sites:
            score = x @ g
            c = -2 * (y - score) if loss == "squared" else 1 / (1 + np.exp(-score)) - y
            models.append(g - ETA / len(y) * (c @ x))
            sizes.append(len(y) if weighted else 1)
        g = np.average(models, axis=0, weights=sizes)
        out.append(g)
    return np.array(out)


def labelled(data_dir, loss):
    where = "isfinite(target)" if loss == "squared" else "flag IN (0, 1)"
    return [(x, target if loss == "squared" else flag)
            for _, x, flag, target in brute.clients(data_dir, where).values()]


def by_round(rows):
    return np.array([r.weight for r in sorted(rows, key=lambda r: (r.round, r.feature_index))]).reshape(-1, WIDTH)


@pytest.mark.parametrize("job,loss", [(linear_jobs.fed_linreg_rounds, "squared"),
                                      (linear_jobs.fed_logreg_rounds, "logistic")])
def test_rounds_match_numpy(spark, smallest, job, loss):
    np.testing.assert_allclose(by_round(job(spark, smallest).collect()),
                               steps(labelled(smallest, loss), loss, False), atol=1e-9)


def test_weighted_rounds_match_numpy(spark, smallest):
    rows = linear_jobs.fedavg_weighted_rounds(spark, smallest).collect()
    for model, loss in (("linreg", "squared"), ("logreg", "logistic")):
        own, sites = [r for r in rows if r.model_id == model], labelled(smallest, loss)
        np.testing.assert_allclose(by_round(own), steps(sites, loss, True), atol=1e-9)
        assert {r.total_samples for r in own} == {sum(len(y) for _, y in sites)}


def pooled_stumps(data_dir, where):
    pool = []
    for _, x, flag, _ in brute.clients(data_dir, where).values():
        stumps, failed = brute.adaboost(x, 2 * flag - 1)
        pool += [] if failed else [s[:4] for s in stumps]
    return pool


def pooled_score(pool, x):
    return sum(alpha * np.where(x[:, f] <= t, 1.0, -1.0) for f, t, _, alpha in pool)


def test_held_out_forest_votes_with_every_tree(spark, smallest):
    rows = tree_jobs.fed_forest_holdout(spark, smallest).collect()
    sites = brute.clients(smallest, "flag IN (0, 1) AND sample_id % 5 <> 0")
    held = brute.clients(smallest, "flag IN (0, 1) AND sample_id % 5 = 0")
    labels = {i: f for ids, _, flags, _ in held.values() for i, f in zip(ids, flags)}
    assert {r.sample_id for r in rows} == set(labels)
    assert all(r.votes_pos + r.votes_neg == 5 * len(sites) for r in rows)
    assert all(r.prediction == int(r.votes_pos > r.votes_neg) for r in rows)
    assert all(r.correct == (r.prediction == labels[r.sample_id]) for r in rows)


def test_streamed_centroids_match_the_batch_merge(spark, smallest):
    assert_same(stream_jobs.kmeans_stream(spark, smallest), smallest, reference_sql.CENTROID_AVERAGE,
                ["cluster_id", "feature_index"])
