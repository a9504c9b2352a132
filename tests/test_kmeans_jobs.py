import numpy as np
import pytest

from fedframe.plans import kmeans_jobs as kj
from fedframe.plans import reference_sql as ref
from tests import brute
from tests.compare import assert_same

CASES = [
    ("init_centroids", ref.INIT_CENTROIDS, ["client_id", "cluster_id"]),
    ("kmeans_assign", ref.KMEANS_ASSIGN, ["sample_id"]),
    ("kmeans_update", ref.KMEANS_UPDATE, ["client_id", "cluster_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, key):
    assert_same(getattr(kj, name)(spark, sf001), sf001, sql, key)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd, name, sql, key):
    assert_same(getattr(kj, name)(spark, odd), odd, sql, key)


def _starts(x, cid):
    order = sorted(range(len(x)), key=lambda i: (brute.u("kinit", cid, i), i))[:2]
    return x[order].copy()


def test_fit_and_cost_match_brute_force(spark, sf001):
    data = brute.clients(sf001)
    fit = {(r.client_id, r.cluster_id): r for r in kj.kmeans_fit(spark, sf001).collect()}
    cost = {(r.client_id, r.iteration): r.cost for r in kj.kmeans_cost(spark, sf001).collect()}
    for cid, (_, x, _, _) in data.items():
        if len(x) < 2:
            continue
        cents, members, costs = brute.kmeans(x, _starts(x, cid), 10)
        for c in range(2):
            got = fit[(cid, c)]
            assert np.allclose(got.centroid, cents[c], atol=1e-9)
            assert got.n_members == members[c]
        for i, want in enumerate(costs):
            assert abs(cost[(cid, i)] - want) <= 1e-7 * max(1, want)
        series = [cost[(cid, i)] for i in range(11)]
        assert all(b <= a + 1e-9 * a for a, b in zip(series, series[1:]))


def test_federated_average_is_mean_of_clients(spark, sf001):
    data = brute.clients(sf001)
    finals = [brute.kmeans(x, _starts(x, cid), 10)[0] for cid, (_, x, _, _) in data.items()
              if len(x) >= 2]
    want = np.mean(finals, axis=0)
    got = {(r.cluster_id, r.feature_index): r for r in kj.fed_kmeans(spark, sf001).collect()}
    for c in range(2):
        for j in range(8):
            assert abs(got[(c, j)].value - want[c, j]) < 1e-9
            assert got[(c, j)].n_clients == len(finals)


def test_shared_start_matches_brute_force(spark, sf001):
    data = brute.clients(sf001)
    all_rows = sorted((brute.u("kshared", s), s, tuple(x[i]))
                      for _, (sids, x, _, _) in data.items() for i, s in enumerate(sids))
    start = np.array([all_rows[0][2], all_rows[1][2]])
    finals = [brute.kmeans(x, start, 10)[0] for _, (_, x, _, _) in data.items()]
    want = np.mean(finals, axis=0)
    got = {(r.cluster_id, r.feature_index): r.value
           for r in kj.fed_kmeans_shared_start(spark, sf001).collect()}
    for c in range(2):
        for j in range(8):
            assert abs(got[(c, j)] - want[c, j]) < 1e-9
