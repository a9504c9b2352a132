import numpy as np

from fedframe.plans.segment_jobs import customer_segments
from tests import brute
from tests.compare import duck

CUSTOMERS = """SELECT c_custkey, c_nationkey, [any_value(c_acctbal) / 1000, count(*), avg(o_totalprice) / 10000] AS features
FROM read_parquet('{0}/customer.parquet') JOIN read_parquet('{0}/orders.parquet') ON o_custkey = c_custkey
WHERE c_nationkey IS NOT NULL AND isfinite(c_acctbal) AND isfinite(o_totalprice) GROUP BY c_custkey, c_nationkey"""


def _check(spark, folder):
    rows = duck(folder, CUSTOMERS.format(folder))
    order = sorted(rows, key=lambda r: brute.u("kshared", r["c_custkey"]))
    start = np.array([r["features"] for r in order[:4]], dtype=float)
    nations = {}
    for r in rows:
        nations.setdefault(r["c_nationkey"], []).append(r["features"])
    merged = np.mean([brute.kmeans(np.array(x, dtype=float), start, 10)[0] for x in nations.values()], axis=0)
    got = {r.c_custkey: r for r in customer_segments(spark, folder).collect()}
    assert len(got) == len(rows) > 0
    for r in rows:
        distances = ((merged - np.array(r["features"], dtype=float)) ** 2).sum(1)
        found = got[r["c_custkey"]]
        assert found.cluster_id == distances.argmin() and abs(found.sq_distance - distances.min()) < 1e-6


def test_segments_match_brute_force(spark, sf001):
    _check(spark, sf001)


def test_too_few_customers_give_no_rows(spark, tmp_path):
    spark.createDataFrame([(1, 3, 10.0)], "c_custkey long, c_nationkey int, c_acctbal double").write.parquet(
        str(tmp_path / "customer.parquet"))
    spark.createDataFrame([(1, 5.0), (1, None), (None, 2.0)], "o_custkey long, o_totalprice double").write.parquet(
        str(tmp_path / "orders.parquet"))
    assert customer_segments(spark, str(tmp_path)).count() == 0
