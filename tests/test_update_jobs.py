import pytest
from pyspark.sql import functions as F

from fedframe.operators.ranking import in_key_ranges, running_totals
from fedframe.plans import reference_sql as ref
from fedframe.plans import update_jobs as uj
from tests.compare import assert_same, duck

CASES = [
    ("validate_updates", ref.VALIDATE_UPDATES, ["update_seq"]),
    ("fedavg", ref.FEDAVG, ["model_id", "idx"]),
    ("fedavg_weighted", ref.FEDAVG_WEIGHTED, ["model_id", "idx"]),
    ("centroid_average", ref.CENTROID_AVERAGE, ["cluster_id", "feature_index"]),
    ("updates_long", ref.UPDATES_LONG, ["update_seq", "idx"]),
    ("fedavg_running", ref.FEDAVG_RUNNING, ["update_seq"]),
    ("latest_client_models", ref.LATEST_CLIENT_MODELS, ["client_id", "model_id"]),
    ("score_linear_model", ref.SCORE_LINEAR_MODEL, ["request_id"]),
    ("score_kmeans", ref.SCORE_KMEANS, ["request_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, key):
    assert_same(getattr(uj, name)(spark, sf001), sf001, sql, key)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd, name, sql, key):
    assert_same(getattr(uj, name)(spark, odd), odd, sql, key)


def test_distinct_contributors_close_to_exact(spark, sf001):
    got = {r.model_id: r.n_clients for r in uj.approx_distinct_contributors(spark, sf001).collect()}
    want = {r["model_id"]: r["n"] for r in duck(
        sf001, f"WITH {ref.UPDATES} SELECT model_id, count(DISTINCT client_id) AS n FROM acc GROUP BY 1")}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_running_sums_over_sparse_keys_use_even_ranges(spark):
    keys = [10 ** 17 + 7 ** 3 * k * k for k in range(500)]
    rows = spark.createDataFrame([("a", k, float(i)) for i, k in enumerate(keys)], "g string, k long, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranged = in_key_ranges(rows, "k")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in ranged.groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 100
    got = {r.k: r.cum_v for r in running_totals(ranged, ["g"], "k", ["v"]).collect()}
    assert got == {k: i * (i + 1) / 2 for i, k in enumerate(keys)}


@pytest.mark.parametrize("job,family", [
    (uj.score_linear_model, "logreg"), (uj.score_kmeans, "kmeans")
    ])
def test_models_of_another_length_are_not_cut(spark, sf001, tmp_path, job, family):
    for name in ("site_samples", "kernel_support", "score_requests"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    one_more = {"weights": F.concat("weights", F.array(F.lit(0.5))), "declared_len": F.col("declared_len") + 1}
    updates = spark.read.parquet(f"{sf001}/model_updates.parquet").where("declared_len < 1000")
    updates.withColumns(one_more).write.parquet(f"{tmp_path}/model_updates.parquet")
    with pytest.raises(ValueError, match=f"merged (linreg|{family}) model has"):
        job(spark, str(tmp_path))
