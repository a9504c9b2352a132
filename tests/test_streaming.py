import os

from fedframe.plans import pool_jobs as pj
from fedframe.plans import reference_sql as ref
from fedframe.streaming import jobs as sj
from tests.compare import assert_same


def _split(spark, src, folder, parts=2):
    """Write a table as separate files, to feed a stream in two steps."""
    df = spark.read.parquet(src).orderBy("update_seq" if "update_seq" in spark.read.parquet(src).columns
                                         else "sample_id")
    rows = df.collect()
    half = len(rows) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * half:(i + 1) * half] if i < parts - 1 else rows[i * half:]
        p = f"{folder}/part-{i}"
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _deliver(part, src, name):
    """Move the data files of one staged part into the stream's folder."""
    for f in os.listdir(part):
        if f.endswith(".parquet"):
            os.rename(f"{part}/{f}", f"{src}/{name}-{f}")


def test_fedavg_stream_equals_batch_also_after_restart(spark, sf001, tmp_path):
    src = str(tmp_path / "updates")
    os.makedirs(src)
    parts = _split(spark, f"{sf001}/model_updates.parquet", str(tmp_path / "staged"))
    run = str(tmp_path / "run")
    _deliver(parts[0], src, "a")
    sj.fedavg_stream(spark, sf001, run=run, source=src)
    _deliver(parts[1], src, "b")
    got = sj.fedavg_stream(spark, sf001, run=run, source=src)
    assert_same(got, sf001, ref.FEDAVG, ["model_id", "idx"])
    again = sj.fedavg_stream(spark, sf001, run=run, source=src)
    assert_same(again, sf001, ref.FEDAVG, ["model_id", "idx"])


def test_sample_ingest_stream_equals_batch(spark, sf001, tmp_path):
    src = str(tmp_path / "samples")
    os.makedirs(src)
    parts = _split(spark, f"{sf001}/site_samples.parquet", str(tmp_path / "staged"))
    run = str(tmp_path / "run")
    _deliver(parts[0], src, "a")
    sj.sample_ingest_stream(spark, sf001, run=run, source=src)
    _deliver(parts[1], src, "b")
    got = sj.sample_ingest_stream(spark, sf001, run=run, source=src)
    assert_same(got, sf001, ref.SAMPLE_INGEST_STREAM, ["sample_id"])


def test_ensemble_stream_equals_batch(spark, sf001):
    got = {r.request_id: r for r in sj.ensemble_stream(spark, sf001).collect()}
    forest = {r.request_id: r.prediction for r in pj.pooled_forest_predict(spark, sf001).collect()}
    stump = {r.request_id: r for r in pj.pooled_stump_predict(spark, sf001).collect()}
    assert len(got) == len(stump)
    for rid, r in got.items():
        assert r.forest_prediction == forest.get(rid)
        assert abs(r.stump_score - stump[rid].score) < 1e-9
        assert r.stump_prediction == stump[rid].prediction


def test_ensemble_stream_goes_on_after_a_restart(spark, sf001, tmp_path):
    """Uploads come in two parts that cut one upload of each kind in two."""
    run, sources = str(tmp_path / "run"), {}
    for name in ("tree_uploads", "stump_uploads"):
        sources[name] = str(tmp_path / name)
        os.makedirs(sources[name])
        parts = _split(spark, f"{sf001}/{name}.parquet", str(tmp_path / f"staged-{name}"))
        _deliver(parts[0], sources[name], "a")
        sources[f"{name}-rest"] = parts[1]
    args = dict(run=run, tree_source=sources["tree_uploads"], stump_source=sources["stump_uploads"])
    first = {r.request_id: r.stump_score for r in sj.ensemble_stream(spark, sf001, **args).collect()}
    for name in ("tree_uploads", "stump_uploads"):
        _deliver(sources[f"{name}-rest"], sources[name], "b")
    want = {r.request_id: (r.forest_prediction, r.stump_prediction) for r in sj.ensemble_stream(spark, sf001).collect()}
    for _ in range(2):
        got = {r.request_id: r for r in sj.ensemble_stream(spark, sf001, **args).collect()}
        assert {i: (r.forest_prediction, r.stump_prediction) for i, r in got.items()} == want
    assert any(abs(got[i].stump_score - first[i]) > 1e-6 for i in got)
