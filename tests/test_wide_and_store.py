import numpy as np
import pytest

from fedframe.operators import merge
from fedframe.plans import reference_sql as ref
from fedframe.plans import store_jobs as stores
from fedframe.plans import update_jobs as uj
from fedframe.plans import wide_jobs as wj
from fedframe.sources import wide
from fedframe.sources.updates import accepted
from fedframe.sources.uploads import accepted_forests, accepted_stumps, stump_rows, tree_nodes
from tests import brute
from tests.compare import assert_same, duck


def test_load_matches_reference_sql(spark, sf001):
    assert_same(wj.load_labeled_csv(spark, sf001), sf001, ref.LOAD_LABELED_CSV, ["record_code"])


def test_shuffle_matches_reference_sql(spark, sf001):
    assert_same(wj.shuffle_rows(spark, sf001), sf001, ref.SHUFFLE_ROWS, ["client_id", "row_idx"])


def test_shuffle_small_ranges_change_nothing(spark, odd):
    a = {(r.client_id, r.row_idx): r.new_idx for r in wj.shuffle_rows(spark, odd).collect()}
    b = {(r.client_id, r.row_idx): r.new_idx for r in wj.shuffle_rows(spark, odd, rows_per_range=7).collect()}
    assert a == b


def test_wide_kernel_matches_sequential_form(spark, sf001):
    rows = duck(sf001, f"WITH {ref.WIDE} SELECT * FROM acc ORDER BY record_code")
    x = np.array([r["features"] for r in rows])
    y = np.array([2.0 * r["label"] - 1 for r in rows])
    w0 = brute.normal_start(0, range(len(rows)))
    snaps, _ = brute.kernel_train(x, y, x, w0)
    want = np.mean(snaps, axis=0)
    got = {r.record_code: r.weight for r in wj.wide_kernel_svm(spark, sf001).collect()}
    assert len(got) == len(rows)
    for r, w in zip(rows, want):
        assert abs(got[r["record_code"]] - w) < 1e-9


def test_csv_reader_widens_single_precision(spark, tmp_path):
    # a made-up three-column file in the positional layout
    p = tmp_path / "extract.csv"
    p.write_text("code,target,var_0,var_1\nR000000000001,1,0.1,2.5\nR000000000002,0,-3,4\n")
    df = wide.read_labeled_csv(spark, str(p), n_features=2)
    rows = sorted(wide.accepted_rows(df).collect(), key=lambda r: r.row_idx)
    assert rows[0].features[0] == 0.10000000149011612
    assert [r.record_code for r in rows] == ["R000000000001", "R000000000002"]


def test_missing_source_fails(spark, tmp_path):
    with pytest.raises(Exception):
        wide.read_labeled_parquet(spark, str(tmp_path / "absent.parquet")).collect()


def test_model_store_round_trip(spark, sf001, tmp_path):
    path = str(tmp_path / "store")
    assert_same(stores.model_store(spark, sf001, path), sf001, ref.FEDAVG, ["model_id", "idx"])
    models = stores.load_models(spark, path)
    original = merge.fedavg(accepted(spark, sf001)).select("model_id", "idx", "value", "n_updates")
    assert sorted(models.merged_models.collect()) == sorted(original.collect())
    assert sorted(models.forest_pool.collect()) == sorted(accepted_forests(tree_nodes(spark, sf001)).distinct().collect())
    assert sorted(models.stump_pool.collect()) == sorted(accepted_stumps(stump_rows(spark, sf001)).distinct().collect())


def test_missing_models_leave_empty_answers(spark, sf001, tmp_path):
    models = stores.StoredModels(*[spark.createDataFrame([], s) for s in stores.SCHEMAS.values()])
    requests = spark.createDataFrame([(1, [0.0] * 8)], "request_id long, features array<double>")
    assert list(stores.stored_answers(requests, models).first()) == [1] + [None] * 8
    with pytest.raises(ValueError, match="no models"):
        stores.load_models(spark, str(tmp_path / "nothing"))


def test_site_table_is_merged_into_its_last_version(spark, sf001, odd, tmp_path):
    store = str(tmp_path / "sites")
    first = uj.latest_client_models(spark, sf001, store).count()
    assert_same(uj.latest_client_models(spark, sf001, store), sf001, ref.LATEST_CLIENT_MODELS, ["client_id", "model_id"])
    assert uj.latest_client_models(spark, odd, store).count() >= first


def test_ranking_puts_positive_records_first(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    truth = {r["record_code"]: r["target"] for r in duck(
        data_dir, "SELECT DISTINCT ON (record_code) record_code, target FROM wide_records "
                  "WHERE substr(md5(record_code), 1, 1) IN ('0', '1', '2')")}
    rows = wj.wide_record_ranking(spark, data_dir).collect()
    assert len({r.record_code for r in rows}) == len(rows) and {r.record_code for r in rows} <= set(truth)
    scores = {y: np.array([r.score for r in rows if truth[r.record_code] == y]) for y in (0, 1)}
    above = (scores[1][:, None] > scores[0]).mean() + (scores[1][:, None] == scores[0]).mean() / 2
    assert len(scores[1]) >= 20 and above >= 0.6
