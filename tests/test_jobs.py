"""Registered model and merge jobs over tables that grow, with few trees to keep them short."""

import os
import shutil
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clvkit.operators import models as M
from clvkit.plans import common, modelling, pipeline, scoring, snapshots, streams
from clvkit.sources.schemas import LINE_TEXT_COLUMNS


@pytest.fixture(scope="module")
def few_trees():
    """The jobs with small models; their laws hold for any number of trees."""
    patch = pytest.MonkeyPatch()
    small = M.BoostParams(trees=4, max_depth=3)
    patch.setattr(modelling, "VALUE_MODEL", small)
    patch.setattr(modelling, "COMPARE_BOOST", small)
    patch.setattr(modelling, "COMPARE_FOREST", M.ForestParams(trees=4, max_depth=4))
    patch.setattr(modelling, "CANDIDATES", ((2, 0.3), (3, 0.1)))
    yield {"trees": 4, "max_depth": 3}
    patch.undo()


@pytest.fixture(scope="module")
def data(sf0001, tmp_path_factory):
    """A copy of the tables that tests may add files to; each table is a folder."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("invoice_lines", "customer_snapshots", "value_scores"):
        (root / f"{name}.parquet").mkdir()
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), root / f"{name}.parquet" / "a.parquet")
        pq.write_table(table.slice(half), root / f"{name}.later")
    return root


@pytest.fixture
def shop(spark, tmp_path):
    """Three invoices of each of sixty customers, made up for these tests."""
    sold = [(f"{c}{n}", "A", "cup", str(1 + c % 7), f"2024-0{n}-{1 + c % 28:02d} 10:00:00", f"{1 + c % 5}.5", f"{c}.0", "France")
            for c in range(100, 160) for n in (1, 2, 3)]
    spark.createDataFrame(sold, ", ".join(f"{c} string" for c in LINE_TEXT_COLUMNS)).selectExpr(
        "*", "'a.csv' as source_file", "timestamp_ntz'2024-04-01 00:00:00' as ingested_at"
    ).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    return str(tmp_path)


def rows(df):
    return sorted(map(str, df.collect()))


def test_merges_and_streams_carry_on_when_a_file_lands(spark, data, sf0001):
    where = f"file://{data}"
    jobs = [(snapshots.upsert_latest_snapshots, "customer_snapshots"), (scoring.upsert_current_scores, "value_scores"),
            (streams.stream_current_scores, "value_scores"), (streams.stream_customer_features, "invoice_lines"),
            (streams.ingest_lines_incremental, "invoice_lines")]
    before = [job(spark, where).count() for job, _ in jobs]
    for name in ("invoice_lines", "customer_snapshots", "value_scores"):
        shutil.copy(data / f"{name}.later", data / f"{name}.parquet" / "b.parquet")
    for (job, _), old in zip(jobs, before):
        grown = job(spark, where)
        assert grown.count() > old
        assert rows(grown) == rows(job(spark, where)) == rows(job(spark, sf0001)), job.__name__


def test_saved_linear_model_scores_raw_features(spark, sf0001, few_trees):
    scored = modelling.predicted_vs_actual(spark, sf0001)
    again = modelling.predicted_vs_actual(spark, sf0001)
    assert rows(scored) == rows(again)
    table = {r["Model"]: r for r in modelling.compare_models(spark, sf0001).collect()}
    for kind, r in table.items():
        own = scored.where(F.col("Model") == kind).select(F.avg(F.abs(F.col("Predicted") - F.col("Actual")))).first()[0]
        assert r["MAE"] == pytest.approx(own)
    assert modelling.best_model(spark, sf0001).first()["R2"] == max(r["R2"] for r in table.values())
    ranks = modelling.tree_importances(spark, sf0001).where(F.col("Model") == M.FOREST).orderBy("Rank").collect()
    assert [r["Importance"] for r in ranks] == sorted((r["Importance"] for r in ranks), reverse=True)


def test_refit_gives_the_same_model(spark, sf0001, few_trees):
    first = modelling.train_and_save_model(spark, sf0001).first()
    before = rows(modelling.boosted_trees_fit(spark, sf0001))
    assert modelling.train_and_save_model(spark, sf0001).first() == first
    assert rows(modelling.boosted_trees_fit(spark, sf0001)) == before
    assert modelling.validate_saved_model(spark, sf0001).first()["Rows"] == first["TrainRows"] + first["TestRows"]


def test_validation_reads_the_lines_once(spark, shop, few_trees, monkeypatch):
    reads, clean = [], common.clean
    monkeypatch.setattr(common, "clean", lambda *args: reads.append(args) or clean(*args))
    assert modelling.validate_saved_model(spark, shop).first()["Rows"] == 60
    assert len(reads) == 1


def test_tuning_chooses_the_best_mean(spark, sf0001, few_trees):
    found = modelling.tune_boosted_model(spark, sf0001).orderBy("Setting").collect()
    assert [r["Setting"] for r in found] == [1, 2]
    assert [r["CVMean"] for r in found if r["Chosen"]] == [max(r["CVMean"] for r in found)]


def test_intervals_hold_the_prediction(spark, sf0001, few_trees):
    found = modelling.prediction_intervals(spark, sf0001)
    assert found.where("not (Lower <= Predicted and Predicted <= Upper)").isEmpty()
    assert found.where("Split = 'train' and Actual between Lower and Upper").count() > 0.7 * found.where("Split = 'train'").count()


def test_both_models_behind_the_intervals_are_fitted_at_once(spark, shop, few_trees, monkeypatch):
    both, fit = threading.Barrier(2, timeout=60), M.fit

    def fit_beside_the_other(*args, **settings):
        both.wait()
        return fit(*args, **settings)

    monkeypatch.setattr(M, "fit", fit_beside_the_other)
    assert modelling.prediction_intervals(spark, shop).count() == 60


def test_comparison_cross_validates_beside_its_fits(spark, shop, few_trees, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def start_together(step):
        def run(*args):
            both.wait()
            return step(*args)
        return run

    for name in ("_compared_models", "_cv_table"):
        monkeypatch.setattr(modelling, name, start_together(getattr(modelling, name)))
    assert modelling.compare_models(spark, shop).count() == 3


def test_other_settings_train_another_model(spark, sf0001, few_trees):
    one = rows(pipeline.run_full_clv(spark, sf0001, few_trees))
    assert one == rows(pipeline.run_full_clv(spark, sf0001, few_trees))
    assert one != rows(pipeline.run_full_clv(spark, sf0001, {**few_trees, "trees": 2, "random_state": 7}))
    summary = {(r["Section"], r["Metric"]): r["Value"] for r in pipeline.run_summary(spark, sf0001).collect()}
    assert summary["run", "customers_processed"] == str(len(one))


def test_new_customers_are_scored_alone(spark, sf0001, few_trees):
    every = {r["CustomerID"]: r for r in pipeline.score_new_customers(spark, sf0001, few_trees).collect()}
    latest = snapshots.upsert_latest_snapshots(spark, sf0001)
    some = pipeline.score_new_customers(spark, sf0001, few_trees, customers=latest.where("customer_id % 2 = 0")).collect()
    assert some and all(every[r["CustomerID"]]["Predicted_CLV"] == r["Predicted_CLV"] for r in some)
    with pytest.raises(pipeline.PipelineStepError):
        pipeline.score_new_customers(spark, sf0001, few_trees, customers=latest.select("customer_id"))
