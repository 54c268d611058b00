"""One-run entry points: raw lines (or customer extracts) to tiered predictions.

``run_full_clv`` cleans landed invoice lines, rolls them up per customer,
labels them, picks five of ten candidate features by F-score, trains the
boosted value model on the training part of a seeded split, scores every
customer, assigns percentile tiers and exports the detail and summary tables
under one run stamp.  ``run_from_customer_table`` does the same from the latest
customer extracts.  Each step is named; an error is re-raised as
``PipelineStepError`` naming the step that failed.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import hashlib
from dataclasses import dataclass, field, fields, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.functions import is_finite
from clvkit.operators import models as M
from clvkit.operators import segments, selection
from clvkit.operators.cleaning import annotate_lines, cleaned_from_annotated, rows_left_after_rules
from clvkit.operators.features import candidate_features, label_customers
from clvkit.operators.sampling import holdout_split
from clvkit.operators.stage_counts import StageCounts
from clvkit.plans import artifacts, common
from clvkit.plans.scoring import export_report
from clvkit.sources.model_store import score_rows
from clvkit.sources.schemas import FS10, LINE_TEXT_COLUMNS, SNAPSHOT_FEATURES
from clvkit.sources.sinks import read_newest, write_and_read, write_table
from clvkit.workspace import stage


#: Stages of a full run whose rows are counted, and their titles in the report.
STAGES = {
    "raw": "raw", "not_cancelled": "not cancelled", "identified": "identified", "dated": "dated", "numeric": "numeric",
    "cleaned": "cleaned", "customers": "customers", "train": "train", "test": "test", "tiered": "tiered",
}


class PipelineStepError(RuntimeError):
    """A pipeline step failed; ``step`` names it and the cause is chained."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"pipeline step '{step}' failed: {cause}")
        self.step = step


@contextlib.contextmanager
def step(name: str):
    try:
        yield
    except PipelineStepError:
        raise
    except Exception as exc:
        raise PipelineStepError(name, exc) from exc


@dataclass(frozen=True)
class PipelineConfig:
    """Parameters of a pipeline run; a partial override keeps the other defaults."""

    test_size: float = 0.2
    random_state: int = 42
    n_features: int = 5
    boost: M.BoostParams = field(default_factory=M.BoostParams)
    high_quantile: float = 0.8
    low_quantile: float = 0.3

    @classmethod
    def from_dict(cls, overrides: dict | None = None) -> "PipelineConfig":
        cfg = cls()
        if not overrides:
            return cfg
        known = {f.name for f in fields(cls)}
        unknown = set(overrides) - known - {f.name for f in fields(M.BoostParams)}
        if unknown:
            raise ValueError(f"unknown pipeline settings {sorted(unknown)}")
        boost = replace(cfg.boost, **{k: v for k, v in overrides.items() if k in {f.name for f in fields(M.BoostParams)}})
        return replace(cfg, boost=boost, **{k: v for k, v in overrides.items() if k in known and k != "boost"})


def model_name(kind: str, features: list[str], cfg: PipelineConfig) -> str:
    """Name of a saved model, different for any other features, settings, seed or split."""
    return f"models/{kind}-{hashlib.sha1(repr((features, cfg)).encode()).hexdigest()[:12]}"


def new_stamp() -> str:
    return _dt.datetime.now().strftime("%Y%m%d_%H%M%S")


def choose_features(rows: DataFrame, candidates, target: str, k: int) -> tuple[list[str], DataFrame]:
    """The ``k`` best candidates by F-score, kept in candidate order, and the score table."""
    ranked = selection.rank_scores(selection.f_scores(rows, candidates, target), k).collect()
    chosen = sorted((r for r in ranked if r["Selected"]), key=lambda r: r["Position"])
    table = rows.sparkSession.createDataFrame(
        [(r["Feature"], r["Score"], r["Rank"]) for r in ranked], "Feature string, Score double, Rank int"
    )
    return [r["Feature"] for r in chosen], table


def _fit(spark: SparkSession, rows: DataFrame, key: str, features: list[str], cfg: PipelineConfig,
         model_path: str, counts: StageCounts) -> tuple[PipelineModel, DataFrame]:
    """The value model fitted on the training part of ``rows``, and the rows it came from."""
    with step("split"):
        split = holdout_split(spark, rows, key, cfg.test_size, cfg.random_state)
        labelled = rows.select(key, *[F.col(c).cast("double").alias(c) for c in features], F.col("CLV").alias("label"))
        parts = {part: F.col("Split") == part for part in ("train", "test")}
        frame = stage(counts.watch(M.by_key(labelled.join(split, key), key), len(features), **parts), spark, "pipeline-frame")
    with step("train"):
        train = frame.where(F.col("Split") == "train")
        return artifacts.model(spark, model_path, lambda: M.fit(M.BOOSTED, train, features, boost=cfg.boost)), frame


def _tiers(rows: DataFrame, cfg: PipelineConfig) -> DataFrame:
    with step("segment"):
        return segments.percentile_segments(rows, [], "Predicted_CLV", cfg.low_quantile, cfg.high_quantile)


def _fit_score_tier(spark: SparkSession, rows: DataFrame, key: str, features: list[str], cfg: PipelineConfig,
                    model_path: str, counts: StageCounts):
    model, frame = _fit(spark, rows, key, features, cfg, model_path, counts)
    with step("evaluate"):
        scored = model.transform(frame)
        test = M.regression_metrics(scored.where(F.col("Split") == "test")).first()
    return _tiers(scored.select(key, F.col("prediction").alias("Predicted_CLV")), cfg), test


def _counted_lines(spark: SparkSession, data_dir: str, counts: StageCounts) -> DataFrame:
    """Cleaned lines; the lines left after each cleaning rule are counted on the way."""
    annotated = annotate_lines(common.raw_lines(spark, data_dir))
    annotated = counts.watch(annotated, len(LINE_TEXT_COLUMNS), **rows_left_after_rules(), cleaned=F.col("Reason").isNull())
    lines = cleaned_from_annotated(annotated)
    counts.columns["cleaned"] = len(lines.columns)
    return lines


def _settle_line_counts(spark: SparkSession, data_dir: str, cust: DataFrame, counts: StageCounts) -> None:
    """Count the lines again if the counts don't fit the customer table.

    Lines are read before a shuffle.  If an executor is lost there, some are
    read twice, and the running counts then hold them twice.
    """
    if counts.rows()["cleaned"] != cust.agg(F.sum("TotalTransactions")).first()[0]:
        lines = annotate_lines(common.raw_lines(spark, data_dir))
        rules = {**rows_left_after_rules(), "cleaned": F.col("Reason").isNull()}
        counts.fixed |= lines.agg(*[F.count_if(c).alias(name) for name, c in rules.items()]).first().asDict()


def _training_customers(spark: SparkSession, data_dir: str, cfg: PipelineConfig,
                        counts: StageCounts) -> tuple[DataFrame, list[str], DataFrame, str]:
    """Labelled customers from raw lines, the chosen features, all scores and the model's place."""
    with step("load_and_clean"):
        lines = _counted_lines(spark, data_dir, counts)
    with step("aggregate"):
        cust = common.customers_from_clean(spark, lines)
        _settle_line_counts(spark, data_dir, cust, counts)
    with step("engineer"):
        eng = stage(counts.watch(candidate_features(label_customers(cust)), customers=None), spark, "pipeline-features")
    with step("select_features"):
        chosen, scores = choose_features(eng, FS10, "CLV", cfg.n_features)
    return eng, chosen, scores, artifacts.artifact_path(spark, data_dir, model_name("full-run", chosen, cfg))


def _run_full(spark: SparkSession, data_dir: str, cfg: PipelineConfig, stamp: str) -> tuple[DataFrame, dict]:
    counts = StageCounts()
    eng, chosen, scores, model_path = _training_customers(spark, data_dir, cfg, counts)
    out, test = _fit_score_tier(spark, eng, "CustomerID", chosen, cfg, model_path, counts)
    with step("export"):
        out = stage(counts.watch(out, tiered=None), spark, "pipeline-detail")
        detail_path, summary_path = export_report(spark, common.out_path(spark, data_dir, "pipeline/reports"), out, stamp)
    facts = {
        "customers": counts.rows()["tiered"],
        "test_r2": test["R2"] if test else None,
        "test_rmse": test["RMSE"] if test else None,
        "scores": scores,
        "stages": counts.table(spark, STAGES),
        "detail_path": detail_path,
        "summary_path": summary_path,
    }
    return out, facts


def score_new_customers(spark: SparkSession, data_dir: str, config: dict | None = None, stamp: str | None = None,
                        customers: DataFrame | None = None) -> DataFrame:
    """Train on raw invoice lines, then score, tier and export the customers of another table.

    ``customers`` has a ``customer_id`` and the model's features; by default it
    holds each customer's latest extract.  Customers that can't be scored are
    written to a table of their own.
    """
    cfg = PipelineConfig.from_dict(config)
    counts = StageCounts()
    eng, chosen, _, model_path = _training_customers(spark, data_dir, cfg, counts)
    model, _ = _fit(spark, eng, "CustomerID", chosen, cfg, model_path, counts)
    root = common.out_path(spark, data_dir, "new_customers")
    with step("predict"):
        scored, unscored = score_rows(model, chosen, common.latest_snapshots(spark, data_dir) if customers is None else customers)
        write_table(unscored, f"{root}/unscored")
        scored = stage(scored.select(F.col("customer_id").alias("CustomerID"), "Predicted_CLV"), spark, "new-customers")
    tiers = _tiers(scored, cfg)
    with step("export"):
        detail, _ = export_report(spark, f"{root}/reports", tiers, stamp or new_stamp())
    return spark.read.parquet(detail)


def run_full_clv(spark: SparkSession, data_dir: str, config: dict | None = None, stamp: str | None = None) -> DataFrame:
    """Raw invoice lines to tiered value predictions in one run."""
    cfg = PipelineConfig.from_dict(config)
    out, facts = _run_full(spark, data_dir, cfg, stamp or new_stamp())
    _remember(spark, data_dir, out, facts)
    return out


def stage_row_counts(spark: SparkSession, data_dir: str, config: dict | None = None) -> DataFrame:
    """Rows and columns that each stage of a full run passed on; carries out the run."""
    cfg = PipelineConfig.from_dict(config)
    out, facts = _run_full(spark, data_dir, cfg, new_stamp())
    _remember(spark, data_dir, out, facts)
    return facts["stages"]


def _remember(spark: SparkSession, data_dir: str, out: DataFrame, facts: dict) -> None:
    path = artifacts.artifact_path(spark, data_dir, "full_run")
    write_table(out, f"{path}/detail")
    write_table(facts["scores"], f"{path}/scores")
    write_table(facts["stages"], f"{path}/stages")
    rows = [("customers", float(facts["customers"]), None), ("test_r2", facts["test_r2"], None),
            ("test_rmse", facts["test_rmse"], None), ("detail_path", None, facts["detail_path"]),
            ("summary_path", None, facts["summary_path"])]
    write_table(spark.createDataFrame(rows, "name string, num double, text string"), f"{path}/facts")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Section, Metric, Value``: one table describing a full run.

    Uses the stored outputs of the latest full run over the same inputs, or
    runs it first.
    """
    path = artifacts.artifact_path(spark, data_dir, "full_run")
    if read_newest(spark, f"{path}/facts") is None:
        run_full_clv(spark, data_dir)
    detail = read_newest(spark, f"{path}/detail")
    facts = {r["name"]: r for r in read_newest(spark, f"{path}/facts").collect()}
    s = lambda x: None if x is None else str(x)
    rows = [
        ("run", "customers_processed", s(int(facts["customers"]["num"]))),
        ("model", "test_r2", s(facts["test_r2"]["num"])),
        ("model", "test_rmse", s(facts["test_rmse"]["num"])),
    ]
    for r in read_newest(spark, f"{path}/scores").where(F.col("Rank") <= 3).orderBy("Rank").collect():
        rows.append(("top_features", f"rank_{r['Rank']}", f"{r['Feature']}={r['Score']}"))
    v = F.col("Predicted_CLV")
    from clvkit.operators.quantiles import exact_quantiles

    st = detail.agg(F.count(v).alias("count"), F.avg(v).alias("mean"), F.min(v).alias("min"),
                    F.max(v).alias("max")).crossJoin(
        exact_quantiles(detail, [], "Predicted_CLV", [0.5], ["median"])).first()
    for name in ("count", "mean", "median", "min", "max"):
        rows.append(("predictions", name, s(st[name])))
    for r in segments.segment_summary(detail, []).orderBy("CLV_Segment").collect():
        rows.append(("tiers", f"{r['CLV_Segment']}.customers", s(r["Customers"])))
        rows.append(("tiers", f"{r['CLV_Segment']}.mean", s(r["MeanCLV"])))
        rows.append(("tiers", f"{r['CLV_Segment']}.total", s(r["TotalCLV"])))
    rows.append(("outputs", "detail", facts["detail_path"]["text"]))
    rows.append(("outputs", "summary", facts["summary_path"]["text"]))
    return spark.createDataFrame(rows, "Section string, Metric string, Value string")


def run_from_customer_table(spark: SparkSession, data_dir: str, config: dict | None = None,
                            stamp: str | None = None) -> DataFrame:
    """Customer extracts to tiered value predictions: label, select, train, score, tier."""
    from clvkit.plans.snapshots import complete_feature_rows, label_snapshots

    cfg = PipelineConfig.from_dict(config)
    stamp = stamp or new_stamp()
    root = common.out_path(spark, data_dir, "pipeline_from_customers")
    with step("label"):
        labels = write_and_read(spark, label_snapshots(common.latest_snapshots(spark, data_dir)),
                                f"{root}/labelled_customers")
    with step("select_features"):
        complete = complete_feature_rows(labels)
        chosen, _ = choose_features(complete, SNAPSHOT_FEATURES, "CLV", cfg.n_features)
    with step("prepare"):
        cond = F.lit(True)
        for c in (*chosen, "CLV"):
            cond = cond & is_finite(F.col(c).cast("double"))
        rows = stage(labels.where(cond), spark, "pipeline-extracts")
    model_path = artifacts.artifact_path(spark, data_dir, model_name("from-customers", chosen, cfg))
    out, _ = _fit_score_tier(spark, rows, "customer_id", chosen, cfg, model_path, StageCounts())
    with step("export"):
        out = stage(out.withColumnRenamed("customer_id", "CustomerID"), spark, "pipeline-extract-detail")
        export_report(spark, f"{root}/reports", out, stamp)
    return out
