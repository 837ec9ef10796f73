"""The full screening report: every enabled section's tables, written with an index.

Sections follow the report's order: overview, tag effect, distribution, importance, selection and
model. Profiling and selection always run, because the model needs the selected features, even
when their sections are not written. The shared aggregates of the ``Screen`` are checkpointed once,
so the many tables below read small materialised tables instead of the raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.functions.columns import col
from featurescreen.operators import binning, evaluation, model, shap
from featurescreen.operators.split import split_membership, split_without_id
from featurescreen.plans.screen import Screen
from featurescreen.sources import sinks


@dataclass
class ModelRun:
    fitted: model.FittedModel
    scores: DataFrame
    params: DataFrame
    counts: DataFrame | None = None  # labelled rows and positives of each score, once written


@dataclass
class Report:
    ledger: DataFrame
    tables: list[tuple[str, str, DataFrame]]
    index: DataFrame | None = None
    run_dir: str | None = None
    model: ModelRun | None = None
    notes: list[str] = field(default_factory=list)


TRIALS = "trial int, max_depth int, n_trees int, step_size double, row_rate double, col_rate double, min_leaf double, val_auc double, is_best boolean"


def search_settings(screen: Screen, out_dir: str) -> DataFrame:
    """Try ``cfg.n_trials`` seeded settings of the trees on train alone and write one row for each.

    A fifth of train's labelled rows, written like the rest before any fit, judges the others.
    """
    cfg = screen.cfg
    rows = screen.stacked.where((F.col("dataset") == "train") & F.col(cfg.target).isin(0, 1)).drop("dataset")
    parts = split_membership(rows, cfg.id_col, cfg.target, 0.2, "tune") if cfg.id_col else split_without_id(rows, cfg.target, 0.2, "tune")
    parts.select("dataset", cfg.target, *map(col, screen.selected)).write.parquet(f"{out_dir}/rows")
    parts = screen.spark.read.parquet(f"{out_dir}/rows")
    train, valid = (parts.where(F.col("dataset") == side) for side in ("train", "test"))
    found = model.tune(train, valid, screen.selected, cfg.target, cfg.params, cfg.fill_value, cfg.n_trials, seed=42)
    screen.spark.createDataFrame(found, TRIALS).coalesce(1).write.parquet(f"{out_dir}/trials")
    return screen.spark.read.parquet(f"{out_dir}/trials")


def best_settings(trials: DataFrame, params: dict[str, object]) -> dict[str, object]:
    """``params`` with the settings of the best trial."""
    return model.trial_params(params, trials.where("is_best").first().asDict())


def fit_model(screen: Screen, model_dir: str | None, params: dict[str, object] | None = None) -> ModelRun | None:
    """Fit the boosted trees on train's labelled rows and the selected features; None if none survive.

    The settings are ``params`` or the configured ones; with ``cfg.tune``, those of the best trial.
    """
    cfg = screen.cfg
    feats = screen.selected
    if not feats:
        return None
    params = params or cfg.params
    if cfg.tune:
        params = best_settings(search_settings(screen, sinks.new_run_dir(sinks.shared_root(screen.spark), "tuning")), params)
    train = screen.stacked.where(F.col("dataset") == "train")
    fitted = model.fit(train, feats, cfg.target, params, cfg.fill_value)
    if model_dir:
        model.save(fitted, model_dir)
    keep = ["dataset"] + ([cfg.id_col] if cfg.id_col else []) + [cfg.target]
    scores = model.score(fitted, screen.stacked, keep, cfg.fill_value)
    params = model.param_table(screen.spark, fitted, params, len(feats), fitted.n_train_rows)
    return ModelRun(fitted, scores, params)


def explained_rows(screen: Screen, run: ModelRun, keep: list[str]) -> tuple[list[shap.Tree], DataFrame]:
    """The model's trees, and the hold-out rows (train's if there are none) with filled features."""
    trees = shap.trees_from_rows([r.asDict() for r in model.tree_table(screen.spark, run.fitted).collect()])
    others = [d for d in screen.dataset_names if d != "train"]
    rows = screen.stacked.where(F.col("dataset").isin(others or ["train"]))
    return trees, rows.select(*keep, *model.filled_features(rows, run.fitted.features, screen.cfg.fill_value))


def shap_values(screen: Screen, run: ModelRun) -> DataFrame:
    """Long (dataset, id, feature, value, shap, base_value) over the hold-out rows, filled."""
    cfg = screen.cfg
    keep = ["dataset"] + ([cfg.id_col] if cfg.id_col else [])
    trees, filled = explained_rows(screen, run, keep)
    id_type = dict(screen.stacked.dtypes).get(cfg.id_col, "bigint") if cfg.id_col else None
    schema = "dataset string, " + (f"`{cfg.id_col}` {id_type}, " if cfg.id_col else "") + (
        "feature string, value double, shap double, base_value double"
    )
    return filled.mapInPandas(shap.shap_rows(trees, run.fitted.features, keep), schema)


def shap_importance(screen: Screen, run: ModelRun) -> DataFrame:
    """Mean absolute Shapley value of each feature over the hold-out rows, summed up where the rows are."""
    trees, filled = explained_rows(screen, run, [])
    sizes = filled.mapInPandas(shap.shap_sizes(trees, run.fitted.features), "feature string, n long, total double")
    per = sizes.groupBy("feature").agg((F.sum("total") / F.sum("n")).alias("mean_abs_shap"))
    # One row per model feature.
    return per.select(
        "feature", "mean_abs_shap",
        F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), "feature")).cast("int").alias("rank"),
    )


def report_tables(screen: Screen, run: ModelRun | None) -> list[tuple[str, str, DataFrame]]:
    cfg = screen.cfg
    on = set(cfg.sections)
    out: list[tuple[str, str, DataFrame]] = []
    if "overview" in on:
        out += [
            ("overview", "column_profile", screen.column_profile()),
            ("overview", "target_distribution", screen.target_distribution()),
            ("overview", "dataset_summary", screen.dataset_summary()),
        ]
    if "tag_effect" in on:
        out += [
            ("tag_effect", "tag_effect", screen.tag_effect()),
            ("tag_effect", "tag_effect_summary", screen.tag_effect_summary()),
        ]
    if "distribution" in on:
        out += [
            ("distribution", "class_density", screen.class_density()),
            ("distribution", "bin_cuts", screen.cuts),
            ("distribution", "woe_table", screen.woe),
        ]
        if len(screen.dataset_names) > 1:
            ranks = binning.rank_binned_features(screen.woe, screen.dataset_names)
            out.append(("distribution", "rank_binned_features", ranks))
            out += [("distribution", name, binning.bivar_table(screen.woe, ranks, other=other)) for name, other in compared("bivar_table", screen)]
    if "importance" in on:
        out += [
            ("importance", "information_value", screen.iv),
            ("importance", "correlation_matrix", screen.correlation_matrix()),
            ("importance", "high_corr_pairs", screen.high_corr_pairs()),
        ]
    if "selection" in on:
        out += [
            ("selection", "select_features", screen.status),
            ("selection", "drop_reasons", screen.drop_reasons()),
            ("selection", "selected_feature_stats", screen.selected_feature_stats()),
            ("selection", "ledger", screen.ledger),
        ]
    if "model" in on and run is not None:
        # Every model table reads these, so a full report counts and ranks the scores once.
        counts = screen.keep(evaluation.score_counts(run.scores, "score", cfg.target))
        ranked = screen.keep(evaluation.ranked_scores(counts))
        gains = screen.keep(evaluation.gains_table(ranked, cfg.split_num))
        out += [
            ("model", "model_params", run.params),
            ("model", "model_metrics", evaluation.model_metrics(counts)),
            ("model", "gains_table", gains),
            ("model", "ks_curve", evaluation.ks_curve(gains)),
            ("model", "lift_curve", evaluation.lift_curve(gains)),
            ("model", "roc_curve", evaluation.roc_curve(ranked)),
            ("model", "feature_importance", model.feature_importance(screen.spark, run.fitted)),
        ]
        if len(screen.dataset_names) > 1:
            out += [("model", name, evaluation.lift_comparison(gains, other=other)) for name, other in compared("lift_comparison", screen)]
        out.append(("model", "shap_importance", shap_importance(screen, run)))
    return out


def compared(table: str, screen: Screen) -> list[tuple[str, str]]:
    """A table name for each dataset that train is compared with; those after the first carry its name."""
    others = [d for d in screen.dataset_names if d != "train"]
    return [(table if k == 0 else f"{table}_{d}", d) for k, d in enumerate(others)]


def run_report(screen: Screen, out_root: str, write: bool = True) -> Report:
    """Run every enabled section; write the tables and their index under a new run folder."""
    screen.check_labels()
    run_dir = sinks.new_run_dir(out_root, "report")
    run = fit_model(screen, f"{run_dir}/model" if write else None) if "model" in screen.cfg.sections else None
    notes = [] if run is not None or "model" not in screen.cfg.sections else ["no feature survived selection; model skipped"]
    if run is not None and write:
        # Every model table reads the written scores, so they all agree with the saved file.
        run.scores.write.parquet(f"{run_dir}/scores")
        run.scores = screen.spark.read.parquet(f"{run_dir}/scores")
    tables = report_tables(screen, run)
    report = Report(screen.ledger, tables, run_dir=run_dir, model=run, notes=notes)
    if write:
        report.index = sinks.write_report_tables(tables, f"{run_dir}/tables")
    return report
