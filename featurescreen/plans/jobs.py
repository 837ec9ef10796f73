"""Ready-made jobs over a folder of sample tables.

Each job takes a Spark session and the folder holding ``loan_apps``, ``oot_apps``,
``upload_lines`` and ``partners`` (one Parquet file or folder each) and returns one result table.
``loan_apps`` is the development sample (id ``app_id``, label ``target``); ``oot_apps`` is the
later out-of-time sample. Jobs that write files put them in a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurescreen.config import ScreenConfig
from featurescreen.functions.columns import as_double, col, label_ok, numeric_columns
from featurescreen.operators import binning, evaluation, model, scorecard, sketches
from featurescreen.operators.categories import category_woe
from featurescreen.operators.counts import value_counts
from featurescreen.operators.segments import partner_segment_summary as segment_summary
from featurescreen.operators.split import split_membership
from featurescreen.operators.split import split_without_id as split_by_values
from featurescreen.operators.split import stratified_split as split_rows
from featurescreen.operators.validate import validate_inputs as run_checks
from featurescreen.functions.columns import to_long
from featurescreen.plans.report import ModelRun, Report, best_settings, fit_model, run_report, search_settings
from featurescreen.plans.report import shap_importance as report_shap_importance
from featurescreen.plans.report import shap_values as report_shap_values
from featurescreen.plans.screen import Screen
from featurescreen.sources import sinks
from featurescreen.sources.tables import load_table, read_table, stream_table

ID = "app_id"
LABEL = "target"
BASE = ScreenConfig(id_col=ID, target=LABEL)


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_apps")


def _oot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "oot_apps")


def _single(spark: SparkSession, data_dir: str, cfg: ScreenConfig = BASE) -> Screen:
    return Screen(spark, table=_apps(spark, data_dir), cfg=cfg)


def _named(spark: SparkSession, data_dir: str, cfg: ScreenConfig = BASE) -> Screen:
    return Screen(spark, datasets={"train": _apps(spark, data_dir), "oot": _oot(spark, data_dir)}, cfg=cfg)


# ----- inputs --------------------------------------------------------------------------------


def exclude_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every column: the id, the label, or a feature."""
    apps = _apps(spark, data_dir)
    rows = [
        (c, "id" if c == ID else "label" if c == LABEL else "feature", i + 1) for i, c in enumerate(apps.columns)
    ]
    return spark.createDataFrame(rows, "column_name string, role string, position int")


def numeric_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns (label included, id removed) as double, NaN as NULL."""
    apps = _apps(spark, data_dir)
    return apps.select(*[as_double(apps, c).alias(c) for c in numeric_columns(apps, exclude=[ID])])


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric projection with missing feature values replaced by -9999; the label is left as is."""
    apps = _apps(spark, data_dir)
    out = []
    for c in numeric_columns(apps, exclude=[ID]):
        v = as_double(apps, c)
        out.append((v if c == LABEL else F.coalesce(v, F.lit(BASE.fill_value))).alias(c))
    return apps.select(*out)


def load_named_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """train and oot stacked, cut to train's numeric columns, as double, with a dataset column."""
    return _named(spark, data_dir).stacked


def holdout_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-time rows cut to train's numeric features, filled with -9999, as the rows to explain."""
    s = _named(spark, data_dir)
    h = s.stacked.where(F.col("dataset") != "train")
    return h.select("dataset", ID, *[F.coalesce(col(f), F.lit(BASE.fill_value)).alias(f) for f in s.features])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split of loan_apps per label class, exact sizes."""
    return split_rows(_apps(spark, data_dir), ID, LABEL, BASE.test_size, BASE.seed)


def split_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split of loan_apps as if it had no id column: rows are told apart by their values."""
    rows = split_by_values(_apps(spark, data_dir).drop(ID), LABEL, BASE.test_size, BASE.seed)
    return rows.select("cust_id", "applied_at", "loan_amount", LABEL, "dataset")


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of train and oot before screening, written as a table."""
    path = sinks.new_run_dir(sinks.shared_root(spark), "validate_inputs") + "/checks"
    run_checks({"train": _apps(spark, data_dir), "oot": _oot(spark, data_dir)}, LABEL, ID).write.parquet(path)
    return spark.read.parquet(path)


# ----- overview ------------------------------------------------------------------------------


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).column_profile()


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from featurescreen.operators.profile import approx_column_profile as approx

    apps = _apps(spark, data_dir)
    return approx(apps, [c for c in apps.columns if c != ID])


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).column_kinds()


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).constant_columns()


def high_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).high_missing_columns()


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).target_distribution()


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _named(spark, data_dir).dataset_summary()


def column_profile_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    from featurescreen.operators.profile import profile_by_dataset

    s = _named(spark, data_dir)
    vc = value_counts(s.stacked, s.train_numeric, None, by=["dataset"])
    return profile_by_dataset(vc)


def partner_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = _apps(spark, data_dir).select(F.lit("train").alias("dataset"), "partner_id", LABEL)
    oot = _oot(spark, data_dir).select(F.lit("oot").alias("dataset"), "partner_id", LABEL)
    return segment_summary(apps.unionByName(oot), read_table(spark, data_dir, "partners"), LABEL)


# ----- tags and distributions ----------------------------------------------------------------


def tag_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).tag_effect()


def tag_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).tag_effect_summary()


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).class_density()


# ----- bins, WOE and IV ----------------------------------------------------------------------


def equal_freq_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cuts alone: nothing else needs value counts here, so none are shuffled."""
    s = _single(spark, data_dir)
    labelled = to_long(s.base, s.features, LABEL).where(label_ok(F.col("_label")))
    return binning.refined_equal_freq_cuts(labelled, s.features, BASE.nbins, BASE.fill_value)


def approx_equal_freq_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = _apps(spark, data_dir)
    feats = numeric_columns(apps, exclude=[ID, LABEL])
    long = to_long(apps, feats, LABEL).where(F.col("_label").isin(0, 1))
    return binning.approx_equal_freq_cuts(long, feats, BASE.nbins, BASE.fill_value)


def chimerge_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, BASE.with_(binning="chimerge")).cuts


def apply_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every oot row's feature values in the bins fitted on loan_apps."""
    s = _single(spark, data_dir)
    oot = _oot(spark, data_dir)
    return binning.apply_bins_rows(oot, s.features, s.cuts, BASE.fill_value, ID)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _named(spark, data_dir).woe


def text_column_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """What channel, product and city say about the label, which screening drops as text."""
    return category_woe(_apps(spark, data_dir), ["channel", "product", "city"], LABEL)


def chimerge_woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _named(spark, data_dir, BASE.with_(binning="chimerge")).woe


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).iv


def chimerge_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, BASE.with_(binning="chimerge")).iv.select("feature", "iv")


def approx_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV on bins from approximate quantiles: rows are binned directly, no value counts or ranks."""
    apps = _apps(spark, data_dir)
    feats = numeric_columns(apps, exclude=[ID, LABEL])
    long = to_long(apps, feats, LABEL).where(F.col("_label").isin(0, 1))
    cuts = binning.approx_equal_freq_cuts(long, feats, BASE.nbins, BASE.fill_value)
    counts = (
        binning.assign_bins(long, cuts, BASE.fill_value)
        .groupBy("feature", "bin")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_label") == 1).alias("n_pos"))
        .withColumn("dataset", F.lit("train"))
    )
    woe = binning.woe_from_bins(counts, cuts)
    return binning.information_value(woe).select("feature", "iv")


def rank_binned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _named(spark, data_dir)
    return binning.rank_binned_features(s.woe, s.dataset_names)


def bivar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _named(spark, data_dir)
    return binning.bivar_table(s.woe, binning.rank_binned_features(s.woe, s.dataset_names))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's distribution moved from train (loan_apps) to oot (oot_apps), on train's
    equal-frequency bins: the population stability index with a stable / watch / shift flag."""
    s = _named(spark, data_dir)
    return binning.population_stability(s.feature_vc, s.cuts, BASE.fill_value)


def monthly_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value of each loan_apps feature per application month (UTC) on bins fitted on the
    whole sample, to spot features whose signal decays or depends on the period."""
    from featurescreen.streaming.monitors import utc_date

    s = _single(spark, data_dir)
    apps = _apps(spark, data_dir)
    monthly = apps.select(
        F.trunc(utc_date(F.col("applied_at")), "month").alias("month"),
        *[as_double(apps, c).alias(c) for c in s.features],
        F.col(LABEL),
    )
    vc = value_counts(monthly, s.features, LABEL, by=["month"])
    woe = binning.woe_table(vc, s.cuts, BASE.fill_value, by="month")
    return woe.groupBy("month", "feature").agg(
        F.sum("n").cast("long").alias("n"), F.sum("n_pos").cast("long").alias("n_pos"), F.sum("bin_iv").alias("iv")
    )


def monthly_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each feature per application month (UTC), from sketches stored per day.

    The later sample is added to the stored days of the first one, whose rows aren't read again.
    """
    from featurescreen.streaming.monitors import utc_date

    features, day = _single(spark, data_dir).features, utc_date(F.col("applied_at"))
    path = sinks.new_run_dir(sinks.shared_root(spark), "feature-sketches")
    for batch, rows in (("development", _apps(spark, data_dir)), ("later", _oot(spark, data_dir))):
        sketches.store_sketches(sketches.feature_sketches(rows, features, day), path, batch)
    merged = sketches.merged_quantiles(sketches.stored_sketches(spark, path), F.trunc("day", "month"), [0.05, 0.25, 0.5, 0.75, 0.95])
    shares = [F.get("quantiles", F.lit(k)).alias(name) for k, name in enumerate(("p05", "q25", "median", "q75", "p95"))]
    return merged.select(F.col("period").alias("month"), "feature", "n_rows", "n_missing", "min", *shares, "max")


# ----- correlation and selection -------------------------------------------------------------


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).correlation_matrix()


def high_corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).high_corr_pairs()


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).candidate_features()


def iv_floor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).iv_floor_filter()


def correlation_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).correlation_prune()


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir).select_features()


def custom_select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, BASE.with_(select_method="custom")).select_features()


def iv_ceiling_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, BASE.with_(iv_upper=1.0)).ceiling


def drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, BASE.with_(iv_upper=1.0)).drop_reasons()


def selected_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, BASE.with_(iv_upper=1.0)).selected_feature_stats()


# ----- evaluation of the production score ----------------------------------------------------


def _policy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = _apps(spark, data_dir).select(F.lit("train").alias("dataset"), "policy_score", LABEL)
    oot = _oot(spark, data_dir).select(F.lit("oot").alias("dataset"), "policy_score", LABEL)
    return evaluation.score_counts(apps.unionByName(oot), "policy_score", LABEL)


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_metrics(_policy_counts(spark, data_dir))


def segment_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, KS and calibration of the production score within each product, to find where it fails."""
    tables = {"train": _apps(spark, data_dir), "oot": _oot(spark, data_dir)}
    train, oot = (df.select(F.lit(name).alias("dataset"), "product", "policy_score", LABEL) for name, df in tables.items())
    return evaluation.segment_metrics(train.unionByName(oot), "product", "policy_score", LABEL)


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.gains_table(evaluation.ranked_scores(_policy_counts(spark, data_dir)), BASE.split_num)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(evaluation.ranked_scores(_policy_counts(spark, data_dir)))


def ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.ks_curve(gains_table(spark, data_dir))


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.lift_curve(gains_table(spark, data_dir))


def lift_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.lift_comparison(gains_table(spark, data_dir))


def approx_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = []
    for name, df in (("train", _apps(spark, data_dir)), ("oot", _oot(spark, data_dir))):
        s = F.col("policy_score").cast("double")
        rows.append(
            df.where(F.col(LABEL).isin(0, 1) & s.isNotNull() & ~F.isnan(s)).select(
                F.lit(name).alias("dataset"), s.alias("score"), F.col(LABEL).alias("_label")
            )
        )
    return evaluation.approx_bands(rows[0].unionByName(rows[1]), BASE.split_num)


# ----- screening runs ------------------------------------------------------------------------


def screening_report_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value on both sides of a 70/30 split; writes the split and the bin tables."""
    screen = _single(spark, data_dir, BASE.with_(split=True))
    run_dir = sinks.new_run_dir(sinks.shared_root(spark), "screening_report_split")
    screen.membership.select(ID, LABEL, "dataset").write.parquet(f"{run_dir}/split")
    screen.woe.write.parquet(f"{run_dir}/woe_table")
    screen.woe = spark.read.parquet(f"{run_dir}/woe_table")
    return screen.iv_per_dataset()


def screening_report_oot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _named(spark, data_dir).iv_per_dataset()


def three_dataset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run with train and test from one split of loan_apps and oot; compares every bin across all three.

    Drop reasons, the model trained on train's rows, and its metrics, bands and lifts are written.
    """
    run_dir = sinks.new_run_dir(sinks.shared_root(spark), "three_dataset_report")
    split_membership(_apps(spark, data_dir), ID, LABEL, BASE.test_size, BASE.seed).write.partitionBy("dataset").parquet(f"{run_dir}/split")
    sides = spark.read.parquet(f"{run_dir}/split")
    datasets = {side: sides.where(F.col("dataset") == side).drop("dataset") for side in ("train", "test")}
    screen = Screen(spark, datasets={**datasets, "oot": _oot(spark, data_dir)}, cfg=BASE.with_(sections=("selection", "model")), reuse=True)
    run_report(screen, run_dir)
    return screen.bin_comparison()


def screen_file(spark: SparkSession, path: str, cfg: ScreenConfig = BASE) -> Report:
    """The default report on a sample given as the path of a CSV or Parquet file; the rows read are written once."""
    run_dir = sinks.new_run_dir(sinks.shared_root(spark), "screen_file")
    load_table(spark, path).write.parquet(f"{run_dir}/sample")
    return run_report(Screen(spark, table=spark.read.parquet(f"{run_dir}/sample"), cfg=cfg, reuse=True), run_dir)


# ----- uploads -------------------------------------------------------------------------------


def _parse_upload(spark: SparkSession, data_dir: str, job: str):
    """Parse every line once into a written table, then resolve headers from that table."""
    from featurescreen.sources.upload_csv import parse_lines, resolve

    run_dir = sinks.new_run_dir(sinks.shared_root(spark), job)
    parse_lines(read_table(spark, data_dir, "upload_lines")).write.parquet(f"{run_dir}/lines")
    parsed = resolve(spark.read.parquet(f"{run_dir}/lines"))
    parsed.accepted.write.parquet(f"{run_dir}/accepted")
    parsed.quarantined.write.parquet(f"{run_dir}/quarantined")
    return run_dir, spark.read.parquet(f"{run_dir}/accepted")


def load_upload_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the uploaded CSV lines; accepted and quarantined lines are written as tables."""
    return _parse_upload(spark, data_dir, "load_upload_csv")[1]


def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per uploaded file: header check, usable lines, and the earlier file that it repeats."""
    from featurescreen.sources.upload_audit import upload_file_audit as audit

    return audit(read_table(spark, data_dir, "upload_lines"))


def screening_report_from_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded lines, then screen the accepted sample; returns the per-column ledger."""
    run_dir, accepted = _parse_upload(spark, data_dir, "screening_report_from_upload")
    screen = Screen(spark, table=accepted.drop("file_name", "line_no"), cfg=BASE, reuse=True)
    return run_report(screen, run_dir).ledger


# ----- whole screening runs ------------------------------------------------------------------


def _report(spark: SparkSession, data_dir: str, cfg: ScreenConfig, job: str) -> Report:
    screen = Screen(spark, table=_apps(spark, data_dir), cfg=cfg, reuse=True)
    return run_report(screen, f"{sinks.shared_root(spark)}/featurescreen/{job}")


def screening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default run on loan_apps without a split; returns the per-column ledger."""
    return _report(spark, data_dir, BASE, "screening_report").ledger


def screening_report_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom selection with an IV ceiling of 1.0; also exports the selected columns as CSV."""
    cfg = BASE.with_(select_method="custom", iv_upper=1.0)
    rep = _report(spark, data_dir, cfg, "screening_report_custom")
    kept = sorted(r["feature"] for r in rep.ledger.where(F.col("outcome") == "kept").collect())
    sinks.export_selected_csv(_apps(spark, data_dir), f"{rep.run_dir}/selected", ID, kept, LABEL)
    return rep.ledger


def write_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default report with every section on; returns the index of the saved tables."""
    return _report(spark, data_dir, BASE, "write_report_tables").index


def export_selected_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write app_id, the kept features and target of loan_apps as CSV; summary read back from it."""
    screen = _single(spark, data_dir)
    kept = sorted(r["feature"] for r in screen.ledger.where(F.col("outcome") == "kept").collect())
    out = sinks.new_run_dir(sinks.shared_root(spark), "export_selected_csv") + "/selected"
    return sinks.export_selected_csv(_apps(spark, data_dir), out, ID, kept, LABEL)


# ----- model ---------------------------------------------------------------------------------

_MODELS: dict[tuple, ModelRun | DataFrame] = {}


def _version(spark: SparkSession, data_dir: str, name: str) -> object:
    """A number that changes with the names, sizes and times of a table's files."""
    meta = [f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")]
    files = read_table(spark, data_dir, name).select(*meta).distinct()
    return files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]


def _model_run(spark: SparkSession, data_dir: str) -> tuple[Screen, ModelRun]:
    """Fit the model on loan_apps' kept features and score oot too; one fit serves a session until a file changes."""
    screen = _named(spark, data_dir)
    key = (spark.sparkContext.applicationId, *(_version(spark, data_dir, t) for t in ("loan_apps", "oot_apps")), BASE.model_params)
    run = _MODELS.get(key)
    if run is None:
        run_dir = sinks.new_run_dir(sinks.shared_root(spark), "model")
        # Features are selected on train alone, so oot's values needn't be counted.
        screen.selected = _single(spark, data_dir).selected
        run = fit_model(screen, f"{run_dir}/model")
        if run is None:
            raise RuntimeError("no feature survived selection, so no model was fitted")
        run.scores.write.parquet(f"{run_dir}/scores")
        run.scores = spark.read.parquet(f"{run_dir}/scores")
        run.params.write.parquet(f"{run_dir}/params")
        evaluation.score_counts(run.scores, "score", LABEL).write.parquet(f"{run_dir}/score_counts")
        run.counts = spark.read.parquet(f"{run_dir}/score_counts")
        evaluation.gains_table(evaluation.ranked_scores(run.counts), BASE.split_num).write.parquet(f"{run_dir}/gains")
        _MODELS[key] = run
    return screen, run


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted trees on loan_apps' kept features; returns the parameter table."""
    return _model_run(spark, data_dir)[1].params


def score_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a bad outcome for every row of train (loan_apps) and oot (oot_apps)."""
    return _model_run(spark, data_dir)[1].scores.select("dataset", ID, "score")


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model's scores moved from train to oot, over twenty bands of train's scores."""
    return evaluation.score_stability(_model_run(spark, data_dir)[1].scores, BASE.split_num)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.feature_importance(spark, _model_run(spark, data_dir)[1].fitted)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    screen, run = _model_run(spark, data_dir)
    return report_shap_values(screen, run)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_shap_importance(*_model_run(spark, data_dir))


def model_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _, run = _model_run(spark, data_dir)
    return evaluation.gains_table(evaluation.ranked_scores(run.counts), BASE.split_num)


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and KS of the model on train and oot, from the written scores (gains are written with them)."""
    _, run = _model_run(spark, data_dir)
    return evaluation.auc_ks(evaluation.ranked_scores(run.counts))


def _trials(spark: SparkSession, data_dir: str, screen: Screen | None = None) -> DataFrame:
    """The trials on loan_apps' labelled rows; one search serves a session until the table changes."""
    key = ("trials", spark.sparkContext.applicationId, _version(spark, data_dir, "loan_apps"), BASE.model_params)
    if key not in _MODELS:
        _MODELS[key] = search_settings(screen or _single(spark, data_dir), sinks.new_run_dir(sinks.shared_root(spark), "tune_model"))
    return _MODELS[key]


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random search of 10 settings, judged on a stratified 20% of training rows; the best is written for training."""
    return _trials(spark, data_dir)


def tuned_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and KS of the default model and of one with the best settings found, on the same rows.

    Both are fitted on all training rows. Their scores, the tuned model and its settings are written.
    """
    screen, default = _model_run(spark, data_dir)
    trials = _trials(spark, data_dir, screen)  # the same features, selected once
    run_dir = sinks.new_run_dir(sinks.shared_root(spark), "tuned_model_report")
    tuned = fit_model(screen, f"{run_dir}/model", best_settings(trials, BASE.params))
    tuned.params.write.parquet(f"{run_dir}/params")
    both = default.scores.withColumn("model", F.lit("default")).unionByName(tuned.scores.withColumn("model", F.lit("tuned")))
    both.write.partitionBy("model").parquet(f"{run_dir}/scores")
    out = []
    for name, run in (("default", default), ("tuned", tuned)):
        scores = spark.read.parquet(f"{run_dir}/scores").where(F.col("model") == name)
        trees = run.fitted.gbt
        rate = trees.getFeatureSubsetStrategy()
        used = {
            "max_depth": F.lit(trees.getMaxDepth()), "n_trees": F.lit(trees.getMaxIter()), "step_size": F.lit(trees.getStepSize()), "row_rate": F.lit(trees.getSubsamplingRate()),
            "col_rate": F.lit(1.0 if rate == "all" else float(rate)), "min_leaf": F.lit(float(trees.getMinInstancesPerNode())),
        }
        metrics = evaluation.auc_ks(evaluation.ranked_scores(screen.keep(evaluation.score_counts(scores, "score", LABEL), always=True)))
        out.append(metrics.select(F.lit(name).alias("model"), "dataset", "n", "n_pos", "auc", "ks", *(v.alias(c) for c, v in used.items())))
    return out[0].unionByName(out[1])


def fitted_scorecard(spark: SparkSession, data_dir: str, run_dir: str) -> tuple[dict[str, list[float]], dict[tuple[str, int], float], list[float]]:
    """Cuts of the selected features, WOE of their bins, and the intercept and coefficients fitted on loan_apps."""
    screen = _single(spark, data_dir, BASE.with_(iv_upper=1.0))
    feats = screen.selected
    rows = screen.woe.where(F.col("dataset") == "train").select("feature", "bin", "woe").where(F.col("feature").isin(feats)).collect()
    woe, found = {(r.feature, r.bin): r.woe for r in rows}, {r.feature: r.cuts for r in screen.cuts.collect()}
    cuts = {f: found[f] for f in feats}
    apps = _apps(spark, data_dir)
    own = apps.where(F.col(LABEL).isin(0, 1)).groupBy(scorecard.woe_values(apps, feats, cuts, woe, BASE.fill_value).alias("x"))
    own.agg(F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("n_pos")).write.parquet(f"{run_dir}/patterns")
    weights = scorecard.fit_logistic(spark.read.parquet(f"{run_dir}/patterns"), len(feats))
    return cuts, woe, [float(w) for w in weights]


def woe_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic scorecard on the weight of evidence of the selected features, with points for every bin.

    The scorecard, every row's score on train (loan_apps) and oot, and AUC and KS are written.
    """
    run_dir = sinks.new_run_dir(sinks.shared_root(spark), "woe_scorecard")
    cuts, woe, weights = fitted_scorecard(spark, data_dir, run_dir)
    own = dict(zip(cuts, weights[1:]))
    points = [(f, b, w, own[f], own[f] * w, weights[0]) for (f, b), w in sorted(woe.items())]
    spark.createDataFrame(points, "feature string, bin int, woe double, coefficient double, points double, intercept double").write.parquet(f"{run_dir}/scorecard")
    tables = {"train": _apps(spark, data_dir), "oot": _oot(spark, data_dir)}
    parts = [df.select(F.lit(name).alias("dataset"), ID, LABEL, scorecard.woe_values(df, list(cuts), cuts, woe, BASE.fill_value).alias("x")) for name, df in tables.items()]
    parts[0].unionByName(parts[1]).select("dataset", ID, LABEL, scorecard.probability(F.col("x"), weights).alias("score")).write.parquet(f"{run_dir}/scores")
    counts = evaluation.score_counts(spark.read.parquet(f"{run_dir}/scores"), "score", LABEL)
    evaluation.auc_ks(evaluation.ranked_scores(counts)).write.parquet(f"{run_dir}/metrics")
    return spark.read.parquet(f"{run_dir}/scorecard")


# ----- streams -------------------------------------------------------------------------------


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest upload_lines as a stream into tables of accepted rows and quarantined lines; returns the accepted rows."""
    from featurescreen.streaming.ingest import publish, start_upload_ingest

    run_dir = sinks.stream_dir(sinks.shared_root(spark), "stream_upload_ingest", data_dir)
    lines = stream_table(spark, data_dir, "upload_lines")
    start_upload_ingest(lines, f"{run_dir}/lines", f"{run_dir}/checkpoint").awaitTermination()
    return publish(spark, f"{run_dir}/lines", run_dir)


def _monitor(spark: SparkSession, data_dir: str, job: str, agg: DataFrame, keys: list[str], *settings: object) -> str:
    from featurescreen.streaming import monitors

    run_dir = sinks.stream_dir(sinks.shared_root(spark), job, data_dir, agg.schema.simpleString(), "with snapshots", *settings)
    monitors.run(agg, f"{run_dir}/log", f"{run_dir}/checkpoint", job, keys)
    return f"{run_dir}/log"


def stream_daily_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and bad rate per application day, kept current as loan_apps rows stream in."""
    from featurescreen.streaming import monitors

    stream = stream_table(spark, data_dir, "loan_apps")
    log = _monitor(spark, data_dir, "stream_daily_label_counts", monitors.daily_label_counts_agg(stream, "applied_at", LABEL), ["applied_date"])
    return monitors.daily_label_counts_result(spark, log)


def stream_policy_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean production score against the observed bad rate, as loan_apps rows stream in."""
    from featurescreen.streaming import monitors

    stream = stream_table(spark, data_dir, "loan_apps")
    agg = monitors.policy_score_monitor_agg(stream, "policy_score", "applied_at", LABEL)
    return monitors.policy_score_monitor_result(spark, _monitor(spark, data_dir, "stream_policy_score_monitor", agg, ["month"]))


def stream_tag_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag-effect table of loan_apps kept current as rows stream in."""
    from featurescreen.streaming import monitors

    stream = stream_table(spark, data_dir, "loan_apps")
    feats = numeric_columns(stream, exclude=[ID, LABEL])
    run_dir = sinks.stream_dir(sinks.shared_root(spark), "stream_tag_effect", data_dir, feats, "with snapshots")
    monitors.run_tag_counts(stream, feats, LABEL, BASE.fill_value, f"{run_dir}/log", f"{run_dir}/checkpoint", BASE.tag_max_values)
    return monitors.tag_effect_result(spark, f"{run_dir}/log", BASE.tag_max_values)


def stream_oot_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """oot_apps rows streamed into the bins fitted once on loan_apps, with current WOE per bin."""
    from featurescreen.operators.binning import CUTS_SCHEMA
    from featurescreen.streaming import monitors

    screen = _single(spark, data_dir)
    # Fitted once in batch; materialised so every micro-batch joins the same small table.
    fitted = sorted(screen.cuts.collect())
    cuts = spark.createDataFrame(fitted, CUTS_SCHEMA)
    stream = stream_table(spark, data_dir, "oot_apps")
    agg = monitors.oot_bin_counts_agg(stream, screen.features, cuts, LABEL, BASE.fill_value)
    return monitors.oot_bin_counts_result(spark, _monitor(spark, data_dir, "stream_oot_bin_counts", agg, ["feature", "bin"], fitted))
