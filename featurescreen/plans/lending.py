"""Jobs around the lending decision: calibration, reasons, customers' history, feeds and a challenger.

Like the other jobs, each takes a Spark session and the folder of the sample tables, and writes
what it keeps to a new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurescreen.functions.columns import as_double, numeric_columns
from featurescreen.operators import calibration, evaluation, history, model, scorecard, sketches, swaps
from featurescreen.plans.jobs import BASE, ID, LABEL, fitted_scorecard
from featurescreen.plans.report import fit_model
from featurescreen.plans.screen import Screen
from featurescreen.sources import sinks
from featurescreen.sources.tables import read_table
from featurescreen.streaming.monitors import utc_date

SCORE = "policy_score"
AFTER_OUTCOME = "dpd_m3"  # known only once the outcome is


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production score as default probabilities: the rising step curve that fits loan_apps best, checked on oot_apps.

    The probability of every scored row of both tables is written.
    """
    run_dir = sinks.new_run_dir(sinks.shared_root(spark), "score_calibration")
    score = F.col(SCORE).cast("double")
    tables = {"train": read_table(spark, data_dir, "loan_apps"), "oot": read_table(spark, data_dir, "oot_apps")}
    rows = [df.where(score.isNotNull() & ~F.isnan(score)).select(F.lit(name).alias("dataset"), ID, LABEL, score.alias("score")) for name, df in tables.items()]
    calibration.rising_blocks(evaluation.score_counts(rows[0], "score", LABEL)).write.parquet(f"{run_dir}/blocks")
    blocks = spark.read.parquet(f"{run_dir}/blocks")
    starts = [r.min_score for r in blocks.select("min_score").orderBy("min_score").collect()]
    placed = rows[0].unionByName(rows[1]).withColumn("block", calibration.block_of(F.col("score"), starts))
    placed.join(blocks.select("block", "probability"), "block", "left").write.parquet(f"{run_dir}/rows")
    later = spark.read.parquet(f"{run_dir}/rows").where((F.col("dataset") == "oot") & F.col(LABEL).isin(0, 1))
    later = later.groupBy("block").agg(F.count("*").alias("oot_n"), F.count_if(F.col(LABEL) == 1).alias("oot_pos"))
    out = blocks.join(later, "block", "left").na.fill(0, ["oot_n", "oot_pos"])
    return out.withColumn("oot_rate", F.try_divide("oot_pos", "oot_n"))


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of every later application and up to four features that raise it most, from the scorecard."""
    cuts, woe, weights = fitted_scorecard(spark, data_dir, sinks.new_run_dir(sinks.shared_root(spark), "score_reason_codes"))
    oot, features = read_table(spark, data_dir, "oot_apps"), list(cuts)
    rows = oot.select(ID, scorecard.woe_values(oot, features, cuts, woe, BASE.fill_value).alias("x"))
    return rows.select(ID, scorecard.probability(F.col("x"), weights).alias("probability"), scorecard.reasons(F.col("x"), weights, features).alias("reasons"))


def customer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both samples with what each customer's earlier applications told when the new one was made.

    The information value of these features on loan_apps is written.
    """
    run_dir = sinks.new_run_dir(sinks.shared_root(spark), "customer_history_features")
    needed = ["app_id", "cust_id", "applied_at", "loaded_at", "loan_amount", "target"]
    tables = [read_table(spark, data_dir, name).select(F.lit(side).alias("dataset"), *needed) for side, name in (("train", "loan_apps"), ("oot", "oot_apps"))]
    history.customer_history(tables[0].unionByName(tables[1])).write.parquet(f"{run_dir}/rows")
    rows = spark.read.parquet(f"{run_dir}/rows")
    train = rows.where(F.col("dataset") == "train").select(ID, LABEL, *history.FEATURES)
    Screen(spark, table=train, cfg=BASE).iv.write.parquet(f"{run_dir}/information_value")
    return rows.select("dataset", "app_id", "cust_id", "applied_at", *history.FEATURES)


def rolling_feature_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and missing values of every feature over the 30 days up to each day, from sketches stored per day."""
    path = sinks.new_run_dir(sinks.shared_root(spark), "rolling_feature_monitor")
    features = numeric_columns(read_table(spark, data_dir, "loan_apps"), exclude=[ID, LABEL])
    for name in ("loan_apps", "oot_apps"):
        df = read_table(spark, data_dir, name)
        known = df.select("applied_at", *[F.nullif(as_double(df, f), F.lit(BASE.fill_value)).alias(f) for f in features])
        # Larger sketches than by default: off by more than 0.5 % of the values in practically no case.
        sketches.store_sketches(sketches.feature_sketches(known, features, utc_date(F.col("applied_at")), size=2000), path, name)
    rolled = sketches.rolling_quantiles(sketches.stored_sketches(spark, path), 30, [0.05, 0.5, 0.95])
    return rolled.select("feature", "day", "n_rows", "n_missing", *[F.get("quantiles", F.lit(k)).alias(name) for k, name in enumerate(("p05", "median", "p95"))])


def challenger_swap_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom a new model would approve instead of the production score at equal approval rates, and how they pay.

    The model learns from loan_apps without that score. It and both scores of every oot_apps row are written.
    """
    run_dir = sinks.new_run_dir(sinks.shared_root(spark), "challenger_swap_set")
    train, oot = (read_table(spark, data_dir, name) for name in ("loan_apps", "oot_apps"))
    run = fit_model(Screen(spark, table=train.drop(SCORE, AFTER_OUTCOME), cfg=BASE.with_(iv_upper=1.0)), f"{run_dir}/model")
    if run is None:
        raise RuntimeError("no feature survived selection, so there is no challenger")
    champion = F.col(SCORE).cast("double")
    rows = oot.where(champion.isNotNull() & ~F.isnan(champion)).withColumn("champion", champion)
    model.score(run.fitted, rows, [ID, LABEL, "champion"], BASE.fill_value).withColumnRenamed("score", "challenger").write.parquet(f"{run_dir}/scores")
    return swaps.swap_set(spark.read.parquet(f"{run_dir}/scores"), "champion", "challenger", LABEL)
