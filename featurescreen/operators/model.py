"""The boosted-tree baseline: fit, score, gain importance and a seeded parameter search.

The learner is MLlib's distributed gradient-boosted trees (``GBTClassifier``), fitted on the
selected features with missing values filled by the sentinel, so the trees see -9999 as a number.
Settings are given by their usual boosting names; those MLlib has no equivalent for are recorded
as not applied. A fitted model is saved with its parameters; its tree table (trees x nodes rows,
bounded by the tree count and depth) is what the importance and explanation jobs read.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurescreen.functions.columns import col, label_ok

FEATURES_VECTOR = "_features"
LABEL_DOUBLE = "_label_d"
PARAM_SCHEMA = "param string, value string, applied boolean"
ROWS_IN_MEMORY = 10_000_000  # training rows that fits running side by side may keep together

# How each boosting setting maps onto GBTClassifier; None means MLlib has no equivalent.
PARAM_MAP = {
    "max_depth": "maxDepth",
    "n_estimators": "maxIter",
    "learning_rate": "stepSize",
    "subsample": "subsamplingRate",
    "colsample_bytree": "featureSubsetStrategy",
    "reg_lambda": None,
    "reg_alpha": None,
    "gamma": None,
    "min_child_weight": None,
    "eval_metric": None,
    "random_state": "seed",
    "min_leaf": "minInstancesPerNode",
}


@dataclass
class FittedModel:
    model: PipelineModel
    features: list[str]
    params: dict[str, object]
    n_train_rows: int
    path: str | None = None

    @property
    def gbt(self):
        return self.model.stages[-1]


def filled_features(df: DataFrame, features: list[str], fill_value: float) -> list:
    """Features as double with NULL and NaN replaced by the fill value (booleans as 1/0)."""
    none = F.lit(None).cast("double")
    return [F.coalesce(F.nanvl(col(f).cast("double"), none), F.lit(float(fill_value))).alias(f) for f in features]


def gbt_estimator(params: dict[str, object]) -> GBTClassifier:
    kw = {}
    for name, value in params.items():
        target = PARAM_MAP.get(name)
        if target in (None, "evaluator"):
            continue
        if target == "featureSubsetStrategy":
            kw[target] = str(float(value)) if float(value) < 1 else "all"
        elif target in ("maxDepth", "maxIter", "seed", "minInstancesPerNode"):
            kw[target] = int(value)
        else:
            kw[target] = float(value)
    return GBTClassifier(featuresCol=FEATURES_VECTOR, labelCol=LABEL_DOUBLE, **kw)


def training_rows(df: DataFrame, features: list[str], target: str, fill_value: float) -> DataFrame:
    return df.where(label_ok(col(target))).select(
        *filled_features(df, features, fill_value), col(target).cast("double").alias(LABEL_DOUBLE)
    )


def fit(df: DataFrame, features: list[str], target: str, params: dict[str, object], fill_value: float) -> FittedModel:
    """Fit the pipeline (assembler + boosted trees) on labelled rows of ``df``."""
    rows = training_rows(df, features, target, fill_value)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol=FEATURES_VECTOR), gbt_estimator(params)])
    model = pipe.fit(rows)
    return FittedModel(model, list(features), dict(params), rows.count())


def param_table(spark: SparkSession, fitted: FittedModel | None, params: dict[str, object], n_features: int, n_rows: int) -> DataFrame:
    rows = []
    for name, value in params.items():
        text = str(value)
        rows.append((name, text, PARAM_MAP.get(name) is not None))
    rows.append(("n_features", str(n_features), True))
    rows.append(("n_train_rows", str(n_rows), True))
    return spark.createDataFrame(rows, PARAM_SCHEMA)


def score(fitted: FittedModel, df: DataFrame, keep: list[str], fill_value: float) -> DataFrame:
    """``keep`` columns plus ``score``, the probability of label 1, for every row of ``df``."""
    rows = df.select(*[col(k).alias(k) for k in keep], *filled_features(df, fitted.features, fill_value))
    out = fitted.model.transform(rows)
    return out.select(*keep, vector_to_array(F.col("probability"))[1].alias("score"))


def save(fitted: FittedModel, path: str) -> str:
    fitted.model.write().save(path)
    fitted.path = path
    return path


def tree_table(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    """(tree, weight, node, left, right, feature, threshold, value, cover, gain) of the saved model."""
    if fitted.path is None:
        raise ValueError("save the model before reading its trees")
    last = len(fitted.model.stages) - 1
    data = spark.read.parquet(f"{fitted.path}/stages/{last}_{fitted.gbt.uid}/data")
    weights = spark.createDataFrame(list(enumerate(fitted.gbt.treeWeights)), "tree int, weight double")
    nodes = data.select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
        F.col("nodeData.prediction").alias("value"),
        F.col("nodeData.rawCount").cast("double").alias("cover"),
        F.col("nodeData.gain").alias("gain"),
    )
    return nodes.join(weights, "tree")


def feature_importance(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    """Average loss reduction (node gain x rows reaching the node) over every split on a feature."""
    nodes = tree_table(spark, fitted).where(F.col("left") >= 0)
    per = nodes.groupBy("feature").agg(F.avg(F.col("gain") * F.col("cover")).alias("gain"))
    names = spark.createDataFrame(list(enumerate(fitted.features)), "feature int, name string")
    allf = names.join(per, "feature", "left").select(F.col("name").alias("feature"), F.coalesce("gain", F.lit(0.0)).alias("gain"))
    # One row per model feature: a schema-sized window.
    top = F.max("gain").over(Window.partitionBy())
    ranked = allf.withColumn("relative", F.when(top > 0, 100.0 * F.col("gain") / top).otherwise(F.lit(0.0)))
    return ranked.select(
        "feature", "gain", "relative",
        F.row_number().over(Window.orderBy(F.col("gain").desc(), "feature")).cast("int").alias("rank"),
    )


def random_trials(n_trials: int, seed: int) -> list[dict[str, object]]:
    """Seeded draws of depth, trees, step size, row and column rates and minimum leaf size."""
    rng = random.Random(seed)
    out = []
    for _ in range(n_trials):
        out.append(
            {
                "max_depth": rng.randint(2, 5),
                "n_trees": rng.randint(10, 40),
                "step_size": round(10 ** rng.uniform(-2, -0.5), 4),
                "row_rate": round(rng.uniform(0.5, 1.0), 3),
                "col_rate": round(rng.uniform(0.5, 1.0), 3),
                "min_leaf": float(rng.choice([1, 5, 10, 20, 50])),
            }
        )
    return out


def trial_params(base: dict[str, object], t: dict[str, object]) -> dict[str, object]:
    p = dict(base)
    p.update(
        max_depth=t["max_depth"], n_estimators=t["n_trees"], learning_rate=t["step_size"],
        subsample=t["row_rate"], colsample_bytree=t["col_rate"], min_leaf=t["min_leaf"],
    )
    return p


def fits_at_once(n_rows: int, most: int) -> int:
    """How many fits on ``n_rows`` run side by side: each keeps its own copy of the rows in memory."""
    return max(1, min(most, ROWS_IN_MEMORY // max(1, n_rows)))


def tune(
    train: DataFrame,
    valid: DataFrame,
    features: list[str],
    target: str,
    base_params: dict[str, object],
    fill_value: float,
    n_trials: int = 10,
    seed: int = 42,
    parallel: int = 5,
) -> list[tuple]:
    """Fit one model per seeded trial on ``train`` and measure AUC (ties half) on ``valid``."""
    from featurescreen.operators import evaluation

    trials = random_trials(n_trials, seed)

    def run(i_t):
        i, t = i_t
        params = trial_params(base_params, t)
        est = gbt_estimator(params)
        rows = training_rows(train, features, target, fill_value)
        pipe = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol=FEATURES_VECTOR), est]).fit(rows)
        fm = FittedModel(pipe, features, params, 0)
        scored = score(fm, valid, [target], fill_value).withColumn("dataset", F.lit("valid"))
        counts = evaluation.score_counts(scored, "score", target)
        auc = evaluation.auc_ks(evaluation.ranked_scores(counts)).first()["auc"]
        return (i + 1, t["max_depth"], t["n_trees"], t["step_size"], t["row_rate"], t["col_rate"], t["min_leaf"], auc)

    # Each fit is a distributed job; on small tables a few run at once so small stages overlap on the cluster.
    with ThreadPoolExecutor(max_workers=fits_at_once(train.count(), parallel)) as pool:
        results = list(pool.map(run, enumerate(trials)))
    best = sorted(results, key=lambda r: (-(r[7] if r[7] is not None else -1.0), r[0]))[0][0]
    return [r + (r[0] == best,) for r in results]
