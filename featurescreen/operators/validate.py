"""Input checks for named datasets, run before any screening.

Label values, class presence and NaN counts come from one aggregation per dataset; column presence
and type changes come from the schemas. Failing label or column checks stop the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurescreen.functions.columns import col, dtype_name, is_floating
from featurescreen.sources.tables import InputError, check_named, train_numeric_columns

BLOCKING = ("label_values", "both_classes", "missing_columns")


def validate_inputs(datasets: dict[str, DataFrame], target: str, id_col: str | None, raise_on_error: bool = True) -> DataFrame:
    """(dataset, check, n_bad, passed) for every dataset and check."""
    check_named(datasets)
    train = datasets["train"]
    cols = train_numeric_columns(train, id_col)
    parts = []
    for name, df in datasets.items():
        missing = [c for c in cols if c not in df.columns]
        changed = [
            c for c in cols
            if c in df.columns and dtype_name(df.schema[c].dataType) != dtype_name(train.schema[c].dataType)
        ]
        doubles = [f.name for f in df.schema.fields if is_floating(f.dataType)]
        t = col(target) if target in df.columns else F.lit(None)
        nan_any = F.lit(False)
        for d in doubles:
            nan_any = nan_any | F.coalesce(F.isnan(col(d)), F.lit(False))
        agg = df.agg(
            F.count_if(t.isNotNull() & ~t.isin(0, 1)).alias("label_values"),
            (F.lit(2) - (F.count_if(t == 0) > 0).cast("int") - (F.count_if(t == 1) > 0).cast("int")).alias("both_classes"),
            F.count_if(nan_any).alias("nan_values"),
        )
        parts.append(
            agg.select(
                F.lit(name).alias("dataset"),
                F.inline(
                    F.array(
                        F.struct(F.lit("label_values").alias("check"), F.col("label_values").cast("long").alias("n_bad")),
                        F.struct(F.lit("both_classes").alias("check"), F.col("both_classes").cast("long").alias("n_bad")),
                        F.struct(F.lit("missing_columns").alias("check"), F.lit(len(missing)).cast("long").alias("n_bad")),
                        F.struct(F.lit("type_changes").alias("check"), F.lit(len(changed)).cast("long").alias("n_bad")),
                        F.struct(F.lit("nan_values").alias("check"), F.col("nan_values").cast("long").alias("n_bad")),
                    )
                ),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("passed", F.col("n_bad") == 0)
    if raise_on_error:
        failed = out.where(F.col("check").isin(*BLOCKING) & ~F.col("passed")).collect()
        if failed:
            detail = ", ".join(f"{r['dataset']}.{r['check']}={r['n_bad']}" for r in failed)
            raise InputError(f"input checks failed: {detail}")
    return out


def check_labels(df: DataFrame, target: str) -> None:
    """Reject labels other than 0, 1 and NULL, and a table with only one class."""
    r = df.agg(
        F.count_if(col(target).isNotNull() & ~col(target).isin(0, 1)).alias("bad"),
        F.count_if(col(target) == 0).alias("neg"),
        F.count_if(col(target) == 1).alias("pos"),
    ).first()
    if r["bad"]:
        raise InputError(f"label '{target}' has {r['bad']} values other than 0, 1 and NULL")
    if not r["neg"] or not r["pos"]:
        raise InputError(f"label '{target}' needs both classes; found {r['neg']} negatives and {r['pos']} positives")
