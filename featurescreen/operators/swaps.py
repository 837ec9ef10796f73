"""Two scores compared at equal approval rates: who is approved by one and not by the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurescreen.functions.stats import ratio
from featurescreen.operators.ranks import running_totals

STEPS = 10


def first_step(rows: DataFrame, score: str) -> Column:
    """The first of ten approval rates (10 %, 20 %, ...) at which a row is approved, lowest scores first.

    Equal scores share one fate: a rate approves a score if no more rows have it or a lower one.
    """
    counts = rows.groupBy(F.col(score).alias("score")).agg(F.count("*").alias("n"))
    total = rows.count()
    reached = F.ceil(F.col("cum_n") * STEPS / F.lit(total))
    # One number for each rate: the highest score it approves.
    limits = {r.step: r.score for r in running_totals(counts, [], "score", ["n"]).groupBy(reached.alias("step")).agg(F.max("score").alias("score")).collect()}
    return F.coalesce(*[F.when(F.col(score) <= limits[k], k) for k in sorted(limits)], F.lit(STEPS))


def swap_set(rows: DataFrame, champion: str, challenger: str, target: str) -> DataFrame:
    """(approval_pct, decision, n, n_labelled, n_pos, bad_rate) for 10 to 90 percent, decisions without rows included."""
    steps = rows.select(first_step(rows, champion).alias("old"), first_step(rows, challenger).alias("new"), F.col(target).alias("label"))
    # At most a hundred rows.
    counts = steps.groupBy("old", "new").agg(F.count("*").alias("n"), F.count_if(F.col("label").isin(0, 1)).alias("n_labelled"), F.count_if(F.col("label") == 1).alias("n_pos"))
    rates = F.explode(F.sequence(F.lit(1), F.lit(STEPS - 1))).alias("rate")
    old, new = (F.col(c) <= F.col("rate") for c in ("old", "new"))
    decision = F.when(old & new, "both").when(new, "swap_in").when(old, "swap_out").otherwise("neither")
    found = counts.select("*", rates).groupBy("rate", decision.alias("decision")).agg(*[F.sum(c).alias(c) for c in ("n", "n_labelled", "n_pos")])
    names = F.explode(F.array(*map(F.lit, ("both", "swap_in", "swap_out", "neither")))).alias("decision")
    every = rows.sparkSession.range(1).select(rates).select("rate", names)
    out = every.join(found, ["rate", "decision"], "left").na.fill(0, ["n", "n_labelled", "n_pos"])
    return out.select((F.col("rate") * (100 // STEPS)).cast("int").alias("approval_pct"), "decision", "n", "n_labelled", "n_pos", ratio(F.col("n_pos"), F.col("n_labelled")).alias("bad_rate"))
